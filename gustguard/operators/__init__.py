"""Reusable fleet operators: spatial nearest points, rolling frames, forests."""
