"""Readers of the raw fleet inputs and their normalisation into typed tables."""
