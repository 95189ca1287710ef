"""Fleet-level plans: ingestion, weather assembly, routing, detection, reports."""
