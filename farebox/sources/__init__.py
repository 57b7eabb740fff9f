"""Where trips come from and where tables go: feeds, raw zone, ingest messages, lake tables."""
