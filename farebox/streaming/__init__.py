"""Structured Streaming jobs over monthly files arriving in the raw zone."""
