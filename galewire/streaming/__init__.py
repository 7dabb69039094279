"""Structured Streaming jobs that consume the warning and outage feeds."""
