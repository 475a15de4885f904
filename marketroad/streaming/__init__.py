"""Structured Streaming jobs: an exactly-once jam ingest and running
aggregates that are kept current as exports arrive."""
