"""Structured Streaming jobs: monthly counts kept current as rows arrive,
and exactly-once ingestion of uploaded files."""
