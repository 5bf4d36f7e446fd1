"""Structured Streaming jobs: snapshot loading per arrival poll, and live state durations."""
