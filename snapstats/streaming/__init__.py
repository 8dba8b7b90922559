"""Incremental maintenance of reports as snapshot exports arrive (Structured Streaming)."""
