"""Incremental jobs over a landing folder of extract files (Structured Streaming)."""
