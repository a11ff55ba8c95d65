"""Structured Streaming jobs: landing, live sentiment, monitoring, dedup, windows."""
