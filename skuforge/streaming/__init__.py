"""Structured Streaming jobs over the crawl logs, resumable from their checkpoints."""
