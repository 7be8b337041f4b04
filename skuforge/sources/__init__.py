"""Readers with declared schemas for the crawl tables, and the sinks jobs write to."""
