"""Structured Streaming jobs: scoring requests and the feed as they arrive, traffic windows."""
