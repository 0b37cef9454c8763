"""Structured Streaming jobs: the live replay feed and per-run progress."""
