"""Structured Streaming jobs: the feed pipeline, the daily fuel stream and dashboard refresh."""
