"""pumpwatch: retail fuel-price analytics on Spark.

The package loads a historical price archive and a live price feed, validates
and gates the feed, keeps keyed station and price tables current, and builds
profiles, trends, distributions and dashboard tables, all as DataFrame and
Structured Streaming jobs.
"""

__all__ = ["session"]
