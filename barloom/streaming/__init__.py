"""Structured Streaming jobs.

Quotes can arrive days late and bars can be corrected months later, so any watermark would drop late data,
and without one Spark's state store would grow unbounded. These jobs keep their state in Parquet tables
instead. Each micro-batch reads only the affected state and upserts its changes.
"""
