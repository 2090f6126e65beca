"""Structured Streaming jobs over landing folders of Parquet files.

Append-only outputs use Spark's file sink, whose metadata log makes each
batch land exactly once across restarts. Upsert-style outputs (running
counts, maxima, current bars) are written as one folder per micro-batch
holding the batch's new values; their read views pick the winning row per
key, so replaying a batch after a restart can only add identical rows.
"""
