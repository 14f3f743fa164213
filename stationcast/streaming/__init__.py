"""Structured Streaming jobs that incrementally update tables as files land.

Each job takes streaming DataFrames and a ``Store``, and returns the running query. Writes are idempotent
upserts, so batch boundaries, arrival order, replays and restarts do not change the result. No job sets
a watermark: late-arriving rows still update their event date.
"""
