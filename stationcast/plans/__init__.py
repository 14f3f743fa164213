"""Batch jobs. Each takes its inputs as DataFrames and a ``Store`` to write to.

Every write is atomic and idempotent, so an interrupted job can simply be rerun. Bad data from one station
never fails a job: it is recorded in a report, and the other stations are still processed.
"""
