"""Structured Streaming versions of the incremental jobs.

Each job reads a stored table as a file stream, keeps its progress in a
checkpoint, and merges every micro-batch into a stored Parquet table with
``staged_merge`` (idempotent per batch id). Run with ``availableNow`` the job
drains what has arrived and stops; the stored table is then the result.
"""
