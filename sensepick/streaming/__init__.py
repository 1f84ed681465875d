"""Structured Streaming jobs that read from Parquet file sources.

Each `start_*` function returns the running query. Each job stores its checkpoint in its output
folder and commits every micro-batch exactly once, so a restart resumes where the job stopped.
Watermarks are not used because late-arriving rows must never be dropped.
"""
