"""Structured Streaming jobs that incrementally update stored tables.

Each function takes streaming DataFrames and returns a ``StreamingJob``, which the caller starts
with any trigger. All jobs checkpoint alongside their tables and can be stopped and resumed.
"""
