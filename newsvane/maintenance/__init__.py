"""Stored tables that are maintained incrementally, one batch at a time.

All updates are idempotent: reapplying a batch, whether after success or after a failure at any
point, produces the same tables. They are shared by batch and streaming jobs.
"""
