"""Structured Streaming versions of the jobs.

No query sets a watermark, because late rows must never be dropped. Each query checkpoints to the
warehouse, and its result is independent of input order, batch boundaries and restarts.
"""
