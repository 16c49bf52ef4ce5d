"""Incremental jobs with Structured Streaming.

Each job keeps its progress in a checkpoint folder, so stopping and
restarting it neither loses nor repeats input. Results land in tables whose
writes are idempotent per micro-batch.
"""
