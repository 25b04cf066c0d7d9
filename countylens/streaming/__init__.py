"""Streaming jobs that update results incrementally as loans arrive.

Each job is a Structured Streaming query with idempotent writes. Its offsets and state are stored in a
checkpoint directory (``progress``) on shared storage. When restarted with the same directory, a job
resumes where it stopped without losing or duplicating rows.
"""
