"""Structured Streaming jobs.

Tests can arrive weeks late and some have timestamps from a reset clock, so no job sets a watermark:
late rows update the result instead of being dropped. Every job resumes from its checkpoint, and
every sink is idempotent, so batches can be replayed safely.
"""
