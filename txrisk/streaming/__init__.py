"""Structured Streaming jobs. Each starts a checkpointed query and returns it.

When restarted with the same checkpoint and outputs, a job resumes where it stopped and writes to
its tables exactly once. `txrisk.sources.tables.read_table` can read them at any time.
"""
