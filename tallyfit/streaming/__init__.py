"""Structured Streaming jobs.

Each job stores its checkpoint and result tables in its own folder. Restarting a job on the same
folder resumes from the checkpoint with exactly-once semantics.
"""
