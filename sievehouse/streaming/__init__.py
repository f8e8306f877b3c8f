"""Structured Streaming wrappers for the batch jobs.

No event-time watermarks are used, so late-arriving rows are never dropped.
"""
