"""Structured Streaming jobs that keep tables up to date as records land.

Late data is always accepted, so there are no watermarks. Long-lived state is persisted in tables,
and micro-batches are idempotent, so they can safely be replayed after a restart.
"""
