"""Structured Streaming jobs that incrementally update lake tables as records arrive.

Each function returns a `DataStreamWriter` with its checkpoint in the lake; the caller picks the
trigger, or uses `runner.drain`. Every write is labelled with its micro-batch, so replaying a batch
after a restart is idempotent. There are no watermarks: in clinical trial data, corrections and
duplicates must be processed however late they arrive.
"""
