"""Structured Streaming versions of the incremental jobs.

Sources read a raw table folder as files arrive (in file-path order, the
source order).  Sinks are idempotent per micro-batch: every batch writes
its own ``batch=<id>`` folder in overwrite mode, so a batch replayed after
a restart replaces what its first attempt wrote, and Spark's checkpoint
records which batches are done.
"""
