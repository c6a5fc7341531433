"""Structured Streaming versions of the incremental jobs.

Each job reads a landed table as a file stream, processes micro-batches with
exactly-once bookkeeping (Spark's checkpointed offsets plus batch-keyed,
idempotent writes) and keeps a result table current. ``run_*`` functions run
the stream until all available input is processed and return the result.
"""
