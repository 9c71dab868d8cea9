"""Structured Streaming jobs that incrementally update stored tables.

Run a job with ``start(stream, ...)`` or ``catch_up(stream)``, and call ``read()`` to get the
current state of its table. Spark replays an interrupted batch from the checkpoint, and writes are
idempotent (the same values under the same keys), so no data is lost or double-counted. No job sets
a watermark, so late-arriving changes are always processed.
"""
