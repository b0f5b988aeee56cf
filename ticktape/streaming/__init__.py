"""Incremental maintenance with Structured Streaming.

Streams read landed files (ticks or raw frames) and run every micro-batch
through ``foreachBatch``. A batch writes its rows to folders named after its
batch id, replacing whatever a failed attempt of the same batch left, so a
retried batch replaces rather than adds, and the checkpoint makes a restarted
query resume after the last committed batch. Rollups are additive partial rows
summed on read; there is no state store and no lateness limit, so a tick of any
age adds to its own minute.
"""
