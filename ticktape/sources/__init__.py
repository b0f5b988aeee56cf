"""Readers and writers of the stored tables."""

from ticktape.sources.tables import (
    read_frames,
    read_partials,
    read_subscriptions,
    read_ticks,
    stream_table,
    table_path,
)

__all__ = [
    "read_frames", "read_partials", "read_subscriptions", "read_ticks", "stream_table",
    "table_path",
]
