"""Structured Streaming jobs: landing arriving files, checking micro-batches, counting keys."""

from sluice.streaming.current import current_rows, stream_current_rows
from sluice.streaming.ingest import (inventory_batch_counts, land_and_check_batch, landed_batches,
                                     read_arrivals, read_landed, repeated_keys, running_report, static_key_set,
                                     stream_ingest, stream_ingest_with_checks, stream_key_counts)
from sluice.streaming.waiting import stream_known_references, waiting_rows

__all__ = [
    "current_rows", "stream_current_rows", "stream_known_references", "waiting_rows",
    "inventory_batch_counts", "land_and_check_batch", "landed_batches", "read_arrivals", "read_landed", "repeated_keys",
    "running_report", "static_key_set", "stream_ingest", "stream_ingest_with_checks", "stream_key_counts",
]
