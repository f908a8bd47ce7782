"""Structured Streaming jobs: ingestion of delivered extract batches, running counts and a feed of fact changes."""

from wayfarer.streaming.changes import ChangeFeed, follow_deliveries
from wayfarer.streaming.ingest import (
    IngestLog,
    announce_deliveries,
    arrival_counts,
    extract_arrival_counts,
    run_ingest,
    start_arrival_counts,
    start_ingest,
)

__all__ = [
    "ChangeFeed",
    "IngestLog",
    "announce_deliveries",
    "arrival_counts",
    "extract_arrival_counts",
    "follow_deliveries",
    "run_ingest",
    "start_arrival_counts",
    "start_ingest",
]
