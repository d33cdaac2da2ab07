"""Structured Streaming jobs: continuous log ingestion, a live slot-revenue table and sales free of repeated deliveries."""

from basketry.streaming.first_deliveries import read_first_deliveries, start_first_deliveries
from basketry.streaming.ingest import log_stream, parse_review_stream, parse_transaction_stream, start_append
from basketry.streaming.slot_revenue import current_slot_revenue, start_slot_revenue

__all__ = [
    "current_slot_revenue",
    "log_stream",
    "parse_review_stream",
    "parse_transaction_stream",
    "read_first_deliveries",
    "start_append",
    "start_first_deliveries",
    "start_slot_revenue",
]
