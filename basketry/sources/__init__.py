"""Sources and sinks: source tables, JSON-line logs, catalog tables, JDBC."""

from basketry.sources.catalog import publish_partitioned, publish_table, read_table
from basketry.sources.logs import ingest_review_log, ingest_transaction_log, parse_log_lines
from basketry.sources.tables import read_source

__all__ = [
    "ingest_review_log",
    "ingest_transaction_log",
    "parse_log_lines",
    "publish_partitioned",
    "publish_table",
    "read_source",
    "read_table",
]
