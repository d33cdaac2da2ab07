"""JSON-line logs to raw text tables.

Each log line is parsed once by Spark's JSON reader, inside the scan's
codegen stage. Broken lines are kept as all-NULL rows so that a raw table
always has exactly one row per log line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketry.functions.parsing import select_json_fields

# Keys of a sales-log line, in the order of the raw transaction table.
TRANSACTION_KEYS = ["transaction_id", "customer_id", "store_id", "price", "product", "date", "time"]

# Keys of a review-log line.
REVIEW_KEYS = ["transaction_id", "store_id", "review_score"]


def parse_log_lines(lines: DataFrame, keys: list[str], line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per input line with the named top-level JSON fields as text.

    ``keep`` names input columns carried through after the fields (such as
    the log file and arrival time).
    """
    return select_json_fields(lines, line_col, keys, keep)


def ingest_transaction_log(txn_log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The raw transaction table: seven text fields per sales-log line."""
    return parse_log_lines(txn_log, TRANSACTION_KEYS, keep=keep)


def ingest_review_log(review_log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The raw review table: three text fields per review-log line."""
    return parse_log_lines(review_log, REVIEW_KEYS, keep=keep)
