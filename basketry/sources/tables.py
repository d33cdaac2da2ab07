"""The shop's source tables, read from a directory of Parquet files.

A source directory holds one Parquet table per source:

* ``shoppers`` -- customer snapshot copied from the shop database,
* ``outlets`` -- store snapshot copied from the shop database,
* ``txn_log`` -- the sales log, one raw JSON line per row with its file and arrival time,
* ``review_log`` -- the review log, in the same form,
* ``chat_messages`` -- a chat history export.

Reads are lazy; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
