"""Continuous ingestion of the sales and review logs into append-only raw tables.

Log files land in a folder; Spark's file source picks up new files in order
of arrival and records which it has read in the query's checkpoint. The
Parquet sink commits each micro-batch through its own log, so a restarted
query resumes after the last committed batch: no line is lost or written
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.parsing import select_json_fields
from basketry.sources.logs import REVIEW_KEYS, TRANSACTION_KEYS

# Rows of a landed log in table form: the raw line, its file and its arrival time.
LOG_SCHEMA = "line string, file string, arrived timestamp"


def log_stream(spark: SparkSession, landing_dir: str, fmt: str = "text", files_per_batch: int | None = None) -> DataFrame:
    """A stream of ``line, file, arrived`` rows from files landing in ``landing_dir``.

    ``fmt="text"`` reads JSON-line files as shipped, taking the file path and
    its modification time as ``file`` and ``arrived``; ``fmt="parquet"``
    reads files that already hold those three columns.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "parquet":
        return reader.schema(LOG_SCHEMA).parquet(landing_dir)
    lines = reader.text(landing_dir)
    return lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_modification_time").alias("arrived"))


def parse_transaction_stream(logs: DataFrame) -> DataFrame:
    """Raw transactions with their file and arrival time, parsed line by line."""
    return select_json_fields(logs, "line", TRANSACTION_KEYS, keep=["file", "arrived"])


def parse_review_stream(logs: DataFrame) -> DataFrame:
    """Raw reviews with their file and arrival time, parsed line by line."""
    return select_json_fields(logs, "line", REVIEW_KEYS, keep=["file", "arrived"])


def start_append(parsed: DataFrame, table: str, checkpoint_path: str,
                 available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Append a parsed stream to the catalog table ``table``, exactly once across restarts.

    The table is created when it is missing; its database must exist.

    ``available_now`` processes what has landed and stops; otherwise the
    query runs with ``interval`` (a processing-time trigger) or as fast as
    files arrive.
    """
    writer = (parsed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.toTable(table)
