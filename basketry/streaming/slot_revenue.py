"""Live revenue and sales count per store, sale date and three-hour slot.

Each micro-batch of the sales-log stream is parsed, typed and repaired,
aggregated to one row per (store, date, slot), and written as its own
partition of a partials table, keyed by batch id. A batch that is replayed
after a failure overwrites its own partition instead of adding to it, so the
result never counts a line twice. The current table is the sum of the
partials, so a line arriving however late still updates its own slot, and
no streaming state has to be kept for old slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.operators.cleaning import repair_timestamps, type_transactions
from basketry.streaming.ingest import parse_transaction_stream

KEYS = ["store_id", "tran_date", "tran_range"]


def slot_partials(raw_tx: DataFrame) -> DataFrame:
    """Revenue and priced-sale count per store, sale date and slot of some raw transactions."""
    repaired = repair_timestamps(type_transactions(raw_tx)).where(F.col("tran_dt").isNotNull())
    return (repaired.groupBy("store_id", F.to_date("tran_dt").alias("tran_date"),
                             (F.floor(F.hour("tran_dt") / 3) + 1).cast("int").alias("tran_range"))
            .agg(F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(18,2)").alias("sum_amount"),
                 F.count("price").alias("tran_count")))


def start_slot_revenue(logs: DataFrame, partials_path: str, checkpoint_path: str,
                       available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Keep the per-batch partial aggregates of a ``line, file, arrived`` stream current."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (slot_partials(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(partials_path))

    writer = (parse_transaction_stream(logs).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def current_slot_revenue(spark: SparkSession, partials_path: str) -> DataFrame:
    """The current table: partial aggregates of every committed batch, summed per key."""
    partials = spark.read.parquet(partials_path)
    return (partials.groupBy(*KEYS)
            .agg(F.sum("sum_amount").cast("decimal(18,2)").alias("sum_amount"),
                 F.sum("tran_count").cast("long").alias("tran_count")))
