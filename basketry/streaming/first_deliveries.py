"""A live table of sales in which a log line that is delivered again within seven days counts once.

Each micro-batch compares its lines with those counted in the seven days before it, which it reads from the table itself: no line is remembered
longer. A batch writes a partition of its own, so one that is replayed after a failure overwrites what it wrote, and earlier
batches decide for it as they did the first time. The partition bears the day of the batch's last arrival, by which later batches leave out those
that are too old; so each task writes one file, however many days a batch covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.sources.logs import TRANSACTION_KEYS, ingest_transaction_log

REPEAT_DAYS = 7

_SCHEMA = f"{', '.join(f'`{k}` string' for k in TRANSACTION_KEYS)}, arrived timestamp, line_sha256 string, batch_id long, arrived_on date"


def counted_moments(moments: Column, last: Column, days: int = REPEAT_DAYS) -> Column:
    """Of the ordered ``moments`` at which a line was delivered, those more than ``days`` after the last one that counted.

    ``last`` is the last moment counted before, or NULL. Nearly all lines are new and come only within ``days``: their first moment counts.
    """
    apart = F.expr(f"INTERVAL '{days}' DAY")

    def step(seen: Column, moment: Column) -> Column:
        counts = seen["last"].isNull() | (moment > seen["last"] + apart)
        return F.struct(F.when(counts, moment).otherwise(seen["last"]).alias("last"),
                        F.when(counts, F.array_append(seen["counted"], moment)).otherwise(seen["counted"]).alias("counted"))

    start = F.struct(last.alias("last"), F.array().cast("array<timestamp>").alias("counted"))
    first, final = F.get(moments, F.lit(0)), F.get(moments, F.size(moments) - 1)
    return (F.when(last.isNull() & (final <= first + apart), F.slice(moments, 1, 1))
            .otherwise(F.aggregate(moments, start, step, lambda seen: seen["counted"])))


def first_deliveries(lines: DataFrame, counted: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """The deliveries among ``lines`` (``line``, ``arrived``) that count, parsed, given those ``counted`` before.

    The split index keeps the optimizer from moving the last filter into the parsing, which would then run twice.
    """
    texts = lines.groupBy("line").agg(F.sort_array(F.collect_set("arrived")).alias("_moments"))
    texts = texts.withColumn("line_sha256", F.sha2("line", 256))
    last = counted.groupBy("line_sha256").agg(F.max("arrived").alias("_last"))
    new = (texts.join(last, "line_sha256", "left")
           .select("line", "line_sha256", F.explode(counted_moments(F.col("_moments"), F.col("_last"), days)).alias("arrived")))
    parsed = ingest_transaction_log(new, keep=["arrived", "line_sha256"]).withColumn("_split", F.spark_partition_id())
    return parsed.where(F.coalesce(*TRANSACTION_KEYS).isNotNull() & (F.col("_split") >= 0)).drop("_split")


def start_first_deliveries(logs: DataFrame, table_path: str, checkpoint_path: str, days: int = REPEAT_DAYS,
                           available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Append the counted deliveries of a ``line, file, arrived`` stream, read in order of arrival, to ``table_path``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, (since, until) = batch.sparkSession, batch.agg(F.min("arrived"), F.max("arrived")).first()
        if since is None:
            return
        earliest = F.lit(since) - F.expr(f"INTERVAL '{days}' DAY")
        counted = _stored(spark, table_path).where(
            (F.col("arrived_on") >= F.date_sub(F.to_date(earliest), 1)) & (F.col("arrived") >= earliest) & (F.col("batch_id") < batch_id))
        (first_deliveries(batch, counted, days).withColumn("batch_id", F.lit(batch_id)).withColumn("arrived_on", F.to_date(F.lit(until)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "arrived_on").parquet(table_path))

    spark = logs.sparkSession
    spark.createDataFrame([], _SCHEMA).write.mode("append").parquet(table_path)  # so that the first batch finds a table
    writer = logs.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def _stored(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(table_path)


def read_first_deliveries(spark: SparkSession, table_path: str) -> DataFrame:
    """The table as it stands: the fields of each counted delivery and when it arrived."""
    return _stored(spark, table_path).select(*TRANSACTION_KEYS, "arrived")
