"""Refresh the clean layer from newly landed log files only.

A load ledger in the clean database records which arrivals have been
loaded: a log file may grow, so each is a file and the time at which lines of it landed. A
refresh reads only lines of arrivals missing from it, cleans them,
and appends the results:

* sales are typed and repaired; unrepairable ones are appended to the
  rejects table; the rest are re-keyed against the published facts, so an
  id already published stays with its sale and every new duplicate gets an
  id above the published maximum, then appended to the partitioned fact
  table (only the touched month partitions receive files);
* new reviews are re-stored against all facts and their missing scores take
  the mean of every real score loaded so far, kept as a running sum and
  count, so earlier reviews are not rewritten.

The first refresh of an empty clean layer equals a full build. Appends are
not atomic across tables: the ledger is written last, and a refresh that
stopped before it should be followed by a full :func:`build_clean_layer`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.parsing import mean_half_up
from basketry.operators import cleaning
from basketry.plans.layers import DEFAULT, MANIFEST_SCHEMA, PERIOD_KEYS, Warehouse
from basketry.session import materialize, store
from basketry.sources.catalog import ensure_database, publish_partitioned, publish_table, read_table
from basketry.sources.logs import ingest_review_log, ingest_transaction_log
from basketry.sources.tables import read_source

LEDGER = "load_ledger"
SCORE_STATS = "review_score_stats"


def _exists(spark: SparkSession, database: str, name: str) -> bool:
    return spark.catalog.tableExists(f"`{database}`.`{name}`")


def _append(df: DataFrame, database: str, name: str, partition_by: list[str] | None = None) -> None:
    spark = df.sparkSession
    if not _exists(spark, database, name):
        if partition_by:
            publish_partitioned(df, database, name, partition_by)
        else:
            publish_table(df, database, name)
        return
    columns = read_table(spark, database, name).columns
    df.select(*columns).write.insertInto(f"`{database}`.`{name}`")


def _new_lines(spark: SparkSession, log: DataFrame, source: str, wh: Warehouse) -> DataFrame:
    if not _exists(spark, wh.clean, LEDGER):
        return log
    loaded = read_table(spark, wh.clean, LEDGER).where(F.col("source") == source).select("file", "arrived")
    return log.join(loaded, ["file", "arrived"], "left_anti")


def incremental_clean_refresh(spark: SparkSession, source_dir: str, wh: Warehouse = DEFAULT) -> DataFrame:
    """Load the arrivals not yet in the ledger into the clean layer; return rows added per table."""
    ensure_database(spark, wh.clean)
    arrival = ["file", "arrived"]
    # Each new line is parsed once; the ledger takes its arrivals from the same copies.
    new_txn = ingest_transaction_log(_new_lines(spark, read_source(spark, source_dir, "txn_log"), "txn_log", wh), keep=arrival)
    loaded_txn = store(cleaning.repair_timestamps(cleaning.type_transactions(new_txn, keep=arrival)))
    loaded_reviews = store(ingest_review_log(_new_lines(spark, read_source(spark, source_dir, "review_log"), "review_log", wh), keep=arrival))

    repaired = loaded_txn.drop(*arrival)
    published = read_table(spark, wh.clean, "transaction") if _exists(spark, wh.clean, "transaction") else None
    new_tx = store(cleaning.add_calendar_keys(cleaning.rekey_duplicates(repaired, taken=published, stored=True)))
    new_rejects = store(cleaning.transaction_rejects(repaired))
    _append(new_rejects, wh.clean, "transaction_rejects")
    _append(new_tx, wh.clean, "transaction", PERIOD_KEYS)

    facts = read_table(spark, wh.clean, "transaction")
    reconciled = store(cleaning.reconcile_review_stores(loaded_reviews.drop(*arrival), facts))
    batch_stats = reconciled.agg(F.coalesce(F.sum("review_score"), F.lit(0)).cast("decimal(20,2)").alias("total"),
                                 F.count("review_score").alias("scored"))
    if _exists(spark, wh.clean, SCORE_STATS):
        stats = read_table(spark, wh.clean, SCORE_STATS).unionByName(batch_stats)
    else:
        stats = batch_stats
    stats = materialize(stats.agg(F.sum("total").cast("decimal(20,2)").alias("total"),
                                  F.sum("scored").cast("long").alias("scored")))
    mean = stats.select(mean_half_up(F.col("total"), F.col("scored"), 2, 3).alias("_mean"))
    new_reviews = (reconciled.crossJoin(F.broadcast(mean))
                   .select("transaction_id", "store_id",
                           F.coalesce("review_score", "_mean").cast("decimal(3,2)").alias("review_score")))
    _append(new_reviews, wh.clean, "review")
    publish_table(stats, wh.clean, SCORE_STATS)

    files = (loaded_txn.select(*arrival).distinct().withColumn("source", F.lit("txn_log"))
             .unionByName(loaded_reviews.select(*arrival).distinct().withColumn("source", F.lit("review_log"))))
    _append(files, wh.clean, LEDGER)
    rows = [("transaction", new_tx.count()), ("transaction_rejects", new_rejects.count()),
            ("review", reconciled.count())]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)
