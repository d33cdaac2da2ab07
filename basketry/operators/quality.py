"""Data-quality counts of the sales and review logs: a load's defects and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.timestamps import repair_timestamp
from basketry.sources.logs import TRANSACTION_KEYS


def ingest_quality_report(raw_lines: DataFrame, raw_tx: DataFrame, repaired_tx: DataFrame,
                          review_lines: DataFrame, typed_reviews: DataFrame, tx: DataFrame) -> DataFrame:
    """One row of counts: broken lines, rejects, re-keyed sales, rolled hours, orphan and
    re-stored reviews, blank scores.

    ``typed_reviews`` are reviews typed but not yet re-stored (see
    :func:`basketry.operators.cleaning.type_reviews`). Re-keyed sales are
    counted without running the re-keying: every repaired row beyond the
    first of its id (NULL ids being one group) gets a new id. Each count is a
    one-row aggregate; the rows are put side by side with broadcast joins.
    """
    broken = F.lit(True)
    for k in TRANSACTION_KEYS:
        broken = broken & F.col(k).isNull()
    lines = raw_lines.agg(F.count(F.lit(1)).alias("raw_lines"))
    parsed = raw_tx.agg(F.count(F.when(broken, F.lit(1))).alias("broken_lines"))
    hour = F.split("time", ":").getItem(0).try_cast("int")
    good = F.col("tran_dt").isNotNull()
    repaired = repaired_tx.agg(
        F.count(F.when(~good, F.lit(1))).alias("rejected"),
        (F.count(F.when(good, F.lit(1))) - F.count_distinct(F.when(good, F.col("transaction_id")))
         - F.max(F.when(good & F.col("transaction_id").isNull(), F.lit(1)).otherwise(F.lit(0)))).alias("rekeyed"),
        F.count(F.when(good & (hour >= 24), F.lit(1))).alias("hour_rollover"))
    review_count = review_lines.agg(F.count(F.lit(1)).alias("review_lines"))
    sale_store = tx.where(F.col("transaction_id").isNotNull()).select("transaction_id", F.col("store_id").alias("_ts"))
    matched = (typed_reviews.where(F.col("transaction_id").isNotNull())
               .join(sale_store.withColumn("_hit", F.lit(1)), "transaction_id", "left"))
    review_stats = matched.agg(
        F.count(F.when(F.col("_hit").isNull(), F.lit(1))).alias("orphan_reviews"),
        F.count(F.when(F.col("_ts").isNotNull() & ~F.col("store_id").eqNullSafe(F.col("_ts")), F.lit(1)))
        .alias("store_overridden"))
    blanks = typed_reviews.agg(F.count(F.when(F.col("review_score").isNull(), F.lit(1))).alias("blank_scores"))
    out = lines
    for part in [parsed, repaired, review_count, review_stats, blanks]:
        out = out.crossJoin(F.broadcast(part))
    return out.select(*[F.col(c).cast("long") for c in
                        ["raw_lines", "broken_lines", "rejected", "rekeyed", "hour_rollover", "review_lines",
                         "orphan_reviews", "store_overridden", "blank_scores"]])


def late_arrival_report(raw_tx_with_arrival: DataFrame, week_days: int = 7) -> DataFrame:
    """Per sale month: repaired sales-log lines, those that arrived on a later day than
    the sale, those a week or more late, and the largest lag in days.

    ``raw_tx_with_arrival`` holds raw transactions with the log's ``arrived``
    instant. The arrival day is its UTC date, so the session time zone does
    not move it; the sale day is the repaired wall-clock date.
    """
    sale_time = repair_timestamp("date", "time")
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived") / 86400).cast("int"))
    dated = (raw_tx_with_arrival.select(sale_time.alias("_dt"), "arrived")
             .where(F.col("_dt").isNotNull())
             .select(F.year("_dt").alias("tran_year"), F.month("_dt").alias("tran_month"),
                     F.datediff(arrival_day, F.to_date("_dt")).alias("_lag")))
    return dated.groupBy("tran_year", "tran_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_lag") >= 1, F.lit(1))).alias("late_lines"),
        F.count(F.when(F.col("_lag") >= week_days, F.lit(1))).alias("week_late_lines"),
        F.max("_lag").cast("int").alias("max_lag_days"))
