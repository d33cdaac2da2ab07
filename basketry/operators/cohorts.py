"""Customers followed from the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import materialize


def customer_cohort_retention(tx: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: the customers won, and how many of them bought.

    Sales shrink to one row per customer and month before customers are followed, so neither a busy customer nor a
    repeated log line weighs more than another. Months without buyers of a cohort show 0.
    """
    month = F.col("tran_year") * 12 + F.col("tran_month") - 1
    active = tx.where(F.col("customer_id").isNotNull()).select("customer_id", month.alias("_month")).distinct()
    followed = active.withColumn("_cohort", F.min("_month").over(Window.partitionBy("customer_id")))
    # a row per pair of months at most, which the next steps read three times
    counts = materialize(followed.groupBy("_cohort", "_month").agg(F.count(F.lit(1)).alias("active_count")))
    sizes = counts.where("_cohort = _month").select("_cohort", F.col("active_count").alias("cohort_size"))
    last = counts.agg(F.max("_month").alias("_last"))
    grid = sizes.crossJoin(F.broadcast(last)).select("_cohort", "cohort_size", F.explode(F.sequence("_cohort", "_last")).alias("_month"))
    n = F.coalesce("active_count", F.lit(0)).cast("long")
    return grid.join(counts, ["_cohort", "_month"], "left").select(
        F.floor(F.col("_cohort") / 12).cast("int").alias("cohort_year"), (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
        (F.col("_month") - F.col("_cohort")).cast("int").alias("months_since"), "cohort_size", n.alias("active_count"),
        (n.cast("double") / F.col("cohort_size")).alias("retention"))
