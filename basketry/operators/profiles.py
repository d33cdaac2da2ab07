"""Per-entity profiles: one row per customer and one per store row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.summaries import store_buyers, store_sales


def customer_profile(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime spend, purchases, first and last purchase and stores visited per known customer.

    Customers without sales appear with zeros and NULL times; sales to
    unknown ids do not appear.
    """
    per_customer = (tx.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.sum("price").alias("_sum"), F.count(F.lit(1)).alias("_rows"),
                         F.min("tran_dt").alias("first_tran_dt"), F.max("tran_dt").alias("last_tran_dt"),
                         F.count_distinct("store_id").alias("_stores")))
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return known.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("_sum", F.lit(0)).cast("decimal(18,2)").alias("sum_amount"),
        F.coalesce("_rows", F.lit(0)).cast("long").alias("tran_count"),
        "first_tran_dt", "last_tran_dt",
        F.coalesce("_stores", F.lit(0)).cast("long").alias("store_count"))


def store_scorecard(stores: DataFrame, tx: DataFrame, review_means: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per store row with an id: name, head count, sales, revenue, buyers, review mean and score.

    Every input is already one row per store id, so the joins stay small.
    """
    sales = store_sales(tx).where(F.col("store_id").isNotNull())
    buyers = store_buyers(tx).where(F.col("store_id").isNotNull())
    base = stores.where(F.col("store_id").isNotNull()).select("store_id", "store_name", "employee_number")
    joined = (base.join(sales, "store_id", "left").join(buyers, "store_id", "left")
              .join(review_means.where(F.col("store_id").isNotNull()), "store_id", "left")
              .join(scores, "store_id", "left"))
    return joined.select(
        "store_id", "store_name", "employee_number",
        F.coalesce("tran_count", F.lit(0)).cast("long").alias("tran_count"),
        "sum_amount",
        F.coalesce("uq_customer_count", F.lit(0)).cast("long").alias("uq_customer_count"),
        "avg_review_score", "sale_factor")
