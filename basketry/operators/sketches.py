"""Estimates for logs too large for exact distinct sets.

Distinct buyers are estimated with Spark's HyperLogLog++ aggregate, whose
per-group state is a fixed-size sketch merged across tasks, so memory stays
flat however many buyers a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.summaries import WEEK_KEYS

# Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.01

# Base-2 logarithm of the buckets of a full per-product sketch: a standard error of 0.7%.
REACH_SKETCH_SIZE = 14

# Share of all sales above which a product is a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def approx_unique_customers_rollup(tx: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct buyers per week, month, quarter, year and overall (gid 0, 1, 3, 7, 15)."""
    return (tx.rollup(*WEEK_KEYS)
            .agg(F.approx_count_distinct("customer_id", rsd).alias("uq_customer_count"),
                 F.grouping_id(*WEEK_KEYS).alias("gid"))
            .select(*WEEK_KEYS, "uq_customer_count", F.col("gid").cast("long")))


def approx_store_product_reach(tx: DataFrame, size: int = REACH_SKETCH_SIZE) -> DataFrame:
    """Estimated distinct buyers per store and product; exactly 0 when a group has no known buyer.

    Most groups have few buyers, and these sketches start as short lists, exact and small.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", size))
    return tx.groupBy("store_id", "product").agg(F.coalesce(estimate, F.lit(0)).alias("uq_customer_cnt"))


def heavy_hitter_products(tx: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products with at least ``share`` of all sales, with their sale counts.

    Counts per product are aggregated partially on every task, so the
    shuffle carries one row per product and task; the threshold comes from
    a one-row total that is broadcast. The counts are exact, which is
    within any error bound an estimate would be allowed.
    """
    total = tx.agg(F.count(F.lit(1)).alias("_n"))
    counts = (tx.where(F.col("product").isNotNull()).groupBy("product")
              .agg(F.count(F.lit(1)).alias("tran_count")))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("tran_count") >= F.lit(share) * F.col("_n"))
            .select("product", "tran_count"))
