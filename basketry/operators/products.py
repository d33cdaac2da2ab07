"""The product dimension, gathered from what the tills wrote, and products that share buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize

_SPACE = " \t\n\r"

# Share of all buyers, in percent, that two products must have in common.
AFFINITY_PERCENT = 1


def tidy(text: Column | str) -> Column:
    """Text without outer white space and with one space for each inner run of it."""
    return F.regexp_replace(F.btrim(text, F.lit(_SPACE)), f"[{_SPACE}]+", " ")


def product_spellings(tx: DataFrame) -> DataFrame:
    """Each product text as the tills wrote it (``spelling``) with its ``product``, sales and revenue.

    Spellings that differ only in letter case or white space are one product. It goes by its most frequent tidied text, the
    first in code-point order among equals. Sales are counted per spelling before anything else, so a product with a
    large share of all sales is no larger here than any other.
    """
    counted = (tx.where(F.col("product").isNotNull()).groupBy(F.col("product").alias("spelling"))
               .agg(F.count(F.lit(1)).alias("tran_count"), F.sum("price").alias("_sum"))
               .withColumn("_tidy", tidy("spelling")).where(F.col("_tidy") != ""))
    counted = materialize(counted)  # a row per spelling, read twice below
    forms = counted.groupBy(F.lower("_tidy").alias("_key"), "_tidy").agg(F.sum("tran_count").alias("_n"))
    names = forms.groupBy("_key").agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col("_tidy").alias("text"))).alias("_best"))
    return (counted.join(names, F.lower("_tidy") == F.col("_key"))
            .select("spelling", F.col("_best.text").alias("product"), "tran_count", F.col("_sum").cast("decimal(18,2)").alias("sum_amount")))


def product_master(spellings: DataFrame) -> DataFrame:
    """One row per product: its number of spellings, sales and revenue (NULL when no sale had a price)."""
    return spellings.groupBy("product").agg(
        F.count(F.lit(1)).alias("spelling_count"), F.sum("tran_count").alias("tran_count"),
        F.sum("sum_amount").cast("decimal(18,2)").alias("sum_amount"))


def product_affinity(tx: DataFrame, spellings: DataFrame, percent: int = AFFINITY_PERCENT) -> DataFrame:
    """Pairs of products that at least ``percent`` of all buyers have both bought, with their lift.

    A pair has no more buyers than either product, so products bought by fewer are left out before any pair is
    formed. What remains of a customer's purchases is then at most one entry per frequent product, whatever the number of sales.
    """
    bought = (tx.where(F.col("customer_id").isNotNull() & F.col("product").isNotNull())
              .select("customer_id", F.col("product").alias("spelling")).distinct()
              .join(spellings.select("spelling", "product"), "spelling").select("customer_id", "product").distinct())
    bought = materialize(bought)
    everyone = bought.agg(F.count_distinct("customer_id").alias("_all"))
    frequent = (bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers")).crossJoin(F.broadcast(everyone))
                .where(F.col("buyers") * 100 >= F.col("_all") * percent))
    baskets = (bought.join(frequent.select("product"), "product").groupBy("customer_id")
               .agg(F.array_sort(F.collect_list("product")).alias("_items")))
    first = baskets.select("_items", F.posexplode("_items").alias("_at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias("product_b"))
    common = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("common_buyers"))
    a = frequent.select(F.col("product").alias("product_a"), F.col("buyers").alias("buyers_a"), "_all")
    b = frequent.select(F.col("product").alias("product_b"), F.col("buyers").alias("buyers_b"))
    lift = F.col("common_buyers").cast("double") * F.col("_all") / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return (common.join(a, "product_a").where(F.col("common_buyers") * 100 >= F.col("_all") * percent).join(b, "product_b")
            .select("product_a", "product_b", "common_buyers", "buyers_a", "buyers_b", lift.alias("lift")))
