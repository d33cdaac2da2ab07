"""Revenue that stems from log lines delivered more than once or from implausibly high prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.timestamps import calendar_columns
from basketry.operators.cleaning import dated_sales, repair_timestamps, type_transactions
from basketry.sources.logs import ingest_transaction_log

# A price is implausible above this many times the median price of its product.
OVERPRICED_TIMES = 50

# Prices are first counted in bands of 2^17 cents.
_BAND_BITS = 17


def delivered_sales(txn_log: DataFrame) -> DataFrame:
    """One row per distinct log line that is a sale, with the number of times it was delivered."""
    lines = txn_log.groupBy("line").agg(F.count(F.lit(1)).alias("deliveries"))
    raw = ingest_transaction_log(lines, keep=["deliveries"])
    sales = dated_sales(repair_timestamps(type_transactions(raw, keep=["deliveries"])))
    keys = calendar_columns("tran_dt")
    return sales.drop("date", "time").withColumns({k: keys[k] for k in ("tran_year", "tran_quarter")})


def twice_median_prices(sales: DataFrame) -> DataFrame:
    """Twice the median price of each ``product`` in cents, exactly: ``product``, ``twice_median``.

    Sales are counted per price, and prices per band. A product's bands are few however many sales it has; they tell
    in which of them the middle lies, and only the prices of those are put in order.
    """
    priced = (sales.where(F.col("product").isNotNull() & F.col("price").isNotNull())
              .groupBy("product", (F.col("price") * 100).cast("long").alias("cents")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("band", F.shiftright("cents", _BAND_BITS)))
    whole = Window.partitionBy("product")
    total = F.sum("n").over(whole)
    reached = F.sum("n").over(whole.orderBy("band"))
    bands = (priced.groupBy("product", "band").agg(F.sum("n").alias("n"))
             .select("product", "band", (reached - F.col("n")).alias("before"), reached.alias("reached"),
                     F.floor((total + 1) / 2).alias("low"), (F.floor(total / 2) + 1).alias("high"))
             .where((F.col("reached") >= F.col("low")) & (F.col("before") < F.col("high"))))
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy("product", "band").orderBy("cents"))
    ordered = priced.join(bands, ["product", "band"]).select("product", "cents", "n", "low", "high", up_to.alias("up_to"))

    def at(rank: str):
        return F.max(F.when((F.col("up_to") >= F.col(rank)) & (F.col("up_to") - F.col("n") < F.col(rank)), F.col("cents")))

    return ordered.groupBy("product").agg((at("low") + at("high")).alias("twice_median"))


def judge_sales(sales: DataFrame, times: int = OVERPRICED_TIMES) -> DataFrame:
    """The sales of :func:`delivered_sales` with ``overpriced``."""
    medians = twice_median_prices(sales)
    high = (F.col("twice_median") > 0) & (F.col("price") * 200 > F.col("twice_median") * times)
    return (sales.join(medians, "product", "left").withColumn("overpriced", F.coalesce(high, F.lit(False)))
            .drop("twice_median"))


def revenue_audit(judged: DataFrame) -> DataFrame:
    """Per quarter: revenue as reported, what repeats and overpriced sales add to it, and what is left without them."""
    price, again = F.coalesce("price", F.lit(0)), F.col("deliveries") - 1
    sums = judged.groupBy("tran_year", "tran_quarter").agg(
        F.sum(price * F.col("deliveries")).cast("decimal(18,2)").alias("sum_amount"),
        F.sum(again).alias("repeated_count"), F.sum(price * again).cast("decimal(18,2)").alias("repeated_amount"),
        F.count(F.when(F.col("overpriced"), 1)).alias("overpriced_count"),
        F.coalesce(F.sum(F.when(F.col("overpriced"), price)), F.lit(0)).cast("decimal(18,2)").alias("overpriced_amount"))
    net = F.col("sum_amount") - F.col("repeated_amount") - F.col("overpriced_amount")
    return sums.withColumn("net_amount", net.cast("decimal(18,2)"))


def questionable_sales(judged: DataFrame) -> DataFrame:
    """The sales behind :func:`revenue_audit`: those delivered more than once, and those overpriced."""
    return judged.where((F.col("deliveries") > 1) | F.col("overpriced"))
