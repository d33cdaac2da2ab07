"""How likely each customer is to buy again soon, with the last days estimated as well to show how far to trust it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize

PERIOD_DAYS = 90
#: Periods that make a year: as many are learned from, so that every season has its share.
YEAR_PERIODS = 4
#: A group of customers counts as much as this many customers of the wider group it belongs to.
PRIOR_CUSTOMERS = 20


def customer_standings(days: DataFrame, last_day: DataFrame, cuts: int, period_days: int = PERIOD_DAYS) -> DataFrame:
    """How each customer stood ``cut`` periods before the end, for each ``cut`` below ``cuts`` that follows a purchase.

    ``days`` has one row per customer and day with its ``sales``; ``last_day`` is one row with the last day that counts (``last_day``).
    ``level`` grows with the logarithm of the purchases in the year before the cut, ``pause`` is the number of whole periods since the
    last one, up to a year, and ``returned`` tells whether the customer bought in the period that follows the cut.
    """
    period = F.floor(F.datediff("last_day", "day") / period_days)
    sold = days.crossJoin(F.broadcast(last_day)).groupBy("customer_id", period.alias("period")).agg(F.sum("sales").alias("sales"))
    # a period is the past of every cut up to its own number, and what followed the next one
    seen = sold.withColumn("cut", F.explode(F.sequence(F.lit(0), F.least(F.col("period") + 1, F.lit(cuts - 1)))))
    back = F.col("period") - F.col("cut")
    standings = seen.groupBy("customer_id", "cut").agg(
        F.coalesce(F.sum(F.when(back.between(0, YEAR_PERIODS - 1), F.col("sales"))), F.lit(0)).alias("_bought"),
        F.min(F.when(back >= 0, back)).alias("_pause"),
        F.max(back == -1).alias("returned"))
    return standings.where("_pause is not null").select(
        "customer_id", "cut", F.floor(4 * F.log2(F.col("_bought") + 1)).alias("level"),
        F.least("_pause", F.lit(YEAR_PERIODS)).alias("pause"), "returned")


def _drawn_to(wider: Column, returned: str, customers: str) -> Column:
    """The share that returned, drawn towards that of a wider group the fewer customers it rests on."""
    return ((F.coalesce(returned, F.lit(0)) + PRIOR_CUSTOMERS * wider) / (F.coalesce(customers, F.lit(0)) + PRIOR_CUSTOMERS))


def return_probability(past: DataFrame, now: DataFrame) -> DataFrame:
    """``customer_id`` and ``probability`` for each row of ``now``: the share of customers who stood alike in ``past`` and returned.

    Shares are made of whole counts, so they don't depend on the order of rows. Without any past the probability is a half. The tables of
    shares grow with the logarithm of a customer's purchases, so they are small at any size of the data.
    """
    def share(keys: list[str], tag: str) -> DataFrame:
        return F.broadcast(past.groupBy(*keys).agg(F.count_if("returned").alias(f"_returned_{tag}"), F.count(F.lit(1)).alias(f"_customers_{tag}")))

    known = now.join(share(["level", "pause"], "alike"), ["level", "pause"], "left").join(share(["level"], "level"), "level", "left")
    known = known.crossJoin(share([], "all"))
    overall = F.coalesce(F.try_divide(F.col("_returned_all"), F.col("_customers_all")), F.lit(0.5))
    level = _drawn_to(overall, "_returned_level", "_customers_level")
    return known.select("customer_id", _drawn_to(level, "_returned_alike", "_customers_alike").alias("probability"))


def customer_return_forecast(tx: DataFrame, customers: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Per known buyer: whether they ``returned`` in the last 90 days, the probability of that, and that of the next 90 days.

    ``test_probability`` rests on sales before the last 90 days only; it and ``returned`` are NULL for customers without such sales. Sales
    without a customer count for the last day alone. Sales are summed per customer and day in one pass; all that follows works on these sums.
    """
    days = materialize(tx.groupBy("customer_id", F.to_date("tran_dt").alias("day")).agg(F.count(F.lit(1)).alias("sales")))
    ids = customers.where("customer_id is not null").select("customer_id").distinct()
    last_day = days.agg(F.max("day").alias("last_day"))
    standings = materialize(customer_standings(days.join(ids, "customer_id", "left_semi"), last_day, YEAR_PERIODS + 2, period_days))

    def estimate(cut: int, name: str) -> DataFrame:
        past = standings.where(F.col("cut").between(cut + 1, cut + YEAR_PERIODS))
        return return_probability(past, standings.where(F.col("cut") == cut)).withColumnRenamed("probability", name)

    tested = standings.where("cut = 1").select("customer_id", "returned").join(estimate(1, "test_probability"), "customer_id")
    return (estimate(0, "next_probability").join(tested, "customer_id", "left")
            .select("customer_id", "returned", "test_probability", "next_probability"))
