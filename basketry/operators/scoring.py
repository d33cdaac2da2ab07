"""Store performance and customer loyalty scores.

Both scores are weighted sums of features, each divided by its maximum over
the scored entities. Maxima come from a one-row aggregate that is
broadcast, so no step funnels the scored rows through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.parsing import mean_half_up
from basketry.operators.membership import probable_members

# Store score weights: revenue, distinct buyers, mean weekly buyers,
# mean monthly new customers, mean review score, weeks in the weekly top three.
STORE_SCORE_WEIGHTS = {
    "revenue": 0.1,
    "buyers": 0.1,
    "week_avg_uq_cnt": 0.1,
    "avg_month_add_customer_cnt": 0.3,
    "avg_review_score": 0.1,
    "week_top3_count": 0.3,
}

# Loyalty weights: lifetime, mean monthly, 90-day and 21-day amount and count.
LOYALTY_WEIGHTS = {
    "sum_amount": 0.07,
    "tran_count": 0.07,
    "month_avg_amount": 0.08,
    "month_avg_count": 0.08,
    "sum_amount_recent_3_month": 0.15,
    "sum_count_recent_3_month": 0.15,
    "sum_amount_recent_3_week": 0.20,
    "sum_count_recent_3_week": 0.20,
}

RECENT_MONTH_DAYS = 90
RECENT_WEEK_DAYS = 21


def round_double_half_up(x: Column, places: int = 4) -> Column:
    """Round a double half up as ``floor(x * 10^places + 0.5) / 10^places``."""
    scale = float(10 ** places)
    return F.floor(x * scale + 0.5) / scale


def store_review_mean(reviews: DataFrame) -> DataFrame:
    """Mean review score per store, imputed scores included, as a double."""
    return reviews.groupBy("store_id").agg(
        F.try_divide(F.sum("review_score").cast("double"), F.count("review_score").cast("double"))
        .alias("avg_review_score"))


def store_weekly_buyers(tx: DataFrame) -> DataFrame:
    """Mean number of distinct buyers over the weeks in which the store sold."""
    weekly = (tx.groupBy("store_id", "tran_year", "tran_month", "tran_month_week")
              .agg(F.count_distinct("customer_id").alias("_buyers")))
    return weekly.groupBy("store_id").agg(F.avg("_buyers").cast("double").alias("week_avg_uq_cnt"))


def store_weekly_top3(tx: DataFrame, n: int = 3) -> DataFrame:
    """Number of weeks in which the store's revenue had dense rank <= n.

    The ranking window is partitioned by week, so each window partition
    holds at most one row per store.
    """
    weekly = (tx.groupBy("store_id", "tran_year", "tran_month", "tran_month_week")
              .agg(F.sum("price").alias("_rev")))
    w = Window.partitionBy("tran_year", "tran_month", "tran_month_week").orderBy(F.col("_rev").desc_nulls_last())
    ranked = weekly.withColumn("_rnk", F.dense_rank().over(w)).where(F.col("_rnk") <= n)
    return ranked.groupBy("store_id").agg(F.count(F.lit(1)).alias("week_top3_count"))


def store_new_customers(tx: DataFrame) -> DataFrame:
    """Mean number of customers per month whose first purchase anywhere was in the store.

    A customer's first purchase is a ``min(struct)`` aggregate -- partial on
    every task, so a customer with a large share of the sales costs nothing extra.
    """
    first = (tx.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.min(F.struct("tran_dt", "transaction_id", "store_id", "tran_year", "tran_month")).alias("_f")))
    monthly = (first.groupBy(F.col("_f.store_id").alias("store_id"), F.col("_f.tran_year").alias("y"),
                             F.col("_f.tran_month").alias("m"))
               .agg(F.count(F.lit(1)).alias("_new")))
    return monthly.groupBy("store_id").agg(F.avg("_new").cast("double").alias("avg_month_add_customer_cnt"))


def store_customer_churn(tx: DataFrame) -> DataFrame:
    """Per store and quarter: customers who bought there, and how many came back the next quarter.

    A customer active in a store in one calendar quarter is retained when
    they buy in the same store in the following quarter, else churned. The
    last quarter with any sale has no following quarter and is left out.

    Each sale stands for its own quarter and, shifted back by one, for the
    quarter before; one aggregation over (store, customer, quarter) then
    marks both facts. It combines on every task, so it shuffles at most
    two rows per pair and quarter, and no join or one-task step is needed.
    """
    quarter_index = F.col("tran_year") * 4 + F.col("tran_quarter") - 1
    keyed = (tx.where(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull()
                      & F.col("tran_year").isNotNull() & F.col("tran_quarter").isNotNull())
             .select("store_id", "customer_id", quarter_index.alias("_q")))
    marks = keyed.select("store_id", "customer_id",
                         F.explode(F.array(F.struct(F.col("_q").alias("q"), F.lit(1).alias("self")),
                                           F.struct((F.col("_q") - 1).alias("q"), F.lit(0).alias("self"))))
                         .alias("_m"))
    pairs = (marks.groupBy("store_id", "customer_id", F.col("_m.q").alias("_q"))
             .agg(F.max("_m.self").alias("_active"), F.min("_m.self").alias("_back")))
    last = keyed.agg(F.max("_q").alias("_last"))
    active = (pairs.where(F.col("_active") == 1).crossJoin(F.broadcast(last))
              .where(F.col("_q") < F.col("_last")))
    counts = active.groupBy("store_id", "_q").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(F.col("_back") == 0, True)).alias("retained_customers"))
    churned = F.col("active_customers") - F.col("retained_customers")
    return counts.select(
        "store_id",
        F.floor(F.col("_q") / 4).cast("int").alias("tran_year"),
        (F.col("_q") % 4 + 1).cast("int").alias("tran_quarter"),
        "active_customers",
        "retained_customers",
        churned.alias("churned_customers"),
        round_double_half_up(churned.cast("double") / F.col("active_customers")).alias("churn_rate"),
    )


def _weighted_score(features: DataFrame, weights: dict[str, float], round_each: bool) -> Column:
    """Sum of ``weight * feature / max(feature)``; expects ``_max_<feature>`` columns."""
    total = None
    for name, weight in weights.items():
        mx = F.col(f"_max_{name}").cast("double")
        term = F.when(mx != 0, F.lit(weight) * F.col(name).cast("double") / mx)
        if round_each:
            term = round_double_half_up(term)
        total = term if total is None else total + term
    return total


def _with_maxima(features: DataFrame, names: list[str]) -> DataFrame:
    maxima = features.agg(*[F.max(n).alias(f"_max_{n}") for n in names])
    return features.crossJoin(F.broadcast(maxima))


def store_score(tx: DataFrame, reviews: DataFrame, weights: dict[str, float] = STORE_SCORE_WEIGHTS) -> DataFrame:
    """Weighted store performance score from six features.

    Only stores present in all six feature sets are scored; each term is
    rounded half up to four places before the terms are added.
    """
    base = tx.groupBy("store_id").agg(F.sum("price").alias("revenue"),
                                      F.count_distinct("customer_id").alias("buyers"))
    return score_from_features([base, store_weekly_buyers(tx), store_new_customers(tx), store_review_mean(reviews), store_weekly_top3(tx)], weights)


def score_from_features(tables: list[DataFrame], weights: dict[str, float] = STORE_SCORE_WEIGHTS) -> DataFrame:
    """The score of :func:`store_score` from tables that hold its six features per store, such as published summaries."""
    features = tables[0].where(F.col("store_id").isNotNull())
    for table in tables[1:]:
        features = features.join(table, "store_id")
    scored = _with_maxima(features, list(weights))
    score = round_double_half_up(_weighted_score(scored, weights, round_each=True))
    return scored.select("store_id", score.cast("decimal(5,4)").alias("sale_factor"))


def store_customer_monthly(tx: DataFrame) -> DataFrame:
    """Mean monthly spend and purchase count per store and customer, over their active months.

    Sales are dealt by store and customer once, which serves the sums per month and those per pair.
    """
    sold = tx.select("store_id", "customer_id", "tran_year", "tran_month", "price", "transaction_id").repartition("store_id", "customer_id")
    monthly = (sold.groupBy("store_id", "customer_id", "tran_year", "tran_month")
               .agg(F.sum("price").alias("_sum"), F.count("transaction_id").alias("_ids")))
    per_pair = monthly.groupBy("store_id", "customer_id").agg(
        F.sum("_sum").alias("_sum"), F.count("_sum").alias("_sum_months"),
        F.sum("_ids").alias("_ids"), F.count("_ids").alias("_months"))
    return per_pair.select("store_id", "customer_id",
                           mean_half_up(F.col("_sum"), F.col("_sum_months")).alias("month_avg_amount"),
                           mean_half_up(F.col("_ids"), F.col("_months")).alias("month_avg_count"))


def latest_sale_date(tx: DataFrame) -> DataFrame:
    """One row: the calendar date of the latest sale."""
    return tx.agg(F.to_date(F.max("tran_dt")).alias("_latest"))


def _with_recency(tx: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Sales with ``_age``: calendar days from the sale date to the latest sale date."""
    latest = latest if latest is not None else latest_sale_date(tx)
    return tx.crossJoin(F.broadcast(latest)).withColumn("_age", F.datediff("_latest", F.to_date("tran_dt")))


def store_customer_recency(tx: DataFrame, month_days: int = RECENT_MONTH_DAYS,
                           week_days: int = RECENT_WEEK_DAYS, latest: DataFrame | None = None) -> DataFrame:
    """Spend and purchase count per store and customer within 90 and 21 days of the latest sale.

    ``latest`` (one row, see :func:`latest_sale_date`) defaults to the latest
    sale of ``tx``. Older sales are filtered out before the aggregation.
    """
    recent = _with_recency(tx, latest).where(F.col("_age") <= month_days)
    in_week = F.col("_age") <= week_days
    return recent.groupBy("store_id", "customer_id").agg(
        F.sum("price").cast("decimal(18,2)").alias("sum_amount_recent_3_month"),
        F.count("transaction_id").alias("sum_count_recent_3_month"),
        F.coalesce(F.sum(F.when(in_week, F.col("price"))), F.lit(0)).cast("decimal(18,2)")
        .alias("sum_amount_recent_3_week"),
        F.count(F.when(in_week, F.col("transaction_id"))).alias("sum_count_recent_3_week"),
    )


def loyalty_score(tx: DataFrame, weights: dict[str, float] = LOYALTY_WEIGHTS,
                  week_days: int = RECENT_WEEK_DAYS) -> DataFrame:
    """Weighted loyalty of each customer to each store bought from within the last 21 days.

    Sales of pairs without a recent one are left out beforehand as far as hash values tell. The others are summed per store, customer and month in one pass, with what falls into the recent days beside the whole; every feature of a pair comes
    from these sums. The weighted sum is rounded once, half up, to four places.
    """
    dated = _with_recency(tx.where(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull()), latest_sale_date(tx))
    dated = probable_members(dated, dated.where(F.col("_age") <= week_days), ["store_id", "customer_id"])

    def within(days: int, column: str) -> Column:
        return F.when(F.col("_age") <= days, F.col(column))

    monthly = dated.groupBy("store_id", "customer_id", "tran_year", "tran_month").agg(
        F.sum("price").alias("_sum"), F.count("transaction_id").alias("_ids"), F.min("_age").alias("_age"),
        F.sum(within(RECENT_MONTH_DAYS, "price")).alias("_sum_month"), F.count(within(RECENT_MONTH_DAYS, "transaction_id")).alias("_ids_month"),
        F.sum(within(week_days, "price")).alias("_sum_week"), F.count(within(week_days, "transaction_id")).alias("_ids_week"))
    pairs = monthly.groupBy("store_id", "customer_id").agg(
        F.sum("_sum").alias("sum_amount"), F.sum("_ids").alias("tran_count"),
        mean_half_up(F.sum("_sum"), F.count("_sum")).alias("month_avg_amount"), mean_half_up(F.sum("_ids"), F.count("_ids")).alias("month_avg_count"),
        F.sum("_sum_month").alias("sum_amount_recent_3_month"), F.sum("_ids_month").alias("sum_count_recent_3_month"),
        F.coalesce(F.sum("_sum_week"), F.lit(0)).alias("sum_amount_recent_3_week"), F.sum("_ids_week").alias("sum_count_recent_3_week"),
        F.min("_age").alias("_age"))
    features = pairs.where(F.col("_age") <= week_days)
    scored = _with_maxima(features, list(weights))
    score = round_double_half_up(_weighted_score(scored, weights, round_each=False))
    return scored.select("store_id", "customer_id", score.cast("decimal(5,4)").alias("faith_factor"))
