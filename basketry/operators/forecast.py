"""Monthly revenue forecasts per store, with the last months forecast as well to show how far to trust them.

A store's forecast is its median month of the last year, times the season of the month, times the chain's yearly growth. Season and growth are medians
over all stores, so neither one store nor one mistyped price moves them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize

HORIZON = 3


def _median(column: str):
    return F.percentile_approx(column, 0.5, 10_000)


def forecast_months(months: DataFrame, cut: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``store_id``, ``month`` and ``forecast_amount`` of the ``horizon`` months from ``cut`` on.

    ``months`` has one row per store and month with its ``amount``, months without sales included; ``cut`` is one row with the month
    (``cut``) from which on nothing is looked at. Years are counted back from there. Less than a full year gives no season, less than two no growth.
    """
    known = (months.crossJoin(F.broadcast(cut)).where(F.col("month") < F.col("cut"))
             .withColumn("year_back", F.floor((F.col("cut") - 1 - F.col("month")) / 12)))
    whole = known.groupBy("year_back").agg(F.count_distinct("month").alias("_months")).where("_months = 12").select("year_back")
    levels = known.groupBy("store_id", "year_back").agg(F.median("amount").alias("level"))
    steady = levels.where("level > 0").join(F.broadcast(whole), "year_back")
    seasons = (known.join(steady, ["store_id", "year_back"])
               .select((F.col("month") % 12).alias("of_year"), (F.col("amount") / F.col("level")).alias("_share"))
               .groupBy("of_year").agg(_median("_share").alias("season")))
    before = steady.select("store_id", (F.col("year_back") - 1).alias("year_back"), F.col("level").alias("_before"))
    growth = (steady.join(before, ["store_id", "year_back"]).select((F.col("level") / F.col("_before")).alias("_step"))
              .agg(F.coalesce(_median("_step"), F.lit(1.0)).alias("growth")))
    ahead = (levels.where("year_back = 0").crossJoin(F.broadcast(cut)).crossJoin(F.broadcast(growth))
             .withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
             .withColumn("month", F.col("cut") + F.col("_ahead")).withColumn("of_year", F.col("month") % 12))
    # the median month of a year stands for its middle, six and a half months before the first one ahead
    amount = F.col("level") * F.coalesce("season", F.lit(1.0)) * F.pow("growth", (F.col("_ahead") + 6.5) / 12)
    return ahead.join(F.broadcast(seasons), "of_year", "left").select(
        "store_id", "month", F.greatest(amount, F.lit(0.0)).cast("decimal(18,2)").alias("forecast_amount"))


def store_revenue_forecast(tx: DataFrame, stores: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Actual and forecast revenue of each store for the last ``horizon`` months, and forecasts for as many more.

    The last months are forecast from the sales before them only. Stores that sold nothing before are left out. Sales are summed per
    store and month first; all that follows works on these sums.
    """
    month = F.col("tran_year") * 12 + F.col("tran_month") - 1
    sold = tx.groupBy("store_id", month.alias("month")).agg(F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(18,2)").alias("sold"))
    sold = materialize(sold)
    ends = sold.agg(F.min("month").alias("first"), (F.max("month") + 1).alias("end"))
    ends = ends.withColumn("test", F.col("end") - horizon)
    known = stores.where(F.col("store_id").isNotNull()).select("store_id").distinct()
    known = known.join(sold.crossJoin(F.broadcast(ends)).where("month < test").select("store_id").distinct(), "store_id", "left_semi")
    grid = known.crossJoin(F.broadcast(ends)).select("store_id", F.explode(F.sequence("first", F.col("end") - 1)).alias("month"))
    months = grid.join(sold, ["store_id", "month"], "left").select("store_id", "month", F.coalesce("sold", F.lit(0)).cast("decimal(18,2)").alias("sum_amount"))
    amounts = months.select("store_id", "month", F.col("sum_amount").cast("double").alias("amount"))
    forecasts = reduce(DataFrame.unionByName, [forecast_months(amounts, ends.select(F.col(c).alias("cut")), horizon) for c in ("test", "end")])
    return forecasts.join(months, ["store_id", "month"], "left").select(
        "store_id", F.floor(F.col("month") / 12).cast("int").alias("tran_year"), (F.col("month") % 12 + 1).cast("int").alias("tran_month"),
        "sum_amount", "forecast_amount")
