"""Report cuts: ranked lists and one-row KPI tables from the summaries.

Rankings are dense and descending, so ties share a rank and a "top n" can
hold more than n rows. Both rankers work on distinct values: a top n
broadcasts the n best values back to the rows, and the uncapped product
ranking numbers every distinct value in parallel, so no ranking funnels
the rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.numbering import number_in_order
from basketry.operators.summaries import calendar_spine

# Home market for the domestic / foreign split.
HOME_COUNTRY = "China"

# Countries counted by the customer KPI row, with their column names.
KPI_COUNTRIES = [("china_cnt", "China"), ("canada_cnt", "Canada"), ("usa_cnt", "United States")]

# Store ids whose names head the store-score KPI row.
KPI_STORE_IDS = [1, 2, 3]


def top_dense(df: DataFrame, value: str, n: int | None, rank_name: str = "rnk") -> DataFrame:
    """Rows whose dense rank by ``value`` (descending, NULL last) is at most ``n``.

    A dense rank depends only on the distinct values, so the top ``n``
    distinct values are found first (a partially aggregated distinct, then a
    per-partition top-n merge), ranked among themselves, and broadcast --
    ``n`` rows -- to mark the matching rows. However many rows tie, none of
    them has to pass through one task. Without ``n`` every row is ranked by
    :func:`dense_rank_desc`.
    """
    if n is None:
        return dense_rank_desc(df, value, rank_name)
    top_values = (df.select(F.col(value).alias("_v")).distinct()
                  .orderBy(F.col("_v").desc_nulls_last()).limit(n))
    ranked_values = top_values.select("_v", F.row_number().over(Window.orderBy(F.col("_v").desc_nulls_last()))
                                      .cast("int").alias(rank_name))
    return (df.join(F.broadcast(ranked_values), F.col(value).eqNullSafe(F.col("_v")))
            .drop("_v"))


def dense_rank_desc(df: DataFrame, value: str, rank_name: str = "rnk") -> DataFrame:
    """Dense rank of every row by ``value``, descending with NULL last, without a one-task window.

    The distinct values are numbered in parallel by :func:`number_in_order`
    and joined back, so the work is spread however many rows there are.
    """
    values = df.select(F.col(value).alias("_v")).distinct()
    numbered = number_in_order(values, [F.col("_v").desc_nulls_last()], "_r")
    joined = df.join(numbered, F.col(value).eqNullSafe(F.col("_v")))
    return joined.select(*df.columns, F.col("_r").cast("int").alias(rank_name))


def top_card_types(segments: DataFrame, n: int = 3) -> DataFrame:
    """The most-held card types, from the card-type grain (gid 6) of the segments."""
    cards = segments.where(F.col("gid") == 6).select("credit_type", "agg_cnt")
    return top_dense(cards, "agg_cnt", n).select("credit_type", "rnk")


def top_jobs(by_job: DataFrame, n: int = 5) -> DataFrame:
    """The most common job titles."""
    return top_dense(by_job, "job_cnt", n).select("job", "job_cnt", "rnk")


def quarterly_revenue(rollup: DataFrame) -> DataFrame:
    """Revenue per calendar quarter: the quarter grain (gid 15) of the time rollup."""
    return rollup.where(F.col("gid") == 15).select("tran_year", "tran_quarter", "sum_amount")


def quarterly_revenue_from_tx(tx: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Revenue per calendar quarter computed straight from the facts, zero for empty quarters."""
    cal = calendar if calendar is not None else calendar_spine(tx)
    quarters = cal.select("tran_year", "tran_quarter").distinct()
    sums = tx.groupBy("tran_year", "tran_quarter").agg(F.sum("price").alias("_s"))
    return (quarters.join(sums, ["tran_year", "tran_quarter"], "left")
            .select("tran_year", "tran_quarter", F.coalesce("_s", F.lit(0)).cast("decimal(18,2)").alias("sum_amount")))


def revenue_by_slot(rollup: DataFrame) -> DataFrame:
    """Revenue per three-hour slot summed across all days, from the slot grain (gid 0)."""
    return (rollup.where(F.col("gid") == 0).groupBy("tran_range")
            .agg(F.sum("sum_amount").cast("decimal(18,2)").alias("sum_amount")))


def top_customers_by_spend(totals: DataFrame, n: int = 10) -> DataFrame:
    """Highest lifetime spenders, from per-customer totals (gid 6 of the monthly spend)."""
    return top_dense(totals.where(F.col("gid") == 6), "sum_amount", n).select("customer_id", "sum_amount", "rnk")


def top_customers_by_count(totals: DataFrame, n: int = 10) -> DataFrame:
    """Customers with most purchases, from per-customer totals."""
    return top_dense(totals.where(F.col("gid") == 6), "tran_count", n).select("customer_id", "tran_count", "rnk")


def quarterly_unique_customers(rollup: DataFrame) -> DataFrame:
    """Distinct buyers per quarter (gid 3 of the buyer rollup), labelled like ``2018_1``."""
    return rollup.where(F.col("gid") == 3).select(
        F.concat_ws("_", F.col("tran_year").cast("string"), F.col("tran_quarter").cast("string")).alias("year_quarter"),
        "uq_customer_count")


def label_quarters(counts: DataFrame) -> DataFrame:
    """Per-quarter buyer counts labelled like ``2018_1``."""
    return counts.select(
        F.concat_ws("_", F.col("tran_year").cast("string"), F.col("tran_quarter").cast("string")).alias("year_quarter"),
        "uq_customer_count")


def product_revenue_rank(products: DataFrame) -> DataFrame:
    """Every product ranked by revenue (dense, descending, NULL revenue last)."""
    return dense_rank_desc(products.select("product", "sum_amount"), "sum_amount")


def top_stores(scores: DataFrame, stores: DataFrame, n: int = 3) -> DataFrame:
    """The best-scoring stores, ranked first and named afterwards."""
    ranked = top_dense(scores, "sale_factor", n)
    return ranked.join(stores.select("store_id", "store_name"), "store_id").select("store_name", "sale_factor", "rnk")


def store_month_over_month(month_sales: DataFrame, stores: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each store's revenue change from the previous calendar month on a full store x month grid.

    Series are computed once per store id on a grid of ids and calendar
    months (a list bounded by the date span, broadcast), then attached to
    every store row, so a repeated store row repeats its series. January of
    the grid's first year is dropped; labels read ``month/previous month``.
    """
    months = calendar.select("tran_year", "tran_month").distinct()
    first_year = months.agg(F.min("tran_year").alias("_first_year"))
    ids = stores.where(F.col("store_id").isNotNull()).select("store_id").distinct()
    grid = ids.crossJoin(F.broadcast(months))
    revenue = month_sales.where(F.col("store_id").isNotNull()).select("store_id", "tran_year", "tran_month",
                                                                        F.col("sum_amount").alias("_rev"))
    cells = grid.join(revenue, ["store_id", "tran_year", "tran_month"], "left")
    w = Window.partitionBy("store_id").orderBy("tran_year", "tran_month")
    series = (cells.withColumn("_prev", F.lag("_rev").over(w))
              .crossJoin(F.broadcast(first_year))
              .where(~((F.col("tran_year") == F.col("_first_year")) & (F.col("tran_month") == 1))))
    prev_month = F.when(F.col("tran_month") == 1, F.lit(12)).otherwise(F.col("tran_month") - 1)
    series = series.select(
        "store_id", "tran_year",
        F.concat_ws("/", F.col("tran_month").cast("string"), prev_month.cast("string")).alias("chain_name"),
        (F.col("_rev") - F.col("_prev")).cast("decimal(18,2)").alias("chain_value"))
    named = stores.where(F.col("store_id").isNotNull()).select("store_id", "store_name")
    return named.join(series, "store_id").select("store_name", "tran_year", "chain_name", "chain_value")


def country_revenue(by_country: DataFrame) -> DataFrame:
    """Revenue per buyer country."""
    return by_country.select("country", "sum_amount")


def customer_country_kpis(customers: DataFrame) -> DataFrame:
    """One row: customers with an id, and those in China, Canada and the United States."""
    known = customers.where(F.col("customer_id").isNotNull())
    return known.agg(F.count(F.lit(1)).alias("all_cnt"),
                     *[F.count(F.when(F.col("country") == c, F.lit(1))).alias(name) for name, c in KPI_COUNTRIES])


def store_score_kpis(top: DataFrame, stores: DataFrame, store_ids: list[int] = KPI_STORE_IDS) -> DataFrame:
    """One row with the summed top-store scores of the stores named like store ids 1, 2 and 3.

    A store outside the top list scores 0.
    """
    names = stores.where(F.col("store_id").isin(*store_ids)).agg(
        *[F.max(F.when(F.col("store_id") == i, F.col("store_name"))).alias(f"_name{k}")
          for k, i in enumerate(store_ids, 1)])
    joined = top.crossJoin(F.broadcast(names))
    return joined.agg(*[
        F.coalesce(F.sum(F.when(F.col("store_name") == F.col(f"_name{k}"), F.col("sale_factor"))),
                   F.lit(0)).cast("decimal(5,4)").alias(f"store{k}_sale_factor")
        for k in range(1, len(store_ids) + 1)])


def domestic_foreign_kpis(by_country: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """One row of totals split into the home country and the rest (NULL country counts as foreign)."""
    is_home = F.coalesce(F.col("country") == home, F.lit(False))

    def total(c, cond=None, kind="decimal(18,2)"):
        v = F.col(c) if cond is None else F.when(cond, F.col(c))
        return F.coalesce(F.sum(v), F.lit(0)).cast(kind)

    return by_country.agg(
        total("sum_amount").alias("all_amount"),
        total("tran_count", kind="long").alias("all_count"),
        total("sum_amount", is_home).alias("domestic_amount"),
        total("tran_count", is_home, "long").alias("domestic_count"),
        total("uq_customer_count", is_home, "long").alias("domestic_uq_customer_count"),
        total("sum_amount", ~is_home).alias("foreign_amount"),
        total("tran_count", ~is_home, "long").alias("foreign_count"),
        total("uq_customer_count", ~is_home, "long").alias("foreign_uq_customer_count"),
    )


def gender_kpis(segments: DataFrame) -> DataFrame:
    """One row: male and female customer counts from the country x gender grain (gid 1)."""
    rows = segments.where(F.col("gid") == 1)
    return rows.agg(
        F.coalesce(F.sum(F.when(F.col("gender") == "Male", F.col("agg_cnt"))), F.lit(0)).cast("long")
        .alias("male_customer_count"),
        F.coalesce(F.sum(F.when(F.col("gender") == "Female", F.col("agg_cnt"))), F.lit(0)).cast("long")
        .alias("female_customer_count"))

