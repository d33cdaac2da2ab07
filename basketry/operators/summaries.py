"""The summary layer: customer segments, gap-filled time rollups and store summaries.

Every function takes clean relations (``tx``, ``customers``, ``stores``,
``calendar``) and returns a lazy DataFrame. Facts are aggregated to the
coarsest grain the result needs before any join, expansion or grid, so the
large side of every shuffle is already partially aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.parsing import mean_half_up
from basketry.functions.timestamps import calendar_columns

CALENDAR_KEYS = ["tran_year", "tran_quarter", "tran_month", "tran_month_week", "tran_day", "tran_range"]
WEEK_KEYS = ["tran_year", "tran_quarter", "tran_month", "tran_month_week"]
SLOTS_PER_DAY = 8


def _amount(c: Column) -> Column:
    return c.cast("decimal(18,2)")


# ------------------------------------------------------------------ customers

def customer_segments(customers: DataFrame) -> DataFrame:
    """Customer counts by card type (gid 6), country x gender (gid 1) and all three (gid 0).

    ``gid`` is Spark's grouping id over (country, gender, credit_type): the
    first column is the highest bit and a set bit means "aggregated away".
    """
    keys = ["country", "gender", "credit_type"]
    return (customers.groupingSets([keys, ["country", "gender"], ["credit_type"]], *keys)
            .agg(F.count("customer_id").alias("agg_cnt"), F.grouping_id(*keys).alias("gid"))
            .select(F.col("gid").cast("long"), *keys, "agg_cnt"))


def customers_by_job(customers: DataFrame) -> DataFrame:
    """Customers with an id, per job title."""
    return customers.groupBy("job").agg(F.count("customer_id").alias("job_cnt"))


def customers_by_email_domain(customers: DataFrame) -> DataFrame:
    """Customers with an id, per mail domain."""
    return customers.groupBy("email").agg(F.count("customer_id").alias("email_cnt"))


# ------------------------------------------------------------------ calendar

def calendar_between(bounds: DataFrame, first: str = "first_date", last: str = "last_date") -> DataFrame:
    """Every slot of every date from ``first`` to ``last`` inclusive, as calendar keys.

    ``bounds`` holds one row. The spine grows with the date span, eight rows
    per day, never with the number of sales.
    """
    days = bounds.select(F.explode(F.sequence(F.col(first), F.col(last), F.expr("INTERVAL 1 DAY"))).alias("_d"))
    slots = days.select("_d", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))).alias("_s"))
    start = F.make_timestamp_ntz(F.year("_d"), F.month("_d"), F.dayofmonth("_d"), F.col("_s") * 3, F.lit(0), F.lit(0))
    cols = calendar_columns(start)
    return slots.select(*[cols[k].alias(k) for k in CALENDAR_KEYS])


def calendar_spine(tx: DataFrame) -> DataFrame:
    """Eight three-hour slots per date, from the first sale date to the last."""
    bounds = tx.agg(F.min(F.to_date("tran_dt")).alias("first_date"), F.max(F.to_date("tran_dt")).alias("last_date"))
    return calendar_between(bounds)


def _slot_totals(tx: DataFrame) -> DataFrame:
    """Revenue and priced-sale count per calendar slot: at most eight rows per day."""
    return tx.groupBy(*CALENDAR_KEYS).agg(F.sum("price").alias("_sum"), F.count("price").alias("_cnt"),
                                         F.min(F.to_date("tran_dt")).alias("_date"))


def _calendar_of(slots: DataFrame) -> DataFrame:
    bounds = slots.agg(F.min("_date").alias("first_date"), F.max("_date").alias("last_date"))
    return calendar_between(bounds)


def sales_time_rollup(tx: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Revenue, mean price and sales count at seven grains, slot up to grand total.

    Sales are summed per slot first; the slot table is joined onto the
    calendar (both bounded by the date span), rolled up, and empty periods
    show zeros. gid 0 slot, 1 day, 3 week, 7 month, 15 quarter, 31 year, 63 total.
    """
    slots = _slot_totals(tx)
    cal = calendar if calendar is not None else _calendar_of(slots)
    filled = cal.join(slots.drop("_date"), CALENDAR_KEYS, "left")
    rolled = filled.rollup(*CALENDAR_KEYS).agg(
        F.coalesce(F.sum("_sum"), F.lit(0)).alias("_sum"),
        F.coalesce(F.sum("_cnt"), F.lit(0)).alias("_cnt"),
        F.grouping_id(*CALENDAR_KEYS).alias("gid"),
    )
    return rolled.select(
        *CALENDAR_KEYS,
        F.col("gid").cast("long"),
        _amount(F.col("_sum")).alias("sum_amount"),
        F.coalesce(mean_half_up(F.col("_sum"), F.col("_cnt")), F.lit(0).cast("decimal(18,2)")).alias("avg_amount"),
        F.col("_cnt").cast("long").alias("tran_count"),
    )


def _known_customers(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()


def customer_spend_totals(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime spend, mean price and purchase count of every known customer (gid 6), zero-filled."""
    totals = (tx.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.sum("price").alias("_sum"), F.count("price").alias("_cnt")))
    return _spend_totals(totals, customers)


def _spend_totals(totals: DataFrame, customers: DataFrame) -> DataFrame:
    joined = _known_customers(customers).join(totals, "customer_id", "left")
    return _spend_columns(joined, F.lit(6).cast("long"), F.lit(None).cast("int"), F.lit(None).cast("int"))


def _spend_columns(df: DataFrame, gid: Column, year: Column, month: Column) -> DataFrame:
    s = F.coalesce(F.col("_sum"), F.lit(0))
    n = F.coalesce(F.col("_cnt"), F.lit(0))
    return df.select(
        gid.alias("gid"), year.alias("tran_year"), month.alias("tran_month"), "customer_id",
        _amount(s).alias("sum_amount"),
        F.coalesce(mean_half_up(s, n), F.lit(0).cast("decimal(18,2)")).alias("avg_amount"),
        n.cast("long").alias("tran_count"),
    )


def customer_month_spend(tx: DataFrame, customers: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Spend, mean price and purchase count per known customer and calendar month (gid 0),
    and per customer overall (gid 6), zero-filled.

    Monthly totals are gathered per customer, at most one per month of the calendar, and laid out over the
    months only after they have met the customers, so the zero-filled rows are never shuffled. The list of
    months is bounded by the date span and broadcast; its row without a month stands for the whole time.
    """
    monthly = (tx.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id", "tran_year", "tran_month")
               .agg(F.sum("price").alias("_sum"), F.count("price").alias("_cnt")))
    month = F.col("tran_year") * 12 + F.col("tran_month")
    entry = F.when(month.isNotNull(), F.struct(month.alias("month"), F.struct("_sum", "_cnt").alias("totals")))
    spent = monthly.groupBy("customer_id").agg(
        F.sum("_sum").alias("_all_sum"), F.sum("_cnt").alias("_all_cnt"), F.map_from_entries(F.collect_list(entry)).alias("_by_month"))
    cal = calendar if calendar is not None else calendar_spine(tx)
    overall = tx.sparkSession.range(1).select(*[F.lit(None).cast("int").alias(c) for c in ("tran_year", "tran_month")])
    periods = cal.select("tran_year", "tran_month").distinct().unionByName(overall)
    laid_out = _known_customers(customers).join(spent, "customer_id", "left").crossJoin(F.broadcast(periods))
    found = laid_out.withColumn("_found", F.try_element_at("_by_month", month))
    totals = found.select("customer_id", "tran_year", "tran_month", *[
        F.when(month.isNull(), F.col(f"_all{c}")).otherwise(F.col(f"_found.{c}")).alias(c) for c in ("_sum", "_cnt")])
    return _spend_columns(totals, F.when(month.isNull(), 6).otherwise(0).cast("long"), F.col("tran_year"), F.col("tran_month"))


def sales_by_country(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, mean price, sales count and distinct buyers by the buyer's country.

    Sales are first summed per customer, so the join with the customer
    table carries one row per buyer rather than one per sale; a customer
    row that occurs twice still counts twice, as a join would.
    """
    per_customer = (tx.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.sum("price").alias("_sum"), F.count("price").alias("_priced"),
                         F.count("transaction_id").alias("_ids")))
    joined = per_customer.join(customers.select("customer_id", "country"), "customer_id")
    agg = joined.groupBy("country").agg(
        F.sum("_sum").alias("_sum"), F.sum("_priced").alias("_priced"), F.sum("_ids").alias("_ids"),
        F.count_distinct("customer_id").alias("uq_customer_count"))
    return agg.select(
        "country", _amount(F.col("_sum")).alias("sum_amount"),
        mean_half_up(F.col("_sum"), F.col("_priced")).alias("avg_amount"),
        F.col("_ids").cast("long").alias("tran_count"), "uq_customer_count")


def unique_customers_rollup(tx: DataFrame) -> DataFrame:
    """Exact distinct buyers per week of month, month, quarter, year and overall.

    gid 0 week, 1 month, 3 quarter, 7 year, 15 total.

    Buyers are first made distinct per week. A buyer counts for a longer period in its first week
    there, so the buyers of every period are sums over weeks and no other set of customers is held. A
    window holds at most one row per week.
    """
    weekly = tx.select(*WEEK_KEYS, "customer_id").distinct()
    previous = Window.partitionBy("customer_id").orderBy(*WEEK_KEYS)
    before = weekly.withColumn("_before", F.lag(F.struct(*WEEK_KEYS)).over(previous))
    again, first = F.col("_before").isNotNull(), {}
    for gid, key in zip((15, 7, 3, 1, 0), [*WEEK_KEYS, None]):
        first[gid] = F.count(F.when(~again, F.col("customer_id"))).alias(f"_{gid}")
        again = again & F.col(f"_before.{key}").eqNullSafe(F.col(key)) if key else again
    per_week = before.groupBy(*WEEK_KEYS).agg(*first.values())
    gid, count = F.grouping_id(*WEEK_KEYS), F.lit(None).cast("long")
    for g in first:
        count = F.when(gid == g, F.sum(f"_{g}")).otherwise(count)
    return (per_week.rollup(*WEEK_KEYS).agg(count.alias("uq_customer_count"), gid.alias("gid"))
            .select(*WEEK_KEYS, "uq_customer_count", F.col("gid").cast("long")))


def quarterly_unique_customers_counts(tx: DataFrame) -> DataFrame:
    """Distinct buyers per (year, quarter) with sales: the quarter grain of the rollup."""
    return (tx.select("tran_year", "tran_quarter", "customer_id").distinct()
            .groupBy("tran_year", "tran_quarter").agg(F.count("customer_id").alias("uq_customer_count")))


# ------------------------------------------------------------------ products and stores

def product_summary(tx: DataFrame) -> DataFrame:
    """Per product: revenue, distinct buyers, sales count and mean sales per month with sales."""
    sold = tx.where(F.col("product").isNotNull())
    monthly = (sold.groupBy("product", "tran_year", "tran_month")
               .agg(F.sum("price").alias("_sum"), F.count("transaction_id").alias("_ids")))
    per_product = monthly.groupBy("product").agg(
        F.sum("_sum").alias("_sum"), F.sum("_ids").alias("_ids"), F.count(F.lit(1)).alias("_months"))
    buyers = sold.groupBy("product").agg(F.count_distinct("customer_id").alias("uq_customer_count"))
    return per_product.join(buyers, "product").select(
        "product", _amount(F.col("_sum")).alias("sum_amount"), "uq_customer_count",
        F.col("_ids").cast("long").alias("tran_count"),
        mean_half_up(F.col("_ids"), F.col("_months"), 2, 10).alias("avg_month_count"))


def store_sales(tx: DataFrame) -> DataFrame:
    """Sales count and revenue per store."""
    return tx.groupBy("store_id").agg(F.count("transaction_id").alias("tran_count"),
                                      _amount(F.sum("price")).alias("sum_amount"))


def store_product_reach(tx: DataFrame) -> DataFrame:
    """Distinct buyers of each product in each store.

    Sales are dealt by store and product once. Nearly every such pair has few sales, so combining them beforehand would save nothing and
    cost a second shuffle of the product names.
    """
    sold = tx.select("store_id", "product", "customer_id").repartition("store_id", "product")
    return sold.groupBy("store_id", "product").agg(F.count_distinct("customer_id").alias("uq_customer_cnt"))


def store_buyers(tx: DataFrame) -> DataFrame:
    """Distinct buyers per store."""
    return tx.groupBy("store_id").agg(F.count_distinct("customer_id").alias("uq_customer_count"))


def store_staff_ratio(stores: DataFrame, tx: DataFrame, buyers: DataFrame | None = None) -> DataFrame:
    """Employees per distinct buyer for each store that sold anything; ``buyers`` defaults to :func:`store_buyers` of ``tx``."""
    buyers = (buyers if buyers is not None else store_buyers(tx)).where(F.col("store_id").isNotNull())
    joined = buyers.join(stores.select("store_id", "employee_number"), "store_id")
    return joined.select("store_id", F.try_divide(F.col("employee_number").cast("double"),
                                                  F.nullif(F.col("uq_customer_count"), F.lit(0)).cast("double"))
                         .alias("emp_cus_ratio"))


def store_month_sales(tx: DataFrame) -> DataFrame:
    """Revenue per store and calendar month with sales."""
    return (tx.groupBy("store_id", "tran_year", "tran_month")
            .agg(_amount(F.sum("price")).alias("sum_amount")))


def store_slot_traffic(tx: DataFrame) -> DataFrame:
    """Sales per store and three-hour slot, across all days."""
    return tx.groupBy("store_id", "tran_range").agg(F.count(F.lit(1)).alias("range_flow"))
