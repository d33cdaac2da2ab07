"""Named queries over a directory of source tables.

Each function takes a session and the directory holding the source tables
(``shoppers``, ``outlets``, ``txn_log``, ``review_log``, ``chat_messages``)
and returns a lazy DataFrame. They compose the layer operators the way the
nightly jobs do, straight from the raw sources, so any single result can
be recomputed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import (
    activity, cleaning, cohorts, forecast, products, profiles, quality, reports, returning, scoring, sketches,
    summaries,
)
from basketry.session import store
from basketry.sources.logs import ingest_review_log as parse_review_log
from basketry.sources.logs import ingest_transaction_log as parse_transaction_log
from basketry.sources.tables import read_source


# ---------------------------------------------------------------- clean layer

def ingest_transaction_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw transactions: seven text fields per sales-log line."""
    return parse_transaction_log(read_source(spark, source_dir, "txn_log"))


def ingest_review_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw reviews: three text fields per review-log line."""
    return parse_review_log(read_source(spark, source_dir, "review_log"))


def type_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw transactions with 64-bit ids and a decimal price."""
    return cleaning.type_transactions(ingest_transaction_log(spark, source_dir))


def repair_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed transactions with the repaired sale time ``tran_dt``."""
    return cleaning.repair_timestamps(type_transactions(spark, source_dir))


def transaction_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales whose time cannot be repaired."""
    return cleaning.transaction_rejects(repair_timestamps(spark, source_dir))


def rekey_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repaired sales, each with a unique transaction id."""
    return cleaning.rekey_duplicates(repair_timestamps(spark, source_dir))


def add_calendar_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction fact table ``tx``."""
    return cleaning.add_calendar_keys(rekey_duplicates(spark, source_dir))


tx = add_calendar_keys


def sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows of ``tx`` under the ids of the log, for results that need no unique ids."""
    return cleaning.add_calendar_keys(cleaning.dated_sales(repair_timestamps(spark, source_dir)))


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with the e-mail reduced to its domain."""
    return cleaning.clean_customers(read_source(spark, source_dir, "shoppers"))


def clean_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores: id, name and head count."""
    return cleaning.clean_stores(read_source(spark, source_dir, "outlets"))


def audit_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that have no id."""
    return cleaning.audit_null_keys(clean_customers(spark, source_dir), "customer_id")


def reconcile_review_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed reviews, re-stored by the reviewed sale."""
    return cleaning.reconcile_review_stores(ingest_review_log(spark, source_dir), tx(spark, source_dir))


def impute_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean review table."""
    return cleaning.impute_review_scores(reconcile_review_stores(spark, source_dir))


reviews = impute_review_scores


# ---------------------------------------------------------------- summary layer

def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer counts by card type, country x gender, and all three."""
    return summaries.customer_segments(clean_customers(spark, source_dir))


def customers_by_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per job title."""
    return summaries.customers_by_job(clean_customers(spark, source_dir))


def customers_by_email_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per mail domain."""
    return summaries.customers_by_email_domain(clean_customers(spark, source_dir))


def calendar_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every slot of every day from the first sale to the last."""
    return summaries.calendar_spine(tx(spark, source_dir))


def sales_time_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, mean price and sales count at seven time grains, gaps filled."""
    return summaries.sales_time_rollup(tx(spark, source_dir))


def customer_month_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per known customer and month, and per customer overall, zero-filled."""
    return summaries.customer_month_spend(tx(spark, source_dir), clean_customers(spark, source_dir))


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, mean price, sales and distinct buyers by buyer country."""
    return summaries.sales_by_country(tx(spark, source_dir), clean_customers(spark, source_dir))


def unique_customers_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct buyers per week, month, quarter, year and overall."""
    return summaries.unique_customers_rollup(tx(spark, source_dir))


def product_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product revenue, buyers, sales and mean monthly sales."""
    return summaries.product_summary(tx(spark, source_dir))


def store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales count and revenue per store."""
    return summaries.store_sales(tx(spark, source_dir))


def store_product_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers per store and product."""
    return summaries.store_product_reach(tx(spark, source_dir))


def store_staff_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees per distinct buyer of each selling store."""
    return summaries.store_staff_ratio(clean_stores(spark, source_dir), tx(spark, source_dir))


def store_month_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per store."""
    return summaries.store_month_sales(tx(spark, source_dir))


def store_slot_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per store and three-hour slot."""
    return summaries.store_slot_traffic(tx(spark, source_dir))


# ---------------------------------------------------------------- scores and reviews

def store_review_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score per store."""
    return scoring.store_review_mean(reviews(spark, source_dir))


def store_weekly_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean weekly distinct buyers per store."""
    return scoring.store_weekly_buyers(tx(spark, source_dir))


def store_weekly_top3(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weeks in which a store's revenue ranked in the top three."""
    return scoring.store_weekly_top3(tx(spark, source_dir))


def store_new_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean monthly first-time customers per store."""
    return scoring.store_new_customers(tx(spark, source_dir))


def store_customer_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly active, retained and churned customers per store."""
    return scoring.store_customer_churn(tx(spark, source_dir))


def _tx_and_reviews(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    facts = tx(spark, source_dir)
    clean_reviews = cleaning.impute_review_scores(
        cleaning.reconcile_review_stores(ingest_review_log(spark, source_dir), facts))
    return facts, clean_reviews


def store_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted store performance score."""
    return scoring.store_score(*_tx_and_reviews(spark, source_dir))


def store_customer_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean monthly spend and count per store and customer."""
    return scoring.store_customer_monthly(tx(spark, source_dir))


def store_customer_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend and count within 90 and 21 days of the latest sale."""
    return scoring.store_customer_recency(tx(spark, source_dir))


def loyalty_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted loyalty of recently active customers to stores."""
    return scoring.loyalty_score(tx(spark, source_dir))


# ---------------------------------------------------------------- reports

def top_card_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three most-held card types, ties sharing a rank."""
    return reports.top_card_types(customer_segments(spark, source_dir))


def top_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most common job titles, ties sharing a rank."""
    return reports.top_jobs(customers_by_job(spark, source_dir))


def quarterly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar quarter in time order, zero for quarters without sales."""
    return reports.quarterly_revenue_from_tx(tx(spark, source_dir)).orderBy("tran_year", "tran_quarter")


def revenue_by_slot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per three-hour slot across all days."""
    return reports.revenue_by_slot(sales_time_rollup(spark, source_dir))


def top_customers_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-spending customers, ties sharing a rank."""
    totals = summaries.customer_spend_totals(tx(spark, source_dir), clean_customers(spark, source_dir))
    return reports.top_customers_by_spend(totals)


def top_customers_by_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with most purchases, ties sharing a rank."""
    totals = summaries.customer_spend_totals(tx(spark, source_dir), clean_customers(spark, source_dir))
    return reports.top_customers_by_count(totals)


def quarterly_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers per quarter, labelled ``year_quarter``."""
    return reports.label_quarters(summaries.quarterly_unique_customers_counts(tx(spark, source_dir))).orderBy("year_quarter")


def product_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product ranked by revenue."""
    return reports.product_revenue_rank(product_summary(spark, source_dir))


def top_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best-scoring stores by name."""
    return reports.top_stores(store_score(spark, source_dir), clean_stores(spark, source_dir))


def store_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month revenue change per store on a full grid."""
    facts = tx(spark, source_dir)
    return reports.store_month_over_month(summaries.store_month_sales(facts), clean_stores(spark, source_dir),
                                          summaries.calendar_spine(facts))


def country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per buyer country."""
    return reports.country_revenue(sales_by_country(spark, source_dir))


def customer_country_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of customer counts for all, China, Canada and the United States."""
    return reports.customer_country_kpis(clean_customers(spark, source_dir))


def store_score_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row with the scores of the stores named like ids 1, 2 and 3."""
    stores = clean_stores(spark, source_dir)
    return reports.store_score_kpis(reports.top_stores(store_score(spark, source_dir), stores), stores)


def domestic_foreign_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of totals split into China and the rest."""
    return reports.domestic_foreign_kpis(sales_by_country(spark, source_dir))


def gender_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of male and female customer counts."""
    return reports.gender_kpis(customer_segments(spark, source_dir))


# ---------------------------------------------------------------- chat log

def activity_by_daypart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chat messages per four-hour band."""
    return activity.activity_by_daypart(read_source(spark, source_dir, "chat_messages"))


def activity_in_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chat messages sent between 02:00:00 and 05:59:59."""
    return activity.activity_in_hours(read_source(spark, source_dir, "chat_messages"))


# ---------------------------------------------------------------- end to end, profiles, quality, estimates

def quarterly_unique_customers_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers per quarter straight from the raw sales log: parse, type, repair,
    re-key, date-key, then count, all on the caller's session."""
    facts = cleaning.add_calendar_keys(cleaning.rekey_duplicates(cleaning.repair_timestamps(
        cleaning.type_transactions(parse_transaction_log(read_source(spark, source_dir, "txn_log"))))))
    return reports.label_quarters(summaries.quarterly_unique_customers_counts(facts)).orderBy("year_quarter")


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per known customer: spend, purchases, first and last purchase, stores visited."""
    return profiles.customer_profile(tx(spark, source_dir), clean_customers(spark, source_dir))


def store_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per store row: name, head count, sales, revenue, buyers, review mean, score."""
    facts, clean_reviews = _tx_and_reviews(spark, source_dir)
    return profiles.store_scorecard(clean_stores(spark, source_dir), facts,
                                    scoring.store_review_mean(clean_reviews),
                                    scoring.store_score(facts, clean_reviews))


def ingest_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of data-quality counts for the sales and review logs."""
    lines = read_source(spark, source_dir, "txn_log")
    raw = store(parse_transaction_log(lines))  # three of the counts read it: each line is parsed once
    repaired = cleaning.repair_timestamps(cleaning.type_transactions(raw))
    review_lines = read_source(spark, source_dir, "review_log")
    facts = cleaning.add_calendar_keys(cleaning.rekey_duplicates(repaired))
    return quality.ingest_quality_report(lines, raw, repaired, review_lines,
                                         cleaning.type_reviews(parse_review_log(review_lines)), facts)


def approx_unique_customers_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per week, month, quarter, year and overall."""
    return sketches.approx_unique_customers_rollup(tx(spark, source_dir))


def approx_store_product_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per store and product."""
    return sketches.approx_store_product_reach(tx(spark, source_dir))


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with at least 1% of all sales."""
    return sketches.heavy_hitter_products(tx(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale month, sales-log lines that arrived a day or a week or more after the sale."""
    lines = read_source(spark, source_dir, "txn_log")
    return quality.late_arrival_report(parse_transaction_log(lines, keep=["arrived"]))


# ---------------------------------------------------------------- products, customers and stores over time

def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that at least 1% of all buyers have both bought, with their lift."""
    facts = sales(spark, source_dir)
    return products.product_affinity(facts, products.product_spellings(facts))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers won in each month, and how many of them bought in every later one."""
    return cohorts.customer_cohort_retention(sales(spark, source_dir))


def store_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each store in the last three months, forecasts of it and of the next three."""
    return forecast.store_revenue_forecast(sales(spark, source_dir), clean_stores(spark, source_dir))


def customer_return_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each known buyer is to buy again within 90 days, and how the last 90 days bear that out."""
    return returning.customer_return_forecast(sales(spark, source_dir), clean_customers(spark, source_dir))


def chat_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chat history with each partner, cut into conversations by silences of over four hours."""
    return activity.chat_conversations(read_source(spark, source_dir, "chat_messages"))
