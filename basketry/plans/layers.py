"""The nightly warehouse jobs: raw, clean, summary and report layers, and the export.

Each layer reads only the tables the previous layer published -- within one run, exactly
those that this run published, even when other runs publish beside it -- and
replaces every table it owns, so any layer -- or the whole run -- can be
started again after a stop at any point and ends with the same tables as
an uninterrupted run. Each job returns a manifest: one row per published
table with the row count read back from it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import activity, cleaning, reports, scoring, summaries
from basketry.operators import reviews as review_ops
from basketry.session import store
from basketry.sources.catalog import Release, list_tables, publish_partitioned, publish_table, read_table
from basketry.sources.jdbc import export_database_jdbc, snapshot_to_raw
from basketry.sources.logs import ingest_review_log, ingest_transaction_log
from basketry.sources.tables import read_source

MANIFEST_SCHEMA = "table_name string, row_count bigint"
RAW_TABLES = ["customer", "store", "transaction", "review"]
CLEAN_TABLES = ["customer", "store", "transaction", "review"]
PERIOD_KEYS = ["tran_year", "tran_quarter", "tran_month"]


@dataclass(frozen=True)
class Warehouse:
    """Names of the layer databases."""

    raw: str = "raw"
    clean: str = "clean"
    summary: str = "summary"
    report: str = "report"


DEFAULT = Warehouse()


def _manifest(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return spark.createDataFrame([(name, df.count()) for name, df in tables.items()], MANIFEST_SCHEMA)


def _read_all(spark: SparkSession, database: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, database, name) for name in names}


# Independent tables of a layer are written by this many concurrent Spark jobs.
PARALLEL_WRITES = 4


def _publish_all(jobs: dict[str, Callable[[], DataFrame]], parallel: int) -> dict[str, DataFrame]:
    """Run each ``publish()``, which returns the table read back; keep the order.

    The tables of a layer do not depend on each other, so several small jobs
    share the cluster instead of waiting on one another's scheduling.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(zip(jobs, pool.map(lambda publish: publish(), jobs.values()), strict=True))


# ---------------------------------------------------------------- raw

def load_raw_layer(spark: SparkSession, source_dir: str, wh: Warehouse = DEFAULT) -> DataFrame:
    """Copy both snapshots and parse both logs into the raw database, replacing earlier copies."""
    return _manifest(spark, _publish_raw(spark, source_dir, wh))


def _publish_raw(spark: SparkSession, source_dir: str, wh: Warehouse) -> dict[str, DataFrame]:
    """Publish the raw tables.

    Nothing is dropped, repaired or de-duplicated here: NULL keys, copied
    rows and broken or repeated log lines all stay.
    """
    return {name: publish_table(df, wh.raw, name) for name, df in _raw_tables(spark, source_dir).items()}


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {
        "customer": read_source(spark, source_dir, "shoppers"),
        "store": read_source(spark, source_dir, "outlets"),
        "transaction": ingest_transaction_log(read_source(spark, source_dir, "txn_log")),
        "review": ingest_review_log(read_source(spark, source_dir, "review_log")),
    }


# ---------------------------------------------------------------- clean

def build_clean_layer(spark: SparkSession, wh: Warehouse = DEFAULT) -> DataFrame:
    """Type, repair, quarantine, re-key and date-key the sales; clean both dimensions;
    reconcile and impute reviews; publish all five tables in the clean database.

    The fact table is partitioned by year, quarter and month; reviews are
    reconciled against the published facts, so the re-keying runs once.
    """
    return _manifest(spark, _publish_clean(_read_all(spark, wh.raw, RAW_TABLES), wh))


def _publish_clean(raw: dict[str, DataFrame], wh: Warehouse) -> dict[str, DataFrame]:
    def publish(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        if partition_by:
            return publish_partitioned(df, wh.clean, name, list(partition_by))
        return publish_table(df, wh.clean, name)

    return _write_clean(_with_repaired_sales(raw), publish)


def _with_repaired_sales(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The raw tables with typed and repaired sales, written once: facts and rejects both read them. Only rejects need the text of their time."""
    repaired = cleaning.repair_timestamps(cleaning.type_transactions(raw["transaction"]))
    unread = {c: F.when(F.col("tran_dt").isNull(), F.col(c)) for c in ("date", "time")}
    return raw | {"transaction": store(repaired.withColumns(unread))}


def _write_clean(raw: dict[str, DataFrame], write: Callable[..., DataFrame]) -> dict[str, DataFrame]:
    """The five clean tables, each given to ``write(df, name, partition_by)``, which returns it read back.

    ``raw`` holds the sales typed and repaired, see :func:`_with_repaired_sales`.
    """
    repaired = raw["transaction"]
    rejects = write(cleaning.transaction_rejects(repaired), "transaction_rejects")
    tx = write(cleaning.add_calendar_keys(cleaning.rekey_duplicates(repaired, stored=True)), "transaction", PERIOD_KEYS)
    customers = write(cleaning.clean_customers(raw["customer"]), "customer")
    stores = write(cleaning.clean_stores(raw["store"]), "store")
    reviews = cleaning.impute_review_scores(cleaning.reconcile_review_stores(raw["review"], tx))
    return {"transaction_rejects": rejects, "transaction": tx, "customer": customers, "store": stores,
            "review": write(reviews, "review")}


def write_clean_release(spark: SparkSession, source_dir: str, wh: Warehouse = DEFAULT) -> Release:
    """Write all clean tables from the source tables as a release that no reader sees until its ``switch()``.

    Readers open the tables with :func:`basketry.sources.catalog.read_release`. A job that stops before the switch leaves them all as they were.
    """
    release = Release(spark, wh.clean)
    _write_clean(_with_repaired_sales(_raw_tables(spark, source_dir)), release.write)
    return release


# ---------------------------------------------------------------- summary

def summary_tables(tx: DataFrame, customers: DataFrame, stores: DataFrame, reviews: DataFrame,
                   calendar: DataFrame, buyers: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every summary and review analysis that is computed from the clean layer, by table name (lazy)."""
    return {
        "customer_segments": summaries.customer_segments(customers),
        "customers_by_job": summaries.customers_by_job(customers),
        "customers_by_email_domain": summaries.customers_by_email_domain(customers),
        "calendar_spine": calendar,
        "sales_time_rollup": summaries.sales_time_rollup(tx, calendar),
        "customer_month_spend": summaries.customer_month_spend(tx, customers, calendar),
        "sales_by_country": summaries.sales_by_country(tx, customers),
        "unique_customers_rollup": summaries.unique_customers_rollup(tx),
        "product_summary": summaries.product_summary(tx),
        "store_sales": summaries.store_sales(tx),
        "store_product_reach": summaries.store_product_reach(tx),
        "store_staff_ratio": summaries.store_staff_ratio(stores, tx, buyers),
        "store_month_sales": summaries.store_month_sales(tx),
        "store_slot_traffic": summaries.store_slot_traffic(tx),
        "store_review_mean": scoring.store_review_mean(reviews),
        "store_weekly_buyers": scoring.store_weekly_buyers(tx),
        "store_weekly_top3": scoring.store_weekly_top3(tx),
        "store_new_customers": scoring.store_new_customers(tx),
        "store_customer_monthly": scoring.store_customer_monthly(tx),
        "store_customer_recency": scoring.store_customer_recency(tx),
        "loyalty_score": scoring.loyalty_score(tx),
        "review_coverage": review_ops.review_coverage(tx, reviews),
        "review_distribution": review_ops.review_distribution(reviews),
        "favourite_stores": review_ops.favourite_stores(reviews, tx),
        "store_review_histogram": review_ops.store_review_histogram(stores, reviews),
    }


def published_store_score(summary: dict[str, DataFrame], buyers: DataFrame) -> DataFrame:
    """The store score from the distinct buyers per store and the summaries that hold its other five features."""
    revenue = summary["store_sales"].select("store_id", F.col("sum_amount").alias("revenue"))
    buyers = buyers.withColumnRenamed("uq_customer_count", "buyers")
    names = ("store_weekly_buyers", "store_new_customers", "store_review_mean", "store_weekly_top3")
    return scoring.score_from_features([revenue, buyers, *[summary[name] for name in names]])


# Summaries stored partitioned by their grain id, so a report reads one grain only.
PARTITIONED_BY_GID = {"customer_segments", "customer_month_spend"}


def build_summary_layer(spark: SparkSession, wh: Warehouse = DEFAULT, parallel: int = PARALLEL_WRITES) -> DataFrame:
    """Compute every summary from the clean layer and publish it in the summary database.

    The calendar is published first, since several summaries fill gaps from it; the store score last, since it is made of others.
    """
    return _manifest(spark, _publish_summaries(_read_all(spark, wh.clean, CLEAN_TABLES), wh, parallel))


def _publish_summaries(clean: dict[str, DataFrame], wh: Warehouse, parallel: int = PARALLEL_WRITES) -> dict[str, DataFrame]:
    tx = clean["transaction"]
    calendar = publish_table(summaries.calendar_spine(tx), wh.summary, "calendar_spine")
    buyers = store(summaries.store_buyers(tx))  # one row per store, for two summaries
    tables = summary_tables(tx, clean["customer"], clean["store"], clean["review"], calendar, buyers)

    def publisher(name: str, df: DataFrame):
        if name in PARTITIONED_BY_GID:
            return lambda: publish_partitioned(df, wh.summary, name, ["gid"], rebalance=False)  # two or three partitions
        return lambda: publish_table(df, wh.summary, name)

    jobs = {name: publisher(name, df) for name, df in tables.items() if name != "calendar_spine"}
    published = {"calendar_spine": calendar} | _publish_all(jobs, parallel)
    return published | {"store_score": publish_table(published_store_score(published, buyers), wh.summary, "store_score")}


# ---------------------------------------------------------------- report

def report_tables(summary: dict[str, DataFrame], customers: DataFrame, stores: DataFrame) -> dict[str, DataFrame]:
    """Every ranked list and KPI row, cut from the published summaries (lazy)."""
    s = summary.__getitem__
    top = reports.top_stores(s("store_score"), stores)
    return {
        "top_card_types": reports.top_card_types(s("customer_segments")),
        "top_jobs": reports.top_jobs(s("customers_by_job")),
        "quarterly_revenue": reports.quarterly_revenue(s("sales_time_rollup")),
        "revenue_by_slot": reports.revenue_by_slot(s("sales_time_rollup")),
        "top_customers_by_spend": reports.top_customers_by_spend(s("customer_month_spend")),
        "top_customers_by_count": reports.top_customers_by_count(s("customer_month_spend")),
        "quarterly_unique_customers": reports.quarterly_unique_customers(s("unique_customers_rollup")),
        "product_revenue_rank": reports.product_revenue_rank(s("product_summary")),
        "top_stores": top,
        "store_month_over_month": reports.store_month_over_month(s("store_month_sales"), stores, s("calendar_spine")),
        "country_revenue": reports.country_revenue(s("sales_by_country")),
        "customer_country_kpis": reports.customer_country_kpis(customers),
        "store_score_kpis": reports.store_score_kpis(top, stores),
        "domestic_foreign_kpis": reports.domestic_foreign_kpis(s("sales_by_country")),
        "gender_kpis": reports.gender_kpis(s("customer_segments")),
    }


def build_report_layer(spark: SparkSession, wh: Warehouse = DEFAULT, parallel: int = PARALLEL_WRITES) -> DataFrame:
    """Cut every report from the published summaries and publish it in the report database."""
    summary = _read_all(spark, wh.summary, list_tables(spark, wh.summary))
    return _manifest(spark, _publish_reports(summary, _read_all(spark, wh.clean, CLEAN_TABLES), wh, parallel))


def _publish_reports(summary: dict[str, DataFrame], clean: dict[str, DataFrame], wh: Warehouse,
                     parallel: int = PARALLEL_WRITES) -> dict[str, DataFrame]:
    jobs = {name: partial(publish_table, df, wh.report, name)
            for name, df in report_tables(summary, clean["customer"], clean["store"]).items()}
    return _publish_all(jobs, parallel)


def publish_chat_activity(spark: SparkSession, source_dir: str, wh: Warehouse = DEFAULT) -> DataFrame:
    """The chat-log job: publish message counts per band and the 02:00-05:59 listing; return the counts."""
    messages = read_source(spark, source_dir, "chat_messages")
    publish_table(activity.activity_in_hours(messages), wh.report, "chat_activity_in_hours")
    return publish_table(activity.activity_by_daypart(messages), wh.report, "chat_activity_by_daypart")


# ---------------------------------------------------------------- whole run

def nightly_warehouse_run(spark: SparkSession, source_dir: str, wh: Warehouse = DEFAULT,
                          jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Raw, clean, summary and report layers in order, then the export when a JDBC target is given.

    Every write overwrites, so a run stopped at any point and started again
    ends with the tables of an uninterrupted run.
    """
    raw = _publish_raw(spark, source_dir, wh)
    clean = _publish_clean(raw, wh)
    summary = _publish_summaries(clean, wh)
    published = {"raw": raw, "clean": clean, "summary": summary, "report": _publish_reports(summary, clean, wh)}
    parts = [(layer, _manifest(spark, tables)) for layer, tables in published.items()]
    if jdbc_url is not None:
        parts.append(("export", export_database_jdbc(spark, wh.report, jdbc_url, jdbc_properties or {})))
    out = None
    for layer, manifest in parts:
        tagged = manifest.select(F.lit(layer).alias("layer"), "table_name", "row_count")
        out = tagged if out is None else out.unionByName(tagged)
    return out


# ---------------------------------------------------------------- jobs by source folder

def load_raw_layer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw-layer job over a folder of source tables; returns its manifest."""
    return load_raw_layer(spark, source_dir)


def build_clean_layer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw then clean layer over a folder of source tables; returns the clean manifest."""
    return _manifest(spark, _publish_clean(_publish_raw(spark, source_dir, DEFAULT), DEFAULT))


def build_summary_layer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, clean and summary layers; returns the summary manifest."""
    clean = _publish_clean(_publish_raw(spark, source_dir, DEFAULT), DEFAULT)
    return _manifest(spark, _publish_summaries(clean, DEFAULT))


def build_report_layer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, clean, summary and report layers; returns the report manifest."""
    clean = _publish_clean(_publish_raw(spark, source_dir, DEFAULT), DEFAULT)
    return _manifest(spark, _publish_reports(_publish_summaries(clean, DEFAULT), clean, DEFAULT))


def nightly_warehouse_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole nightly run over a folder of source tables (export only with a JDBC target)."""
    return nightly_warehouse_run(spark, source_dir)


def publish_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the customer snapshot as ``raw.customer`` and return it read back."""
    return publish_table(read_source(spark, source_dir, "shoppers"), DEFAULT.raw, "customer")


def publish_partitioned_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the fact table partitioned by year, quarter and month; return it read back."""
    from basketry.plans.queries import tx

    return publish_partitioned(tx(spark, source_dir), DEFAULT.clean, "transaction", PERIOD_KEYS)


def ingest_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the customer and store snapshots into the raw layer; return the manifest.

    The folder's ``shoppers`` and ``outlets`` tables stand for the shop
    database; :func:`basketry.sources.jdbc.ingest_jdbc_snapshot` reads the
    same tables over JDBC, in parallel by key range.
    """
    return snapshot_to_raw({"customer": read_source(spark, source_dir, "shoppers"),
                            "store": read_source(spark, source_dir, "outlets")}, DEFAULT.raw)
