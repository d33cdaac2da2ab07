"""Layer jobs: manifests, reruns, publishing, and plan shape."""

import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from basketry.plans import layers, queries
from basketry.sources.catalog import publish_partitioned, publish_table, read_table
from basketry.sources.tables import read_source
from tests.conftest import data_dir


ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="module")
def warehouse(spark):
    wh = layers.Warehouse(raw="t_raw", clean="t_clean", summary="t_summary", report="t_report")
    source = data_dir("odd")
    first = {(r["layer"], r["table_name"]): r["row_count"]
             for r in layers.nightly_warehouse_run(spark, source, wh).collect()}
    return wh, source, first


def test_raw_layer_keeps_every_row(spark, warehouse):
    wh, source, manifest = warehouse
    for table, src in [("customer", "shoppers"), ("store", "outlets"), ("transaction", "txn_log"),
                       ("review", "review_log")]:
        assert manifest[("raw", table)] == read_source(spark, source, src).count()


def test_clean_layer_law(spark, warehouse):
    _, _, manifest = warehouse
    assert manifest[("clean", "transaction")] + manifest[("clean", "transaction_rejects")] == \
        manifest[("raw", "transaction")]
    assert manifest[("clean", "review")] == manifest[("raw", "review")]


def test_rerun_gives_identical_tables(spark, warehouse):
    wh, source, manifest = warehouse
    before = read_table(spark, wh.summary, "loyalty_score").collect()
    again = {(r["layer"], r["table_name"]): r["row_count"]
             for r in layers.nightly_warehouse_run(spark, source, wh).collect()}
    assert again == manifest
    assert sorted(read_table(spark, wh.summary, "loyalty_score").collect()) == sorted(before)


SUMMARIES = """customer_segments customers_by_job customers_by_email_domain calendar_spine sales_time_rollup
customer_month_spend sales_by_country unique_customers_rollup product_summary store_sales store_product_reach
store_staff_ratio store_month_sales store_slot_traffic store_review_mean store_weekly_buyers store_weekly_top3
store_new_customers store_score store_customer_monthly store_customer_recency loyalty_score review_coverage
review_distribution favourite_stores store_review_histogram""".split()


def test_summary_layer_has_its_tables_and_no_others(warehouse):
    assert sorted(name for layer, name in warehouse[2] if layer == "summary") == sorted(SUMMARIES)


def test_layer_jobs_side_by_side(spark, warehouse):
    wh, source, manifest = warehouse
    with ThreadPoolExecutor(4) as pool:
        runs = list(pool.map(lambda _: layers.nightly_warehouse_run(spark, source, wh).collect(), range(3)))
    assert all({(r["layer"], r["table_name"]): r["row_count"] for r in run} == manifest for run in runs)


def test_table_stays_managed_in_a_second_session(tmp_path):
    """The sessions are separate processes that share a warehouse folder but no catalog."""
    script = f"""
from pyspark.sql import SparkSession
from basketry.sources.catalog import publish_table, read_table
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", "{tmp_path}/warehouse").getOrCreate())
publish_table(spark.range(5), "shared", "numbers")
rows = read_table(spark, "shared", "numbers").count()
kind = [r[1] for r in spark.sql("DESCRIBE TABLE EXTENDED shared.numbers").collect() if r[0] == "Type"]
print("found", rows, kind[0])
"""
    for _ in range(2):
        done = subprocess.run([sys.executable, "-c", script], cwd=ROOT, capture_output=True, text=True, timeout=300, check=True)
        assert "found 5 MANAGED" in done.stdout


def test_chat_job_delivers_the_early_morning_listing(spark):
    wh = layers.Warehouse(report="t_chat")
    source = data_dir("odd")
    layers.publish_chat_activity(spark, source, wh)
    listing = read_table(spark, "t_chat", "chat_activity_in_hours")
    assert listing.count() == queries.activity_in_hours(spark, source).count() > 0


@pytest.mark.parametrize("name", ["quarterly_revenue", "quarterly_unique_customers", "quarterly_unique_customers_from_logs"])
def test_quarterly_reports_are_in_time_order(spark, name):
    rows = [tuple(r) for r in getattr(queries, name)(spark, data_dir("odd")).collect()]
    assert rows == sorted(rows)


def test_publish_with_other_columns_replaces_the_table(spark):
    publish_table(spark.range(3), "t_pub", "shape")
    publish_table(spark.range(2).selectExpr("id", "'x' AS v"), "t_pub", "shape")
    assert sorted(read_table(spark, "t_pub", "shape").collect()) == [(0, "x"), (1, "x")]


def test_publish_twice_keeps_second_content(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "k bigint, v string")
    publish_table(df, "t_pub", "twice")
    out = publish_table(df.where("v = 'b'"), "t_pub", "twice")
    assert out.collect() == [(None, "b")]


def test_partitioned_publish_reads_one_period(spark):
    df = spark.createDataFrame([(1, 2018, 1, 1), (2, 2018, 1, 2), (3, None, None, None)],
                               "id bigint, tran_year int, tran_quarter int, tran_month int")
    out = publish_partitioned(df, "t_pub", "parts", ["tran_year", "tran_quarter", "tran_month"])
    assert sorted(out.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])
    one = read_table(spark, "t_pub", "parts").where("tran_year = 2018 and tran_quarter = 1 and tran_month = 2")
    assert [r["id"] for r in one.collect()] == [2]
    assert "PartitionFilters: [isnotnull(tran_year" in one._jdf.queryExecution().executedPlan().toString()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["store_score", "loyalty_score", "customer_month_spend", "sales_time_rollup",
                                  "store_new_customers", "top_customers_by_spend"])
def test_plans_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(queries.customers_by_job(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<customer_id:bigint,job:string>" in plan
