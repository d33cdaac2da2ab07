"""Profiles, quality counts, the end-to-end query and the estimates."""

import pytest
from pyspark.sql import functions as F

from basketry.operators import profiles_sql, summaries_sql
from basketry.plans import queries as q
from tests.compare import assert_same_rows
from tests.conftest import data_dir, run_duckdb

CASES = [
    ("customer_profile", profiles_sql.CUSTOMER_PROFILE_SQL),
    ("store_scorecard", profiles_sql.STORE_SCORECARD_SQL),
    ("ingest_quality_report", profiles_sql.INGEST_QUALITY_REPORT_SQL),
    ("quarterly_unique_customers_from_logs", summaries_sql.QUARTERLY_UNIQUE_CUSTOMERS_SQL),
    ("late_arrival_report", profiles_sql.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, folder, name, sql):
    source = data_dir(folder)
    assert_same_rows(getattr(q, name)(spark, source), run_duckdb(sql, source))


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
@pytest.mark.parametrize("approx,exact,keys,value", [
    ("approx_unique_customers_rollup", "unique_customers_rollup",
     ["gid", "tran_year", "tran_quarter", "tran_month", "tran_month_week"], "uq_customer_count"),
    ("approx_store_product_reach", "store_product_reach", ["store_id", "product"], "uq_customer_cnt"),
])
def test_estimates_within_five_percent(spark, folder, approx, exact, keys, value):
    source = data_dir(folder)
    est = getattr(q, approx)(spark, source).withColumnRenamed(value, "_est")
    ref = getattr(q, exact)(spark, source).withColumnRenamed(value, "_exact")
    joined = ref.join(est, [ref[k].eqNullSafe(est[k]) for k in keys], "full_outer")
    close = F.abs(F.col("_est") - F.col("_exact")) <= 0.05 * F.col("_exact")
    wrong = joined.where(~F.coalesce(close & ((F.col("_est") == 0) == (F.col("_exact") == 0)), F.lit(False)))
    assert wrong.select("_est", "_exact").take(5) == []


def test_heavy_hitters_against_brute_force(spark):
    source = data_dir("odd")
    facts = q.tx(spark, source)
    n = facts.count()
    counts = {r["product"]: r["c"] for r in
              facts.where(F.col("product").isNotNull()).groupBy("product").agg(F.count("*").alias("c")).collect()}
    got = {r["product"]: r["tran_count"] for r in q.heavy_hitter_products(spark, source).collect()}
    must = {p for p, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got)
    for p, c in got.items():
        assert counts[p] >= 0.009 * n
        assert abs(c - counts[p]) <= 0.001 * n
