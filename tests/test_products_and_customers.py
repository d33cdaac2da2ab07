"""Products, audits, cohorts, conversations and forecasts against reference SQL, brute force and their own laws."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from basketry.operators import activity, analyses_sql, audit, forecast, history, matching, products
from basketry.plans import dimensions
from basketry.plans import queries as q
from basketry.plans.layers import Warehouse
from basketry.sources.catalog import read_table
from basketry.streaming.first_deliveries import first_deliveries, read_first_deliveries, start_first_deliveries
from basketry.streaming.ingest import log_stream
from tests.compare import assert_same_rows
from tests.conftest import data_dir, run_duckdb

HERE = Warehouse(*(f"{layer}_dimensions" for layer in ("raw", "clean", "summary", "report")))

CASES = [
    (lambda s, d: dimensions.publish_products(s, d, HERE), analyses_sql.PRODUCT_MASTER_SQL),
    (lambda s, d: dimensions.audit_revenue(s, d, HERE), analyses_sql.REVENUE_AUDIT_SQL),
    (q.product_affinity, analyses_sql.PRODUCT_AFFINITY_SQL),
    (q.customer_cohort_retention, analyses_sql.CUSTOMER_COHORT_RETENTION_SQL),
    (q.chat_conversations, analyses_sql.CHAT_CONVERSATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=["products", "audit", "affinity", "cohorts", "conversations"])
def test_matches_reference(spark, folder, query, sql):
    source = data_dir(folder)
    assert_same_rows(query(spark, source), run_duckdb(sql, source))


def test_spellings_lead_to_one_product(spark):
    texts = ["Rye Bread", "Rye Bread", "RYE BREAD", " Rye Bread", "Café", "Cafe", "b\t\n b", "B b", " \r", "", None]
    tx = spark.createDataFrame([(t, Decimal("1.50") if i else None, i) for i, t in enumerate(texts)],
                               "product string, price decimal(10,2), customer_id long")
    master = products.product_master(products.product_spellings(tx))
    got = {r.product: (r.spelling_count, r.tran_count, r.sum_amount) for r in master.collect()}
    assert got == {"Rye Bread": (3, 4, Decimal("4.50")), "Café": (1, 1, Decimal("1.50")), "Cafe": (1, 1, Decimal("1.50")),
                   "B b": (2, 2, Decimal("3.00"))}
    varied = tx.unionByName(tx.withColumn("product", F.concat(F.lit("\n "), F.upper("product"), F.lit("  "))))
    assert products.product_master(products.product_spellings(varied)).count() == len(got)
    mapped = read_table(spark, HERE.clean, "product_spelling")
    assert mapped.count() == mapped.select("spelling").distinct().count()


def test_medians_of_a_product_with_most_sales(spark):
    rng = random.Random(1)
    rows = [("big", Decimal(rng.randint(-10 ** 6, 10 ** 9)) / 100) for _ in range(3001)]
    rows += [("even", Decimal(p)) for p in ("1", "2", "2", "9000000.01")] + [("one", Decimal("0.05")), (None, Decimal("1")), ("none", None)]
    frame = spark.createDataFrame(rows, "product string, price decimal(10,2)")
    got = {r[0]: r[1] for r in audit.twice_median_prices(frame).collect()}
    want = {p: 2 * median([100 * x for q_, x in rows if q_ == p]) for p in ("big", "even", "one")}
    assert got == want


def test_questionable_sales_are_listed(spark):
    listed = read_table(spark, HERE.report, "questionable_sales")
    totals = read_table(spark, HERE.report, "revenue_audit").agg(F.sum("repeated_count"), F.sum("overpriced_count")).first()
    assert tuple(totals) == tuple(listed.agg(F.sum(F.col("deliveries") - 1), F.count(F.when(F.col("overpriced"), 1))).first())


def test_a_silence_of_exactly_the_gap_continues_a_conversation(spark):
    rows = [(1, 1, "100", True), (1, 1, "100", True), (2, 1, "14500", False), (3, 1, "28901", False), (4, 1, "12x", True), (5, 1, "9" * 30, True)]
    frame = spark.createDataFrame(rows, "local_id long, talker_id long, create_time string, is_sender boolean")
    assert sorted(map(tuple, activity.chat_conversations(frame).collect())) == [(1, 100, 14500, True, 1, 1), (1, 28901, 28901, False, 0, 1)]


def test_snapshots_make_a_history(spark):
    days = [date(2020, 1, d) for d in (1, 2, 3)]
    rows = [[(1, "a"), (2, None), (2, None), (3, "x")], [(1, "b"), (2, None), (3, "x"), (3, "y")], [(1, "a"), (3, "x"), (3, "y")]]
    want = {(1, "a", days[0], days[1]), (1, "b", days[1], days[2]), (1, "a", days[2], None), (2, None, days[0], days[2]),
            (3, "x", days[0], None), (3, "y", days[1], None)}
    past = None
    for day, held in zip(days, rows):
        past = history.apply_snapshot(past, spark.createDataFrame(held, "customer_id long, job string"), day)
    again = history.apply_snapshot(past, spark.createDataFrame(rows[-1], "customer_id long, job string"), days[-1])
    corrected = history.apply_snapshot(again, spark.createDataFrame(rows[1], "customer_id long, job string"), days[-1])
    assert {tuple(r) for r in past.collect()} == {tuple(r) for r in again.collect()} == want
    assert {tuple(r) for r in corrected.collect()} == {(1, "a", days[0], days[1]), (1, "b", days[1], None), (2, None, days[0], None),
                                                      (3, "x", days[0], None), (3, "y", days[1], None)}


def test_history_table_is_kept(spark):
    customers = q.clean_customers(spark, data_dir("odd"))
    first = dimensions.record_customers(customers, date(2020, 1, 1), HERE).count()
    for _ in range(2):
        after = dimensions.record_customers(customers.where("customer_id % 2 = 0"), date(2020, 1, 2), HERE)
        assert after.count() == first == read_table(spark, HERE.clean, dimensions.HISTORY).count()
        assert after.where("valid_to is null and customer_id % 2 != 0").isEmpty()


def test_persons_equal_connected_accounts(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, " ", f"{rng.randrange(150)} 1", f" {rng.randrange(150)}1"]), rng.choice([None, f"M{rng.randrange(200)}@x ", f"m{rng.randrange(200)}@X"]))
            for i in list(range(200)) + list(range(50))]
    rows += [(1000 + i, f"c{i // 2}", f"e{(i + 1) // 2}") for i in range(60)]  # a chain
    person = {r[0]: r[0] for r in rows}
    keys = {}
    for i, card, mail in rows:
        for key in (("c", (card or "").replace(" ", "")), ("m", (mail or "").strip().lower())):
            if key[1]:
                keys.setdefault(key, set()).add(i)
    for _ in range(70):  # brute force
        for ids in keys.values():
            least = min(person[i] for i in ids)
            person.update(dict.fromkeys(ids, least))
    sizes = {p: list(person.values()).count(p) for p in person.values()}
    frame = spark.createDataFrame(rows, "customer_id long, credit_no string, email string")
    assert {tuple(r) for r in dimensions.publish_persons(frame, HERE).collect()} == {(i, p, sizes[p]) for i, p in person.items()}
    assert read_table(spark, HERE.clean, "person").count() == len(sizes)
    assert matching.match_customers(frame.limit(0)).count() == 0


def test_forecasts_beat_last_years_mean_and_ignore_the_test_months(spark):
    source = data_dir("sf0.01")
    facts = q.sales(spark, source).select("store_id", "tran_year", "tran_month", "price").cache()
    stores = q.clean_stores(spark, source)
    months = {(r[0], r[1] * 12 + r[2] - 1): float(r[3] or 0) for r in
              facts.groupBy("store_id", "tran_year", "tran_month").agg(F.sum("price")).collect()}
    end = max(m for _, m in months) + 1
    got = {(r.store_id, r.tran_year * 12 + r.tran_month - 1): r for r in forecast.store_revenue_forecast(facts, stores).collect()}
    tests = [k for k in got if k[1] < end]
    assert len(got) == 2 * len(tests) and all(r.forecast_amount >= 0 for r in got.values())
    assert all(float(got[k].sum_amount) == pytest.approx(months.get(k, 0)) for k in tests)
    ours = sum(abs(float(got[k].forecast_amount - got[k].sum_amount)) for k in tests)
    mean = {s: sum(months.get((s, m), 0) for m in range(end - 15, end - 3)) / 12 for s, _ in got}
    assert ours < sum(abs(mean[s] - months.get((s, m), 0)) for s, m in tests)
    changed = facts.withColumn("price", F.when(F.col("tran_year") * 12 + F.col("tran_month") - 1 >= end - 3, 0).otherwise(F.col("price")))
    later = {(r.store_id, r.tran_year * 12 + r.tran_month - 1): r for r in forecast.store_revenue_forecast(changed, stores).collect()}
    assert all(later[k].forecast_amount == got[k].forecast_amount for k in tests)


def test_repeats_within_seven_days_count_once(spark):
    start = datetime(2020, 1, 1, 12)
    line = '{"transaction_id":"1","price":"2"}'
    days = [(line, d) for d in (0, 0, 5, 8, 9, 15, 15.001)] + [("{bad", 1), ('{"store_id":"3"}', 9)]
    lines = spark.createDataFrame([(t, start + timedelta(days=d)) for t, d in days], "line string, arrived timestamp")
    nothing = spark.createDataFrame([], "line_sha256 string, arrived timestamp")
    whole = first_deliveries(lines, nothing)
    want = {(t, start + timedelta(days=d)) for t, d in (("1", 0), ("1", 8), ("1", 15.001), (None, 9))}
    assert {(r.transaction_id, r.arrived) for r in whole.collect()} == want
    cut = F.lit(start + timedelta(days=8.5))
    first = first_deliveries(lines.where(F.col("arrived") < cut), nothing)
    second = first_deliveries(lines.where(F.col("arrived") >= cut), first)
    assert {(r.transaction_id, r.arrived) for r in first.unionByName(second).collect()} == want


def test_a_batch_over_many_days_writes_few_files(spark, tmp_path):
    landing, table, start = str(tmp_path / "landing"), str(tmp_path / "table"), datetime(2020, 1, 1, 12)

    def deliver(days):  # sales made up for the test, each delivered on its day
        rows = [(f'{{"transaction_id":"{n}"}}', "log", start + timedelta(days=d)) for n, d in days]
        spark.createDataFrame(rows, "line string, file string, arrived timestamp").coalesce(1).write.mode("append").parquet(landing)
        start_first_deliveries(log_stream(spark, landing, "parquet"), table, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()

    deliver([(d, d) for d in range(60)])
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(list((tmp_path / "table").glob("batch_id=*/**/*.parquet"))) <= tasks
    deliver([(50, 60), (55, 60), (59, 66), (59, 67)])  # 50 comes again after ten days, the others within seven, but for the last
    found = sorted((int(r.transaction_id), (r.arrived - start).days) for r in read_first_deliveries(spark, table).collect())
    assert found == sorted([(d, d) for d in range(60)] + [(50, 60), (59, 67)])
