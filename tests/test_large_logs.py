"""Steps that must stay cheap on long logs: each line is parsed once, and buyers are not multiplied to count them."""

from __future__ import annotations

import pytest

from basketry.functions.parsing import PLAIN_LINE, select_json_fields
from basketry.operators import cleaning, quality, scoring, summaries
from basketry.plans import incremental, layers, queries


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    """A source folder with one customer, one store, two sales and one review, all made up for the test."""
    folder = str(tmp_path_factory.mktemp("shop"))
    sale = '{"transaction_id":"%d","customer_id":"1","store_id":"2","price":"3.50","product":"Tea","date":"2020-1-2","time":"%s"}'
    log = "select '{}' line, '{}' file, timestamp'2020-01-02 10:00:00' arrived"
    tables = {
        "shoppers": "select 1D customer_id, 'A' customer_name, '4' credit_no, 'visa' credit_type, 'Clerk' job, 'Female' gender, 'China' country, 'a@b.example' email",
        "outlets": "select 2L store_id, 'Shop' store_name, 5D employee_number",
        "txn_log": " union all ".join(log.format(sale % (10, time), "sales") for time in ("9:30", "25:00:00")),
        "review_log": log.format('{"transaction_id":"10","store_id":"2","review_score":"4"}', "reviews"),
    }
    for name, rows in tables.items():
        spark.sql(rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_release_parses_each_sales_line_once(spark, shop, monkeypatch):
    given = {}
    monkeypatch.setattr(layers, "_write_clean", lambda raw, write: given.update(raw))
    layers.write_clean_release(spark, shop, layers.Warehouse(clean="clean_parsed_once"))
    assert "json_tuple" not in _plan(given["transaction"])
    assert given["transaction"].count() == 2


def test_incremental_refresh_parses_each_sales_line_once(spark, shop, monkeypatch):
    plans, rekey = [], cleaning.rekey_duplicates

    def seen(repaired, **options):
        plans.append(_plan(repaired))
        return rekey(repaired, **options)

    monkeypatch.setattr(cleaning, "rekey_duplicates", seen)
    incremental.incremental_clean_refresh(spark, shop, layers.Warehouse(clean="clean_refreshed_once"))
    assert len(plans) == 1 and "json_tuple" not in plans[0]


def test_quality_report_parses_each_sales_line_once(spark, shop, monkeypatch):
    given = []
    monkeypatch.setattr(quality, "ingest_quality_report", lambda *tables: given.extend(tables) or tables[0])
    queries.ingest_quality_report(spark, shop)
    assert all("json_tuple" not in _plan(df) for df in given[1:3])


def test_buyers_are_counted_in_their_first_week_of_each_period(spark):
    sales = [(2020, 1, 1, 1, 7), (2020, 1, 1, 1, 7), (2020, 1, 1, 2, 7), (2020, 1, 2, 1, 7), (2020, 1, 2, 1, 8), (2020, 2, 4, 1, 7),
             (2021, 1, 1, 1, 8), (2021, 1, 1, 1, None), (2021, 1, 3, 1, None)]
    tx = spark.createDataFrame(sales, "tran_year int, tran_quarter int, tran_month int, tran_month_week int, customer_id long")
    rollup = summaries.unique_customers_rollup(tx)
    assert not [line for line in _plan(rollup).splitlines() if "Expand" in line and "customer_id" in line]
    counts = {(r["gid"], *[r[k] for k in summaries.WEEK_KEYS if r[k] is not None]): r["uq_customer_count"] for r in rollup.collect()}
    assert counts == {
        (0, 2020, 1, 1, 1): 1, (0, 2020, 1, 1, 2): 1, (0, 2020, 1, 2, 1): 2, (0, 2020, 2, 4, 1): 1, (0, 2021, 1, 1, 1): 1, (0, 2021, 1, 3, 1): 0,
        (1, 2020, 1, 1): 1, (1, 2020, 1, 2): 2, (1, 2020, 2, 4): 1, (1, 2021, 1, 1): 1, (1, 2021, 1, 3): 0,
        (3, 2020, 1): 2, (3, 2020, 2): 1, (3, 2021, 1): 1, (7, 2020): 2, (7, 2021): 1, (15,): 2}


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_sales_are_moved_once_to_find_repeated_ids(spark, monkeypatch):
    rows = [(i, c, 1, None, "Tea", f"2020-01-0{d}") for i, c, d in ((1, 1, 2), (1, 1, 1), (1, 1, 1), (2, 3, 1), (None, 4, 1), (None, 4, 1), (9, 5, 1))]
    sales = spark.createDataFrame(rows, "transaction_id long, customer_id long, store_id long, price decimal(10,2), product string, day string")
    sales = sales.select("*", sales.day.cast("timestamp_ntz").alias("tran_dt")).drop("day")
    marks, store = [], cleaning.store
    monkeypatch.setattr(cleaning, "store", lambda df: marks.append(df) or store(df))
    few = cleaning.rekey_duplicates(sales)
    moved = [line for line in marks[-1]._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [row_number" in line]
    assert len(moved) == 1
    monkeypatch.setattr(cleaning, "CROWDED_ROWS", 1)  # ids that come twice now count as crowded
    crowded = cleaning.rekey_duplicates(sales)
    assert sorted(map(repr, few.collect())) == sorted(map(repr, crowded.collect()))
    assert sorted(r.transaction_id or 0 for r in few.collect()) == [0, 1, 2, 9, 10, 11, 12]


def test_zero_filled_months_are_laid_out_after_the_join(spark):
    tx = spark.createDataFrame([(1, 2020, 1, 5), (None, 2020, 1, 5)], "customer_id long, tran_year int, tran_month int, price int")
    tx = tx.withColumn("price", tx.price.cast("decimal(10,2)"))
    months = spark.createDataFrame([(2020, 1), (2020, 2)], "tran_year int, tran_month int")
    spend = summaries.customer_month_spend(tx, spark.createDataFrame([(1,), (2,), (2,), (None,)], "customer_id long"), months)
    joins = [line for line in _plan(spend).splitlines() if "Join " in line]
    assert len(joins) == 2 and "LeftOuter" in joins[1]
    assert sorted((r.gid, r.tran_month or 0, r.customer_id, int(r.sum_amount), r.tran_count) for r in spend.collect()) == [
        (0, 1, 1, 5, 1), (0, 1, 2, 0, 0), (0, 2, 1, 0, 0), (0, 2, 2, 0, 0), (6, 0, 1, 5, 1), (6, 0, 2, 0, 0)]


def test_pairs_and_products_of_a_store_are_dealt_once(spark):
    schema = "store_id long, customer_id long, product string, tran_year int, tran_month int, price decimal(10,2), transaction_id long"
    tx = spark.createDataFrame([], schema)
    assert _shuffles(scoring.store_customer_monthly(tx)) == _shuffles(summaries.store_product_reach(tx)) == 1


def test_plain_lines_need_no_further_examination(spark):
    # Lines made up for the test: the first two are plain, the others hold a number, a blank, an escape, an inner object, or stop early.
    lines = ['{"id":"7"}', '{"id":"7","note":"a, b: c"}', '{"id":7}', '{"id": "7"}', '{"id":"7","note":"\\""}', '{"note":{"id":"8"},"id":"7"}', '{"id":"7"', None]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, line string")
    assert {r.n for r in df.where(df.line.rlike(PLAIN_LINE)).collect()} == {0, 1}
    fields = select_json_fields(df, "line", ["id"], keep=["n"])
    assert {r.n: r.id for r in fields.collect()} == dict.fromkeys(range(6), "7") | {6: None, 7: None}
    assert "_plain" in _plan(fields)
