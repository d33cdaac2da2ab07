"""Small hand-built cases, odd rows included, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry.functions.parsing import parse_decimal, parse_id
from basketry.functions.timestamps import repair_timestamp
from basketry.operators import activity, cleaning, reports, scoring, summaries
from basketry.sources.logs import ingest_transaction_log, parse_log_lines

TX_SCHEMA = ("transaction_id bigint, customer_id bigint, store_id bigint, price decimal(10,2), "
             "product string, tran_dt timestamp_ntz")


def _tx(spark, rows):
    return cleaning.add_calendar_keys(spark.createDataFrame(rows, TX_SCHEMA))


def _ts(text):
    return dt.datetime.fromisoformat(text)


def test_log_lines_keep_broken_rows_and_number_literals(spark):
    # Made-up log lines for the test, including broken ones.
    lines = ['{"transaction_id":"7","price":98.610,"product":"Tea"}', '{bad', '', 'null', '[]',
             '{"transaction_id":"8","product":"Milk","date":"2018-1-2"', '{"transaction_id":" 9 ","price":null}']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = ingest_transaction_log(df).collect()
    assert len(rows) == len(lines)
    assert rows[0]["price"] == "98.610" and rows[0]["product"] == "Tea" and rows[0]["store_id"] is None
    assert all(all(v is None for v in r) for r in rows[1:6])
    assert rows[6]["transaction_id"] == " 9 " and rows[6]["price"] is None


def test_log_lines_with_deeply_nested_objects(spark):
    # Made-up log lines for the test, including broken ones.
    deep = '{"price":1,"x":[' * 40 + '"}{"' + "]}" * 40
    lines = [f'{{"extra":{deep},"price":98.610,"product":"Tea"}}', f'{{"product":"Tea","extra":{deep}}}',
             f'{{"product":"Tea","extra":{deep}', f'{{"product":"Tea","extra":{deep[:-1]}}}', f'{{"product":"Tea"}},{deep}']
    rows = ingest_transaction_log(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [(r["price"], r["product"]) for r in rows] == [("98.610", "Tea"), (None, "Tea"), *[(None, None)] * 3]


def test_typed_casts(spark):
    df = spark.createDataFrame([(" 7 ", "1.005"), ("1.5", ""), ("7.0", "1e2"), ("TX7", "-3.50"), (None, "$5"),
                                ("99999999999999999999", "100000000")], "i string, p string")
    got = df.select(parse_id("i").alias("i"), parse_decimal("p", 10, 2).alias("p")).collect()
    assert [r["i"] for r in got] == [7, None, None, None, None, None]
    assert [r["p"] for r in got] == [Decimal("1.01"), None, Decimal("100.00"), Decimal("-3.50"), None, None]


def test_timestamp_repair(spark):
    cases = [("2024-1-3", "24:10:11", "2024-01-04T00:10:11"), ("2018-12-31", "25:0:0", "2019-01-01T01:00:00"),
             ("2020-2-28", "47:59:59", "2020-02-29T23:59:59"), ("2018-1-5", "9:5", "2018-01-05T09:05:00"),
             ("2018-1-5", "48:0:0", None), ("2018-1-5", "1:1:60", None), ("2018-1-5", "1:05 PM", None),
             ("2018-1-5", None, None), ("2018-2-30", "1:0:0", None), ("20180405", "1:0:0", None),
             ("2018-1-5", " 1:0:0", None)]
    df = spark.createDataFrame([(d, t) for d, t, _ in cases], "d string, t string")
    got = [r[0] for r in df.select(repair_timestamp("d", "t")).collect()]
    assert got == [None if e is None else _ts(e) for _, _, e in cases]


def test_rekey_example(spark):
    day = "2018-01-01T"
    rows = [(1, 1, 1, Decimal("1.00"), "a", _ts(day + "10:00:00")), (1, 1, 1, Decimal("1.00"), "a", _ts(day + "09:00:00")),
            (5, 1, 1, Decimal("1.00"), "a", _ts(day + "08:00:00")), (5, 1, 1, Decimal("1.00"), "a", _ts(day + "11:00:00")),
            (5, 1, 1, Decimal("1.00"), "a", _ts(day + "12:00:00"))]
    out = cleaning.rekey_duplicates(spark.createDataFrame(rows, TX_SCHEMA))
    got = sorted((r["tran_dt"].hour, r["transaction_id"]) for r in out.collect())
    assert got == [(8, 5), (9, 1), (10, 6), (11, 7), (12, 8)]


def test_rekey_ties_nulls_and_copies(spark):
    t = _ts("2018-01-01T10:00:00")
    rows = [(1, 9, 1, Decimal("1.00"), "a", t), (1, 3, 1, Decimal("1.00"), "a", t),
            (None, 4, 1, Decimal("1.00"), "a", t), (None, 4, 1, Decimal("1.00"), "a", t),
            (2, 5, 1, None, None, t), (2, 5, 1, None, None, t), (2, 5, 1, None, None, t)]
    out = cleaning.rekey_duplicates(spark.createDataFrame(rows, TX_SCHEMA)).collect()
    assert len(out) == len(rows)
    ids = [r["transaction_id"] for r in out]
    assert ids.count(None) == 1 and len(set(ids)) == len(ids)
    by_customer = {}
    for r in out:
        by_customer.setdefault(r["customer_id"], []).append(r["transaction_id"])
    assert by_customer[3] == [1] and by_customer[9] == [4]
    assert sorted(by_customer[4], key=lambda x: (x is not None, x)) == [None, 3]
    assert sorted(by_customer[5]) == [2, 5, 6]


def test_calendar_keys(spark):
    rows = [(i, 1, 1, Decimal("1.00"), "a", _ts(s)) for i, s in
            enumerate(["2018-03-07T00:00:00", "2018-03-08T02:00:00", "2018-03-28T03:00:00", "2018-03-29T23:00:00"])]
    got = _tx(spark, rows).orderBy("transaction_id").select("tran_month_week", "tran_range", "tran_quarter").collect()
    assert [(r[0], r[1]) for r in got] == [(1, 1), (2, 1), (4, 2), (5, 8)] and got[0][2] == 1


def test_customer_email_domain(spark):
    df = spark.createDataFrame([(1, "a@b@c"), (2, "abc"), (3, None), (None, "x@Y.Example")],
                               "customer_id bigint, email string")
    df = df.select("customer_id", *[F.lit(None).cast("string").alias(c) for c in
                                    ["customer_name", "credit_no", "credit_type", "job", "gender", "country"]], "email")
    got = [r["email"] for r in cleaning.clean_customers(df).orderBy(F.col("customer_id").asc_nulls_last()).collect()]
    assert got == ["c", "", None, "Y.Example"]


def test_rollup_fills_gaps_and_keeps_large_sums(spark):
    tx = _tx(spark, [(1, 1, 1, Decimal("10.00"), "a", _ts("2018-01-01T10:00:00")),
                     (2, 1, 1, Decimal("20.00"), "a", _ts("2018-01-03T10:00:00"))])
    cal = summaries.calendar_spine(tx)
    assert cal.count() == 24
    roll = summaries.sales_time_rollup(tx, cal)
    total = roll.where("gid = 63").first()
    assert total["sum_amount"] == Decimal("30.00") and total["tran_count"] == 2
    jan2 = roll.where("gid = 1 and tran_day = 2").first()
    assert jan2["sum_amount"] == 0 and jan2["tran_count"] == 0 and jan2["avg_amount"] == 0
    big = _tx(spark, [(1, 1, 1, Decimal("60000000.00"), "a", _ts("2018-01-01T10:00:00")),
                      (2, 1, 1, Decimal("60000000.00"), "a", _ts("2018-01-01T11:00:00"))])
    assert summaries.sales_time_rollup(big).where("gid = 63").first()["sum_amount"] == Decimal("120000000.00")


def test_distinct_buyers_and_monthly_sales(spark):
    tx = _tx(spark, [(1, 7, 1, Decimal("1.00"), "p", _ts("2018-01-05T10:00:00")),
                     (2, 7, 1, Decimal("1.00"), "p", _ts("2018-02-05T10:00:00"))])
    roll = {r["gid"]: r["uq_customer_count"] for r in summaries.unique_customers_rollup(tx).collect()
            if r["gid"] in (1, 3)}
    assert roll == {1: 1, 3: 1}
    rows = [(i, 1, 1, Decimal("1.00"), "p", _ts("2018-01-0%dT10:00:00" % (i + 1))) for i in range(2)]
    rows += [(10 + i, 1, 1, Decimal("1.00"), "p", _ts("2019-01-0%dT10:00:00" % (i + 1))) for i in range(4)]
    assert summaries.product_summary(_tx(spark, rows)).first()["avg_month_count"] == Decimal("3.00")


def test_recency_bounds_are_inclusive(spark):
    latest = dt.datetime(2018, 6, 30, 12)
    rows = [(i, 1, 1, Decimal("1.00"), "a", latest - dt.timedelta(days=d)) for i, d in enumerate([0, 21, 22, 90, 91])]
    r = scoring.store_customer_recency(_tx(spark, rows)).first()
    assert r["sum_count_recent_3_week"] == 2 and r["sum_count_recent_3_month"] == 4


def test_loyalty_drops_pairs_inactive_for_three_weeks(spark):
    latest = dt.datetime(2018, 6, 30, 12)
    rows = [(1, 1, 1, Decimal("5.00"), "a", latest), (2, 2, 1, Decimal("5.00"), "a", latest - dt.timedelta(days=22))]
    got = scoring.loyalty_score(_tx(spark, rows)).collect()
    assert [(r["store_id"], r["customer_id"]) for r in got] == [(1, 1)]


def test_store_score_needs_every_feature(spark):
    t = _ts("2018-01-01T10:00:00")
    tx = _tx(spark, [(1, 1, 1, Decimal("5.00"), "a", t), (2, 2, 2, Decimal("5.00"), "a", t)])
    rv = spark.createDataFrame([(1, 1, Decimal("4.00"))], "transaction_id bigint, store_id bigint, review_score decimal(3,2)")
    got = scoring.store_score(tx, rv).collect()
    assert [(r["store_id"], r["sale_factor"]) for r in got] == [(1, Decimal("1.0000"))]


def test_top_n_keeps_ties(spark):
    seg = spark.createDataFrame([(6, c, n) for c, n in [("a", 9), ("b", 9), ("c", 7), ("d", 5), ("e", 3)]],
                                "gid bigint, credit_type string, agg_cnt bigint")
    got = sorted((r["credit_type"], r["rnk"]) for r in reports.top_card_types(seg).collect())
    assert got == [("a", 1), ("b", 1), ("c", 2), ("d", 3)]


def test_dense_rank_without_one_task_window(spark):
    df = spark.createDataFrame([("a", Decimal("5")), ("b", None), ("c", Decimal("7")), ("d", Decimal("5"))],
                               "product string, sum_amount decimal(18,2)")
    got = sorted((r["product"], r["rnk"]) for r in reports.product_revenue_rank(df).collect())
    assert got == [("a", 2), ("b", 3), ("c", 1), ("d", 2)]


def test_month_over_month_year_boundary(spark):
    sales = spark.createDataFrame([(1, 2017, 11, Decimal("10")), (1, 2017, 12, Decimal("15")),
                                   (1, 2018, 1, Decimal("12")), (1, 2018, 3, Decimal("9"))],
                                  "store_id bigint, tran_year int, tran_month int, sum_amount decimal(18,2)")
    stores = spark.createDataFrame([(1, "One", 3)], "store_id bigint, store_name string, employee_number int")
    cal = spark.createDataFrame([(y, m) for y, m in [(2017, 11), (2017, 12), (2018, 1), (2018, 2), (2018, 3)]],
                                "tran_year int, tran_month int")
    got = {r["chain_name"]: r["chain_value"] for r in reports.store_month_over_month(sales, stores, cal).collect()}
    assert got == {"11/10": None, "12/11": Decimal("5.00"), "1/12": Decimal("-3.00"), "2/1": None, "3/2": None}


def test_null_country_counts_as_foreign(spark):
    by_country = spark.createDataFrame([("China", Decimal("5"), 1, 1), (None, Decimal("3"), 2, 1), ("China ", Decimal("1"), 1, 1)],
                                       "country string, sum_amount decimal(18,2), tran_count bigint, uq_customer_count bigint")
    r = reports.domestic_foreign_kpis(by_country).first()
    assert r["domestic_amount"] == Decimal("5.00") and r["foreign_amount"] == Decimal("4.00") and r["foreign_count"] == 3


def test_daypart_bands(spark):
    # Made-up chat rows for the test.
    times = ["2024-01-01 01:59:00", "2024-01-01 02:00:00", "2024-01-01 05:59:00", "2024-01-01 22:00:00", None,
             "2024/01/01 03:00", "2024-01-01 03:00:00.123"]
    df = spark.createDataFrame([(t,) for t in times], "str_time string")
    got = {r["time_slot"]: r["chat_count"] for r in activity.activity_by_daypart(df).collect()}
    assert got == {"02-06": 2, "22-02": 5}
    assert activity.activity_in_hours(df).count() == 2


def test_churn_across_year_end_gaps_and_null_keys(spark):
    p = Decimal("1.00")
    rows = [(1, 10, 1, p, "a", _ts("2018-11-02T10:00:00")), (2, 10, 1, p, "a", _ts("2018-12-20T10:00:00")),
            (3, 10, 1, p, "a", _ts("2019-01-03T10:00:00")),  # customer 10 stays from Q4 2018 into Q1 2019
            (4, 11, 1, p, "a", _ts("2018-10-05T10:00:00")),  # customer 11 skips Q1 2019, returns in Q2
            (5, 11, 1, p, "a", _ts("2019-05-05T10:00:00")),
            (6, 12, 2, p, "a", _ts("2018-10-05T10:00:00")),  # bought in store 2, then only in store 1
            (7, 12, 1, p, "a", _ts("2019-02-05T10:00:00")),
            (8, None, 1, p, "a", _ts("2019-02-05T10:00:00")), (9, 13, None, p, "a", _ts("2019-02-05T10:00:00")),
            (10, 13, 1, p, "a", None)]
    got = {(r["store_id"], r["tran_year"], r["tran_quarter"]):
           (r["active_customers"], r["retained_customers"], r["churned_customers"], r["churn_rate"])
           for r in scoring.store_customer_churn(_tx(spark, rows)).collect()}
    # Q2 2019 is the latest quarter and has no following quarter.
    assert got == {(1, 2018, 4): (2, 1, 1, 0.5), (2, 2018, 4): (1, 0, 1, 1.0), (1, 2019, 1): (2, 0, 2, 1.0)}


@pytest.mark.parametrize("line,price", [
    ('{"extra":{"price":5},"price": "7"}', "7"),
    ('{"extra":{"price":"5"},"price":9.350}', "9.350"),
    ('{"extra":{"a":{"price":"5"}},"price":1.10}', "1.10"),
    ('{"price":"7"}\r', "7"),
    ('\t{"price":7.0}\t', "7.0"),
    ('{"price":"7"} {"price":"8"}', None),
    ('{"product":"a{b","price":7}', "7"),
    ('{"product":"a}b","price":7}', "7"),
    ('{"price":"1"}}', None),
    ('{"price":"1"}x}', None),
])
def test_log_line_takes_its_own_keys(spark, line, price):
    lines = spark.createDataFrame([(line,)], "line string")
    assert parse_log_lines(lines, ["price"]).first()[0] == price


def test_times_with_a_trailing_newline_are_not_repaired(spark):
    rows = spark.createDataFrame([("2018-1-1", "1:0:0\n"), ("2018-1-1\n", "1:0:0"), ("2018-1-1", "1:0:0")], "d string, t string")
    assert [r[0] is None for r in rows.select(repair_timestamp("d", "t")).collect()] == [True, True, False]
