"""The chance that a customer returns: its laws, its accuracy, and hand-made standings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from basketry.operators.returning import customer_return_forecast, customer_standings, return_probability
from basketry.plans import queries as q
from tests.conftest import data_dir

LAST = datetime(2020, 1, 1, 12)


def test_standings_count_whole_periods(spark):
    ages = [("new", 0), ("edge", 89), ("edge", 90), ("old", 500), ("old", 500), ("steady", 10), ("steady", 100), ("steady", 200)]
    days = spark.createDataFrame([(c, (LAST - timedelta(days=a)).date(), 1) for c, a in ages], "customer_id string, day date, sales long")
    got = {(r.customer_id, r.cut): (r.level, r.pause, r.returned)
           for r in customer_standings(days, days.agg(F.max("day").alias("last_day")), 3).collect()}
    assert got == {("new", 0): (4, 0, False), ("edge", 0): (6, 0, False), ("edge", 1): (4, 0, True), ("old", 0): (0, 4, False),
                   ("old", 1): (0, 4, False), ("old", 2): (6, 3, False), ("steady", 0): (8, 0, False),
                   ("steady", 1): (6, 0, True), ("steady", 2): (4, 0, True)}


def test_shares_are_drawn_to_wider_groups(spark):
    rows = [(i, 0, 8, 0, True) for i in range(40)] + [(i, 0, 8, 1, False) for i in range(40)] + [(i, 0, 1, 0, False) for i in range(80)]
    past = spark.createDataFrame(rows, "customer_id long, cut int, level long, pause long, returned boolean")
    now = spark.createDataFrame([(1, 8, 0), (2, 8, 1), (3, 1, 0), (4, 99, 0)], "customer_id long, level long, pause long")
    got = {r.customer_id: r.probability for r in return_probability(past, now).collect()}
    level = (40 + 20 * 0.25) / 100
    assert abs(got[1] - (40 + 20 * level) / 60) < 1e-12 and abs(got[2] - 20 * level / 60) < 1e-12
    assert got[3] < 0.1 and abs(got[4] - 0.25) < 1e-12
    assert {r.probability for r in return_probability(past.limit(0), now).collect()} == {0.5}


def test_later_sales_do_not_move_the_test(spark):
    source = data_dir("odd")
    tx, customers = q.sales(spark, source), q.clean_customers(spark, source)
    rows = {r.customer_id: r for r in customer_return_forecast(tx, customers).collect()}
    last = tx.agg(F.max("tran_dt")).first()[0]
    start = datetime(last.year, last.month, last.day) - timedelta(days=89)
    changed = tx.where((F.col("tran_dt") < F.lit(start)) | (F.col("tran_dt") == F.lit(last)))
    others = {r.customer_id: r for r in customer_return_forecast(changed, customers).collect()}
    tested = {c for c, r in rows.items() if r.test_probability is not None}
    assert len(tested) > 100 and tested == {c for c, r in others.items() if r.test_probability is not None}
    assert all(rows[c].test_probability == others[c].test_probability for c in tested)

    bought = {r[0] for r in tx.where(F.col("tran_dt") >= F.lit(start)).select("customer_id").distinct().collect()}
    assert all(r.returned == (c in bought) for c, r in rows.items() if c in tested)
    assert all(r.returned is None for c, r in rows.items() if c not in tested)
    assert all(0 <= r.next_probability <= 1 for r in rows.values())
    known = {r[0] for r in customers.select("customer_id").collect()} - {None}
    assert set(rows) == known & {r[0] for r in tx.select("customer_id").distinct().collect()}

    back = [r.test_probability for r in rows.values() if r.returned]
    gone = [r.test_probability for r in rows.values() if r.returned is False]
    pairs = sum((b > g) + (b == g) / 2 for b in back for g in gone)
    assert pairs >= 0.6 * len(back) * len(gone)
    assert abs(sum(back + gone) / len(tested) - len(back) / len(tested)) <= 0.1
