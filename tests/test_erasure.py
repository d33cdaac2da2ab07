"""Erased customers leave every published table and the disk; revenue and other customers stay as they were."""

from __future__ import annotations

import os
from datetime import date
from urllib.parse import urlparse

from pyspark.sql import functions as F

from basketry.functions.parsing import parse_id
from basketry.plans import erasure
from basketry.plans.dimensions import publish_persons, record_customers
from basketry.plans.erasure import clear_customer_ids, erase_customers
from basketry.plans.layers import Warehouse, build_clean_layer, build_report_layer, build_summary_layer, load_raw_layer
from basketry.sources.catalog import ensure_database, list_tables, read_table
from tests.conftest import data_dir

HERE = Warehouse(*(f"{layer}_erasure" for layer in ("raw", "clean", "summary", "report")))
SALES = [(HERE.raw, "transaction"), (HERE.clean, "transaction"), (HERE.clean, "transaction_rejects")]


def test_raw_ids_count_by_their_typed_value(spark):
    sales = spark.createDataFrame([("70", 1), (" 70", 2), ("70.0", 3), ("7", 4), (None, 5), ("+70", 6)], "customer_id string, n int")
    asked = spark.createDataFrame([(70,), (70,), (None,)], "customer_id long")
    cleared = clear_customer_ids(sales, asked, parse_id("customer_id"))
    typed = {r.n: r.i for r in sales.select("n", parse_id("customer_id").alias("i")).collect()}
    assert {r.n: r.customer_id for r in cleared.collect()} == {
        r.n: None if typed[r.n] == 70 else r.customer_id for r in sales.collect()}
    assert typed[2] == 70 and typed[3] is None


def test_erased_customers_leave_everything(spark):
    load_raw_layer(spark, data_dir("odd"), HERE)
    build_clean_layer(spark, HERE)
    build_summary_layer(spark, HERE)
    build_report_layer(spark, HERE)
    customers = read_table(spark, HERE.raw, "customer")
    record_customers(read_table(spark, HERE.clean, "customer"), date(2020, 1, 1), HERE)
    publish_persons(customers.select("customer_id", "credit_no", "email"), HERE)
    ids = {r[0] for r in customers.select("customer_id").distinct().collect() if r[0] is not None and r[0] > 0 and r[0] % 10 == 0}
    asked = spark.createDataFrame([(i,) for i in sorted(ids)], "customer_id long")

    def sales():
        found = {}
        for database, name in SALES:
            rows = [r.asDict() for r in read_table(spark, database, name).withColumn("typed", parse_id(F.col("customer_id").cast("string"))).collect()]
            found[database, name] = rows
        return found

    def as_seen(rows, erased):
        return sorted(repr(sorted((k, None if k in ("customer_id", "typed") and r["typed"] in erased else v) for k, v in r.items())) for r in rows)

    before, people = sales(), sorted(map(repr, (r for r in customers.collect() if r.customer_id not in ids)))
    wanted = [sum(r["typed"] in ids for r in before[table]) for table in SALES]
    assert min(wanted) > 0

    result = {(r.layer, r.table_name): (r.erased_count, r.row_count) for r in erase_customers(asked, HERE).collect()}
    after = sales()
    assert [result[key][0] for key in (("raw", "transaction"), ("clean", "transaction"), ("clean", "transaction_rejects"))] == wanted
    for table in SALES:
        assert as_seen(after[table], ()) == as_seen(before[table], ids)
    assert sorted(map(repr, read_table(spark, HERE.raw, "customer").collect())) == people
    assert result["raw", "customer"][1] == result["clean", "customer"][1] == len(people)

    for database in (HERE.raw, HERE.clean, HERE.summary, HERE.report):
        location = next(r[1] for r in spark.sql(f"DESCRIBE DATABASE {database}").collect() if r[0].lower() == "location")
        folders = [f.split(".")[0] for f in os.listdir(urlparse(location).path) if "." in f]
        assert sorted(folders) == list_tables(spark, database)  # one copy of each table is left on disk
        for name in list_tables(spark, database):
            table = read_table(spark, database, name)
            for column in {"customer_id", "person_id"} & set(table.columns):
                typed = parse_id(F.col(column).cast("string"))
                assert table.where(typed.isin(ids)).count() == 0, (database, name)

    assert {r.erased_count for r in erase_customers(asked, HERE).collect()} == {0}


def test_no_sale_is_moved_to_look_up_its_customer(spark, monkeypatch):
    wh = Warehouse(*(f"{layer}_lookup" for layer in ("raw", "clean", "summary", "report")))
    load_raw_layer(spark, data_dir("odd"), wh)
    build_clean_layer(spark, wh)
    for database in (wh.summary, wh.report):
        ensure_database(spark, database)
    plans = []

    def seen(publish):
        def keep_plan(df, *args, **kwargs):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return publish(df, *args, **kwargs)
        return keep_plan

    for name in ("publish_table", "publish_partitioned"):
        monkeypatch.setattr(erasure, name, seen(getattr(erasure, name)))
    for name in ("build_summary_layer", "build_report_layer"):  # they are tested above
        monkeypatch.setattr(erasure, name, lambda *_: None)
    asked = read_table(spark, wh.raw, "customer").where("customer_id > 0 and customer_id % 10 = 0").select("customer_id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a list whose size Spark overestimates
    try:
        assert sum(r.erased_count for r in erase_customers(asked, wh).collect()) > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) >= 5 and not any("SortMergeJoin" in plan for plan in plans)
