"""Jobs that keep dimensions and audits which the nightly layers don't: products, customer history, persons, questionable revenue.

Each returns its main table as published.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import audit, history, matching, products
from basketry.plans.layers import DEFAULT, Warehouse
from basketry.plans.queries import sales
from basketry.session import materialize
from basketry.sources.catalog import publish_table, read_table
from basketry.sources.tables import read_source

HISTORY = "customer_history"


def publish_products(spark: SparkSession, source_dir: str, wh: Warehouse = DEFAULT) -> DataFrame:
    """Publish ``product``, one row per product, and ``product_spelling``, which maps every text of the tills to its product."""
    spellings = publish_table(products.product_spellings(sales(spark, source_dir)), wh.clean, "product_spelling")
    return publish_table(products.product_master(spellings), wh.clean, "product")


def audit_revenue(spark: SparkSession, source_dir: str, wh: Warehouse = DEFAULT) -> DataFrame:
    """Publish ``questionable_sales``, those delivered repeatedly or overpriced, and their weight per quarter as ``revenue_audit``."""
    found = materialize(audit.delivered_sales(read_source(spark, source_dir, "txn_log")))
    judged = materialize(audit.judge_sales(found))
    publish_table(audit.questionable_sales(judged), wh.report, "questionable_sales")
    return publish_table(audit.revenue_audit(judged), wh.report, "revenue_audit")


def record_customers(customers: DataFrame, day: date, wh: Warehouse = DEFAULT) -> DataFrame:
    """Bring the table ``customer_history`` up to date with the customer snapshot of ``day``.

    Customers without an id are left out. Recording the last snapshot again changes nothing.
    """
    spark = customers.sparkSession
    exists = spark.catalog.tableExists(f"`{wh.clean}`.`{HISTORY}`")
    before = read_table(spark, wh.clean, HISTORY) if exists else None
    return publish_table(history.apply_snapshot(before, customers.where(F.col("customer_id").isNotNull()), day), wh.clean, HISTORY)


def publish_persons(accounts: DataFrame, wh: Warehouse = DEFAULT) -> DataFrame:
    """Publish ``person``, one row per person, and ``customer_person``, which gives every account its person."""
    matched = publish_table(matching.match_customers(accounts), wh.clean, "customer_person")
    publish_table(matched.select("person_id", "account_count").distinct(), wh.clean, "person")
    return matched
