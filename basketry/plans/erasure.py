"""Erase customers from the published tables without changing revenue or the number of sales."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.parsing import parse_id
from basketry.plans.dimensions import HISTORY, publish_persons
from basketry.plans.layers import DEFAULT, PERIOD_KEYS, Warehouse, build_report_layer, build_summary_layer
from basketry.sources.catalog import (
    list_tables, publish_partitioned, publish_table, read_table, remove_earlier_copies,
)

# Up to this many requested ids are sent to every task, so that no sale is moved to find its customer among them.
LISTED_IDS = 1_000_000

ERASURE_SCHEMA = "layer string, table_name string, erased_count bigint, row_count bigint"


def without_customers(customers: DataFrame, erased: DataFrame) -> DataFrame:
    """The rows of all customers but those whose ``customer_id`` is in ``erased``; rows without an id stay."""
    return customers.join(erased.select("customer_id"), "customer_id", "left_anti").select(*customers.columns)


def clear_customer_ids(sales: DataFrame, erased: DataFrame, typed_id: Column) -> DataFrame:
    """All sales, with ``customer_id`` NULL where ``typed_id`` is in ``erased``.

    A list of ids that is short, or marked for broadcast, is sent to every task; otherwise the sales are joined by id, and those of a customer with
    very many sales, or of none, are split over several tasks by adaptive execution.
    """
    asked = erased.select(F.col("customer_id").alias("_id"), F.lit(True).alias("_asked")).distinct()
    marked = sales.withColumn("_id", typed_id).join(asked, "_id", "left")
    kept = F.when(F.col("_asked").isNull(), F.col("customer_id")).alias("customer_id")
    return marked.select(*[kept if c == "customer_id" else F.col(c) for c in sales.columns])


def _erase(spark: SparkSession, erased: DataFrame, database: str, name: str, moved: bool) -> tuple[int, int]:
    """Publish one table anew without the erased customers; return how many rows that changed or removed, and how many it has.

    ``moved`` says that the join with ``erased`` moves sales between tasks. Otherwise each task writes the periods that it read.
    """
    def counts() -> tuple[int, int]:
        return tuple(read_table(spark, database, name).agg(F.count(F.lit(1)), F.count("customer_id")).first())

    rows, with_id = counts()
    table = read_table(spark, database, name)
    if "price" in table.columns:  # sales stay
        text = dict(table.dtypes)["customer_id"] == "string"
        cleared = clear_customer_ids(table, erased, parse_id("customer_id") if text else F.col("customer_id"))
        if "tran_year" in table.columns:
            publish_partitioned(cleared, database, name, PERIOD_KEYS, rebalance=moved)
        else:
            publish_table(cleared, database, name)
    else:
        publish_table(without_customers(table, erased), database, name)
    spark.catalog.refreshTable(f"`{database}`.`{name}`")
    rows_left, with_id_left = counts()
    return with_id - with_id_left, rows_left


def erase_customers(erased: DataFrame, wh: Warehouse = DEFAULT) -> DataFrame:
    """Erase the customers whose ``customer_id`` is in ``erased``; return what was erased per table of the raw and clean layers.

    Their rows leave the customer tables and the customer history. Their sales stay, without a customer,
    also in the list of questionable ones. Persons are matched anew where they were
    published, and the summary and report layers are built anew. Then the earlier copies of all these tables are removed from disk.
    Only copies that this process wrote can be: the log names those of other runs, for the warehouse's retention to remove. So it does
    with the checkpoint folder: ``spark.cleaner.referenceTracking.cleanCheckpoints`` removes its checkpoints, but not the folders named
    ``stored-...``, which hold customer ids too. The source tables are not touched.

    An erasure that stopped half-way is completed by running it again; a second run erases nothing.
    """
    spark = erased.sparkSession
    ids = erased.select("customer_id").where("customer_id is not null").distinct().persist()
    many = ids.count() > LISTED_IDS
    asked = ids if many else F.broadcast(ids)
    tables = [("raw", wh.raw, "customer"), ("raw", wh.raw, "transaction"), ("clean", wh.clean, "customer"),
              ("clean", wh.clean, "transaction"), ("clean", wh.clean, "transaction_rejects")]
    rows = [(layer, name, *_erase(spark, asked, database, name, many)) for layer, database, name in tables]
    others = [(wh.clean, HISTORY), (wh.report, "questionable_sales")]
    for database, name in others:
        if spark.catalog.tableExists(f"`{database}`.`{name}`"):
            _erase(spark, asked, database, name, many)
    ids.unpersist()
    if spark.catalog.tableExists(f"`{wh.clean}`.`customer_person`"):
        publish_persons(read_table(spark, wh.raw, "customer").select("customer_id", "credit_no", "email").where("customer_id is not null"), wh)
    build_summary_layer(spark, wh)
    build_report_layer(spark, wh)
    for database in (wh.raw, wh.clean, wh.summary, wh.report):
        for name in list_tables(spark, database):
            for folder in remove_earlier_copies(spark, database, name):
                logging.getLogger(__name__).warning("An earlier copy written by another run stays on disk: %s", folder)
    return spark.createDataFrame(rows, ERASURE_SCHEMA)
