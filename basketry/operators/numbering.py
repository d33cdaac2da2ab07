"""Consecutive numbering of rows in a global order, without a one-task window.

A window with no partition clause sends every row through one task. Here
the rows are range-partitioned by the sort key instead (Spark samples the
key to pick balanced ranges), written once to the checkpoint folder so the
partitioning and row order are fixed, counted per partition, and numbered
as ``offset of the partition + position within it``. Only the per-partition
counts -- one row per partition, a bound known in advance -- are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import materialize

# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def number_in_order(df: DataFrame, order_by: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name``: 1, 2, ... in the order of ``order_by``.

    The order keys should make rows distinct (add tie-breakers); equal keys
    receive consecutive numbers in an arbitrary order.
    """
    ordered = materialize(df.orderBy(*order_by))
    with_pos = ordered.withColumn("_mid", F.monotonically_increasing_id())
    with_pos = with_pos.select(
        "*",
        F.shiftright("_mid", _PARTITION_SHIFT).alias("_pid"),
        F.col("_mid").bitwiseAND((1 << _PARTITION_SHIFT) - 1).alias("_pos"),
    )
    counts = with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = with_pos.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, F.col("_offset") + F.col("_pos") + 1).drop("_mid", "_pid", "_pos", "_offset")
