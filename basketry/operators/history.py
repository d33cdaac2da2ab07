"""The history of a snapshot table: every version of a row with the dates it was valid."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_snapshot(history: DataFrame | None, snapshot: DataFrame, day: date) -> DataFrame:
    """``history`` with the snapshot of ``day``: new versions open, missing ones close.

    A version is a distinct combination of all columns of the snapshot, NULL equal to NULL. ``valid_from`` is the date of the first
    snapshot of an unbroken run that holds it, ``valid_to`` that of the first one after, NULL while the run goes on. What an earlier
    run for the same day did is undone first, so a snapshot may be applied again, or corrected. Snapshots come in the order of their dates.

    One aggregation over open versions and snapshot rows finds what changed; closed versions pass through untouched.
    """
    columns, today = snapshot.columns, F.lit(day)
    seen = snapshot.select(*columns, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("_held"))
    if history is None:
        closed, rows = None, seen
    else:
        before = history.where(F.col("valid_from") < today)
        closed = before.where(F.col("valid_to") < today).select(*columns, "valid_from", "valid_to")
        still_open = before.where(F.col("valid_to").isNull() | (F.col("valid_to") >= today))
        rows = seen.unionByName(still_open.select(*columns, "valid_from", F.lit(False).alias("_held")))
    runs = rows.groupBy(*columns).agg(F.max("valid_from").alias("valid_from"), F.max("_held").alias("_held"))
    current = runs.select(*columns, F.coalesce("valid_from", today).alias("valid_from"), F.when(~F.col("_held"), today).alias("valid_to"))
    return current if closed is None else closed.unionByName(current)
