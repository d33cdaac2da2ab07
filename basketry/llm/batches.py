"""Running a Python function over whole texts in Arrow batches, ids carried through untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_texts(docs: DataFrame, prepare: Callable[[], Callable[[list[str]], dict[str, pa.Array]]],
              schema: str, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns named in ``carry`` and those computed from each text.

    ``prepare`` runs once in each task and returns the function applied to every
    batch of texts. A null text is passed as an empty one. ``schema`` describes the
    computed columns.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = prepare()
        for batch in batches:
            made = apply(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *made.values()], [*kept, *made])

    kept = ["doc_id", *carry]
    carried = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in carry)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *carry)
    return texts.mapInArrow(run, f"doc_id long, {carried}{schema}")
