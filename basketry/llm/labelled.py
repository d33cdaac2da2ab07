"""A bounded sample of labelled documents, for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(folds: int, key: str = "doc_id") -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds``; null without an id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    rows: int, max_chars: int) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``rows`` labelled documents, chosen by a hash of their ids.

    Only labels where ``usable`` holds are drawn. The drawn ids, not the texts, are broadcast to
    the scan. Texts over ``max_chars`` are passed over, so the sample never
    exceeds ``rows * max_chars`` characters.
    """
    drawn = (labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.col(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "label").limit(rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= max_chars)
    found = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label").collect()
    found.sort(key=lambda r: (r["doc_id"], r["text"], r["label"]))
    return [r["text"] for r in found], [r["label"] for r in found]
