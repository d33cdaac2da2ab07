"""Exact deduplication through an extendible-hash index kept on shared files.

Every distinct text has one entry in the index. An entry's 64-bit hash
selects its bucket: a bucket is a prefix of the hash, and a bucket that would
hold more than ``bucket_keys`` entries is split on further bits, the step in
which a classic extendible hash doubles its directory. Each bucket range is
written, in hash order, by the task that owns it. Entries whose hashes
collide are chained within the bucket.

Equal texts meet by their bytes: the grouping key is the text itself beside its
hash, and Spark combines copies inside each input split before anything is
shuffled, so a text that makes up a third of the corpus arrives as one row
per split.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import checkpoint_dir, materialize

# An index page of this many entries is some tens of megabytes.
BUCKET_KEYS = 65_536

# Bits by which a bucket may be deeper than the mean load asks for.
_EXTRA_DEPTH = 6


def _text_entries(docs: DataFrame) -> DataFrame:
    """One row per distinct text: hash, digest, the largest doc_id and the number of copies."""
    texts = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = (texts.groupBy(F.xxhash64("text").alias("hash"), "text")
               .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return grouped.select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")


def build_directory(entries: DataFrame, bucket_keys: int = BUCKET_KEYS) -> tuple[DataFrame, int]:
    """The directory: for each hash prefix of full depth, the depth of its bucket.

    Returns the directory (``cell``, ``depth``) and the number of bits of
    ``cell``. A bucket takes the fewest bits that bring it to ``bucket_keys``
    entries or fewer; one still overfull at full depth keeps its entries.
    """
    mean_depth = max(0, (max(1, entries.count()) // bucket_keys).bit_length() - 1)
    full = mean_depth + _EXTRA_DEPTH
    cells = (entries.groupBy(F.shiftrightunsigned("hash", 64 - full).alias("cell"))
             .agg(F.count(F.lit(1)).alias("keys")))
    levels = cells.select("cell", "keys", F.explode(F.sequence(F.lit(mean_depth), F.lit(full))).alias("depth"))
    prefix = F.expr(f"shiftright(cell, {full} - depth)")
    loads = levels.withColumn("load", F.sum("keys").over(Window.partitionBy("depth", prefix)))
    fits = (F.col("load") <= bucket_keys) | (F.col("depth") == full)
    return loads.where(fits).groupBy("cell").agg(F.min("depth").alias("depth")), full


def build_index(docs: DataFrame, path: str, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Write the index of ``docs`` to the new folder ``path`` and return it.

    Columns: ``bucket`` (the hash prefix as bits), ``hash``, ``chain`` (1 for the
    first entry of a hash, 2 and up for colliding ones), ``text_sha256``,
    ``keep_id`` and ``group_size``.
    """
    entries = materialize(_text_entries(docs))
    directory, full = build_directory(entries, bucket_keys)
    placed = entries.withColumn("cell", F.shiftrightunsigned("hash", 64 - full)).join(directory, "cell")
    bits = F.lpad(F.bin("cell"), full, "0")
    placed = placed.withColumn("bucket", F.substring(bits, F.lit(1), F.col("depth")))
    owned = placed.repartitionByRange("bucket", "hash")
    chain = F.row_number().over(Window.partitionBy("bucket", "hash").orderBy("text_sha256"))
    (owned.select("bucket", "hash", chain.alias("chain"), "text_sha256", "keep_id", "group_size")
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def exact_duplicates(docs: DataFrame, index_path: str | None = None, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Texts are equal when their bytes are; a null text counts as empty. The
    row with the largest ``doc_id`` stays. Rows that repeat a ``doc_id`` with
    the same text share one answer, and a row without ``doc_id`` stays only
    where no equal text has one. An empty table gives no rows. Columns of
    ``docs`` other than ``doc_id`` and ``text`` are ignored, whatever their names.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
    ``bucket``. The index is written to ``index_path``, by default a new folder
    beside the checkpoints.
    """
    spark = docs.sparkSession
    path = index_path or f"{checkpoint_dir(spark)}/exact-index-{uuid.uuid4().hex}"
    index = build_index(docs, path, bucket_keys)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("hash"), F.sha2(text, 256).alias("text_sha256"))
    return rows.join(index, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256", "bucket")


def drop_exact_duplicates(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """``docs`` without the rows whose text a row with a larger ``doc_id`` repeats.

    A ``doc_id`` may stand for several texts; each is judged by itself. Rows without ``doc_id`` cannot be told apart and are all left in.
    """
    dropped = exact_duplicates(docs, bucket_keys=bucket_keys).where(~F.col("kept")).select("doc_id", F.col("text_sha256").alias("_sha256")).distinct()
    marked = docs.withColumn("_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return marked.join(dropped, ["doc_id", "_sha256"], "left_anti").select(*docs.columns)
