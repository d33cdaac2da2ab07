"""Document fingerprints by order MinHash.

Plain MinHash sees a text as a set; here order counts too. The k-mers of a text (runs of ``k``
words) are numbered by occurrence, so that the third "of the" differs from the first. Their hashes deal them
to the entries of the signature, two classes to each, and the smallest hash of each class is selected. The two selected
k-mers are put in the order in which they stand in the text and hashed together. Texts share an entry
only when they share both k-mers in the same order, so the share of equal entries falls with their edit distance.

Everything runs inside Spark's generated code: a text becomes one row per k-mer in the task that holds
it, and selection is a plain minimum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIGNATURE_SIZE = 32

# A k-mer's rank is the upper part of a long, its position in the text the lower.
_POSITION_BITS = 31


def _words(text: Column) -> Column:
    """The words of a text: what stands between ASCII white space."""
    return F.array_remove(F.split(F.translate(text, "\n\t\r\f\x0b", "     "), " "), "")


def _kmers(words: str, k: int) -> Column:
    """Hashes of the runs of ``k`` words, in text order; one for a shorter text, none without words.

    ``words`` names a column, so that the text is not split anew for every run.
    """
    hashed = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + d) for d in range(1, k)]))
    return F.slice(hashed, 1, F.greatest(F.lit(1), F.size(words) - (k - 1)))


def sign_gathered(docs: DataFrame, keys: list[str], k: int = 2, size: int = SIGNATURE_SIZE, seed: int = 0) -> DataFrame:
    """:func:`order_minhash` for rows that are already partitioned by some of ``keys``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(*keys, _words(text).alias("_words"))
    rows = split.select(*keys, F.posexplode_outer(_kmers("_words", k)).alias("at", "kmer"))
    nth = F.dense_rank().over(Window.partitionBy(*keys, "kmer").orderBy("at"))
    rows = rows.select(*keys, "at", F.when(F.col("at").isNotNull(), F.xxhash64("kmer", nth, F.lit(seed))).alias("h"))
    place = F.lit((1 << _POSITION_BITS) - 1)
    ranked = F.col("h").bitwiseAND(F.lit(-(1 << _POSITION_BITS))).bitwiseOR(F.col("at").cast("long"))
    deal = F.pmod(F.col("h").bitwiseAND(place), F.lit(2 * size)).cast("int")
    rows = rows.select(*keys, (deal % size).alias("entry"), (deal < size).alias("first"), ranked.alias("ranked"))
    least = rows.groupBy(*keys, "entry").agg(
        F.min(F.when(F.col("first"), F.col("ranked"))).alias("a"), F.min(F.when(~F.col("first"), F.col("ranked"))).alias("b"))

    in_order = F.coalesce(F.col("a").bitwiseAND(place) <= F.col("b").bitwiseAND(place), F.lit(True))
    a, b = F.shiftright("a", _POSITION_BITS), F.shiftright("b", _POSITION_BITS)
    value = F.hash(F.when(in_order, a).otherwise(b), F.when(in_order, b).otherwise(a))
    found = least.groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.when(F.col("entry").isNotNull(), F.struct("entry", value.alias("value"))))).alias("found"))
    entries = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda j: F.try_element_at("found", j))
    return found.select(*keys, entries.alias("signature"))


def order_minhash(docs: DataFrame, keys: list[str], k: int = 2, size: int = SIGNATURE_SIZE, seed: int = 0) -> DataFrame:
    """``keys`` and ``signature`` (an array of ``size`` ints, null where a text has no k-mer for the entry).

    ``keys`` name the columns that identify a row; rows that repeat them must repeat the text too
    and give one row. Null texts count as empty. All texts without words share one signature.
    """
    return sign_gathered(docs.select(*keys, "text").repartition(*keys), keys, k, size, seed)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal entries among those that either signature has: 1 for equal texts, near 0 for unrelated ones."""
    pairs = F.arrays_zip(a.alias("x"), b.alias("y"))
    used = F.size(F.filter(pairs, lambda p: p["x"].isNotNull() | p["y"].isNotNull()))
    same = F.size(F.filter(pairs, lambda p: p["x"] == p["y"]))
    return F.when(used == 0, F.lit(1.0)).otherwise(same / used)


def as_text(signature: Column) -> Column:
    """A signature as hex digits, eight for each entry; dashes for an entry that no k-mer fell to."""
    digits = F.transform(signature, lambda x: F.coalesce(
        F.lower(F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), F.lit("--------")))
    return F.array_join(digits, "")
