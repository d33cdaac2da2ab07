"""Grouping words with their most common spelling.

Words one letter apart are found by PartEnum signatures. A word is the set of its letters, each numbered by how often it came before;
words with a letter inserted, deleted or replaced differ in at most two members. The possible members are dealt
into parts, so at most two parts differ, and each choice of the other parts gives a signature that both words share. Words
meet in an equi-join on signatures and are then compared letter by letter.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize

#: Latin letters, accented ones included, as the inside of a character class.
LATIN = "A-Za-zÀ-ÿ"

# Members in which two words that are one edit apart can differ.
_DISTANCE = 2


def words_of(docs: DataFrame, min_length: int = 7, letters: str = LATIN) -> DataFrame:
    """``doc_id`` and ``word`` for each longest run of at least ``min_length`` letters, A to Z in lower case.

    A null text has no words; words of repeated rows count again.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def _signatures(word: str, ends: tuple[int, int], parts: int) -> list[int]:
    """The signatures of a word. An edit leaves the word's first or last letters as they are, so these belong to a signature too."""
    sums, seen = [0] * parts, {}
    for letter in word:
        place = seen[letter] = seen.get(letter, 0) + 1
        sums[(ord(letter) + place) % parts] += xxhash.xxh64_intdigest(letter, place)
    both = xxhash.xxh64_intdigest(word[:ends[0]], 1), xxhash.xxh64_intdigest(word[-ends[1]:], 2)
    out = []
    for number, kept in enumerate(combinations(range(parts), parts - _DISTANCE)):
        total = sum(sums[p] for p in kept) * 31 + number
        out += [((total ^ end) & ((1 << 64) - 1)) - (1 << 63) for end in both]
    return out


def near_words(words: DataFrame, min_length: int = 7, parts: int = 4) -> DataFrame:
    """Pairs of different words that one inserted, deleted or replaced letter turns into each other: ``word``, ``n``, ``near``, ``near_n``.

    ``words`` holds each ``word`` once with its count ``n``; none may be shorter than ``min_length``. Each pair comes in both directions.
    """
    ends = min_length // 2, min_length - min_length // 2

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pa.array([_signatures(w, ends, parts) for w in batch.column("word").to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), lists], ["word", "n", "signatures"])

    signed = (words.select("word", F.col("n").cast("long")).mapInArrow(sign, "word string, n long, signatures array<long>")
              .select(F.explode("signatures").alias("signature"), "word", "n"))
    # comparing takes long for so few bytes, so the partitions are not to be merged by their size
    signed = signed.repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "signature")
    a, b = signed.alias("a"), signed.alias("b")
    met = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word"))
                 & (F.levenshtein("a.word", "b.word", 1) == 1))
    found = met.select(F.col("a.word").alias("word"), F.col("a.n").alias("n"),
                       F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    swapped = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return found.select(swapped.alias("p")).select("p.*")


def _roots(forms: DataFrame, doublings: int) -> DataFrame:
    """The last word that each word's forms lead to; every pass doubles the way that ``root`` has gone."""
    for _ in range(doublings):
        forms = materialize(forms)
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        forms = forms.join(onward, "root", "left").select("word", F.coalesce("_further", "root").alias("root"))
    return forms


def group_spellings(words: DataFrame, ratio: int = 10, min_length: int = 7) -> DataFrame:
    """The usual form of every word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    A word's form is the most frequent word one letter apart (the first in code-point order among equals), if that is at least ``ratio``
    times as frequent. ``root`` follows the forms to the last. A word without a form is its own root, with nulls in ``form`` and
    ``form_n``. ``words`` holds each ``word`` once with its count ``n``; an empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its word")
    words = materialize(words.select("word", F.col("n").cast("long")))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("_best")
    near = materialize(near_words(words, min_length).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best))
    usual = -F.col("_best.n") >= F.col("n") * ratio
    near = near.select("word", "n_near", F.when(usual, F.col("_best.word")).alias("form"), F.when(usual, -F.col("_best.n")).alias("form_n"))
    # each form is ratio times as frequent as the last, which bounds the steps to the root
    most = words.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(max(most, 2), ratio)))
    roots = _roots(near.where("form is not null").select("word", F.col("form").alias("root")), math.ceil(math.log2(steps)) if steps > 1 else 0)
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
