"""The language of documents from n-gram filters that answer for all languages at once.

The most widespread letter n-grams of each language are kept in a Bloom filter. The filters are bit-sliced: each slot holds
one bit per language, so an n-gram's slots, combined by AND, give the set of languages that have it. A text's n-grams
are counted for every language, less the hits that its filter gives by chance; the largest count decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.batches import map_texts

GRAM = 4
UNKNOWN = "und"

# Slots that a language's n-gram takes in its filter.
_HASHES = 2
# Characters whose n-grams are looked up at a time.
_CHUNK = 1 << 17
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _grams(text: str) -> Iterator[np.ndarray]:
    """64-bit hashes of the letter n-grams of a text, in chunks; whatever lies between words counts as one blank.

    A text without a letter gives none.
    """
    for at in range(0, len(text), _CHUNK):
        codes = np.frombuffer(f" {text[max(0, at - GRAM + 1):at + _CHUNK].lower()} ".encode("utf-32-le"), np.uint32)
        is_letter = _letters()[codes]
        if not is_letter.any():
            continue
        codes = np.where(is_letter, codes, 32)[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])].astype(np.uint64)
        count = max(0, len(codes) - GRAM + 1)
        hashes = np.zeros(count, np.uint64)
        for i in range(GRAM):
            hashes = hashes * _MIX + codes[i:i + count]
        yield (hashes ^ (hashes >> np.uint64(31))) * _MIX


@dataclass
class LanguageFilters:
    """``slots`` has a row per slot and a bit per language; ``chance`` is each filter's rate of false hits."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, list[int]]) -> LanguageFilters:
        """Filters over the n-gram hashes of each language."""
        most = max(map(len, grams.values()), default=1)
        size = 1 << (16 * _HASHES * most).bit_length()
        slots = np.zeros((size, (len(grams) + 7) // 8), np.uint8)
        for number, hashes in enumerate(grams.values()):
            for places in cls._places(np.array(hashes, np.int64).view(np.uint64), size):
                slots[places, number // 8] |= np.uint8(1 << number % 8)
        filled = np.unpackbits(slots, axis=1, bitorder="little")[:, :len(grams)].mean(0)
        return cls(list(grams), slots, filled ** _HASHES)

    @staticmethod
    def _places(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
        for i in range(_HASHES):
            yield (hashes >> np.uint64(32 * i)) & np.uint64(size - 1)

    def hits(self, text: str) -> tuple[int | None, np.ndarray]:
        """Number of n-grams of a text, None where it has no letter, and how many of them each language has."""
        total, found = None, np.zeros(8 * self.slots.shape[1], np.int64)
        for hashes in _grams(text):
            total = (total or 0) + len(hashes)
            sets = None
            for places in self._places(hashes, len(self.slots)):
                sets = self.slots[places] if sets is None else sets & self.slots[places]
            for byte in range(sets.shape[1]):
                found[8 * byte:8 * byte + 8] += np.bincount(sets[:, byte], minlength=256) @ _BITS
        return total, found[:len(self.languages)]

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language, the first by name among equals, and its share of all languages' hits."""
        total, found = self.hits(text)
        if total is None or not self.languages:
            return UNKNOWN, 0.0
        true = np.maximum(0, found - total * self.chance) / (1 - self.chance)
        best = int(true.argmax())
        return self.languages[best], float(true[best] / max(true.sum(), 1e-9))


def learn_languages(docs: DataFrame, usable: Column, rows: int = 1000, max_chars: int = 50_000, grams: int = 4000) -> LanguageFilters:
    """Filters of every ``lang`` among the documents where ``usable`` holds.

    They are fitted on at most ``rows`` documents a language, chosen by a hash of their ids among those of up to ``max_chars`` characters, and
    hold the ``grams`` n-grams found in most of them. Only these n-grams' hashes come to the driver.
    """
    known = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") <= max_chars))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    ids = known.select("lang", "doc_id", chance.alias("chance"))
    # about twice the rows wanted are left before any are ordered
    share = ids.groupBy("lang").agg((F.lit(2 * rows * float(1 << 30)) / F.count(F.lit(1))).alias("below"))
    near = ids.join(F.broadcast(share), "lang").where(F.col("chance") <= F.col("below"))
    by_chance = Window.partitionBy("lang").orderBy("chance", "doc_id")
    drawn = near.withColumn("place", F.row_number().over(by_chance)).where(F.col("place") <= rows)
    texts = known.select("doc_id", "lang", "text").join(F.broadcast(drawn.select("doc_id", "lang").distinct()), ["doc_id", "lang"])

    def distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                found = np.unique(np.concatenate([np.zeros(0, np.uint64), *_grams(text)])).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found)], ["lang", "gram"])

    counts = texts.select("lang", "text").mapInArrow(distinct_grams, "lang string, gram long").groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    top = counts.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= grams)
    chosen: dict[str, list[int]] = {}
    for row in top.select("lang", "gram").orderBy("lang", "place").collect():
        chosen.setdefault(row["lang"], []).append(row["gram"])
    return LanguageFilters.of(chosen)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its whole text.

    A null text or one without a letter gives ``und`` and 0; so does every text when no language was learned.
    Repeated rows are answered alike, other columns are ignored, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def prepare() -> Callable[[list[str]], dict[str, pa.Array]]:
        known = shared.value

        def identify(texts: list[str]) -> dict[str, pa.Array]:
            found = [known.predict(t) for t in texts]
            return {"lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64())}
        return identify

    return map_texts(docs, prepare, "lang_pred string, score double")
