"""Removing passages that an earlier document already has, byte by byte.

A byte goes when it lies in a string of ``length`` bytes that also starts in a
document with a smaller ``doc_id``. Equal strings must meet without shipping every position, so
each string is represented by the smallest hash among its short substrings: neighbouring strings mostly
share it, and a run of them forms one fragment of text. Equal strings always lie in fragments with the same hash.

Fragments are compared as wholes first: one that an earlier document repeats is
removed without looking inside. For what remains, where fragments share a hash but differ -- mostly the
ends of repeated passages -- a suffix array over their texts brings equal strings together. Fragments without
a block of text in common with another document's cannot hold a repeated string and stay out of the array.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.suffix_sorting import suffix_order
from basketry.session import materialize

LENGTH = 50

_GRAM = 16  # bytes of the substrings whose hashes represent a string
_SPAN = 64  # strings in a fragment, at most
_KEY_SHIFT = 24  # bits of the smallest hash that a fragment's key leaves out: what is left tells trillions apart
_SORTED_BYTES = 50_000  # bytes of fragments in one suffix array
_STEP = 6  # strings that are looked at together to tell whether fragments can share one


class Fragment(NamedTuple):
    """A piece of a document, and where in it the substring lies that gave its key."""

    doc_id: int
    start: int
    data: bytes
    anchor: int


def _gram_hashes(data: bytes) -> np.ndarray:
    """A hash of the substring of ``_GRAM`` bytes at each place of ``data``."""
    raw = np.frombuffer(data, np.uint8)
    eights = np.lib.stride_tricks.as_strided(raw, (len(raw) - 7, 8), (1, 1)).copy().view("<u8").ravel()
    grams = len(data) - _GRAM + 1
    mixed = eights[:grams] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= (eights[8:8 + grams] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(7)
    mixed = (mixed ^ eights[_GRAM - 8:_GRAM - 8 + grams]) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def _fragments(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, first strings and string counts of the fragments of a text."""
    strings = len(data) - length + 1
    if strings < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    reach, wide = 1, length - _GRAM + 1
    least = _gram_hashes(data)
    while reach * 2 <= wide:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if wide > reach:
        least = np.minimum(least[:strings], least[wide - reach:][:strings])
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(np.append(starts, strings))
    if counts.max() > _SPAN:
        cuts = [np.arange(a, a + n, _SPAN) for a, n in zip(starts, counts, strict=True)]
        starts = np.concatenate(cuts)
        counts = np.diff(np.append(starts, strings))
    return least[starts], starts, counts


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def _fragment_rows(docs: DataFrame, length: int) -> DataFrame:
    """``whole`` (hash of the fragment), ``key``, ``doc_id`` and ``place`` of every fragment.

    The key's zero bytes lie beside the repeating ``doc_id``, so that a compressed shuffle stores neither.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            keys, wholes, ids, places = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                data = text.encode()
                found, starts, counts = _fragments(data, length)
                if len(found):
                    view = memoryview(data)
                    spans = zip(starts.tolist(), (starts + counts + length - 1).tolist(), strict=True)
                    wholes.append(np.array([digest(view[a:b]) for a, b in spans], np.uint64).view(np.int64))
                    keys.append((found >> np.uint64(_KEY_SHIFT)).view(np.int64))
                    ids.append(np.full(len(found), doc_id))
                    places.append(starts << 7 | counts)
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (wholes, keys, ids, places)],
                                                 ["whole", "key", "doc_id", "place"])
    return docs.mapInArrow(cut, "whole long, key long, doc_id long, place long")


def _digests(data: bytes, length: int) -> set[bytes]:
    return {hashlib.blake2b(data[i:i + length], digest_size=16).digest() for i in range(len(data) - length + 1)}


def _comparable(fragments: list[Fragment], length: int, earlier: set[bytes]) -> list[Fragment]:
    """The parts of fragments that may share a string of ``length`` bytes with another document's, or with ``earlier``.

    Every such string holds the substring that gave the key. Strings that begin at like distances before it have a block in common,
    so fragments that share one of them share the block.
    """
    spread = length - _GRAM
    distances = [(near, min(near + _STEP - 1, spread)) for near in range(0, spread + 1, _STEP)]
    owners: dict[bytes, int | None] = {}
    blocks: list[list[tuple[bytes, int, int]]] = []
    for fragment in fragments:
        data, at, mine = fragment.data, fragment.anchor, []
        gram, size = data[at:at + _GRAM], len(data)
        while at >= 0:  # the substring may come again within the fragment
            for near, far in distances:
                if near <= at and at - far + length <= size:
                    block = data[at - near:at - far + length] + bytes([near])
                    mine.append((block, max(0, at - far), min(size, at - near + length)))
                    if owners.setdefault(block, fragment.doc_id) != fragment.doc_id:
                        owners[block] = None  # several documents
            at = data.find(gram, at + 1)
        blocks.append(mine)
    kept = []
    for fragment, mine in zip(fragments, blocks, strict=True):
        spans = [(start, end) for block, start, end in mine if owners[block] is None]
        if earlier and not earlier.isdisjoint(_digests(fragment.data, length)):
            kept.append(fragment)
        elif spans:
            start, end = min(s for s, _ in spans), max(e for _, e in spans)
            kept.append(Fragment(fragment.doc_id, fragment.start + start, fragment.data[start:end], -1))
    return kept


def _inner_repeats(fragments: list[Fragment], length: int, earlier: set[bytes]) -> list[tuple[int, int, int]]:
    """Bytes of repeated strings inside fragments of one key, as runs (doc_id, start, end).

    ``earlier`` has digests of the strings of smaller documents of the same key that lie in another suffix array.
    """
    parts = _comparable(fragments, length, earlier)
    first_with: dict[bytes, int] = {}
    for part in parts:
        first_with[part.data] = min(part.doc_id, first_with.get(part.data, part.doc_id))
    # a part that an earlier document has too goes as a whole, and adds nothing to the array
    runs = [(f.doc_id, f.start, f.start + len(f.data)) for f in parts if first_with[f.data] < f.doc_id]
    fragments = [f for f in parts if first_with[f.data] == f.doc_id]
    if len(fragments) < 2 and not earlier:
        return runs
    text = b"".join(f.data for f in fragments)
    owner = np.repeat(np.arange(len(fragments)), [len(f.data) for f in fragments]).tolist()
    begins = np.cumsum([0, *(len(f.data) for f in fragments)]).tolist()
    found: list[tuple[int, int]] = []

    def close(run: list[int], string: bytes) -> None:
        first = min(fragments[owner[at]].doc_id for at in run)
        if earlier and hashlib.blake2b(string, digest_size=16).digest() in earlier:
            first = -1 << 63
        for at in run:
            doc_id, start = fragments[owner[at]][:2]
            if doc_id > first:
                found.append((doc_id, start + at - begins[owner[at]]))

    run: list[int] = []
    string = b""
    for at in suffix_order(text):
        if at + length > begins[owner[at] + 1]:
            continue
        here = text[at:at + length]
        if here != string and run:
            close(run, string)
            run = []
        run.append(at)
        string = here
    if run:
        close(run, string)
    inner: list[tuple[int, int, int]] = []
    for doc_id, start in sorted(found):
        joins = inner and inner[-1][0] == doc_id and start <= inner[-1][2]
        inner.append((doc_id, inner.pop()[1] if joins else start, start + length))
    return runs + inner


def _compare_inside(docs: DataFrame, doubtful: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of repeated bytes in fragments that differ but share a key."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["found"] is None:
                    continue
                data = row["text"].encode()
                hashes = _gram_hashes(data)
                for found in row["found"]:
                    start = found["place"] >> 7
                    end = start + (found["place"] & 127) + length - 1
                    anchor = int(hashes[start:end - _GRAM + 1].argmin())
                    rows.append({"key": found["key"], "doc_id": row["doc_id"], "start": start, "data": data[start:end], "anchor": anchor})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("data", pa.binary()), ("anchor", pa.int32())]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Fragment] = []
        size, key, earlier = 0, None, set()

        found: list[tuple[int, int, int]] = []

        def settle(more: bool) -> None:
            found.extend(_inner_repeats(held, length, earlier))
            if more:  # the key goes on: what these documents have counts as earlier for the next ones
                for fragment in held:
                    earlier.update(_digests(fragment.data, length))

        def answer() -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) or [[], [], []]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])

        for batch in batches:
            names = ("key", "doc_id", "start", "data", "anchor")
            for mine, *fragment in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
                fragment = Fragment(*fragment)
                full = size > _SORTED_BYTES and fragment.doc_id != held[-1].doc_id
                if held and (mine != key or full):
                    settle(mine == key)
                    held, size = [], 0
                    if mine != key:
                        earlier = set()
                key = mine
                held.append(fragment)
                size += len(fragment.data)
            yield answer()
        if held:
            settle(False)
            yield answer()

    listed = doubtful.groupBy("doc_id").agg(F.collect_list(F.struct("key", "place")).alias("found"))
    # an outer join of all texts, as in the last step, so that both read one shuffle of them; texts without a doubtful fragment go no further
    wanted = F.when(F.col("found").isNotNull(), F.col("text")).alias("text")
    texts = _texts(docs).join(listed, "doc_id", "left").select("doc_id", wanted, "found").mapInArrow(fetch, "key long, doc_id long, start long, data binary, anchor int")
    return (texts.repartition("key").distinct().sortWithinPartitions("key", "doc_id", "start")
            .mapInArrow(compare, "doc_id long, start long, end long"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges (``doc_id``, ``start``, ``end``, overlapping) that an earlier document's strings cover."""
    by_key, by_whole = Window.partitionBy("key"), Window.partitionBy("key", "whole")
    # dealt by key alone, the fragments serve both windows
    rows = _fragment_rows(_texts(docs).where("doc_id is not null"), length).repartition("key").withColumn("first", F.min("doc_id").over(by_whole))
    rows = rows.withColumns({"earliest": F.min("first").over(by_key), "latest": F.max("first").over(by_key)})
    kept = materialize(rows.where("first < doc_id or earliest < latest").select(
        "key", "doc_id", "place", (F.col("first") < F.col("doc_id")).alias("known")))
    start = F.shiftright("place", 7)
    whole = kept.where("known").select("doc_id", start.alias("start"),
                                       (start + F.col("place").bitwiseAND(127) + (length - 1)).alias("end"))
    return whole.unionByName(_compare_inside(docs, kept.where("not known"), length))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the bytes that lie in a string of ``length`` bytes of an earlier one.

    Strings are judged on the texts as given, never across documents. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes). A null text counts as empty. Rows without
    ``doc_id`` are earlier than none and later than none, and stay whole. Rows with the
    same ``doc_id`` never remove each other's bytes, but what one of them loses the others lose too.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                data = row["text"].encode()
                edges = np.zeros(len(data) + 1, np.int32)
                for span in row["spans"] or ():
                    edges[min(span["start"], len(data))] += 1
                    edges[min(span["end"], len(data))] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                rows.append({"doc_id": row["doc_id"], "n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": runs,
                             "kept": np.frombuffer(data, np.uint8)[~gone].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                 ("kept", pa.binary())]))

    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return _texts(docs).join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
