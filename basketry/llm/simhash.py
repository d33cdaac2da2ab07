"""SimHash near-duplicates, found through Golay codewords.

Two fingerprints are linked when few of their 64 bits differ. To find them without
comparing all, a fingerprint is cut into segments of 23, 23 and 18 bits. The perfect
binary Golay code assigns every 23-bit word to one codeword within three
bits, so a word and its one-bit neighbours fall on at most six codewords, and two
words one bit apart always share one. With three differing bits over three
segments, either one segment is equal and another differs in one bit at
most, or each differs in exactly one. Each case gives keys of 30 bits or more.

Fingerprints that share a key are compared in place. A task answers with one
link per member to the first of its group instead of all pairs, and equal
fingerprints count as one from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import map_texts
from basketry.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3

_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
_SEGMENTS = ((0, 23), (23, 23), (46, 18))


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text over its word shingles, repeats included; 0 without words.

    A-Z are lower-cased and words end at ASCII white space. A bit is set when it is set in over half of the
    shingles' XXH64 values (seed 42).
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    if len(found) <= words:
        return xxhash.xxh64_intdigest(b" ".join(found), 42)
    joined = b" ".join(found)
    starts = np.zeros(len(found) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1, out=starts[1:])
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    spans = zip(starts[:-words].tolist(), (starts[words:] - 1).tolist(), strict=True)
    hashes = np.array([digest(view[a:b], 42) for a, b in spans], dtype="<u8")
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns in ``carry`` and ``bits`` (the fingerprint as a signed long) of every document."""
    def prepare() -> Callable[[list[str]], dict[str, pa.Array]]:
        return lambda texts: {"bits": pa.array(
            np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))}
    return map_texts(docs, prepare, "bits long", carry)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word modulo the code's generator."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (_GENERATOR << (bit - 11)), rest)
    return rest


def _error_patterns() -> np.ndarray:
    """The error of at most three bits behind each of the 2048 syndromes."""
    one = 1 << np.arange(23)
    two = (one[:, None] | one)[np.triu_indices(23, 1)]
    three = np.unique((two[:, None] | one).ravel())
    patterns = np.unique(np.concatenate([[0], one, two, three]))
    table = np.zeros(2048, np.int64)
    table[_syndrome(patterns)] = patterns
    return table


def codeword_keys(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Codeword indices of 23-bit words and their one-bit neighbours: column 0 is the word's own.

    Repeats within a row are -1.
    """
    near = words[:, None] ^ np.concatenate([[0], 1 << np.arange(23)])
    index = (near ^ errors[_syndrome(near)]) >> 11
    others = np.sort(index[:, 1:], axis=1)
    fresh = np.ones(others.shape, bool)
    fresh[:, 1:] = others[:, 1:] != others[:, :-1]
    others = np.where(fresh & (others != index[:, :1]), others, -1)
    return np.concatenate([index[:, :1], -np.sort(-others, axis=1)[:, :5]], axis=1)


def _keys_of(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All search keys of fingerprints: the row each belongs to, and the key.

    Keys that one side of a pair holds for itself meet those that the other side
    holds for its neighbours, so both kinds are written for every fingerprint.
    """
    parts = [(prints >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in _SEGMENTS]
    near = [codeword_keys(p, errors) for p in parts]
    rows, keys = [], []

    def put(kind: int, key: np.ndarray, valid: np.ndarray) -> None:
        at, _ = np.nonzero(valid)
        rows.append(at)
        keys.append(key[valid] | kind << 56)

    kind = 0
    for exact in range(3):
        for fuzzy in range(3):
            if exact != fuzzy:
                put(kind, parts[exact][:, None] << 12 | near[fuzzy], near[fuzzy] >= 0)
                kind += 1
    pairs = (near[0][:, :, None] << 12 | near[1][:, None, :]).reshape(len(prints), 36)
    valid = ((near[0] >= 0)[:, :, None] & (near[1] >= 0)[:, None, :]).reshape(len(prints), 36)
    for half in (0, 9):  # one bit differs in the last segment, so one of its halves is equal
        put(kind, pairs << 9 | (parts[2] >> half & 511)[:, None], valid)
        kind += 1
    return np.concatenate(rows), np.concatenate(keys)


def _spanning_links(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the members of each run of ``prints`` as all close pairs would."""
    label = np.arange(len(prints))
    run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(prints))))
    at, gap = np.arange(len(prints)), 1
    while True:
        at = at[at + gap < len(prints)]
        at = at[run[at] == run[at + gap]]
        if not len(at):
            break
        close = at[np.bitwise_count(prints[at] ^ prints[at + gap]) <= max_bits]
        a, b = label[close], label[close + gap]
        while len(open_ := np.flatnonzero(a != b)):  # hook the larger root under the smaller
            a, b = a[open_], b[open_]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while np.any((up := label[label]) != label):
                label = up
            a, b = label[a], label[b]
        gap += 1
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return linked, label[linked]


def similar_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) whose connected parts are those of all fingerprints within ``max_bits`` bits.

    ``distinct`` has one row per fingerprint: ``bits`` and ``node``. ``max_bits`` may be 0 to 3.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find fingerprints that differ in at most 3 bits")

    def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = _error_patterns()
        for batch in batches:
            prints = np.asarray(batch.column("bits")).view(np.uint64)
            nodes = np.asarray(batch.column("node"))
            for at in range(0, len(prints), 4096):
                rows, keys = _keys_of(prints[at:at + 4096], errors)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(prints[at:at + 4096].view(np.int64)[rows]), pa.array(nodes[at:at + 4096][rows])],
                    ["key", "bits", "node"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in _with_end(batches):
            if batch is not None:
                held.append(np.stack([np.asarray(batch.column(c)) for c in ("key", "bits", "node")]))
            rows = np.concatenate(held, axis=1) if held else np.zeros((3, 0), np.int64)
            whole = rows.shape[1] if batch is None else int(np.searchsorted(rows[0], rows[0][-1:])[0]) if rows.size else 0
            if not whole:
                continue
            held = [rows[:, whole:]]
            keys, bits, nodes = rows[:, :whole]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            a, b = _spanning_links(bits.view(np.uint64), starts, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    keyed = distinct.mapInArrow(emit_keys, "key long, bits long, node long")
    grouped = keyed.repartition("key").sortWithinPartitions("key")
    return grouped.mapInArrow(link, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def connected_parts(links: DataFrame) -> DataFrame:
    """``node`` and ``part``, the smallest node it can reach, for every node in ``links``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one around it, then its smaller ones likewise. Links stay as many as nodes and edges,
    and the number of rounds grows with the logarithm of the largest part.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = materialize(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct())
    seen = None
    while (digest := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != seen:
        seen = digest
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(small.select("e.*").where("a <> b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("part"))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents belong together when a chain of fingerprints, each within ``max_bits`` bits of the next, joins
    them; ``component_id`` is the smallest ``doc_id`` of the group. A text without words, null
    included, has fingerprint 0 and is linked like any other. Repeated rows
    are returned as often as they occur. Rows without ``doc_id`` are left out; an empty table
    gives no rows. Columns named in ``carry`` are kept.
    """
    prints = materialize(fingerprints(docs.where("doc_id is not null"), words, carry))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    parts = connected_parts(similar_links(distinct, max_bits))
    named = distinct.join(parts, "node", "left").select("bits", F.coalesce("part", "node").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", *carry)


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``.

    A ``doc_id`` may stand for several texts; each is judged by itself. Rows without ``doc_id`` are left in.
    """
    marked = docs.withColumn("_text_hash", F.xxhash64("text"))
    groups = near_duplicate_groups(marked, words, max_bits, ["_text_hash"])
    dropped = groups.where("doc_id <> component_id").select("doc_id", "_text_hash").distinct()
    return marked.join(dropped, ["doc_id", "_text_hash"], "left_anti").select(*docs.columns)
