"""Documents as token-id files in document order.

A file is a Parquet table whose rows are packs of whole documents: their ids and
lengths, and the token ids as range-coded blocks with a checksum each. Rows hold a bounded number of
ids, so a reader needs one pack in memory, and any engine that reads Parquet can skip to a pack.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm.range_coder import decode_blocks, encode_blocks

# Token ids in a pack; a longer document has a pack of its own.
PACK_IDS = 1_000_000

# Pieces of words a task remembers before it starts afresh.
_REMEMBERED = 500_000

# Bytes of text that are split into words at a time; a longer text is split by itself.
_SPLIT_BYTES = 32_000_000

_PACKS = ("part long, pack long, vocabulary int, n_ids long, doc_ids array<long>, lengths array<long>, "
          "block_words array<int>, block_crcs array<long>, data binary")


_LOWER = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_MARKS = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
_SPACES = b" \n"


def _members(chars: str) -> np.ndarray:
    """For every byte, whether one of ``chars`` has it in UTF-8."""
    return np.isin(np.arange(256), np.frombuffer(chars.encode(), np.uint8))


# Upper-case letters differ from lower-case ones by 32 in their last byte. No other character has only bytes of letters.
_LETTER, _DIGIT = _members(_LOWER + _LOWER.upper() + "ßÿ"), _members("0123456789")
_UPPER = _members(_LOWER.upper()) & (np.arange(256) != 0xC3)
_PLAIN = _LETTER | _DIGIT | _members(_MARKS + " \n")
_KIND = _LETTER + 2 * _DIGIT + 3 * _members(" \n")


def _distinct(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, pa.LargeBinaryArray]:
    """The different strings between neighbouring ``edges`` of ``data``, and which of them each one is."""
    strings = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
    found = strings.dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def _bytes_of(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, and the edges between them."""
    edges = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
    data = strings.buffers()[2]
    return np.frombuffer(data, np.uint8)[edges[0]:edges[-1]] if data else np.zeros(0, np.uint8), edges - edges[0]


def _strung(which: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the strings ``which`` in a row, and where each string ends; ``ids`` and ``ends`` are those of the different strings."""
    lengths = np.diff(ends, prepend=0)[which]
    new_ends = np.cumsum(lengths)
    return ids[np.repeat(ends[which] - new_ends, lengths) + np.arange(lengths.sum())], new_ends


class WordTokenizer:
    """A ``tokenizers`` model that treats white space as a boundary, with a memory for pieces of words.

    For such models a text's ids are those of its words in turn, and most words come often. Where the model also
    ignores case and parts letters from digits and common marks, a word's ids are those of its pieces.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every task has its core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        if self._plain("a b\nc") != self._plain("a") + self._plain("b") + self._plain("c"):
            raise ValueError("the tokenizer encodes white space")
        self.size = self.tokenizer.get_vocab_size()
        self.model = self.tokenizer.model
        # letters as the model sees them
        self.letters = {ord(c): "".join(p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c)) for c in _LOWER + "ßÿ"} \
            if self.tokenizer.pre_tokenizer else {}
        self.parts_words = self._parts_words()
        self.known: dict[bytes, tuple[int, ...]] = {}

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _run(self, letters: str) -> list[int]:
        return [token.id for token in self.model.tokenize(letters.translate(self.letters))]

    def _parts_words(self) -> bool:
        """Whether plain words are encoded as runs of letters, in lower case by the bare model, single digits and runs of marks."""
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        return (not any(_PLAIN[list(t.encode())].all() for t in special)
                and self._plain(_LOWER.upper()) == self._plain(_LOWER) == self._run(_LOWER) and self._plain("ßÿ") == self._run("ßÿ")
                and all(self._plain(f"the{m}in{m}7{m}") == self._run("the") + self._plain(m) + self._run("in")
                        + self._plain(m) + self._plain("7") + self._plain(m) for m in _MARKS)
                and all(self._plain(f"the{d}{d}in") == self._run("the") + self._plain(d) * 2 + self._run("in") for d in "0123456789"))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, without special ones."""
        texts = texts.cast(pa.large_binary())
        edges, at = _bytes_of(texts)[1], 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(edges, edges[at] + _SPLIT_BYTES, "right")) - 1)
            yield from self._encode(texts[at:end])
            at = end

    def _encode(self, texts: pa.LargeBinaryArray) -> Iterator[np.ndarray]:
        data, edges = _bytes_of(texts)
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:] = (data == _SPACES[0]) | (data == _SPACES[1])
        cuts[edges] = True
        cuts = np.flatnonzero(cuts)
        which, words = _distinct(data, cuts)
        ids, ends = _strung(which, *self._encode_words(words))
        ends = np.append(0, ends)[np.searchsorted(cuts, edges)]
        for start, end in itertools.pairwise(ends.tolist()):
            yield ids[start:end]

    def _encode_words(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word ends."""
        data, edges = _bytes_of(words)
        cuts = np.zeros(len(data) + 1, bool)
        if self.parts_words and len(data):
            plain = np.repeat(np.logical_and.reduceat(_PLAIN[data], edges[:-1]), np.diff(edges))
            kinds = _KIND[data]
            cuts[1:-1] = ((kinds[1:] != kinds[:-1]) | (kinds[1:] == _KIND[ord("0")])) & plain[1:]
            data = data + 32 * (_UPPER[data] & plain).astype(np.uint8)
        cuts[edges] = True
        cuts = np.flatnonzero(cuts)
        which, pieces = _distinct(data, cuts)
        found = self._encode_pieces(pieces)
        flat = np.fromiter(itertools.chain.from_iterable(found), np.uint32)
        ids, ends = _strung(which, flat, np.cumsum(list(map(len, found)), dtype=np.int64))
        return ids, np.append(0, ends)[np.searchsorted(cuts, edges[1:])]

    def _encode_pieces(self, pieces: pa.LargeBinaryArray) -> list[tuple[int, ...]]:
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        data, edges = _bytes_of(pieces)
        runs = np.logical_and.reduceat(_LETTER[data], edges[:-1]) & self.parts_words if len(data) else edges[1:]
        known, names = self.known, pieces.to_pylist()
        new = [(piece, run) for piece, run in zip(names, runs.tolist(), strict=True) if piece not in known]
        letters, others = [p for p, run in new if run], [p for p, run in new if not run]
        tokenize = self.model.tokenize
        for piece, seen in zip(letters, b"\n".join(letters).decode().translate(self.letters).split("\n"), strict=bool(letters)):
            known[piece] = tuple([token.id for token in tokenize(seen)])
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in others], add_special_tokens=False)
        known.update((p, tuple(e.ids)) for p, e in zip(others, encoded, strict=True))
        return [known[p] for p in names]


@functools.lru_cache(maxsize=1)
def _worker_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps its memory from task to task."""
    return WordTokenizer(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, pack_ids: int = PACK_IDS) -> None:
    """Encode every whole text of ``docs`` and write the files to the new folder ``path``.

    Documents lie in the order of ``doc_id`` (nulls first), each followed by ``end_id``. A null text counts as
    empty and gives the end id alone. Repeated rows are written as often as they occur.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(tokenizer_file)
        part, number = TaskContext.get().partitionId(), itertools.count()
        size = max(tokenizer.size, end_id + 1)
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []
        total = 0

        def packed() -> pa.RecordBatch:
            data, words, sums = encode_blocks(np.concatenate(held), size)
            row = {"part": part, "pack": next(number), "vocabulary": size, "n_ids": total, "doc_ids": doc_ids,
                   "lengths": [len(x) for x in held], "block_words": words, "block_crcs": sums, "data": data}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in batches:
            ids = tokenizer.encode(batch.column("text"))
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), ids, strict=True):
                if held and total + len(found) + 1 > pack_ids:
                    yield packed()
                    doc_ids, held, total = [], [], 0
                doc_ids.append(doc_id)
                held.append(np.append(found, np.uint32(end_id)))
                total += len(held[-1])
        if held:
            yield packed()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first(), "text")
    ordered.mapInArrow(pack, _PACKS).write.parquet(path)


_ARROW = pa.schema([
    ("part", pa.int64()), ("pack", pa.int64()), ("vocabulary", pa.int32()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("block_words", pa.list_(pa.int32())),
    ("block_crcs", pa.list_(pa.int64())), ("data", pa.binary())])


def _pack_starts(packs: DataFrame) -> DataFrame:
    """``part``, ``pack`` and ``first``: how many ids all packs before it hold."""
    counts = packs.select("part", "pack", "n_ids")
    parts = counts.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")  # one row per written task
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("pack")) - F.col("n_ids")
    return (counts.withColumn("within", within).join(parts.select("part", before.alias("before")), "part")
            .select("part", "pack", (F.col("before") + F.col("within")).alias("first")))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of the files in ``path``.

    ``start`` is the number of ids before the document in the whole order, ``n_tokens`` counts its own with
    the end id, and ``ids_crc32`` is the crc32 of them as little-endian 32-bit integers. ``ids`` follow if asked for.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_blocks(row["data"], row["block_words"], row["block_crcs"], row["n_ids"], row["vocabulary"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                spans = list(zip(starts.tolist(), ends.tolist(), strict=True))
                columns = [pa.array([row[k]] * len(spans), pa.int64()) for k in ("part", "pack")]
                columns += [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(ends - starts),
                            pa.array([zlib.crc32(ids[a:b]) for a, b in spans], pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.append(starts, ends[-1:]).astype(np.int32),
                                                            pa.array(ids.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["part", "pack", "doc_id", "inner", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    packs = spark.read.parquet(path)
    schema = "part long, pack long, doc_id long, inner long, n_tokens long, ids_crc32 long"
    docs = packs.mapInArrow(unpack, schema + (", ids array<int>" if with_ids else ""))
    return docs.join(_pack_starts(packs), ["part", "pack"]).select(
        "doc_id", (F.col("first") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
