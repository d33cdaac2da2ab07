"""SentencePiece BPE encoding by backtracking, and decoding.

A BPE model merges the best-scored adjacent pair again and again. The same
pieces can be found from left to right: take the longest piece that matches,
keep it if it can stand beside the piece before it, else try the next shorter
one, and step back when none fits. Two pieces can stand side by side if merging their joined text anew
gives just these two. Positions from which no way leads on are marked in a bitfield and never tried again.
An Aho-Corasick automaton's trie gives the matches.

No piece has a space mark after another character, so texts are encoded in
stretches that begin at spaces, and each task remembers the stretches it has seen.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from basketry.llm.batches import map_texts

SPACE = "▁"

# Entries a task remembers before it starts afresh.
_REMEMBERED = 600_000


class _Compatible(dict):
    """Whether two pieces can stand side by side, by merging their joined text; filled as pairs are met."""

    def __init__(self, merge: Callable[[str], list[str]]) -> None:
        self.merge = merge

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= _REMEMBERED:
            self.clear()
        fits = self[pair] = self.merge("".join(pair)) == [p for p in pair if p]
        return fits


class PieceEncoder:
    """Exact encoder and decoder for a SentencePiece BPE model with byte fallback.

    The model must keep texts as they are (identity normalisation, a space
    mark put before the text), as checked on construction.
    """

    def __init__(self, model_file: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        normal = [i for i in range(self.model.get_piece_size())
                  if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)
                          or self.model.is_unused(i))]
        self.ids = {self.model.id_to_piece(i): i for i in normal}
        self.scores = {p: self.model.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece has a space mark after another character")
        probe = "a  ﬁÅ "
        if sentencepiece.SentencePieceNormalizer(model_file=model_file).normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("the model changes texts before it encodes them")
        self.trie = ahocorasick.Automaton()
        self.shorter: dict[str, str] = {}
        for piece in self.ids:
            self.trie.add_word(piece, len(piece))
            for size in range(len(piece), 0, -1):  # each prefix leads to the longest piece that begins it
                if (prefix := piece[:size]) not in self.shorter:
                    self.shorter[prefix] = next((p for n in range(size - 1, 0, -1) if (p := prefix[:n]) in self.ids), "")
        self.longest_piece = {prefix: prefix if prefix in self.ids else piece for prefix, piece in self.shorter.items()}
        self.widest = max(map(len, self.ids))
        self.alphabet = {p for p in self.ids if len(p) == 1}
        self.stretch = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.fits = _Compatible(self.merge)
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of ``text`` by repeated merging of the best-scored pair, leftmost first."""
        parts, score_of, none = list(text), self.scores.get, float("-inf")
        scores = [score_of(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while scores and (best := max(scores)) > none:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score_of(parts[at - 1] + parts[at], none)
            if at < len(scores):
                scores[at] = score_of(parts[at] + parts[at + 1], none)
        return parts

    def _pieces(self, text: str) -> list[str]:
        """Pieces of a text whose every character is in the vocabulary."""
        fits, shorter, longest, longest_piece, widest = (
            self.fits, self.shorter, self.trie.longest_prefix, self.longest_piece, self.widest)
        found: list[str] = []
        failed, at, end, last = 0, 0, len(text), ""
        match = longest_piece[text[:longest(text[:widest])]] if text else ""
        while at < end:
            while match and ((failed and failed >> (at + len(match)) & 1) or not fits[last, match]):
                match = shorter[match]
            if match:
                found.append(match)
                at += len(match)
                last = match
                if at < end:
                    ahead = text[at:at + widest]
                    match = longest_piece[ahead[:longest(ahead)]]
            else:  # nothing can follow here: mark the position and shorten the piece before it
                failed |= 1 << at
                match = found.pop()
                at -= len(match)
                last = found[-1] if found else ""
        return found

    def _stretch_ids(self, text: str) -> list[int]:
        """Ids of one stretch; characters outside the vocabulary become their bytes."""
        if self.alphabet.issuperset(text):
            return [self.ids[p] for p in self._pieces(text)]
        ids: list[int] = []
        run = ""
        for char in text:
            if char in self.ids:
                run += char
                continue
            ids += [self.ids[p] for p in self._pieces(run)]
            ids += [self.byte_ids[b] for b in char.encode()]
            run = ""
        return ids + [self.ids[p] for p in self._pieces(run)]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without start or end ids."""
        if not text:
            return []
        known = self.known
        if len(known) > _REMEMBERED:
            known.clear()
        ids: list[int] = []
        for stretch in self.stretch.findall(SPACE + text.replace(" ", SPACE)):
            got = known.get(stretch)
            if got is None:
                got = self._stretch_ids(stretch)
                if len(stretch) < 64:
                    known[stretch] = tuple(got)  # unlike lists, tuples of numbers cost the garbage collector nothing
            ids += got
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; control ids give nothing."""
        return self.model.decode(ids)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (with the end id) and ``decoded`` for every whole text.

    A null text counts as empty and gets the end id alone. Repeated rows are encoded alike; an empty table
    gives no rows. Other columns are ignored.
    """
    def prepare() -> Callable[[list[str]], dict[str, pa.Array]]:
        encoder = PieceEncoder(model_file)

        def encode(texts: list[str]) -> dict[str, pa.Array]:
            ids = [[*encoder.encode(t), encoder.model.eos_id()] for t in texts]
            return {"ids": pa.array(ids, pa.list_(pa.int32())), "decoded": pa.array([encoder.decode(i) for i in ids])}
        return encode
    return map_texts(docs, prepare, "ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 digests of the ids (decimals joined by spaces) and of the decoded text.

    What :func:`encode_documents` gives, without carrying ids and texts out of the task.
    """
    def prepare() -> Callable[[list[str]], dict[str, pa.Array]]:
        encoder = PieceEncoder(model_file)
        decimals = [str(i) for i in range(encoder.model.get_piece_size())]

        def digest(texts: list[str]) -> dict[str, pa.Array]:
            counts, of_ids, of_texts = [], [], []
            for text in texts:
                ids = [*encoder.encode(text), encoder.model.eos_id()]
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join([decimals[i] for i in ids]).encode()).hexdigest())
                of_texts.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            return {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(of_ids),
                    "decoded_sha256": pa.array(of_texts)}
        return digest
    return map_texts(docs, prepare, "n_tokens long, ids_sha256 string, decoded_sha256 string")
