"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters that look alike across scripts, accents and digits
used as letters all fall together, so ``1d10t`` and a Cyrillic spelling match
the plain word. "!" and "|" may stand for a letter or part two words, so both readings
are tried. An Aho-Corasick automaton finds lexicon words and exception phrases in
one pass; a word inside an exception phrase does not count. The summed
weights, normalised by length, pass through a fitted logistic curve.

The lexicon is learned from labelled texts. A word's evidence is the number of
different words it follows, not the number of texts it is in, so that a
passage copied many times does not turn its ordinary words into toxic ones.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.batches import map_texts

# Characters read as Latin letters. "l" and "1" both read as "i".
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "l": "i", "ı": "i", "ß": "b",
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x",
}

# Marks that read as "i" within a word and as punctuation beside one. Folding leaves them as they are.
_MARKS = "!|"
_MARKS_AS_LETTERS = str.maketrans(_MARKS, "ii")

# A word of a folded text. Marks belong to it where a letter follows.
_WORD = re.compile(r"[!|]?[a-z]+(?:[!|]+[a-z]+)*")


class _Folding(dict):
    """Translation table from code points to folded text, filled as characters are met."""

    def __missing__(self, code: int) -> str:
        # a ligature gives all its letters; accents and characters without width give nothing
        plain = "" if unicodedata.category(chr(code)) == "Cf" else unicodedata.normalize("NFKD", chr(code)).lower()
        folded = self[code] = "".join(LOOKALIKES.get(c, c) for c in plain if not unicodedata.combining(c))
        return folded


_FOLDING = _Folding()


def fold(text: str) -> str:
    """``text`` in lower case with accents, look-alike letters and digit spellings folded."""
    return text.translate(_FOLDING)


def _words(folded: str) -> list[str]:
    """The words of a folded text, spelled as in the lexicon."""
    return [w.translate(_MARKS_AS_LETTERS) for w in _WORD.findall(folded)]


@dataclass
class Lexicon:
    """Word weights, phrases in which a word is harmless, and the logistic curve of the score."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        for word, weight in self.weights.items():
            found.add_word(word, (len(word), weight))
        if len(found):
            found.make_automaton()
        return found


def _load(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weight of the lexicon words in a folded text, over the log of its length.

    A mark beside a word ends it. Of words found within one another, as in "bu||dog", the longest counts.
    """
    if not folded or not len(automaton):
        return 0.0
    hits = []
    harmless = []
    last = len(folded) - 1
    for end, (size, weight) in automaton.iter(folded.translate(_MARKS_AS_LETTERS)):
        start = end - size + 1
        if (start and folded[start - 1].isalpha()) or (end < last and folded[end + 1].isalpha()):
            continue
        if folded[end] == "!" or not folded[start:end + 1].strip(_MARKS):
            continue  # punctuation, not a spelling
        if weight:
            if hits and hits[-1][1] == end:
                continue
            while hits and hits[-1][0] >= start:
                hits.pop()
            hits.append((start, end, weight))
        else:
            harmless.append((start, end))
    total = sum(w for s, e, w in hits if not any(a <= s and e <= b for a, b in harmless))
    return total / math.log2(16 + len(folded) / 8)


def _follows(texts: Iterable[str], labels: Iterable[int]) -> dict[str, tuple[set[str], set[str]]]:
    """For each word, the different words before it in clean and in toxic texts."""
    before: dict[str, tuple[set[str], set[str]]] = defaultdict(lambda: (set(), set()))
    for text, label in zip(texts, labels, strict=True):
        previous = ""
        for word in _words(text):
            before[word][label].add(previous)
            previous = word
    return before


def _fit_curve(loads: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic regression, by Newton's method."""
    x = np.column_stack([loads, np.ones_like(loads)])
    beta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2
        beta = beta + np.linalg.solve(hessian, x.T @ (labels - p) - 1e-2 * beta)
    return float(max(0.0, beta[0])), float(beta[1])


def learn_lexicon(texts: list[str], labels: list[int], min_contexts: int = 8, max_words: int = 5000) -> Lexicon:
    """Learn a lexicon from texts labelled 1 (toxic) or 0.

    A word enters when it follows at least ``min_contexts`` different words in toxic texts and
    its rate there is over four times its rate in clean ones. A word pair with
    such a word becomes an exception when it occurs in several clean texts and in
    no toxic one. Without toxic or without clean examples the lexicon is empty and scores 0.
    """
    if not any(labels) or all(labels):
        return Lexicon({}, offset=-30.0)
    folded = [fold(t) for t in texts]
    before = _follows(folded, labels)
    words = [sum(len(t) for t, y in zip(folded, labels, strict=True) if y == k) + 1 for k in (0, 1)]
    weights = {}
    for word, (clean, toxic) in before.items():
        if len(word) > 1 and len(toxic) >= min_contexts:
            odds = math.log((len(toxic) / words[1]) / ((len(clean) + 0.5) / words[0]))
            if odds > math.log(4):
                weights[word] = odds
    weights = dict(sorted(weights.items(), key=lambda kv: (-kv[1], kv[0]))[:max_words])

    pairs: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for text, label in zip(folded, labels, strict=True):
        found = _words(text)
        for pair in {f"{a} {b}" for a, b in zip(found, found[1:], strict=False) if a in weights or b in weights}:
            pairs[pair][label] += 1
    lexicon = Lexicon(weights, sorted(p for p, (clean, toxic) in pairs.items() if clean >= 3 and not toxic))
    automaton = lexicon.automaton()
    loads = np.array([_load(t, automaton) for t in folded])
    lexicon.slope, lexicon.offset = _fit_curve(loads, np.array(labels, dtype=float))
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` for every document.

    Whole texts are scored. A null text scores as an empty one, repeated rows score
    alike, and an empty table gives no rows. Other columns are ignored.
    """
    def prepare() -> Callable[[list[str]], dict[str, pa.Array]]:
        automaton = lexicon.automaton()

        def score(texts: list[str]) -> dict[str, pa.Array]:
            loads = np.array([_load(fold(t), automaton) for t in texts], dtype=float)
            scores = 1 / (1 + np.exp(-np.clip(lexicon.slope * loads + lexicon.offset, -30, 30)))
            return {"score": pa.array(scores), "predicted": pa.array((scores >= threshold).astype("int32"))}
        return score

    return map_texts(docs, prepare, "score double, predicted int")
