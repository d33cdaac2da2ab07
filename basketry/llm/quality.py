"""Document quality from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector. A word's meaning vector is the
sum of the index vectors around it in a labelled sample. Words too rare to have learned one take
that of their shape (case, digits, symbols), and a word that repeats one of the last few
also adds the vector of a repetition mark. A document is the mean of
its words' vectors. A two-layer network turns it into a probability, whose temperature is
set on texts kept out of the training.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.batches import map_texts

_AGAIN = "<again>"
_RECENT = 4

# Words whose vectors are gathered at a time.
_CHUNK = 65_536


def _shape(token: str) -> str:
    """The class of a rare word: its case, and how many symbols end it."""
    core = token if token[-1].isalnum() else token.rstrip(string.punctuation)
    symbols = min(len(token) - len(core), 4)
    if not core:
        case = "none"
    elif core.isdigit():
        case = "digits"
    elif core.isupper():
        case = "upper"
    else:
        case = "lower" if core[1:].islower() or len(core) == 1 else "mixed"
    return f"<{case} {symbols}>"


class _Ids(dict):
    """Word to vector row, for one batch of texts; rare words fall to their shape's row."""

    def __missing__(self, token: str) -> int:
        row = self[token] = self.get(_shape(token), 0)
        return row


@dataclass
class QualityModel:
    """Word vectors (row 0 is for unknown shapes), network weights and temperature."""

    ids: dict[str, int]
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_logits((pooled - self.mean) / self.scale, self.layers)
                                        / self.temperature, -30, 30)))


def _index_vector(token: str, size: int) -> np.ndarray:
    """Sparse ternary vector drawn from the word's own hash."""
    rng = np.random.default_rng(zlib.crc32(token.encode()))
    vector = np.zeros(size, np.float32)
    vector[rng.choice(size, 6, replace=False)] = [1, 1, 1, -1, -1, -1]
    return vector


def _word_rows(text: str, ids: _Ids) -> list[int]:
    """Vector rows of a text's words, with a repetition mark for each word met just before."""
    tokens = text.split()
    rows = [ids[t] for t in tokens]
    hashes = np.fromiter(map(hash, tokens), np.int64, len(tokens))
    again = np.zeros(len(tokens), bool)
    for gap in range(1, min(_RECENT, len(tokens) - 1) + 1):
        again[gap:] |= hashes[gap:] == hashes[:-gap]
    return rows + [ids[_AGAIN]] * int(again.sum())


def _sum_by_start(vectors: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``vectors[rows]`` over the non-empty runs that begin at ``starts``."""
    return np.add.reduceat(vectors[rows], starts, axis=0)


def _pool(texts: list[str], ids: dict[str, int], vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text; zeros for a text without words."""
    table = _Ids(ids)
    pooled = np.zeros((len(texts), vectors.shape[1]), np.float32)
    for i, text in enumerate(texts):
        rows = np.array(_word_rows(text, table), np.int32)
        for at in range(0, len(rows), _CHUNK):
            pooled[i] += vectors[rows[at:at + _CHUNK]].sum(0)
        pooled[i] /= max(1, len(rows))
    return pooled


def _logits(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> np.ndarray:
    w1, b1, w2, b2 = layers
    return np.maximum(x @ w1 + b1, 0) @ w2 + b2[0]


def _learn_vectors(texts: list[str], size: int, min_count: int, reach: int = 2) -> tuple[dict[str, int], np.ndarray]:
    """Random indexing over the sample: each word sums the index vectors of its neighbours."""
    counts = Counter(t for text in texts for t in text.split())
    shapes = [f"<{case} {n}>" for case in ("none", "digits", "upper", "lower", "mixed") for n in range(5)]
    words = ["<unknown>", _AGAIN, *shapes, *sorted(w for w, n in counts.items() if n >= min_count)]
    ids = {w: i for i, w in enumerate(words)}
    index = np.stack([_index_vector(w, size) for w in words])
    vectors = index.copy()
    table = _Ids(ids)
    for text in texts:
        rows = np.array([table[t] for t in text.split()], dtype=np.int32)
        for at in range(0, len(rows), _CHUNK):
            part = rows[at:at + _CHUNK]
            padded = np.concatenate([np.zeros((reach, size), np.float32), index[part], np.zeros((reach, size), np.float32)])
            around = sum(padded[gap:gap + len(part)] for gap in range(2 * reach + 1) if gap != reach)
            order = np.argsort(part, kind="stable")
            words, starts = np.unique(part[order], return_index=True)
            vectors[words] += _sum_by_start(around, order, starts)
    # the word's own direction keeps words with like neighbours apart
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    return ids, (vectors + index / np.sqrt(6)).astype(np.float32)


def _train(x: np.ndarray, y: np.ndarray, hidden: int, epochs: int, seed: int) -> tuple[np.ndarray, ...]:
    """Adam on the cross-entropy, classes weighted alike."""
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, (1 / hidden) ** 0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 256):
            rows = order[at:at + 256]
            inner = np.maximum(x[rows] @ layers[0] + layers[1], 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3][0], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (inner > 0)
            grads = [x[rows].T @ back + 1e-4 * layers[0], back.sum(0), inner.T @ error + 1e-4 * layers[2],
                     np.array([error.sum()])]
            step += 1
            for p, g, m, v in zip(layers, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def learn_quality(texts: list[str], labels: list[int], size: int = 48, hidden: int = 24, min_count: int = 20,
                  epochs: int = 30, seed: int = 7) -> QualityModel:
    """Fit vectors, network and temperature on texts labelled 1 (good) or 0.

    A fifth of the texts is kept out of the network's training and used to choose
    the temperature that makes its probabilities honest. With no texts, every
    document scores one half.
    """
    if not texts:
        zeros = np.zeros((size, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)
        return QualityModel({}, np.zeros((1, size), np.float32), np.zeros(size), np.ones(size), zeros)
    ids, vectors = _learn_vectors(texts, size, min_count)
    pooled, y = _pool(texts, ids, vectors), np.array(labels, dtype=float)
    mean, scale = pooled.mean(0), pooled.std(0) + 1e-3
    x = (pooled - mean) / scale
    kept_out = np.random.default_rng(seed).random(len(x)) < 0.2
    layers = _train(x[~kept_out], y[~kept_out], hidden, epochs, seed)
    logits, truth = _logits(x[kept_out], layers), y[kept_out]
    losses = {t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() if len(truth) else 0.0
              for t in np.geomspace(0.25, 8, 31)}
    return QualityModel(ids, vectors, mean, scale, layers, float(min(losses, key=losses.get)))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: likelier good) and ``predicted`` for every document.

    Whole texts are scored. A null text scores as an empty one, repeated rows score
    alike, and an empty table gives no rows. Columns named in ``carry`` are kept, others ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[list[str]], dict[str, pa.Array]]:
        fitted = shared.value

        def score(texts: list[str]) -> dict[str, pa.Array]:
            scores = fitted.probability(_pool(texts, fitted.ids, fitted.vectors)).astype(float)
            return {"score": pa.array(scores), "predicted": pa.array((scores >= threshold).astype("int32"))}
        return score

    return map_texts(docs, prepare, "score double, predicted int", carry)
