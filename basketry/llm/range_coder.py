"""Range coding of token ids, many blocks at a time.

An id's probability mixes three predictions: the id that last followed the two ids before it, the
id that last followed the one before it, and how often each id occurs among all that are coded together. The first two
weigh as much as they have lately been right. Frequencies are stored once behind the blocks; all else starts from
nothing in every block, so a damaged one costs no other. numpy codes all blocks in step, one id of each at a time.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024

_SLOTS = 256  # contexts that a block remembers for each of the two followers
_WEIGHT_BITS = 10  # precision of the weights of the three predictions
_TOP = np.uint64(32)
_FLOOR = np.uint64(1 << 32)


class _Followers:
    """The two ids that may follow in every block, and the weight of each."""

    def __init__(self, blocks: int) -> None:
        self.known = np.zeros(2 * blocks * _SLOTS, np.int32)
        self.offsets = np.arange(2 * blocks).reshape(2, blocks) * _SLOTS
        self.slots = self.offsets.copy()
        self.trust = np.full((2, blocks), 1 << 12, np.int64)
        self.before = np.zeros(blocks, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Guesses from two ids and from one, and their weights; these leave a share for the frequencies."""
        return self.known.take(self.slots, mode="clip"), (self.trust >> (16 - _WEIGHT_BITS)) + 1

    def learn(self, ids: np.ndarray, right: np.ndarray) -> None:
        """Update every block with the id that came, and with which guess was right, if any."""
        self.known[self.slots] = ids.astype(np.int32)
        self.trust += (right * 62_000 - self.trust) >> 5
        np.add(ids * 31, self.before, out=self.slots[0])
        self.slots[1] = self.before = ids
        self.slots &= _SLOTS - 1
        self.slots += self.offsets


def _frequencies(ids: np.ndarray, vocabulary: int) -> np.ndarray:
    """Shares of the ids that occur; they add up to a power of two."""
    counts = np.bincount(ids, minlength=vocabulary)
    kinds = np.count_nonzero(counts)
    total = 1 << int(kinds).bit_length() + 2
    shares = np.where(counts > 0, 1 + counts * (total - kinds) // len(ids), 0)
    shares[counts.argmax()] += total - shares.sum()
    return shares


def _narrow(low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks that must give out a word, their lows, and their sizes cut so that the word's bits are settled."""
    small = np.flatnonzero(size < _FLOOR)
    at, span = low[small], size[small]
    crosses = (at >> _TOP) != ((at + span - np.uint64(1)) >> _TOP)
    return small, at, np.where(crosses, (~at + np.uint64(1)) & np.uint64(0xFFFFFFFF), span)


def encode_blocks(ids: np.ndarray, vocabulary: int, block_ids: int = BLOCK_IDS) -> tuple[bytes, list[int], list[int]]:
    """Code ``ids`` in blocks of ``block_ids``; return the bytes, and per block its words and its ids' crc32."""
    blocks = -(-len(ids) // block_ids)
    if not blocks:
        return b"", [], []
    shares = _frequencies(ids, vocabulary)
    padded = np.full(blocks * block_ids, ids[0], np.int64)
    padded[:len(ids)] = ids
    steps = padded.reshape(blocks, block_ids).T[:len(ids)].copy()
    followers = _Followers(blocks)
    right, weights = np.zeros((len(steps), 2, blocks), bool), np.zeros((len(steps), 2, blocks), np.int64)
    for step, here in enumerate(steps):
        guess, weights[step] = followers.predict()
        np.equal(guess, here, out=right[step])
        right[step, 1] &= ~right[step, 0]
        followers.learn(here, right[step])

    # the line of probabilities: all ids by frequency, then the guess from two ids, then the one from one id
    total = int(shares.sum())
    plain = (1 << _WEIGHT_BITS) - weights.sum(1)
    starts = (np.cumsum(shares) - shares)[steps] * plain
    sizes = shares[steps] * plain
    for order in (0, 1):
        hits = np.nonzero(right[:, order])
        begin = plain[hits] if order == 0 else plain[hits] + weights[:, 0][hits]
        starts[hits], sizes[hits] = begin * total, weights[:, order][hits] * total
    starts, sizes = starts.view(np.uint64), sizes.view(np.uint64)

    shift = np.uint64(total.bit_length() - 1 + _WEIGHT_BITS)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, np.iinfo(np.uint64).max, np.uint64)
    words, used = np.zeros((blocks, len(steps) + 2), np.uint32), np.zeros(blocks, np.int64)
    for start, share in zip(starts, sizes, strict=True):
        size >>= shift
        low += size * start
        size *= share
        small, at, cut = _narrow(low, size)
        words[small, used[small]] = at >> _TOP
        used[small] += 1
        low[small] = at << _TOP
        size[small] = cut << _TOP
    for part in (low >> _TOP, low & np.uint64(0xFFFFFFFF)):
        words[np.arange(blocks), used] = part
        used += 1
    kept = np.arange(words.shape[1]) < used[:, None]
    exact = np.ascontiguousarray(ids, "<u4")
    sums = [zlib.crc32(exact[at:at + block_ids]) for at in range(0, len(ids), block_ids)]
    return words[kept].astype("<u4").tobytes() + zlib.compress(shares.astype("<u4"), 1), used.tolist(), sums


def decode_blocks(data: bytes, block_words: list[int], checksums: list[int], count: int, vocabulary: int,
                  block_ids: int = BLOCK_IDS) -> np.ndarray:
    """The ``count`` ids of :func:`encode_blocks`; raises ``ValueError`` where a block's checksum differs."""
    blocks = len(block_words)
    if not blocks:
        return np.zeros(0, "<u4")
    used = np.asarray(block_words, np.int64)
    behind = 4 * int(used.sum())
    try:
        shares = np.frombuffer(zlib.decompress(data[behind:]), "<u4", vocabulary).astype(np.int64)
    except (ValueError, zlib.error) as error:
        raise ValueError("the frequencies are damaged") from error
    total = int(shares.sum())
    bits = total.bit_length() - 1
    id_at, below = np.repeat(np.arange(vocabulary), shares), np.cumsum(shares) - shares

    coded = np.append(np.frombuffer(data[:behind], "<u4"), np.zeros(2, "<u4")).astype(np.uint64)
    read = np.cumsum(used) - used
    code = coded[read] << _TOP | coded[read + 1]
    read += 2
    followers = _Followers(blocks)
    shift = np.uint64(total.bit_length() - 1 + _WEIGHT_BITS)
    # ``code`` is kept relative to the low end of the range
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, np.iinfo(np.uint64).max, np.uint64)
    steps = np.zeros((min(block_ids, count), blocks), np.int64)
    right, begins, lanes = np.zeros((2, blocks), bool), np.zeros((2, blocks), np.int64), np.tile(np.arange(blocks), 2)
    for step in range(len(steps)):
        guess, weight = followers.predict()
        np.subtract(1 << _WEIGHT_BITS, weight[1], out=begins[1])
        plain = np.subtract(begins[1], weight[0], out=begins[0])
        size >>= shift
        value = (code // size).view(np.int64)
        np.greater_equal(value >> bits, begins, out=right)
        right[0] ^= right[1]
        ids = id_at.take((value / plain).astype(np.int64), mode="clip")  # exact, as both are far below 2**53
        start, share = below.take(ids) * plain, shares.take(ids) * plain
        hits = np.flatnonzero(right)
        hit = lanes[hits]
        ids[hit], start[hit], share[hit] = guess.take(hits), begins.take(hits) << bits, weight.take(hits) << bits
        past = size * start.view(np.uint64)
        low += past
        code -= past
        size *= share.view(np.uint64)
        small, at, cut = _narrow(low, size)
        code[small] = code[small] << _TOP | coded.take(read[small], mode="clip")
        read[small] += 1
        low[small] = at << _TOP
        size[small] = cut << _TOP
        followers.learn(ids, right)
        steps[step] = ids
    ids = steps.T.ravel()[:count].astype("<u4")
    for block, checksum in enumerate(checksums):
        if zlib.crc32(ids[block * block_ids:(block + 1) * block_ids]) != checksum:
            raise ValueError(f"block {block} is damaged")
    return ids
