"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from basketry.llm.spelling_variants import group_spellings, words_of


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_groups_equal_brute_force(spark):
    rng, words = random.Random(3), {}
    for _ in range(60):
        word = "".join(rng.choice("abcé") for _ in range(rng.randint(7, 12)))
        words[word] = rng.choice([2, 30, 400, 400])
        for _ in range(6):  # invented misspellings
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            changed = word[:at] + ("", rng.choice("abcx"), rng.choice("abcx") + word[at])[kind] + word[at + 1:]
            if len(changed) >= 7:
                words.setdefault(changed, rng.choice([1, 2, 3, 40]))
            word = changed if rng.random() < 0.5 and len(changed) >= 7 else word
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= 10 * words[w] else None for w, b in best.items()}
    want = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        want.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    assert any(f and form[f] for f in form.values())
    frame = spark.createDataFrame([(w, n, 0, "x") for w, n in words.items()], "word string, n long, signature int, near string")
    assert {tuple(r) for r in group_spellings(frame).collect()} == want
    assert group_spellings(frame.limit(0)).count() == 0


def test_words_of(spark):
    frame = spark.createDataFrame([(1, "ABCDÉFGH abcdefg, short A_bcdefghi"), (1, "abcdefg"), (2, None), (None, ""), (3, "y" * 100_000)],
                                  "doc_id long, text string")
    got = sorted((r.doc_id, r.word) for r in words_of(frame).collect())
    assert got == [(1, "abcdefg"), (1, "abcdefg"), (1, "abcdÉfgh"), (1, "bcdefghi"), (3, "y" * 100_000)]
