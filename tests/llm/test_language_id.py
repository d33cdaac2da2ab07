"""Language identification on held-out texts, odd ones included, and its filters against plain sets."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from basketry.llm.language_id import LanguageFilters, _grams, identify_languages, learn_languages

# invented languages: the syllables that words are made of
SYLLABLES = {"aa": ["ba", "ko", "ti", "lu"], "bb": ["ba", "schr", "ein", "ung"], "cc": ["ño", "ción", "ti", "el"]}


def text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, lang := rng.choice(list(SYLLABLES)), rng.randint(5, 60)), lang, lang) for i in range(900)]
    odd = [(1000, None, None, None), (1001, "", "aa", None), (1002, "12 !?", None, None), (1003, "日本語のテキスト", None, None),
           (1004, "A.", None, None), (1005, text(rng, "cc", 100_000), None, "cc"), (1005, "schreinung einungschr", None, "bb")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, lang_pred string")
    filters = learn_languages(docs, F.col("doc_id") % 3 != 0, rows=100, grams=300)
    assert filters.languages == ["aa", "bb", "cc"]
    got = sorted((r.doc_id, r.lang_pred, r.score) for r in identify_languages(docs, filters).collect())
    held_out = [(r[1], rows[r[0]][2]) for r in got if r[0] < 900 and r[0] % 3 == 0]
    assert sum(a == b for a, b in held_out) >= 0.98 * len(held_out)
    assert all(0 <= score <= 1 for _, _, score in got)
    assert [r[1] for r in got[900:903]] == ["und"] * 3 and "und" not in [r[1] for r in got[903:]]
    assert sorted(r[1] for r in got[-2:]) == ["bb", "cc"]
    nothing = learn_languages(docs.limit(0), F.lit(True))
    assert identify_languages(docs, nothing).where("lang_pred != 'und' or score != 0").isEmpty()
    assert identify_languages(docs.limit(0), filters).count() == 0


def test_filters_hold_every_gram_of_many_languages():
    rng = random.Random(4)
    texts = {f"l{i:02}": " ".join(str(rng.random()).translate(str.maketrans("0123456789.", "abcdefghijk")) for _ in range(30)) for i in range(20)}
    grams = {lang: np.unique(np.concatenate(list(_grams(t)))).view(np.int64).tolist() for lang, t in texts.items()}
    filters = LanguageFilters.of(grams)
    for number, (lang, sample) in enumerate(texts.items()):
        total, found = filters.hits(sample)
        shared = [sum(g in set(other) for g in np.concatenate(list(_grams(sample))).view(np.int64).tolist()) for other in grams.values()]
        assert found[number] == total and all(f >= s for f, s in zip(found, shared))
        assert abs(found.sum() - sum(shared)) < 0.05 * total * len(grams)
        assert filters.predict(sample)[0] == lang
