"""Every stage of the corpus pipeline with null, empty and repeated rows, and ids that stand for several texts."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from basketry.llm.source_mixing import mix_sources
from basketry.llm.toxicity import fold
from tests.llm.test_llm import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented texts, good ones in small letters and bad ones shouted."""
    rng, path = random.Random(11), str(tmp_path_factory.mktemp("corpus"))
    good = [words(rng, 60) for _ in range(300)]
    texts = [t if i % 3 else t.upper().replace(" ", "!! ") for i, t in enumerate(good)]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 4}", len(t)) for i, t in enumerate(texts)]
    rows += [(400, texts[1], "en", None, 1), (400, words(rng, 60), "en", "s1", 1), (401, texts[2] + " more", "en", "s1", 1),
             (402, None, None, None, None), (403, "", "en", "s1", 0), (None, texts[4], "en", "s1", 1), rows[5], rows[5]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    found = {r.doc_id for r in stages["quality"](spark, docs, folder).collect()}
    assert {i for i in range(300) if i % 3} <= found and len(found & set(range(0, 300, 3))) < 5

    left = stages["exact_duplicates"](spark, docs, folder)
    assert left.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in left.collect()]
    texts = {r.text or "" for r in docs.collect()}
    assert {t or "" for _, t in kept} == texts  # a text never goes with its last copy
    assert len([d for d, _ in kept if d == 400]) == 2 and 1 not in dict(kept) and 402 not in dict(kept)

    near = [(r.doc_id, r.text) for r in stages["near_duplicates"](spark, docs, folder).collect()]
    assert len([d for d, _ in near if d == 400]) == 1 and 1 in dict(near) and None in dict(near)
    assert stages["mixing"](spark, docs, folder).columns == docs.columns
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_pipeline_runs(spark, folder):
    assert 100 < corpus_pipeline.run(spark, folder).count() < 210


def test_a_mix_can_be_mixed_again(spark):
    docs = spark.createDataFrame([(i, "x" * 400, "en") for i in range(200)] + [(200, None, None)], "doc_id long, text string, lang string")
    once = mix_sources(docs, ["lang"], {}, 10_000, max_epochs=1)
    again = mix_sources(once, ["lang"], {}, 5_000, max_epochs=1)
    assert again.columns == once.columns == [*docs.columns, "mix_epoch", "mix_tokens"] and again.count() == 50


def test_ligatures_and_invisible_characters_fold():
    assert fold("\ufb01lth") == fold("filth") and fold("fi\u200bl\u00adth") == fold("filth")
