"""The training-data operators against brute force, round trips and held-out texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from basketry.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from basketry.llm.order_minhash import as_text, likeness, order_minhash
from basketry.llm.passage_dedup import _fragment_rows, remove_repeats
from basketry.llm.piece_encoding import PieceEncoder, encoding_digests
from basketry.llm.preference_chat import format_preferences
from basketry.llm.quality import learn_quality, score_quality
from basketry.llm.range_coder import decode_blocks, encode_blocks
from basketry.llm.simhash import fingerprint, near_duplicate_groups
from basketry.llm.source_mixing import mix_sources
from basketry.llm.suffix_sorting import suffix_order
from basketry.llm.token_files import WordTokenizer, read_token_files, write_token_files
from basketry.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity

SCHEMA = "doc_id long, text string, hash string, bucket int, part int"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abdeinorst") for _ in range(rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with copies, shared passages, odd values and columns whose names clash with inner ones."""
    rng = random.Random(5)
    passage = words(rng, 40)
    texts = [words(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += [t[:len(t) // 2] + passage + t[len(t) // 2:] for t in texts[:25]] + texts[:10] + texts[:5]
    texts += [None, "", " \n", "é日本 ▁ x", words(rng, 20_000), "ab " * 3000, passage[:49], passage[:50]]
    return spark.createDataFrame([(i * 3, t, "h", 1, 2) for i, t in enumerate(texts)], SCHEMA)


def plain(docs):
    return sorted((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect())


def test_exact_duplicates(spark, docs):
    rows = plain(docs)
    keep, size = {}, {}
    for doc_id, text in rows:
        keep[text], size[text] = doc_id, size.get(text, 0) + 1
    want = {(d, keep[t], size[t], d == keep[t], hashlib.sha256(t.encode()).hexdigest()) for d, t in rows}
    got = exact_duplicates(docs, bucket_keys=4)
    assert got.select("bucket").distinct().count() > 8
    assert {tuple(r)[:5] for r in got.collect()} == want
    assert drop_exact_duplicates(docs).count() == len(keep)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_token_files(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(docs, f"{tmp_path}/ids", path, 1, pack_ids=5000)
    got = {r.doc_id: r for r in read_token_files(spark, f"{tmp_path}/ids").collect()}
    tokenizer, start = tokenizers.Tokenizer.from_file(path), 0
    for doc_id, text in plain(docs):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert (got[doc_id].start, got[doc_id].ids) == (start, ids)
        start += len(ids)
    write_token_files(docs.limit(0), f"{tmp_path}/none", path, 1)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("count", [0, 1, 2047, 2048, 2049, 30_000])
def test_range_coder_round_trip(count):
    ids = np.minimum(np.random.default_rng(count).zipf(1.3, count), 999)
    data, sizes, sums = encode_blocks(ids, 1000)
    assert (decode_blocks(data, sizes, sums, count, 1000) == ids).all()
    if count > 2048:
        with pytest.raises(ValueError, match="damaged"):
            decode_blocks(bytes([data[0] ^ 255]) + data[1:], sizes, sums, count, 1000)


def test_range_coder_comes_close_to_the_entropy():
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, 200_000), 40_000)
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    assert len(encode_blocks(ids, 49_000)[0]) * 8 / len(ids) < 1.2 * -(share * np.log2(share)).sum()


def test_words_are_encoded_once_whatever_their_case_and_marks():
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(7)
    words_of = WordTokenizer(path)
    parts = ["a", "B", "the", "É", "ñ", "ß", "×", "e\u0301", "\u0301", "漢", "İ", "'s", "'", "'LL", "7", "42", ".", ",", "##", "\t", "\n", " ", " ",
             "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "\0"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    want = [words_of.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in words_of.encode(pa.array(texts))] == want
    words_of.known.clear()
    list(words_of.encode(pa.array(["Thing thing, (THING) thing.", "thing\nthing-thing"])))
    assert [piece for piece in words_of.known if piece.isalpha()] == [b"thing"]


def test_mix_reaches_weights_and_passes_shortage_to_siblings(spark):
    rows = [(i, "x" * 400, "en" if i % 4 else "de", "big" if i % 3 else "small") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mix_sources(docs, ["lang", "source"], {"lang": {"en": 1.0, "de": 1.0}}, 200_000, max_epochs=2, seed=3)
    got = {r[0]: r[1] for r in mixed.groupBy("lang").agg(F.sum("mix_tokens")).collect()}
    assert all(abs(v - 100_000) <= 400 for v in got.values())
    # German has 1500 documents of 100 tokens: at two epochs it is short of half of 800,000
    mixed = mix_sources(docs, ["lang", "source"], {}, 800_000, max_epochs=2, seed=3)
    got = {(r[0], r[1]): r[2] for r in mixed.groupBy("lang", "source").agg(F.sum("mix_tokens")).collect()}
    assert got["de", "big"] + got["de", "small"] == 300_000
    assert abs(sum(got.values()) - 800_000) <= 400
    assert mixed.groupBy("doc_id", "mix_epoch").count().where("count > 1").isEmpty()
    assert mix_sources(docs.limit(0), ["lang"], {}, 10, 1).count() == 0


def test_mix_gives_no_budget_to_sources_left_out(spark):
    rows = [(i, "x" * 400, "en" if i % 2 else "de", "big" if i % 20 > 1 else "small") for i in range(2000)]
    docs = spark.createDataFrame([(i, t, a, f"{a}-{b}") for i, t, a, b in rows],
                                 "doc_id long, text string, lang string, source string")
    # of German only the 100 small documents may be used, 10,000 tokens; English makes up for the rest
    mixed = mix_sources(docs, ["lang", "source"], {"source": {"de-big": 0.0}}, 80_000, max_epochs=1, seed=3)
    got = {r[0]: r[1] for r in mixed.groupBy("lang").agg(F.sum("mix_tokens")).collect()}
    assert got["de"] == 10_000 and abs(got["en"] - 70_000) <= 200
    assert mix_sources(docs, ["lang"], {"lang": {"de": 0.0, "en": 0.0}}, 10, 1).count() == 0


def test_suffix_order():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randint(0, 2) for _ in range(rng.randint(0, 30))]
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages(docs):
    seen, want = set(), {}
    for doc_id, text in plain(docs):
        data = text.encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, string in enumerate(strings):
            if string in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want[doc_id] = len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), kept
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got == want
    assert remove_repeats(docs.limit(0)).count() == 0
    # three bytes of every key are zero, which a compressed shuffle leaves out
    assert _fragment_rows(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), 50).where("key >> 40 != 0").isEmpty()


def test_preferences_share_their_prompt(spark):
    # invented chat turns
    turns = [(1, s, 0, "user", "hi") for s in ("chosen", "rejected")]
    turns += [(1, "chosen", 1, "assistant", "good"), (1, "rejected", 1, "assistant", "bad"), (1, "rejected", 2, None, None),
              (2, "chosen", 0, "user", "alone"), (None, "chosen", 0, "user", "x")]
    frame = spark.createDataFrame(turns, "pair_id long, side string, turn int, role string, text string")
    first, second = sorted(format_preferences(frame).collect())
    assert first.prompt == "<|user|>\nhi<|end|>\n" and first.prompt_turns == 1
    assert [first.chosen[s.start:s.end] for s in first.chosen_spans] == ["good<|end|>"]
    assert [first.rejected[s.start:s.end] for s in first.rejected_spans] == ["bad<|end|>"]
    assert (second.prompt, second.chosen, second.rejected) == ("", "<|user|>\nalone<|end|>\n", "")


def test_pieces_match_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, encoder, rng = sentencepiece.SentencePieceProcessor(model_file=path), PieceEncoder(path), random.Random(2)
    odd = ["".join(rng.choice("abcdeth in\n.,é漢😀▁ ") for _ in range(rng.randint(0, 50))) for _ in range(2000)]
    assert [encoder.encode(t) for t in odd] == library.encode(odd)
    got = {r.doc_id: r for r in encoding_digests(docs, path).collect()}
    for doc_id, text in plain(docs):
        ids = [*library.encode(text), library.eos_id()]
        assert got[doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[doc_id].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_near_duplicate_groups(spark, docs):
    rng = random.Random(4)
    base = words(rng, 400)
    near = [base.replace(" ", "  ", i) + f" w{i}" * (i % 3) for i in range(200)]
    both = docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(1000 + i, t) for i, t in enumerate(near)], "doc_id long, text string"))
    rows = plain(both)
    prints = {d: fingerprint(t) for d, t in rows}
    part = {d: d for d in prints}
    for a in prints:  # brute force: join parts until every close pair lies in one
        for b in prints:
            if a < b and part[a] != part[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {d: new if p == old else p for d, p in part.items()}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(both).collect()}
    assert got == {d: (f"{prints[d]:016x}", part[d]) for d in prints}
    assert near_duplicate_groups(both.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    # invented insults stand for real ones
    texts = [f"{words(rng, 15)} {rng.choice(['snorgle', 'blaggard'])} {words(rng, 9)}" if i % 4 == 0 else words(rng, 30)
             for i in range(600)]
    lexicon = learn_lexicon(texts, [int(i % 4 == 0) for i in range(600)])
    assert {"snorgie", "biaggard"} <= set(lexicon.weights)
    frame = spark.createDataFrame([(1, f"{words(rng, 20)} sn0rgl3 x"), (2, words(rng, 20)), (3, None), (4, "")],
                                  "doc_id long, text string")
    assert [r.predicted for r in score_toxicity(frame, lexicon).orderBy("doc_id").collect()] == [1, 0, 0, 0]
    assert learn_lexicon([], []).weights == {}


def test_marks_end_toxic_words_or_stand_for_letters(spark):
    # invented insults stand for real ones
    lexicon = Lexicon({fold("snorgle"): 9.0, fold("blaggil"): 9.0, fold("gil"): 9.0}, slope=1.0, offset=-1.5)
    toxic = ["you snorgle!", "SNORGLE!! OF!!", "snorgle!Go", "a|snorgle|b", "snorg!e!", "!!snorgle", "b|agg!|", "blagg!l!"]
    clean = ["snorgles!", "unsnorgle!", "g!!", "!!! |||", "gi!"]
    frame = spark.createDataFrame(list(enumerate(toxic + clean)), "doc_id long, text string")
    got = score_toxicity(frame, lexicon).orderBy("doc_id").collect()
    assert [r.predicted for r in got] == [1] * len(toxic) + [0] * len(clean)
    one, two = score_toxicity(spark.createDataFrame([(1, "x blaggil"), (2, "x blagg|l")], frame.schema), lexicon).collect()
    assert one.score == two.score
    shouted = [f"{'SNORGLE!! ' if i % 2 else ''}{w}!!" for i, w in enumerate(words(random.Random(3), 400).split())]
    learned = learn_lexicon([f"{a} {b}" for a, b in zip(shouted, shouted[2:], strict=False)], [i % 2 for i in range(398)])
    assert fold("snorgle") in learned.weights


def test_quality_on_held_out_texts(spark):
    rng = random.Random(8)
    texts = [words(rng, 40) if i % 2 else words(rng, 40).upper().replace(" ", "!! ") for i in range(800)]
    model = learn_quality(texts[:600], [i % 2 for i in range(600)])
    frame = spark.createDataFrame(list(enumerate(texts[600:])), "doc_id long, text string")
    assert all(r.predicted == r.doc_id % 2 for r in score_quality(frame, model).collect())
    odd = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    assert score_quality(odd, learn_quality([], [])).first().score == 0.5


def test_order_minhash_falls_with_edits(spark, docs):
    rng = random.Random(9)
    base = [words(rng, 1) for _ in range(600)]
    edits = {0: base, 1: base, 2: base[:500] + base[:100], 3: base[300:] + base[:300], 4: [words(rng, 1) for _ in range(600)]}
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in edits.items()], "doc_id long, text string")
    signed = order_minhash(frame, ["doc_id"], size=128)
    first = signed.where("doc_id = 0").select(F.col("signature").alias("base"))
    near = {r[0]: r[1] for r in signed.crossJoin(first).select("doc_id", likeness(F.col("signature"), F.col("base"))).collect()}
    assert near[0] == near[1] == 1 and 1 > near[2] > near[3] > near[4] and near[4] < 0.1
    texts = dict(plain(docs))
    found = {}
    for r in order_minhash(docs, ["doc_id"]).select("doc_id", as_text(F.col("signature")).alias("f")).collect():
        assert found.setdefault(texts[r.doc_id], r.f) == r.f
    assert len(found) == len(set(texts.values()))
