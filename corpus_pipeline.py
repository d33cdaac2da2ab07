"""A training corpus from raw documents, in stages that each read what the last one wrote.

Low-quality documents go first, then exact and near copies; the rest is mixed to target weights and encoded.
Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.exact_dedup import drop_exact_duplicates
from basketry.llm.piece_encoding import encode_documents
from basketry.llm.quality import score_quality
from basketry.llm.queries import quality_model, tokenizer_path
from basketry.llm.simhash import drop_near_duplicates
from basketry.llm.source_mixing import estimated_tokens, mix_sources
from basketry.session import checkpoint_dir
from basketry.sources.tables import read_source

# Share of the remaining tokens that goes into the mix, and the weights of its languages.
MIX_SHARE = 0.9
MIX_WEIGHTS = {"lang": {"en": 4.0, "de": 1.0, "fr": 1.0, "es": 1.0}}


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    A null text is judged as an empty one, and repeated rows alike. Rows without ``doc_id`` stay.
    """
    marked = docs.withColumn("_text_hash", F.xxhash64("text"))
    scores = score_quality(marked, quality_model(docs, read_source(spark, source_dir, "labels")), carry=["_text_hash"])
    rejected = scores.where("predicted = 0").select("doc_id", "_text_hash").distinct()
    return marked.join(rejected, ["doc_id", "_text_hash"], "left_anti").select(*docs.columns)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts; null and empty texts are equal. Rows without ``doc_id`` stay."""
    return drop_exact_duplicates(docs).select(*docs.columns)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; texts without words are one group. Rows without ``doc_id`` stay."""
    return drop_near_duplicates(docs).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each language and source up to its share of the mix, no document twice.

    A null language or source is one of its own; repeated rows are separate documents. Empty texts cost nothing.
    """
    tokens = docs.agg(F.sum(estimated_tokens())).first()[0] or 0
    mixed = mix_sources(docs, ["lang", "source"], MIX_WEIGHTS, tokens * MIX_SHARE, max_epochs=1)
    return mixed.select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every remaining document, and the text they decode to. A null text is encoded as an empty one."""
    return encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_duplicates", drop_equal_texts),
    ("near_duplicates", drop_similar_texts),
    ("mixing", mix_to_weights),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; returns the last one's result.

    Each stage's result is written to a new folder beside the checkpoints and read again.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_source(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
