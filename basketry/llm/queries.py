"""The operators applied to the tables of a source folder, with the parameters used in production."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.exact_dedup import exact_duplicates
from basketry.llm.labelled import fold_of, labelled_sample
from basketry.llm.language_id import identify_languages, learn_languages
from basketry.llm.order_minhash import as_text, likeness, sign_gathered
from basketry.llm.passage_dedup import remove_repeats
from basketry.llm.piece_encoding import encoding_digests
from basketry.llm.quality import QualityModel, learn_quality, score_quality
from basketry.llm.simhash import near_duplicate_groups
from basketry.llm.token_files import read_token_files, write_token_files
from basketry.llm.toxicity import learn_lexicon, score_toxicity
from basketry.operators.numbering import number_in_order
from basketry.session import checkpoint_dir, materialize
from basketry.sources.tables import read_source

# Labelled documents that a model is fitted on, at most, and the longest text among them.
SAMPLE_ROWS = 6000
SAMPLE_CHARS = 50_000

# Id written after each document in token files.
END_ID = 1


def tokenizer_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays: one row per document."""
    return exact_duplicates(read_source(spark, source_dir, "documents"))


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to token files and list them as read back: start, length and checksum."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read_source(spark, source_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), END_ID)
    return read_token_files(spark, path, with_ids=False)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document loses to passages of earlier documents."""
    left = remove_repeats(read_source(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def piece_encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests."""
    return encoding_digests(read_source(spark, source_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_source(spark, source_dir, "documents"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; the fold numbered 2 of 4 is kept out of the fitting."""
    docs, labels = read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels")
    fold = fold_of(4)
    texts, marks = labelled_sample(docs, labels, "toxic", fold != 2, SAMPLE_ROWS, SAMPLE_CHARS)
    scores = score_toxicity(docs, learn_lexicon(texts, marks))
    return scores.select("doc_id", (fold == 2).alias("held_out"), "score", "predicted")


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A quality model fitted on a sample that leaves out the fold numbered 0 of 5."""
    return learn_quality(*labelled_sample(docs, labels, "quality", fold_of(5) != 0, SAMPLE_ROWS, SAMPLE_CHARS))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; the fold numbered 0 of 5 is kept out of the fitting."""
    docs = read_source(spark, source_dir, "documents")
    scores = score_quality(docs, quality_model(docs, read_source(spark, source_dir, "labels")))
    return scores.select("doc_id", (fold_of(5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; the fold numbered 1 of 3 is kept out of the fitting."""
    docs, fold = read_source(spark, source_dir, "documents"), fold_of(3)
    found = identify_languages(docs, learn_languages(docs, fold != 1))
    return found.select("doc_id", (fold == 1).alias("held_out"), "lang_pred", "score")


def edit_sensitive_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every text, of the text with its last third replaced, and their likeness.

    The replacement comes from the start of the next document in descending order of doc_id. A null text counts as empty, and
    equal texts have equal fingerprints. ``doc_id`` must be filled and unique, as it names each document's neighbour.
    """
    docs = read_source(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = number_in_order(docs.select("doc_id", F.length("text").cast("long").alias("n_chars")),
                            [F.col("doc_id").desc()], "place")
    count = order.count()
    order = materialize(order)
    links = order.join(order.select(F.col("doc_id").alias("next_id"), (F.col("place") - 1).alias("place")).withColumn(
        "place", F.when(F.col("place") == 0, F.lit(count)).otherwise(F.col("place"))), "place")
    links = materialize(links.select("doc_id", "next_id", "n_chars", F.floor(F.col("n_chars") / 3).alias("cut")))

    heads = docs.join(links.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("to"), "cut", "n_chars"), "doc_id")
    heads = heads.select(F.col("to").alias("doc_id"), "n_chars", "cut", F.expr("substring(text, 1, cast(cut as int))").alias("head"))
    kept = F.expr("substring(text, 1, cast(n_chars - cut as int))")
    both = docs.hint("merge").join(heads, "doc_id").select("doc_id", "text", F.concat(kept, "head").alias("edited"))
    versions = both.select("doc_id", F.explode(F.array(
        F.struct(F.lit(0).alias("version"), F.col("text")),
        F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))).alias("v")).select("doc_id", "v.*")
    versions = versions.withColumn("sha256", F.when(F.col("version") == 1, F.sha2("text", 256)))
    signed = materialize(sign_gathered(versions, ["doc_id", "version", "sha256"]))

    plain = signed.where("version = 0").select("doc_id", "signature")
    edited = signed.where("version = 1").select("doc_id", F.col("sha256").alias("edited_sha256"), F.col("signature").alias("edited"))
    after = plain.select(F.col("doc_id").alias("next_id"), F.col("signature").alias("next"))
    return (links.join(plain, "doc_id").join(edited, "doc_id").join(after, "next_id")
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("signature")).alias("fingerprint"),
                    as_text(F.col("edited")).alias("edited_fingerprint"),
                    likeness(F.col("signature"), F.col("edited")).alias("near_edited"),
                    likeness(F.col("signature"), F.col("next")).alias("near_next")))
