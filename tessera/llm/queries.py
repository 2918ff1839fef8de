"""The corpus operators applied to the tables of one folder, each as ``(spark, folder) -> DataFrame``.

These add nothing to an operator but the digests that make whole results comparable."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    decontaminate,
    language,
    manifest,
    near_copies,
    neighbours,
    packing,
    page_text,
    personal_data,
    quality,
    repeated_passages,
    repeated_strings,
    token_alignment,
    token_counts,
)
from tessera.llm.common import held_out
from tessera.sources.store import materialized


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands word for word in benchmark items, and in which."""
    found = decontaminate.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to: 85 per cent of their four-word shingles in common."""
    return near_copies.near_copies(_table(spark, folder, "documents"), words=4, percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    labels = docs.where(~held_out("doc_id")).select("doc_id", F.col("lang").alias("label"))
    found = language.identify(docs, language.fit(docs.select("doc_id", "text"), labels))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    found = quality.score_quality(docs, quality.fit(docs.select("doc_id", "text"), labels))
    return found.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = page_text.main_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in each document, and how much of each kind."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(k) for k in personal_data.KINDS],
        F.sha2(joined("base"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    found = repeated_passages.without_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that stand earlier in the corpus."""
    found = repeated_strings.without_repeated_strings(_table(spark, folder, "documents"))
    removed = F.col("n_bytes") - F.length("kept")
    return found.select(
        "doc_id",
        "n_bytes",
        removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and whether that is too many for a context of 1024."""
    found = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > 1024)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of the documents, and a check of it on a copy in which every fifth text lost its capitals."""
    docs = _table(spark, folder, "documents")
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, small).otherwise(F.col("text"))

    def leaf(text):
        return manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    leaves = materialized(docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), leaf(altered).alias("found")), "digests")
    proven = manifest.with_proofs(leaves, leaf="leaf", group="source", order="doc_id")
    root = manifest.folded(F.col("found"), F.col("proof"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"), root.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers match in each document, weighed by how common each match is."""
    files = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    return token_alignment.align_tokens(_table(spark, folder, "documents"), *files)
