"""From raw documents to training sequences: five stages, each a table that the next one reads.

Every stage but the last returns the columns of ``documents``. Repeated keys are allowed: near copies and
contamination are decided by key, languages and personal data by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, language, near_copies, packing, personal_data
from tessera.llm.common import held_out
from tessera.sources.store import materialized


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose key is not in ``gone``; those without a key stay."""
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no language, those without text or letters, and fills in the language where it is missing."""
    labels = docs.where(~held_out("doc_id")).select("doc_id", F.col("lang").alias("label"))
    net = language.fit(docs.select("doc_id", "text"), labels)
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    found = language.identify(rows, net, id_col="row").where(F.col("lang_pred") != language.UNKNOWN)
    joined = rows.join(found.select(F.col("doc_id").alias("row"), "lang_pred"), "row")
    return joined.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, directly or through others, the first stays."""
    found = near_copies.near_copies(docs, words=5, percent=80)
    return _without(docs, found.where(F.col("doc_id") != F.col("component_id")))


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which at least a twentieth stands in benchmark items."""
    found = decontaminate.benchmark_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.where(decontaminate.contaminated(F.size("hits"), F.col("n_words"))))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind in angle brackets."""
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    found = personal_data.find_personal_data(rows, id_col="row").where(F.size("spans") > 0)
    masked = F.udf(personal_data.masked, "string")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(masked("text", "spans"))
    joined = rows.join(found.select(F.col("doc_id").alias("row"), "spans"), "row", "left").withColumn("text", text)
    return joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs all documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each_group),
    ("decontamination", uncontaminated),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each one's result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, folder), name)
    return docs
