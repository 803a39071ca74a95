"""The corpus jobs, each taking ``(spark, data_dir)`` and reading its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labgaps.llm import (
    contamination,
    exact_copies,
    language,
    language_model,
    licenses,
    near_duplicates,
    packing,
    quality,
    repeats,
    secrets,
    token_counts,
    whitening,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int):
    """The fold of a document: crc32 of its id as text, modulo ``parts``; a null id counts as fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.pack_documents(table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of every document under the current policy."""
    ledger = quality.quality_ledger(table(spark, data_dir, "documents").select("doc_id", "text"))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed"]
    return quality.apply_policy(ledger).select(*names)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return contamination.find_benchmark_words(docs, table(spark, data_dir, "benchmark")).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", fold(4) == 2)
    network = language.fit_language_network(docs.filter(~F.col("held_out")))
    return language.predict_language(docs.select("doc_id", "text", "held_out"), network).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit_secret_field(docs)).drop("text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("secrets", lambda s: s["kind"] != secrets.KINDS[-1])
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and license texts in every document."""
    return licenses.find_licenses(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what remains."""
    found = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a fifth of them is held out from training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", (fold(5) == 1).alias("held_out"))
    return language_model.score_texts(docs)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies.find_exact_copies(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four strongest components, scaled to unit variance."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))
