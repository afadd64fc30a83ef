"""Ready-to-run corpus queries over the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.llm import (
    alignment, bpe, compression_classifier, embeddings, language_model, languages, mixing, passages, quality, simhash, token_counts,
    token_files,
)
from billtide.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements of every document, its failure bits, and whether the base rules and the current policy keep it."""
    ledger = quality.quality_ledger(_table(spark, folder, "documents").select("doc_id", "text"))
    base_failed = F.col("quality.failed").bitwiseAND(quality.rule_mask(quality.POLICIES["base"])) != 0
    return quality.apply_policy(ledger, "2024-2").select(
        "doc_id",
        *[f"quality.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed.alias("base_failed"), (F.col("kept") & ~base_failed).alias("kept"),
        F.col("quality.failed").alias("failed_rules"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.simhash_groups(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Size and token count of every document, and whether it is longer than a context of 1,024 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, _tokenizer(tokenizers, "byte_bpe_50k.json"))
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = _tokenizer(tokenizers, "byte_bpe_50k.tiktoken")
    encoded = bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return bpe.decode_ids(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in the corpus written as token files and read back."""
    files = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), files, _tokenizer(tokenizers, "byte_bpe_50k.json"))
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens",
                                                             F.crc32("token_ids").alias("ids_crc32"))


def _tokenizer(folder: str | None, name: str) -> str:
    """The path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2, 1 and none is used over twice."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    planned = mixing.plan_mix(docs, weights=(5, 2, 1), share=1.5, max_epochs=2)
    return planned.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                          (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has passages of 50 words or more that another document has too, and the first to have them."""
    return passages.repeated_passages(_table(spark, folder, "documents"), min_words=50)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    model = languages.fit_languages(docs.where(fold != 0))
    labelled = languages.label_languages(docs.select("doc_id", (fold == 0).alias("held_out"), "text"), model)
    return labelled.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document by a model of four fifths of them."""
    docs = _table(spark, folder, "documents")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    scores = language_model.score_texts(docs, train=fold != 1, tune=fold == 2)
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links to near copies of its label, its group, and whether it is the one to keep."""
    found = embeddings.embedding_groups(_table(spark, folder, "embeddings"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how common its matches are in the corpus."""
    aligned = alignment.Alignment(_table(spark, folder, "documents"), _tokenizer(tokenizers, "byte_bpe_50k.json"),
                                  _tokenizer(tokenizers, "piece_bpe_32k.model"))
    return aligned.documents()


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that every document is good, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    model = compression_classifier.fit_quality(docs.where(fold != 0), _table(spark, folder, "labels"))
    scored = compression_classifier.score_quality(docs.withColumn("held_out", fold == 0), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
