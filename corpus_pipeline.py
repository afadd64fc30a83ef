"""The corpus pipeline: documents in, token ids of a clean and balanced training mix out.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written before the next
stage reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.llm import bpe, mixing, passages, quality, simhash
from billtide.session import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the current quality policy keeps."""
    ledger = quality.quality_ledger(docs.select(F.struct("*").alias("row"), "text"))
    return quality.apply_policy(ledger, "2024-2").where("kept").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document has."""
    return passages.cut_repeated_passages(docs, min_words=50).withColumn("n_chars", F.char_length("text").cast("int"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights."""
    return mixing.mix_documents(docs, weights=(5, 2, 1), share=1.5, max_epochs=2)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix."""
    encoded = bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "source", "lang", "token_ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written to shared storage and reread.

    A stage's files are removed once the next stage has written its own; those of the last stay.
    """
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        written = Scratch(spark, f"corpus-{name.replace(' ', '-')}")
        docs = written.store(stage(spark, docs, folder))
        if before is not None:
            before.remove()
        before = written
    return docs
