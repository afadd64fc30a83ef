"""The compression classifier: held-out accuracy, and odd tables."""

import random

from pyspark.sql import functions as F

from billtide.llm import compression_classifier as classifier
from billtide.llm import queries


def made_up_documents(count):
    """Invented sentences, of which every third text is shouted with symbols."""
    rng = random.Random(5)
    words = ["river", "stone", "under", "light", "morning", "carried", "slowly", "the", "a", "of", "house", "green", "window"]
    rows = []
    for k in range(count):
        chosen = [rng.choice(words) for _ in range(rng.randrange(5, 300))]
        bad = k % 3 == 0
        rows.append((k, " ".join(w.upper() + "!!" if bad else w for w in chosen), int(not bad)))
    return rows


def test_unseen_texts_are_told_apart(spark):
    rows = made_up_documents(600)
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = docs.select("doc_id", F.col("score").alias("quality"))
    model = classifier.fit_quality(docs.where("doc_id < 400"), labels)
    scored = classifier.score_quality(docs.where("doc_id >= 400"), model, name="probability").collect()
    assert all(0 <= row.probability <= 1 for row in scored)
    assert sum((row.probability >= 0.5) == bool(row.score) for row in scored) >= 0.97 * len(scored)


def test_sizes_count_whole_texts():
    dictionaries = (b"abcdefgh" * 9, b"12345678" * 9)
    long = "é" * 3 * classifier.PIECE + "end"
    assert classifier.compressed_sizes(long, dictionaries)[2] == len(long.encode())
    assert classifier.compressed_sizes("", dictionaries) == [0, 0, 0]


def test_tables_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "some text"), (None, "x")], "doc_id long, text string")
    none = classifier.fit_quality(docs, spark.createDataFrame([(1, None), (9, 1)], "doc_id long, quality int"))
    assert {row.score for row in classifier.score_quality(docs, none).collect()} == {0.5}
    good = classifier.fit_quality(docs, spark.createDataFrame([(2, 1), (2, 1)], "doc_id long, quality int"))
    assert all(row.score > 0.5 for row in classifier.score_quality(docs, good).collect())
    assert classifier.score_quality(docs.limit(0), good).collect() == []


def test_held_out_documents_of_a_corpus(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = queries.compression_quality(spark, folder).where("held_out")
    rows = found.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("quality IS NOT NULL").collect()
    for kind in (0, 1):
        own = [row.predicted == kind for row in rows if row.quality == kind]
        assert sum(own) >= 0.9 * len(own)
