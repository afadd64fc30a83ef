"""The registered corpus queries and the pipeline on a small table with odd rows, against plain versions."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from billtide.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = "river stone carried slowly under green morning light while seven boats passed along narrow banks near old mills and quiet fields".split()
PLAIN = " ".join(random.Random(1).choices(WORDS, k=80))
TEXTS = [None, "", " \n\t", PLAIN, PLAIN, "漢字" * 300, "same words here again " * 40, "a line\na line\nb ##$%\n\n\na line", PLAIN.upper() + " end",
         "naïve café don't stop " + PLAIN[:200], "x" * 5000]
SOURCES = [None, "a", "a", "b", "b", "c", "c", "a", "b", None, "d"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, text, "en", source, len(text or ""), "own quality", "own kept", k) for k, (text, source) in enumerate(zip(TEXTS, SOURCES))]
    schema = "doc_id long, text string, lang string, source string, n_chars int, quality string, kept string, mix long"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def by_id(frame):
    return [row for row in sorted(frame.collect(), key=lambda row: row.doc_id)]


def test_document_quality(spark, folder):
    for row, text in zip(by_id(queries.document_quality(spark, folder)), TEXTS):
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        measured = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == measured
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    assert by_id(queries.document_quality(spark, folder))[3].kept


def test_token_queries_agree_with_the_library(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [library.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
    assert [row.n_tokens for row in by_id(queries.document_token_counts(spark, folder))] == [*map(len, ids)]
    for row, own, text in zip(by_id(queries.encoded_documents(spark, folder)), ids, TEXTS):
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, own)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    start = 0
    for row, own in zip(by_id(queries.stored_token_ids(spark, folder)), ids):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own) + 1, zlib.crc32(np.array([*own, 0], "<u4").tobytes()))
        start += len(own) + 1


def test_likelihoods_by_single_words(spark, folder):
    texts = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None] for text in TEXTS]
    train = [zlib.crc32(str(k).encode()) % 5 != 1 for k in range(len(TEXTS))]
    counts = Counter(word for words, learned in zip(texts, train) if learned for word in words)
    total, distinct = sum(counts.values()), len(counts)
    for row, words, learned in zip(by_id(queries.document_likelihoods(spark, folder)), texts, train):
        expected = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (not learned, len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(expected) and row.score <= 0


def test_mixed_documents(spark, folder):
    rows = by_id(queries.mixed_documents(spark, folder))
    assert [row.size for row in rows] == [len(WORD.findall(text or "")) for text in TEXTS]
    assert all(row.taken <= 2 * row.size and row.target <= 2 * row.source_size + 1e-6 for row in rows)


def test_pipeline_keeps_columns_that_clash(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == before, name
        rows = docs.collect()
        assert rows and all((row.quality, row.kept, row.mix) == ("own quality", "own kept", row.doc_id) for row in rows), name


def test_pipeline_runs_and_removes_its_stages(spark, folder, tmp_path):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "source", "lang", "token_ids"] and found.count() > 0
    spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    shared = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    kept = [name for name in os.listdir(shared) if name.startswith("corpus-") and os.path.isdir(os.path.join(shared, name))]
    assert kept and all(name.startswith("corpus-token-ids") for name in kept)
