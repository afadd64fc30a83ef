"""Encoding, counting and storing tokens against the tokenizer libraries."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from billtide.llm import bpe, pieces, token_files
from billtide.llm.token_counts import TokenCounter, count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
LIBRARY = os.path.join(FOLDER, "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(1)
    texts = [None, "", " ", "'", "''", "'s", " 's", "\t'll", "a'", "a \n", "a\n\n b", "don't 'VE 12345", "<|endoftext|> end",
             "a" * 3000, "ab" * 900 + " " * 999 + "x" * 70, "é語 \U0001f600\n\n  deux ", "՘a unassigned", "word " * 5000]
    return texts + ["".join(rng.choice(" '\nsrel1!é\tThe") for _ in range(rng.randrange(40))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)


def test_encoding_equals_the_library_and_decodes_back(docs):
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=pieces.BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    for row in bpe.decode_ids(bpe.encode_texts(docs, RANKS), RANKS).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    assert bpe.encode_texts(docs.limit(0), RANKS).count() == 0


def test_counts_equal_the_library(docs):
    library, texts = Tokenizer.from_file(LIBRARY), odd_texts()
    for row in count_tokens(docs, LIBRARY).collect():
        assert row.n_tokens == len(library.encode(texts[row.doc_id] or "", add_special_tokens=False)), texts[row.doc_id]


def test_long_texts_are_counted_in_sections(monkeypatch):
    library = Tokenizer.from_file(LIBRARY)
    text = "Isn't it, 12 'times'  odd?\n\n Yes it is. " * 40
    expected = len(library.encode(text, add_special_tokens=False))
    monkeypatch.setattr(pieces, "CHARACTERS_AT_ONCE", 50)
    monkeypatch.setattr("billtide.llm.token_counts.CHARACTERS_AT_ONCE", 50)
    monkeypatch.setattr("billtide.llm.token_counts.COMPILED_RUNS", 10)
    assert "".join(pieces.sections(text)) == text and TokenCounter(library).count([text, "", text]) == [expected, 0, expected]


def test_token_files_read_back_in_order(spark, docs, workdir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    library, texts = Tokenizer.from_file(LIBRARY), odd_texts()
    token_files.write_token_files(docs, f"{workdir}/tokens", LIBRARY)
    start = 0
    for i, row in enumerate(token_files.read_token_files(spark, f"{workdir}/tokens").orderBy("doc_id").collect()):
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(docs.limit(0), f"{workdir}/none", LIBRARY)
    assert token_files.read_token_files(spark, f"{workdir}/none").count() == 0


def test_packed_numbers_take_one_to_four_bytes():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    control, data = token_files.pack_numbers(numbers)
    assert len(control) == 3 and len(data) == 1 + 1 + 2 + 2 + 3 + 3 + 4 + 4 + 1
    assert (token_files.unpack_numbers(control, data, len(numbers)) == numbers).all()
