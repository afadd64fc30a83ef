"""Tokens of two tokenizers against an alignment of whole texts."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from billtide.llm import alignment

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "hello", " hello  world ", "line one\nline two\n\n  indented\tby tab \n", "trailing \r\n", "\nfirst", "\x1cfoo\x1c bar",
    "don't stop, it's 12,345.67!", "<|endoftext|> and <s>special</s>", "naïve café ﬁancé é", "漢字 и кириллица 🙂🙂", "a▁b",
    "a" * 3000, "=" * 997 + " end", "hello", "hello", "x　y\xa0z", "The the the THE internationalisation of unbelievable things", "\0nul",
    "();\r\nfoo();\r\n}",
]


def plain_alignment(texts):
    """Every text encoded whole, cut where tokens of both end, and linked pair by pair."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    known = alignment.WordAligner(a.to_str(), open(B, "rb").read())
    documents, linked = [], []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a, bytes_b = [known.bytes_a[i] for i in ids_a], [known.bytes_b[i] for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = [*accumulate(map(len, bytes_a))], [*accumulate(map(len, bytes_b))]
        groups = defaultdict(lambda: ([], []))
        cuts = sorted(set(ends_a) & set(ends_b))
        for side, (ids, ends) in enumerate([(ids_a, ends_a), (ids_b, ends_b)]):
            for id, end in zip(ids, ends):
                groups[next(c for c in cuts if c >= end)][side].append(id)
        ordered = [groups[c] for c in cuts]
        documents.append((len(ids_a), len(ids_b), ordered))
        linked.append([(i, j) for own, other in ordered for i in own for j in other])
    held = Counter(pair for links in linked for pair in set(links))
    best = defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    rows = []
    for (n_a, n_b, groups), links in zip(documents, linked):
        written = ";".join(",".join(map(str, own)) + "|" + ",".join(map(str, other)) for own, other in groups)
        rows.append((n_a, n_b, len(groups), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links),
                     hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return rows, held


@pytest.mark.parametrize("chunk", [1, 4000, 1 << 23])
def test_alignment_equals_that_of_whole_texts(spark, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK_CHARACTERS", chunk)
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(TEXTS)], "doc_id long, text string, chunk string").repartition(3)
    found = alignment.Alignment(docs, A, B)
    expected, held = plain_alignment(TEXTS)
    assert [tuple(row)[1:] for row in sorted(found.documents().collect())] == expected
    known = alignment.WordAligner(open(A, encoding="utf-8").read(), open(B, "rb").read())
    pairs = {(r.a_id, r.b_id): r.documents for r in found.irregular_pairs().collect()}
    assert pairs == {(a, b): n for (a, b), n in held.items() if known.same_bytes[a] != b}
    found.remove()


def test_words_are_forgotten_without_a_change(spark, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED_WORDS", 5)
    aligner = alignment.WordAligner(open(A, encoding="utf-8").read(), open(B, "rb").read())
    first = [alignment._align_chunk(aligner, [text or ""])["digests"] for text in TEXTS]
    assert [d[0] for d in first] == [row[-1] for row in plain_alignment(TEXTS)[0]]


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text")], "doc_id long, text string")
    rows = alignment.Alignment(docs, A, B).documents().collect()
    assert len(rows) == 3 and len({tuple(r)[1:] for r in rows}) == 1 and rows[0].count_sum == 3 * rows[0].n_links
    assert alignment.Alignment(docs.limit(0), A, B).documents().collect() == []
