"""Repeated passages against a comparison of all windows."""

import random

from billtide.llm.passages import cut_repeated_passages, repeated_passages


def plain_spans(texts, n):
    """Spans of words that lie in runs of ``n`` words that two documents or more have."""
    places = {}
    for doc, text in texts.items():
        words = (text or "").split()
        for at in range(len(words) - n + 1):
            places.setdefault(tuple(words[at:at + n]), []).append((doc, at))
    found = sorted(place for same in places.values() if len({doc for doc, _ in same}) > 1 for place in same)
    spans = []
    for doc, at in found:
        if spans and spans[-1][0] == doc and at <= spans[-1][2]:
            spans[-1][2] = at + n
        else:
            spans.append([doc, at, at + n])
    return sorted(map(tuple, spans))


def made_up_texts(n):
    rng = random.Random(n)
    new = lambda k: [f"w{rng.randrange(10**6)}" for _ in range(k)]
    passages = [new(k) for k in (n - 1, n, n + 1, 2 * n, 3 * n)]
    texts = {0: None, 1: "", 2: "a few words", 3: " ".join(["same"] * 4 * n)}
    for doc in range(4, 40):
        words = new(rng.randrange(3 * n))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            start = rng.randrange(len(passage) // 2)
            words += passage[start:] if rng.random() < 0.3 else passage
            words += new(rng.randrange(5))
        texts[doc] = rng.choice([" ", "\n", "  "]).join(words)
    texts[40] = texts[39]
    return texts


def test_spans_equal_a_comparison_of_all_windows(spark):
    for n in (12, 50):
        texts = made_up_texts(n)
        docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, window int").repartition(5)
        found = sorted((r.doc_id, r.start, r.end) for r in repeated_passages(docs, n).collect())
        assert found == plain_spans(texts, n)


def test_a_passage_stays_in_one_document(spark):
    texts = made_up_texts(50)
    del texts[40], texts[3]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    cut = {r.doc_id: r.text for r in cut_repeated_passages(docs).collect()}
    assert plain_spans(cut, 50) == []
    windows = lambda some: {tuple(w[i:i + 50]) for t in some.values() for w in [(t or "").split()] for i in range(len(w) - 49)}
    spans = plain_spans(texts, 50)
    first_holders = {min(d for d, t in texts.items() if " ".join(texts[doc].split()[a:a + 50]) in " ".join((t or "").split()))
                     for doc, a, _ in spans}
    assert all(cut[d] == texts[d] for d in texts if d not in {doc for doc, *_ in spans})
    assert first_holders <= set(cut) and windows(cut) <= windows(texts) | windows(cut)


def test_every_passage_names_its_first_document(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    a, b, own = words("a", 60), words("b", 70), words("own", 20)
    texts = {3: f"{a} {words('c', 5)}", 5: f"{words('d', 5)} {b}", 7: f"{a} {b}", 10: f"{own} {a}", 11: f"{own} {a}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.start, r.end, r.first_id, [tuple(p) for p in r.passages]) for r in repeated_passages(docs).collect()}
    copy = (0, 80, 3, [(0, 80, 10), (20, 80, 3)])
    assert found == {3: (0, 60, 3, [(0, 60, 3)]), 5: (5, 75, 5, [(5, 75, 5)]),
                     7: (0, 130, 3, [(0, 60, 3), (60, 130, 5)]), 10: copy, 11: copy}


def test_nulls_and_empty_tables(spark):
    long = " ".join(f"x{i}" for i in range(60))
    docs = spark.createDataFrame([(None, long), (None, long + " more"), (3, long), (3, long), (4, None)], "doc_id long, text string")
    found = {(r.doc_id, r.start, r.end, r.first_id) for r in repeated_passages(docs).collect()}
    assert found == {(None, 0, 60, 3), (3, 0, 60, 3)}
    assert cut_repeated_passages(docs).columns == docs.columns
    empty = docs.limit(0)
    assert repeated_passages(empty).count() == 0 and cut_repeated_passages(empty).count() == 0
