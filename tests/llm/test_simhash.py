"""Near-duplicate grouping by fingerprints against a brute-force version."""

import random
import re

import pytest
import xxhash

from billtide.llm.components import connected_components
from billtide.llm.simhash import close_fingerprints, drop_near_duplicates, simhash_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text, shingle=3):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    group = {n: n for n in nodes}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    nodes = list(nodes)
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                group[max(top(a), top(b))] = min(top(a), top(b))
    return {n: top(n) for n in nodes}


def made_up_texts():
    rng = random.Random(3)
    words = ["alpha", "Beta", "ÉTÉ", "straße", "x", "42", "don't", "語"] + [f"w{i}" for i in range(60)]
    texts = [None, "", " \t\n", "one", "two words", "two words", " odd spaces here"]
    for _ in range(25):
        body = [rng.choice(words) for _ in range(rng.choice([3, 40, 300]))]
        texts.append(" ".join(body))
        for _ in range(3):
            copy = list(body)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("  ".join(copy).upper() if rng.random() < 0.2 else "\n".join(copy))
    return texts


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = {r.doc_id: r for r in simhash_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in rows.items()} == prints
    expected = plain_groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in rows.items()} == expected
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("joined_block", [0, 128])
def test_crowded_fingerprints_link_alike_by_join_and_by_shared_values(spark, monkeypatch, max_bits, joined_block):
    monkeypatch.setattr("billtide.llm.simhash.JOINED_BLOCK", joined_block)
    rng = random.Random(max_bits)
    prints = set()
    for centre in (0, -1, 0x123456789ABCDEF):
        for _ in range(60):
            value = centre
            for _ in range(rng.choice([1, 2, 3, 5])):
                value ^= 1 << rng.randrange(20)
            prints.add(value)
    links = close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), max_bits)
    found = {r.node: r.component for r in connected_components(links).collect()}
    unsigned = lambda p: p % (1 << 64)
    expected = plain_groups(prints, lambda a, b: (unsigned(a) ^ unsigned(b)).bit_count() <= max_bits)
    members = lambda groups: {frozenset(n for n in prints if groups.get(n, n) == g) for g in set(groups.get(n, n) for n in prints)}
    assert members(found) == members(expected)


def test_nulls_repeats_and_empty_tables(spark):
    schema = "doc_id long, text string, _id string"
    docs = spark.createDataFrame([(None, "a b c d", "x"), (None, "a b c d", "x"), (7, "a b c d", "y"), (7, "a b c d", "y"),
                                  (7, "something else entirely is here", "z"), (None, None, None)], schema)
    kept = sorted((r.doc_id or -1, r.text or "") for r in drop_near_duplicates(docs).collect())
    assert kept == [(-1, ""), (7, "a b c d"), (7, "something else entirely is here")]
    empty = spark.createDataFrame([], schema)
    assert simhash_groups(empty).count() == 0 and drop_near_duplicates(empty).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(5, 5), (None, 3), (900, 901), (900, 901)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert len({found[i] for i in range(201)}) == 1 and found[900] == found[901] != found[0] and len(found) == 203
