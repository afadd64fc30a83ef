"""Hard negatives against a loop over all pairs."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from billtide.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, own string"


def plain_negatives(rows, is_anchor, scale=256):
    valid = [(i, [math.floor(scale * float(x)) for x in v], label) for i, v, label, _ in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, a, label in valid:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), j, other) for j, b, other in valid if j != i)
        for positive, p, _ in [row for row in scored if row[2] == label][:5]:
            fits = [(j, -s) for s, j, other in scored if other != label and 30 * -positive <= 100 * -s <= 90 * -positive]
            out += [(i, p, rank, j, -positive, s) for rank, (j, s) in enumerate(fits[:10], 1)]
    return sorted(out)


def vectors(count, size=6, seed=3):
    rng = np.random.default_rng(seed)
    rows = [(i, np.round(rng.normal(size=size), 1).astype(np.float32).tolist(), int(rng.integers(3)), "x") for i in range(count)]
    return rows + [(count + k, rows[1][1], k % 3, "x") for k in range(40)]  # a group of copies, so ties


@pytest.mark.parametrize("block", [16_384, 50])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block)
    odd = [(None, [1.0] * 6, 1, "x"), (900, None, 1, "x"), (901, [1.0] * 6, None, "x"), (902, [1.0, None], 1, "x"),
           (903, [float("nan")] * 6, 1, "x"), (904, [float("inf")] * 6, 1, "x"), (910, [0.0] * 6, 1, "x"), (911, [2.0, 1.0], 1, "x"),
           (920, [], 2, "x")]
    rows = vectors(200) + odd
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    got = sorted(map(tuple, found.collect()))
    assert got == plain_negatives(rows, lambda i: i % 10 == 0) and got


def test_repeated_rows_count_once_and_empty_tables_give_nothing(spark):
    rows = vectors(60)
    once = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    twice = mining.hard_negatives(spark.createDataFrame(rows + rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert Counter(once.collect()) == Counter(twice.collect())
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []


@pytest.mark.parametrize("largest", [1, 200, 40_000, 1 << 27])
def test_packed_products_are_exact(largest):
    rng = random.Random(largest)
    rows, anchors = (np.array([[rng.randint(-largest, largest) for _ in range(7)] for _ in range(n)], np.int64) for n in (37, 5))
    packed = mining.PackedRows(rows, int(anchors.min()), int(anchors.max()))
    assert (packed.scores(anchors) == anchors @ rows.T).all()
