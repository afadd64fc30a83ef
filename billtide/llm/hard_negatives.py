"""Hard negatives for contrastive training: close vectors of another label, by exact integer products.

Components become integers. Those of several candidates are biased to be positive and laid side by side
in one wide integer, a field for each, so that one multiplication by an anchor's component serves them
all. Sums stay within their fields, and the scores are read out exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from billtide.operators.joins import broadcast_if_small
from billtide.session import materialize

#: Integers below 2 ** 53 are exact in double precision, which has the fastest matrix products.
EXACT_BITS = 53
#: Candidates in one integer of any length, where a score does not fit a double.
LONG_FIELDS = 16
#: Candidates, and anchors, that meet in one task; and anchors that are scored at once.
BLOCK_ROWS = 16_384
ANCHORS_AT_ONCE = 128


class PackedRows:
    """Candidates packed side by side, to be multiplied by anchors whose components are ``low`` to ``high``."""

    def __init__(self, rows: np.ndarray, low: int, high: int):
        self._rows, self._low, self._size = len(rows), low, rows.shape[1]
        self._bias = int(rows.min(initial=0))
        fields = rows - self._bias
        self._width = max(1, (self._size * int(fields.max(initial=0)) * (high - low)).bit_length())
        self._fields = EXACT_BITS // self._width or LONG_FIELDS
        self._kind = np.float64 if self._width <= EXACT_BITS else object
        self._sums = fields.sum(axis=1)
        padded = np.zeros((-(-len(rows) // self._fields) * self._fields, self._size), np.int64)
        padded[:len(rows)] = fields
        wide = padded.reshape(-1, self._fields, self._size).astype(np.int64 if self._kind is np.float64 else object)
        self._packed = sum(wide[:, k] << (k * self._width) for k in range(self._fields)).astype(self._kind).T

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of every anchor with every candidate."""
        biased = anchors - self._low
        products = biased.astype(self._kind) @ self._packed
        products = products.astype(np.int64) if self._kind is np.float64 else products
        mask = (1 << self._width) - 1
        fields = np.stack([products >> (k * self._width) & mask for k in range(self._fields)], axis=2)
        plain = fields.reshape(len(anchors), -1)[:, :self._rows]
        other = self._low * self._sums[None, :] + self._bias * biased.sum(axis=1)[:, None] + self._size * self._low * self._bias
        return (plain + other).astype(np.int64)


def first_by_score(scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, the earlier first among equal ones."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        kept = np.flatnonzero(scores >= least)
    else:
        kept = np.arange(len(scores))
    return kept[np.argsort(-scores[kept], kind="stable")[:count]]


def _components(vectors: pa.ChunkedArray, size: int, scale: int) -> np.ndarray:
    """Integer components, a row for each vector; shorter vectors end in zeros."""
    lists = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def _scored(rows: pa.Table, anchors: pa.Table, scale: int):
    """``(number of an anchor, its scores with all rows)``, anchor by anchor."""
    longest = max(max(table["vector"].combine_chunks().value_lengths().to_pylist(), default=0) for table in (rows, anchors))
    own = _components(anchors["vector"], longest, scale)
    packed = PackedRows(_components(rows["vector"], longest, scale), int(own.min(initial=0)), int(own.max(initial=0)))
    for start in range(0, len(own), ANCHORS_AT_ONCE):
        for k, scores in enumerate(packed.scores(own[start:start + ANCHORS_AT_ONCE]), start):
            yield k, scores


def _meet(rows: DataFrame, anchors: DataFrame, group: str, found, schema: StructType) -> DataFrame:
    """``found`` for every block of anchors with every block of rows that have the same ``group``."""
    sizes = (rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"), F.ceil(F.count_if("anchor") / BLOCK_ROWS).alias("sides"))
             .where("sides > 0"))
    sizes = broadcast_if_small(materialize(sizes))
    number = lambda seed, count: F.pmod(F.xxhash64("id", F.lit(seed)), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = rows.join(sizes, group).withColumn("block", number(0, "blocks")).withColumn("side", every("sides"))
    right = (anchors.join(sizes, group).withColumn("side", number(1, "sides")).withColumn("block", every("blocks"))
             .select(*[F.col(name).alias(f"anchor_{name}" if name in (group, "block", "side") else name)
                       for name in (*anchors.columns, "block", "side")]))
    keys = (group, "block", "side")
    return left.groupBy(*keys).cogroup(right.groupBy(*[f"anchor_{key}" for key in keys])).applyInArrow(found, schema)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``anchors`` marks.

    A component x counts as ``floor(scale * x)``, and two rows score the inner product of these integers,
    which must fit 64 bits. An anchor's positives are the ``positives`` best other rows of its label. For
    each, the ``negatives`` best rows of other labels are returned whose score is ``low`` to ``high`` percent
    of the positive's. Equal scores go by the smaller id. Anchors without a positive, and positives without a
    negative, give no rows.

    Rows take no part if their id, label or vector is null or a component is null or not finite. Of rows
    that repeat an id, the one with the smallest label and vector counts. Vectors of unequal length are
    compared as if the shorter one ended in zeros.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & finite)
    rows = (valid.select(F.col(id).alias("id"), F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"), anchors.alias("anchor")).alias("own"))
            .groupBy("id").agg(F.min("own").alias("own")).select("id", "own.*", F.lit(0).alias("all")))
    rows = materialize(rows)
    chosen = rows.where("anchor").drop("anchor")

    def nearest(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, own = rows["id"].to_numpy(), anchors["id"].to_numpy()
        found = [np.zeros((0, 3), np.int64)]
        for k, scores in _scored(rows, anchors, scale):
            best = first_by_score(scores, positives + 1)
            best = best[ids[best] != own[k]][:positives]
            found.append(np.stack([np.full(len(best), own[k]), ids[best], scores[best]], axis=1))
        return pa.Table.from_arrays([*map(pa.array, np.concatenate(found).T)], ["anchor_id", "positive_id", "positive_score"])

    schema = StructType()
    for name in ("anchor_id", "positive_id", "positive_score"):
        schema = schema.add(name, LongType())
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = (_meet(rows, chosen, "label", nearest, schema).withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives)
            .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))

    def hardest(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        own, own_labels, pairs = anchors["id"].to_numpy(), anchors["label"].to_numpy(), anchors["positives"].to_pylist()
        found = [np.zeros((0, 5), np.int64)]
        for k, scores in _scored(rows, anchors, scale):
            others = np.flatnonzero(labels != own_labels[k])
            hundredfold = 100 * scores[others]
            for pair in pairs[k]:
                score = pair["positive_score"]
                fitting = others[(hundredfold >= low * score) & (hundredfold <= high * score)]
                best = fitting[first_by_score(scores[fitting], negatives)]
                same = [np.full(len(best), value) for value in (own[k], pair["positive_id"], score)]
                found.append(np.stack([*same, ids[best], scores[best]], axis=1))
        return pa.Table.from_arrays([*map(pa.array, np.concatenate(found).T)], schema.names)

    schema = schema.add("negative_id", LongType()).add("negative_score", LongType())
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    with_positives = chosen.join(near.withColumnRenamed("anchor_id", "id"), "id")
    return (_meet(rows, with_positives, "all", hardest, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
