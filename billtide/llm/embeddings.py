"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors of a label again and again by their position along random directions.
Vectors close to a cut go to both sides, so near copies seldom part, and what one tree parts another
keeps together. Vectors are compared exactly within the leaves, and linked pairs are united to groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType, StructType

from billtide.llm.components import connected_components
from billtide.llm.pieces import with_arrow_column
from billtide.session import materialize

LEAF = 1024
#: A node is cut at one of these quantiles, where the fewest vectors are close by; with more than
#: ``CROWDED`` of its vectors there, it stays a leaf.
QUANTILES = 20
CROWDED = 0.4


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _grow_forest(classes: DataFrame, threshold: float, trees: int, seed: int) -> DataFrame:
    """``key, leaf``: the leaves of every tree that each class of equal vectors is in."""
    depth = max(0, math.ceil(1.5 * math.log2(max(1, classes.count()) / LEAF))) + 2
    apart = math.sqrt(max(0.0, 2 - 2 * threshold))

    def along(batch: pa.RecordBatch) -> pa.Array:
        """Position along the directions of all trees and levels, in units of the widest expected gap of a pair."""
        out = []
        for vector in batch["vector"]:
            x = _matrix(pa.array([vector.as_py()]))
            out.append((x @ _directions(x.shape[1], trees * depth, seed))[0] * math.sqrt(x.shape[1]) / max(apart, 1e-9))
        return pa.array([row.astype(np.float32) for row in out], pa.list_(pa.float32()))

    placed = with_arrow_column(classes.select("key", "label", "vector"), "along", ArrayType(FloatType()), along)
    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    open_ = placed.select("key", F.hash("label", F.size("vector")).alias("root"), "along", tree).withColumn("node", F.lit(1).cast("long"))
    node = ["root", "tree", "node"]
    leaf = F.xxhash64(*node).alias("leaf")
    leaves = []
    for level in range(depth):
        open_ = materialize(open_.withColumn("at", F.get("along", F.col("tree") * depth + level)))
        if open_.isEmpty():
            break
        marks = [k / QUANTILES for k in range(QUANTILES + 1)]
        cuts = open_.groupBy(*node).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("at", marks, 1000).alias("marks"))
        near = lambda cut: F.size(F.filter("marks", lambda m: F.abs(m - cut) <= 1)) / F.lit(QUANTILES + 1.0)
        best = F.array_min(F.transform(F.slice("marks", QUANTILES // 4 + 1, QUANTILES // 2 + 1),
                                       lambda cut: F.struct(near(cut).alias("near"), cut.alias("cut"))))
        cuts = (cuts.withColumn("best", best)
                .select(*node, F.when((F.col("n") > LEAF) & (F.col("best.near") <= CROWDED), F.col("best.cut")).alias("cut")))
        routed = open_.join(cuts, node)
        leaves.append(routed.where("cut IS NULL").select("key", leaf))
        sides = F.array_compact(F.array(F.when(F.col("at") <= F.col("cut") + 1, F.col("node") * 2),
                                        F.when(F.col("at") >= F.col("cut") - 1, F.col("node") * 2 + 1)))
        open_ = routed.where("cut IS NOT NULL").withColumn("node", F.explode(sides)).drop("cut", "at")
    leaves.append(open_.select("key", leaf))
    found = leaves[0]
    for more in leaves[1:]:
        found = found.unionByName(more)
    return found


def _directions(size: int, count: int, seed: int) -> np.ndarray:
    x = np.random.default_rng([seed, size]).standard_normal((size, count))
    return x / np.linalg.norm(x, axis=0)


def _compare(threshold: float):
    """Links within a leaf or between two blocks of it that no earlier leaf has shown."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        x = _matrix(pa.concat_arrays(table["vector"].chunks))
        block, size = table["block"].to_numpy(), table["size"].to_numpy()
        linked = x @ x.T >= threshold
        np.fill_diagonal(linked, False)
        if (block != block[0]).any() or table["a"][0].as_py() != table["b"][0].as_py():
            linked &= block[:, None] != block[None, :]
        leaf = table["leaf"][0].as_py()
        lists = pa.concat_arrays(table["leaves"].chunks)
        ids = lists.flatten().to_numpy()
        rows = np.repeat(np.arange(len(x)), np.asarray(lists.value_lengths()))
        earlier, place = np.unique(ids[ids < leaf], return_inverse=True)
        member = np.zeros((len(x), len(earlier)), np.float32)
        member[rows[ids < leaf], place] = 1
        n_links = (linked & ~(member @ member.T > 0)) @ size
        group = np.arange(len(x))
        while True:
            lower = np.minimum(group, np.where(linked, group, len(x)).min(axis=1))
            if (lower == group).all():
                break
            group = lower
        key = table["key"].to_numpy()
        found = np.flatnonzero(linked.any(axis=1))
        return pa.table({"key": key[found], "n_links": n_links[found].astype(np.int64), "with": key[group[found]]})

    return compare


def embedding_groups(vectors: DataFrame, threshold: float = 0.98, trees: int = 4, seed: int = 0, id: str = "vec_id",
                     vector: str = "embedding", label: str = "label") -> DataFrame:
    """``<id>, n_links, component_id`` for every row of ``vectors``.

    Two vectors are linked if their labels are equal, they have as many components, and their cosine is
    ``threshold`` or more. ``n_links`` counts the other rows linked directly, and ``component_id`` is the
    smallest id reachable over links. Vectors that are null or zero, or hold null or non-finite
    components, and those without a label link with nothing. Equal vectors are compared once, as a
    class. Leaves that can't be split, being full of near copies, are compared block by block.
    """
    valid = (F.col(label).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0))
    plain = F.transform(vector, lambda x: x + F.lit(0).cast("float"))  # no negative zeros
    rows = vectors.select(F.col(id).alias("id"), F.when(valid, F.struct(F.col(label).alias("label"), plain.alias("vector"))).alias("own"))
    rows = rows.withColumn("key", F.when(F.col("own").isNotNull(), F.xxhash64("own")))
    classes = materialize(rows.where("own IS NOT NULL").groupBy("own").agg(F.min("key").alias("key"), F.min("id").alias("first"),
                                                                          F.count(F.lit(1)).alias("size"))
                          .select("key", "own.label", "own.vector", "first", "size"))
    members = materialize(_grow_forest(classes, threshold, trees, seed).distinct())
    blocks = members.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / (2 * LEAF)).cast("int").alias("blocks"))
    leaves = members.join(blocks, "leaf").groupBy("key").agg(F.collect_list(F.struct("leaf", "blocks")).alias("found"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    groups = (classes.join(leaves, "key")
              .select("key", "vector", "size", F.col("found.leaf").alias("leaves"), F.inline("found"))
              .withColumn("block", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", "vector", "size", "leaves", "leaf", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))
    schema = StructType().add("key", LongType()).add("n_links", LongType()).add("with", LongType())
    links = materialize(groups.groupBy("leaf", "a", "b").applyInArrow(_compare(threshold), schema))

    counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select(F.col("key").alias("src"), F.col("with").alias("dst")))
    named = (classes.select("key", "first", "size").join(counts, "key", "left")
             .join(components.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    found = named.join(smallest, "component").select("key", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("size") - 1).alias("n_links"))
    return rows.join(found, "key", "left").select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                                                  F.coalesce("component_id", "id").alias("component_id"))
