"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billtide.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``src``, ``dst``, of one orderable type).

    In each round every node moves to the neighbour that comes first in a shuffled order, itself
    included, and links are redrawn between the nodes moved to. That removes a constant share of the
    nodes, so rounds grow with the logarithm of the longest chain. A component is named by one of its
    nodes. Null ends, repeated links and links to oneself are ignored; no links give no rows.
    """
    links = _between_others(links.select("src", "dst"))
    moves: list[DataFrame] = []
    while True:
        links = materialize(links)
        if links.isEmpty():
            break
        turn = len(moves)
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("h"), node.alias("node"))
        ends = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        move = materialize(ends.groupBy("src").agg(F.min(rank(F.col("dst"))).alias("near"))
                           .select(F.col("src").alias("node"), F.least("near", rank(F.col("src")))["node"].alias("to")))
        moves.append(move)
        at = lambda end: move.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to"))
        links = _between_others(links.join(at("src"), "src").join(at("dst"), "dst")
                                .select(F.col("src_to").alias("src"), F.col("dst_to").alias("dst")))
    if not moves:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    found = moves[-1]
    for move in reversed(moves[:-1]):
        later = found.select(F.col("node").alias("to"), F.col("to").alias("end"))
        found = move.join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    return found.withColumnRenamed("to", "component")


def _between_others(links: DataFrame) -> DataFrame:
    ends: list[Column] = [F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")]
    return links.where("src <> dst").select(*ends).distinct()
