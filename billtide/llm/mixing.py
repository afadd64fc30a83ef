"""Mixing sources to target weights.

Sources share a budget of words by weight, but none may be repeated more than a set number of times.
Like water in vessels of different height, what a full source can't take rises in the others. Each
source then takes its target as whole repetitions of all its documents plus one more repetition of a
seeded sample of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billtide.operators.joins import broadcast_if_small
from billtide.session import materialize

SPACE = r"[ \x09-\x0D]+"
#: Documents of a source are dealt by hash to so many slices; only one of them needs a running total.
SLICES_LOG2 = 12


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")).cast("long")


def fill_targets(sources: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``; one row each) with ``target``.

    ``weights`` are dealt to the sources by code point, null last, and repeat. The targets add up to
    ``share`` of all sizes, or less if every source is at ``max_epochs`` times its size.
    The windows run over one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))))
    full = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy()
    rising = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    levels = (sources.withColumn("weight", weight).withColumn("full", full)
              .withColumn("level", F.col("full") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("held", F.sum("full").over(rising)
                          + F.col("level") * (F.sum("weight").over(everything) - F.sum("weight").over(rising)))
              .withColumn("capped", F.col("held") <= F.col("budget")))
    spare = F.col("budget") - F.sum(F.when(F.col("capped"), F.col("full")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    target = F.when(F.col("capped"), F.col("full")).otherwise(F.least("full", spare * F.col("weight") / open_weight))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2,
             seed: int = 0, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with a struct ``mix``: ``size`` in words, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the document, never more than ``max_epochs`` rounded up. The
    words that a source gives differ from its target by at most half of one document (rows that
    repeat both id and text are taken or left together). Which documents get the last repetition
    depends only on ``seed``, their id and their text. Null sources form a source of their own; null
    and empty texts have size 0. All columns of ``docs`` stay, but for one named ``mix``.
    """
    place = F.xxhash64(F.lit(seed), F.col(id), F.col(text))
    slice_ = lambda at: F.shiftright(at, 64 - SLICES_LOG2)
    sized = docs.select(F.col(source).alias("source"), place.alias("place"), word_count(F.col(text)).alias("size"))
    slices = (sized.groupBy("source", slice_(F.col("place")).alias("slice")).agg(F.sum("size").alias("size")))
    targets = fill_targets(slices.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = (targets.withColumn("whole", whole)
               .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))

    # The slice in which the last repetition ends, then the last document within it.
    own = lambda frame, *more: frame.select(*[F.col(c).alias(f"_{c}") for c in ("source", *more)])
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("slice"))
    edges = (slices.withColumn("before", so_far - F.col("size"))
             .join(own(targets, "rest"), F.col("source").eqNullSafe(F.col("_source")))
             .where("_rest > before AND _rest <= before + size")
             .select("source", "slice", (F.col("_rest") - F.col("before")).alias("room")))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    last = (sized.join(own(edges, "slice", "room"), F.col("source").eqNullSafe(F.col("_source"))
                       & (slice_(F.col("place")) == F.col("_slice")))
            .groupBy("source", "place", "_room").agg(F.sum("size").alias("size"))
            .withColumn("middle", running - F.col("size") / 2)
            .where("middle <= _room").groupBy("source").agg(F.max("place").alias("last")))
    plan = (targets.join(own(edges, "slice"), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
            .join(own(last, "last"), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"))
    plan = plan.select(F.struct("source", "source_size", "target", "whole", F.col("_slice").alias("slice"),
                                F.col("_last").alias("last")).alias("_mix_plan"))
    plan = broadcast_if_small(materialize(plan))  # one row per source; texts of a large source stay where they are

    rows = docs.withColumn("mix", F.struct(word_count(F.col(text)).alias("size"), place.alias("place")))
    mine, row = F.col("_mix_plan"), F.col("mix")
    once_more = F.coalesce((slice_(row["place"]) < mine["slice"])
                           | (slice_(row["place"]) == mine["slice"]) & (row["place"] <= mine["last"]), F.lit(False))
    return (rows.join(plan, F.col(source).eqNullSafe(mine["source"]))
            .withColumn("mix", F.struct(row["size"].alias("size"), mine["source_size"].alias("source_size"),
                                        mine["target"].alias("target"), (mine["whole"] + once_more.cast("int")).alias("copies")))
            .drop("_mix_plan"))


def mix_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """``docs`` as :func:`plan_mix` mixes them: each row as often as it is taken, all columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id).alias("doc_id"), F.col(text).alias("text"), F.col(source).alias("source"))
    planned = plan_mix(rows, **options)
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies")))).select("row.*")
