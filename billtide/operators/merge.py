"""Insert-if-absent merges and cost id assignment.

Plain Parquet has no MERGE, so each merge computes only the rows to add; the
caller appends them. Existing rows are never rewritten.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billtide.operators.joins import broadcast_if_small
from billtide.schema import NATURAL_KEY
from billtide.session import materialize


def first_per_key(incoming: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the first by ``order`` (binary text order).

    An aggregate of ``min(struct(order...))`` instead of a window, so a key that
    repeats across many files is combined map-side before any shuffle.
    """
    winner = F.min(F.struct(*[F.col(c) for c in order])).alias("__first")
    firsts = incoming.groupBy(key).agg(winner)
    return firsts.select(key, *[F.col(f"__first.{c}").alias(c) for c in order])


def merge_dimension(existing: DataFrame, incoming: DataFrame, key: str,
                    attributes: Sequence[str]) -> DataFrame:
    """New dimension rows: for ids absent from ``existing``, the first incoming values.

    Incoming rows are ordered by ``source_file`` then ``attributes``; the result
    keeps ``source_file`` (the file the row first appears in). Existing rows win,
    so renames in later exports are ignored.
    """
    firsts = first_per_key(incoming, key, ["source_file", *attributes])
    return firsts.join(existing.select(key), key, "left_anti").select(key, *attributes, "source_file")


def has_full_key(df: DataFrame, key: Sequence[str] = NATURAL_KEY):
    """True when every natural-key part is present; only such keys can conflict."""
    cond = F.lit(True)
    for c in key:
        cond = cond & F.col(c).isNotNull()
    return cond


def merge_costs(existing: DataFrame | Callable[[date, date], DataFrame], incoming: DataFrame,
                store: Callable[[DataFrame], DataFrame] = materialize) -> tuple[DataFrame, DataFrame]:
    """Split incoming facts into ``(appended, duplicates)``.

    A fact whose natural key is complete is a duplicate when an existing fact, or
    an earlier incoming one (by source_file, line_no), has the same key. Facts with
    a NULL key part never conflict and bypass the key shuffle entirely.

    ``existing`` holds facts, or gives those whose usage starts in a range of dates. Only facts within the
    range of the incoming keys are read, and the range reaches the scan. ``store`` keeps the keys and the
    judged facts, which both results read.
    """
    keyed = incoming.where(has_full_key(incoming))
    free = incoming.where(~has_full_key(incoming))
    batch_keys = store(keyed.groupBy(*NATURAL_KEY).agg(F.min(F.struct("source_file", "line_no")).alias("__first")))
    first, last = batch_keys.agg(F.min("usage_start_date"), F.max("usage_start_date")).first()
    if first is None:
        return free, keyed
    if callable(existing):
        existing = existing(first, last)
    # Existing facts are looked up by the keys of the batch, so few of them are shuffled.
    existing_keys = (existing.where(has_full_key(existing) & F.col("usage_start_date").between(F.lit(first), F.lit(last)))
                     .select(*NATURAL_KEY)
                     .join(broadcast_if_small(batch_keys.select(*NATURAL_KEY)), NATURAL_KEY, "left_semi")
                     .distinct().withColumn("__exists", F.lit(True)))
    batch_keys = batch_keys.join(existing_keys, NATURAL_KEY, "left")
    cols = incoming.columns
    judged = store(keyed.join(batch_keys, NATURAL_KEY).select(*cols, (
        F.col("__exists").isNotNull() | (F.struct("source_file", "line_no") != F.col("__first"))).alias("__dup")))
    appended = judged.where(~F.col("__dup")).select(*cols).unionByName(free)
    duplicates = judged.where(F.col("__dup")).select(*cols)
    return appended, duplicates


def assign_cost_ids(appended: DataFrame, start: int = 0) -> DataFrame:
    """Add ``cost_id``: unique, above ``start`` and rising in (source_file, line_no) order.

    Each file gets a block of ids as wide as its largest line number, placed after
    the blocks of the files before it; a fact's id is its block start plus its line
    number. Only the per-file table is ordered, never the facts.
    """
    spans = appended.groupBy("source_file").agg(F.max("line_no").alias("span"))
    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(spans.withColumn(
        "__offset", F.lit(int(start)) + F.coalesce(F.sum("span").over(before), F.lit(0))).drop("span"))
    return (appended.join(broadcast_if_small(offsets), "source_file")
            .withColumn("cost_id", (F.col("__offset") + F.col("line_no")).cast("bigint"))
            .drop("__offset"))
