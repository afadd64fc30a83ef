"""Constraint checks that route bad incoming rows to rejects."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billtide.operators.joins import broadcast_if_small
from billtide.session import materialize

# Columns that may not be NULL, per target table, in the order reasons are given.
REQUIRED = {
    "project": ["project_id", "project_name", "project_hierarchy"],
    "service": ["service_id", "service_name"],
    "sku": ["sku_id"],
    "cost": ["usage_start_date", "usage_end_date", "unrounded_cost", "cost", "invoice_date"],
}

REFERENCES = [("project_id", "project"), ("service_id", "service"), ("sku_id", "sku")]


def missing_reason(columns: Sequence[str]):
    """'missing_<column>' for the first NULL column, else NULL."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in columns])


def check_required(df: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(passing rows, rejects)`` by the target's required columns."""
    reason = missing_reason(REQUIRED[target])
    marked = df.withColumn("__reason", reason)
    rejects = marked.where(F.col("__reason").isNotNull()).select(
        "source_file", "line_no", F.lit(target).alias("target"), F.col("__reason").alias("reject_reason"))
    return marked.where(F.col("__reason").isNull()).drop("__reason"), rejects


def check_references(facts: DataFrame, known: dict[str, DataFrame], in_file_order: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split facts into ``(passing, rejects)``: each non-NULL foreign key must be known.

    ``known`` maps 'project', 'service' and 'sku' to DataFrames of their ids. With ``in_file_order`` they also
    have ``known_from``, the file that first names the id (NULL: known before), and facts of earlier files
    don't know it yet. The distinct keys of the batch are checked against the dimensions first, so only the
    (normally empty) set of unknown keys is joined back to the facts.
    """
    place = ["source_file"] if in_file_order else []
    used = facts.select(*place, F.inline(F.array(*[F.struct(F.lit(key).alias("key"), F.col(key).alias("id"))
                                                   for key, _ in REFERENCES]))).where("id IS NOT NULL").distinct()
    start = ["known_from"] if in_file_order else []
    ids = [known[dim].select(F.lit(key).alias("known_key"), F.col(key).alias("known_id"), *start) for key, dim in REFERENCES]
    ids = ids[0].unionByName(ids[1]).unionByName(ids[2])
    found = (F.col("key") == F.col("known_key")) & (F.col("id") == F.col("known_id"))
    if in_file_order:
        found &= F.col("known_from").isNull() | (F.col("known_from") <= F.col("source_file"))
    unknown = broadcast_if_small(materialize(used.join(ids, found, "left_anti")))
    marked, reasons = facts, []
    for key, _ in REFERENCES:
        flag = f"__unknown_{key}"
        missing = unknown.where(F.col("key") == key).select(*place, F.col("id").alias(key), F.lit(True).alias(flag))
        marked = marked.join(missing, [*place, key], "left")
        reasons.append(F.when(F.col(flag), F.lit(f"unknown_{key}")))
    marked = marked.withColumn("__reason", F.coalesce(*reasons)).select(*facts.columns, "__reason")
    rejects = marked.where(F.col("__reason").isNotNull()).select(
        "source_file", "line_no", F.lit("cost").alias("target"), F.col("__reason").alias("reject_reason"))
    return marked.where(F.col("__reason").isNull()).drop("__reason"), rejects
