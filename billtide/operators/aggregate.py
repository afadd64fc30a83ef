"""Aggregation helpers shared by the reports.

Facts are summed by dimension id first, then the small per-id totals are joined
to the dimensions and summed again by name. Decimal sums are exact, so the two
steps give the same totals as joining every fact, while the join and the final
grouping only see one row per id.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billtide.functions import invoice_month, percent_change, total
from billtide.schema import Warehouse

DIMENSIONS = {
    "project": ("project_id", "project_name"),
    "service": ("service_id", "service_name"),
    "sku": ("sku_id", "sku_name"),
}


def with_month(cost: DataFrame) -> DataFrame:
    """Add ``month``, the first day of the invoice date's month."""
    return cost.withColumn("month", invoice_month(F.col("invoice_date")))


def dimension_names(w: Warehouse, dimension: str) -> DataFrame:
    """``(id, name)`` of one dimension."""
    key, name = DIMENSIONS[dimension]
    return getattr(w, dimension).select(key, name)


def totals_by_name(
    w: Warehouse,
    facts: DataFrame,
    dimensions: Sequence[str],
    group_cols: Sequence[str],
    sums: dict[str, str],
    counts: Iterable[str] = (),
) -> DataFrame:
    """Sum measures per dimension name (and ``group_cols``) over inner-joined facts.

    ``sums`` maps output names to fact columns. Each name in ``counts`` becomes a
    row count. Ids sharing a name merge; facts with a NULL or unknown id drop out.
    """
    ids = [DIMENSIONS[d][0] for d in dimensions]
    names = [DIMENSIONS[d][1] for d in dimensions]
    counts = list(counts)
    partial = facts.groupBy(*ids, *group_cols).agg(
        *[F.sum(src).alias(out) for out, src in sums.items()],
        *[F.count(F.lit(1)).alias(c) for c in counts],
    )
    for d in dimensions:
        partial = partial.join(dimension_names(w, d), DIMENSIONS[d][0])
    return partial.groupBy(*names, *group_cols).agg(
        *[total(F.sum(out)).alias(out) for out in sums],
        *[F.sum(c).cast("bigint").alias(c) for c in counts],
    )


def invoice_totals(cost: DataFrame, keys: Sequence[str], period: str = "invoice_date",
                   up_to: Column | None = None) -> DataFrame:
    """Net cost per key and period, over facts whose keys are all present."""
    df = cost
    if up_to is not None:
        df = df.where(F.col(period) <= up_to)
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys, period).agg(total(F.sum("cost")).alias("total"))


def with_previous(totals: DataFrame, keys: Sequence[str], period: str = "invoice_date",
                  value: str = "total") -> DataFrame:
    """Add ``previous`` (the key's value on its latest earlier period) and ``percent_change``.

    Periods without a row are not filled, so the previous row present is used.
    The window runs over per-period totals, one row per key and period.
    """
    win = Window.partitionBy(*keys).orderBy(period)
    return (
        totals.withColumn("previous", F.lag(value).over(win))
        .withColumn("percent_change", percent_change(F.col(value), F.col("previous")))
    )
