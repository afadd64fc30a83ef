"""Joins whose strategy depends on a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Estimated bytes up to which a small side is shipped to every task instead of shuffled.
BROADCAST_BYTES = 128 << 20


def row_bytes(kind: T.DataType) -> int:
    """A cautious estimate of what one value takes in memory."""
    if isinstance(kind, T.StructType):
        return 16 + sum(row_bytes(field.dataType) for field in kind.fields)
    return 64 if isinstance(kind, T.StringType) else 16 if isinstance(kind, T.AtomicType) else 512


def broadcast_if_small(small: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``small`` for broadcast when its rows take an estimated ``max_bytes`` at most.

    The count is an action, so pass a side that is cheap to count: materialized,
    cached or a small aggregate. Beyond the bound the side is returned unchanged
    and Spark joins by shuffle, with adaptive execution splitting skewed keys.
    """
    max_rows = max_bytes // row_bytes(small.schema)
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; keeps one copy of each key column."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
