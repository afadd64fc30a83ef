"""Read a billing star stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.schema import (
    COST_SCHEMA,
    LINEAGE_FIELDS,
    PROJECT_SCHEMA,
    SERVICE_SCHEMA,
    SKU_SCHEMA,
    Warehouse,
)

_SCHEMAS = {
    "project": PROJECT_SCHEMA,
    "service": SERVICE_SCHEMA,
    "sku": SKU_SCHEMA,
    "cost": COST_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_star(spark: SparkSession, folder: str) -> Warehouse:
    """The four star tables stored as ``<folder>/{project,service,sku,cost}.parquet``.

    Facts read this way have no export lineage, so ``source_file`` and ``line_no``
    are NULL.
    """
    cost = read_table(spark, folder, "cost")
    for field in LINEAGE_FIELDS:
        cost = cost.withColumn(field.name, F.lit(None).cast(field.dataType))
    return Warehouse(
        project=read_table(spark, folder, "project"),
        service=read_table(spark, folder, "service"),
        sku=read_table(spark, folder, "sku"),
        cost=cost,
    )
