"""Table schemas, the fact's natural key and the Warehouse holder."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
TOTAL = T.DecimalType(25, 2)

PROJECT_SCHEMA = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("project_name", T.StringType()),
    T.StructField("project_hierarchy", T.StringType()),
])

SERVICE_SCHEMA = T.StructType([
    T.StructField("service_id", T.StringType()),
    T.StructField("service_name", T.StringType()),
])

SKU_SCHEMA = T.StructType([
    T.StructField("sku_id", T.StringType()),
    T.StructField("sku_name", T.StringType()),
])

COST_SCHEMA = T.StructType([
    T.StructField("cost_id", T.LongType()),
    T.StructField("credit_type", T.StringType()),
    T.StructField("cost_type", T.StringType()),
    T.StructField("usage_start_date", T.DateType()),
    T.StructField("usage_end_date", T.DateType()),
    T.StructField("usage_amount", MONEY),
    T.StructField("usage_unit", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("service_id", T.StringType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("unrounded_cost", MONEY),
    T.StructField("cost", MONEY),
    T.StructField("invoice_date", T.DateType()),
])

# Where a loaded fact came from. Facts loaded by another system carry NULLs here.
LINEAGE_FIELDS = [
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
]

STORED_COST_SCHEMA = T.StructType(list(COST_SCHEMA.fields) + LINEAGE_FIELDS)

REJECTS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# The seventeen positional fields of an export data line, in file order.
EXPORT_FIELDS = [
    "billing_account_name", "unused", "project_name", "project_id",
    "project_hierarchy", "service_name", "service_id", "sku_name", "sku_id",
    "credit_type", "cost_type", "usage_start_date", "usage_end_date",
    "usage_amount", "usage_unit", "unrounded_cost", "cost",
]

AMOUNT_FIELDS = ["usage_amount", "unrounded_cost", "cost"]

# Text fields of a fact as extracted from an export, in output order.
RAW_COST_FIELDS = [
    "project_id", "service_id", "sku_id", "credit_type", "cost_type",
    "usage_start_date", "usage_end_date", "usage_amount", "usage_unit",
    "unrounded_cost", "cost",
]

# The unique constraint of the fact table. A key with a NULL part never conflicts.
NATURAL_KEY = [
    "credit_type", "cost_type", "usage_start_date", "usage_end_date",
    "project_id", "service_id", "sku_id",
]

# The fact columns in stored order, used by loads and typed exports.
TYPED_COST_COLUMNS = [
    "credit_type", "cost_type", "usage_start_date", "usage_end_date",
    "usage_amount", "usage_unit", "project_id", "service_id", "sku_id",
    "unrounded_cost", "cost", "invoice_date",
]

TABLE_SCHEMAS = {
    "project": PROJECT_SCHEMA,
    "service": SERVICE_SCHEMA,
    "sku": SKU_SCHEMA,
    "cost": STORED_COST_SCHEMA,
    "rejects": REJECTS_SCHEMA,
}


@dataclass
class Warehouse:
    """The billing star: three dimensions, the fact table and load rejects."""

    project: DataFrame
    service: DataFrame
    sku: DataFrame
    cost: DataFrame
    rejects: Optional[DataFrame] = None

    def register_views(self, prefix: str = "") -> None:
        """Expose the tables as temporary views, so reports can be adapted in SQL."""
        for name in ("project", "service", "sku", "cost", "rejects"):
            df = getattr(self, name)
            if df is not None:
                df.createOrReplaceTempView(prefix + name)

    @staticmethod
    def empty(spark: SparkSession) -> "Warehouse":
        """A warehouse with empty, typed tables."""
        return Warehouse(
            project=spark.createDataFrame([], PROJECT_SCHEMA),
            service=spark.createDataFrame([], SERVICE_SCHEMA),
            sku=spark.createDataFrame([], SKU_SCHEMA),
            cost=spark.createDataFrame([], STORED_COST_SCHEMA),
            rejects=spark.createDataFrame([], REJECTS_SCHEMA),
        )
