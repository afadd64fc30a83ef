"""The loaded billing warehouse on shared storage.

Layout under a root folder:

- ``project/``, ``service/``, ``sku/``, ``rejects/``: Parquet, partitioned by ``load_id``.
- ``cost/``: Parquet, partitioned by ``load_id`` and ``invoice_date``.
- ``load_log/``: Parquet, one row per committed file of each load.

Plain Parquet has no transactions, so a load first writes its rows of all
tables under a new ``load_id`` and then appends its entries to ``load_log``.
Readers only see loads present in the log, so a load's dimension rows, facts
and rejects become visible together, and a stopped load leaves nothing visible.
A rebuild commits with mode 'rebuild' and hides every earlier load. An entry with
a ``replaced_date`` hides the facts that earlier loads hold for that invoice date.

The log also keeps each load's largest ``cost_id`` and the range of its usage
dates, so that a later load need not search the facts for them.
"""

from __future__ import annotations

import time
from datetime import date
from functools import reduce
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from billtide.schema import LINEAGE_FIELDS, TABLE_SCHEMAS, Warehouse

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("last_cost_id", T.LongType()),
    T.StructField("first_usage_date", T.DateType()),
    T.StructField("last_usage_date", T.DateType()),
    T.StructField("replaced_date", T.DateType()),
])

TABLES = ("project", "service", "sku", "cost", "rejects")


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _stored_schema(name: str) -> T.StructType:
    fields = list(TABLE_SCHEMAS[name].fields)
    return T.StructType(fields + [T.StructField("load_id", T.LongType())])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet at ``path``, or an empty frame when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_load_log(spark: SparkSession, root: str) -> DataFrame:
    """The committed loads; empty when nothing was committed yet."""
    return read_or_empty(spark, _path(root, "load_log"), LOAD_LOG_SCHEMA)


def _visible_log(spark: SparkSession, root: str) -> DataFrame:
    """The log's entries since the latest rebuild."""
    log = read_load_log(spark, root)
    latest = log.where(F.col("mode") == "rebuild").agg(F.max("load_id")).first()[0]
    return log if latest is None else log.where(F.col("load_id") >= F.lit(latest))


def visible_loads(spark: SparkSession, root: str) -> DataFrame:
    """``load_id`` of every committed load since the latest rebuild."""
    return _visible_log(spark, root).select("load_id").distinct()


def committed_files(spark: SparkSession, root: str) -> DataFrame:
    """Source files already committed by a visible load."""
    log = read_load_log(spark, root)
    return (log.join(visible_loads(spark, root), "load_id", "left_semi")
            .where(F.col("source_file").isNotNull()).select("source_file").distinct())


def read_stored_table(spark: SparkSession, root: str, name: str,
                      log: Optional[DataFrame] = None) -> DataFrame:
    """One table, limited to what visible loads show; ``load_id`` is kept.

    ``log`` narrows the loads that are read; it defaults to all visible entries.
    """
    visible = _visible_log(spark, root) if log is None else log
    df = (read_or_empty(spark, _path(root, name), _stored_schema(name))
          .join(visible.select("load_id").distinct(), "load_id", "left_semi"))
    if name != "cost":
        return df
    replaced = (read_load_log(spark, root).where(F.col("replaced_date").isNotNull())
                .groupBy(F.col("replaced_date").alias("invoice_date")).agg(F.max("load_id").alias("since")))
    return df.join(replaced, (df["invoice_date"] == replaced["invoice_date"]) & (df["load_id"] < replaced["since"]), "left_anti")


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse as its committed loads show it."""
    log = _visible_log(spark, root)
    tables = {name: read_stored_table(spark, root, name, log).drop("load_id") for name in TABLES}
    return Warehouse(**tables)


def facts_of_usage(spark: SparkSession, root: str, first: date, last: date) -> DataFrame:
    """Visible facts whose usage starts from ``first`` to ``last``; loads without such dates are not opened."""
    log = _visible_log(spark, root).where((F.col("first_usage_date") <= F.lit(last)) & (F.col("last_usage_date") >= F.lit(first)))
    return (read_stored_table(spark, root, "cost", log).drop("load_id")
            .where(F.col("usage_start_date").between(F.lit(first), F.lit(last))))


def last_cost_id(spark: SparkSession, root: str) -> int:
    """The largest cost id of any committed load, from the log alone."""
    return read_load_log(spark, root).agg(F.max("last_cost_id")).first()[0] or 0


def next_load_id(spark: SparkSession, root: str) -> int:
    """A load id above every logged one; time-based so attempts never reuse a folder."""
    latest = read_load_log(spark, root).agg(F.max("load_id")).first()[0] or 0
    return max(int(latest) + 1, time.time_ns() // 1000)


def write_tables(root: str, tables: dict[str, DataFrame]) -> None:
    """Add rows, each with its ``load_id``, to the stored tables; they stay hidden until their loads are committed.

    Facts are dealt by load and invoice date first, so that each folder gets few files, and a large one several.
    """
    for name in TABLES:
        if name not in tables:
            continue
        folders = ["load_id", "invoice_date"] if name == "cost" else ["load_id"]
        rows = tables[name].select(*[f.name for f in _stored_schema(name).fields])
        if name == "cost":
            rows = rows.hint("rebalance", *folders)
        rows.write.mode("append").partitionBy(*folders).parquet(_path(root, name))


def describe_loads(root: str, files: DataFrame, mode: str, first: int, last: int) -> DataFrame:
    """Log entries for the written loads ``first`` to ``last``: ``files`` has ``load_id, source_file`` and, where facts are replaced, ``replaced_date``."""
    spark = files.sparkSession
    facts = read_or_empty(spark, _path(root, "cost"), _stored_schema("cost")).where(F.col("load_id").between(first, last))
    measured = facts.groupBy("load_id").agg(
        F.max("cost_id").alias("last_cost_id"), F.min("usage_start_date").alias("first_usage_date"),
        F.max("usage_start_date").alias("last_usage_date"))
    replaced = F.col("replaced_date") if "replaced_date" in files.columns else F.lit(None)
    return (files.join(measured, "load_id", "left")
            .withColumns({"mode": F.lit(mode), "committed_at": F.current_timestamp(), "replaced_date": replaced})
            .select(*[F.col(f.name).cast(f.dataType) for f in LOAD_LOG_SCHEMA.fields]))


def commit_loads(root: str, entries: DataFrame) -> None:
    """Make loads visible by adding their entries to the log, all in one file and so at once."""
    entries.coalesce(1).write.mode("append").parquet(_path(root, "load_log"))


def write_load(root: str, load_id: int, tables: dict[str, DataFrame], files: DataFrame,
               mode: str) -> None:
    """Write one load's rows and commit them.

    ``tables`` maps table names to rows in their schema; ``files`` has a ``source_file`` column (NULL for
    loads that do not come from files) and, if facts are replaced, ``replaced_date``.
    """
    own = F.lit(load_id).cast("long")
    write_tables(root, {name: rows.withColumn("load_id", own) for name, rows in tables.items()})
    commit_loads(root, describe_loads(root, files.withColumn("load_id", own), mode, load_id, load_id))


def save_warehouse(spark: SparkSession, w: Warehouse, root: str, mode: str = "rebuild") -> int:
    """Store a whole Warehouse as one committed load (by default replacing what is there)."""
    load_id = next_load_id(spark, root)
    tables = {n: getattr(w, n) for n in TABLES if getattr(w, n) is not None}
    lineage = {f.name: F.lit(None).cast(f.dataType) for f in LINEAGE_FIELDS if f.name not in w.cost.columns}
    tables["cost"] = tables["cost"].withColumns(lineage) if lineage else tables["cost"]
    files = spark.createDataFrame([(None,)], "source_file string")
    write_load(root, load_id, tables, files, mode)
    return load_id


def reset_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Replace the warehouse with empty, typed tables (an empty rebuild)."""
    save_warehouse(spark, Warehouse.empty(spark), root, mode="rebuild")
    return open_warehouse(spark, root)


def describe_tables(w: Warehouse) -> DataFrame:
    """``table_name, position, column_name, column_type, row_count`` for each column of the star's tables."""
    parts = []
    for name in ("project", "service", "sku", "cost"):
        columns = [f for f in getattr(w, name).schema.fields if f.name not in {x.name for x in LINEAGE_FIELDS}]
        rows = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(at).alias("position"), F.lit(f.name).alias("column_name"),
                                  F.lit(f.dataType.simpleString()).alias("column_type")) for at, f in enumerate(columns, 1)])
        parts.append(getattr(w, name).agg(F.count(F.lit(1)).alias("row_count")).select(F.inline(rows), "row_count"))
    return reduce(DataFrame.unionByName, parts)
