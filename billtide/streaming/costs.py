"""Keep cost totals and rise alerts current while facts stream in.

Facts arrive as Parquet files in a folder (in cost_id order, in batches of any
size). Aggregates run as stateful streaming aggregations in update mode; no
watermark is set, because a fact for an old month must still count. Each
micro-batch's output is written by ``foreachBatch`` to its own
``batch_id=<n>`` folder, overwriting that folder only, so a batch replayed after
a restart replaces its earlier attempt and nothing is counted twice. The current
totals are the latest row per key across batch folders.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtide.functions import invoice_month, percent_change, total
from billtide.schema import COST_SCHEMA


def cost_stream(spark: SparkSession, source_dir: str, files_per_batch: Optional[int] = None) -> DataFrame:
    """Facts arriving as Parquet files under ``source_dir``."""
    reader = spark.readStream.schema(COST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def monthly_cost_updates(costs: DataFrame) -> DataFrame:
    """Streaming sum of cost per invoice month."""
    return (costs.withColumn("month", invoice_month(F.col("invoice_date"))).groupBy("month")
            .agg(total(F.sum("cost")).alias("monthly_cost")))


def credit_savings_updates(costs: DataFrame) -> DataFrame:
    """Streaming signed total and count per credit type."""
    return (costs.where(F.col("credit_type").isNotNull()).groupBy("credit_type")
            .agg(total(F.sum("cost")).alias("saved_cost"), F.count(F.lit(1)).alias("credits")))


def project_invoice_updates(costs: DataFrame) -> DataFrame:
    """Streaming total and count per (project_id, invoice_date); a NULL project is a group."""
    return (costs.groupBy("project_id", "invoice_date")
            .agg(total(F.sum("cost")).alias("total_cost"), F.count(F.lit(1)).alias("facts")))


ITEM_SERIES = ["project_id", "service_id", "sku_id"]
LAST_COST_SCHEMA = T.StructType([
    *[T.StructField(key, T.StringType()) for key in ITEM_SERIES],
    T.StructField("last", T.StructType([T.StructField("cost_id", T.LongType()), T.StructField("cost", T.DecimalType(15, 2))])),
])
#: Every so many batches the last costs of all series are written, otherwise those of the batch.
FULL_STATE_EVERY = 50


def last_costs(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """The last fact of every series before micro-batch ``batch_id``, from the versions since the last full one."""
    first = max(batch_id - 1, 0) // FULL_STATE_EVERY * FULL_STATE_EVERY
    versions = [f"{state_dir.rstrip('/')}/batch_id={n}" for n in range(first, batch_id)]
    stored = spark.read.schema(LAST_COST_SCHEMA).parquet(*versions) if versions else spark.createDataFrame([], LAST_COST_SCHEMA)
    return stored.groupBy(*ITEM_SERIES).agg(F.max("last").alias("last"))


def line_item_rises(facts: DataFrame, known: DataFrame, bucket_ids: int = 1 << 20) -> tuple[DataFrame, DataFrame]:
    """Facts whose cost rose against the previous fact (by cost_id) of their series, and each series' last fact.

    ``known`` holds the last fact of every earlier series. Only facts with all three ids take part. As one
    series may hold much of a batch, facts are compared within ranges of ``bucket_ids`` cost ids; the
    first of a range follows the last fact of the range before it.
    """
    facts = (facts.select("cost_id", *ITEM_SERIES, "cost").dropna(subset=ITEM_SERIES)
             .withColumn("bucket", F.expr(f"cost_id div {int(bucket_ids)}")))
    fact = F.struct("cost_id", "cost")
    ends = facts.groupBy(*ITEM_SERIES, "bucket").agg(F.max(fact).alias("end"))
    before = F.lag("end").over(Window.partitionBy(*ITEM_SERIES).orderBy("bucket"))
    carried = (ends.withColumn("before", before).join(known, ITEM_SERIES, "left")
               .select(*ITEM_SERIES, "bucket", F.coalesce("before", "last").alias("carried")))
    previous = F.lag(fact).over(Window.partitionBy(*ITEM_SERIES, "bucket").orderBy("cost_id"))
    rises = (facts.withColumn("previous", previous).join(carried, [*ITEM_SERIES, "bucket"])
             .withColumn("previous_cost", F.coalesce("previous", "carried")["cost"])
             .withColumn("percent_change", percent_change(F.col("cost"), F.col("previous_cost")))
             .where(F.col("previous_cost").isNotNull() & (F.col("percent_change") > 0))
             .select(*RISES_OUT_SCHEMA.fieldNames()))
    return rises, ends.groupBy(*ITEM_SERIES).agg(F.max("end").alias("last"))


def write_line_item_rises(batch: DataFrame, batch_id: int, output_dir: str, state_dir: str, bucket_ids: int = 1 << 20) -> None:
    """Write a micro-batch's rises, and the last cost of its series, to its own folders ``batch_id=<n>``."""
    batch = batch.select("cost_id", *ITEM_SERIES, "cost").persist()
    known = last_costs(batch.sparkSession, state_dir, batch_id)
    rises, last = line_item_rises(batch, known, bucket_ids)
    if batch_id % FULL_STATE_EVERY == 0:
        last = last.unionByName(known).groupBy(*ITEM_SERIES).agg(F.max("last").alias("last"))
    last.write.mode("overwrite").parquet(f"{state_dir.rstrip('/')}/batch_id={batch_id}")
    rises.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch_id={batch_id}")
    batch.unpersist()


def run_line_item_rises(costs: DataFrame, output_dir: str, state_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Write the rises of each micro-batch to ``output_dir/batch_id=<n>``.

    The last cost of every series is kept in ``state_dir``, one version per micro-batch. A batch reads only
    earlier versions and replaces only its own, so that a replay after a restart changes nothing.
    """
    return run_batches(costs, lambda batch, batch_id: write_line_item_rises(batch, batch_id, output_dir, state_dir),
                       checkpoint_dir, "append", available_now)


def run_batches(updates: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str, output_mode: str,
                available_now: bool = True):
    """Run a streaming query that hands each micro-batch and its number to ``write``.

    With ``available_now`` the query processes what has arrived and stops, which
    suits scheduled runs; otherwise it keeps running.
    """
    writer = (updates.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_to_folder(updates: DataFrame, output_dir: str, checkpoint_dir: str, output_mode: str = "update",
                  available_now: bool = True):
    """Run a streaming query, writing each micro-batch to ``output_dir/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch_id={batch_id}")

    return run_batches(updates, write, checkpoint_dir, output_mode, available_now)


def current_totals(spark: SparkSession, output_dir: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The latest emitted row per key across all micro-batch folders."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    emitted = spark.read.schema(full).parquet(output_dir)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = emitted.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def emitted_rows(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """Every row emitted by an append-mode stream, across all micro-batch folders."""
    return spark.read.schema(schema).parquet(output_dir).select(*schema.fieldNames())


MONTHLY_COST_SCHEMA = T.StructType([T.StructField("month", T.DateType()),
                                    T.StructField("monthly_cost", T.DecimalType(25, 2))])
CREDIT_SAVINGS_SCHEMA = T.StructType([T.StructField("credit_type", T.StringType()),
                                      T.StructField("saved_cost", T.DecimalType(25, 2)),
                                      T.StructField("credits", T.LongType())])
PROJECT_INVOICE_SCHEMA = T.StructType([T.StructField("project_id", T.StringType()),
                                       T.StructField("invoice_date", T.DateType()),
                                       T.StructField("total_cost", T.DecimalType(25, 2)),
                                       T.StructField("facts", T.LongType())])
RISES_OUT_SCHEMA = T.StructType([T.StructField("cost_id", T.LongType()),
                                 *[T.StructField(key, T.StringType()) for key in ITEM_SERIES],
                                 T.StructField("cost", T.DecimalType(15, 2)),
                                 T.StructField("previous_cost", T.DecimalType(15, 2)),
                                 T.StructField("percent_change", T.LongType())])
