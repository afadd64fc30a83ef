"""Load export files continuously as they arrive in the export folder.

A file stream over the folder (``binaryFile`` with only the path selected, so
file contents are not read by the stream itself) delivers new file names per
micro-batch, which notes them beside the stream's checkpoint. A load then takes all
files noted but not loaded yet, in source_file order, as if each had arrived alone:
an id that a later file names is not known yet. So a backlog of many micro-batches
costs about as much as one append of its files. The load is the restartable append,
which skips files already committed: after a stop, the next run loads what was noted,
and nothing twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtide.plans.load import load_exports
from billtide.sources.warehouse import read_or_empty


BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

ARRIVED_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("batch_id", T.LongType())])
LOADED_SCHEMA = T.StructType([T.StructField("last_batch", T.LongType())])


def literal_path(path: str) -> str:
    """``path`` with the characters escaped that a file listing takes as a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def export_file_stream(spark: SparkSession, export_dir: str, files_per_batch: Optional[int] = None) -> DataFrame:
    """Paths of export files as they arrive (contents are not read by the stream)."""
    reader = spark.readStream.schema(BINARY_FILE_SCHEMA).format("binaryFile")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(export_dir).select("path")


def in_name_order(arrivals: Iterable[tuple[int, str]]) -> list[tuple[int, list[str]]]:
    """Micro-batches ``(batch_id, path)`` joined while their files follow one another by name, each with its last batch.

    Loading such a run of files in order of their names is the same as loading its micro-batches in turn.
    """
    batches: dict[int, list[str]] = {}
    for batch_id, path in sorted(arrivals):
        batches.setdefault(batch_id, []).append(path)
    runs, last_name = [], None
    for batch_id, paths in batches.items():
        names = [path.rsplit("/", 1)[-1] for path in paths]
        if runs and min(names) > last_name:
            runs[-1] = (batch_id, runs[-1][1] + paths)
        else:
            runs.append((batch_id, paths))
        last_name = max(names)
    return runs


def load_arrived(spark: SparkSession, root: str, checkpoint_dir: str) -> None:
    """Load the files of all micro-batches noted since the last load."""
    arrived, loaded = (f"{checkpoint_dir.rstrip('/')}/{name}" for name in ("arrived", "loaded"))
    last = read_or_empty(spark, loaded, LOADED_SCHEMA).agg(F.max("last_batch")).first()[0]
    waiting = read_or_empty(spark, arrived, ARRIVED_SCHEMA).where(F.col("batch_id") > F.lit(-1 if last is None else last))
    for last_batch, paths in in_name_order((row["batch_id"], row["path"]) for row in waiting.collect()):  # one row per new file
        load_exports(spark, [*map(literal_path, paths)], root, mode="restart", in_file_order=True)
        spark.createDataFrame([(last_batch,)], LOADED_SCHEMA).coalesce(1).write.mode("append").parquet(loaded)


def ingest_exports(spark: SparkSession, export_dir: str, root: str, checkpoint_dir: str,
                   files_per_batch: Optional[int] = None, available_now: bool = True):
    """Append the export files that arrive to the warehouse at ``root``.

    With ``available_now``, what has arrived is loaded once all its micro-batches are noted, and the call
    returns; otherwise each micro-batch is loaded as it comes. ``files_per_batch`` limits a micro-batch.
    """
    def take_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("path").write.mode("overwrite").parquet(f"{checkpoint_dir.rstrip('/')}/arrived/batch_id={batch_id}")
        if not available_now:
            load_arrived(spark, root, checkpoint_dir)

    writer = (export_file_stream(spark, export_dir, files_per_batch).writeStream
              .option("checkpointLocation", checkpoint_dir).foreachBatch(take_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        load_arrived(spark, root, checkpoint_dir)
    return query
