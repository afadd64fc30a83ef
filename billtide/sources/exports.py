"""Read billing export files as numbered lines.

An export folder holds one CSV file per billing account and invoice month. The
text source gives lines without their position, so lines are numbered here:
within one input split Spark's row ids are consecutive, so a line's number is
the lines in earlier splits of its file plus its place in its own split. Only a
small per-split table is aggregated and joined back; the lines themselves are
never shuffled, and a large file read in many splits is numbered in parallel.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import Sequence, Union

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtide.functions import strip_cr
from billtide.operators.joins import broadcast_if_small
from billtide.schema import LINES_SCHEMA
from billtide.session import materialize, scratch_path

TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def decoded_file_name(encoded: "F.Column") -> "F.Column":
    """File names come URL-encoded from the file metadata; '+' is literal, so keep it."""
    return F.url_decode(F.regexp_replace(encoded, r"\+", "%2B"))


def number_lines(raw: DataFrame) -> DataFrame:
    """Number lines per file from a text scan that carries file metadata.

    ``raw`` has ``value``, ``file_path``, ``file_name`` and ``block_start``, straight
    from a file scan (one input split per ``(file_path, block_start)``).
    """
    spark = raw.sparkSession
    stored = scratch_path(spark, "export-lines")
    raw = raw.withColumn("row_id", F.monotonically_increasing_id())
    raw.write.parquet(stored, compression="zstd")
    with_ids = spark.read.schema(raw.schema).parquet(stored)
    splits = with_ids.groupBy("file_path", "file_name", "block_start").agg(
        F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = materialize(
        splits.withColumn("offset", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .select("file_path", "block_start", decoded_file_name(F.col("file_name")).alias("source_file"),
                (F.col("offset") - F.col("first_row") + 1).alias("shift")))
    numbered = with_ids.join(broadcast_if_small(offsets), ["file_path", "block_start"])
    return numbered.select(
        "source_file",
        (F.col("row_id") + F.col("shift")).cast("bigint").alias("line_no"),
        F.col("value"),
    )


def fail_on_hidden_files(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise if a folder holds text in files that Spark's listing skips: names starting with '_' or '.'."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    skipped = []
    for path in map(jvm.org.apache.hadoop.fs.Path, paths):
        found = path.getFileSystem(conf).globStatus(path) or []
        for status in found:
            if status.isDirectory():
                skipped += [f.getPath().toString() for f in path.getFileSystem(conf).listStatus(status.getPath())
                            if f.isFile() and f.getLen() > 0 and f.getPath().getName()[0] in "_."]
    if skipped:
        raise ValueError("these export files would be skipped, rename them: " + ", ".join(sorted(skipped)))


def text_with_metadata(spark: SparkSession, paths: Union[str, Sequence[str]]) -> DataFrame:
    """Every line of the given files or folders with its file's metadata."""
    if isinstance(paths, str):
        paths = [paths]
    fail_on_hidden_files(spark, paths)
    return (spark.read.schema(TEXT_SCHEMA).format("text").option("lineSep", "\n").load(list(paths))
            .select(strip_cr(F.col("value")).alias("value"),
                    F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block_start")))


def scan_exports(spark: SparkSession, path: Union[str, Sequence[str]], skip: Collection[str] = ()) -> DataFrame:
    """Every line of every file in an export folder: ``(source_file, line_no, value)``.

    All files are read whatever their extension. ``line_no`` is 1-based per file,
    and LF and CRLF end a line, but no CR alone. An empty file gives no rows. A file that Spark
    would skip for its name raises an error. Files named in ``skip`` are not opened.
    """
    raw = text_with_metadata(spark, path)
    if skip:
        raw = raw.where(~decoded_file_name(F.col("file_name")).isin(list(skip)))
    return number_lines(raw)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Export lines already stored as a ``(source_file, line_no, value)`` Parquet table."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)
