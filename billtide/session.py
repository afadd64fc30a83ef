"""Spark session settings for billing jobs, and shared-storage locations."""

from __future__ import annotations

import tempfile
import uuid
from typing import Optional

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: Optional[str] = None, app_name: str = "billtide",
                  conf: Optional[dict] = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC dates."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: Optional[str] = None) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    ``fallback`` is used, and installed, only when the session names none.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = configured or fallback
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session may keep its checkpoints in a local folder.
        path = tempfile.mkdtemp(prefix="billtide-checkpoints-")
    if not path:
        raise ValueError("spark.checkpoint.dir is not set and no fallback was given")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by checkpointing ``df`` into the shared, reliable checkpoint folder.

    The frame is persisted first, so the plan runs once: the checkpoint's count
    fills the cache and its write reads from it. The cache is released afterwards;
    the returned frame reads the checkpoint files, which survive lost executors.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


class Scratch:
    """Intermediate tables of one job, as Parquet in a new folder on shared storage.

    Stored tables are computed once, read column by column and survive lost executors. ``remove`` deletes
    the folder; call it when nothing reads the tables any more.
    """

    def __init__(self, spark: SparkSession, name: str, compression: str = "snappy"):
        self._spark, self._path, self._count, self._compression = spark, scratch_path(spark, name), 0, compression

    def store(self, df: DataFrame) -> DataFrame:
        """``df`` as written to the folder."""
        self._count += 1
        path = f"{self._path}/{self._count}"
        df.write.parquet(path, compression=self._compression)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
