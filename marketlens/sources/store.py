"""A folder of Parquet tables: the raw, clean and mart layers of one data source.

Writes always replace a table whole (``overwrite``), so a rerun after a stop
at any point leaves the same tables as one uninterrupted run. Every write is
read back from storage, which also cuts the lineage of later steps.

The store lives on shared storage: by default under the session's
``spark.checkpoint.dir``, which a cluster points at a shared file system.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``).

    When it is unset and Spark runs in local mode, a private folder is made and
    registered as the checkpoint dir; on a cluster an unset dir is an error,
    because a machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        _ensure_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="marketlens-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def _ensure_checkpoint_dir(spark: SparkSession, configured: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)


def scratch_table(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared folder and read back; its files go when the program ends."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    df.write.parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    if SparkContext._active_spark_context is not None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def source_key(data_dir: str) -> str:
    """A stable folder name for the tables derived from one source folder."""
    base = os.path.basename(data_dir.rstrip("/")) or "data"
    digest = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, data_dir: str, root: str | None = None) -> "TableStore":
        """The store of tables derived from ``data_dir``, under ``root`` or the shared dir."""
        base = root or f"{shared_dir(spark)}/marketlens-warehouse"
        return cls(spark, f"{base.rstrip('/')}/{source_key(data_dir)}")

    def child(self, name: str) -> "TableStore":
        """A store of its own in sub-folder ``name``."""
        return TableStore(self.spark, self.path(name))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return it read back."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def replace_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """``replace`` for tables that don't depend on each other, written side by side."""
        with ThreadPoolExecutor(max(1, len(tables))) as pool:
            return dict(zip(tables, pool.map(lambda name: self.replace(tables[name], name), tables)))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """Whether the table was written; storage faults other than a missing path are raised."""
        return read_or_none(self.spark, self.path(name)) is not None
