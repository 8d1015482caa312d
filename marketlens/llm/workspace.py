"""Intermediate tables of one operator run, in the shared folder.

Iterative operators cut their lineage by writing each step as Parquet and
reading it back, so a lost executor only costs the step under way. Tables live
under ``spark.checkpoint.dir``, are dropped as soon as a later step replaces
them, and the rest goes when the Python process ends, or before that at the end of
a ``with released():`` block around its use.
"""

from __future__ import annotations

import atexit
import gc
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.store import shared_dir


#: Workspaces that still have tables.
_open: list[Workspace] = []


def free_shuffles() -> None:
    """Have Spark delete the shuffle files of data frames that nothing refers to any more.

    It only notices them when Java collects garbage. Before that, Python must have
    given up its own references, which a thread does about once a second. One
    round does not always find them all.
    """
    for _ in range(2):
        gc.collect()
        if (context := SparkContext._active_spark_context) is not None:
            time.sleep(1.5)
            context._jvm.System.gc()


@contextmanager
def released() -> Iterator[None]:
    """Remove all tables of the workspaces opened inside, and their shuffle files, once what they lead to is stored."""
    before = len(_open)
    yield
    while len(_open) > before:
        _open.pop().clear()
    free_shuffles()


class Workspace:
    """A private folder of Parquet tables."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/llm-{purpose}-{uuid.uuid4().hex}"
        self._made = 0
        _open.append(self)
        atexit.register(self.clear)

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` and return it read back."""
        self._made += 1
        path = f"{self.root}/{self._made}"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        kept._workspace_path = path
        return kept

    def keep_numbered(self, df: DataFrame, column: str) -> DataFrame:
        """``keep`` with a number for each row that stays the same in every later read."""
        return self.keep(df.withColumn(column, F.monotonically_increasing_id()))

    def keep_whole_rows(self, df: DataFrame) -> DataFrame:
        """``keep`` with each row as a struct ``doc`` beside its ``row_number``, so that no column name can clash."""
        return self.keep_numbered(df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("doc")), "row_number")

    def drop(self, kept: DataFrame) -> None:
        """Remove a table returned by ``keep`` that no later step reads."""
        self._remove(kept._workspace_path)

    def clear(self) -> None:
        """Remove all tables."""
        self._remove(self.root)

    def _remove(self, path: str) -> None:
        if SparkContext._active_spark_context is None:
            return
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
