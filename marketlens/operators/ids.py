"""Dense, ordered surrogate ids without a single-task global sort.

A global ``row_number()`` over an unpartitioned window moves every row into
one task. Instead the rows are range-partitioned on the key, each range is
numbered by itself, and a tiny table of per-range offsets (one row per range, so
its size is bounded by the partition count) is joined back. All joins here are
merge joins, as the keys of a large table don't fit on one machine.
The ranges are stored once on shared storage, so the counts and the numbering
see the same split even if the range sample would differ on a second evaluation;
the files are removed when the program ends. The ids depend only on the key
order, never on the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.store import scratch_table


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return ranges
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def dense_ids(
    df: DataFrame,
    order: list[Column],
    id_col: str = "App_id",
    start: Column | int = 1,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order over the rows (a unique key) for the ids
    to be reproducible. ``start`` may be a literal or a one-row column
    expression such as a scalar subquery result already joined in.
    """
    n = _range_count(df, ranges)
    bucketed = scratch_table(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    sizes = bucketed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    first = start if isinstance(start, Column) else F.lit(start)
    numbered = bucketed.withColumn("_position", position).join(offsets.hint("merge"), "_range").withColumn(
        id_col, (first + F.col("_offset") + F.col("_position")).cast("bigint")
    )
    return numbered.drop("_range", "_offset", "_position")


def key_ids(df: DataFrame, key: str, id_col: str = "App_id", start: int = 1, ranges: int | None = None) -> DataFrame:
    """``df`` with ids in byte order of its unique column ``key``, NULL last. Only the keys are stored and sorted."""
    numbered = dense_ids(df.select(F.col(key).alias("_key")), [F.col("_key").asc_nulls_last()], id_col, start, ranges)
    return df.join(numbered.hint("merge"), F.col(key).eqNullSafe(F.col("_key"))).drop("_key")
