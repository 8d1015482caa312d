"""Streaming merge of listing re-scrape batches into the clean app table.

The table is kept as a log: one folder per batch date with the rows that the
batch changed, and the latest row of an id counts. Every micro-batch is merged as
it arrives, so the table is current while the stream runs, and new names get
their ids batch by batch.

Delivered rows are kept too. A delivery that brings nothing new changes nothing.
One that adds rows to a batch date merges that date again, and the later ones
after it, from the state before them. So a repeated delivery, a batch date
spread over several files, and a stop at any point all end at the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.apps import CLEAN_COLUMNS
from marketlens.operators.merge import listing_changes
from marketlens.sources.store import TableStore, read_or_none
from marketlens.sources.tables import LISTING_UPDATE_SCHEMA
from marketlens.streaming.reviews import latest_rows, write_batch


def update_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Listing re-scrapes read as a stream."""
    reader = spark.readStream.schema(LISTING_UPDATE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def batch_number(batch_date: dt.date) -> int:
    """A batch date as a number that sorts like it; the starting table has number 0."""
    return int(f"{batch_date:%Y%m%d}")


def start_log(apps: DataFrame, store: TableStore, table: str) -> None:
    """Store the table before its first batch, unless that is done."""
    if read_or_none(store.spark, store.path(f"{table}/batch=0")) is None:
        write_batch(apps.select(*CLEAN_COLUMNS, F.lit(False).alias("Removed")), store.path(table), 0)


def table_after(store: TableStore, table: str, batch: int | None = None) -> DataFrame:
    """The table as it stood after a batch; by default as it stands now."""
    latest = latest_rows(store.spark, store.path(table), ["App_id"], batch)
    return latest.where("NOT Removed").select(*CLEAN_COLUMNS)


def names_after(store: TableStore, table: str, batch: int) -> DataFrame:
    """Only ``App_id`` and ``App`` of :func:`table_after`, without moving the other columns."""
    latest = latest_rows(store.spark, store.path(table), ["App_id"], batch, values=["App", "Removed"])
    return latest.where("NOT Removed").select("App_id", "App")


def merge_batch(updates: DataFrame, store: TableStore, table: str, batch: int) -> None:
    """Merge one batch date's re-scrapes; merging them again replaces the same folder."""
    write_batch(listing_changes(names_after(store, table, batch - 1), updates), store.path(table), batch)


def apply_updates(stream: DataFrame, store: TableStore, start: DataFrame, checkpoint_dir: str, table: str = "apps_clean") -> DataFrame:
    """Merge every delivered batch into ``table`` and return it; ``start`` is the table before the first."""
    start_log(start, store, table)
    delivered = store.path(f"{table}_updates")

    def merge(rows: DataFrame, delivery: int) -> None:
        rows = rows.distinct()
        earlier = read_or_none(store.spark, delivered)
        if earlier is not None:
            rows = rows.subtract(earlier.where(F.col("batch") != delivery).drop("batch"))
        first = rows.agg(F.min("batch_date")).first()[0]
        if first is None:
            return
        write_batch(rows, delivered, delivery)
        known = store.spark.read.parquet(delivered).where(F.col("batch_date") >= F.lit(first)).drop("batch")
        for (batch_date,) in known.select("batch_date").distinct().orderBy("batch_date").collect():
            merge_batch(known.where(F.col("batch_date") == F.lit(batch_date)), store, table, batch_number(batch_date))

    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return table_after(store, table)
