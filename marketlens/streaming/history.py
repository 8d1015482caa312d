"""Event-time monthly history totals from a stream of history increments.

A row is late when it was loaded after its month closed: after the first
instant of the month following its ``last_updated`` month plus a lateness
allowance (30 days by default). Late rows go to a side table; on-time rows
are deduplicated and summed per (app, month).

Rows are known again by a 32-byte digest in Spark's state, whatever the order in
which files arrive, so every on-time row is counted. Totals are kept in Spark
state per (app, month). Each micro-batch writes the totals that it changed into
a folder of its own, and readers take the latest of each key, so nothing is
overwritten in place. A month whose allowance has passed (the stream has seen an
arrival after its deadline) is copied once into a closed-months table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import normalize_name
from marketlens.sources.tables import HISTORY_COLUMNS, HISTORY_SCHEMA
from marketlens.streaming.reviews import current_rows, row_digest, write_batch, write_changes


def history_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """History increments read as a stream from the Parquet files of ``source_dir``."""
    reader = spark.readStream.schema(HISTORY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def month_start(c: Column) -> Column:
    """First day of a date's month."""
    return F.trunc(c, "month")


def month_deadline(last_updated: Column, lateness_days: int) -> Column:
    """First instant of the next month after ``last_updated``'s month, plus the allowance."""
    next_month = F.add_months(month_start(last_updated), 1)
    return F.to_timestamp(F.date_add(next_month, 0)) + F.make_dt_interval(F.lit(lateness_days))


def is_late(lateness_days: int) -> Column:
    """True for a history row loaded after its month's deadline."""
    return F.col("loaded_at") > month_deadline(F.col("last_updated"), lateness_days)


def late_rows(stream: DataFrame, sink_dir: str, checkpoint_dir: str, lateness_days: int = 30) -> None:
    """Append late rows, unchanged, to the side table at ``sink_dir``."""
    late = stream.select(*HISTORY_COLUMNS).where(is_late(lateness_days))
    (
        late.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_totals(spark: SparkSession, table_dir: str, up_to: int | None = None) -> DataFrame:
    """Current totals per (App, Month), or as they were after micro-batch ``up_to``."""
    return current_rows(spark, table_dir, ["App", "Month"], up_to).drop("_seen")


def _add_totals(table_dir: str, lateness_days: int):
    """A foreachBatch sink for changed totals and for the months that close with them.

    Months close between the latest arrivals before and after this batch, so a
    replayed batch closes the same months again, into the same folder.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_changes(batch, table_dir, batch_id, ["App", "Month"])
        arrivals, seen = f"{table_dir}_arrivals", F.max("_seen").alias("_seen")
        write_batch(spark.read.parquet(f"{table_dir}/batch={batch_id}").agg(seen), arrivals, batch_id)
        latest = spark.read.parquet(arrivals).where(F.col("batch") <= batch_id)
        seen = latest.agg(
            F.max(F.when(F.col("batch") < batch_id, F.col("_seen"))).alias("before"), F.max("_seen").alias("now")
        ).first()
        deadline = F.to_timestamp(F.add_months(F.col("Month"), 1)) + F.make_dt_interval(F.lit(lateness_days))
        closing = deadline < F.lit(seen["now"])
        if seen["before"] is not None:
            closing = closing & (deadline >= F.lit(seen["before"]))
        write_batch(read_totals(spark, table_dir, batch_id).where(closing), f"{table_dir}_closed", batch_id)

    return add


def monthly_totals(stream: DataFrame, table_dir: str, checkpoint_dir: str, lateness_days: int = 30) -> None:
    """Keep per (App, Month) totals of distinct on-time rows current in ``table_dir``.

    Months whose lateness allowance has passed, judged by the latest arrival
    time seen, are also emitted once to ``<table_dir>_closed``; those rows no
    longer change. Read the table with :func:`read_totals`.
    """
    on_time = stream.select(*HISTORY_COLUMNS).where(~is_late(lateness_days))
    distinct = (
        on_time.withColumn("_row", row_digest(HISTORY_COLUMNS))
        .dropDuplicates(["_row"])
    )
    totals = distinct.groupBy(
        normalize_name(F.col("app")).alias("App"), month_start(F.col("last_updated")).alias("Month")
    ).agg(
        F.sum("installs").alias("Installs"),
        F.sum("reviews").alias("Reviews"),
        F.count(F.lit(1)).alias("Rows"),
        F.max("loaded_at").alias("_seen"),
    )
    (
        totals.writeStream.outputMode("update")
        .foreachBatch(_add_totals(table_dir, lateness_days))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
