"""Streaming upkeep of the clean review table and the sentiment counts.

Raw reviews arrive as Parquet files in a folder. Exact repeats are dropped
across the whole stream by Spark's streaming deduplication, keyed by a
SHA-256 digest of the five raw columns (32 bytes of state per distinct
row instead of the full review text; a collision among distinct rows has
probability around 2^-128). Progress and state live in the query's
checkpoint on shared storage, so a restart resumes where the last committed
micro-batch ended: nothing is lost and nothing is written twice. For large
state, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider on the session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.reviews import clean_review_columns, drop_missing
from marketlens.sources.store import read_or_none
from marketlens.sources.tables import REVIEW_COLUMNS, REVIEW_SCHEMA


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values, NULL-aware: JSON keeps NULL apart from the text ``null``."""
    as_json = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(as_json, 256))


def review_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw reviews read as a stream from the Parquet files of ``source_dir``."""
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def distinct_reviews(stream: DataFrame) -> DataFrame:
    """Drop every raw row equal in all five columns to any earlier row of the stream."""
    keyed = stream.select(*REVIEW_COLUMNS, row_digest(REVIEW_COLUMNS).alias("_row"))
    return keyed.dropDuplicates(["_row"]).drop("_row")


def ingest_reviews(stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Append the clean form of each new distinct raw review to the Parquet table at ``sink_dir``.

    The file sink commits each micro-batch to its own log, so readers of
    ``sink_dir`` see whole batches only and a replayed batch is not added
    twice. Runs until the source is drained (``availableNow``).
    """
    clean = distinct_reviews(stream).select(*clean_review_columns())
    query = (
        clean.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write a micro-batch into its own folder of a table.

    No other batch's rows are touched, so a stop at any point loses nothing
    and a replayed batch only replaces itself.
    """
    batch.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")


def latest_rows(
    spark: SparkSession, table_dir: str, keys: list[str], up_to: int | None = None, since: int = 0, values: list[str] | None = None
) -> DataFrame:
    """For each key the row of the latest micro-batch that changed it, or only some of its ``values``."""
    rows = spark.read.parquet(table_dir).where(F.col("batch") >= since)
    if up_to is not None:
        rows = rows.where(F.col("batch") <= up_to)
    values = values or [c for c in rows.columns if c not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_latest"))
    return latest.select(*keys, "_latest.*")


#: Every so many micro-batches a folder holds the whole table, so readers never open more folders than that.
WHOLE_EVERY = 64


def write_changes(changes: DataFrame, table_dir: str, batch_id: int, keys: list[str]) -> None:
    """Write the rows that a micro-batch changed; now and then with all others.

    Folders before the last whole one are no longer read and may be deleted.
    """
    before = read_or_none(changes.sparkSession, table_dir) if batch_id % WHOLE_EVERY == 0 else None
    if before is not None:
        values = [c for c in changes.columns if c not in keys]
        older = current_rows(changes.sparkSession, table_dir, keys, batch_id - 1).select(*changes.columns, F.lit(False).alias("changed"))
        both = older.unionByName(changes.withColumn("changed", F.lit(True))).groupBy(*keys)
        changes = both.agg(F.max_by(F.struct(*values), "changed").alias("row")).select(*keys, "row.*")
    write_batch(changes, table_dir, batch_id)


def current_rows(spark: SparkSession, table_dir: str, keys: list[str], up_to: int | None = None) -> DataFrame:
    """A table kept by :func:`write_changes`, now or as it was after micro-batch ``up_to``."""
    if up_to is None:
        up_to = spark.read.parquet(table_dir).agg(F.max("batch")).first()[0] or 0
    return latest_rows(spark, table_dir, keys, up_to, up_to - up_to % WHOLE_EVERY)


def read_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live counts: ``(App, Sentiment) -> Total_Sentiment``."""
    return current_rows(spark, table_dir, ["App", "Sentiment"])


def sentiment_counts(stream: DataFrame, apps: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Keep ``(App, Sentiment) -> Total_Sentiment`` over linked reviews current in ``table_dir``.

    Arriving rows are deduplicated, cleaned, filtered to scored rows and counted
    per name and label; these running counts are the stream's state. Only the
    counts that a micro-batch changed then meet the fixed app table ``apps``
    (best a stored one), where a name with k ids counts k times. Read the
    table with :func:`read_counts`.
    """
    scored = drop_missing(distinct_reviews(stream).select(*clean_review_columns()))
    counts = scored.groupBy("App", "Sentiment").agg(F.count(F.lit(1)).alias("Reviews"))
    ids = apps.groupBy("App").agg(F.count(F.lit(1)).alias("Ids"))

    def add(batch: DataFrame, batch_id: int) -> None:
        linked = batch.join(ids, "App").select("App", "Sentiment", (F.col("Reviews") * F.col("Ids")).alias("Total_Sentiment"))
        write_changes(linked, table_dir, batch_id, ["App", "Sentiment"])

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(add)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
