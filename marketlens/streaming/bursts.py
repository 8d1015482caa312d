"""Bursts of reviews, noticed while reviews arrive as a stream.

A run is a series of an app's reviews with less than a pause between each and the
next; one of enough reviews is a burst. Every micro-batch finds the runs among its
new reviews and joins them to the runs still open before it. A run is over once
later reviews have arrived that a pause separates from it; it is then written, once.

State lies beside the results, one folder per micro-batch: the open runs, which
leave the state when they end, and the digests of reviews seen, by which a review
delivered again is known. A micro-batch reads only what earlier ones left, so one
that is run again after a stop gives the same. Reviews must come in order of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.versions import FIRST_ARRIVALS_CTE, first_arrivals
from marketlens.sources.store import read_or_none
from marketlens.sources.tables import REVIEW_ARRIVAL_SCHEMA, REVIEW_COLUMNS
from marketlens.streaming.reviews import row_digest, write_batch

PAUSE_HOURS = 6
MIN_REVIEWS = 3


def arrival_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arriving reviews read as a stream."""
    return spark.readStream.schema(REVIEW_ARRIVAL_SCHEMA).parquet(source_dir)


def review_runs(reviews: DataFrame, open_runs: DataFrame | None = None, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """``(App, first, last, reviews, negative)`` of every run of scored reviews, joined to ``open_runs``."""
    negative = F.count_if(F.col("Sentiment") == "Negative").alias("negative")
    runs = reviews.groupBy("App", F.session_window("arrived_at", f"{pause_hours} hours")).agg(
        F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"), F.count(F.lit(1)).alias("reviews"), negative
    ).drop("session_window")
    if open_runs is None:
        return runs
    in_time = Window.partitionBy("App").orderBy("first", "last")
    so_far = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = (so_far.isNull() | (F.col("first") >= _after(so_far, pause_hours))).cast("int")
    numbered = runs.unionByName(open_runs).withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_time))
    return numbered.groupBy("App", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("reviews").alias("reviews"), F.sum("negative").alias("negative")
    ).drop("run")


def watch_bursts(stream: DataFrame, table_dir: str, checkpoint_dir: str, pause_hours: int = PAUSE_HOURS, min_reviews: int = MIN_REVIEWS) -> None:
    """Write the bursts of the reviews that have arrived; run again to go on."""
    spark = stream.sparkSession

    def add(rows: DataFrame, batch: int) -> None:
        raw_row = row_digest(REVIEW_COLUMNS).alias("raw_row")
        seen = read_or_none(spark, f"{table_dir}/seen")
        new = rows.withColumn("raw_row", raw_row)
        if seen is not None:
            new = new.join(seen.where(F.col("batch") < batch), "raw_row", "left_anti")
        runs = review_runs(first_arrivals(new), _open_runs(spark, table_dir, batch), pause_hours)
        latest = rows.agg(F.max("arrived_at")).first()[0]
        over = F.coalesce(_after(F.col("last"), pause_hours) <= F.lit(latest).cast("timestamp_ntz"), F.lit(False))
        write_batch(new.select("raw_row").distinct(), f"{table_dir}/seen", batch)
        write_batch(runs.withColumn("over", over), f"{table_dir}/runs", batch)
        ended = spark.read.parquet(f"{table_dir}/runs/batch={batch}").where(F.col("over") & (F.col("reviews") >= min_reviews))
        write_batch(ended.drop("over"), f"{table_dir}/bursts", batch)

    query = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def end_bursts(spark: SparkSession, table_dir: str, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """All bursts of a stream that has ended, which ends the runs still open."""
    bursts, still_open = read_or_none(spark, f"{table_dir}/bursts"), _open_runs(spark, table_dir)
    if bursts is None:
        raise ValueError(f"no reviews have arrived in {table_dir}")
    every = bursts.drop("batch").unionByName(still_open.where(F.col("reviews") >= min_reviews))
    return every.select(
        "App", F.col("first").cast("timestamp").alias("Burst_Start"), F.col("last").cast("timestamp").alias("Burst_End"),
        F.col("reviews").alias("Reviews"), (F.col("negative") / F.col("reviews")).alias("Negative_Share"),
    )


def _after(when: Column, hours: int) -> Column:
    return when + F.make_dt_interval(hours=F.lit(hours))


def _open_runs(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The runs that the latest micro-batch, or the latest one before ``before``, left open."""
    runs = read_or_none(spark, f"{table_dir}/runs")
    if runs is None:
        return None
    earlier = runs if before is None else runs.where(F.col("batch") < before)
    latest = earlier.agg(F.max("batch")).first()[0]
    return earlier.where((F.col("batch") == F.lit(latest)) & ~F.col("over")).drop("batch", "over")


# ---- reference SQL (DuckDB) over the raw tables: the bursts of the whole stream ----

STREAM_REVIEW_BURSTS_SQL = f"""WITH {FIRST_ARRIVALS_CTE}, marked AS (
  SELECT *, coalesce(arrived_at >= lag(arrived_at) OVER w + INTERVAL {PAUSE_HOURS} HOUR, true)::INT AS starts
  FROM scored_arrivals WINDOW w AS (PARTITION BY App ORDER BY arrived_at)
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY App ORDER BY arrived_at RANGE UNBOUNDED PRECEDING) AS run FROM marked
)
SELECT App, min(arrived_at) AS Burst_Start, max(arrived_at) AS Burst_End, count(*)::BIGINT AS Reviews,
  count(*) FILTER (WHERE Sentiment = 'Negative') / count(*) AS Negative_Share
FROM runs GROUP BY App, run HAVING count(*) >= {MIN_REVIEWS}"""
