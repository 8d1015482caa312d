"""Approximate summaries with stated error bounds.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both merge partial sketches across partitions, so a hot group
never has to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import normalize_name, strip_spaces

# Relative standard deviation of the distinct-count sketches: 1% keeps a 5% bound at five sigma.
DISTINCT_RSD = 0.01
# Bits of the per-app sketches: 2^14 registers keep a 5% bound at six sigma.
SPARSE_PRECISION = 14
# Quantile accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_apps_by_category(listings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct normalised app names and exact row count per raw category."""
    return listings.groupBy("category").agg(
        F.approx_count_distinct(normalize_name(F.col("app")), rsd).alias("Approx_Apps"),
        F.count(F.lit(1)).alias("Rows"),
    )


def approx_rating_quantiles(apps: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Rated-app count and approximate median and 90th percentile rating per category."""
    rated = apps.where(F.col("Rating").isNotNull())
    q = F.percentile_approx("Rating", [0.5, 0.9], accuracy)
    grouped = rated.groupBy("Category").agg(F.count(F.lit(1)).alias("Rated"), q.alias("_q"))
    return grouped.select(
        "Category", "Rated", F.col("_q")[0].alias("Median_Rating"), F.col("_q")[1].alias("P90_Rating")
    )


def approx_top_reviewed_apps(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` names with the most raw review rows.

    Counts per name are exact (a partial aggregate per map task absorbs hot
    names), which is well inside the stated error; the top-k is a bounded
    ``orderBy().limit()``.
    """
    counts = reviews.groupBy(normalize_name(F.col("app")).alias("App")).agg(
        F.count(F.lit(1)).alias("Approx_Rows")
    )
    top = counts.orderBy(F.col("Approx_Rows").desc(), F.col("App").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("Approx_Rows").desc(), F.col("App").asc()))
    return top.select("App", rank.cast("int").alias("Rank"), "Approx_Rows")


def approx_distinct_reviews_per_app(reviews: DataFrame, precision: int = SPARSE_PRECISION) -> DataFrame:
    """Estimated distinct review texts per normalised name, skipping empty and ``nan`` texts.

    Most names have few texts, so their sketches list the hashes seen and stay
    small; only busy names get a full one.
    """
    text = strip_spaces(F.col("translated_review"))
    kept = reviews.select(normalize_name(F.col("app")).alias("App"), text.alias("_text")).where(
        F.col("_text").isNotNull() & (F.col("_text") != "") & (F.lower(F.col("_text")) != "nan")
    )
    return kept.groupBy("App").agg(F.hll_sketch_estimate(F.hll_sketch_agg("_text", precision)).alias("Approx_Texts"))
