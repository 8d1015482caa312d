"""Raw source tables and their schemas.

The scraper delivers every listing and review field as text; nothing is
parsed at load time, so the raw layer keeps the data exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order of a scraped store listing.
LISTING_COLUMNS = [
    "app", "category", "rating", "reviews", "size", "installs", "type",
    "price", "content_rating", "genres", "last_updated", "current_ver", "android_ver",
]

# Column order of a scraped user review.
REVIEW_COLUMNS = [
    "app", "translated_review", "sentiment", "sentiment_polarity", "sentiment_subjectivity",
]

HISTORY_COLUMNS = ["app", "last_updated", "installs", "reviews", "loaded_at"]

LISTING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LISTING_COLUMNS])
REVIEW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REVIEW_COLUMNS])
LISTING_UPDATE_SCHEMA = T.StructType(
    LISTING_SCHEMA.fields + [T.StructField("batch_date", T.DateType(), True)]
)
REVIEW_ARRIVAL_SCHEMA = T.StructType(
    REVIEW_SCHEMA.fields + [T.StructField("arrived_at", T.TimestampNTZType(), True)]
)
HISTORY_SCHEMA = T.StructType([
    T.StructField("app", T.StringType(), True),
    T.StructField("last_updated", T.DateType(), True),
    T.StructField("installs", T.LongType(), True),
    T.StructField("reviews", T.LongType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
])

SCHEMAS = {
    "app_listings": LISTING_SCHEMA,
    "user_reviews": REVIEW_SCHEMA,
    "listing_updates": LISTING_UPDATE_SCHEMA,
    "review_arrivals": REVIEW_ARRIVAL_SCHEMA,
    "app_history": HISTORY_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a source table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table of a data folder with its fixed schema (no inference pass)."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw store listings of a data folder."""
    return read_table(spark, data_dir, "app_listings")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw user reviews of a data folder."""
    return read_table(spark, data_dir, "user_reviews")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The install and review history of a data folder."""
    return read_table(spark, data_dir, "app_history")


def listing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing re-scrapes of a data folder."""
    return read_table(spark, data_dir, "listing_updates")


def review_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews of a data folder that were delivered month by month."""
    return read_table(spark, data_dir, "review_arrivals")
