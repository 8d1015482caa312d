"""Store listings: dedup, dense ids, typed clean table and listing-level filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import duckdb_sql as D
from marketlens.functions import (
    install_count,
    normalize_name,
    price_numeric,
    rating_value,
    review_count,
    size_bytes,
    update_date,
)
from marketlens.operators.ids import key_ids
from marketlens.sources.tables import LISTING_COLUMNS

# Clean listing columns, in table order.
CLEAN_COLUMNS = [
    "App_id", "App", "Category", "Rating", "Reviews", "Size", "Installs", "Type",
    "Price", "Genres", "Content_rating", "Last_updated", "Current_ver", "Android_ver",
]

# Raw column -> clean column, in clean order (App_id comes first and is added separately).
_RENAMES = [
    ("app", "App"), ("category", "Category"), ("rating", "Rating"), ("reviews", "Reviews"),
    ("size", "Size"), ("installs", "Installs"), ("type", "Type"), ("price", "Price"),
    ("genres", "Genres"), ("content_rating", "Content_rating"), ("last_updated", "Last_updated"),
    ("current_ver", "Current_ver"), ("android_ver", "Android_ver"),
]


def preference_key(extra_first: list[Column] | None = None) -> Column:
    """A struct whose minimum is the preferred scrape of one app.

    Highest parsed review count first, then latest parsed update date, NULLs
    last in both, then the smallest raw columns in column order, NULL last.
    ``bitwise_not`` reverses the order of a bigint without overflow.
    """
    reviews = review_count(F.col("reviews"))
    updated = update_date(F.col("last_updated"))
    fields = list(extra_first or [])
    fields += [
        reviews.isNull().alias("_reviews_missing"),
        F.bitwise_not(reviews).alias("_reviews_desc"),
        updated.isNull().alias("_date_missing"),
        (-F.unix_date(updated)).alias("_date_desc"),
    ]
    for c in LISTING_COLUMNS:
        fields += [F.col(c).isNull().alias(f"_{c}_missing"), F.col(c).alias(c)]
    return F.struct(*fields)


def dedup_apps(listings: DataFrame, normalize_first: bool = False) -> DataFrame:
    """One raw listing per distinct raw ``app`` value (byte for byte), preferring the latest scrape.

    Expressed as ``min`` over a preference struct, so the map side keeps one
    candidate per app before the shuffle: an app listed millions of times
    costs one row per map partition, not one hot task. With
    ``normalize_first=True`` case and padding variants count as one app (the
    key is the normalised name) and the preferred row keeps its raw name.
    """
    if normalize_first:
        best = listings.groupBy(normalize_name(F.col("app")).alias("_key")).agg(F.min(preference_key()).alias("_best"))
        return best.select(*[F.col(f"_best.{c}").alias(c) for c in LISTING_COLUMNS])
    others = [c for c in LISTING_COLUMNS if c != "app"]
    best = listings.groupBy("app").agg(F.min(preference_key()).alias("_best"))
    return best.select("app", *[F.col(f"_best.{c}").alias(c) for c in others])


def assign_app_id(deduped: DataFrame, ranges: int | None = None) -> DataFrame:
    """Add ``App_id`` 1..n in ascending byte order of the raw ``app`` (NULL last)."""
    return key_ids(deduped, "app", ranges=ranges)


def standardize_columns(with_ids: DataFrame) -> DataFrame:
    """Rename to the clean names: App_id first, the four renamed columns last, values untouched."""
    return with_ids.select("App_id", *[F.col(raw).alias(clean) for raw, clean in _RENAMES])


def typed_listing_columns(nan_as_null: bool = True) -> list[Column]:
    """Clean-table expressions over raw listing columns (everything but App_id)."""
    return [
        normalize_name(F.col("app")).alias("App"),
        F.col("category").alias("Category"),
        rating_value(F.col("rating"), nan_as_null).alias("Rating"),
        review_count(F.col("reviews")).alias("Reviews"),
        size_bytes(F.col("size")).alias("Size"),
        install_count(F.col("installs")).alias("Installs"),
        F.col("type").alias("Type"),
        F.col("price").alias("Price"),
        F.col("genres").alias("Genres"),
        F.col("content_rating").alias("Content_rating"),
        update_date(F.col("last_updated")).alias("Last_updated"),
        F.col("current_ver").alias("Current_ver"),
        F.col("android_ver").alias("Android_ver"),
    ]


def clean_apps(
    listings: DataFrame, ranges: int | None = None, normalize_first: bool = False, nan_as_null: bool = True
) -> DataFrame:
    """The clean app table: dedup by raw name, dense ids, parsed and typed columns.

    Names are lower-cased and stripped after dedup, so case or padding
    variants of one app survive under separate ids with the same ``App``;
    ``normalize_first=True`` merges them into one row, numbered in order of
    the normalised name. ``nan_as_null=False`` keeps a ``NaN`` rating as NaN.
    """
    deduped = dedup_apps(listings, normalize_first)
    if normalize_first:
        keyed = deduped.withColumn("_name", normalize_name(F.col("app")))
        with_ids = key_ids(keyed, "_name", ranges=ranges)
    else:
        with_ids = assign_app_id(deduped, ranges)
    return with_ids.select("App_id", *typed_listing_columns(nan_as_null))


def app_values(listings: DataFrame) -> DataFrame:
    """The clean app table without ids, for results that don't show them.

    Numbering needs all names in order; without it the rows stay in one
    aggregate over the listings.
    """
    return dedup_apps(listings).select(*typed_listing_columns())


def install_tiers(apps: DataFrame, low: int = 10_000, high: int = 1_000_000) -> DataFrame:
    """Label each app ``low`` (< low), ``medium`` (< high) or ``high``; NULL installs stay NULL."""
    return apps.select("App_id", "App", "Installs", install_tier(F.col("Installs"), low, high).alias("Install_Tier"))


def install_tier(installs: Column, low: int = 10_000, high: int = 1_000_000) -> Column:
    """``low``, ``medium`` or ``high`` from an install count; NULL stays NULL."""
    return (
        F.when(installs < low, "low")
        .when(installs < high, "medium")
        .when(installs >= high, "high")
    )


def filter_category_price(
    apps: DataFrame,
    categories: list[str] | tuple[str, ...] = ("GAME", "FAMILY"),
    min_price: float = 0.0,
    max_price: float = 5.0,
) -> DataFrame:
    """Apps in ``categories`` whose numeric price lies in [min_price, max_price]."""
    price = price_numeric(F.col("Price"))
    return apps.where(F.col("Category").isin(list(categories)) & price.between(min_price, max_price))


def name_variant_groups(with_ids: DataFrame) -> DataFrame:
    """Normalised names held by two or more ids, with their raw spellings.

    ``with_ids`` holds (App_id, app) as built by :func:`assign_app_id`; the
    clean ``App`` of an id is the normalised raw name, so no join is needed.
    """
    grouped = with_ids.groupBy(normalize_name(F.col("app")).alias("App")).agg(
        F.count(F.lit(1)).alias("Ids"),
        F.array_sort(F.collect_list("app")).alias("Raw_Names"),
        F.min("App_id").alias("Min_Id"),
    )
    return grouped.where(F.col("Ids") >= 2)


def parse_review_counts(listings: DataFrame) -> DataFrame:
    """Listings' app, raw review text and ``Reviews_Parsed``."""
    return listings.select("app", "reviews", review_count(F.col("reviews")).alias("Reviews_Parsed"))


def parse_sizes(listings: DataFrame, exact: bool = False) -> DataFrame:
    """Listings' app, raw size text and ``Size_Parsed`` in bytes."""
    return listings.select("app", "size", size_bytes(F.col("size"), exact).alias("Size_Parsed"))


def parse_installs(listings: DataFrame) -> DataFrame:
    """Listings' app, raw install text and ``Installs_Parsed``."""
    return listings.select("app", "installs", install_count(F.col("installs")).alias("Installs_Parsed"))


def parse_update_dates(listings: DataFrame) -> DataFrame:
    """Listings' app, raw date text and ``Last_updated_Parsed``."""
    return listings.select("app", "last_updated", update_date(F.col("last_updated")).alias("Last_updated_Parsed"))


def parse_prices(listings: DataFrame) -> DataFrame:
    """Listings' app, raw price text and ``Price_Numeric``."""
    return listings.select("app", "price", price_numeric(F.col("price")).alias("Price_Numeric"))


# ---- reference SQL (DuckDB) over the raw tables, stating the same results ----

_PREFERENCE_SQL = ", ".join(
    [f"{D.whole_number('reviews')} DESC NULLS LAST", f"{D.update_date('last_updated')} DESC NULLS LAST"]
    + [f"{c} ASC NULLS LAST" for c in LISTING_COLUMNS if c != "app"]
)

DEDUP_APPS_CTE = f"""listing_choice AS (
  SELECT *, row_number() OVER (PARTITION BY app ORDER BY {_PREFERENCE_SQL}) AS _pick FROM app_listings
), deduped_listings AS (
  SELECT {", ".join(LISTING_COLUMNS)} FROM listing_choice WHERE _pick = 1
), listings_with_ids AS (
  SELECT row_number() OVER (ORDER BY app)::BIGINT AS App_id, * FROM deduped_listings
)"""

TYPED_LISTING_SQL = f"""{D.norm_name('app')} AS App, category AS Category, {D.rating_value('rating')} AS Rating,
  {D.whole_number('reviews')} AS Reviews, {D.size_bytes('size')} AS Size, {D.install_count('installs')} AS Installs,
  type AS Type, price AS Price, genres AS Genres, content_rating AS Content_rating,
  {D.update_date('last_updated')} AS Last_updated, current_ver AS Current_ver, android_ver AS Android_ver"""

APPS_CLEAN_CTE = f"""{DEDUP_APPS_CTE}, apps_clean AS (
  SELECT App_id, {TYPED_LISTING_SQL} FROM listings_with_ids
)"""

DEDUP_APPS_SQL = f"WITH {DEDUP_APPS_CTE} SELECT * FROM deduped_listings"
ASSIGN_APP_ID_SQL = f"WITH {DEDUP_APPS_CTE} SELECT App_id, app FROM listings_with_ids"
STANDARDIZE_COLUMNS_SQL = f"""WITH {DEDUP_APPS_CTE} SELECT App_id, app AS App, category AS Category, rating AS Rating,
  reviews AS Reviews, size AS Size, installs AS Installs, type AS Type, price AS Price, genres AS Genres,
  content_rating AS Content_rating, last_updated AS Last_updated, current_ver AS Current_ver,
  android_ver AS Android_ver FROM listings_with_ids"""
CLEAN_APPS_SQL = f"WITH {APPS_CLEAN_CTE} SELECT * FROM apps_clean"
INSTALL_TIERS_SQL = f"""WITH {APPS_CLEAN_CTE} SELECT App_id, App, Installs,
  CASE WHEN Installs < 10000 THEN 'low' WHEN Installs < 1000000 THEN 'medium' WHEN Installs >= 1000000 THEN 'high' END
  AS Install_Tier FROM apps_clean"""
FILTER_CATEGORY_PRICE_SQL = f"""WITH {APPS_CLEAN_CTE} SELECT * FROM apps_clean
  WHERE Category IN ('GAME', 'FAMILY') AND {D.price_numeric('Price')} BETWEEN 0 AND 5"""
NAME_VARIANT_GROUPS_SQL = f"""WITH {DEDUP_APPS_CTE} SELECT {D.norm_name('app')} AS App, count(*)::BIGINT AS Ids,
  list_sort(list(app)) AS Raw_Names, min(App_id)::BIGINT AS Min_Id
  FROM listings_with_ids GROUP BY 1 HAVING count(*) >= 2"""
PARSE_REVIEW_COUNTS_SQL = f"SELECT app, reviews, {D.whole_number('reviews')} AS Reviews_Parsed FROM app_listings"
PARSE_SIZES_SQL = f"SELECT app, size, {D.size_bytes('size')} AS Size_Parsed FROM app_listings"
PARSE_INSTALLS_SQL = f"SELECT app, installs, {D.install_count('installs')} AS Installs_Parsed FROM app_listings"
PARSE_UPDATE_DATES_SQL = f"SELECT app, last_updated, {D.update_date('last_updated')} AS Last_updated_Parsed FROM app_listings"
PARSE_PRICES_SQL = f"SELECT app, price, {D.price_numeric('price')} AS Price_Numeric FROM app_listings"
