"""App listings over time: every state an app was scraped in.

A state is one listing per app and scrape: the initial listings, undated, and
then each monthly batch. Both jobs rest on :func:`listing_states`, which keeps at
most one row per app and batch, however often an app was scraped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import duckdb_sql as D
from marketlens.functions import normalize_name
from marketlens.operators.apps import preference_key, typed_listing_columns
from marketlens.operators.reviews import CLEAN_REVIEW_COLUMNS, clean_review_columns, drop_missing
from marketlens.sources.tables import LISTING_COLUMNS, REVIEW_COLUMNS

#: A change in one of these starts a new version of a listing.
VERSIONED = ["Category", "Type", "Price", "Genres", "Content_rating"]


def listing_states(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """The clean listing of each ``App`` per ``batch_date``; NULL stands for the initial listings."""
    dated = updates.select(*LISTING_COLUMNS, "batch_date")
    scrapes = listings.select(*LISTING_COLUMNS, F.lit(None).cast("date").alias("batch_date")).unionByName(dated)
    best = scrapes.groupBy(normalize_name(F.col("app")).alias("name"), "batch_date").agg(F.min(preference_key()).alias("best"))
    return best.select("batch_date", *[F.col(f"best.{c}").alias(c) for c in LISTING_COLUMNS]).select("batch_date", *typed_listing_columns())


def listing_versions(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per period in which the ``VERSIONED`` columns of an app stayed the same.

    The first version is undated if the app was in the initial listings, the
    last one is open. A value that returns starts a new version.
    """
    in_time = Window.partitionBy("App").orderBy(F.col("batch_date").asc_nulls_first())
    values = F.struct(*VERSIONED)
    before = F.lag(values).over(in_time)
    # ``before`` is NULL only for the first state: a struct of NULLs is not NULL.
    starts = listing_states(listings, updates).withColumn("starts", before.isNull() | ~before.eqNullSafe(values)).where("starts")
    return starts.select(
        "App", F.row_number().over(in_time).alias("Version"), *VERSIONED,
        F.col("batch_date").alias("Valid_From"), F.lead("batch_date").over(in_time).alias("Valid_To"),
    )


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Clean, scored reviews with ``arrived_at``, that of a review delivered again being its first."""
    reviews = arrivals.groupBy(*REVIEW_COLUMNS).agg(F.min("arrived_at").alias("arrived_at"))
    return drop_missing(reviews.select(*clean_review_columns(), "arrived_at"))


def reviews_at_listing_state(arrivals: DataFrame, listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Each arriving review with its app's listing as it stood that day.

    The state is that of the latest batch on or before the day, else the undated
    one; reviews without any drop out. An app's states, one per batch, meet its
    reviews as one row, so the join never multiplies rows, and a very popular
    app is split by adaptive execution.
    """
    shown = ["Category", "Rating", "Type", "Price", "Current_ver"]
    state = F.struct(F.col("batch_date").alias("State_From"), *shown)
    states = listing_states(listings, updates).groupBy("App").agg(F.sort_array(F.collect_list(state)).alias("states"))
    reviews = first_arrivals(arrivals).withColumn("Arrival_Day", F.to_date("arrived_at")).join(states, "App")
    held = F.filter("states", lambda s: s["State_From"].isNull() | (s["State_From"] <= F.col("Arrival_Day")))
    met = reviews.withColumn("state", F.try_element_at(held, F.lit(-1))).where("state IS NOT NULL")
    return met.select("App", "Arrival_Day", *CLEAN_REVIEW_COLUMNS[1:], "state.*")


# ---- reference SQL (DuckDB) over the raw tables, stating the same results ----

def _states_cte() -> str:
    from marketlens.operators.apps import TYPED_LISTING_SQL

    raw = ", ".join(LISTING_COLUMNS)
    order = ", ".join(
        [f"{D.whole_number('reviews')} DESC NULLS LAST", f"{D.update_date('last_updated')} DESC NULLS LAST"]
        + [f"{c} ASC NULLS LAST" for c in LISTING_COLUMNS]
    )
    return f"""scrapes AS (
  SELECT {raw}, NULL::DATE AS batch_date FROM app_listings UNION ALL SELECT {raw}, batch_date FROM listing_updates
), states AS (
  SELECT * FROM (SELECT batch_date, {TYPED_LISTING_SQL},
    row_number() OVER (PARTITION BY {D.norm_name('app')}, batch_date ORDER BY {order}) AS _pick FROM scrapes) WHERE _pick = 1
)"""


#: Scored reviews with their first arrival.
FIRST_ARRIVALS_CTE = f"""first_arrivals AS (
  SELECT {", ".join(REVIEW_COLUMNS)}, min(arrived_at) AS arrived_at FROM review_arrivals GROUP BY ALL
), scored_arrivals AS (
  SELECT * FROM (SELECT {D.norm_name('app')} AS App, {D.strip('translated_review')} AS Translated_Review, sentiment AS Sentiment,
    {D.sentiment_score('sentiment_polarity')} AS Sentiment_Polarity,
    {D.sentiment_score('sentiment_subjectivity')} AS Sentiment_Subjectivity, arrived_at FROM first_arrivals)
  WHERE Sentiment_Polarity IS NOT NULL AND NOT isnan(Sentiment_Polarity)
    AND Sentiment_Subjectivity IS NOT NULL AND NOT isnan(Sentiment_Subjectivity)
)"""

_VALUES = ", ".join(VERSIONED)
LISTING_VERSIONS_SQL = f"""WITH {_states_cte()}, marked AS (
  SELECT *, row(App, {_VALUES}) IS NOT DISTINCT FROM lag(row(App, {_VALUES})) OVER w AS same
  FROM states WINDOW w AS (PARTITION BY App ORDER BY batch_date NULLS FIRST)
)
SELECT App, (row_number() OVER w)::INT AS Version, {_VALUES}, batch_date AS Valid_From, lead(batch_date) OVER w AS Valid_To
FROM marked WHERE NOT same WINDOW w AS (PARTITION BY App ORDER BY batch_date NULLS FIRST)"""

REVIEWS_AT_LISTING_STATE_SQL = f"""WITH {_states_cte()}, {FIRST_ARRIVALS_CTE}, numbered AS (
  SELECT row_number() OVER () AS n, arrived_at::DATE AS day, * FROM scored_arrivals
), met AS (
  SELECT r.*, s.* EXCLUDE (App), row_number() OVER (PARTITION BY n ORDER BY batch_date DESC NULLS LAST) AS latest
  FROM numbered r JOIN states s ON r.App = s.App AND (batch_date IS NULL OR batch_date <= day)
)
SELECT App, day AS Arrival_Day, Translated_Review, Sentiment, Sentiment_Polarity, Sentiment_Subjectivity,
  batch_date AS State_From, Category, Rating, Type, Price, Current_ver FROM met WHERE latest = 1"""
