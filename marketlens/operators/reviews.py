"""User reviews: dedup, normalisation, score typing and linking to apps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import duckdb_sql as D
from marketlens.functions import decimal_of, normalize_name, sentiment_score, strip_spaces
from marketlens.sources.tables import REVIEW_COLUMNS

CLEAN_REVIEW_COLUMNS = [
    "App", "Translated_Review", "Sentiment", "Sentiment_Polarity", "Sentiment_Subjectivity",
]
SCORE_COLUMNS = ["Sentiment_Polarity", "Sentiment_Subjectivity"]


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """Drop rows equal to another in all five raw columns (NULL equals NULL), before any cleaning.

    Planned as a hash aggregate with a map-side partial step, so the many
    identical rows of one app collapse before the shuffle.
    """
    return reviews.select(*REVIEW_COLUMNS).dropDuplicates(REVIEW_COLUMNS)


def normalize_text(reviews: DataFrame) -> DataFrame:
    """Lower-case and strip app names, strip review text; scores and labels pass through."""
    return reviews.select(
        normalize_name(F.col("app")).alias("App"),
        strip_spaces(F.col("translated_review")).alias("Translated_Review"),
        F.col("sentiment").alias("Sentiment"),
        F.col("sentiment_polarity").alias("Sentiment_Polarity"),
        F.col("sentiment_subjectivity").alias("Sentiment_Subjectivity"),
    )


def round_sentiment_scores(reviews: DataFrame, places: int = 2) -> DataFrame:
    """Both raw score texts and their typed values rounded half away from zero."""
    return reviews.select(
        "sentiment_polarity",
        "sentiment_subjectivity",
        sentiment_score(F.col("sentiment_polarity"), places).alias("Polarity_Parsed"),
        sentiment_score(F.col("sentiment_subjectivity"), places).alias("Subjectivity_Parsed"),
    )


def clean_review_columns(places: int = 2):
    """Clean-table expressions over the raw review columns."""
    return [
        normalize_name(F.col("app")).alias("App"),
        strip_spaces(F.col("translated_review")).alias("Translated_Review"),
        F.col("sentiment").alias("Sentiment"),
        sentiment_score(F.col("sentiment_polarity"), places).alias("Sentiment_Polarity"),
        sentiment_score(F.col("sentiment_subjectivity"), places).alias("Sentiment_Subjectivity"),
    ]


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """The clean review table: raw dedup, then normalised names and text and rounded scores.

    Rows that differed only in padding become equal after cleaning and both stay.
    """
    return dedup_reviews(reviews).select(*clean_review_columns())


def has_score(col: str):
    """True when the score column is neither NULL nor NaN."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c)


def drop_missing(clean: DataFrame, columns: list[str] | tuple[str, ...] = tuple(SCORE_COLUMNS)) -> DataFrame:
    """Keep rows where none of ``columns`` is NULL or NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & has_score(c)
    return clean.where(cond)


def link_reviews(clean: DataFrame, apps: DataFrame, drop: bool = True) -> DataFrame:
    """Attach ``App_id`` to clean reviews by exact normalised name, then drop unscored rows.

    A review whose name matches k app rows (surviving case variants) appears k
    times. The score filter runs before the join so fewer rows shuffle. One
    app can hold a large share of reviews; adaptive execution splits its
    partition, since the other side holds few rows per name. The app names are
    merged in, not broadcast, as there may be millions.
    """
    scored = drop_missing(clean) if drop else clean
    return scored.join(apps.select("App", "App_id").hint("merge"), "App").select("App_id", *CLEAN_REVIEW_COLUMNS)


#: What is summed of reviews that share a name and label.
SUMS = ["Review_Rows", "Polarity_Rows", "Polarity_Sum", "Subjectivity_Rows", "Subjectivity_Sum"]


def review_sums(reviews: DataFrame, *keys: str) -> DataFrame:
    """Scored reviews counted and their scores summed per ``keys``."""
    polarity, subjectivity = decimal_of(F.col("Sentiment_Polarity")), decimal_of(F.col("Sentiment_Subjectivity"))
    return reviews.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("Review_Rows"),
        F.count(polarity).alias("Polarity_Rows"),
        F.sum(polarity).alias("Polarity_Sum"),
        F.count(subjectivity).alias("Subjectivity_Rows"),
        F.sum(subjectivity).alias("Subjectivity_Sum"),
    )


def linked_sums(clean: DataFrame, apps: DataFrame) -> DataFrame:
    """``review_sums`` of the linked reviews per app id, name and label.

    Reviews are summed per name before they meet the apps, so the join moves
    one row per name and label instead of every review.
    """
    sums = review_sums(drop_missing(clean), "App", "Sentiment")
    return sums.join(apps.select("App", "App_id"), "App").select("App_id", "App", "Sentiment", *SUMS)


def named_sums(clean: DataFrame, apps: DataFrame) -> DataFrame:
    """``linked_sums`` per name and label, for results that don't show ids.

    A review counts once for every listing of its name, so only the number of
    listings matters and ``apps`` needs no ids.
    """
    listed = apps.groupBy("App").agg(F.count(F.lit(1)).alias("Listings"))
    sums = review_sums(drop_missing(clean), "App", "Sentiment").join(listed, "App")
    return sums.select("App", "Sentiment", *[(F.col(c) * F.col("Listings")).alias(c) for c in SUMS])


def flag_outliers(clean: DataFrame) -> DataFrame:
    """Flag scores outside [-1, 1] (polarity) or [0, 1] (subjectivity); missing is not an outlier."""

    def outside(col: str, lo: float, hi: float):
        c = F.col(col)
        return F.coalesce(has_score(col) & ((c < lo) | (c > hi)), F.lit(False))

    return clean.select(
        *CLEAN_REVIEW_COLUMNS,
        outside("Sentiment_Polarity", -1.0, 1.0).alias("Polarity_Outlier"),
        outside("Sentiment_Subjectivity", 0.0, 1.0).alias("Subjectivity_Outlier"),
    )


def unmatched_reviews(clean: DataFrame, apps: DataFrame) -> DataFrame:
    """Review names that match no clean listing, with their row and scored-row counts.

    Reviews are aggregated per name before the anti join, so only one row per
    name crosses the join.
    """
    per_name = clean.groupBy("App").agg(
        F.count(F.lit(1)).alias("Review_Rows"),
        F.count(F.when(has_score("Sentiment_Polarity") & has_score("Sentiment_Subjectivity"), 1)).alias("Scored_Rows"),
    )
    names = apps.select(F.col("App").alias("_app")).distinct()
    return per_name.join(names, per_name["App"] == names["_app"], "left_anti")


# ---- reference SQL (DuckDB) over the raw tables, stating the same results ----

_CLEAN_REVIEW_SQL = f"""{D.norm_name('app')} AS App, {D.strip('translated_review')} AS Translated_Review,
  sentiment AS Sentiment, {D.sentiment_score('sentiment_polarity')} AS Sentiment_Polarity,
  {D.sentiment_score('sentiment_subjectivity')} AS Sentiment_Subjectivity"""

REVIEWS_CLEAN_CTE = f"""distinct_reviews AS (
  SELECT DISTINCT {", ".join(REVIEW_COLUMNS)} FROM user_reviews
), reviews_clean AS (
  SELECT {_CLEAN_REVIEW_SQL} FROM distinct_reviews
)"""

_SCORED_SQL = """Sentiment_Polarity IS NOT NULL AND NOT isnan(Sentiment_Polarity)
  AND Sentiment_Subjectivity IS NOT NULL AND NOT isnan(Sentiment_Subjectivity)"""


def linked_cte(apps_cte: str) -> str:
    """CTEs ending in ``reviews_linked``, given the CTEs that define ``apps_clean``."""
    return f"""{apps_cte}, {REVIEWS_CLEAN_CTE}, reviews_linked AS (
  SELECT a.App_id, r.App, r.Translated_Review, r.Sentiment, r.Sentiment_Polarity, r.Sentiment_Subjectivity
  FROM reviews_clean r JOIN apps_clean a ON r.App = a.App WHERE {_SCORED_SQL}
)"""


DEDUP_REVIEWS_SQL = f"SELECT DISTINCT {', '.join(REVIEW_COLUMNS)} FROM user_reviews"
NORMALIZE_TEXT_SQL = f"""SELECT {D.norm_name('app')} AS App, {D.strip('translated_review')} AS Translated_Review,
  sentiment AS Sentiment, sentiment_polarity AS Sentiment_Polarity, sentiment_subjectivity AS Sentiment_Subjectivity
  FROM user_reviews"""
ROUND_SENTIMENT_SCORES_SQL = f"""SELECT sentiment_polarity, sentiment_subjectivity,
  {D.sentiment_score('sentiment_polarity')} AS Polarity_Parsed,
  {D.sentiment_score('sentiment_subjectivity')} AS Subjectivity_Parsed FROM user_reviews"""
CLEAN_REVIEWS_SQL = f"WITH {REVIEWS_CLEAN_CTE} SELECT * FROM reviews_clean"
DROP_MISSING_SQL = f"WITH {REVIEWS_CLEAN_CTE} SELECT * FROM reviews_clean WHERE {_SCORED_SQL}"
FLAG_OUTLIERS_SQL = f"""WITH {REVIEWS_CLEAN_CTE} SELECT *,
  coalesce(NOT isnan(Sentiment_Polarity) AND (Sentiment_Polarity < -1 OR Sentiment_Polarity > 1), false)
    AS Polarity_Outlier,
  coalesce(NOT isnan(Sentiment_Subjectivity) AND (Sentiment_Subjectivity < 0 OR Sentiment_Subjectivity > 1), false)
    AS Subjectivity_Outlier
  FROM reviews_clean"""


def _link_sql() -> str:
    from marketlens.operators.apps import APPS_CLEAN_CTE

    return linked_cte(APPS_CLEAN_CTE)


LINK_REVIEWS_SQL = f"WITH {_link_sql()} SELECT * FROM reviews_linked"
UNMATCHED_REVIEWS_SQL = f"""WITH {_link_sql()} SELECT App, count(*)::BIGINT AS Review_Rows,
  count(*) FILTER (WHERE {_SCORED_SQL})::BIGINT AS Scored_Rows
  FROM reviews_clean WHERE App NOT IN (SELECT App FROM apps_clean WHERE App IS NOT NULL) OR App IS NULL
  GROUP BY App"""
