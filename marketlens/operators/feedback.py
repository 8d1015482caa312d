"""What reviews say about updates, complaints and ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import duckdb_sql as D
from marketlens.functions import normalize_name, update_date
from marketlens.functions.numeric import decimal_of
from marketlens.operators.reviews import drop_missing
from marketlens.operators.versions import FIRST_ARRIVALS_CTE, first_arrivals
from marketlens.sources.store import scratch_table


def update_sentiment_effect(arrivals: DataFrame, listings: DataFrame, updates: DataFrame, days: int = 30) -> DataFrame:
    """Review sentiment in the ``days`` before each update of an app and from its day on.

    Reviews are first summed per app and day, so the join moves at most one row
    per calendar day of an app. Updates meet days under blocks of ``2 * days``
    days, of which each update's two periods touch at most two.
    """
    day = F.to_date("arrived_at")
    daily = first_arrivals(arrivals).groupBy("App", day.alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(decimal_of(F.col("Sentiment_Polarity"))).alias("polarity")
    )
    span = 2 * days
    daily = daily.withColumn("block", F.floor(F.unix_date("day") / span))
    scrapes = listings.select("app", "last_updated").unionByName(updates.select("app", "last_updated"))
    changes = scrapes.select(normalize_name(F.col("app")).alias("App"), update_date(F.col("last_updated")).alias("Update_Day")).distinct()
    at = F.unix_date("Update_Day")
    blocks = F.explode(F.sequence(F.floor((at - days) / span), F.floor((at + days - 1) / span))).alias("block")
    near = changes.where("Update_Day IS NOT NULL").select("App", "Update_Day", blocks).join(daily, ["App", "block"])
    after = F.datediff("day", "Update_Day")
    near = near.where(after.between(-days, days - 1)).withColumn("after", after >= 0)

    def total(column: str, later: bool) -> Column:
        return F.sum(F.when(F.col("after") == later, F.col(column)))

    sums = near.groupBy("App", "Update_Day").agg(*[
        total(c, later).alias(f"{c}_{side}") for c in ["reviews", "polarity"] for side, later in [("before", False), ("after", True)]
    ])
    before, following = (F.round(F.col(f"polarity_{side}") / F.col(f"reviews_{side}"), 2) for side in ["before", "after"])
    return sums.select(
        "App", "Update_Day",
        F.coalesce("reviews_before", F.lit(0)).alias("Reviews_Before"), F.coalesce("reviews_after", F.lit(0)).alias("Reviews_After"),
        before.cast("double").alias("Polarity_Before"), following.cast("double").alias("Polarity_After"),
        (following - before).cast("double").alias("Polarity_Change"),
    )


LABELS = ["Positive", "Negative", "Neutral"]
#: A category's words are first ranked in so many slices.
_SLICES = 32


def complaint_terms(clean: DataFrame, apps: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words of each category that most set negative reviews apart from the others.

    A word's score is the share of negative reviews that contain it minus the
    share of the others. Reviews meet the categories of their app name as texts, where
    a name with several ids counts for each, and are only then taken apart, so their
    words are summed per category before they are moved. An empty word in every
    review counts the reviews in the same pass. All scores of a category have the same
    denominator, so whole numbers decide the ranking.
    """
    negative = (F.col("Sentiment") == "Negative").cast("long")
    text = F.lower("Translated_Review")
    said = drop_missing(clean).where((F.trim(text) != "nan") & F.col("Sentiment").isin(LABELS))
    ids = apps.groupBy("App", "Category").agg(F.count(F.lit(1)).alias("ids"))
    placed = said.select("App", "Translated_Review", negative.alias("negative")).join(ids, "App")
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)")))
    each = placed.select("Category", "negative", "ids", F.explode(F.concat(F.array(F.lit("")), words)).alias("Word"))
    counts = scratch_table(each.groupBy("Category", "Word").agg(
        F.sum(F.col("negative") * F.col("ids")).alias("bad"), F.sum((1 - F.col("negative")) * F.col("ids")).alias("other")
    ))
    words = counts.where("Word != ''")
    totals = counts.where("Word = ''").select(F.col("Category").alias("of"), F.col("bad").alias("all_bad"), F.col("other").alias("all_other"))
    scored = words.join(totals, F.col("Category").eqNullSafe(F.col("of")))

    def times(count: str, total: str) -> Column:
        return F.col(count).cast("decimal(19,0)") * F.greatest(F.col(total), F.lit(1)).cast("decimal(19,0)")

    def share(count: str, total: str) -> Column:
        return F.when(F.col(total) > 0, F.col(count) / F.col(total)).otherwise(0.0)

    scored = scored.select(
        "Category", "Word", F.col("bad").alias("Complaints"), (times("bad", "all_other") - times("other", "all_bad")).alias("apart"),
        (share("bad", "all_bad") - share("other", "all_other")).alias("Score"),
    ).where("apart > 0")
    best_first = [F.col("apart").desc(), F.col("Word")]
    slices = Window.partitionBy("Category", F.pmod(F.xxhash64("Word"), F.lit(_SLICES))).orderBy(*best_first)
    few = scored.withColumn("place", F.row_number().over(slices)).where(F.col("place") <= k)
    ranked = few.withColumn("Rank", F.row_number().over(Window.partitionBy("Category").orderBy(*best_first)))
    return ranked.where(F.col("Rank") <= k).select("Category", "Rank", "Word", "Complaints", "Score")


def rating_sentiment_gap(features: DataFrame) -> DataFrame:
    """How far an app's place by store rating is from its place by review polarity, within its category.

    A place is the share of the other apps below it, equal ones counting half.
    Places are worked out on the few distinct values of a category.
    """
    rated = features.where(F.col("Rating").between(1, 5) & F.col("Average_Polarity").isNotNull())

    def places(column: str) -> DataFrame:
        values = rated.groupBy("Category", column).agg(F.count(F.lit(1)).alias("equal"))
        category = Window.partitionBy("Category")
        lower = F.coalesce(F.sum("equal").over(category.orderBy(column).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        others = F.sum("equal").over(category) - 1
        place = F.when(others > 0, (lower + (F.col("equal") - 1) / 2) / others).otherwise(0.5)
        return values.select(F.col("Category").alias(f"{column}_of"), F.col(column).alias(f"{column}_value"), place.alias(f"{column}_Rank"))

    for column in ["Rating", "Average_Polarity"]:
        same = F.col("Category").eqNullSafe(F.col(f"{column}_of")) & (F.col(column) == F.col(f"{column}_value"))
        rated = rated.join(places(column), same)
    return rated.select(
        "App_id", "App", "Category", "Rating", "Average_Polarity", "Review_Rows", "Rating_Rank",
        F.col("Average_Polarity_Rank").alias("Polarity_Rank"), (F.col("Rating_Rank") - F.col("Average_Polarity_Rank")).alias("Gap"),
    )


# ---- reference SQL (DuckDB) over the raw tables, stating the same results ----

UPDATE_SENTIMENT_EFFECT_SQL = f"""WITH {FIRST_ARRIVALS_CTE}, changes AS (
  SELECT DISTINCT {D.norm_name('app')} AS App, {D.update_date('last_updated')} AS Update_Day
  FROM (SELECT app, last_updated FROM app_listings UNION ALL SELECT app, last_updated FROM listing_updates)
), near AS (
  SELECT c.App, Update_Day, arrived_at::DATE >= Update_Day AS later, Sentiment_Polarity AS p
  FROM changes c JOIN scored_arrivals r ON c.App = r.App AND arrived_at::DATE BETWEEN Update_Day - 30 AND Update_Day + 29
), means AS (
  SELECT App, Update_Day, count(*) FILTER (WHERE NOT later)::BIGINT AS Reviews_Before, count(*) FILTER (WHERE later)::BIGINT AS Reviews_After,
    {D.rounded_mean('(CASE WHEN NOT later THEN p END)')} AS Polarity_Before, {D.rounded_mean('(CASE WHEN later THEN p END)')} AS Polarity_After
  FROM near GROUP BY 1, 2
)
SELECT *, round(Polarity_After - Polarity_Before, 2) AS Polarity_Change FROM means"""


def _complaint_terms_sql() -> str:
    from marketlens.operators.apps import APPS_CLEAN_CTE
    from marketlens.operators.reviews import linked_cte

    return f"""WITH {linked_cte(APPS_CLEAN_CTE)}, said AS (
  SELECT a.Category, r.Sentiment = 'Negative' AS bad, lower(r.Translated_Review) AS t
  FROM reviews_linked r JOIN apps_clean a USING (App_id)
  WHERE r.Sentiment IN ('Positive', 'Negative', 'Neutral') AND lower({D.strip('r.Translated_Review')}) <> 'nan'
), totals AS (
  SELECT Category, count(*) FILTER (WHERE bad) AS nb, count(*) FILTER (WHERE NOT bad) AS ng FROM said GROUP BY 1
), words AS (
  SELECT Category, w AS Word, count(*) FILTER (WHERE bad) AS b, count(*) FILTER (WHERE NOT bad) AS g
  FROM (SELECT Category, bad, unnest(list_distinct(regexp_extract_all(t, '[\\p{{L}}\\p{{Nd}}]+'))) AS w FROM said) GROUP BY 1, 2
), ranked AS (
  SELECT w.Category, Word, b, coalesce(b / nullif(nb, 0), 0) - coalesce(g / nullif(ng, 0), 0) AS Score,
    b::HUGEINT * greatest(ng, 1) - g::HUGEINT * greatest(nb, 1) AS apart
  FROM words w JOIN totals t ON w.Category IS NOT DISTINCT FROM t.Category
)
SELECT Category, (row_number() OVER w)::INT AS Rank, Word, b::BIGINT AS Complaints, Score FROM ranked WHERE apart > 0
WINDOW w AS (PARTITION BY Category ORDER BY apart DESC, Word) QUALIFY row_number() OVER w <= 20"""


def _rating_gap_sql() -> str:
    from marketlens.operators.marts import APP_FEATURE_TABLE_SQL

    def place(column: str) -> str:
        return f"""coalesce((SELECT count(*) FILTER (WHERE o.{column} < f.{column}) + count(*) FILTER (WHERE o.{column} = f.{column}) / 2
    FROM rated o WHERE o.App_id <> f.App_id AND o.Category IS NOT DISTINCT FROM f.Category HAVING count(*) > 0)
    / (SELECT nullif(count(*), 0) FROM rated o WHERE o.App_id <> f.App_id AND o.Category IS NOT DISTINCT FROM f.Category), 0.5)"""

    return f"""WITH features AS ({APP_FEATURE_TABLE_SQL}), rated AS (
  SELECT * FROM features WHERE Rating BETWEEN 1 AND 5 AND Average_Polarity IS NOT NULL
), places AS (
  SELECT App_id, App, Category, Rating, Average_Polarity, Review_Rows, {place('Rating')} AS Rating_Rank,
    {place('Average_Polarity')} AS Polarity_Rank FROM rated f
)
SELECT *, Rating_Rank - Polarity_Rank AS Gap FROM places"""


COMPLAINT_TERMS_SQL = _complaint_terms_sql()
RATING_SENTIMENT_GAP_SQL = _rating_gap_sql()
