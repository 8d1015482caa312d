"""Marts: the aggregate tables behind the dashboards.

Every aggregate here is algebraic (count, sum, decimal mean, min), so Spark
plans a partial aggregate before the shuffle and a hot key (one app or
category holding a large share of rows) costs one partial row per map task.
Rounded means are exact (see :mod:`marketlens.functions.numeric`), so they
never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import duckdb_sql as D
from marketlens.functions import decimal_of, price_numeric, rounded_mean
from marketlens.operators.apps import install_tier
from marketlens.operators.reviews import clean_review_columns, drop_missing, review_sums
from marketlens.sources.tables import REVIEW_COLUMNS


def app_performance(apps: DataFrame) -> DataFrame:
    """Per app id: rating and total installs and reviews. An id is one clean row, so nothing is summed."""
    return apps.select(
        "App_id", "App", "Category", "Price",
        F.col("Rating").alias("Average_Rating"),
        F.col("Installs").alias("Total_Installs"),
        F.col("Reviews").alias("Total_Reviews"),
    )


def _summed(linked: DataFrame) -> DataFrame:
    """Linked reviews as sums per app id, name and label; sums pass through."""
    return linked if "Review_Rows" in linked.columns else review_sums(linked, "App_id", "App", "Sentiment")


def _mean(score: str) -> Column:
    """Aggregate: mean of a summed score, rounded half away from zero to 2 places."""
    return F.round(F.sum(f"{score}_Sum") / F.sum(f"{score}_Rows"), 2).cast("double")


def user_sentiment(linked: DataFrame) -> DataFrame:
    """Per app id: labelled review count and mean scores rounded to 2 places.

    Like all marts on reviews, takes linked reviews or their ``linked_sums``.
    """
    labelled = F.when(F.col("Sentiment").isNotNull(), F.col("Review_Rows")).otherwise(0)
    return _summed(linked).groupBy("App_id").agg(
        F.sum(labelled).alias("Sentiment_Count"),
        _mean("Polarity").alias("Average_Polarity"),
        _mean("Subjectivity").alias("Average_Subjectivity"),
    )


def sentiment_distribution(linked: DataFrame) -> DataFrame:
    """Linked review rows per (normalised app name, sentiment label)."""
    return _summed(linked).groupBy("App", "Sentiment").agg(F.sum("Review_Rows").alias("Total_Sentiment"))


def category_analysis(apps: DataFrame, nan_as_null: bool = True) -> DataFrame:
    """Per raw category: app count and rounded mean rating, size and numeric price.

    With ``nan_as_null=False`` (ratings that may hold NaN), the rating mean is
    the plain double mean rounded to 2 places, so one NaN makes it NaN;
    decimals cannot hold NaN.
    """
    rating = rounded_mean(F.col("Rating")) if nan_as_null else F.round(F.avg("Rating"), 2)
    return apps.groupBy("Category").agg(
        F.count("App").alias("Total_Apps"),
        rating.alias("Average_Rating"),
        rounded_mean(F.col("Size")).alias("Average_Size"),
        rounded_mean(price_numeric(F.col("Price"))).alias("Average_Price"),
    )


def _trend_aggregates():
    return [
        rounded_mean(F.col("Rating")).alias("Average_Rating"),
        F.sum("Installs").alias("Total_Installs"),
        F.sum("Reviews").alias("Total_Reviews"),
    ]


def market_trends(apps: DataFrame) -> DataFrame:
    """Per last-update day: rounded mean rating and total installs and reviews."""
    return apps.groupBy("Last_updated").agg(*_trend_aggregates())


def market_trends_monthly(apps: DataFrame) -> DataFrame:
    """Per calendar month of last update (first day of month): the same figures from app rows."""
    month = F.trunc(F.col("Last_updated"), "month").alias("Month")
    return apps.groupBy(month).agg(*_trend_aggregates())


def category_review_totals(apps: DataFrame) -> DataFrame:
    """Sum of non-NULL review counts per raw category."""
    return apps.groupBy("Category").agg(F.sum("Reviews").alias("Total_Reviews"))


def overview_kpis(apps: DataFrame) -> DataFrame:
    """One row: rounded mean rating and total installs and reviews over all given apps."""
    return apps.agg(*_trend_aggregates())


def rating_distribution(apps: DataFrame) -> DataFrame:
    """Apps per (category, half-point rating band); the band is the largest multiple of 0.5 not above Rating."""
    band = (F.floor(F.col("Rating").try_cast("decimal(38,18)") * 2) / F.lit(2)).cast("double")
    return apps.groupBy("Category", band.alias("Rating_Band")).agg(F.count(F.lit(1)).alias("Apps"))


def app_feature_table(apps: DataFrame, linked: DataFrame, low: int = 10_000, high: int = 1_000_000) -> DataFrame:
    """One feature row per clean app: listing figures, install tier and review sentiment summary.

    Reviews are aggregated per id first, so the join is one row per app on
    both sides.
    """
    per_app = _summed(linked).groupBy("App_id").agg(
        F.sum("Review_Rows").alias("Review_Rows"),
        _mean("Polarity").alias("Average_Polarity"),
        _mean("Subjectivity").alias("Average_Subjectivity"),
        F.sum(F.when(F.col("Sentiment") == "Positive", F.col("Review_Rows")).otherwise(0)).alias("_positive"),
    )
    base = apps.select(
        "App_id", "App", "Category", "Rating", "Installs", "Reviews",
        install_tier(F.col("Installs"), low, high).alias("Install_Tier"),
    )
    joined = base.join(per_app, "App_id", "left")
    return joined.select(
        "App_id", "App", "Category", "Rating", "Installs", "Reviews", "Install_Tier",
        F.coalesce(F.col("Review_Rows"), F.lit(0)).cast("bigint").alias("Review_Rows"),
        "Average_Polarity",
        "Average_Subjectivity",
        (F.col("_positive") / F.col("Review_Rows")).alias("Positive_Share"),
    )


def sentiment_by_install_tier(apps: DataFrame, linked: DataFrame, low: int = 10_000, high: int = 1_000_000) -> DataFrame:
    """Review sentiment per install tier, over linked rows (not a mean of app means)."""
    tiers = apps.select("App_id", install_tier(F.col("Installs"), low, high).alias("Install_Tier"))
    return _summed(linked).join(tiers, "App_id").groupBy("Install_Tier").agg(
        F.countDistinct("App_id").alias("Apps"),
        F.sum("Review_Rows").alias("Review_Rows"),
        _mean("Polarity").alias("Average_Polarity"),
        _mean("Subjectivity").alias("Average_Subjectivity"),
    )


def category_sentiment_share(apps: DataFrame, linked: DataFrame) -> DataFrame:
    """Linked review rows per (category, label) and their share of the category's rows."""
    joined = _summed(linked).join(apps.select("App_id", "Category"), "App_id")
    pairs = joined.groupBy("Category", "Sentiment").agg(F.sum("Review_Rows").alias("Review_Rows"))
    category = Window.partitionBy("Category")
    return pairs.select(
        "Category", "Sentiment", "Review_Rows",
        (F.col("Review_Rows") / F.sum("Review_Rows").over(category)).alias("Share"),
    )


def sentiment_trend_monthly(arrivals: DataFrame, apps: DataFrame) -> DataFrame:
    """Per app id and month of arrival: linked reviews and the share that is positive.

    A review delivered several times counts once, in the month it first
    arrived. Reviews are counted per name before they meet the apps.
    """
    first = arrivals.groupBy(*REVIEW_COLUMNS).agg(F.min("arrived_at").alias("_arrived"))
    month = F.trunc(F.col("_arrived").cast("date"), "month").alias("Month")
    counts = drop_missing(first.select(*clean_review_columns(), month)).groupBy("App", "Month").agg(
        F.count(F.lit(1)).alias("Review_Rows"), F.count(F.when(F.col("Sentiment") == "Positive", 1)).alias("_positive")
    )
    return counts.join(apps.select("App", "App_id"), "App").select(
        "App_id", "App", "Month", "Review_Rows", (F.col("_positive") / F.col("Review_Rows")).alias("Positive_Share")
    )


#: Dashboard filters that figures are precomputed for.
CUBE_COLUMNS = ["Category", "Type", "Content_rating", "Install_Tier"]


def kpi_cube(apps: DataFrame) -> DataFrame:
    """The headline figures for every combination of dashboard filters, with all subtotals.

    ``Grouped_By`` names the columns a row is grouped by, so a NULL label differs
    from a subtotal. Apps are summed per finest combination first; the sixteen
    groupings then work on these few rows.
    """
    rating = decimal_of(F.col("Rating"))
    finest = apps.withColumn("Install_Tier", install_tier(F.col("Installs"))).groupBy(*CUBE_COLUMNS).agg(
        F.count(F.lit(1)).alias("apps"), F.count(rating).alias("rated"), F.sum(rating).alias("rating"),
        F.sum("Installs").alias("installs"), F.sum("Reviews").alias("reviews"),
    )
    cube = finest.cube(*CUBE_COLUMNS).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in CUBE_COLUMNS]).alias("Grouped_By"),
        F.sum("apps").alias("Total_Apps"),
        F.round(F.sum("rating") / F.sum("rated"), 2).cast("double").alias("Average_Rating"),
        F.sum("installs").alias("Total_Installs"),
        F.sum("reviews").alias("Total_Reviews"),
    )
    return cube.where("Total_Apps > 0").select("Grouped_By", *CUBE_COLUMNS, "Total_Apps", "Average_Rating", "Total_Installs", "Total_Reviews")


# ---- reference SQL (DuckDB) over the raw tables, stating the same results ----

def _apps_cte() -> str:
    from marketlens.operators.apps import APPS_CLEAN_CTE

    return APPS_CLEAN_CTE


def _linked_cte() -> str:
    from marketlens.operators.reviews import linked_cte

    return linked_cte(_apps_cte())


_TREND_SQL = f"""{D.rounded_mean('Rating')} AS Average_Rating, sum(Installs)::BIGINT AS Total_Installs,
  sum(Reviews)::BIGINT AS Total_Reviews"""
_TIER_SQL = """CASE WHEN Installs < 10000 THEN 'low' WHEN Installs < 1000000 THEN 'medium'
  WHEN Installs >= 1000000 THEN 'high' END"""

APP_PERFORMANCE_SQL = f"""WITH {_apps_cte()} SELECT App_id, any_value(App) AS App, any_value(Category) AS Category,
  any_value(Price) AS Price, avg(Rating) AS Average_Rating, sum(Installs)::BIGINT AS Total_Installs,
  sum(Reviews)::BIGINT AS Total_Reviews FROM apps_clean GROUP BY App_id"""
USER_SENTIMENT_SQL = f"""WITH {_linked_cte()} SELECT App_id, count(Sentiment)::BIGINT AS Sentiment_Count,
  {D.rounded_mean('Sentiment_Polarity')} AS Average_Polarity,
  {D.rounded_mean('Sentiment_Subjectivity')} AS Average_Subjectivity FROM reviews_linked GROUP BY App_id"""
SENTIMENT_DISTRIBUTION_SQL = f"""WITH {_linked_cte()} SELECT App, Sentiment, count(*)::BIGINT AS Total_Sentiment
  FROM reviews_linked GROUP BY App, Sentiment"""
CATEGORY_ANALYSIS_SQL = f"""WITH {_apps_cte()} SELECT Category, count(App)::BIGINT AS Total_Apps,
  {D.rounded_mean('Rating')} AS Average_Rating, {D.rounded_mean('Size')} AS Average_Size,
  {D.rounded_mean(D.price_numeric('Price'))} AS Average_Price FROM apps_clean GROUP BY Category"""
MARKET_TRENDS_SQL = f"WITH {_apps_cte()} SELECT Last_updated, {_TREND_SQL} FROM apps_clean GROUP BY Last_updated"
MARKET_TRENDS_MONTHLY_SQL = f"""WITH {_apps_cte()} SELECT date_trunc('month', Last_updated)::DATE AS Month, {_TREND_SQL}
  FROM apps_clean GROUP BY 1"""
CATEGORY_REVIEW_TOTALS_SQL = f"""WITH {_apps_cte()} SELECT Category, sum(Reviews)::BIGINT AS Total_Reviews
  FROM apps_clean GROUP BY Category"""
OVERVIEW_KPIS_SQL = f"WITH {_apps_cte()} SELECT {_TREND_SQL} FROM apps_clean"
FILTERED_OVERVIEW_KPIS_SQL = f"""WITH {_apps_cte()} SELECT {_TREND_SQL} FROM apps_clean
  WHERE Category IN ('GAME', 'FAMILY') AND {D.price_numeric('Price')} BETWEEN 0 AND 5"""
RATING_DISTRIBUTION_SQL = f"""WITH {_apps_cte()} SELECT Category, (floor(Rating::DECIMAL(38,6) * 2) / 2)::DOUBLE AS Rating_Band,
  count(*)::BIGINT AS Apps FROM apps_clean GROUP BY 1, 2"""
APP_FEATURE_TABLE_SQL = f"""WITH {_linked_cte()}, per_app AS (
  SELECT App_id, count(*) AS n, {D.rounded_mean('Sentiment_Polarity')} AS Average_Polarity,
    {D.rounded_mean('Sentiment_Subjectivity')} AS Average_Subjectivity,
    count(*) FILTER (WHERE Sentiment = 'Positive') AS pos FROM reviews_linked GROUP BY App_id)
  SELECT a.App_id, a.App, a.Category, a.Rating, a.Installs, a.Reviews, {_TIER_SQL} AS Install_Tier,
    coalesce(p.n, 0)::BIGINT AS Review_Rows, p.Average_Polarity, p.Average_Subjectivity,
    p.pos / p.n AS Positive_Share
  FROM apps_clean a LEFT JOIN per_app p ON a.App_id = p.App_id"""
SENTIMENT_BY_INSTALL_TIER_SQL = f"""WITH {_linked_cte()}, tiered AS (
  SELECT l.*, {_TIER_SQL} AS Install_Tier FROM reviews_linked l JOIN apps_clean a USING (App_id))
  SELECT Install_Tier, count(DISTINCT App_id)::BIGINT AS Apps, count(*)::BIGINT AS Review_Rows,
    {D.rounded_mean('Sentiment_Polarity')} AS Average_Polarity,
    {D.rounded_mean('Sentiment_Subjectivity')} AS Average_Subjectivity FROM tiered GROUP BY Install_Tier"""
SENTIMENT_TREND_MONTHLY_SQL = f"""WITH {_apps_cte()}, firsts AS (
  SELECT {", ".join(REVIEW_COLUMNS)}, min(arrived_at) AS arrived FROM review_arrivals GROUP BY {", ".join(REVIEW_COLUMNS)}
), scored AS (
  SELECT {D.norm_name('app')} AS App, sentiment, date_trunc('month', arrived)::DATE AS Month,
    {D.sentiment_score('sentiment_polarity')} AS p, {D.sentiment_score('sentiment_subjectivity')} AS s FROM firsts)
  SELECT a.App_id, a.App, r.Month, count(*)::BIGINT AS Review_Rows,
    count(*) FILTER (WHERE r.sentiment = 'Positive') / count(*) AS Positive_Share
  FROM scored r JOIN apps_clean a ON r.App = a.App
  WHERE p IS NOT NULL AND NOT isnan(p) AND s IS NOT NULL AND NOT isnan(s) GROUP BY 1, 2, 3"""
CATEGORY_SENTIMENT_SHARE_SQL = f"""WITH {_linked_cte()}, pairs AS (
  SELECT a.Category, l.Sentiment, count(*)::BIGINT AS Review_Rows
  FROM reviews_linked l JOIN apps_clean a USING (App_id) GROUP BY 1, 2)
  SELECT Category, Sentiment, Review_Rows,
    Review_Rows / sum(Review_Rows) OVER (PARTITION BY Category) AS Share FROM pairs"""


def top_apps_per_category(apps: DataFrame, k: int = 10, salts: int = 32) -> DataFrame:
    """The ``k`` most-installed apps of each non-empty category, by installs then reviews.

    Ranked in two stages so that a category holding most apps never lands in
    one task: first the top ``k`` within each (category, id-hash salt) slice,
    then the top ``k`` among those at most ``k * salts`` candidates. Any row
    of the final top ``k`` is in the top ``k`` of its own slice, so the
    result is exact.
    """
    named = apps.where(F.col("Category").isNotNull() & (F.col("Category") != ""))
    order = [
        F.col("Installs").desc_nulls_last(),
        F.col("Reviews").desc_nulls_last(),
        F.col("App_id").asc(),
    ]
    salt = F.pmod(F.xxhash64("App_id"), F.lit(salts))
    slice_rank = F.row_number().over(Window.partitionBy("Category", salt).orderBy(*order))
    candidates = named.select(
        "Category", "App_id", "App", "Installs", "Reviews", slice_rank.alias("_slice_rank")
    ).where(F.col("_slice_rank") <= k)
    rank = F.row_number().over(Window.partitionBy("Category").orderBy(*order))
    ranked = candidates.select("Category", rank.cast("int").alias("Rank"), "App_id", "App", "Installs", "Reviews")
    return ranked.where(F.col("Rank") <= k)


def _kpi_cube_sql() -> str:
    from itertools import combinations

    def grouped(columns: tuple[str, ...]) -> str:
        shown = ", ".join(c if c in columns else f"NULL::VARCHAR AS {c}" for c in CUBE_COLUMNS)
        by = f"GROUP BY {', '.join(columns)}" if columns else "HAVING count(*) > 0"
        return f"SELECT '{','.join(columns)}' AS Grouped_By, {shown}, count(*)::BIGINT AS Total_Apps, {_TREND_SQL} FROM tiered {by}"

    sets = [columns for size in range(5) for columns in combinations(CUBE_COLUMNS, size)]
    return f"WITH {_apps_cte()}, tiered AS (SELECT *, {_TIER_SQL} AS Install_Tier FROM apps_clean)\n" + "\nUNION ALL ".join(map(grouped, sets))


KPI_CUBE_SQL = _kpi_cube_sql()
