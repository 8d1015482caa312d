"""Dashboard panels: each takes a mart and returns the panel's rows.

Column names are the panel labels with underscores for spaces. Sorted
panels follow the dashboards' database: text sorts in byte order and
descending numeric sorts put NULL first; ties are broken by the group key or
id so results are reproducible. Top-k panels keep ``orderBy`` next to
``limit`` so Spark plans a per-partition top-k (``TakeOrderedAndProject``)
rather than a full sort.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import duckdb_sql as D
from marketlens.functions import dollar_fixed, dollar_trimmed, install_label, size_label


def report_category_price_summary(performance: DataFrame, nulls_last: bool = False) -> DataFrame:
    """Per non-empty category: ``$`` mean price with two decimals and app count, by label descending.

    A price counts as 0 when it is ``'0'`` or NULL; otherwise its text after
    the first character is read as a decimal rounded to cents (junk is NULL).
    """
    price = F.when(F.col("Price").isNull() | (F.col("Price") == "0"), F.lit(0).cast("decimal(38,18)")).otherwise(
        F.round(F.substring(F.col("Price"), 2, 1 << 30).try_cast("decimal(38,18)"), 2)
    )
    named = performance.where(F.col("Category").isNotNull() & (F.col("Category") != ""))
    grouped = named.groupBy("Category").agg(
        F.round(F.avg(price), 2).alias("_mean"),
        F.count("App").alias("Total_applications"),
    )
    return grouped.select(
        "Category", dollar_fixed(F.col("_mean")).alias("Average_Price"), "Total_applications"
    ).orderBy(F.col("Average_Price").desc(), F.col("Category").asc())


def _ranked(df: DataFrame, column: str, nulls_last: bool):
    c = F.col(column)
    return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()


def report_top_installed(performance: DataFrame, k: int = 50, nulls_last: bool = False) -> DataFrame:
    """The ``k`` apps with the most installs, with a short install label."""
    top = performance.orderBy(_ranked(performance, "Total_Installs", nulls_last), F.col("App_id").asc()).limit(k)
    return top.select(
        F.col("App").alias("Application_Name"),
        install_label(F.col("Total_Installs")).alias("Total_Installs"),
        "Total_Reviews",
    )


def report_top_reviewed(performance: DataFrame, k: int = 5, nulls_last: bool = False) -> DataFrame:
    """The ``k`` apps with the most reviews, with the short install label."""
    top = performance.orderBy(_ranked(performance, "Total_Reviews", nulls_last), F.col("App_id").asc()).limit(k)
    return top.select("App", install_label(F.col("Total_Installs")).alias("Total_Installs"), "Total_Reviews")


def _named(categories: DataFrame) -> DataFrame:
    return categories.where(F.col("Category").isNotNull())


def report_category_app_counts(categories: DataFrame) -> DataFrame:
    """App count per non-NULL category, largest first."""
    return _named(categories).select("Category", F.col("Total_Apps").alias("Total_Application")).orderBy(
        F.col("Total_Application").desc_nulls_first(), F.col("Category").asc()
    )


def report_category_ratings(categories: DataFrame, nulls_last: bool = False) -> DataFrame:
    """Mean rating per non-NULL category, highest first (NULL first unless ``nulls_last``)."""
    return _named(categories).select("Category", "Average_Rating").orderBy(
        _ranked(categories, "Average_Rating", nulls_last), F.col("Category").asc()
    )


def report_category_sizes(categories: DataFrame, nulls_last: bool = False) -> DataFrame:
    """Mean size per category as ``4.3Mb`` / ``12.0Kb`` / ``900b``, by numeric size descending."""
    return _named(categories).orderBy(_ranked(categories, "Average_Size", nulls_last), F.col("Category").asc()).select(
        "Category", size_label(F.col("Average_Size")).alias("Average_Size")
    )


def report_category_prices(categories: DataFrame, numeric_sort: bool = False) -> DataFrame:
    """Mean price per category as ``$9`` / ``$1.5``, sorted by the label text descending."""
    labelled = _named(categories).select(
        "Category", dollar_trimmed(F.col("Average_Price")).alias("Average_Price"), F.col("Average_Price").alias("_n")
    )
    key = F.col("_n").desc_nulls_first() if numeric_sort else F.col("Average_Price").desc()
    return labelled.orderBy(key, F.col("Category").asc()).drop("_n")


def _series(trends: DataFrame, column: str, start, end) -> DataFrame:
    out = trends.select(F.col("Last_updated").alias("Last_Updated"), column)
    if start is not None or end is not None:
        lo = _as_date(start) if start is not None else None
        hi = _as_date(end) if end is not None else None
        cond = F.col("Last_Updated").isNotNull()
        if lo is not None:
            cond = cond & (F.col("Last_Updated") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("Last_Updated") <= F.lit(hi))
        out = out.where(cond)
    return out


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def report_rating_trend(trends: DataFrame, start=None, end=None) -> DataFrame:
    """Daily mean-rating series, optionally limited to [start, end]."""
    return _series(trends, "Average_Rating", start, end)


def report_install_trend(trends: DataFrame, start=None, end=None) -> DataFrame:
    """Daily total-installs series, optionally limited to [start, end]."""
    return _series(trends, "Total_Installs", start, end)


def report_review_trend(trends: DataFrame, start=None, end=None) -> DataFrame:
    """Daily total-reviews series, optionally limited to [start, end]."""
    return _series(trends, "Total_Reviews", start, end)


def report_app_sentiments(distribution: DataFrame) -> DataFrame:
    """Every (app, label) count, most frequent first; the label itself fills the 'average' column."""
    return distribution.select(
        F.col("App").alias("Application_Name"),
        F.col("Sentiment").alias("Average_Sentiment"),
        F.col("Total_Sentiment").alias("Total_Sentiments"),
    ).orderBy(F.col("Total_Sentiments").desc(), F.col("Application_Name").asc(), F.col("Average_Sentiment").asc())


def report_app_directory(performance: DataFrame) -> DataFrame:
    """App id to name lookup."""
    return performance.select(F.col("App_id").alias("Application_id"), F.col("App").alias("Application_name"))


def report_sentiment_share(distribution: DataFrame, weighted: bool = False) -> DataFrame:
    """Per label, the number of app names having it (``weighted=True`` sums the review counts)."""
    measure = F.sum("Total_Sentiment") if weighted else F.count(F.lit(1))
    return distribution.groupBy("Sentiment").agg(measure.cast("bigint").alias("Total_Sentiment_Distribution"))


def report_polarity_subjectivity(sentiment: DataFrame, k: int = 50) -> DataFrame:
    """Mean scores of up to ``k`` apps (the lowest ids, for reproducibility)."""
    return sentiment.orderBy("App_id").limit(k).select(
        F.col("App_id").alias("Application_Id"), "Average_Polarity", "Average_Subjectivity"
    )



# ---- reference SQL (DuckDB) over the raw tables, stating the same results ----

def _mart(name: str) -> str:
    from marketlens.operators import marts

    return f"WITH {name.lower()} AS ({getattr(marts, name + '_SQL')})"


def _trimmed(x: str) -> str:
    """Shortest decimal text of a double without trailing fractional zeros."""
    text = f"({x})::VARCHAR"
    return f"(CASE WHEN contains({text}, '.') THEN rtrim(rtrim({text}, '0'), '.') ELSE {text} END)"


def _install_label(x: str) -> str:
    return f"""CASE WHEN {x} >= 1000000000 THEN ({x} // 1000000000)::VARCHAR || 'B+'
  WHEN {x} >= 1000000 THEN ({x} // 1000000)::VARCHAR || 'M+'
  WHEN {x} >= 1000 THEN ({x} // 1000)::VARCHAR || 'k+' ELSE {x}::VARCHAR END"""


_PRICE_SQL = """CASE WHEN Price IS NULL OR Price = '0' THEN 0
  ELSE round(TRY_CAST(substr(Price, 2) AS DECIMAL(38,18)), 2) END"""

REPORT_CATEGORY_PRICE_SUMMARY_SQL = f"""{_mart('APP_PERFORMANCE')}
  SELECT Category, '$' || coalesce(({D.rounded_mean(_PRICE_SQL)})::DECIMAL(38,2)::VARCHAR, '') AS Average_Price,
    count(App)::BIGINT AS Total_applications
  FROM app_performance WHERE Category IS NOT NULL AND Category <> '' GROUP BY Category
  ORDER BY Average_Price DESC, Category"""
REPORT_TOP_INSTALLED_SQL = f"""{_mart('APP_PERFORMANCE')}
  SELECT App AS Application_Name, {_install_label('Total_Installs')} AS Total_Installs, Total_Reviews
  FROM app_performance ORDER BY app_performance.Total_Installs DESC NULLS FIRST, App_id LIMIT 50"""
REPORT_TOP_REVIEWED_SQL = f"""{_mart('APP_PERFORMANCE')}
  SELECT App, {_install_label('Total_Installs')} AS Total_Installs, Total_Reviews
  FROM app_performance ORDER BY Total_Reviews DESC NULLS FIRST, App_id LIMIT 5"""
REPORT_CATEGORY_APP_COUNTS_SQL = f"""{_mart('CATEGORY_ANALYSIS')}
  SELECT Category, Total_Apps AS Total_Application FROM category_analysis WHERE Category IS NOT NULL
  ORDER BY Total_Apps DESC, Category"""
REPORT_CATEGORY_RATINGS_SQL = f"""{_mart('CATEGORY_ANALYSIS')}
  SELECT Category, Average_Rating FROM category_analysis WHERE Category IS NOT NULL
  ORDER BY Average_Rating DESC NULLS FIRST, Category"""
REPORT_CATEGORY_SIZES_SQL = f"""{_mart('CATEGORY_ANALYSIS')}
  SELECT Category, CASE WHEN Average_Size >= 1000000
      THEN round(Average_Size::DECIMAL(38,18) / 1000000, 1)::DECIMAL(38,1)::VARCHAR || 'Mb'
    WHEN Average_Size >= 1000 THEN round(Average_Size::DECIMAL(38,18) / 1000, 1)::DECIMAL(38,1)::VARCHAR || 'Kb'
    WHEN Average_Size IS NOT NULL THEN {_trimmed('Average_Size')} || 'b' END AS Average_Size
  FROM category_analysis WHERE Category IS NOT NULL
  ORDER BY category_analysis.Average_Size DESC NULLS FIRST, Category"""
REPORT_CATEGORY_PRICES_SQL = f"""{_mart('CATEGORY_ANALYSIS')}
  SELECT Category, '$' || coalesce({_trimmed('Average_Price')}, '') AS Average_Price
  FROM category_analysis WHERE Category IS NOT NULL ORDER BY 2 DESC, Category"""
REPORT_RATING_TREND_SQL = f"{_mart('MARKET_TRENDS')} SELECT Last_updated AS Last_Updated, Average_Rating FROM market_trends"
REPORT_INSTALL_TREND_SQL = f"{_mart('MARKET_TRENDS')} SELECT Last_updated AS Last_Updated, Total_Installs FROM market_trends"
REPORT_REVIEW_TREND_SQL = f"{_mart('MARKET_TRENDS')} SELECT Last_updated AS Last_Updated, Total_Reviews FROM market_trends"
REPORT_APP_SENTIMENTS_SQL = f"""{_mart('SENTIMENT_DISTRIBUTION')}
  SELECT App AS Application_Name, Sentiment AS Average_Sentiment, Total_Sentiment AS Total_Sentiments
  FROM sentiment_distribution ORDER BY Total_Sentiment DESC, App NULLS FIRST, Sentiment NULLS FIRST"""
REPORT_APP_DIRECTORY_SQL = f"""{_mart('APP_PERFORMANCE')}
  SELECT App_id AS Application_id, App AS Application_name FROM app_performance"""
REPORT_SENTIMENT_SHARE_SQL = f"""{_mart('SENTIMENT_DISTRIBUTION')}
  SELECT Sentiment, count(*)::BIGINT AS Total_Sentiment_Distribution FROM sentiment_distribution GROUP BY Sentiment"""
REPORT_POLARITY_SUBJECTIVITY_SQL = f"""{_mart('USER_SENTIMENT')}
  SELECT App_id AS Application_Id, Average_Polarity, Average_Subjectivity FROM user_sentiment
  ORDER BY App_id LIMIT 50"""
