"""Monthly history trends: month buckets, two-month rolling totals and growth.

History holds many increments per app and day. Everything is first reduced
to one row per (app, month) by a partial aggregate, so the per-app windows
that follow see at most one row per observed month, whatever the raw volume
of a hot app.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import normalize_name
from marketlens.sources.tables import HISTORY_COLUMNS


def month_label(c: Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(c, "yyyy-MM")


def month_bucket(history: DataFrame) -> DataFrame:
    """Every history row with its calendar month as ``MonthYear`` text."""
    return history.select(*HISTORY_COLUMNS, month_label(F.col("last_updated")).alias("MonthYear"))


def monthly_totals(history: DataFrame) -> DataFrame:
    """Distinct history rows summed per (normalised name, month); NULL when all terms are NULL."""
    distinct = history.select(*HISTORY_COLUMNS).dropDuplicates(HISTORY_COLUMNS)
    return distinct.groupBy(
        normalize_name(F.col("app")).alias("App"),
        month_label(F.col("last_updated")).alias("MonthYear"),
    ).agg(F.sum("installs").alias("_installs"), F.sum("reviews").alias("_reviews"))


def rolling_monthly_totals(history: DataFrame, window_rows: int = 2) -> DataFrame:
    """Per app and observed month: totals over this and the previous ``window_rows - 1`` observed months.

    NULL terms are skipped and a window of only NULLs gives NULL;
    ``window_rows=1`` gives each month's own totals.
    """
    months = monthly_totals(history)
    frame = Window.partitionBy("App").orderBy("MonthYear").rowsBetween(-(window_rows - 1), 0)
    return months.select(
        "App",
        "MonthYear",
        F.sum("_installs").over(frame).cast("bigint").alias("Monthly_Installs"),
        F.sum("_reviews").over(frame).cast("bigint").alias("Monthly_Reviews"),
    )


def _growth(current: Column, previous: Column) -> Column:
    return F.when(
        current.isNotNull() & previous.isNotNull() & (previous != 0),
        (current - previous).cast("double") / previous.cast("double"),
    )


def growth_rates(rolling: DataFrame) -> DataFrame:
    """Relative change of the two-month totals against the previous observed month."""
    with_growth = _with_growth(rolling)
    return with_growth.select("App", "MonthYear", "Install_Growth", "Review_Growth")


def _with_growth(rolling: DataFrame) -> DataFrame:
    by_app = Window.partitionBy("App").orderBy("MonthYear")
    return rolling.select(
        "App",
        "MonthYear",
        "Monthly_Installs",
        "Monthly_Reviews",
        _growth(F.col("Monthly_Installs"), F.lag("Monthly_Installs").over(by_app)).alias("Install_Growth"),
        _growth(F.col("Monthly_Reviews"), F.lag("Monthly_Reviews").over(by_app)).alias("Review_Growth"),
    )


def trending_apps_all_months(history: DataFrame, window_rows: int = 2) -> DataFrame:
    """Rolling totals (two months by default) and their growth for every app and observed month."""
    return _with_growth(rolling_monthly_totals(history, window_rows))


def trending_apps(history: DataFrame, month: str = "2018-06", window_rows: int = 2) -> DataFrame:
    """Apps with history in ``month`` ranked by install growth, then review growth (NULLs last)."""
    # Later months cannot change a month's growth, so they are pruned at the scan.
    month_end = F.add_months(F.to_date(F.lit(month + "-01")), 1)
    earlier = history.where(F.col("last_updated") < month_end)
    growth = trending_apps_all_months(earlier, window_rows).where(F.col("MonthYear") == month)
    return growth.select("App", "Install_Growth", "Review_Growth", "MonthYear").orderBy(
        F.col("Install_Growth").desc_nulls_last(),
        F.col("Review_Growth").desc_nulls_last(),
        F.col("App").asc(),
    )


def new_apps_by_month(history: DataFrame) -> DataFrame:
    """Number of apps whose first history row falls in each month."""
    first = history.groupBy(normalize_name(F.col("app")).alias("App")).agg(
        F.min("last_updated").alias("_first")
    )
    return first.groupBy(month_label(F.col("_first")).alias("MonthYear")).agg(
        F.count(F.lit(1)).alias("New_Apps")
    )


def history_late_arrivals(history: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Per month of ``last_updated``: rows delivered, rows delivered late and the late share.

    A row is late when loaded after its month closed: after the first
    instant of the next month plus ``lateness_days``. The share shows how
    much history an event-time allowance of that size would drop.
    """
    month = F.trunc(F.col("last_updated"), "month")
    deadline = F.to_timestamp(F.add_months(month, 1)) + F.make_dt_interval(F.lit(lateness_days))
    late = F.col("loaded_at") > deadline
    grouped = history.groupBy(month.alias("Month")).agg(
        F.count(F.lit(1)).alias("Rows"), F.count(F.when(late, 1)).alias("Late_Rows")
    )
    return grouped.select("Month", "Rows", "Late_Rows", (F.col("Late_Rows") / F.col("Rows")).alias("Late_Share"))


def name_categories(apps: DataFrame) -> DataFrame:
    """One category per normalised app name: that of the name's smallest ``App_id``."""
    best = apps.groupBy("App").agg(F.min(F.struct("App_id", "Category")).alias("_first"))
    return best.select("App", F.col("_first.Category").alias("Category"))


def category_install_growth(history: DataFrame, apps: DataFrame) -> DataFrame:
    """Per listing category and observed month: installs gained and growth on the previous month.

    History is first summed per (name, month), so the join to the one-row-
    per-name category table moves one row per app and month whatever the
    raw volume; names without a listing drop out. Growth is (this month -
    previous observed month) / previous, NULL without a previous month or
    when it is 0 or NULL.
    """
    months = monthly_totals(history)
    joined = months.join(name_categories(apps), "App", "inner")
    per_category = joined.groupBy("Category", "MonthYear").agg(F.sum("_installs").alias("Installs"))
    by_category = Window.partitionBy("Category").orderBy("MonthYear")
    return per_category.select(
        "Category", "MonthYear", "Installs",
        _growth(F.col("Installs"), F.lag("Installs").over(by_category)).alias("Install_Growth"),
    )


# ---- reference SQL (DuckDB) over the raw tables, stating the same results ----

_MONTHLY_CTE = """distinct_history AS (SELECT DISTINCT app, last_updated, installs, reviews, loaded_at FROM app_history),
months AS (
  SELECT trim(lower(app), ' ') AS App, strftime(last_updated, '%Y-%m') AS MonthYear,
    sum(installs)::BIGINT AS i, sum(reviews)::BIGINT AS r FROM distinct_history GROUP BY 1, 2
), rolling AS (
  SELECT App, MonthYear,
    CASE WHEN i IS NULL AND lag(i) OVER w IS NULL THEN NULL ELSE coalesce(i, 0) + coalesce(lag(i) OVER w, 0) END
      ::BIGINT AS Monthly_Installs,
    CASE WHEN r IS NULL AND lag(r) OVER w IS NULL THEN NULL ELSE coalesce(r, 0) + coalesce(lag(r) OVER w, 0) END
      ::BIGINT AS Monthly_Reviews
  FROM months WINDOW w AS (PARTITION BY App ORDER BY MonthYear)
), growth AS (
  SELECT App, MonthYear, Monthly_Installs, Monthly_Reviews,
    CASE WHEN lag(Monthly_Installs) OVER w <> 0 THEN
      (Monthly_Installs - lag(Monthly_Installs) OVER w)::DOUBLE / lag(Monthly_Installs) OVER w END AS Install_Growth,
    CASE WHEN lag(Monthly_Reviews) OVER w <> 0 THEN
      (Monthly_Reviews - lag(Monthly_Reviews) OVER w)::DOUBLE / lag(Monthly_Reviews) OVER w END AS Review_Growth
  FROM rolling WINDOW w AS (PARTITION BY App ORDER BY MonthYear)
)"""

MONTH_BUCKET_SQL = "SELECT *, strftime(last_updated, '%Y-%m') AS MonthYear FROM app_history"
ROLLING_MONTHLY_TOTALS_SQL = f"WITH {_MONTHLY_CTE} SELECT * FROM rolling"
GROWTH_RATES_SQL = f"WITH {_MONTHLY_CTE} SELECT App, MonthYear, Install_Growth, Review_Growth FROM growth"
TRENDING_APPS_ALL_MONTHS_SQL = f"WITH {_MONTHLY_CTE} SELECT * FROM growth"
TRENDING_APPS_SQL = f"""WITH {_MONTHLY_CTE} SELECT App, Install_Growth, Review_Growth, MonthYear FROM growth
  WHERE MonthYear = '2018-06' ORDER BY Install_Growth DESC NULLS LAST, Review_Growth DESC NULLS LAST, App"""
NEW_APPS_BY_MONTH_SQL = """SELECT strftime(first, '%Y-%m') AS MonthYear, count(*)::BIGINT AS New_Apps
  FROM (SELECT trim(lower(app), ' ') AS App, min(last_updated) AS first FROM app_history GROUP BY 1) GROUP BY 1"""

HISTORY_LATE_ARRIVALS_SQL = """SELECT date_trunc('month', last_updated)::DATE AS Month, count(*)::BIGINT AS Rows,
  count(*) FILTER (WHERE loaded_at::TIMESTAMP > (date_trunc('month', last_updated) + INTERVAL 1 MONTH)::TIMESTAMP
    + INTERVAL 30 DAY)::BIGINT AS Late_Rows,
  count(*) FILTER (WHERE loaded_at::TIMESTAMP > (date_trunc('month', last_updated) + INTERVAL 1 MONTH)::TIMESTAMP
    + INTERVAL 30 DAY) / count(*) AS Late_Share
FROM app_history GROUP BY 1"""


def _category_growth_sql() -> str:
    from marketlens.operators.apps import APPS_CLEAN_CTE

    return f"""WITH {APPS_CLEAN_CTE}, {_MONTHLY_CTE}, name_category AS (
  SELECT App, arg_min_null(Category, App_id) AS Category FROM apps_clean GROUP BY App
), per_category AS (
  SELECT c.Category, m.MonthYear, sum(m.i)::BIGINT AS Installs FROM months m JOIN name_category c USING (App)
  GROUP BY 1, 2
)
SELECT Category, MonthYear, Installs,
  CASE WHEN lag(Installs) OVER w <> 0 THEN (Installs - lag(Installs) OVER w)::DOUBLE / lag(Installs) OVER w END
    AS Install_Growth
FROM per_category WINDOW w AS (PARTITION BY Category ORDER BY MonthYear)"""


CATEGORY_INSTALL_GROWTH_SQL = _category_growth_sql()
