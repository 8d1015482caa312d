"""The whole batch: raw landing, clean layer, marts and dashboard panels.

Each layer is built from the previous layer as stored, never from a cached
DataFrame, so every step starts from files on shared storage: a lost
executor costs at most the step it was running, and the lineage of one step
never reaches back to the sources. Every write replaces its table whole, so
a rerun, or a resumed run after a stop at any point, ends with the same
tables as one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import apps as A
from marketlens.operators import marts as M
from marketlens.operators import reports as R
from marketlens.operators import reviews as V
from marketlens.sources.landing import land
from marketlens.sources.store import TableStore

RAW_TABLES = ("apps_raw", "reviews_raw")
CLEAN_TABLES = ("apps_clean", "reviews_clean", "reviews_linked")
MART_TABLES = ("app_performance", "user_sentiment", "sentiment_distribution", "category_analysis", "market_trends")


def build_clean_layer(store: TableStore, listings: DataFrame, reviews: DataFrame) -> dict[str, DataFrame]:
    """Write the three clean tables; the linked table joins the two stored clean tables."""
    apps = store.replace(A.clean_apps(listings), "apps_clean")
    clean = store.replace(V.clean_reviews(reviews), "reviews_clean")
    linked = store.replace(V.link_reviews(clean, apps), "reviews_linked")
    return {"apps_clean": apps, "reviews_clean": clean, "reviews_linked": linked}


def build_marts(store: TableStore, apps: DataFrame, linked: DataFrame) -> dict[str, DataFrame]:
    """Write the five marts from the stored clean app and linked review tables."""
    return store.replace_all({
        "app_performance": M.app_performance(apps),
        "user_sentiment": M.user_sentiment(linked),
        "sentiment_distribution": M.sentiment_distribution(linked),
        "category_analysis": M.category_analysis(apps),
        "market_trends": M.market_trends(apps),
    })


def _counts(store: TableStore, names) -> DataFrame:
    out = None
    for name in names:
        one = store.read(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = one if out is None else out.unionByName(one)
    return out


def layered_load(store: TableStore, listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Land both sources, build the clean layer and the marts; (table_name, row_count) of all ten."""
    land(store, {"apps_raw": listings, "reviews_raw": reviews})
    clean = build_clean_layer(store, store.read("apps_raw"), store.read("reviews_raw"))
    build_marts(store, clean["apps_clean"], clean["reviews_linked"])
    return _counts(store, RAW_TABLES + CLEAN_TABLES + MART_TABLES)


# Dashboard panel name -> (mart it reads, panel function).
PANELS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "report_category_price_summary": ("app_performance", R.report_category_price_summary),
    "report_top_installed": ("app_performance", R.report_top_installed),
    "report_top_reviewed": ("app_performance", R.report_top_reviewed),
    "report_app_directory": ("app_performance", R.report_app_directory),
    "report_category_app_counts": ("category_analysis", R.report_category_app_counts),
    "report_category_ratings": ("category_analysis", R.report_category_ratings),
    "report_category_sizes": ("category_analysis", R.report_category_sizes),
    "report_category_prices": ("category_analysis", R.report_category_prices),
    "report_rating_trend": ("market_trends", R.report_rating_trend),
    "report_install_trend": ("market_trends", R.report_install_trend),
    "report_review_trend": ("market_trends", R.report_review_trend),
    "report_app_sentiments": ("sentiment_distribution", R.report_app_sentiments),
    "report_sentiment_share": ("sentiment_distribution", R.report_sentiment_share),
    "report_polarity_subjectivity": ("user_sentiment", R.report_polarity_subjectivity),
}


def dashboard_refresh(store: TableStore, listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rebuild the clean layer and marts, then write every panel under ``panels/``.

    Panels read the stored marts (each mart is scanned from Parquet, so the
    fourteen panel jobs never recompute the joins). Returns one row per panel:
    its name, the mart it reads and the rows it holds, in dashboard order.
    """
    clean = build_clean_layer(store, listings, reviews)
    marts = build_marts(store, clean["apps_clean"], clean["reviews_linked"])
    out = None
    for position, (panel, (mart, fn)) in enumerate(PANELS.items(), start=1):
        # A sorted panel is written as range-ordered part files, in order.
        store.replace(fn(marts[mart]), f"panels/{panel}")
        one = store.read(f"panels/{panel}").agg(F.count(F.lit(1)).cast("bigint").alias("Rows")).select(
            F.lit(position).alias("Position"), F.lit(panel).alias("Panel"), F.lit(mart).alias("Mart"), "Rows"
        )
        out = one if out is None else out.unionByName(one)
    return out


# ---- reference SQL (DuckDB) over the raw tables, stating the same results ----

def _layered_sql() -> str:
    from marketlens.operators import marts as sql_marts
    from marketlens.operators.apps import CLEAN_APPS_SQL
    from marketlens.operators.reviews import CLEAN_REVIEWS_SQL, LINK_REVIEWS_SQL

    defining = {
        "apps_raw": "SELECT * FROM app_listings",
        "reviews_raw": "SELECT * FROM user_reviews",
        "apps_clean": CLEAN_APPS_SQL,
        "reviews_clean": CLEAN_REVIEWS_SQL,
        "reviews_linked": LINK_REVIEWS_SQL,
        **{name: getattr(sql_marts, name.upper() + "_SQL") for name in MART_TABLES},
    }
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}))::BIGINT AS row_count"
        for name, sql in defining.items()
    )


LAYERED_LOAD_SQL = _layered_sql()


def _dashboard_sql() -> str:
    from marketlens.operators import reports as sql_reports

    return "\nUNION ALL ".join(
        f"SELECT {position} AS Position, '{panel}' AS Panel, '{mart}' AS Mart, "
        f"(SELECT count(*) FROM ({getattr(sql_reports, panel.upper() + '_SQL')}))::BIGINT AS Rows"
        for position, (panel, (mart, _)) in enumerate(PANELS.items(), start=1)
    )


DASHBOARD_REFRESH_SQL = _dashboard_sql()
