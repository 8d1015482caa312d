"""Runnable jobs: each takes a SparkSession and a source folder and returns a DataFrame.

A source folder holds the raw tables ``app_listings``, ``user_reviews``,
``app_history`` and ``listing_updates`` as Parquet. Jobs whose purpose is to
produce a table (the clean layer, the marts, merged listings...) write it to
the folder's :class:`~marketlens.sources.store.TableStore` and return the
table read back; the others return their result lazily.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import approx as X
from marketlens.operators import apps as A
from marketlens.operators import clusters as C
from marketlens.operators import feedback as B
from marketlens.operators import forecast
from marketlens.operators import levels
from marketlens.operators import marts as M
from marketlens.operators import merge as G
from marketlens.operators import quality as Q
from marketlens.operators import repair
from marketlens.operators import reports as R
from marketlens.operators import reviews as V
from marketlens.operators import trends as T
from marketlens.operators import versions as S
from marketlens.plans import monthly
from marketlens.plans import pipeline as P
from marketlens.sources import jdbc, landing, tables
from marketlens.sources.store import TableStore


def _store(spark: SparkSession, data_dir: str) -> TableStore:
    """The table store of a source folder, under the session's shared folder."""
    return TableStore.for_source(spark, data_dir)


# ---- building blocks shared by several jobs (lazy, nothing written) ----

def built_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """clean_apps over the folder's listings (ids assigned, not written)."""
    return A.clean_apps(tables.listings(spark, data_dir))


def built_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """clean_reviews over the folder's raw reviews (not written)."""
    return V.clean_reviews(tables.reviews(spark, data_dir))


def built_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean app rows without ids, for jobs that don't show them (not written)."""
    return A.app_values(tables.listings(spark, data_dir))


def built_linked(spark: SparkSession, data_dir: str, apps: DataFrame | None = None) -> DataFrame:
    """link_reviews over the folder's reviews and apps (not written)."""
    return V.link_reviews(built_reviews(spark, data_dir), apps if apps is not None else built_apps(spark, data_dir))


def built_sums(spark: SparkSession, data_dir: str, apps: DataFrame | None = None) -> DataFrame:
    """Linked reviews summed per app id, name and label (not written)."""
    return V.linked_sums(built_reviews(spark, data_dir), apps if apps is not None else built_apps(spark, data_dir))


def built_name_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked reviews summed per name and label, without numbering the apps (not written)."""
    return V.named_sums(built_reviews(spark, data_dir), built_values(spark, data_dir))


# ---- clean layer ----

def clean_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write ``apps_clean``."""
    return _store(spark, data_dir).replace(built_apps(spark, data_dir), "apps_clean")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write ``reviews_clean``."""
    return _store(spark, data_dir).replace(built_reviews(spark, data_dir), "reviews_clean")


def link_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write ``reviews_linked``."""
    return _store(spark, data_dir).replace(built_linked(spark, data_dir), "reviews_linked")


def parse_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's review count text with its whole-number value."""
    return A.parse_review_counts(tables.listings(spark, data_dir))


def parse_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's size text with its value in bytes."""
    return A.parse_sizes(tables.listings(spark, data_dir))


def parse_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's install bucket with its whole-number value."""
    return A.parse_installs(tables.listings(spark, data_dir))


def parse_update_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's last-updated text with its date."""
    return A.parse_update_dates(tables.listings(spark, data_dir))


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price text with its numeric value."""
    return A.parse_prices(tables.listings(spark, data_dir))


def dedup_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw listing per raw app name, the preferred scrape kept."""
    return A.dedup_apps(tables.listings(spark, data_dir))


def assign_app_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 1..n for the deduplicated listings, in byte order of raw name."""
    return A.assign_app_id(A.dedup_apps(tables.listings(spark, data_dir))).select("App_id", "app")


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated listings with ids under the clean column names, values still text."""
    return A.standardize_columns(A.assign_app_id(A.dedup_apps(tables.listings(spark, data_dir))))


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews without exact repeats."""
    return V.dedup_reviews(tables.reviews(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews with normalised names and stripped text."""
    return V.normalize_text(tables.reviews(spark, data_dir))


def round_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw score texts with their typed, rounded values."""
    return V.round_sentiment_scores(tables.reviews(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews whose two scores are both present."""
    return V.drop_missing(built_reviews(spark, data_dir))


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews flagged where a score lies outside its range."""
    return V.flag_outliers(built_reviews(spark, data_dir))


def unmatched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan review names; written as ``unmatched_reviews`` for follow-up."""
    result = V.unmatched_reviews(built_reviews(spark, data_dir), built_values(spark, data_dir))
    return _store(spark, data_dir).replace(result, "unmatched_reviews")


def install_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean app with its low, medium or high install tier."""
    return A.install_tiers(built_apps(spark, data_dir))


def filter_category_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean apps in the default categories and price range."""
    return A.filter_category_price(built_apps(spark, data_dir))


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised names kept under several ids, with their raw spellings."""
    return A.name_variant_groups(A.assign_app_id(A.dedup_apps(tables.listings(spark, data_dir))))


# ---- marts ----

def app_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the per-app performance mart."""
    return _store(spark, data_dir).replace(M.app_performance(built_apps(spark, data_dir)), "app_performance")


def user_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the per-app sentiment mart."""
    return _store(spark, data_dir).replace(M.user_sentiment(built_sums(spark, data_dir)), "user_sentiment")


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write linked-review counts per app name and label."""
    result = M.sentiment_distribution(built_name_sums(spark, data_dir))
    return _store(spark, data_dir).replace(result, "sentiment_distribution")


def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the per-category mart (the flagship query)."""
    result = M.category_analysis(built_values(spark, data_dir))
    return _store(spark, data_dir).replace(result, "category_analysis")


def market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the per-day market trends mart."""
    return _store(spark, data_dir).replace(M.market_trends(built_values(spark, data_dir)), "market_trends")


def market_trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market trends per calendar month of last update."""
    return M.market_trends_monthly(built_values(spark, data_dir))


def category_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total reviews per category."""
    return M.category_review_totals(built_values(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures over all clean apps."""
    return M.overview_kpis(built_values(spark, data_dir))


def filtered_overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over the apps passing the default category and price filter."""
    return M.overview_kpis(A.filter_category_price(built_values(spark, data_dir)))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps per category and half-point rating band."""
    return M.rating_distribution(built_values(spark, data_dir))


def app_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write one feature row per clean app (``app_features``)."""
    apps = built_apps(spark, data_dir)
    result = M.app_feature_table(apps, built_sums(spark, data_dir, apps))
    return _store(spark, data_dir).replace(result, "app_features")


def sentiment_by_install_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review sentiment per install tier, over linked rows."""
    apps = built_apps(spark, data_dir)
    return M.sentiment_by_install_tier(apps, built_sums(spark, data_dir, apps))


def category_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked reviews per category and label with their share of the category."""
    apps = built_apps(spark, data_dir)
    return M.category_sentiment_share(apps, built_sums(spark, data_dir, apps))


def sentiment_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked reviews and their positive share per app and month of arrival."""
    return M.sentiment_trend_monthly(tables.review_arrivals(spark, data_dir), built_apps(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures for every combination of dashboard filters; written as ``kpi_cube``."""
    return _store(spark, data_dir).replace(M.kpi_cube(built_values(spark, data_dir)), "kpi_cube")


# ---- listings over time, and what reviews say about them ----

def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each listing stayed the same; written as ``listing_versions``."""
    result = S.listing_versions(tables.listings(spark, data_dir), tables.listing_updates(spark, data_dir))
    return _store(spark, data_dir).replace(result, "listing_versions")


def reviews_at_listing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving reviews with the listing as it stood that day."""
    return S.reviews_at_listing_state(
        tables.review_arrivals(spark, data_dir), tables.listings(spark, data_dir), tables.listing_updates(spark, data_dir)
    )


def update_sentiment_effect(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Review sentiment just before and just after each app update."""
    return B.update_sentiment_effect(
        tables.review_arrivals(spark, data_dir), tables.listings(spark, data_dir), tables.listing_updates(spark, data_dir), days
    )


def complaint_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The words that most set each category's negative reviews apart."""
    return B.complaint_terms(built_reviews(spark, data_dir), built_values(spark, data_dir), k)


def rating_sentiment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps whose store rating is out of line with their reviews."""
    apps = built_apps(spark, data_dir)
    return B.rating_sentiment_gap(M.app_feature_table(apps, built_sums(spark, data_dir, apps)))


# ---- history trends ----

def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with their ``yyyy-MM`` month."""
    return T.month_bucket(tables.history(spark, data_dir))


def rolling_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-month rolling install and review totals per app and observed month."""
    return T.rolling_monthly_totals(tables.history(spark, data_dir))


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of the two-month totals on the previous observed month."""
    return T.growth_rates(T.rolling_monthly_totals(tables.history(spark, data_dir)))


def trending_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps ranked by growth in June 2018; written as ``trending_apps``."""
    result = T.trending_apps(tables.history(spark, data_dir))
    written = _store(spark, data_dir).replace(result, "trending_apps")
    return written.orderBy(
        written["Install_Growth"].desc_nulls_last(), written["Review_Growth"].desc_nulls_last(), written["App"]
    )


def trending_apps_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling totals and growth for every app and observed month."""
    return T.trending_apps_all_months(tables.history(spark, data_dir))


def new_apps_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps counted by the month of their first history row."""
    return T.new_apps_by_month(tables.history(spark, data_dir))


def history_late_arrivals(spark: SparkSession, data_dir: str, lateness_days: int = 30) -> DataFrame:
    """Per month, history rows delivered after the lateness allowance and their share."""
    return T.history_late_arrivals(tables.history(spark, data_dir), lateness_days)


def category_install_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installs gained per category and month, with growth on the previous month."""
    return T.category_install_growth(tables.history(spark, data_dir), built_apps(spark, data_dir))


def install_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installs per category forecast for the last three months and the next three; the series is stored."""
    series = forecast.category_months(tables.history(spark, data_dir), built_apps(spark, data_dir))
    return forecast.install_forecast(_store(spark, data_dir).replace(series, "category_months"))


def install_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which an app's installs moved to a lasting new level."""
    return levels.install_level_shifts(tables.history(spark, data_dir))


def trend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published version of the monthly app totals; stored with a folder per publication."""
    result = levels.trend_restatements(tables.history(spark, data_dir))
    return _store(spark, data_dir).replace(result, "trend_restatements", ["Published"]).select(*result.columns)


# ---- dashboard panels ----

def _performance(spark, data_dir):
    """The performance mart, built lazily for the panels."""
    return M.app_performance(built_apps(spark, data_dir))


def _categories(spark, data_dir):
    """The category mart, built lazily for the panels."""
    return M.category_analysis(built_values(spark, data_dir))


def _trends(spark, data_dir):
    """The market trends mart, built lazily for the panels."""
    return M.market_trends(built_values(spark, data_dir))


def report_category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: dollar mean price and app count per named category."""
    return R.report_category_price_summary(built_values(spark, data_dir))


def report_top_installed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: the 50 most-installed apps."""
    return R.report_top_installed(_performance(spark, data_dir))


def report_top_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: the five most-reviewed apps."""
    return R.report_top_reviewed(_performance(spark, data_dir))


def report_category_app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: app count per category."""
    return R.report_category_app_counts(_categories(spark, data_dir))


def report_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: mean rating per category."""
    return R.report_category_ratings(_categories(spark, data_dir))


def report_category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: mean size label per category."""
    return R.report_category_sizes(_categories(spark, data_dir))


def report_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: mean price label per category."""
    return R.report_category_prices(_categories(spark, data_dir))


def report_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: daily mean-rating series."""
    return R.report_rating_trend(_trends(spark, data_dir))


def report_install_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: daily total-installs series."""
    return R.report_install_trend(_trends(spark, data_dir))


def report_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: daily total-reviews series."""
    return R.report_review_trend(_trends(spark, data_dir))


def report_app_sentiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: every app name and label with its review count."""
    return R.report_app_sentiments(M.sentiment_distribution(built_name_sums(spark, data_dir)))


def report_app_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: app id to name lookup."""
    return R.report_app_directory(_performance(spark, data_dir))


def report_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: app names per sentiment label."""
    return R.report_sentiment_share(M.sentiment_distribution(built_name_sums(spark, data_dir)))


def report_polarity_subjectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel: mean scores of up to fifty apps."""
    return R.report_polarity_subjectivity(M.user_sentiment(built_sums(spark, data_dir)))


def top_apps_per_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-installed clean apps of each named category."""
    return M.top_apps_per_category(built_apps(spark, data_dir), k)


# ---- whole-batch plans ----

def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land app_listings and user_reviews unchanged as ``apps_raw`` and ``reviews_raw``."""
    return landing.land(
        _store(spark, data_dir),
        {"apps_raw": tables.listings(spark, data_dir), "reviews_raw": tables.reviews(spark, data_dir)},
    )


def layered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten tables (raw, clean, marts) and return their stored row counts."""
    return P.layered_load(_store(spark, data_dir), tables.listings(spark, data_dir), tables.reviews(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the marts and write all fourteen dashboard panels; one row per panel."""
    return P.dashboard_refresh(_store(spark, data_dir), tables.listings(spark, data_dir), tables.reviews(spark, data_dir))


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch month by month over the folder's deliveries; one row per delivery and category.

    Each run starts a store of its own under ``monthly/``. A review belongs to
    the first delivery whose month ends after its arrival.
    """
    store = _store(spark, data_dir).child(f"monthly/{uuid.uuid4().hex}")
    updates, arrivals = tables.listing_updates(spark, data_dir), tables.review_arrivals(spark, data_dir)
    monthly.start(store, built_apps(spark, data_dir), tables.reviews(spark, data_dir))
    seen = F.lit(True)
    for (batch_date,) in updates.select("batch_date").distinct().orderBy("batch_date").collect():
        due = F.col("arrived_at") < F.add_months(F.trunc(F.lit(batch_date), "month"), 1).cast("timestamp_ntz")
        monthly.refresh(store, batch_date, updates.where(F.col("batch_date") == F.lit(batch_date)), arrivals.where(due & seen))
        seen = ~due
    return monthly.snapshots(store)


# ---- sinks ----

def typed_table_load(spark: SparkSession, data_dir: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Write the clean app table under SQL-safe names and read it back.

    Without ``url`` the target is the Parquet table ``typed/apps_clean`` of
    the store; with a JDBC ``url`` it is the database table ``apps_clean``,
    with column types mapped by the database's dialect.
    """
    apps = landing.sql_safe_names(built_apps(spark, data_dir))
    if url is not None:
        return jdbc.jdbc_replace(apps, url, "apps_clean", properties)
    return landing.typed_table_load(_store(spark, data_dir), apps, "typed/apps_clean")


def jdbc_overwrite(spark: SparkSession, data_dir: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Replace database table ``category_analysis`` with the category mart and read it back.

    ``url`` names the database; without one, an embedded Derby database in
    the store folder is used, which only works in local mode (on a cluster
    each executor JVM would open its own copy).
    """
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("pass the JDBC url of a database server on a cluster")
        url = jdbc.embedded_derby_url(_store(spark, data_dir).path("derby"))
    mart = M.category_analysis(built_values(spark, data_dir))
    return jdbc.jdbc_replace(mart, url, "category_analysis", properties)


def append_load(spark: SparkSession, data_dir: str, cutoff: str = "2018-01-01 00:00:00") -> DataFrame:
    """History loaded before ``cutoff`` as the existing table, then the rest appended as one batch."""
    return G.append_history(_store(spark, data_dir), tables.history(spark, data_dir), cutoff)


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all listing re-scrapes into the clean app table; written as ``merged/apps_clean``."""
    merged = G.upsert_listings(built_apps(spark, data_dir), tables.listing_updates(spark, data_dir))
    return _store(spark, data_dir).replace(merged, "merged/apps_clean")


# ---- load checks ----

def listing_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings with slid fields moved back and missing values filled; written as ``listings_repaired``."""
    result = repair.repair_listings(tables.listings(spark, data_dir), tables.listing_updates(spark, data_dir))
    return _store(spark, data_dir).replace(result, "listings_repaired")


def _checked(spark: SparkSession, data_dir: str, tagged: DataFrame, name: str) -> DataFrame:
    """Write valid rows to ``<name>_checked`` and invalid ones to ``<name>_quarantine``; return both."""
    store = _store(spark, data_dir)
    valid, invalid = Q.split_checked(tagged)
    checked = store.replace(valid, f"{name}_checked")
    held = store.replace(invalid, f"{name}_quarantine")
    empty = F.array().cast("array<string>")
    return checked.withColumn("reasons", empty).unionByName(held)


def listing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag raw listings with broken rules; write checked and quarantined tables."""
    return _checked(spark, data_dir, Q.listing_quarantine(tables.listings(spark, data_dir)), "listings")


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag raw reviews with broken rules; write checked and quarantined tables."""
    return _checked(spark, data_dir, Q.review_quarantine(tables.reviews(spark, data_dir)), "reviews")


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column of listings and reviews: row, NULL, empty, nan and distinct counts."""
    return Q.data_quality_summary(tables.listings(spark, data_dir), tables.reviews(spark, data_dir))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each stage from raw listings and reviews to linked reviews."""
    return Q.layer_row_counts(tables.listings(spark, data_dir), tables.reviews(spark, data_dir))


# ---- approximate summaries and name clusters ----

def approx_distinct_apps_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct app names per raw category."""
    return X.approx_distinct_apps_by_category(tables.listings(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rating per category."""
    return X.approx_rating_quantiles(built_values(spark, data_dir))


def approx_top_reviewed_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty names with the most raw review rows."""
    return X.approx_top_reviewed_apps(tables.reviews(spark, data_dir))


def approx_distinct_reviews_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct review texts per app name."""
    return X.approx_distinct_reviews_per_app(tables.reviews(spark, data_dir))


def app_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of app-name spellings across listings and reviews."""
    nodes = C.name_nodes(tables.listings(spark, data_dir), tables.reviews(spark, data_dir))
    return C.app_name_clusters(nodes)


# ---- learned models ----

def sentiment_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted sentiment label of every distinct eligible review text; written as ``sentiment_predictions``."""
    from marketlens.operators import models

    result = models.sentiment_label_model(tables.reviews(spark, data_dir))
    return _store(spark, data_dir).replace(result, "sentiment_predictions")


def polarity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted polarity of every distinct eligible review text; written as ``polarity_predictions``."""
    from marketlens.operators import models

    result = models.polarity_regression(tables.reviews(spark, data_dir))
    return _store(spark, data_dir).replace(result, "polarity_predictions")


def app_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps grouped into market segments; their scaled figures are stored as ``segment_features``."""
    from marketlens.operators import segments

    store, apps = _store(spark, data_dir), built_apps(spark, data_dir)
    features = M.app_feature_table(apps, built_sums(spark, data_dir, apps)).join(apps.select("App_id", "Price"), "App_id")
    return segments.app_segments(store.replace(segments.segment_features(features), "segment_features"))


def rating_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings of held-out and unrated apps, from the app feature table."""
    from marketlens.operators import models

    apps = built_apps(spark, data_dir)
    features = M.app_feature_table(apps, built_sums(spark, data_dir, apps))
    return _store(spark, data_dir).replace(models.rating_imputation(features), "rating_predictions")
