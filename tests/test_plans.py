"""Plan checks: batch queries stay in JVM code (no Python evaluation) and prune their scans."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import apps, feedback, reviews
from marketlens.plans import monthly
from marketlens.sources.tables import LISTING_COLUMNS, REVIEW_COLUMNS

# Lazy jobs only: they return a plan without writing anything.
LAZY_JOBS = [
    jobs.parse_sizes, jobs.dedup_apps, jobs.assign_app_id, jobs.normalize_text, jobs.round_sentiment_scores,
    jobs.drop_missing, jobs.flag_outliers, jobs.install_tiers, jobs.filter_category_price,
    jobs.market_trends_monthly, jobs.overview_kpis, jobs.rating_distribution, jobs.top_apps_per_category,
    jobs.sentiment_by_install_tier, jobs.category_sentiment_share, jobs.rolling_monthly_totals,
    jobs.trending_apps_all_months, jobs.new_apps_by_month, jobs.category_install_growth,
    jobs.data_quality_summary, jobs.layer_row_counts, jobs.approx_distinct_apps_by_category,
    jobs.approx_top_reviewed_apps, jobs.report_top_installed, jobs.report_category_price_summary,
    jobs.report_app_sentiments, jobs.report_polarity_subjectivity,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_listing_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.parse_prices(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<app:string,price:string>" in plan


def test_trending_month_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.trending_apps_all_months(spark, f"{data_root}/sf0.01").where("MonthYear = '2018-06'"))
    assert "Scan parquet" in plan
    from marketlens.operators import trends
    from marketlens.sources import tables

    pruned = _plan(trends.trending_apps(tables.history(spark, f"{data_root}/sf0.01")))
    assert "PushedFilters: [IsNotNull(last_updated), LessThan(last_updated," in pruned


def test_monthly_tables_are_not_broadcast(spark):
    listed = apps.clean_apps(spark.range(3).select(*[F.col("id").cast("string").alias(c) for c in LISTING_COLUMNS]))
    written = reviews.clean_reviews(spark.range(3).select(*[F.col("id").cast("string").alias(c) for c in REVIEW_COLUMNS]))
    sums = spark.range(3).selectExpr("id AS App_id", "'Positive' AS Sentiment", "1L AS Review_Rows")
    for df in [reviews.link_reviews(written, listed), monthly.category_snapshot(listed, sums)]:
        assert "Broadcast" not in _plan(df)


def test_complaint_words_are_counted_once(spark):
    listed = apps.app_values(spark.range(3).select(*[F.col("id").cast("string").alias(c) for c in LISTING_COLUMNS]))
    written = reviews.clean_reviews(spark.range(3).select(*[F.col("id").cast("string").alias(c) for c in REVIEW_COLUMNS]))
    assert "regexp_extract_all" not in _plan(feedback.complaint_terms(written, listed))


def _made_up_reviews(spark):
    label = "element_at(array('Positive', 'Negative', 'Neutral'), CAST(id % 3 + 1 AS INT))"
    return spark.range(60).selectExpr(
        f"concat('text ', id, ' ', {label}) AS translated_review", f"{label} AS sentiment", "CAST(id % 3 - 1 AS string) AS sentiment_polarity"
    )
