"""Invariants: session settings, input partitioning and empty inputs do not change results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.operators import apps as A
from marketlens.operators import marts
from marketlens.operators import reviews as V
from marketlens.sources import tables
from marketlens.sources.tables import LISTING_SCHEMA, REVIEW_SCHEMA


def _bag(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def _clean_and_marts(spark, d):
    apps = A.clean_apps(tables.listings(spark, d))
    linked = V.link_reviews(V.clean_reviews(tables.reviews(spark, d)), apps)
    return [apps, V.clean_reviews(tables.reviews(spark, d)), marts.category_analysis(apps), marts.user_sentiment(linked)]


def test_results_do_not_depend_on_ansi_mode(spark, data_root):
    d = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = {}
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results[mode] = [_bag(df) for df in _clean_and_marts(spark, d)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results["true"] == results["false"]


@pytest.mark.parametrize("parts", [1, 5, 13])
def test_results_do_not_depend_on_input_partitioning(spark, data_root, parts):
    d = f"{data_root}/odd"
    listings = tables.listings(spark, d)
    reviews = tables.reviews(spark, d)
    base_apps = A.clean_apps(listings)
    split_apps = A.clean_apps(listings.repartition(parts))
    assert _bag(split_apps) == _bag(base_apps)
    base = marts.user_sentiment(V.link_reviews(V.clean_reviews(reviews), base_apps))
    split = marts.user_sentiment(V.link_reviews(V.clean_reviews(reviews.repartition(parts)), split_apps))
    assert _bag(split) == _bag(base)


def test_sentiment_counts_sum_to_linked_rows(spark, data_root):
    d = f"{data_root}/sf0.01"
    apps = A.clean_apps(tables.listings(spark, d))
    linked = V.link_reviews(V.clean_reviews(tables.reviews(spark, d)), apps)
    total = marts.sentiment_distribution(linked).agg(F.sum("Total_Sentiment")).first()[0]
    assert total == linked.count()


def test_empty_inputs_give_empty_tables(spark):
    listings = spark.createDataFrame([], LISTING_SCHEMA)
    reviews = spark.createDataFrame([], REVIEW_SCHEMA)
    apps = A.clean_apps(listings)
    linked = V.link_reviews(V.clean_reviews(reviews), apps)
    assert apps.count() == 0 and linked.count() == 0
    assert marts.category_analysis(apps).count() == 0
    assert marts.user_sentiment(linked).count() == 0
    kpis = marts.overview_kpis(apps).collect()
    assert len(kpis) == 1 and kpis[0]["Average_Rating"] is None
