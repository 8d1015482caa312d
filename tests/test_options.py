"""Both settings of each report and parser option, on small hand-built rows with NULLs and ties."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.functions import size_bytes
from marketlens.operators import reports as R

PERF_SCHEMA = "App_id bigint, App string, Category string, Price string, Average_Rating double, " \
              "Total_Installs bigint, Total_Reviews bigint"
CATEGORY_SCHEMA = "Category string, Total_Apps bigint, Average_Rating double, Average_Size double, Average_Price double"


def _performance(spark):
    return spark.createDataFrame([
        (1, "alpha", "GAME", "0", 4.1, 5_000_000, 10),
        (2, "beta", "GAME", "$2.99", None, None, None),
        (3, "gamma", "TOOLS", None, 3.0, 1_500, 300),
        (4, "delta", "", "$1.00", 2.0, 500, 300),
    ], PERF_SCHEMA)


def _categories(spark):
    return spark.createDataFrame([
        ("GAME", 2, 4.1, 25_000_000.0, 9.0),
        ("TOOLS", 1, None, 512.5, 10.0),
        ("", 1, 2.0, None, None),
        (None, 3, 3.3, 1_500.0, 1.5),
    ], CATEGORY_SCHEMA)


def test_top_installed_nulls_first_or_last(spark):
    perf = _performance(spark)
    first = [r["Application_Name"] for r in R.report_top_installed(perf).collect()]
    last = [r["Application_Name"] for r in R.report_top_installed(perf, nulls_last=True).collect()]
    assert first == ["beta", "alpha", "gamma", "delta"]
    assert last == ["alpha", "gamma", "delta", "beta"]
    labels = [r["Total_Installs"] for r in R.report_top_installed(perf, nulls_last=True).collect()]
    assert labels == ["5M+", "1k+", "500", None]


def test_top_reviewed_keeps_k_and_breaks_ties_by_id(spark):
    rows = R.report_top_reviewed(_performance(spark), k=2, nulls_last=True).collect()
    assert [r["App"] for r in rows] == ["gamma", "delta"]


def test_category_prices_text_or_numeric_order(spark):
    cats = _categories(spark)
    by_text = [(r["Category"], r["Average_Price"]) for r in R.report_category_prices(cats).collect()]
    by_number = [r["Category"] for r in R.report_category_prices(cats, numeric_sort=True).collect()]
    assert by_text == [("GAME", "$9"), ("TOOLS", "$10"), ("", "$")]
    assert by_number == ["", "TOOLS", "GAME"]


def test_category_sizes_labels(spark):
    rows = [(r["Category"], r["Average_Size"]) for r in R.report_category_sizes(_categories(spark)).collect()]
    assert rows == [("", None), ("GAME", "25.0Mb"), ("TOOLS", "512.5b")]


def test_category_price_summary_skips_null_and_empty(spark):
    rows = R.report_category_price_summary(_performance(spark)).collect()
    assert [(r["Category"], r["Average_Price"], r["Total_applications"]) for r in rows] == [
        ("GAME", "$1.50", 2), ("TOOLS", "$0.00", 1),
    ]


def test_sentiment_share_counts_names_or_reviews(spark):
    dist = spark.createDataFrame(
        [("a", "Positive", 5), ("b", "Positive", 1), ("a", "Negative", 2), ("c", None, 7)],
        "App string, Sentiment string, Total_Sentiment bigint",
    )
    names = {r["Sentiment"]: r["Total_Sentiment_Distribution"] for r in R.report_sentiment_share(dist).collect()}
    weighted = {
        r["Sentiment"]: r["Total_Sentiment_Distribution"] for r in R.report_sentiment_share(dist, weighted=True).collect()
    }
    assert names == {"Positive": 2, "Negative": 1, None: 1}
    assert weighted == {"Positive": 6, "Negative": 2, None: 7}


def test_trend_range_drops_null_day_only_when_filtered(spark):
    trends = spark.createDataFrame([
        (dt.date(2018, 1, 1), 4.0, 10, 1),
        (dt.date(2018, 6, 1), 3.5, 20, 2),
        (None, 4.5, 30, 3),
    ], "Last_updated date, Average_Rating double, Total_Installs bigint, Total_Reviews bigint")
    assert R.report_rating_trend(trends).count() == 3
    kept = R.report_rating_trend(trends, start="2018-02-01", end="2018-12-31").collect()
    assert [(r["Last_Updated"], r["Average_Rating"]) for r in kept] == [(dt.date(2018, 6, 1), 3.5)]


def test_size_parser_cut_or_exact(spark):
    df = spark.createDataFrame([("8.7M",), ("512k",), ("900",), ("Varies with device",), ("8K",), (None,)], "size string")
    cut = [r[0] for r in df.select(size_bytes(F.col("size"))).collect()]
    exact = [r[0] for r in df.select(size_bytes(F.col("size"), exact=True)).collect()]
    assert cut == [8_000_000, 512_000, 900, None, None, None]
    assert exact == [8_700_000, 512_000, 900, None, None, None]
