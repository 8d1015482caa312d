"""Market segments of similar apps."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import price_numeric

SEGMENTS = 8
#: Starts of the search; the tightest grouping is taken.
SEEDS = [1, 2, 3]

_FEATURES = ["rating", "polarity", "installs", "reviews", "price"]


def segment_features(features: DataFrame) -> DataFrame:
    """``App_id``, ``App`` and five scaled figures per app.

    ``features`` is an app feature table with the ``Price`` of each app. Counts
    and prices enter as ln(1 + x). Every figure has mean 0 and standard deviation
    1 over the apps that have it; a missing one is 0.
    """
    def size(column):
        return F.log1p(F.greatest(column.cast("double"), F.lit(0.0)))

    price = price_numeric(F.col("Price"))
    values = [
        F.when(F.col("Rating").between(1, 5), F.col("Rating")), F.col("Average_Polarity"),
        F.when(F.col("Installs").isNotNull(), size(F.col("Installs"))), F.when(F.col("Reviews").isNotNull(), size(F.col("Reviews"))),
        F.when(price.isNotNull(), size(price)),
    ]
    figures = features.select("App_id", "App", *[value.alias(name) for value, name in zip(values, _FEATURES)])
    spread = figures.agg(*[f(c).alias(f"{c}_{f.__name__}") for c in _FEATURES for f in (F.mean, F.stddev_pop)]).first()
    scaled = []
    for name in _FEATURES:
        mean, deviation = spread[f"{name}_mean"], spread[f"{name}_stddev_pop"]
        # A constant figure has a deviation of 0 but for rounding.
        varies = mean is not None and deviation > 1e-9 * max(1.0, abs(mean))
        scaled.append(F.coalesce((F.col(name) - mean) / deviation, F.lit(0.0)).alias(name) if varies else F.lit(0.0).alias(name))
    return figures.select("App_id", "App", *scaled)


def app_segments(figures: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """``(App_id, App, Segment)`` by k-means over stored :func:`segment_features`.

    Segments are numbered from 1. There are fewer if there are fewer different apps.
    """
    points = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(figures)
    if points.isEmpty():
        return figures.select("App_id", "App", F.lit(1).alias("Segment"))
    models = [KMeans(k=segments, seed=seed, maxIter=200, tol=1e-5).fit(points) for seed in SEEDS]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(points).select("App_id", "App", (F.col("prediction") + 1).alias("Segment"))
