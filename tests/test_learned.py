"""Forecast and segments against the plain methods they must beat."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions import price_numeric
from marketlens.operators import forecast, segments
from marketlens.operators.apps import install_tier


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_mean(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = jobs.install_forecast(spark, d).collect()
    series = {(r["Category"], r["Month"]): r["Installs"] for r in jobs._store(spark, d).read("category_months").collect()}
    categories, months = {c for c, _ in series}, sorted({m for _, m in series})
    keys = {(r["Category"], r["Month"]) for r in rows}
    assert len(rows) == len(keys) == 6 * len(categories) and min(r["Predicted_Installs"] for r in rows) >= 0
    held_out = [r for r in rows if r["In_Holdout"]]
    assert {r["Month"] for r in held_out} == set(months[-3:])
    mean = {c: np.mean([series[c, m] for m in months[:-3]]) for c in categories}
    error = sum(abs(r["Predicted_Installs"] - series[r["Category"], r["Month"]]) for r in held_out)
    assert error <= sum(abs(mean[r["Category"]] - series[r["Category"], r["Month"]]) for r in held_out)


def test_forecast_of_short_histories(spark):
    schema = "Category string, Month date, Installs long"
    one = spark.createDataFrame([(None, dt.date(2018, 12, 1), 5)], schema)
    got = {r["Month"]: r["Predicted_Installs"] for r in forecast.install_forecast(one).collect()}
    assert got == {dt.date(2018, 12, 1): 0, dt.date(2019, 1, 1): 5, dt.date(2019, 2, 1): 5, dt.date(2019, 3, 1): 5}
    assert forecast.install_forecast(one.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_are_tight(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    found = {r["App_id"]: r["Segment"] for r in jobs.app_segments(spark, d).collect()}
    points = {r["App_id"]: np.array(r[2:]) for r in jobs._store(spark, d).read("segment_features").collect()}
    plain = jobs.built_apps(spark, d).select("App_id", install_tier(F.col("Installs")), F.coalesce(price_numeric(F.col("Price")) > 0, F.lit(False)))
    assert set(found) == set(points) and set(found.values()) == set(range(1, segments.SEGMENTS + 1))

    def spread(groups):
        members = defaultdict(list)
        for app, group in groups.items():
            members[group].append(points[app])
        means = {group: np.mean(rows, axis=0) for group, rows in members.items()}
        return sum(((points[app] - means[group]) ** 2).sum() for app, group in groups.items()), means

    cost, means = spread(found)
    assert cost <= spread({r[0]: tuple(r[1:]) for r in plain.collect()})[0]
    nearer = sum(min(means, key=lambda s: ((points[app] - means[s]) ** 2).sum()) != segment for app, segment in found.items())
    assert nearer <= 0.01 * len(found)
