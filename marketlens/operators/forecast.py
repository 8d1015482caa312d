"""Forecasts of the installs that each listing category gains per month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.trends import monthly_totals, name_categories

#: Months ahead, and at the end of the history held out to judge the forecast.
AHEAD = 3
#: A forecast is the median of so many latest months; the one that did best in the tried months is taken.
WINDOWS = [3, 6, 12, 24, 120]
TRIED = 12


def category_months(history: DataFrame, apps: DataFrame) -> DataFrame:
    """``(Category, Month, Installs)`` for every category and month of the history, 0 where nothing was gained."""
    months = monthly_totals(history).join(name_categories(apps), "App", "left")
    month = F.to_date(F.concat("MonthYear", F.lit("-01"))).alias("Month")
    gained = months.groupBy("Category", month).agg(F.coalesce(F.sum("_installs"), F.lit(0)).alias("Installs"))
    observed = gained.agg(F.collect_set("Month").alias("months"))
    every = gained.select("Category").distinct().join(F.broadcast(observed)).select(F.col("Category").alias("of"), F.explode("months").alias("at"))
    same = F.col("Category").eqNullSafe(F.col("of")) & (F.col("Month") == F.col("at"))
    return every.join(gained, same, "left").select(F.col("of").alias("Category"), F.col("at").alias("Month"), F.coalesce("Installs", F.lit(0)).alias("Installs"))


def install_forecast(series: DataFrame) -> DataFrame:
    """Predicted installs of the last ``AHEAD`` months, from those before, and of the next ones, from all.

    ``series`` is a stored :func:`category_months`. Installs come in bursts, so a
    median errs less than a mean. How many months it takes is learned: each of
    the latest months before the forecast is predicted from those before it, with
    every window, and the window with the least total error is used.
    """
    months = [row[0] for row in series.select("Month").distinct().orderBy("Month").collect()]
    if not months:
        return series.select("Category", "Month", F.lit(0.0).alias("Predicted_Installs"), F.lit(True).alias("In_Holdout"))
    coming = [_month_after(months[-1], i + 1) for i in range(AHEAD)]
    levels = _levels(series, [*months[-AHEAD - TRIED :], coming[0]])
    tried = levels.join(series, [levels["Category"].eqNullSafe(series["Category"]), levels["at"] == series["Month"]])
    errors = tried.groupBy("at", "window").agg(F.sum(F.abs(F.col("level") - F.col("Installs"))).alias("error")).collect()

    def forecast(targets: list[dt.date], held_out: bool) -> DataFrame:
        before = [m for m in months if m < targets[0]][-TRIED:]
        total = {w: sum(r["error"] for r in errors if r["window"] == w and r["at"] in before) for w in WINDOWS}
        level = levels.where((F.col("at") == F.lit(targets[0])) & (F.col("window") == min(total, key=total.get)))
        return level.select(
            "Category", F.explode(F.array(*map(F.lit, targets))).alias("Month"),
            F.greatest("level", F.lit(0.0)).alias("Predicted_Installs"), F.lit(held_out).alias("In_Holdout"),
        )

    return forecast(months[-AHEAD:], True).unionByName(forecast(coming, False))


def _month_after(month: dt.date, count: int) -> dt.date:
    years, index = divmod(month.month - 1 + count, 12)
    return dt.date(month.year + years, index + 1, 1)


def _levels(series: DataFrame, starts: list[dt.date]) -> DataFrame:
    """The median of each category's latest months before each of ``starts``, for every window; 0 without any."""
    at = series.select("*", F.explode(F.array(*map(F.lit, starts))).alias("at"))
    latest = Window.partitionBy("Category", "at").orderBy((F.col("Month") < F.col("at")).desc(), F.col("Month").desc())
    aged = at.withColumn("age", F.row_number().over(latest)).select("*", F.explode(F.array(*map(F.lit, WINDOWS))).alias("window"))
    used = (F.col("Month") < F.col("at")) & (F.col("age") <= F.col("window"))
    return aged.groupBy("Category", "at", "window").agg(F.coalesce(F.median(F.when(used, F.col("Installs"))), F.lit(0.0)).alias("level"))
