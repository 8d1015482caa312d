"""Lasting shifts in monthly installs, and how published totals were restated."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import normalize_name
from marketlens.operators.trends import monthly_totals
from marketlens.sources.tables import HISTORY_COLUMNS

#: Fewest months of a level, and what a shift must save, in times the noise and the log of the months.
LEVEL_MONTHS = 3
SHIFT_COST = 3.0
#: Costs that differ by less count as equal.
_EQUAL = 1e-9


def level_starts(totals: list[int]) -> list[int]:
    """Where the levels of a series begin, the first one left out.

    The series is split so that the squared deviations of ln(1 + total) from
    their level's mean, plus a cost per shift, are least. Of equal costs the
    fewest shifts win, then the earliest.
    """
    logs = np.log1p(np.maximum(np.array(totals, dtype=float), 0))
    n = len(logs)
    if n < 2 * LEVEL_MONTHS:
        return []
    shift = SHIFT_COST * float(np.mean(np.diff(logs) ** 2)) / 2 * math.log(n)
    # Taken from the mean, so that the sums below stay exact for flat series.
    logs = logs - logs.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (logs, logs**2))
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (-shift, ())}
    for end in range(LEVEL_MONTHS, n + 1):
        starts = [s for s in best if s <= end - LEVEL_MONTHS]
        at = np.array(starts)
        spread = np.maximum(squares[end] - squares[at] - (sums[end] - sums[at]) ** 2 / (end - at), 0)
        costs = spread + shift + np.array([best[s][0] for s in starts])
        least = costs.min()
        equal = [(*best[s][1], s) for s, cost in zip(starts, costs) if cost <= least + _EQUAL]
        best[end] = (float(least), min(equal, key=lambda cuts: (len(cuts), cuts)))
    return list(best[n][1][1:])


def install_level_shifts(history: DataFrame) -> DataFrame:
    """The months in which an app's monthly installs moved to a lasting new level.

    An app's series has one entry per calendar month, so it fits a row whatever
    the number of history rows behind it.
    """
    months = monthly_totals(history).where("_installs IS NOT NULL")
    series = months.groupBy("App").agg(F.sort_array(F.collect_list(F.struct("MonthYear", "_installs"))).alias("months"))
    series = series.where(F.size("months") >= 2 * LEVEL_MONTHS).select("App", "months.MonthYear", "months._installs")

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for app, labels, totals in batch.itertuples(index=False):
                starts = level_starts(totals)
                edges = [0, *starts, len(totals)]
                means = [float(np.mean(totals[a:b])) for a, b in zip(edges, edges[1:])]
                rows += [(app, labels[s], means[i], means[i + 1]) for i, s in enumerate(starts)]
            yield pd.DataFrame(rows, columns=["App", "Month", "Installs_Before", "Installs_After"])

    found = series.mapInPandas(shifts, "App string, Month string, Installs_Before double, Installs_After double")
    return found.withColumn("Month", F.to_date(F.concat("Month", F.lit("-01"))))


def trend_restatements(history: DataFrame) -> DataFrame:
    """Every version of the monthly app totals as published on the first day of each month.

    A history row counts from the first publication after it was loaded. A
    version is a publication that shows a month for the first time or with other
    totals than before. Later rows only add versions.
    """
    rows = history.select(*HISTORY_COLUMNS).dropDuplicates(HISTORY_COLUMNS)
    # The load time is taken as stored, whatever the session's time zone.
    loaded = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    added = rows.groupBy(
        normalize_name(F.col("app")).alias("App"), F.trunc("last_updated", "month").alias("Month"),
        F.add_months(F.trunc(loaded, "month"), 1).alias("Published"),
    ).agg(F.sum("installs").alias("installs"), F.sum("reviews").alias("reviews"))
    in_time = Window.partitionBy("App", "Month").orderBy("Published")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    totals = added.select("App", "Month", "Published", F.sum("installs").over(so_far).alias("Installs"), F.sum("reviews").over(so_far).alias("Reviews"))
    shown = F.struct("Installs", "Reviews")
    before = F.lag(shown).over(in_time)
    versions = totals.withColumn("new", before.isNull() | ~before.eqNullSafe(shown)).where("new")
    change = F.coalesce("Installs", F.lit(0)) - F.coalesce(F.lag("Installs").over(in_time), F.lit(0))
    return versions.select(
        "App", "Month", "Published", F.row_number().over(in_time).alias("Version"), "Installs", "Reviews", change.alias("Installs_Change")
    )


# ---- reference SQL (DuckDB) over the raw tables, stating the same results ----

TREND_RESTATEMENTS_SQL = """WITH rows AS (
  SELECT trim(lower(app), ' ') AS App, date_trunc('month', last_updated)::DATE AS Month, installs, reviews,
    (date_trunc('month', loaded_at::TIMESTAMP) + INTERVAL 1 MONTH)::DATE AS due
  FROM (SELECT DISTINCT app, last_updated, installs, reviews, loaded_at FROM app_history)
), published AS (
  SELECT r.App, r.Month, p.due AS Published, sum(installs)::BIGINT AS Installs, sum(reviews)::BIGINT AS Reviews
  FROM rows r JOIN (SELECT DISTINCT App, Month, due FROM rows) p ON r.App = p.App AND r.Month = p.Month AND r.due <= p.due GROUP BY 1, 2, 3
), marked AS (
  SELECT *, row_number() OVER w > 1 AND Installs IS NOT DISTINCT FROM lag(Installs) OVER w
    AND Reviews IS NOT DISTINCT FROM lag(Reviews) OVER w AS same
  FROM published WINDOW w AS (PARTITION BY App, Month ORDER BY Published)
)
SELECT App, Month, Published, (row_number() OVER w)::INT AS Version, Installs, Reviews,
  coalesce(Installs, 0) - coalesce(lag(Installs) OVER w, 0) AS Installs_Change
FROM marked WHERE NOT same WINDOW w AS (PARTITION BY App, Month ORDER BY Published)"""
