"""Level shifts against every possible split, and bursts noticed over several deliveries."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from marketlens.operators.levels import install_level_shifts, level_starts
from marketlens.sources import tables
from marketlens.streaming import bursts
from tests.compare import duck, rows_of, same_multiset, sql_rows


def _best_split(totals):
    """The cheapest split, found by trying all."""
    logs = np.log1p(np.maximum(totals, 0))
    n = len(logs)
    shift = 3 * np.mean(np.diff(logs) ** 2) / 2 * math.log(n)
    splits = []
    for count in range(n // 3):
        for cuts in combinations(range(3, n - 2), count):
            edges = [0, *cuts, n]
            if min(b - a for a, b in zip(edges, edges[1:])) >= 3:
                spread = sum(((logs[a:b] - logs[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                splits.append((spread + shift * count, count, cuts))
    least = min(cost for cost, _, _ in splits)
    return list(min((count, cuts) for cost, count, cuts in splits if cost <= least + 1e-9)[1])


def test_levels_equal_brute_force():
    pick = random.Random(1)
    for _ in range(150):
        levels = [pick.choice([-5, 10, 500, 20_000]) for _ in range(4)]
        series = [int(level * pick.uniform(0.7, 1.3)) for level in levels for _ in range(pick.randint(2, 4))]
        if len(series) >= 6:
            assert level_starts(series) == _best_split(series)
    assert level_starts([7] * 30) == [] and level_starts([1, 1, 1, 9, 9]) == []


def test_planted_shift_is_found(spark):
    months = [dt.date(2016 + i // 12, i % 12 + 1, 5) for i in range(24)]
    rows = [("Up ", m, 100 + i % 3 if i < 10 else 5000 + i % 7, 1, dt.datetime(2019, 1, 1)) for i, m in enumerate(months)]
    rows += [("flat", m, 50, 1, dt.datetime(2019, 1, 1)) for m in months] * 2
    found = install_level_shifts(spark.createDataFrame(rows, tables.HISTORY_SCHEMA)).collect()
    assert [(r["App"], r["Month"]) for r in found] == [("up", dt.date(2016, 11, 1))] and 99 < found[0]["Installs_Before"] < 102


def test_bursts_over_several_deliveries(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    arrivals = tables.review_arrivals(spark, d)
    month = F.date_format("arrived_at", "yyyy-MM")
    for label in ["2018", "2019-01", "2019-02", "2019-03", "2019"]:
        part = arrivals.where(month.startswith(label))
        if label == "2019":
            part = part.where(month > "2019-03")
        part.coalesce(1).write.parquet(str(tmp_path / "in" / label))
        bursts.watch_bursts(bursts.arrival_stream(spark, str(tmp_path / "in" / "*")), str(tmp_path / "out"), str(tmp_path / "ck"))
    got = rows_of(bursts.end_bursts(spark, str(tmp_path / "out")).collect())
    same, why = same_multiset(got, sql_rows(duck(d), bursts.STREAM_REVIEW_BURSTS_SQL))
    assert same and got, why
