"""Streams stopped part-way and restarted end with the batch result.

The test cuts each source table into files in a scratch folder, runs the
stream over the first files, stops, delivers the rest (plus a repeated
delivery of one file) and restarts from the same checkpoint.
"""

import datetime as dt
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions import normalize_name
from marketlens.operators import marts
from marketlens.sources import tables
from marketlens.sources.store import TableStore
from marketlens.sources.tables import HISTORY_COLUMNS
from marketlens.streaming import history as H
from marketlens.streaming import listings as L
from marketlens.streaming import reviews as S


def _bag(df, cols):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.select(*cols).collect())


@pytest.fixture()
def scratch():
    folder = tempfile.mkdtemp(prefix="marketlens-stream-test-")
    yield folder
    shutil.rmtree(folder, ignore_errors=True)


def _cut(df, piece, values, folder):
    paths = []
    for i, v in enumerate(values):
        path = f"{folder}/staged/p{i:04d}"
        df.where(piece == F.lit(v)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _deliver(paths, folder, names):
    for p, n in zip(paths, names):
        shutil.copytree(p, f"{folder}/in/{n}")


def test_review_ingest_and_counts_survive_restart(spark, data_root, scratch):
    d = f"{data_root}/odd"
    raw = tables.reviews(spark, d)
    files = _cut(raw, F.pmod(F.xxhash64(*raw.columns), F.lit(4)), [0, 1, 2, 3], scratch)
    apps = jobs.built_apps(spark, d)
    sink, counts = f"{scratch}/clean", f"{scratch}/counts"

    def run():
        S.ingest_reviews(S.review_stream(spark, f"{scratch}/in/*"), sink, f"{scratch}/ck-clean")
        S.sentiment_counts(S.review_stream(spark, f"{scratch}/in/*"), apps, counts, f"{scratch}/ck-counts")

    _deliver(files[:2], scratch, ["a0", "a1"])
    run()
    _deliver(files[2:] + files[:1], scratch, ["a2", "a3", "a4-repeat-of-a0"])
    run()
    want = jobs.built_reviews(spark, d)
    assert _bag(spark.read.parquet(sink), want.columns) == _bag(want, want.columns)
    dist = marts.sentiment_distribution(jobs.built_linked(spark, d, apps))
    assert _bag(S.read_counts(spark, counts), dist.columns) == _bag(dist, dist.columns)


def test_history_monthly_survives_restart(spark, data_root, scratch):
    d = f"{data_root}/odd"
    h = tables.history(spark, d)
    month = F.date_format("loaded_at", "yyyy-MM")
    months = sorted(r[0] for r in h.select(month).distinct().collect())
    files = _cut(h, month, months, scratch)
    table, late = f"{scratch}/monthly", f"{scratch}/late"

    def run():
        H.late_rows(H.history_stream(spark, f"{scratch}/in/*", 4), late, f"{scratch}/ck-late")
        H.monthly_totals(H.history_stream(spark, f"{scratch}/in/*", 4), table, f"{scratch}/ck-monthly")

    half = len(files) // 2
    _deliver(files[:half], scratch, [f"m{i:04d}" for i in range(half)])
    run()
    _deliver(files[half:], scratch, [f"m{i:04d}" for i in range(half, len(files))])
    run()
    rows = h.select(*HISTORY_COLUMNS)
    on_time = rows.where(~H.is_late(30)).distinct()
    want = on_time.groupBy(
        normalize_name(F.col("app")).alias("App"), F.trunc("last_updated", "month").alias("Month")
    ).agg(F.sum("installs").alias("Installs"), F.sum("reviews").alias("Reviews"), F.count(F.lit(1)).alias("Rows"))
    cols = ["App", "Month", "Installs", "Reviews", "Rows"]
    assert _bag(H.read_totals(spark, table), cols) == _bag(want, cols)
    assert _bag(spark.read.parquet(late), HISTORY_COLUMNS) == _bag(rows.where(H.is_late(30)), HISTORY_COLUMNS)


def test_listing_upserts_survive_restart_and_redelivery(spark, data_root, scratch):
    d = f"{data_root}/odd"
    updates = tables.listing_updates(spark, d)
    dates = sorted(r[0] for r in updates.select("batch_date").distinct().collect())
    files = _cut(updates, F.col("batch_date"), dates, scratch)
    store = TableStore(spark, f"{scratch}/store")
    start = jobs.built_apps(spark, d)

    def run():
        return L.apply_updates(L.update_stream(spark, f"{scratch}/in/*"), store, start, f"{scratch}/ck")

    half = len(files) // 2
    _deliver(files[:half], scratch, [f"b{i:04d}" for i in range(half)])
    run()
    _deliver(files[half:] + files[-1:], scratch, [f"b{i:04d}" for i in range(half, len(files))] + ["b9999-again"])
    got = run()
    want = jobs.upsert_listings(spark, d)
    values = [c for c in want.columns if c != "App_id"]
    assert _bag(got, values) == _bag(want, values)
    assert got.select("App_id").distinct().count() == got.count()


def test_old_batch_again_and_split_batch_change_nothing(spark, data_root, scratch):
    d = f"{data_root}/odd"
    updates = tables.listing_updates(spark, d)
    dates = sorted(r[0] for r in updates.select("batch_date").distinct().collect())
    files = _cut(updates, F.col("batch_date"), dates, scratch)
    halves = _cut(updates.where(F.col("batch_date") == dates[-1]), F.pmod(F.xxhash64("app"), F.lit(2)), [0, 1], f"{scratch}/halves")
    start = jobs.built_apps(spark, d)

    def table(paths, name):
        _deliver(paths, f"{scratch}/{name}", [f"b{i:04d}" for i in range(len(paths))])
        store = TableStore(spark, f"{scratch}/{name}/store")
        stream = L.update_stream(spark, f"{scratch}/{name}/in/*", files_per_batch=1)
        return L.apply_updates(stream, store, start, f"{scratch}/{name}/ck")

    once = table(files, "once")
    again = table([*files[:-1], *halves, files[0]], "again")
    assert _bag(again, once.columns) == _bag(once, once.columns)


def test_replayed_micro_batch_keeps_other_rows(spark, scratch):
    first = spark.createDataFrame([("a", "Positive", 1), ("b", "Positive", 5)], "App string, Sentiment string, Total_Sentiment long")
    second = spark.createDataFrame([("a", "Positive", 3)], first.schema)
    for batch, number in [(first, 0), (second, 1), (second, 1)]:
        S.write_batch(batch, f"{scratch}/counts", number)
    assert {tuple(r) for r in S.read_counts(spark, f"{scratch}/counts").collect()} == {("a", "Positive", 3), ("b", "Positive", 5)}


def test_closed_months_are_final_and_only_past_deadline(spark, data_root, scratch):
    d = f"{data_root}/odd"
    h = tables.history(spark, d)
    month = F.date_format("loaded_at", "yyyy-MM")
    months = sorted(r[0] for r in h.select(month).distinct().collect())
    files = _cut(h, month, months, scratch)
    _deliver(files, scratch, [f"m{i:04d}" for i in range(len(files))])
    table = f"{scratch}/monthly"
    H.monthly_totals(H.history_stream(spark, f"{scratch}/in/*", 3), table, f"{scratch}/ck")
    closed = spark.read.parquet(f"{table}_closed")
    final = H.read_totals(spark, table)
    cols = ["App", "Month", "Installs", "Reviews", "Rows"]
    assert closed.count() > 0
    assert not (_bag(closed, cols) - _bag(final, cols))
    seen = h.agg(F.max("loaded_at")).first()[0]
    deadline = F.to_timestamp(F.add_months(F.col("Month"), 1)) + F.make_dt_interval(F.lit(30))
    assert closed.where(deadline >= F.lit(seen)).count() == 0


def test_old_folders_are_merged(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "WHOLE_EVERY", 4)
    want = {}
    for number in range(11):
        rows = {(f"app {number % 5}", None): number, ("every", "Positive"): number}
        want |= rows
        changes = spark.createDataFrame([(*key, value) for key, value in rows.items()], "App string, Sentiment string, Total_Sentiment long")
        for _ in range(2 if number in (4, 8) else 1):
            S.write_changes(changes, f"{scratch}/counts", number, ["App", "Sentiment"])
    for number in range(8):
        shutil.rmtree(f"{scratch}/counts/batch={number}")
    assert {(r[0], r[1]): r[2] for r in S.read_counts(spark, f"{scratch}/counts").collect()} == want


def test_on_time_rows_count_in_any_order(spark, scratch):
    rows = [("a", dt.date(2018, month, 5), 10, 1, dt.datetime(2018, month, 7)) for month in (9, 1, 5)]
    for number, row in enumerate(rows):
        spark.createDataFrame([row], tables.HISTORY_SCHEMA).write.parquet(f"{scratch}/in/{number}")
        H.monthly_totals(H.history_stream(spark, f"{scratch}/in/*"), f"{scratch}/monthly", f"{scratch}/ck")
    assert H.read_totals(spark, f"{scratch}/monthly").count() == 3
