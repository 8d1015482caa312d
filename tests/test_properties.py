"""Queries whose result is a bound, a model or a property rather than one exact table.

Each is checked against a brute-force computation over the same rows, a
stated error bound, held-out accuracy, or a rerun of the job.
"""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions import alnum_key, normalize_name
from marketlens.operators import apps as A
from marketlens.operators import marts
from marketlens.operators.ids import dense_ids
from marketlens.sources import tables
from marketlens.sources.store import TableStore

FOLDERS = ["sf0.01", "odd"]


def _bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_apps_within_bound(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r["category"]: r for r in jobs.approx_distinct_apps_by_category(spark, d).collect()}
    exact = tables.listings(spark, d).groupBy("category").agg(
        F.countDistinct(normalize_name(F.col("app"))).alias("n"), F.count(F.lit(1)).alias("rows")
    ).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["category"]]
        assert g["Rows"] == r["rows"]
        assert abs(g["Approx_Apps"] - r["n"]) <= max(2, 0.05 * r["n"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_reviews_within_bound(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r["App"]: r["Approx_Texts"] for r in jobs.approx_distinct_reviews_per_app(spark, d).collect()}
    text = F.trim(F.col("translated_review"))
    exact = (
        tables.reviews(spark, d)
        .select(normalize_name(F.col("app")).alias("App"), text.alias("t"))
        .where(F.col("t").isNotNull() & (F.col("t") != "") & (F.lower("t") != "nan"))
        .groupBy("App").agg(F.countDistinct("t").alias("n")).collect()
    )
    assert set(got) == {r["App"] for r in exact}
    for r in exact:
        assert abs(got[r["App"]] - r["n"]) <= max(2, 0.05 * r["n"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_rating_quantiles_rank_bound(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    apps = jobs.built_apps(spark, d)
    ratings = defaultdict(list)
    for r in apps.where(F.col("Rating").isNotNull()).select("Category", "Rating").collect():
        ratings[r["Category"]].append(r["Rating"])
    got = jobs.approx_rating_quantiles(spark, d).collect()
    assert {r["Category"] for r in got} == set(ratings)
    for r in got:
        values = sorted(ratings[r["Category"]])
        n = len(values)
        assert r["Rated"] == n
        for q, v in ((0.5, r["Median_Rating"]), (0.9, r["P90_Rating"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_reviewed_apps_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    counts = Counter(
        r[0] for r in tables.reviews(spark, d).select(normalize_name(F.col("app"))).collect()
    )
    total = sum(counts.values())
    got = jobs.approx_top_reviewed_apps(spark, d).collect()
    assert len(got) == min(20, len(counts))
    assert [r["Rank"] for r in got] == list(range(1, len(got) + 1))
    c20 = sorted(counts.values(), reverse=True)[len(got) - 1]
    names = {r["App"] for r in got}
    for r in got:
        assert abs(r["Approx_Rows"] - counts[r["App"]]) <= 0.001 * total
    for name, c in counts.items():
        if c > c20 + 0.002 * total:
            assert name in names
        if c < c20 - 0.002 * total:
            assert name not in names


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_apps_per_category_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    apps = jobs.built_apps(spark, d).where(F.col("Category").isNotNull() & (F.col("Category") != ""))
    by_cat = defaultdict(list)
    for r in apps.select("Category", "App_id", "Installs", "Reviews").collect():
        by_cat[r["Category"]].append(r)

    def key(r):
        return (r["Installs"] is None, -(r["Installs"] or 0), r["Reviews"] is None, -(r["Reviews"] or 0))

    got = defaultdict(list)
    for r in jobs.top_apps_per_category(spark, d).collect():
        got[r["Category"]].append(r)
    assert set(got) == set(by_cat)
    for cat, rows in by_cat.items():
        ranked = sorted(got[cat], key=lambda r: r["Rank"])
        assert [r["Rank"] for r in ranked] == list(range(1, min(10, len(rows)) + 1))
        expected_keys = sorted(key(r) for r in rows)[: len(ranked)]
        assert [key(r) for r in ranked] == expected_keys


@pytest.mark.parametrize("folder", FOLDERS)
def test_app_name_clusters_union_find(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    nodes = (
        tables.listings(spark, d).select("app").unionByName(tables.reviews(spark, d).select("app"))
        .where(F.col("app").isNotNull()).distinct()
    )
    keyed = nodes.select("app", normalize_name(F.col("app")).alias("k1"), alnum_key(F.col("app")).alias("k2")).collect()
    parent = {r["app"]: r["app"] for r in keyed}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for field in ("k1", "k2"):
        first = {}
        for r in keyed:
            k = r[field]
            if k in first:
                a, b = find(first[k]), find(r["app"])
                if a != b:
                    parent[a] = b
            else:
                first[k] = r["app"]
    members = defaultdict(list)
    for r in keyed:
        members[find(r["app"])].append(r["app"])
    want = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode("utf-8"))
        for n in group:
            want[n] = (smallest, len(group))
    got = {r["app"]: (r["Cluster"], r["Size"]) for r in jobs.app_name_clusters(spark, d).collect()}
    assert got == want


def test_dense_ids_do_not_depend_on_ranges(spark, data_root):
    deduped = A.dedup_apps(tables.listings(spark, f"{data_root}/odd"))
    order = [F.col("app").asc_nulls_last()]
    results = [
        sorted((r["App_id"], r["app"]) for r in dense_ids(deduped, order, "App_id", 1, n).select("App_id", "app").collect())
        for n in (1, 3, 8, 17)
    ]
    assert all(r == results[0] for r in results)
    ids = [i for i, _ in results[0]]
    assert ids == list(range(1, len(ids) + 1))


def test_raw_landing_keeps_rows_byte_for_byte(spark, data_root):
    d = f"{data_root}/odd"
    jobs.raw_landing(spark, d).collect()
    store = TableStore.for_source(spark, d)
    assert _bag(store.read("apps_raw")) == _bag(tables.listings(spark, d))
    assert _bag(store.read("reviews_raw")) == _bag(tables.reviews(spark, d))
    assert [f.dataType.simpleString() for f in store.read("apps_raw").schema] == ["string"] * 13


def test_layered_load_rerun_gives_same_tables(spark, data_root):
    d = f"{data_root}/odd"
    first = {r["table_name"]: r["row_count"] for r in jobs.layered_load(spark, d).collect()}
    store = TableStore.for_source(spark, d)
    snapshot = {t: _bag(store.read(t)) for t in ("apps_clean", "reviews_linked", "user_sentiment")}
    second = {r["table_name"]: r["row_count"] for r in jobs.layered_load(spark, d).collect()}
    assert first == second and len(first) == 10
    assert all(_bag(store.read(t)) == bag for t, bag in snapshot.items())


def test_append_load_retry_does_not_double(spark, data_root):
    d = f"{data_root}/odd"
    want = _bag(tables.history(spark, d))
    assert _bag(jobs.append_load(spark, d)) == want
    assert _bag(jobs.append_load(spark, d)) == want


def test_jdbc_overwrite_twice_same_table(spark, data_root):
    d = f"{data_root}/odd"
    want = _bag(marts.category_analysis(jobs.built_apps(spark, d)))
    assert _bag(jobs.jdbc_overwrite(spark, d)) == want
    assert _bag(jobs.jdbc_overwrite(spark, d)) == want


def test_normalize_first_merges_variants(spark, data_root):
    d = f"{data_root}/odd"
    merged = A.clean_apps(tables.listings(spark, d), normalize_first=True)
    rows = merged.select("App_id", "App").collect()
    names = [r["App"] for r in rows]
    assert len(names) == len(set(names))
    assert sorted(names, key=lambda s: s.encode("utf-8")) == [r["App"] for r in sorted(rows, key=lambda r: r["App_id"])]
    assert sorted(r["App_id"] for r in rows) == list(range(1, len(rows) + 1))
    distinct = tables.listings(spark, d).select(normalize_name(F.col("app"))).distinct().count()
    assert len(rows) == distinct


def test_nan_ratings_kept_make_group_mean_nan(spark, data_root):
    d = f"{data_root}/sf0.01"
    apps = A.clean_apps(tables.listings(spark, d), nan_as_null=False)
    nan_groups = {r["Category"] for r in apps.where(F.isnan("Rating")).select("Category").distinct().collect()}
    assert nan_groups
    for r in marts.category_analysis(apps, nan_as_null=False).collect():
        assert (r["Average_Rating"] is not None and math.isnan(r["Average_Rating"])) == (r["Category"] in nan_groups)


def test_one_month_window_gives_plain_growth(spark, data_root):
    from marketlens.operators import trends

    d = f"{data_root}/odd"
    h = tables.history(spark, d)
    totals = {(r["App"], r["MonthYear"]): (r["_installs"], r["_reviews"]) for r in trends.monthly_totals(h).collect()}
    rolled = trends.rolling_monthly_totals(h, window_rows=1).collect()
    assert {(r["App"], r["MonthYear"]): (r["Monthly_Installs"], r["Monthly_Reviews"]) for r in rolled} == totals
    by_app = defaultdict(list)
    for (app, month), (i, _) in totals.items():
        by_app[app].append((month, i))
    want = {}
    for app, months in by_app.items():
        months.sort()
        for k, (month, i) in enumerate(months):
            prev = months[k - 1][1] if k else None
            want[(app, month)] = None if (prev in (None, 0) or i is None) else (i - prev) / prev
    got = {(r["App"], r["MonthYear"]): r["Install_Growth"] for r in trends.trending_apps_all_months(h, 1).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) < 1e-9
