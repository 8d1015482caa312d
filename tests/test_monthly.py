"""The monthly refresh: repeated and restarted deliveries, and its tables against a rebuild."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import reviews
from marketlens.plans import monthly
from marketlens.sources import tables
from marketlens.sources.store import TableStore
from marketlens.sources.tables import LISTING_COLUMNS, REVIEW_COLUMNS


def _bag(df, columns=None):
    return Counter(tuple("NaN" if v != v else v for v in r) for r in df.select(*(columns or df.columns)).collect())


@pytest.fixture(scope="module")
def deliveries(spark, data_root):
    """Three months of the odd rows, with the reviews due in each."""
    d = f"{data_root}/odd"
    updates, arrivals = tables.listing_updates(spark, d), tables.review_arrivals(spark, d)
    found, earlier = [], F.lit(True)
    for month, after in [(9, 10), (10, 11), (11, 12)]:
        due = F.col("arrived_at") < F.lit(dt.datetime(2018, after, 1)).cast("timestamp_ntz")
        day = dt.date(2018, month, 1)
        found.append((day, updates.where(F.col("batch_date") == F.lit(day)), arrivals.where(due & earlier)))
        earlier = ~due
    return jobs.built_apps(spark, d), tables.reviews(spark, d), found


def _run(spark, folder, deliveries, order):
    apps, raw, found = deliveries
    store = TableStore(spark, str(folder))
    monthly.start(store, apps, raw)
    for i in order:
        monthly.refresh(store, *found[i])
    return store


def test_new_names_are_numbered_batch_by_batch(spark, tmp_path):
    def listing(name, **values):
        return tuple({"app": name, "category": "GAME", "reviews": "1", **values}.get(c) for c in LISTING_COLUMNS)

    schema = ", ".join(f"{c} string" for c in LISTING_COLUMNS)
    store = TableStore(spark, str(tmp_path))
    apps = jobs.A.clean_apps(spark.createDataFrame([listing("a"), listing("b"), listing("b ")], schema))
    monthly.start(store, apps, spark.createDataFrame([], ", ".join(f"{c} string" for c in REVIEW_COLUMNS)))
    for month, name in [(1, "B"), (2, "new")]:
        day = dt.date(2019, month, 1)
        updates = spark.createDataFrame([listing(name)], schema).withColumn("batch_date", F.lit(day))
        monthly.merge_batch(updates, store, "apps", monthly.batch_number(day))
    # The first batch merges ids 2 and 3, so 2 is the highest when the second one brings a new name.
    assert {(r["App_id"], r["App"]) for r in monthly.table_after(store, "apps").collect()} == {(1, "a"), (2, "b"), (3, "new")}
