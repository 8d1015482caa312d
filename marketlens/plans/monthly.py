"""The batch run month by month: each delivery is added to what is already stored.

Every table that grows is kept as a log with one folder per delivery, so a
delivery writes only what it brings:

- ``apps``: the app rows that its re-scrapes changed (see :mod:`marketlens.streaming.listings`);
- ``reviews``: its new reviews, cleaned, with the digest of their raw row, by
  which later deliveries know them again;
- ``links``: those reviews with the ids of their apps, and earlier reviews whose
  app is listed only now;
- ``unlisted``: its scored reviews whose app is not listed yet. Later deliveries
  look only there for reviews to link, as a listed name stays listed;
- ``sums``: its scored reviews counted and summed per name and label. Sums of
  different deliveries add up, so the marts never read a review twice.

A delivery reads only the folders before its own and replaces only its own. So one
that stopped half-way is simply run again, a repeated one changes nothing, and each
leaves what a rebuild from everything delivered by then would give.

Tables that grow with the apps or reviews meet in merge joins, so none is broadcast
again for every delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import marts as M
from marketlens.operators.reviews import CLEAN_REVIEW_COLUMNS, SUMS, clean_review_columns, drop_missing, link_reviews, review_sums
from marketlens.plans.pipeline import build_marts
from marketlens.sources.store import TableStore
from marketlens.sources.tables import REVIEW_COLUMNS
from marketlens.streaming.listings import batch_number, merge_batch, names_after, start_log, table_after
from marketlens.streaming.reviews import row_digest, write_batch


def start(store: TableStore, apps: DataFrame, reviews: DataFrame) -> None:
    """Store the clean app table and the reviews from before the first delivery."""
    start_log(apps, store, "apps")
    _add_reviews(store, reviews, names_after(store, "apps", 0), 0)


def refresh(store: TableStore, batch_date: dt.date, updates: DataFrame, arrivals: DataFrame) -> None:
    """Add one delivery: re-scraped listings and newly arrived raw reviews.

    Afterwards the clean tables (:func:`clean_tables`), the five marts and the
    category snapshots hold everything delivered up to ``batch_date``.
    """
    batch = batch_number(batch_date)
    merge_batch(updates, store, "apps", batch)
    apps = store.replace(table_after(store, "apps", batch), f"apps_clean/{batch}")
    _add_reviews(store, arrivals, apps, batch)
    sums = store.replace(_linked_sums(store, apps, batch), f"linked_sums/{batch}")
    build_marts(store.child(f"marts/{batch}"), apps, sums)
    write_batch(category_snapshot(apps, sums).select(F.lit(batch_date).alias("Batch_Date"), "*"), store.path("snapshots"), batch)


def snapshots(store: TableStore) -> DataFrame:
    """One row per delivery and category."""
    return store.read("snapshots").drop("batch")


def clean_tables(store: TableStore, batch_date: dt.date) -> dict[str, DataFrame]:
    """The three clean tables as they stood after a delivery."""
    batch = batch_number(batch_date)
    apps = store.read(f"apps_clean/{batch}")
    # A name that lost ids when its listings were merged keeps the links of the id that stayed.
    linked = _up_to(store, "links", batch).join(apps.select("App_id", "App").hint("merge"), ["App_id", "App"], "left_semi")
    return {
        "apps_clean": apps,
        "reviews_clean": _up_to(store, "reviews", batch).select(*CLEAN_REVIEW_COLUMNS),
        "reviews_linked": linked.select("App_id", *CLEAN_REVIEW_COLUMNS),
    }


def category_snapshot(apps: DataFrame, sums: DataFrame) -> DataFrame:
    """Per category: apps, mean rating and price, linked reviews and their positive share."""
    per_app = sums.groupBy("App_id").agg(
        F.sum("Review_Rows").alias("rows"), F.sum(F.when(F.col("Sentiment") == "Positive", F.col("Review_Rows"))).alias("positive")
    )
    reviews = apps.select("App_id", "Category").join(per_app.hint("merge"), "App_id").groupBy(F.col("Category").alias("reviewed"))
    reviews = reviews.agg(F.sum("rows").alias("rows"), F.coalesce(F.sum("positive"), F.lit(0)).alias("positive"))
    categories = M.category_analysis(apps)
    return categories.join(reviews.hint("merge"), F.col("Category").eqNullSafe(F.col("reviewed")), "left").select(
        "Category", "Total_Apps", "Average_Rating", "Average_Price",
        F.coalesce("rows", F.lit(0)).alias("Review_Rows"), (F.col("positive") / F.col("rows")).alias("Positive_Share"),
    )


def _up_to(store: TableStore, table: str, batch: int) -> DataFrame:
    return store.read(table).where(F.col("batch") <= batch)


def _add_reviews(store: TableStore, raw: DataFrame, apps: DataFrame, batch: int) -> None:
    """Store the reviews that no earlier delivery had, link them, and sum them."""
    new = raw.select(*REVIEW_COLUMNS, row_digest(REVIEW_COLUMNS).alias("raw_row")).dropDuplicates(["raw_row"])
    if batch:
        new = new.join(_up_to(store, "reviews", batch - 1).select("raw_row").hint("merge"), "raw_row", "left_anti")
    write_batch(new.select(*clean_review_columns(), "raw_row"), store.path("reviews"), batch)
    new = store.read(f"reviews/batch={batch}")

    links = link_reviews(new, apps)
    if batch:
        before = names_after(store, "apps", batch - 1)
        first_listed = apps.join(before.select("App").distinct().hint("merge"), "App", "left_anti")
        links = links.unionByName(link_reviews(_up_to(store, "unlisted", batch - 1), first_listed))
    scored = drop_missing(new).select(*CLEAN_REVIEW_COLUMNS)
    store.replace_all({
        f"links/batch={batch}": links,
        f"unlisted/batch={batch}": scored.join(apps.select("App").hint("merge"), "App", "left_anti"),
        f"sums/batch={batch}": review_sums(scored, "App", "Sentiment"),
    })


def _linked_sums(store: TableStore, apps: DataFrame, batch: int) -> DataFrame:
    """Sums of all deliveries per app id, name and label."""
    sums = _up_to(store, "sums", batch).groupBy("App", "Sentiment").agg(*[F.sum(c).alias(c) for c in SUMS])
    return sums.join(apps.select("App", "App_id").hint("merge"), "App")


# ---- reference SQL (DuckDB) over the raw tables, stating the same results ----

def _monthly_refresh_sql() -> str:
    from marketlens.functions import duckdb_sql as D
    from marketlens.operators.apps import APPS_CLEAN_CTE, CLEAN_COLUMNS, TYPED_LISTING_SQL
    from marketlens.sources.tables import LISTING_COLUMNS

    order = ", ".join(
        ["batch_date DESC", f"{D.whole_number('reviews')} DESC NULLS LAST", f"{D.update_date('last_updated')} DESC NULLS LAST"]
        + [f"{c} ASC NULLS LAST" for c in LISTING_COLUMNS]
    )
    values = ", ".join(c for c in CLEAN_COLUMNS if c != "App_id")
    raw = ", ".join(REVIEW_COLUMNS)
    return f"""WITH {APPS_CLEAN_CTE}, batches AS (SELECT DISTINCT batch_date AS b FROM listing_updates
), winners AS (
  SELECT b, {values} FROM (SELECT b, {TYPED_LISTING_SQL},
    row_number() OVER (PARTITION BY b, {D.norm_name('app')} ORDER BY {order}) AS _pick
    FROM listing_updates JOIN batches ON batch_date <= b) WHERE _pick = 1
), apps AS (
  SELECT * FROM winners
  UNION ALL SELECT b, {values} FROM apps_clean a, batches WHERE NOT EXISTS (FROM winners w WHERE w.b = batches.b AND w.App = a.App)
), raw_reviews AS (
  SELECT b, {raw} FROM user_reviews, batches
  UNION SELECT b, {raw} FROM review_arrivals JOIN batches ON arrived_at < date_trunc('month', b) + INTERVAL 1 MONTH
), scored AS (
  SELECT b, {D.norm_name('app')} AS App, sentiment, {D.sentiment_score('sentiment_polarity')} AS p,
    {D.sentiment_score('sentiment_subjectivity')} AS s FROM raw_reviews
), per_name AS (
  SELECT b, App, count(*) AS rows, count(*) FILTER (WHERE sentiment = 'Positive') AS positive FROM scored
  WHERE p IS NOT NULL AND NOT isnan(p) AND s IS NOT NULL AND NOT isnan(s) GROUP BY 1, 2
)
SELECT b AS Batch_Date, Category, count(App)::BIGINT AS Total_Apps, {D.rounded_mean('Rating')} AS Average_Rating,
  {D.rounded_mean(D.price_numeric('Price'))} AS Average_Price, coalesce(sum(rows), 0)::BIGINT AS Review_Rows,
  sum(positive) / sum(rows) AS Positive_Share
FROM apps LEFT JOIN per_name USING (b, App) GROUP BY 1, 2"""


MONTHLY_REFRESH_SQL = _monthly_refresh_sql()
