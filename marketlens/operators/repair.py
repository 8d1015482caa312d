"""Raw listings repaired before they are cleaned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import normalize_name
from marketlens.operators.apps import preference_key
from marketlens.sources.tables import LISTING_COLUMNS

#: Columns that slide one place left when a listing loses its category.
SLIDING = LISTING_COLUMNS[1:]


def realign(listings: DataFrame) -> DataFrame:
    """``listings`` with slid fields moved back one column, and ``shifted`` where they were.

    A slid row has a type where its installs belong and no last field; what it
    lost is its category.
    """
    shifted = F.coalesce(F.col("installs").isin("Free", "Paid") & F.col("android_ver").isNull(), F.lit(False))
    rest = [c for c in listings.columns if c not in SLIDING]
    moved = [F.when(~shifted, F.col(c)).otherwise(F.col(left) if left else F.lit(None)).alias(c) for left, c in zip([None, *SLIDING], SLIDING)]
    return listings.select(*rest, *moved, shifted.alias("shifted"))


def repair_listings(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Every listing with slid fields moved back and missing values filled, and its ``repairs``.

    A missing value comes from the best scrape of the same app that has one:
    initial listings first, then the earliest update batch, then by the
    preference of the clean app table. Each app's best values are found by one
    aggregate, so an app listed very often costs one row per task.
    """
    rows = realign(listings.select(*LISTING_COLUMNS))
    undated = rows.withColumn("batch_date", F.lit(None).cast("date"))
    dated = realign(updates.select(*LISTING_COLUMNS, "batch_date"))
    scrapes = undated.unionByName(dated)
    order = preference_key([F.coalesce(F.unix_date("batch_date"), F.lit(-(1 << 31))).alias("batch")])
    best = scrapes.groupBy(normalize_name(F.col("app")).alias("name")).agg(*[
        F.min(F.when(~_missing(c), order)).getField(c).alias(f"best_{c}") for c in SLIDING
    ])
    joined = rows.join(best, normalize_name(F.col("app")) == F.col("name"), "left")
    filled = {c: _missing(c) & F.col(f"best_{c}").isNotNull() for c in SLIDING}
    tags = [F.when(F.col("shifted"), "shifted"), *[F.when(was, c) for c, was in filled.items()]]
    return joined.select(
        "app", *[F.when(was, F.col(f"best_{c}")).otherwise(F.col(c)).alias(c) for c, was in filled.items()],
        F.sort_array(F.array_compact(F.array(*tags))).alias("repairs"),
    )


def _missing(column: str) -> Column:
    """NULL, empty, or ``NaN`` in any case."""
    return F.col(column).isNull() | (F.col(column) == "") | (F.lower(column) == "nan")


# ---- reference SQL (DuckDB) over the raw tables, stating the same results ----

def _listing_repair_sql() -> str:
    from marketlens.functions import duckdb_sql as D

    slid = "coalesce(installs IN ('Free', 'Paid') AND android_ver IS NULL, false)"

    def moved(table: str, batch: str) -> str:
        values = ", ".join(f"CASE WHEN {slid} THEN {left} ELSE {c} END AS {c}" for left, c in zip(["NULL", *SLIDING], SLIDING))
        return f"SELECT app, {values}, {slid} AS shifted, {batch} AS batch_date FROM {table}"

    def gone(column: str) -> str:
        return f"({column} IS NULL OR {column} = '' OR lower({column}) = 'nan')"

    order = ", ".join(
        ["batch_date NULLS FIRST", f"{D.whole_number('reviews')} DESC NULLS LAST", f"{D.update_date('last_updated')} DESC NULLS LAST"]
        + [f"{c} NULLS LAST" for c in LISTING_COLUMNS]
    )
    best = ", ".join(f"first({c} ORDER BY {order}) FILTER (WHERE NOT {gone(c)}) AS best_{c}" for c in SLIDING)
    values = ", ".join(f"CASE WHEN {gone(c)} THEN coalesce(best_{c}, {c}) ELSE {c} END AS {c}" for c in SLIDING)
    repairs = D.reasons([("shifted", "shifted"), *[(c, f"{gone(c)} AND best_{c} IS NOT NULL") for c in SLIDING]])
    return f"""WITH listed AS ({moved('app_listings', 'NULL::DATE')}), scrapes AS (
  SELECT * FROM listed UNION ALL {moved('listing_updates', 'batch_date')}
), best AS (SELECT {D.norm_name('app')} AS name, {best} FROM scrapes GROUP BY 1)
SELECT app, {values}, {repairs} AS repairs FROM listed JOIN best ON {D.norm_name('app')} = name"""


LISTING_REPAIR_SQL = _listing_repair_sql()
