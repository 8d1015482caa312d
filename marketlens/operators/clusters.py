"""Clusters of app-name spellings that denote one app.

Two spellings are linked when they agree after lower-casing and stripping
outer spaces, or after lower-casing and dropping everything but letters and
digits. The first implies the second, so the letters and digits alone tell the
clusters apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import alnum_key


def name_nodes(*names: DataFrame) -> DataFrame:
    """Distinct raw ``app`` values across the given frames."""
    nodes = None
    for df in names:
        part = df.select("app")
        nodes = part if nodes is None else nodes.unionByName(part)
    return nodes.where(F.col("app").isNotNull()).distinct()


def app_name_clusters(nodes: DataFrame) -> DataFrame:
    """One row per node: ``app``, its cluster's smallest name ``Cluster`` and the cluster ``Size``."""
    keyed = nodes.select("app", alnum_key(F.col("app")).alias("_key"))
    clusters = keyed.groupBy("_key").agg(F.min("app").alias("Cluster"), F.count(F.lit(1)).alias("Size"))
    return keyed.join(clusters, "_key").select("app", "Cluster", "Size")


# ---- reference SQL (DuckDB) over the raw tables, stating the same results ----

APP_NAME_CLUSTERS_SQL = """WITH RECURSIVE nodes AS (
  SELECT DISTINCT app FROM (SELECT app FROM app_listings UNION ALL SELECT app FROM user_reviews) WHERE app IS NOT NULL
), keyed AS (
  SELECT app, trim(lower(app), ' ') AS k1, regexp_replace(lower(app), '[^\\p{L}\\p{Nd}]', '', 'g') AS k2 FROM nodes
), edges AS (
  SELECT a.app AS s, b.app AS t FROM keyed a JOIN keyed b ON a.k1 = b.k1
  UNION SELECT a.app, b.app FROM keyed a JOIN keyed b ON a.k2 = b.k2
), reach(s, t) AS (
  SELECT s, t FROM edges UNION SELECT r.s, e.t FROM reach r JOIN edges e ON r.t = e.s
)
SELECT s AS app, min(t) AS Cluster, count(DISTINCT t)::BIGINT AS Size FROM reach GROUP BY s"""
