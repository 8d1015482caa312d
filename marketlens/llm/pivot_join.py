"""Near-duplicate embeddings, found through their nearest reference points.

Two thousand pivots describe the space: each vector is reduced to its eight
nearest pivots. Similar vectors share most of them, so vectors are listed under
every pair of their nearest pivots and two vectors meet only if they share at
least two. They are compared in the list of the first pair they share, once, by
the cosine of the whole vectors. Equal vectors are compared as one.

The index is fitted on a bounded sample: of ``SAMPLE`` vectors, those become
pivots that are not alike; random directions make up the number. Every vector is
indexed. For vectors spread evenly over 64 dimensions it finds 97% of the pairs
at a cosine of exactly 0.9 and all but a few in a thousand from 0.95.

Vectors that are null, all zero, or hold a null, NaN or infinite component link
with nothing; a shorter vector counts as filled up with zeros. Rows that share
an id count as separate vectors. A null id can link but names a component only
if it has no other id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.workspace import Workspace

SIMILAR = 0.9
PIVOTS = 2048
#: Pivots that describe a vector.
NEAREST = 8
#: Vectors that pivots are chosen from, and how alike two pivots may be.
SAMPLE = 8192
PIVOTS_ALIKE = 0.7


def unit_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a column at length one, and their places in it."""
    vectors = np.zeros((len(column), width))
    for at, vector in enumerate(column):
        if vector.is_valid and len(vector) and not vector.values.null_count:
            vectors[at, : len(vector)] = vector.values.to_numpy(zero_copy_only=False)
    largest = np.abs(vectors).max(axis=1, initial=0)
    usable = np.flatnonzero(np.isfinite(largest) & (largest > 0))
    scaled = vectors[usable] / largest[usable, None]
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True), usable


def choose_pivots(sample: pa.Array, width: int) -> np.ndarray:
    """``PIVOTS`` reference points: unlike vectors of the sample, then random directions."""
    vectors, _ = unit_vectors(sample, width)
    chosen = np.empty((0, width))
    for vector in vectors:
        if len(chosen) == PIVOTS:
            break
        if not len(chosen) or (chosen @ vector).max() < PIVOTS_ALIKE:
            chosen = np.vstack([chosen, vector])
    more = np.random.default_rng(0).normal(size=(PIVOTS - len(chosen), width))
    return np.vstack([chosen, more / np.linalg.norm(more, axis=1, keepdims=True)])


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, n_links, component_id)`` for every row of ``vectors``."""
    work = Workspace(vectors.sparkSession, "pivot-join")
    rows = work.keep_numbered(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "row")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    if width < 1:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    sample = rows.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    pivots = vectors.sparkSession.sparkContext.broadcast(choose_pivots(sample, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, usable = unit_vectors(batch.column(1), width)
            nearest = np.argpartition(-(units @ pivots.value.T), NEAREST, axis=1)[:, :NEAREST]
            nearest = np.sort(nearest, axis=1).astype(np.int32)
            lists = pa.ListArray.from_arrays(np.arange(len(usable) + 1, dtype=np.int32) * NEAREST, nearest.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(usable)), lists], ["row", "nearest"])

    described = rows.select("row", "vector").mapInArrow(describe, "row long, nearest array<int>")
    equal = F.sha2(F.to_json("vector").cast("binary"), 256).alias("equal")
    keyed = work.keep(described.join(rows.select("row", "id", equal), "row"))
    classes = keyed.groupBy("equal").agg(
        F.min("row").alias("node"), F.count("*").alias("copies"), F.min("id").alias("least_id"), F.any_value("nearest").alias("nearest")
    )
    classes = work.keep(classes)
    links = work.keep(_verified(_meeting(classes), rows.select(F.col("row").alias("node"), "vector"), width))

    both = links.select(F.col("a").alias("node"), F.col("copies_b").alias("others")).unionByName(
        links.select(F.col("b").alias("node"), F.col("copies_a").alias("others"))
    )
    found = both.groupBy("node").agg(F.sum("others").alias("others"))
    placed = classes.drop("nearest").join(found, "node", "left").join(connected_components(links.select("a", "b"), work), "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    named = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    n_links = (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")
    linked = keyed.join(placed.join(named, "component").select("equal", n_links, "component_id"), "equal").drop("id")
    return rows.join(linked, "row", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def _meeting(classes: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of nodes that share two pivots or more, each once."""
    first, second = F.explode("nearest"), F.explode("nearest")
    listed = classes.select("node", "copies", "nearest", first.alias("first")).select("*", second.alias("second")).where("first < second")
    one, other = (listed.select("first", "second", *[F.col(c).alias(f"{c}_{side}") for c in ["node", "copies", "nearest"]]) for side in "ab")
    shared = F.array_intersect("nearest_a", "nearest_b")
    met = one.join(other, ["first", "second"]).where("node_a < node_b")
    met = met.where((F.get(shared, F.lit(0)) == F.col("first")) & (F.get(shared, F.lit(1)) == F.col("second")))
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "copies_a", "copies_b")


def _verified(pairs: DataFrame, vectors: DataFrame, width: int) -> DataFrame:
    """The pairs whose cosine, in double precision, reaches ``SIMILAR``."""
    columns = pairs.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, _ = unit_vectors(batch.column(4), width)
            right, _ = unit_vectors(batch.column(5), width)
            linked = np.einsum("ij,ij->i", left, right) >= SIMILAR
            yield pa.RecordBatch.from_arrays(batch.columns[:4], columns).filter(pa.array(linked))

    left, right = (vectors.select(F.col("node").alias(c), F.col("vector").alias(f"vector_{c}")) for c in "ab")
    compared = pairs.join(left, "a").join(right, "b").select(*columns, "vector_a", "vector_b")
    return compared.mapInArrow(compare, pairs.schema)
