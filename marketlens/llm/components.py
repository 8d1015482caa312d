"""Connected groups of items, found without listing all pairs of a group.

Similar items meet under shared keys. Comparing all pairs under a key would
cost the square of a group's size, so items are first compared with a few
pivots of each key. Links join items into components, and afterwards only pairs
that lie in different components still matter. Further rounds compare those with
fresh pivots, and the last step compares what is left, each pair once. The
components equal those of comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.workspace import Workspace

#: Pivots that a large group shares out over its keys, in each round.
PIVOTS = (8,)


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    ``component`` is the smallest node that can be reached. Alternates two
    steps until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to its smallest neighbour. Both steps aggregate before
    they join, so a node with very many links is no bottleneck.
    """
    edges = work.keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges_up = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges_up.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges_up.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = work.keep(moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        work.drop(edges)
        edges = after
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def link_by_keys(
    postings: DataFrame,
    may_link: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
    work: Workspace,
    pivots: tuple[int, ...] = PIVOTS,
) -> DataFrame:
    """``(node, component)`` of all nodes linked with another one.

    ``postings`` has ``key``, ``node`` and an ``info`` struct, once per key and
    node. ``may_link`` tells from two infos under one key whether the pair can
    link; ``verify`` gets distinct pairs ``(a, b)``, a < b, and returns those
    that do. No pair is verified twice.
    """
    tried = links = groups = None
    for number, count in enumerate(pivots):
        placed = _placed(postings, groups)
        pivot_hash = F.xxhash64("node", F.pmod(F.xxhash64("key"), F.lit(count)), F.lit(number))
        chosen = placed.groupBy("key").agg(F.min_by(F.struct("node", "info", "component"), pivot_hash).alias("pivot"))
        met = placed.join(chosen, "key").where(
            (F.col("component") != F.col("pivot.component")) & may_link(F.col("info"), F.col("pivot.info"))
        )
        pairs = _ordered(met, F.col("node"), F.col("pivot.node"))
        pairs = work.keep(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        if pairs.isEmpty():
            break
        tried = pairs if tried is None else tried.unionByName(pairs)
        more = work.keep(verify(pairs))
        if groups is not None and more.isEmpty():
            continue
        links = more if links is None else links.unionByName(more)
        groups = work.keep(connected_components(links, work))
    if groups is None:
        return postings.select("node", F.col("node").alias("component")).limit(0)

    # What is left: pairs under one key in different components.
    placed = _placed(postings, groups)
    parts = placed.groupBy("key", "component").count()
    main = parts.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
    placed = work.keep(placed.join(main.where("parts > 1").drop("parts"), "key"))
    few = placed.where("component != main").select("key", *[F.col(c).alias(f"other_{c}") for c in ["node", "info", "component"]])
    crossing = placed.join(few, "key").where(
        (F.col("component") != F.col("other_component"))
        & ((F.col("component") == F.col("main")) | (F.col("node") < F.col("other_node")))
        & may_link(F.col("info"), F.col("other_info"))
    )
    rest = _ordered(crossing, F.col("node"), F.col("other_node")).join(tried, ["a", "b"], "left_anti")
    more = work.keep(verify(work.keep(rest)))
    if more.isEmpty():
        return groups
    return connected_components(links.unionByName(more), work)


def _placed(postings: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``postings`` with the component that each node belongs to so far."""
    if groups is None:
        return postings.withColumn("component", F.col("node"))
    return postings.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _ordered(pairs: DataFrame, one: Column, other: Column) -> DataFrame:
    return pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
