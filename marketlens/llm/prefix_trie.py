"""The prefix trie of conversations: which ones begin alike, and what sharing saves.

A node is a distinct sequence of first turns; the root is the empty one. Turns
are laid out as columns of turn ids, eight to a block, and one ROLLUP over these
columns counts the prefixes of all lengths together. Conversations that still
share their node at the end of a block go on in the next block, grouped by that
node; one that is alone there shares nothing further, so the rest of it is
written out at once. The number of steps therefore follows the longest shared
beginning, not the longest conversation. A second ROLLUP, from the last block to
the first, sums each node's subtree.

A node is named by its depth and its smallest conversation id. Turns are ordered
by turn number, null first; turns that share a number follow the order of their
digests. A null role or text counts as empty. Rows without a conversation id
belong to no conversation and are left out. An empty table has no nodes. Other
columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.digests import ordered_digests
from marketlens.llm.workspace import Workspace
from marketlens.operators.ids import dense_ids

#: Turn columns of a block.
BLOCK = 8
_TURNS = [f"turn_{i}" for i in range(BLOCK)]

#: A digest reads ids in runs of two to this power.
_RUN_BITS = 16


class Trie(NamedTuple):
    """``nodes``: one row per node. ``ends``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame, *order: str) -> DataFrame:
    """``turns`` with their ``position`` in the conversation, from 1, and its ``n_turns``.

    Positions come from one order over all rows, so a very long conversation is
    spread over many tasks. Rows are ordered by ``order``, nulls first.
    """
    numbered = dense_ids(turns, [F.col("conv_id"), *[F.col(c).asc_nulls_first() for c in order]], "number")
    spans = numbered.groupBy("conv_id").agg(F.min("number").alias("first"), F.count("*").alias("n_turns"))
    return numbered.join(spans, "conv_id").withColumn("position", F.col("number") - F.col("first") + 1).drop("number", "first")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may list further ``conv_id`` that have no turns; they
    belong to the root. A node has ``depth``, ``conv_id``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: summed over
    its subtree, the characters of each node's last text times the conversations
    that need not repeat it.
    """
    work = Workspace(turns.sparkSession, "prefix-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)), 1, 16)
    said = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.struct(turn_id.alias("id"), F.length(text).alias("chars")).alias("said"))
    numbered = work.keep(number_turns(said, "turn", "said").select("conv_id", "n_turns", "position", "said"))
    blocks = work.keep(_blocks(numbered, conversations))

    playing = blocks.where("block = 0").withColumn("node", F.lit(None).cast(blocks.schema["conv_id"].dataType))
    levels, ends, alone = [], [], []
    while True:
        depth = len(levels) * BLOCK
        level = work.keep(_shared_prefixes(playing, depth))
        levels.append(level)
        at = level.select(F.col("node").alias("at_node"), "path", F.col("conv_id").alias("at"), "n_convs")
        placed = playing.join(at, F.col("node").eqNullSafe(F.col("at_node")) & (_path() == F.col("path")))
        placed = work.keep(placed.select("conv_id", "n_turns", "at", "n_convs"))
        ends.append(placed.where(F.col("n_turns") <= depth + BLOCK).select(F.col("n_turns").alias("depth"), F.col("at").alias("node"), "conv_id"))
        going = placed.where(F.col("n_turns") > depth + BLOCK)
        alone.append(going.where("n_convs = 1").select("conv_id", F.lit(depth + BLOCK).alias("from")))
        shared = going.where("n_convs > 1").select("conv_id", F.col("at").alias("node"))
        if shared.isEmpty():
            break
        playing = work.keep(blocks.where(F.col("block") == len(levels)).join(shared, "conv_id"))

    tails = numbered.join(reduce(DataFrame.unionByName, alone), "conv_id").where(F.col("position") > F.col("from"))
    ends.append(tails.where("position = n_turns").select(F.col("position").alias("depth"), F.col("conv_id").alias("node"), "conv_id"))
    parts = [tails.select(
        F.col("position").alias("depth"), "conv_id", F.col("conv_id").alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"), F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
    )]
    below = None
    for number, level in reversed(list(enumerate(levels))):
        sums = work.keep(_subtree_sums(level, below))
        is_node = F.size("path") > 0 if number else F.lit(True)
        parts.append(sums.where(is_node).select(*parts[0].columns))
        below = sums.where(~is_node).select("node", F.col("n_leaves").alias("more_leaves"), F.col("saved_tokens").alias("more_saved"))

    nodes = work.keep(reduce(DataFrame.unionByName, parts))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), ["depth", "conv_id"], "left")
    return Trie(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0))), reduce(DataFrame.unionByName, ends))


def end_digests(ends: DataFrame) -> DataFrame:
    """``(depth, conv_id, sha256)``: SHA-256 of the ids ending at a node, ascending and comma-joined.

    Ids are first joined in sorted runs of bounded length, so also the ids of a
    conversation that is repeated very often are sorted by many tasks.
    """
    node = F.struct("depth", "node").alias("at")
    ordered = ends.select(node, "conv_id").repartitionByRange("at", "conv_id").sortWithinPartitions("at", "conv_id")
    runs = ordered.withColumn("run", F.shiftright(F.monotonically_increasing_id(), _RUN_BITS)).groupBy("at", "run")
    joined = runs.agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    key = joined.select(F.concat_ws(":", "at.depth", "at.node").alias("at"), "run", "ids")
    named = ordered_digests(key, "at", "run", "ids", b",")
    part = F.split("at", ":")
    return named.select(part[0].cast("long").alias("depth"), part[1].cast("long").alias("conv_id"), "sha256")


def _path() -> Column:
    """The turns of a block as an array, without the columns that hold none."""
    return F.array_compact(F.array(*_TURNS))


def _blocks(numbered: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and block, its turns as columns."""
    block = F.floor((F.col("position") - 1) / BLOCK).cast("int").alias("block")
    turns = F.sort_array(F.collect_list(F.struct("position", "said")))
    blocks = numbered.groupBy("conv_id", "n_turns", block).agg(turns.alias("turns"))
    blocks = blocks.select("conv_id", "n_turns", "block", *[F.get("turns", F.lit(i))["said"].alias(c) for i, c in enumerate(_TURNS)])
    if conversations is None:
        return blocks
    silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(numbered, "conv_id", "left_anti")
    none = F.lit(None).cast(numbered.schema["said"].dataType)
    return blocks.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("n_turns"), F.lit(0).alias("block"), *[none.alias(c) for c in _TURNS]))


def _rollup(rows: DataFrame, *sums: Column) -> DataFrame:
    """``sums`` for every node's block prefix, in ``path``; an empty one stands for the node itself."""
    rolled = rows.rollup("node", *_TURNS).agg(F.grouping_id().alias("left_out"), *sums)
    # A path with fewer turns than columns grouped by would count those that end earlier.
    kept = BLOCK - F.bit_count("left_out")
    return rolled.withColumn("path", _path()).where(F.size("path") == kept).drop("left_out", *_TURNS)


def _shared_prefixes(playing: DataFrame, depth: int) -> DataFrame:
    """The nodes of a block with their parents."""
    level = _rollup(playing, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_turns").alias("longest"))
    if depth:
        level = level.where(F.size("path") > 0)
    level = level.withColumn("depth", (F.size("path") + depth).cast("long"))
    above = level.select(F.col("node").alias("above_node"), F.col("path").alias("above_path"), F.col("conv_id").alias("above"))
    shorter = F.when(F.size("path") > 0, F.slice("path", F.lit(1), F.greatest(F.size("path") - 1, F.lit(0))))
    joined = level.join(above, F.col("node").eqNullSafe(F.col("above_node")) & (shorter == F.col("above_path")), "left")
    return joined.select(*level.columns, F.coalesce("above", "node").alias("parent_conv_id"))


def _subtree_sums(level: DataFrame, below: DataFrame | None) -> DataFrame:
    """Leaves and saved characters of a block's nodes, given those under its last column."""
    full = F.size("path") == BLOCK
    leaf = (F.col("longest") == F.col("depth")) | (full & (F.col("n_convs") == 1))
    saved = (F.col("n_convs") - 1) * F.coalesce(F.try_element_at("path", F.lit(-1))["chars"], F.lit(0))
    own = level.withColumn("n_leaves", leaf.cast("long")).withColumn("saved_tokens", saved)
    if below is not None:
        below = below.withColumnRenamed("node", "upper")
        own = own.join(below, full & (F.col("conv_id") == F.col("upper")), "left")
        own = own.withColumn("n_leaves", F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)))
        own = own.withColumn("saved_tokens", F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0)))
    turns = [F.get("path", F.lit(i)).alias(c) for i, c in enumerate(_TURNS)]
    own = own.select("node", *turns, "depth", "conv_id", "parent_conv_id", "n_convs", "n_leaves", "saved_tokens")
    # The node itself is the shallowest of its subtree and has the most conversations.
    return _rollup(
        own, F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.min_by("parent_conv_id", "depth").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
    )
