"""Exact duplicates by distributed radix splitting on successive bytes.

Documents of equal length that agree in their first bytes form a group. Each
round splits the groups by the next bytes, eight times as many as the round
before. A document that is alone in its group is unique and leaves; a group
whose texts have ended holds equal texts and is done. So nearly all documents
leave in the first round, the number of rounds grows with the logarithm of the
longest repeated text, and equality is decided on the bytes themselves.

Groups are counted with partial sums before the shuffle and joined back, so a
text that makes up a large share of the rows never meets in one task.

A null text counts as empty. Of equal texts the row with the largest id stays
(a null id is smallest); of rows that repeat that id too, one stays. An empty
table gives an empty result. Input columns named like a result column are
replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.workspace import Workspace

#: Bytes compared in the first round, and the growth from round to round.
FIRST_BYTES = 64
GROWTH = 8

MARKS = ["keep_id", "group_size", "kept"]


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept`` for every row."""
    work = Workspace(docs.sparkSession, "exact-dedup")
    columns = [c for c in docs.columns if c not in MARKS]
    doc_id = F.col(f"doc.`{id_col}`")
    body = F.coalesce(F.col(f"doc.`{text_col}`"), F.lit("")).cast("binary")

    def digit(start: int, width: int) -> Column:
        return F.substring(body, start + 1, width)

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"))
    rows = rows.select("doc", F.octet_length(body).alias("length"), digit(0, FIRST_BYTES).alias("lead"))
    repeated = rows.groupBy("length", "lead").count().where("count > 1").select("length", "lead", F.lit(True).alias("open"))
    rows = rows.join(repeated, ["length", "lead"], "left").withColumn("open", F.coalesce("open", F.lit(False)))
    first = work.keep(rows.withColumn("row", F.monotonically_increasing_id()), partition_by="open")
    done = [first.where("not open").select("doc.*", doc_id.alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))]

    open_rows, group, read, width = first.where("open").drop("open"), ["length", "lead"], FIRST_BYTES, FIRST_BYTES * GROWTH
    while not open_rows.isEmpty():
        rows = open_rows.withColumn("digit", digit(read, width))
        read, width = read + width, width * GROWTH
        groups = rows.groupBy(*group, "digit").agg(
            F.count("*").alias("group_size"), F.max(F.struct(doc_id.alias("id"), "row")).alias("best")
        )
        rows = rows.join(groups, [*group, "digit"]).select(
            "doc", "row", "length", F.col("best.row").alias("group"), F.col("best.id").alias("keep_id"), "group_size"
        )
        split = work.keep(rows.withColumn("open", (F.col("group_size") > 1) & (F.col("length") > read)), partition_by="open")
        done.append(split.where("not open").select("doc.*", "keep_id", "group_size", (F.col("row") == F.col("group")).alias("kept")))
        open_rows, group = split.where("open").select("doc", "row", "length", "group"), ["group"]
    return reduce(DataFrame.unionByName, done)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("others")
    marked = mark_duplicates(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"), others), "id", "body")
    return marked.where("kept").select(*[F.col("body" if c == text_col else f"others.`{c}`").alias(c) for c in docs.columns])
