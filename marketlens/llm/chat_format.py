"""Training texts from conversations with typed content parts.

A turn holds plain text or a list of parts (text, image, audio, document). A
visitor renders each part in order: text is escaped, any other part becomes a
numbered placeholder, and its reference and the tokens that it will expand to
are recorded. Turns are framed by marks that begin with ``<|``. Inside texts and
roles every backslash and every ``|`` gets a backslash before it, so no content
can pass for a mark, and ``read_turns`` restores it exactly.

Everything runs as built-in expressions. A conversation's turns are brought
together because the result holds them as one string; memory follows the
longest conversation.

Null roles and texts count as empty, null part lists as no parts. Turns with
equal numbers (and repeated rows) all stay, ordered by role and text; a null
number comes first. Rows without a conversation id form one conversation with a
null id. An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


@dataclass(frozen=True)
class TokenCosts:
    """Tokens that attachments expand to when a model reads them."""

    image_tile: int = 28
    audio_per_second: float = 12.5
    document_page: int = 800


PART_TYPE = (
    "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
)


def escape(text: Column) -> Column:
    """``text`` changed reversibly so that it holds no mark or part of one."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expanded_tokens(part: Column, costs: TokenCosts) -> Column:
    """Tokens an attachment takes; 0 for text and for unknown sizes."""
    tiles = F.ceil(part["width"] / costs.image_tile) * F.ceil(part["height"] / costs.image_tile)
    by_kind: dict[str, Column] = {
        "image": tiles,
        "audio": F.ceil(part["seconds"] * costs.audio_per_second),
        "document": part["pages"] * F.lit(costs.document_page),
    }
    return F.coalesce(_visit(part, by_kind, F.lit(0)).cast("long"), F.lit(0).cast("long"))


def render_part(part: Column, number: Column) -> Column:
    """A part as it stands in the formatted text."""
    mark = F.concat(F.lit("<|"), part["kind"], F.lit(" "), number.cast("string"), F.lit("|>"))
    return _visit(part, dict.fromkeys(["image", "audio", "document"], mark), escape(part["text"]))


def _visit(part: Column, by_kind: dict[str, Column], otherwise: Column) -> Column:
    chosen = F
    for kind, value in by_kind.items():
        chosen = chosen.when(part["kind"] == kind, value)
    return chosen.otherwise(otherwise)


def text_part(text: Column) -> Column:
    """A list of one text part, for tables whose turns are plain text."""
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), *[F.lit(None).alias(c) for c in ["ref", "width", "height", "seconds", "pages"]])
    return F.array(part.cast(PART_TYPE))


def format_conversations(
    turns: DataFrame,
    parts: Callable[[DataFrame], Column] = lambda turns: text_part(turns["text"]),
    learn_roles: tuple[str, ...] = ("assistant",),
    costs: TokenCosts = TokenCosts(),
) -> DataFrame:
    """One row per ``conv_id``: the formatted text, what to learn from it, and its attachments.

    ``turns`` has ``conv_id``, ``turn`` and ``role``; ``parts`` gives a turn's
    list of parts. Result: ``conv_id``, ``n_turns``, ``formatted``,
    ``loss_spans`` (start and end in code points of what ``learn_roles`` say),
    ``attachments`` (turn, placeholder, ref, tokens) and ``attachment_tokens``.
    """
    shown = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce(parts(turns), F.array().cast(f"array<{PART_TYPE}>")).alias("parts"))
    shown = shown.select(
        "conv_id",
        "turn",
        "role",
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)).alias("head"),
        F.array_join(F.transform("parts", render_part), "").alias("said"),
        F.filter(
            F.transform(
                "parts",
                lambda part, i: F.struct(part["kind"].alias("kind"), render_part(part, i).alias("placeholder"), part["ref"].alias("ref"), expanded_tokens(part, costs).alias("tokens")),
            ),
            lambda part: part["kind"].isin("image", "audio", "document"),
        ).alias("attached"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    length = F.length("head") + F.length("said") + len(END)
    placed = shown.withColumn("place", F.row_number().over(order)).withColumn(
        "start", F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, -1))
    )
    start = F.coalesce("start", F.lit(0)) + F.length("head")
    gathered = placed.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "place",
                    F.concat("head", "said", F.lit(END)).alias("framed"),
                    F.col("role").isin(*learn_roles).alias("learn"),
                    start.alias("start"),
                    (start + F.length("said")).alias("end"),
                    F.transform("attached", lambda a: F.struct(F.col("turn").alias("turn"), a["placeholder"].alias("placeholder"), a["ref"].alias("ref"), a["tokens"].alias("tokens"))).alias("attached"),
                )
            )
        ).alias("turns")
    )
    attachments = F.flatten(F.col("turns.attached"))
    return gathered.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.framed", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``(role, text)``, unescaped."""
    framed = F.slice(F.split(formatted, r"<\|end\|>", -1), 1, F.size(F.split(formatted, r"<\|end\|>", -1)) - 1)
    return F.transform(
        framed,
        lambda turn: F.struct(
            unescape(F.substring_index(F.substring(turn, len(TURN) + 1, 1 << 30), SAYS, 1)).alias("role"),
            unescape(F.substring_index(turn, SAYS, -1)).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped, in order with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")
