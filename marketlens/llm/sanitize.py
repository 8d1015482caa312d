"""Personal data in whole texts, and the words around it that give it away.

Four patterns find e-mail and IP addresses, payment cards (with their check
digit) and phone numbers. Each value found is a protected entity. The corpus
then tells how strongly a word in the same document reveals it: the pointwise
mutual information of the two over documents, as a share of the information in
the entity itself, is 1 for a word that occurs nowhere else and 0 for an
everyday one. A rare word meets some entity by chance, so one text is no
evidence: a word that they share ``n`` different texts with keeps ``(n - 1) / n``
of its score. Names, words with a capital letter inside a sentence, keep all of
it, since they can give a person away in a single text. Words above ``REMOVE_FROM`` are removed, those above
``GENERALISE_FROM`` are replaced by what kind of word they are, wherever they
stand in a document that holds the entity.

Everything runs as built-in expressions. Only words of documents with entities
are paired with them, and entities that occur in the same documents are paired
once, since their words score alike; word counts cover every text.

Positions count code points, ends are exclusive. Matches of one kind don't
overlap, the leftmost wins, and a match that fails its test still uses up its
characters. Null and empty texts have no spans. Rows are independent, so
repeated rows and ids give repeated results; an empty table gives an empty one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.workspace import Workspace

GENERALISE_FROM = 0.6
REMOVE_FROM = 0.9

#: Kinds in the order in which spans with equal start are listed.
KINDS = ["email", "ip", "card", "phone", "general", "removed"]

# Possessive repeats and the look-behind keep matching linear on long runs.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9]|)"
_WORD = r"\p{L}{3,}"

def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def weighed(at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        return F.when(at % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, at: sum_ + weighed(at))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _passes_luhn(value)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def occurrences(texts: DataFrame, patterns: list[str]) -> DataFrame:
    """``(row, kind, at, gap, value, start, end)`` of every match in the texts ``(row, text)``.

    ``kind`` is the pattern's index, ``at`` numbers its matches in a text, and
    ``gap`` is the text since the match before. Takes time in proportion to the text.
    """
    text = F.col("text")
    cuts = [
        F.when(text.rlike(pattern), F.struct(F.lit(kind).alias("kind"), F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values")))
        for kind, pattern in enumerate(patterns)
    ]
    cut = texts.select("row", F.explode(F.array_compact(F.array(*cuts))).alias("cut")).select("row", "cut.*")
    parts = cut.select("row", "kind", F.posexplode(F.arrays_zip(F.col("gaps").alias("gap"), F.col("values").alias("value"))).alias("at", "part"))
    parts = parts.select("row", "kind", "at", "part.*").where("value is not null")
    end = F.sum(F.length("gap") + F.length("value")).over(Window.partitionBy("row", "kind").orderBy("at")).cast("int")
    return parts.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))


def words_outside(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``(row, word, named, start, end)`` of every word that no span of ``found`` touches."""
    named = F.col("value").rlike(r"^\p{Lu}") & (F.col("at") > 0) & ~F.col("gap").rlike(r"[.!?:\n]")
    words = occurrences(texts, [_WORD]).select("row", F.lower("value").alias("word"), named.alias("named"), "start", "end")
    spans = found.select("row", F.lit(None).cast("string").alias("word"), F.lit(False).alias("named"), "start", "end")
    in_order = Window.partitionBy("row").orderBy("start", F.col("word").isNotNull())
    covered = F.coalesce(F.max(F.when(F.col("word").isNull(), F.col("end"))).over(in_order), F.lit(0))
    following = F.coalesce(F.lead("start").over(in_order), F.col("end"))
    placed = words.unionByName(spans).withColumn("covered", covered).withColumn("following", following)
    return placed.where("word is not null and covered <= start and following >= end").drop("covered", "following")


def revealing_words(entities: DataFrame, words: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """``(row, word, disclosure)`` of words that give away an entity of their document.

    ``entities`` has ``row``, ``value`` and the hash ``same`` that equal texts share;
    ``words`` has ``row``, ``word`` and ``named``.
    """
    total = float(docs.count())
    held = entities.select("row", "same", "value").distinct()
    places = held.groupBy("value").agg(F.count("*").alias("value_docs"), F.bit_xor(F.xxhash64("row")).alias("places"))
    held = held.join(places, "value").select("row", "same", "places", "value_docs").distinct()
    met = held.join(words.groupBy("row", "word").agg(F.max("named").alias("named")), "row")
    texts = met.groupBy("places", "value_docs", "word", "same").agg(F.count("*").alias("both"), F.max("named").alias("named"))
    both = texts.groupBy("places", "value_docs", "word").agg(F.sum("both").alias("both"), F.count("*").alias("texts"), F.max("named").alias("named"))
    both = both.where("named or texts > 1")
    counts = docs.select(F.explode(F.array_distinct(F.split(F.lower(text_col), r"[^\p{L}]+"))).alias("word")).groupBy("word").agg(F.count("*").alias("word_docs"))
    shared = F.log2(F.col("both") * total / (F.col("value_docs") * F.col("word_docs")))
    own = F.log2(total / F.col("value_docs"))
    evidence = F.when(F.col("named"), 1.0).otherwise((F.col("texts") - 1) / F.col("texts"))
    disclosure = F.when(own > 0, F.least(shared / own, F.lit(1.0)) * evidence).otherwise(0.0)
    telling = both.join(counts, "word").withColumn("disclosure", disclosure).where(F.col("disclosure") >= GENERALISE_FROM)
    return telling.join(held, ["places", "value_docs"]).groupBy("row", "word").agg(F.max("disclosure").alias("disclosure"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for every document; spans are sorted ``(start, kind, end)``.

    ``kind`` is an index into ``KINDS``.
    """
    work = Workspace(docs.sparkSession, "sanitize")
    text = F.col(text_col)
    promising = reduce(Column.__or__, [text.rlike(pattern) for pattern in PATTERNS.values()])
    rows = work.keep_numbered(docs.select(F.col(id_col).alias("doc_id"), F.when(promising, text).alias("text")), "row")
    texts = rows.where("text is not null").select("row", "text")
    valid = reduce(Column.__or__, [(F.col("kind") == i) & _valid(kind, F.col("value")) for i, kind in enumerate(PATTERNS)])
    found = work.keep(occurrences(texts, list(PATTERNS.values())).where(valid).select("row", "start", "kind", "end", "value"))
    affected = texts.join(found.select("row").distinct(), "row", "left_semi")
    words = work.keep(words_outside(affected, found))
    entities = found.select("row", F.lower("value").alias("value")).join(affected.select("row", F.xxhash64("text").alias("same")), "row")
    telling = revealing_words(entities, words, docs, text_col)

    kind = F.when(F.col("disclosure") >= REMOVE_FROM, KINDS.index("removed")).otherwise(KINDS.index("general"))
    added = words.join(telling, ["row", "word"]).select("row", "start", kind.alias("kind"), "end")
    spans = found.drop("value").unionByName(added).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return rows.select("doc_id", "row").join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, or by nothing if removed."""
    shown = F.array(*[F.lit("" if kind == "removed" else "[name]" if kind == "general" else f"[{kind}]") for kind in KINDS])

    def replace(done: Column, span: Column) -> Column:
        clear = span["start"] >= done["at"]
        kept = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.element_at(shown, span["kind"] + 1))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(clear, kept).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, replace, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
