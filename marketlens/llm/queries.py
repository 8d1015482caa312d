"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and reads every row and whole text of
its table. Results carry ids, counts and digests of what the operator produced.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, decontaminate, exact_dedup, jaccard_join, license_scan, pivot_join, prefix_trie, quality, sanitize, secret_scan, token_alignment

#: Rank file of the byte-level vocabulary, inside the tokenizer folder.
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
#: The two tokenizers whose tokens are aligned.
ALIGNED = ["byte_bpe_50k.json", "piece_bpe_32k.model"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def spans_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document into token ids and decode the ids again."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    ids = documents(spark, data_dir).select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("token_ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    marked = exact_dedup.mark_duplicates(documents(spark, data_dir).select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the pattern finds, and all spans."""
    found = documents(spark, data_dir).select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "checked")
    return found.select(
        "doc_id",
        *[count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in ["assign", "access", "hex", "checked"]],
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("found")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return jaccard_join.similar_documents(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items as ``item_id``, ``question`` and ``answer``."""
    question, answer = decontaminate.question_and_answer(F.coalesce("text", F.lit("")))
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test item found in a document, with how much of it was found."""
    return decontaminate.find_leaks(documents(spark, data_dir), benchmark_items(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document and whether it is good enough to keep."""
    docs = documents(spark, data_dir)
    scored = docs.select("doc_id", quality.quality_scores(docs).alias("score"))
    return scored.withColumn("kept", F.col("score") >= quality.KEEP_FROM)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and words that reveal it."""
    found = sanitize.find_personal_data(documents(spark, data_dir))
    named = F.transform("spans", lambda s: F.struct(F.element_at(F.array(*map(F.lit, sanitize.KINDS)), s["kind"] + 1).alias("kind"), s["start"], s["end"]))
    named = found.select("doc_id", named.alias("spans"))
    base = F.filter("spans", lambda s: s["kind"].isin(*sanitize.PATTERNS))
    return named.select(
        "doc_id",
        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in sanitize.PATTERNS],
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document or line that is a known licence text or notice."""
    return license_scan.find_licenses(documents(spark, data_dir))


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every shared beginning of conversations, with a digest of the ids that end there."""
    nodes, ends = prefix_trie.build_trie(turns, conversations)
    return nodes.join(prefix_trie.end_digests(ends), ["depth", "conv_id"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links of every vector, the group it belongs to, and whether it stands for the group."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    found = pivot_join.similar_vectors(vectors).withColumnRenamed("id", "vec_id")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers group in every document, and how usual their links are."""
    paths = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ALIGNED]
    return token_alignment.align(documents(spark, data_dir), *paths).withColumnRenamed("id", "doc_id")
