"""Documents to training tokens, in five stages.

``STAGES`` lists the stages in order. Each is a function of ``(spark, docs,
sf_dir)`` that returns the documents it keeps, with their columns; the last one
returns token ids. ``run`` applies them to the documents of a data folder and
writes each result as Parquet before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, decontaminate, exact_dedup, jaccard_join, quality
from marketlens.llm.queries import BYTE_VOCABULARY, benchmark_items, documents
from marketlens.llm.workspace import Workspace, released


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.drop_leaks(docs, benchmark_items(spark, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    work = Workspace(spark, "pipeline")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        with released():
            kept = work.keep(stage(spark, docs, sf_dir))
        if number:
            work.drop(docs)
        docs = kept
    return docs
