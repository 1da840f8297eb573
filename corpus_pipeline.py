"""From raw documents to token ids: language, boilerplate, near duplicates, contamination, encoding.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with
their columns; the last returns token ids. run() applies them to the documents in a
folder of exported tables and writes each stage's result before the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm import boilerplate_lines, byte_bpe, contamination, language_id, near_duplicates
from tremorlake.llm.storage import saved, with_ids


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the supported languages."""
    return language_id.identify(docs).where("accepted").select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many of its documents."""
    cleaned = boilerplate_lines.without_boilerplate(docs)
    length = F.when(F.col("dropped_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    repeated = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return with_ids(docs, saved(repeated, "repeated-ids"), "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaking = contamination.contaminated(docs, benchmark).select("doc_id").distinct()
    return with_ids(docs, saved(leaking, "leaking-ids"), "doc_id", "left_anti")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, their number, and the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode(docs, ranks, decoded=True).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", known_language),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
