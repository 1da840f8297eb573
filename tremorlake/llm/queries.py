"""Corpus jobs over exported tables; each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.storage import saved, with_ids
from tremorlake.llm import (boilerplate_lines, byte_bpe, chat_format, contamination, language_id, language_model,
                            licenses, near_duplicates, token_counts, url_filters, vector_codes, vector_search)


def _ranks(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingles are at least 85 % alike."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, threshold=0.85)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that the ids decode to."""
    decoded = byte_bpe.encode(_table(spark, folder, "documents"), _ranks(), decoded=True)
    return decoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram model."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _ranks())


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model trained on six sevenths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.score(docs, language_model.train(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on more than 5 % of its documents."""
    return boilerplate_lines.without_boilerplate(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return contamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; the source stands for the host."""
    return language_id.identify(_table(spark, folder, "documents"), keep=["doc_id", "lang"])


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, from its text, its lang attribute and its address."""
    text = F.regexp_replace(F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>", " "), r"<[^>]*>", " ")
    pages = _table(spark, folder, "pages").select(
        "page_id", F.parse_url("url", F.lit("HOST")).alias("host"), text.alias("text"),
        F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([a-z]+)""", 1)).alias("declared"))
    return language_id.identify(pages, declared_col="declared", host_col="host", keep=["page_id", "host", "declared"])


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by whole-number inner product."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations given as rows of turns, and digest what is read back from the result."""
    records = chat_format.turn_records(conversations)
    read = chat_format.read_back(chat_format.formatted(chat_format.canonical_turns(records)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       "formatted_chars")


def file_licenses(files: DataFrame) -> DataFrame:
    """Licence of every file, given as rows (doc_id, path, text)."""
    return licenses.scan(files, id_col="doc_id")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every web page under a small set of rules for hosts and paths."""
    rules = url_filters.rule_table(spark, allow=["org/", "com/fr/"], block=["example.org/es/", "example.org/en/1", "com/de/"])
    return url_filters.judge(_table(spark, folder, "pages"), rules)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of every embedding, its error, the error of all embeddings of its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress(_table(spark, folder, "embeddings"), keep=["label"])
    coded = saved(coded.withColumn("group", F.coalesce(F.col("label").cast("string"), F.lit(""))), "vector-codes")
    by_label = saved(coded.groupBy("group").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.flatten())).encode()).hexdigest()
    return with_ids(coded, by_label, "group", "inner").select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
