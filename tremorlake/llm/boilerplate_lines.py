"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.storage import BROADCAST_ROWS, saved

#: Pages come from a site's few page templates, and a template's own lines stand on all
#: of its pages. One page in twenty finds the lines of every template of a site that
#: spreads its pages over up to twenty of them.
MAX_SHARE = 0.05
#: A line of two pages may come from one page and its copy; from three on it counts as repeated.
MIN_PAGES = 3


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(docs: DataFrame, text_col: str = "text", host_col: str = "source", *,
                max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Rows (host, lines): the hashes of each host's boilerplate lines.

    A line is boilerplate if it stands on at least min_pages pages of the host and
    on more than max_share of them. Hosts of all sizes are held to the same share;
    min_pages only says what counts as repeated. A host has at most as many such lines as an
    average page has lines, divided by max_share.
    """
    pages = docs.select(F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                        F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "\n").alias("lines"))
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    distinct = F.array_distinct(F.transform(F.filter("lines", lambda line: F.trim(line) != ""), _line_hash))
    counts = (pages.select("host", F.explode(distinct).alias("line")).groupBy("host", "line")
              .agg(F.count("*").alias("having")).where(F.col("having") >= min_pages))
    return (counts.join(totals, "host").where(F.col("having") > max_share * F.col("pages"))
            .groupBy("host").agg(F.collect_list("line").alias("lines")))


def without_boilerplate(docs: DataFrame, text_col: str = "text", host_col: str = "source", *,
                        max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """The rows of docs with boilerplate lines cut from their texts, and dropped_lines, their number.

    Lines are compared without the spaces around them; blank lines always stay.
    Every row stays, if need be with an empty text, and null texts stay null. Rows
    without host count as one host. A column named dropped_lines is replaced.
    """
    found = saved(boilerplate(docs, text_col, host_col, max_share=max_share, min_pages=min_pages)
                  .toDF("__host", "__boilerplate"), "boilerplate")
    if (found.select(F.sum(F.size("__boilerplate"))).first()[0] or 0) <= BROADCAST_ROWS:
        found = F.broadcast(found)
    joined = docs.join(found, F.coalesce(docs[host_col].cast("string"), F.lit("")) == found["__host"], "left")
    lines = F.split(F.col(text_col).cast("string"), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("__boilerplate"), _line_hash(line)) | (F.trim(line) == ""))
    hit = F.col("__boilerplate").isNotNull() & F.col(text_col).isNotNull()
    out = joined.withColumn("__kept", F.when(hit, kept))
    dropped = F.coalesce(F.size(lines) - F.size("__kept"), F.lit(0))
    text = F.when(hit, F.array_join("__kept", "\n")).otherwise(F.col(text_col))
    return out.withColumns({"dropped_lines": dropped, text_col: text}).drop("__host", "__boilerplate", "__kept")
