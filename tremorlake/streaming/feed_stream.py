"""Flatten feed responses as they arrive; a newer usable response replaces a page.

The stream keeps, per ``(slice_start, page_offset)``, the usable response
with the latest ``(fetched_at, doc_id)`` (a ``max_by`` aggregate in update
mode, so state holds one response per page).  Each micro-batch carries the
pages whose choice changed; their flattened features replace the page's
rows in a table partitioned by ``slice_start``.  Only the slices a batch
touches are rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.time import ntz_literal
from tremorlake.sources.feed import FLAT_COLUMNS, PAGE_KEY, flatten_features, parse_body, with_parsed

_FLAT_DDL = ("slice_start TIMESTAMP_NTZ, page_offset INT, pos INT, time BIGINT, place STRING, "
             "magnitude DOUBLE, longitude DOUBLE, latitude DOUBLE, depth DOUBLE")


def chosen_pages_stream(docs_stream: DataFrame) -> DataFrame:
    """Streaming latest usable response per slice page."""
    usable = with_parsed(docs_stream).where("usable")
    return (usable.groupBy(*PAGE_KEY)
            .agg(F.max_by(F.struct("doc_id", "fetched_at", "body"),
                          F.struct("fetched_at", "doc_id")).alias("c")))


class FlatFeedTable:
    """Flattened feature rows of the chosen responses, partitioned by slice."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
        self.name = f"{database}.feed_features"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({_FLAT_DDL.replace('slice_start TIMESTAMP_NTZ, ', '')}, "
                  "slice_start TIMESTAMP_NTZ) USING parquet PARTITIONED BY (slice_start)")
        self.database = database

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*FLAT_COLUMNS)

    def upsert_pages(self, chosen: DataFrame) -> None:
        """Replace the rows of every page in ``chosen`` with its features."""
        chosen = chosen.select(*PAGE_KEY, "c.doc_id", "c.fetched_at", "c.body",
                               parse_body(F.col("c.body"))["features"].alias("features")).persist()
        try:
            self._replace_pages(chosen)
        finally:
            chosen.unpersist()

    def _replace_pages(self, chosen: DataFrame) -> None:
        pages = chosen.select(*PAGE_KEY)
        slices = [r[0] for r in pages.select("slice_start").distinct().collect()]
        if not slices:
            return
        kept = (self.read().where(F.col("slice_start").isin([ntz_literal(s) for s in slices]))
                .join(pages, PAGE_KEY, "left_anti"))
        staging = f"{self.database}._feed_upsert_{uuid.uuid4().hex[:12]}"
        kept.unionByName(flatten_features(chosen)).write.format("parquet").saveAsTable(staging)
        try:
            staged = self.spark.table(staging)
            present = {r[0] for r in staged.select("slice_start").distinct().collect()}
            cols = self.spark.table(self.name).columns
            if present:
                (staged.select(*cols).write.option("partitionOverwriteMode", "dynamic")
                 .insertInto(self.name, overwrite=True))
            for s in slices:
                if s not in present:
                    self.spark.sql(
                        f"INSERT OVERWRITE TABLE {self.name} PARTITION (slice_start = TIMESTAMP_NTZ '{s}') "
                        "SELECT CAST(NULL AS INT), CAST(NULL AS INT), CAST(NULL AS BIGINT), CAST(NULL AS STRING), "
                        "CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) "
                        "WHERE false")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging}")


def run_feed_stream(spark: SparkSession, docs_stream: DataFrame, table: FlatFeedTable,
                    checkpoint: str) -> DataFrame:
    """Drain the response stream into ``table``; returns the flattened rows."""
    query = (chosen_pages_stream(docs_stream).writeStream.outputMode("update")
             .foreachBatch(lambda batch, _id: table.upsert_pages(batch))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()
