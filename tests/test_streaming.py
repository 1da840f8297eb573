"""Streams end where the batch jobs end."""

import os

import pytest

from pyspark.sql import functions as F

from tremorlake.plans import jobs
from tremorlake.session import run_folder
from tremorlake.sources.tables import read_table
from tremorlake.streaming.feed_stream import FlatFeedTable, run_feed_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stage_stats_stream_equals_batch(spark, sf001):
    got = jobs.stage_stats_streaming(spark, sf001).first().asDict()
    want = jobs.stage_stats(spark, sf001).first().asDict()
    assert got.pop("avg_magnitude") == pytest.approx(want.pop("avg_magnitude"), rel=1e-12)
    assert got == want


def test_raw_daily_counts_stream(spark, sf001):
    from tremorlake.functions.time import epoch_ms_to_date
    raw = read_table(spark, sf001, "quake_raw").where(F.col("time").isNotNull())
    expected = raw.groupBy(epoch_ms_to_date(F.col("time")).alias("date")).count()
    assert _rows(jobs.raw_daily_counts_streaming(spark, sf001)) == _rows(expected)


def test_feed_stream_over_several_batches_equals_batch_flatten(spark, sf001):
    # Land the responses in fetch order as several files, one per trigger.
    run = run_folder(spark, "test-feed-stream")
    docs = read_table(spark, sf001, "feed_docs")
    ordered = docs.orderBy("fetched_at", "doc_id").collect()
    step = max(1, len(ordered) // 4)
    for i in range(0, len(ordered), step):
        spark.createDataFrame(ordered[i:i + step], docs.schema).write.parquet(f"{run}/landing/part-{i:05d}")
    stream = (spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", "1")
              .parquet(f"{run}/landing/*"))
    table = FlatFeedTable(spark, "test_feed_" + os.urandom(4).hex(), f"{run}/tables")
    got = run_feed_stream(spark, stream, table, f"{run}/checkpoint")
    assert _rows(got) == _rows(jobs.flatten_features(spark, sf001))
