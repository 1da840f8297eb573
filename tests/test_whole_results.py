"""Rows that a job must not lose, and inputs that must fail it, with results worked out by hand."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tremorlake.operators.ranking import exact_medians, value_counts
from tremorlake.streaming.feed_stream import FlatFeedTable

HEADER = "time,place,magnitude,longitude,latitude,depth,file_name"
DAY = dt.datetime(2024, 3, 17)


def body(*places, time=5):
    return json.dumps({"features": [{"properties": {"time": time, "place": p, "mag": 1.0}, "geometry": {"coordinates": [1.0, 2.0, 3.0]}}
                                    for p in places]})


def responses(spark, *rows):
    made = [(k, DAY, page, DAY + dt.timedelta(minutes=k), status, text) for k, (page, status, text) in enumerate(rows)]
    return spark.createDataFrame(made, "doc_id long, slice_start timestamp_ntz, page_offset int, fetched_at timestamp_ntz, http_status int, body string")


def lines(spark, *texts, file_name="f.csv"):
    rows = [(file_name, "c", n, text) for n, text in enumerate([HEADER, *texts], 1)]
    return spark.createDataFrame(rows, "file_name string, chunk string, line_no long, line string")


def test_replacing_a_page_keeps_the_others_in_any_time_zone(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        table = FlatFeedTable(spark, "feed_zone", str(tmp_path / "feed"))
        for page, place in ((0, "a"), (40, "b"), (40, "c")):
            chosen = responses(spark, (page, 200, body(place))).select(
                "slice_start", "page_offset", F.struct("doc_id", "fetched_at", "body").alias("c"))
            table.upsert_pages(chosen)
        assert sorted((r["page_offset"], r["place"]) for r in table.read().collect()) == [(0, "a"), (40, "c")]
    finally:
        spark.sql("DROP DATABASE IF EXISTS feed_zone CASCADE")
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("values, median", [
    ([1.0, math.inf, 3.0], 3.0), ([-math.inf, -math.inf, 5.0], -math.inf), ([1.0, 2.0, math.inf, -math.inf], 1.5), ([None, math.nan], None)])
def test_median_with_infinite_values(spark, values, median):
    assert exact_medians(value_counts(spark.createDataFrame([(v, 1.0) for v in values], "v double, w double"), ["w", "v"]), ["w", "v"]).first() == (1.0, median)
