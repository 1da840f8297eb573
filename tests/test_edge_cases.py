"""Hand-worked edge cases on small frames built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tremorlake.functions import (
    coordinate_or_zero, epoch_ms_to_second, epoch_ms_to_timestamp, format_fixed2,
    magnitude_class, place_name, place_region, window_epoch_bounds,
)
from tremorlake.operators import analytics, maps, regression
from tremorlake.operators.maintenance import in_window
from tremorlake.operators.maintenance import assign_ids
from tremorlake.operators.ranking import exact_medians, value_counts


PLACES = [
    ("7 km WNW of Cobb, CA", "7 km WNW", "Cobb, CA"),
    ("south of the Fiji Islands", "south", "the Fiji Islands"),
    ("5 km N of Gulf of Alaska", "5 km N", "Gulf"),
    ("Town, County, State", "State", "Town"),
    ("Town,", "", "Town"),
    ("\tTown , State", "State", "Town"),
    ("Gulf Of Alaska", "Unknown", "Gulf Of Alaska"),
    (" Ridge ", "Unknown", " Ridge "),
    ("", "Unknown", ""),
    (None, "Unknown", None),
    ("\u3000 12 km NE of X \u2009, Y\u2009", "12 km NE", "X \u2009, Y"),
    ("a of of b", "a", "of b"),
    ("NaN", "Unknown", "NaN"),
]


def test_place_rules(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PLACES], "p string")
    got = df.select("p", place_region(F.col("p")).alias("r"), place_name(F.col("p")).alias("n")).collect()
    assert [(r.p, r.r, r.n) for r in got] == PLACES


def test_strip_matches_python(spark):
    # Every character Python's str.strip removes, and a few it keeps.
    chars = [chr(c) for c in range(0x3100) if chr(c).isspace()] + ["​", "x"]
    df = spark.createDataFrame([(f"{c}a of b{c}",) for c in chars], "p string")
    got = [r[0] for r in df.select(place_region(F.col("p"))).collect()]
    assert got == [f"{c}a".strip() for c in chars]


def test_coordinates(spark):
    rows = [([1.0, 2.0, 3.0],), ([1.0, 2.0, None],), ([1.0, 2.0],), ([],), (None,), ([1.0, 2.0, 3.0, 4.0],)]
    df = spark.createDataFrame(rows, "c array<double>")
    got = [tuple(r) for r in df.select(*[coordinate_or_zero(F.col("c"), i) for i in range(3)]).collect()]
    assert got == [(1, 2, 3), (1, 2, None), (1, 2, 0), (0, 0, 0), (0, 0, 0), (1, 2, 3)]


def test_window_bounds_and_delete_bound(spark):
    lo_ms, hi_ms = window_epoch_bounds(dt.date(2024, 1, 30), 15)
    assert (lo_ms, hi_ms) == (1705276800000, 1706659200999)
    times = [1705276799999, 1705276800000, 1706659200000, 1706659200999, 1706659201000, None]
    df = spark.createDataFrame([(t,) for t in times], "time long")
    selected = [r[0] for r in df.where(F.col("time").between(lo_ms, hi_ms)).collect()]
    assert selected == [1705276800000, 1706659200000, 1706659200999]
    with_dt = df.withColumn("dt", epoch_ms_to_timestamp(F.col("time")))
    exact = in_window(dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 31))
    deleted = [r[0] for r in with_dt.where(exact).collect()]
    assert deleted == [1705276800000, 1706659200000]


def test_epoch_conversions_keep_ms_and_truncate(spark):
    df = spark.createDataFrame([(1705276800123,), (-1500,), (9_000_000_000_000_000,)], "t long")
    got = df.select(epoch_ms_to_timestamp(F.col("t")), epoch_ms_to_second(F.col("t"))).collect()
    assert got[0][0] == dt.datetime(2024, 1, 15, 0, 0, 0, 123000)
    assert got[0][1] == dt.datetime(2024, 1, 15)
    assert got[1][0] == dt.datetime(1969, 12, 31, 23, 59, 58, 500000)
    assert got[1][1] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert got[2][0] is None and got[2][1] is None


def _stage(spark, rows):
    return spark.createDataFrame(rows, "id long, dt timestamp_ntz, region string, magnitude double, "
                                       "depth double, latitude double, longitude double")


def test_histogram_edges(spark):
    df = _stage(spark, [(i, None, None, m, None, None, None) for i, m in enumerate([0.0, 1.0, 18.0, 19.0])])
    got = {r.bin: r["count"] for r in analytics.magnitude_histogram(df).collect()}
    assert got == {**{b: 0 for b in range(19)}, 0: 1, 1: 1, 18: 2}
    same = _stage(spark, [(1, None, None, 2.0, None, None, None), (2, None, None, 2.0, None, None, None)])
    got = {r.bin: r["count"] for r in analytics.magnitude_histogram(same).collect()}
    assert got[18] == 2 and sum(got.values()) == 2
    empty = _stage(spark, [(1, None, None, None, None, None, None), (2, None, None, float("nan"), None, None, None)])
    assert analytics.magnitude_histogram(empty).count() == 0


def test_center_skips_missing(spark):
    df = _stage(spark, [(i, None, None, m, None, None, None)
                        for i, m in enumerate([1.0, 2.0, 3.0, 10.0, None, float("nan")])])
    row = analytics.magnitude_center(df).first()
    assert (row.mean, row.median) == (4.0, 2.5)


def median(df, col):
    return exact_medians(value_counts(df, [col]), [col]).first()[0]


def test_exact_medians(spark):
    values = [float(v) * 0.37 - 1000 for v in range(20_001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert median(df, "x") == sorted(values)[10_000]
    df2 = spark.createDataFrame([(v,) for v in values[:-1]], "x double")
    s = sorted(values[:-1])
    assert median(df2, "x") == (s[9_999] + s[10_000]) / 2


def test_moving_average_and_peak(spark):
    days = [(dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 2), 4), (dt.date(2024, 1, 9), 6), (dt.date(2024, 1, 10), 8)]
    daily = spark.createDataFrame(days, "date date, count long")
    got = [r.moving_avg for r in analytics.with_moving_avg(daily).orderBy("date").collect()]
    assert got == [None, None, 4.0, 6.0]
    rows = [(i, dt.datetime(2024, 1, 1 + (i % 2), 5), "r", 1.0, 1.0, 0.0, 0.0) for i in range(10)]
    peak = analytics.peak_day(_stage(spark, rows)).first()
    assert (peak.date, peak["count"]) == (dt.date(2024, 1, 1), 5)


def test_regression_examples(spark):
    pts = [(0.0, 1.0), (10.0, 3.0), (20.0, 2.0), (30.0, 4.0)]
    df = _stage(spark, [(i, None, None, y, x, None, None) for i, (x, y) in enumerate(pts)])
    r = regression.depth_magnitude_regression(df).first()
    assert r.slope == pytest.approx(0.08) and r.intercept == pytest.approx(1.3)
    assert r.r_value == pytest.approx(0.8) and r.p_value == pytest.approx(0.2)
    assert r.std_err == pytest.approx(0.042426, abs=1e-6)
    flat = _stage(spark, [(i, None, None, 1.0, float(i + 1), None, None) for i in range(3)])
    r = regression.depth_magnitude_regression(flat).first()
    assert r.slope == 0 and r.r_value == 0
    const_x = _stage(spark, [(1, None, None, 1.0, 1.0, None, None), (2, None, None, 2.0, 1.0, None, None)])
    r = regression.depth_magnitude_regression(const_x).first()
    assert all(r[c] is None for c in ("slope", "intercept", "r_value", "p_value", "std_err"))
    two = _stage(spark, [(1, None, None, 1.0, 1.0, None, None), (2, None, None, 2.0, 3.0, None, None)])
    r = regression.depth_magnitude_regression(two).first()
    assert (r.std_err, r.p_value) == (0.0, 0.0)
    assert regression.regression_line(const_x).count() == 0


def test_magnitude_class_and_fixed2(spark):
    df = spark.createDataFrame([(v,) for v in [-0.97, 1.99, 2.0, 3.99, 4.0, None, float("nan")]], "m double")
    assert [r[0] for r in df.select(magnitude_class(F.col("m"))).collect()] == \
        ["green", "green", "orange", "orange", "red", "red", "red"]
    nums = [2.675, 0.125, 1234.5, -0.001, 1e20, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in nums], "x double")
    got = [r[0] for r in df.select(format_fixed2(F.col("x"))).collect()]
    expected = [None if v is None or math.isnan(v) else "%.2f" % v for v in nums]
    assert got == expected


def test_top_regions_tie_breaks(spark):
    rows = [(1, dt.datetime(2024, 1, 1), "b", 1.0, 1.0, 0.0, 0.0), (2, dt.datetime(2024, 1, 3), "a", 1.0, 1.0, 0.0, 0.0),
            (3, dt.datetime(2024, 1, 2), "c", 1.0, 1.0, 0.0, 0.0), (4, None, "d", 1.0, 1.0, 0.0, 0.0),
            (5, dt.datetime(2024, 1, 2), "e", 1.0, 1.0, 0.0, 0.0)]
    got = [(r["rank"], r.region) for r in analytics.top_regions(_stage(spark, rows), k=5).collect()]
    assert got == [(1, "a"), (2, "c"), (3, "e"), (4, "b"), (5, "d")]
    assert analytics.top_regions_text(_stage(spark, rows)).first().text == "a, c, e"
    assert analytics.top_regions_text(_stage(spark, [])).first().text == ""


def test_new_ids_are_distinct_and_above_stored_ones(spark):
    rows = spark.range(1000).repartition(7).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"))
    for stored, least in (([(5,), (90,), (None,)], 91), ([], 1)):
        ids = [r.id for r in assign_ids(rows, spark.createDataFrame(stored, "id long")).collect()]
        assert len(set(ids)) == 1000 and min(ids) == least


def test_cluster_tree_nests_and_matches_zoom_clusters(spark):
    rows = [(i, None, None, 1.0, 1.0, (i * 37) % 170 - 85.0, (i * 91) % 350 - 175.0) for i in range(500)]
    df = _stage(spark, rows)
    tree = maps.marker_cluster_tree(df, max_zoom=6)
    per_zoom = {r.zoom: r.total for r in tree.groupBy("zoom").agg(F.sum("count").alias("total")).collect()}
    assert per_zoom == {z: 500 for z in range(8)}
    z3 = {(r.cell_y, r.cell_x): r["count"] for r in tree.where("zoom = 3").collect()}
    flat = {(r.cell_y, r.cell_x): r["count"] for r in maps.marker_clusters(df, zoom=3).collect()}
    assert z3 == flat
    child = tree.where("zoom = 4").select("parent_y", "parent_x", "count")
    sums = {(r.parent_y, r.parent_x): r.s for r in child.groupBy("parent_y", "parent_x").agg(F.sum("count").alias("s")).collect()}
    assert sums == z3


def test_cluster_tree_separates_events_at_one_place(spark):
    df = _stage(spark, [(i, None, None, 1.0, 1.0, 10.0, lon) for i, lon in enumerate((20.0, 20.0, 20.0001, None))])
    tree = maps.marker_cluster_tree(df)
    (cell,) = tree.where("zoom = 16").collect()
    events = tree.where("zoom = 17").collect()
    assert cell["count"] == 3 and cell.id is None
    assert sorted((e.id, e.longitude, e["count"]) for e in events) == [(0, 20.0, 1), (1, 20.0, 1), (2, 20.0001, 1)]
    assert {(e.parent_y, e.parent_x) for e in events} == {(cell.cell_y, cell.cell_x)}
