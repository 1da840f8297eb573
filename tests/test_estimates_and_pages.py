"""Approximate estimators stay in bounds; pages agree with their panels; partition-count independence."""

import json
import os

import pyarrow.parquet as pq
import pytest

from tremorlake.operators import analytics, maintenance
from tremorlake.plans import dashboard, jobs

from compare import assert_same


def _values(folder, column):
    vals = [v for v in pq.read_table(os.path.join(folder, "quake_stage.parquet"), columns=[column])
            .column(column).to_pylist() if v is not None and v == v]
    return sorted(vals)


def _rank_ok(values, x, tolerance=0.01):
    n = len(values)
    below = sum(1 for v in values if v <= x)
    above = sum(1 for v in values if v >= x)
    return x in values and below >= (0.5 - tolerance) * n and above >= (0.5 - tolerance) * n


def test_region_count_estimate_within_five_percent(spark, sf001):
    exact = jobs.region_count(spark, sf001).first()[0]
    approx = jobs.region_count_approx(spark, sf001).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


def test_approximate_medians_are_near_the_middle(spark, sf001):
    row = jobs.magnitude_center_approx(spark, sf001).first()
    assert _rank_ok(_values(sf001, "magnitude"), row.approx_median)
    centre = jobs.map_center_approx(spark, sf001).first()
    assert _rank_ok(_values(sf001, "latitude"), centre.center_lat)
    assert _rank_ok(_values(sf001, "longitude"), centre.center_lon)
    assert row.mean == pytest.approx(jobs.magnitude_center(spark, sf001).first().mean)


def test_dashboard_panels_match_their_operators(spark, sf001):
    stage = spark.read.parquet(os.path.join(sf001, "quake_stage.parquet"))
    pages = jobs.dashboard_datasets(spark, sf001)
    names = {r.panel for r in pages.select("panel").distinct().collect()}
    assert names == set(dashboard.DASHBOARD_PANELS)
    summary = json.loads(pages.where("panel = 'dashboard_summary'").first().data)
    expected = analytics.dashboard_summary(analytics.recent_events(stage)).first()
    assert summary["total"] == expected.total == 500
    assert summary["top_regions"] == expected.top_regions
    heat = pages.where("panel = 'heat_points'").count()
    assert heat == 500
    whole = jobs.map_datasets(spark, sf001)
    assert whole.where("panel = 'heat_points'").count() == stage.count()


def test_results_do_not_depend_on_partition_count(spark, tiny):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert_same(jobs.replace_window(spark, tiny), tiny, maintenance.REPLACE_WINDOW_SQL, drop=("id",))
        assert_same(jobs.magnitude_histogram(spark, tiny), tiny, analytics.MAGNITUDE_HISTOGRAM_SQL)
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        assert_same(jobs.stage_append(spark, tiny), tiny, maintenance.STAGE_APPEND_SQL, drop=("id",))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
