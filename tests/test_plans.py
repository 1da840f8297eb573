"""Physical plans: pushed filters, top-k, and no Python in the row path."""

from tremorlake.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.epoch_window_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,1710288000000)" in plan


def test_recent_events_is_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(jobs.recent_events(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.region_count(spark, sf001))
    assert "ReadSchema: struct<region:string>" in plan


def test_no_python_udfs(spark, sf001):
    for job in (jobs.stage_stats, jobs.magnitude_histogram, jobs.daily_trend, jobs.stage_transform,
                jobs.csv_snapshot_scan, jobs.flatten_features, jobs.marker_cluster_tree, jobs.heat_grid):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_new_ids_need_no_shuffle_of_the_rows(spark, sf001):
    plan = _plan(jobs.assign_ids(spark, sf001))
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan and "Window" not in plan and "Join" not in plan
