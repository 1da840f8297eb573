"""Raw-table reports on small made-up rows whose results are worked out by hand."""

import datetime as dt

from tremorlake.operators import analytics, audit
from tremorlake.schemas import RAW, STAGE

NAN = float("nan")
#: Epoch milliseconds of 2024-03-10 00:00:00.
TENTH = (dt.date(2024, 3, 10) - dt.date(1970, 1, 1)).days * 86_400_000
FILE = "/data/earthquake_data_2024_03_{}.csv"


def raw(spark):
    """Event a has three copies with a revised magnitude, b two without one, c a single row without time."""
    return spark.createDataFrame([
        (1, TENTH, "a", 1.0, 5.0, 6.0, NAN, FILE.format(12)),
        (2, TENTH, "a", 2.0, 5.0, 6.0, NAN, FILE.format(11)),
        (3, TENTH, "a", NAN, 5.0, 6.0, NAN, "/old/earthquake_data_2024_03_11.csv"),
        (4, TENTH - 1, "b", None, 5.0, 6.0, None, FILE.format(10)),
        (5, TENTH - 1, "b", NAN, 5.0, 6.0, None, None),
        (6, None, "c", 3.0, 5.0, 6.0, 1.0, FILE.format(12)),
    ], RAW)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_event_copies(spark):
    assert rows(audit.event_copies_report(raw(spark))) == {(3, 1), (2, 1), (1, 1)}


def test_magnitude_revisions_ignore_missing_magnitudes(spark):
    found = audit.magnitude_revision_report(raw(spark)).select("place", "copies", "magnitudes", "min_magnitude", "max_magnitude")
    assert rows(found) == {("a", 3, 2, 1.0, 2.0)}


def test_paths_that_share_a_base_name(spark):
    assert rows(audit.duplicate_snapshot_paths(raw(spark))) == {("earthquake_data_2024_03_11.csv", 2, 2)}


def test_arrival_lag_counts_from_the_first_snapshot(spark):
    assert rows(audit.arrival_lag_report(raw(spark))) == {(1, 2)}


def test_run_date_needs_the_exact_name(spark):
    names = ["/x/earthquake_data_2024_03_12.csv", "earthquake_data_2024_03_12.csv", "/x/earthquake_data_2024_02_31.csv",
             "/x/earthquake_data_2024_03_12.csv.bak", "/x/my_earthquake_data_2024_03_12.csv", "/x/earthquake_data_2024_03_12.csv\n", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    day = dt.date(2024, 3, 12)
    assert [r[0] for r in df.select(audit.snapshot_run_date(df["name"])).collect()] == [day, day] + [None] * 5


def test_event_catalog_takes_the_last_usable_magnitude(spark):
    found = audit.event_catalog(raw(spark)).select("place", "copies", "snapshots", "latest_id", "latest_magnitude")
    assert rows(found) == {("a", 3, 3, 3, 2.0), ("b", 2, 1, 5, None), ("c", 1, 1, 6, 3.0)}


def test_region_daily_activity_counts_rows_of_each_day(spark):
    day = dt.datetime(2024, 3, 10)
    stage = spark.createDataFrame([
        (i, at, region, "p", magnitude, 1.0, 2.0, 3.0, None, day)
        for i, (at, region, magnitude) in enumerate([
            (day, "r", 1.0), (day + dt.timedelta(hours=23), "r", NAN), (day + dt.timedelta(days=1), "r", 2.0), (day, "s", None)])], STAGE)
    assert rows(analytics.region_daily_activity(stage).select("region", "date", "count")) == {
        ("r", day.date(), 2), ("r", dt.date(2024, 3, 11), 1), ("s", day.date(), 1)}
