"""Replay audit, change log and merged stage history: worked rows and reference SQL."""

import datetime as dt

import pytest

from tremorlake.operators import history
from tremorlake.plans import jobs
from tremorlake.schemas import RAW, STAGE, STAGE_V1

from compare import assert_same

CASES = [
    (jobs.snapshot_replay_audit, history.SNAPSHOT_REPLAY_AUDIT_SQL),
    (jobs.snapshot_change_log, history.SNAPSHOT_CHANGE_LOG_SQL),
    (jobs.stage_history_merge, history.STAGE_HISTORY_MERGE_SQL),
]
NAN = float("nan")
DAY = 86_400_000


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), folder, sql)


def raw(spark, rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], RAW)


def test_replay_audit_tells_missing_repeated_and_foreign_rows(spark):
    files = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "file_name string")
    landed = raw(spark, [(1, "x", 1.0, 2.0, 3.0, 4.0, "a"), (2, None, None, 2.0, 3.0, 4.0, "a"),
                         (3, "z", 1.0, 2.0, 3.0, 4.0, "a"), (1, "x", 1.0, 2.0, 3.0, 4.0, "b")])
    stored = raw(spark, [(1, "x", 1.0, 2.0, 3.0, 4.0, "a")] * 3
                 + [(2, "NaN", NAN, 2.0, 3.0, 4.0, "a"), (9, "y", 1.0, 2.0, 3.0, 4.0, "a"), (1, "x", 1.0, 2.0, 3.0, 4.0, "other")])
    got = {r[0]: tuple(r)[1:] for r in history.snapshot_replay_audit(files, landed, stored).collect()}
    assert got == {"a": (3, 5, 1, 2, 1, True, True), "b": (1, 0, 1, 0, 0, False, False), "c": (0, 0, 0, 0, 0, False, False)}


def test_change_log_compares_neighbouring_run_dates(spark):
    def row(day, place, magnitude, run, folder="/data"):
        at = (dt.date(2024, 3, day) - dt.date(1970, 1, 1)).days * DAY
        return at, place, magnitude, 1.0, 2.0, NAN, f"{folder}/earthquake_data_2024_03_{run}.csv"

    rows = [row(10, "stays", 1.0, 20), row(10, "stays", 1.0, 22), row(10, "stays", 1.0, 23),
            row(10, "revised", NAN, 20), row(10, "revised", 2.0, 22), row(10, "revised", 1.5, 22, "/old"), row(10, "revised", 2.0, 23),
            row(10, "returns", 3.0, 20), row(10, "returns", None, 23),
            row(6, "leaves", 1.0, 20), row(7, "withdrawn", 1.0, 20),
            row(10, "ignored", 1.0, "22.csv.bak")]
    got = {(r.run_date.day, r.place, r.change, r.old_magnitude, r.new_magnitude)
           for r in history.snapshot_change_log(raw(spark, rows)).collect()}
    assert got == {(22, "revised", "revised", None, 2.0), (22, "returns", "withdrawn", 3.0, None),
                   (23, "returns", "added", None, None), (22, "withdrawn", "withdrawn", 1.0, None)}


def test_merged_history_is_in_utc_and_has_copies_once(spark):
    noon, early, late = dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 2, 19), dt.datetime(2024, 2, 20)
    stage = spark.createDataFrame([
        (5, noon, "r", "p", NAN, 1.0, 2.0, 3.0, 1500, early), (7, noon, "r", "p", 1.0, 1.0, 2.0, None, None, late),
        (8, noon, "r", "p", 1.0, 1.0, 2.0, None, None, early), (9, None, "r", "p", 1.0, 1.0, 2.0, None, None, early)], STAGE)
    legacy = spark.createDataFrame([
        (3, noon, "r", None, NAN, 1.0, 2.0, early), (4, noon, "r", None, NAN, 1.0, 2.0, early), (6, noon, "q", None, NAN, 1.0, 2.0, early)], STAGE_V1)
    got = {r.id: (r.dt, r.region, r.depth) for r in history.merged_history(stage, legacy).collect()}
    evening = dt.datetime(2024, 1, 1, 20)
    assert got == {5: (dt.datetime(1970, 1, 1, 0, 0, 1, 500000), "r", 3.0), 7: (noon, "r", None), 8: (evening, "r", None),
                   9: (None, "r", None), 10: (evening, "r", None), 13: (evening, "q", None)}
    assert history.merged_history(stage, legacy.limit(0)).count() == 4
