"""Table operations: idempotence, untouched rows, failure leaves tables intact."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tremorlake.operators import analytics, maintenance
from tremorlake.plans import jobs
from tremorlake.plans.warehouse import Warehouse
from tremorlake.schemas import STAGE_COLUMNS
from tremorlake.session import run_folder
from tremorlake.sources.tables import read_table


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _rows(df, drop=("id",)):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def _warehouse(spark, folder, raw=False, stage=False):
    wh = Warehouse(spark, run_folder(spark, "test-warehouse"))
    if raw:
        wh.raw.import_rows(read_table(spark, folder, "quake_raw"))
    if stage:
        wh.stage.import_rows(read_table(spark, folder, "quake_stage"))
    return wh


def test_replace_window_is_idempotent_and_keeps_outside_rows(spark, tiny):
    raw = read_table(spark, tiny, "quake_raw")
    wh = _warehouse(spark, tiny, stage=True)
    as_of, ts = dt.date(2024, 3, 28), dt.datetime(2024, 3, 28, 2, 30)
    first = wh.stage.replace_window(raw, as_of, 15, ts)
    after_one = _rows(wh.stage.read())
    second = wh.stage.replace_window(raw, as_of, 15, ts)
    assert _rows(wh.stage.read()) == after_one
    assert second.stage_deleted == first.staged == second.staged
    lo, hi = dt.datetime(2024, 3, 13), dt.datetime(2024, 3, 29, 0, 0, 0, 999000)
    outside = F.col("dt").isNull() | ~F.col("dt").between(F.lit(lo), F.lit(hi))
    before = read_table(spark, tiny, "quake_stage").where(outside)
    assert _rows(wh.stage.read().where(outside), drop=()) == _rows(before, drop=())
    ids = [r.id for r in wh.stage.read().collect()]
    assert len(ids) == len(set(ids))


def test_window_losing_all_raw_rows_empties_its_dates(spark, tiny):
    wh = _warehouse(spark, tiny, stage=True)
    no_raw = read_table(spark, tiny, "quake_raw").where(F.lit(False))
    wh.stage.replace_window(no_raw, dt.date(2024, 3, 20), 3, None)
    left = wh.stage.read().where(F.col("dt").between(F.lit(dt.datetime(2024, 3, 17)),
                                                     F.lit(dt.datetime(2024, 3, 21, 0, 0, 0, 999000))))
    assert left.count() == 0
    older = wh.stage.read().where(F.col("dt") < F.lit(dt.datetime(2024, 3, 17))).count()
    assert older == read_table(spark, tiny, "quake_stage").where(
        F.col("dt") < F.lit(dt.datetime(2024, 3, 17))).count()


def test_too_long_place_fails_and_leaves_stage_unchanged(spark, sf001):
    long_row = jobs.length_check(spark, sf001).where(F.col("time").isNotNull()).first()
    as_of = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=long_row.time)).date()
    wh = _warehouse(spark, sf001, stage=True)
    before = _rows(wh.stage.read(), drop=())
    raw = read_table(spark, sf001, "quake_raw")
    with pytest.raises(Exception):
        wh.stage.replace_window(raw, as_of, 15, None)
    assert _rows(wh.stage.read(), drop=()) == before


def _files(spark, table):
    return sorted(spark.table(table).inputFiles())


def test_upgrade_and_downgrade_write_no_file(spark, tiny):
    stage = _warehouse(spark, tiny, stage=True).stage
    rows, files = _rows(stage.read(), drop=("depth", "raw_time")), _files(spark, stage.name)
    stage.drop_added_columns()
    stage.drop_added_columns()
    assert "depth" not in stage.rows().columns and "raw_time" not in stage.rows().columns
    assert _rows(stage.rows(), drop=("event_date",)) == rows
    assert _files(spark, stage.name) == files
    # The files still hold the dropped values, which must not come back.
    assert stage.ensure() == ["depth", "raw_time"] and stage.ensure() == []
    assert _rows(stage.read(), drop=("depth", "raw_time")) == rows
    assert stage.read().columns == STAGE_COLUMNS
    assert stage.read().where(F.col("depth").isNotNull() | F.col("raw_time").isNotNull()).count() == 0


def test_table_over_existing_files_changes_layout_only(spark, tiny):
    stage = _warehouse(spark, tiny).stage
    stage.register(f"{tiny}/stage_legacy.parquet")
    assert stage.ensure() == ["depth", "raw_time"]
    assert all(path.endswith("stage_legacy.parquet") for path in _files(spark, stage.name))
    assert stage.read().where(F.col("depth").isNull()).count() == read_table(spark, tiny, "stage_legacy").count()
    with pytest.raises(ValueError):
        stage.import_rows(read_table(spark, tiny, "stage_legacy"))
    stage.drop_added_columns()
    with pytest.raises(ValueError):
        stage.ensure()


def test_table_that_owns_its_files_keeps_them(spark, tiny):
    stage = _warehouse(spark, tiny).stage
    rows = read_table(spark, tiny, "quake_stage")
    rows.withColumn("event_date", F.to_date("dt")).write.format("parquet").partitionBy("event_date").saveAsTable(stage.name)
    assert stage.ensure() == []
    with pytest.raises(ValueError):
        stage.drop_added_columns()
    assert stage.read().count() == rows.count()


def test_stopped_replacement_never_shows_a_mix(spark, tiny, monkeypatch):
    raw, as_of, ts = read_table(spark, tiny, "quake_raw"), dt.date(2024, 3, 28), dt.datetime(2024, 3, 28, 2, 30)
    reference = _warehouse(spark, tiny, stage=True).stage
    reference.replace_window(raw, as_of, 15, ts)
    stage = _warehouse(spark, tiny, stage=True).stage
    before, after = _rows(stage.read()), _rows(reference.read())
    insert = type(stage)._insert

    def stopped(*_):
        raise RuntimeError("stopped")

    def stopped_halfway(table, rows, overwrite):
        insert(table, rows.where(F.col("event_date") < F.lit(dt.date(2024, 3, 20))).limit(1), overwrite)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(type(stage), "replace_partitions", stopped)
        with pytest.raises(RuntimeError):
            stage.replace_window(raw, as_of, 15, ts)
    assert _rows(stage.read()) == before
    with monkeypatch.context() as patched:
        patched.setattr(type(stage), "_insert", stopped_halfway)
        with pytest.raises(RuntimeError):
            stage.replace_window(raw, as_of, 15, ts)
    assert _rows(stage.read()) == after
    assert _rows(maintenance.stage_columns(spark.table(stage.name))) != after
    stage.ensure()
    assert _rows(maintenance.stage_columns(spark.table(stage.name))) == after == _rows(stage.read())


def test_ensure_adds_columns_to_old_table_in_place(spark, tiny):
    wh = Warehouse(spark, run_folder(spark, "test-warehouse"))
    wh.stage.import_rows(read_table(spark, tiny, "stage_legacy"))
    assert wh.stage.ensure() == ["depth", "raw_time"]
    assert wh.stage.read().count() == read_table(spark, tiny, "stage_legacy").count()
    wh.raw.ensure()
    assert wh.raw.read().count() == 0


def test_daily_run_counts_add_up(spark, tiny):
    counts = jobs.run_counts(spark, tiny).first()
    stage = read_table(spark, tiny, "quake_stage").count()
    after = jobs.daily_etl_run(spark, tiny).count()
    assert after == stage - counts.stage_deleted + counts.staged
    assert counts.extracted == counts.raw_loaded


def test_backfill_reruns_are_stable(spark, tiny):
    first = _rows(jobs.stage_backfill(spark, tiny))
    assert _rows(jobs.stage_backfill(spark, tiny)) == first


def test_recent_rows_from_partitions_equal_full_top_k(spark, tiny):
    from tremorlake.operators.analytics import recent_events
    wh = _warehouse(spark, tiny, stage=True)
    for n in (1, 7, 500, 10_000):
        assert _rows(wh.stage.recent(n), drop=()) == _rows(recent_events(wh.stage.read(), n), drop=())


def test_summary_follows_rebuilt_windows(spark, tiny):
    raw, stage = (read_table(spark, tiny, name) for name in ("quake_raw", "quake_stage"))
    warehouse = Warehouse(spark, run_folder(spark, "test-summary"))
    warehouse.stage.import_rows(stage)

    def same():
        kept, whole = warehouse.stage.summary().first().asDict(), analytics.stage_stats(warehouse.stage.read()).first().asDict()
        assert kept.pop("avg_magnitude") == pytest.approx(whole.pop("avg_magnitude"), rel=1e-12)
        assert kept == whole
        return kept["total_earthquakes"]

    before = same()
    warehouse.stage.replace_window(raw, dt.date(2024, 3, 20), 15)
    after = same()
    warehouse.stage.replace_window(raw.limit(0), dt.date(2024, 3, 20), 15)
    emptied = same()
    warehouse.stage.append_window(raw, dt.date(2024, 3, 20), 15)
    assert before != after and emptied < after == same()
