"""Row-level table maintenance as DataFrame expressions.

These are the predicates and projections behind the table operations in
:mod:`tremorlake.plans.warehouse`; each is also usable on its own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.time import ntz_literal
from tremorlake.operators.ranking import max_id, new_ids
from tremorlake.schemas import RAW_COLUMNS, STAGE_COLUMNS, STAGE


def from_source(path: str) -> Column:
    """Rows loaded from exactly ``path`` (NULL names never match)."""
    return F.col("file_name").eqNullSafe(F.lit(path))


def without_source(raw: DataFrame, path: str) -> DataFrame:
    """Raw rows not loaded from ``path``; rows with NULL file_name stay."""
    return raw.where(~from_source(path))


def in_window(lo: _dt.datetime, hi: _dt.datetime) -> Column:
    """``lo <= dt <= hi``, false (never NULL) for a NULL ``dt``."""
    return F.coalesce(F.col("dt").between(ntz_literal(lo), ntz_literal(hi)), F.lit(False))


def without_window(stage: DataFrame, lo: _dt.datetime, hi: _dt.datetime) -> DataFrame:
    """Stage rows outside ``[lo, hi]``; rows with NULL ``dt`` stay."""
    return stage.where(~in_window(lo, hi))


def assign_ids(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``id``: distinct, never NULL, and above every id in ``existing``."""
    return rows.withColumn("id", new_ids(max_id(existing)))


def stamp_created_at(rows: DataFrame, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Set ``created_at`` to the run's load time (the current time if none)."""
    ts = ntz_literal(run_ts) if run_ts is not None else F.localtimestamp()
    return rows.withColumn("created_at", ts)


def conform_stage(stage: DataFrame) -> DataFrame:
    """A stage table in any layout, in the current layout; added columns NULL.

    Columns are matched by name, never by position.
    """
    present = set(stage.columns)
    return stage.select(*[F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in STAGE.fields])


def raw_rows(rows: DataFrame) -> DataFrame:
    return rows.select(*RAW_COLUMNS)


def stage_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*STAGE_COLUMNS)


# --- reference SQL (DuckDB) -------------------------------------------------
# Each constant states a job's whole output over the exported tables.  The
# fragments below are the place rules, NaN cleaning and window bounds in SQL.
# New rows get ids in key order here; the jobs may give them any other new ids.

def _strip_sql(expr: str) -> str:
    from tremorlake.functions.place import STRIP_PATTERN
    return f"regexp_replace({expr}, '{STRIP_PATTERN}', '', 'g')"


def _region_sql(p: str) -> str:
    return (f"CASE WHEN contains({p}, ' of ') THEN {_strip_sql(f'split_part({p}, {chr(39)} of {chr(39)}, 1)')} "
            f"WHEN contains({p}, ',') THEN {_strip_sql(f'split_part({p}, {chr(39)},{chr(39)}, -1)')} "
            f"ELSE 'Unknown' END")


def _place_sql(p: str) -> str:
    return (f"CASE WHEN contains({p}, ' of ') THEN {_strip_sql(f'split_part({p}, {chr(39)} of {chr(39)}, 2)')} "
            f"WHEN contains({p}, ',') THEN {_strip_sql(f'split_part({p}, {chr(39)},{chr(39)}, 1)')} "
            f"ELSE {p} END")


def _clean_sql(c: str) -> str:
    return f"CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c} END"


def _window_sql(as_of: _dt.date, days: int) -> tuple[int, int, str, str]:
    from tremorlake.functions.time import lookback_window, window_epoch_bounds
    lo_ms, hi_ms = window_epoch_bounds(as_of, days)
    lo, hi = lookback_window(as_of, days)
    return lo_ms, hi_ms, f"TIMESTAMP '{lo:%Y-%m-%d %H:%M:%S}'", f"TIMESTAMP '{hi:%Y-%m-%d %H:%M:%S}.999'"


def _transformed_from_sql(source: str, as_of: _dt.date, days: int) -> str:
    lo_ms, hi_ms, _, _ = _window_sql(as_of, days)
    return (f"SELECT id AS source_id, make_timestamp(time * 1000) AS dt, {_region_sql('raw_place')} AS region, "
            f"{_place_sql('raw_place')} AS place, {_clean_sql('magnitude')} AS magnitude, "
            f"{_clean_sql('latitude')} AS latitude, {_clean_sql('longitude')} AS longitude, "
            f"{_clean_sql('depth')} AS depth, time AS raw_time "
            f"FROM (SELECT *, place AS raw_place FROM {source} WHERE time BETWEEN {lo_ms} AND {hi_ms})")


def _transformed_sql(as_of: _dt.date, days: int) -> str:
    return _transformed_from_sql("quake_raw", as_of, days)


_STAGE_COLS = "id, dt, region, place, magnitude, latitude, longitude, depth, raw_time, created_at"
_TRANSFORMED_COLS = "dt, region, place, magnitude, latitude, longitude, depth, raw_time"


def _fresh_sql(as_of: _dt.date, days: int, run_ts: _dt.datetime, stage: str) -> str:
    return (f"SELECT (SELECT coalesce(max(id), 0) FROM {stage}) + row_number() OVER (ORDER BY source_id) AS id, "
            f"{_TRANSFORMED_COLS}, TIMESTAMP '{run_ts:%Y-%m-%d %H:%M:%S}' AS created_at "
            f"FROM ({_transformed_sql(as_of, days)})")


def _survivors_sql(as_of: _dt.date, days: int, stage: str) -> str:
    _, _, lo, hi = _window_sql(as_of, days)
    return f"SELECT {_STAGE_COLS} FROM {stage} WHERE dt IS NULL OR NOT (dt BETWEEN {lo} AND {hi})"


_AS_OF = _dt.date(2024, 3, 28)
_RUN_TS = _dt.datetime(2024, 3, 28, 2, 30)

DELETE_BY_SOURCE_SQL = """
SELECT * FROM quake_raw WHERE file_name IS DISTINCT FROM '/srv/quake/data/earthquake_data_2024_03_20.csv'
"""

DELETE_BY_WINDOW_SQL = """
SELECT * FROM quake_stage
WHERE NOT coalesce(dt BETWEEN TIMESTAMP '2024-03-13 00:00:00' AND TIMESTAMP '2024-03-29 00:00:00', false)
"""

PARSE_PLACE_SQL = (f"SELECT raw_place, {_region_sql('raw_place')} AS region, {_place_sql('raw_place')} AS place "
                   "FROM (SELECT DISTINCT place AS raw_place FROM quake_raw)")

LENGTH_CHECK_SQL = (f"SELECT id, time, file_name, CAST(length({_region_sql('place')}) AS INTEGER) AS region_len, "
                    f"CAST(length({_place_sql('place')}) AS INTEGER) AS place_len FROM quake_raw "
                    f"WHERE length({_region_sql('place')}) > 255 OR length({_place_sql('place')}) > 255")

STAGE_TRANSFORM_SQL = f"SELECT {_TRANSFORMED_COLS} FROM ({_transformed_sql(_AS_OF, 15)})"

AUDIT_TIMESTAMP_SQL = (f"SELECT {_TRANSFORMED_COLS}, TIMESTAMP '2024-03-28 02:30:00' AS created_at "
                       f"FROM ({_transformed_sql(_AS_OF, 15)})")

ENSURE_TABLE_SQL = f"SELECT {_STAGE_COLS} FROM quake_stage"

ADD_MISSING_COLUMNS_SQL = """
SELECT id, dt, region, place, magnitude, latitude, longitude,
       CAST(NULL AS DOUBLE) AS depth, CAST(NULL AS BIGINT) AS raw_time, created_at
FROM stage_legacy
"""

DROP_COLUMNS_SQL = "SELECT id, dt, region, place, magnitude, latitude, longitude, created_at FROM quake_stage"

REPLACE_WINDOW_SQL = (f"{_survivors_sql(_AS_OF, 15, 'quake_stage')} UNION ALL "
                      f"{_fresh_sql(_AS_OF, 15, _RUN_TS, 'quake_stage')}")

STAGE_APPEND_SQL = f"SELECT {_STAGE_COLS} FROM quake_stage UNION ALL {_fresh_sql(_AS_OF, 15, _RUN_TS, 'quake_stage')}"


def _backfill_sql(dates: list[_dt.date], days: int) -> str:
    steps, previous = [], "quake_stage"
    for k, day in enumerate(dates, start=1):
        ts = _dt.datetime.combine(day, _dt.time(2, 30))
        steps.append(f"s{k} AS ({_survivors_sql(day, days, previous)} UNION ALL {_fresh_sql(day, days, ts, previous)})")
        previous = f"s{k}"
    return "WITH " + ", ".join(steps) + f" SELECT * FROM {previous}"


STAGE_BACKFILL_SQL = _backfill_sql([_dt.date(2024, 3, 26), _dt.date(2024, 3, 27), _AS_OF], 15)

WINDOW_REBUILD_DELTA_SQL = """
WITH b AS (SELECT CAST(dt AS DATE) AS date, count(*) AS before FROM quake_stage
           WHERE dt BETWEEN TIMESTAMP '2024-03-13 00:00:00' AND TIMESTAMP '2024-03-29 00:00:00.999' GROUP BY 1),
a AS (SELECT CAST(make_timestamp(time * 1000) AS DATE) AS date, count(*) AS after FROM quake_raw
      WHERE time BETWEEN 1710288000000 AND 1711670400999 GROUP BY 1)
SELECT coalesce(b.date, a.date) AS date, coalesce(b.before, 0) AS before, coalesce(a.after, 0) AS after
FROM b FULL OUTER JOIN a ON b.date = a.date
"""
