"""Raw rows to stage rows: the window filter and the stage transform."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.place import place_name, place_region
from tremorlake.functions.time import epoch_ms_to_timestamp, window_epoch_bounds
from tremorlake.functions.values import clean
from tremorlake.schemas import TEXT_LIMIT, TRANSFORMED_COLUMNS


def epoch_window_filter(raw: DataFrame, as_of: _dt.date, days: int) -> DataFrame:
    """Raw rows whose time, truncated to seconds, lies in the transform window.

    The bound is applied to the bare ``time`` column (``lo <= time <= hi +
    999``) so it reaches the Parquet scan as a pushed filter.  NULL times
    drop out; copies of an event from different snapshots all stay.
    """
    lo_ms, hi_ms = window_epoch_bounds(as_of, days)
    return raw.where(F.col("time").between(lo_ms, hi_ms))


def enforce_text_limit(rows: DataFrame, limit: int = TEXT_LIMIT) -> DataFrame:
    """Fail the job on a region or place longer than ``limit`` characters.

    The check is part of the ``region`` and ``place`` projections, so the
    parsed text is computed once per row (codegen shares the common
    subexpressions), and any job that produces those columns, such as a
    table write, fails before it commits.
    """
    too_long = (F.length("region") > limit) | (F.length("place") > limit)
    fail = F.raise_error(F.concat(F.lit(f"region or place longer than {limit} characters: "),
                                  F.coalesce(F.col("place"), F.lit(""))))
    return (rows.withColumn("region", F.when(too_long, fail).otherwise(F.col("region")))
            .withColumn("place", F.when(too_long, fail).otherwise(F.col("place"))))


def stage_transform(window_rows: DataFrame) -> DataFrame:
    """Typed time, parsed place and copied measurements (NaN to NULL).

    ``dt`` keeps milliseconds and does not depend on the session zone.  A
    region or place over the stage column limit fails the job.
    """
    p = F.col("place")
    rows = window_rows.select(
        epoch_ms_to_timestamp(F.col("time")).alias("dt"),
        place_region(p).alias("region"),
        place_name(p).alias("place"),
        clean(F.col("magnitude")).alias("magnitude"),
        clean(F.col("latitude")).alias("latitude"),
        clean(F.col("longitude")).alias("longitude"),
        clean(F.col("depth")).alias("depth"),
        F.col("time").alias("raw_time"),
    )
    return enforce_text_limit(rows).select(*TRANSFORMED_COLUMNS)


EPOCH_WINDOW_FILTER_SQL = """
SELECT * FROM quake_raw WHERE time BETWEEN 1710288000000 AND 1711670400999
"""
