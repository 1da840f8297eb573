"""Raw-table audits: event copies, magnitude revisions, duplicate paths, lag.

An *event* is a distinct ``(time, place, longitude, latitude, depth)``;
grouping treats NULL as equal to NULL and NaN as equal to NaN.  Magnitude, id
and file name are not part of it, so a revised magnitude stays one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.time import epoch_ms_to_date
from tremorlake.functions.values import clean, usable

EVENT_KEY = ["time", "place", "longitude", "latitude", "depth"]

# Base name of a daily snapshot: earthquake_data_yyyy_MM_dd.csv.
SNAPSHOT_NAME_PATTERN = r"^earthquake_data_(\d{4}_\d{2}_\d{2})\.csv\z"


def base_name(path):
    """Text after the last ``/`` (the whole value when there is none)."""
    return F.substring_index(path, "/", -1)


def snapshot_run_date(path):
    """Run date encoded in a snapshot's base name, NULL for other names."""
    return F.try_to_date(F.regexp_extract(base_name(path), SNAPSHOT_NAME_PATTERN, 1), "yyyy_MM_dd")


def event_copies_report(raw: DataFrame) -> DataFrame:
    """How many events have 1, 2, ... copies in the raw table."""
    per_event = raw.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return per_event.groupBy("copies").agg(F.count(F.lit(1)).alias("events"))


EVENT_COPIES_REPORT_SQL = """
SELECT copies, count(*) AS events FROM (
  SELECT count(*) AS copies FROM quake_raw GROUP BY time, place, longitude, latitude, depth) GROUP BY copies
"""


def magnitude_revision_report(raw: DataFrame) -> DataFrame:
    """Events whose copies carry at least two distinct usable magnitudes."""
    m = clean(F.col("magnitude"))
    return (raw.groupBy(*EVENT_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(m).alias("magnitudes"),
                 F.min(m).alias("min_magnitude"), F.max(m).alias("max_magnitude"))
            .where(F.col("magnitudes") >= 2))


MAGNITUDE_REVISION_REPORT_SQL = """
SELECT time, place, longitude, latitude, depth, count(*) AS copies,
       count(DISTINCT CASE WHEN CAST(magnitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE magnitude END) AS magnitudes,
       min(CASE WHEN CAST(magnitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE magnitude END) AS min_magnitude,
       max(CASE WHEN CAST(magnitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE magnitude END) AS max_magnitude
FROM quake_raw GROUP BY time, place, longitude, latitude, depth
HAVING count(DISTINCT CASE WHEN CAST(magnitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE magnitude END) >= 2
"""


def duplicate_snapshot_paths(raw: DataFrame) -> DataFrame:
    """Base names loaded from two or more folders, with their row counts."""
    return (raw.where(F.col("file_name").isNotNull())
            .groupBy(base_name(F.col("file_name")).alias("base_name"))
            .agg(F.count_distinct("file_name").alias("paths"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("paths") >= 2))


DUPLICATE_SNAPSHOT_PATHS_SQL = """
SELECT regexp_extract(file_name, '[^/]*$') AS base_name, count(DISTINCT file_name) AS paths, count(*) AS rows
FROM quake_raw WHERE file_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT file_name) >= 2
"""


def arrival_lag_report(raw: DataFrame) -> DataFrame:
    """Events per number of days between the event date and its first snapshot."""
    runs = (raw.where(F.col("time").isNotNull())
            .withColumn("run_date", snapshot_run_date(F.col("file_name")))
            .where(F.col("run_date").isNotNull()))
    first = runs.groupBy(*EVENT_KEY).agg(F.min("run_date").alias("first_run"))
    return (first.select(F.datediff("first_run", epoch_ms_to_date(F.col("time"))).cast("int").alias("lag_days"))
            .groupBy("lag_days").agg(F.count(F.lit(1)).alias("events")))


ARRIVAL_LAG_REPORT_SQL = """
WITH r AS (SELECT *, regexp_extract(file_name, '[^/]*$') AS base FROM quake_raw WHERE time IS NOT NULL),
d AS (SELECT *, try_strptime(regexp_extract(base, '^earthquake_data_(\\d{4}_\\d{2}_\\d{2})\\.csv$', 1), '%Y_%m_%d')::DATE AS run_date
      FROM r WHERE regexp_matches(base, '^earthquake_data_\\d{4}_\\d{2}_\\d{2}\\.csv$')),
f AS (SELECT time, min(run_date) AS first_run FROM d WHERE run_date IS NOT NULL
      GROUP BY time, place, longitude, latitude, depth)
SELECT CAST(datediff('day', CAST(make_timestamp(time * 1000) AS DATE), first_run) AS INTEGER) AS lag_days,
       count(*) AS events FROM f GROUP BY 1
"""


def event_catalog(raw: DataFrame) -> DataFrame:
    """One row per distinct event, deduplicated explicitly.

    ``copies`` counts its raw rows and ``snapshots`` the distinct files they
    came from; ``latest_id`` is the copy loaded last (ids grow in load order)
    and ``latest_magnitude`` the magnitude of the last-loaded copy that has
    one (NaN counts as missing), so revised magnitudes resolve to the newest.
    """
    return (raw.groupBy(*EVENT_KEY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("file_name").alias("snapshots"),
                 F.max("id").alias("latest_id"),
                 F.max_by(clean(F.col("magnitude")),
                          F.when(usable(F.col("magnitude")), F.col("id"))).alias("latest_magnitude")))


EVENT_CATALOG_SQL = """
SELECT time, place, longitude, latitude, depth, count(*) AS copies, count(DISTINCT file_name) AS snapshots,
       max(id) AS latest_id,
       arg_max(CASE WHEN CAST(magnitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE magnitude END, id) AS latest_magnitude
FROM quake_raw GROUP BY time, place, longitude, latitude, depth
"""
