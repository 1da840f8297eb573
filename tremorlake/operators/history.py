"""Reports and repairs over the history of loads: replays, daily changes, merged stage tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.time import MS_PER_DAY, epoch_ms_to_timestamp, ntz_literal
from tremorlake.functions.values import clean
from tremorlake.operators.audit import EVENT_KEY, snapshot_run_date
from tremorlake.operators.maintenance import conform_stage, stage_columns
from tremorlake.sources.snapshot_csv import CSV_SNAPSHOT_SCAN_SQL

#: A snapshot holds the events of this many days before its run date.
SNAPSHOT_DAYS = 15
#: Loads before this time wrote ``dt`` eight hours behind UTC.
UTC_SINCE = _dt.datetime(2024, 2, 20)
HOURS_BEHIND = 8

MEASURES = ["magnitude", "longitude", "latitude", "depth"]


def snapshot_replay_audit(files: DataFrame, landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Landed lines of each file in ``files`` against its rows in the raw table.

    Rows are equal if their six values are; NULL, NaN and the place text ``NaN``
    all mean missing.  ``missing`` lines have no row, ``repeated`` rows are
    surplus copies of a line, and ``foreign_rows`` match no line of the file.
    """
    def counted(rows: DataFrame, landed_lines: int) -> DataFrame:
        return rows.select("file_name", "time", F.when(F.col("place") != "NaN", F.col("place")).alias("place"),
                           *[clean(F.col(name)).alias(name) for name in MEASURES],
                           F.lit(landed_lines).alias("line"), F.lit(1 - landed_lines).alias("row"))

    names = files.select("file_name").distinct()
    lines, rows = F.col("lines"), F.col("rows")
    per_value = (counted(landed, 1).unionByName(counted(raw.join(names, "file_name", "left_semi"), 0))
                 .groupBy("file_name", "time", "place", *MEASURES)
                 .agg(F.sum("line").alias("lines"), F.sum("row").alias("rows")))
    sums = per_value.groupBy("file_name").agg(
        F.sum(lines).alias("landed"), F.sum(rows).alias("loaded"),
        F.sum(F.greatest(lines - rows, F.lit(0))).alias("missing"),
        F.sum(F.when((lines > 0) & (rows > lines), rows - lines).otherwise(0)).alias("repeated"),
        F.sum(F.when(lines == 0, rows).otherwise(0)).alias("foreign_rows"))
    counts = ["landed", "loaded", "missing", "repeated", "foreign_rows"]
    return (names.join(sums, "file_name", "left").fillna(0, counts)
            .select("file_name", *counts, ((F.col("loaded") > 0) & (F.col("missing") > 0)).alias("partial"),
                    (F.col("repeated") > 0).alias("doubled")))


SNAPSHOT_REPLAY_AUDIT_SQL = f"""
WITH a AS (
  SELECT file_name, time, place, magnitude, longitude, latitude, depth, 1 AS line FROM ({CSV_SNAPSHOT_SCAN_SQL})
  UNION ALL SELECT file_name, time, place, magnitude, longitude, latitude, depth, 0 FROM quake_raw
  UNION ALL SELECT file_name, time, place, magnitude, longitude, latitude, depth, 0 FROM quake_replay),
v AS (SELECT file_name, sum(line) AS l, count(*) - sum(line) AS r FROM a
      GROUP BY file_name, time, nullif(place, 'NaN'), CASE WHEN CAST(magnitude AS VARCHAR) NOT IN ('nan', '-nan') THEN magnitude END,
               CASE WHEN CAST(longitude AS VARCHAR) NOT IN ('nan', '-nan') THEN longitude END, CASE WHEN CAST(latitude AS VARCHAR) NOT IN ('nan', '-nan') THEN latitude END,
               CASE WHEN CAST(depth AS VARCHAR) NOT IN ('nan', '-nan') THEN depth END),
s AS (SELECT f.file_name, CAST(coalesce(sum(l), 0) AS BIGINT) AS landed, CAST(coalesce(sum(r), 0) AS BIGINT) AS loaded,
             CAST(coalesce(sum(l - r) FILTER (r < l), 0) AS BIGINT) AS missing,
             CAST(coalesce(sum(r - l) FILTER (r > l AND l > 0), 0) AS BIGINT) AS repeated,
             CAST(coalesce(sum(r) FILTER (l = 0), 0) AS BIGINT) AS foreign_rows
      FROM (SELECT DISTINCT file_name FROM snapshot_text) f LEFT JOIN v USING (file_name) GROUP BY f.file_name)
SELECT *, loaded > 0 AND missing > 0 AS partial, repeated > 0 AS doubled FROM s
"""


def snapshot_change_log(raw: DataFrame) -> DataFrame:
    """Events added, revised or withdrawn from each run date's snapshot to the next.

    An event's magnitude is the greatest of its copies in the snapshot.  An event
    that is absent only because it left the snapshot's window gives no row.
    """
    loads = raw.where("time is not null").withColumn("run", snapshot_run_date(F.col("file_name"))).where("run is not null")
    by_run = Window.orderBy("run")  # one row per run date
    runs = loads.select("run").distinct().select(
        "run", F.lag("run").over(by_run).alias("run_before"), F.lead("run").over(by_run).alias("run_after"))
    # An event has one row per run date, so its window stays small.
    seen = Window.partitionBy(*EVENT_KEY).orderBy("run")
    events = (loads.groupBy(*EVENT_KEY, "run").agg(F.max(clean(F.col("magnitude"))).alias("magnitude"))
              .withColumns({"seen_before": F.lag("run").over(seen), "old": F.lag("magnitude").over(seen),
                            "seen_after": F.lead("run").over(seen)})
              .join(runs, "run"))

    def change(run: str, kind: str, old: Column, new: Column) -> Column:
        return F.struct(F.col(run).alias("run_date"), F.lit(kind).alias("change"),
                        old.alias("old_magnitude"), new.alias("new_magnitude"))

    none, now = F.lit(None).cast("double"), F.col("magnitude")
    stayed = F.col("seen_before").eqNullSafe(F.col("run_before"))
    in_window = F.col("time") >= (F.unix_date("run_after") - SNAPSHOT_DAYS).cast("long") * MS_PER_DAY
    changes = F.array_compact(F.array(
        F.when(F.col("run_before").isNotNull() & ~stayed, change("run", "added", none, now)),
        F.when(F.col("run_before").isNotNull() & stayed & ~F.col("old").eqNullSafe(now), change("run", "revised", F.col("old"), now)),
        F.when(F.col("run_after").isNotNull() & ~F.col("seen_after").eqNullSafe(F.col("run_after")) & in_window,
               change("run_after", "withdrawn", now, none))))
    return (events.select(*EVENT_KEY, F.inline(changes))
            .select("run_date", *EVENT_KEY, "change", "old_magnitude", "new_magnitude"))


SNAPSHOT_CHANGE_LOG_SQL = r"""
WITH l AS (SELECT *, try_strptime(regexp_extract(file_name, '(?:^|/)earthquake_data_(\d{4}_\d{2}_\d{2})\.csv$', 1), '%Y_%m_%d')::DATE AS run
           FROM quake_raw WHERE time IS NOT NULL),
e AS (SELECT run, time, place, longitude, latitude, depth, max(CASE WHEN CAST(magnitude AS VARCHAR) NOT IN ('nan', '-nan') THEN magnitude END) AS m
      FROM l WHERE run IS NOT NULL GROUP BY ALL),
d AS (SELECT run, lag(run) OVER (ORDER BY run) AS before FROM (SELECT DISTINCT run FROM e)),
n AS (SELECT e.*, d.before FROM e JOIN d USING (run) WHERE d.before IS NOT NULL),
o AS (SELECT e.*, d.run AS after FROM e JOIN d ON e.run = d.before)
SELECT coalesce(n.run, o.after) AS run_date, coalesce(n.time, o.time) AS time, coalesce(n.place, o.place) AS place,
       coalesce(n.longitude, o.longitude) AS longitude, coalesce(n.latitude, o.latitude) AS latitude,
       coalesce(n.depth, o.depth) AS depth,
       CASE WHEN o.after IS NULL THEN 'added' WHEN n.run IS NULL THEN 'withdrawn' ELSE 'revised' END AS change,
       o.m AS old_magnitude, n.m AS new_magnitude
FROM n FULL JOIN o ON n.run = o.after AND n.time = o.time AND n.place IS NOT DISTINCT FROM o.place
  AND n.longitude IS NOT DISTINCT FROM o.longitude AND n.latitude IS NOT DISTINCT FROM o.latitude
  AND n.depth IS NOT DISTINCT FROM o.depth
WHERE o.after IS NULL OR (n.run IS NULL AND o.time >= epoch_ms(o.after::TIMESTAMP) - 15 * 86400000)
   OR (n.run IS NOT NULL AND n.m IS DISTINCT FROM o.m)
"""


def merged_history(stage: DataFrame, legacy: DataFrame) -> DataFrame:
    """Stage and legacy rows in the current layout, with ``dt`` in UTC throughout.

    Legacy rows that differ in ``id`` alone count once.  Their new ids follow the
    largest stage id in the order of the old ones, so a rerun gives equal ids.
    """
    values = [name for name in legacy.columns if name != "id"]
    highest = stage.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    lowest = legacy.agg(F.min("id")).scalar()
    once = legacy.groupBy(*values).agg(F.min("id").alias("id")).withColumn("id", highest + 1 + F.col("id") - lowest)
    utc = (F.when(F.col("raw_time").isNotNull(), epoch_ms_to_timestamp(F.col("raw_time")))
            .when(F.col("created_at") < ntz_literal(UTC_SINCE), F.timestamp_add("HOUR", F.lit(HOURS_BEHIND), F.col("dt")))
            .otherwise(F.col("dt")))
    return stage_columns(conform_stage(stage).unionByName(conform_stage(once)).withColumn("dt", utc))


STAGE_HISTORY_MERGE_SQL = """
WITH o AS (SELECT min(id) AS id, dt, region, place, magnitude, latitude, longitude, created_at FROM stage_legacy
           GROUP BY dt, region, place, magnitude, latitude, longitude, created_at),
a AS (SELECT id, dt, region, place, magnitude, latitude, longitude, depth, raw_time, created_at FROM quake_stage
      UNION ALL SELECT (SELECT max(id) FROM quake_stage) + 1 + id - (SELECT min(id) FROM stage_legacy), dt, region, place,
                       magnitude, latitude, longitude, NULL, NULL, created_at FROM o)
SELECT id, CASE WHEN raw_time IS NOT NULL THEN make_timestamp(raw_time * 1000)
                WHEN created_at < TIMESTAMP '2024-02-20 00:00:00' THEN dt + INTERVAL 8 HOUR ELSE dt END AS dt,
       region, place, magnitude, latitude, longitude, depth, raw_time, created_at FROM a
"""
