"""Job entry points over exported tables: ``job(spark, folder) -> DataFrame``.

``folder`` holds one Parquet dataset per table (``quake_raw``,
``quake_stage``, ...).  Each function reads what it needs, applies one
operator and returns the lazy result; nothing is collected except the bounded
histograms some exact order statistics use.

Run parameters default to the deployment's daily-run settings below; every
job accepts them as keyword arguments.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.time import lookback_window
from tremorlake.operators import aftershocks, analytics, audit, history, maintenance, maps, regression, rows, transform
from tremorlake.operators.maintenance import in_window, stamp_created_at, without_source, without_window
from tremorlake.plans import dashboard, etl
from tremorlake.plans.warehouse import Warehouse
from tremorlake.schemas import SNAPSHOT_COLUMNS, STAGE_V1_COLUMNS, TRANSFORMED_COLUMNS
from tremorlake.session import run_folder
from tremorlake.sources import feed, snapshot_csv, snapshot_files
from tremorlake.sources.snapshot_store import SnapshotStore
from tremorlake.sources.tables import raw_table, read_table, stage_table
from tremorlake.streaming import live_stats
from tremorlake.streaming.feed_stream import FlatFeedTable, run_feed_stream
from tremorlake.streaming.sources import stream_table

# The rebuild the single-step jobs describe: run date, window length and the
# load time stamped on new stage rows.
AS_OF = _dt.date(2024, 3, 28)
DAYS = 15
RUN_TS = _dt.datetime(2024, 3, 28, 2, 30, 0)
# The fetch run the extract jobs describe, and where its snapshots live.
FETCH_DAY = _dt.date(2024, 4, 1)
SNAPSHOT_FOLDER = "/srv/quake/data/"
# A snapshot already in the raw table, used by the write-and-read-back job.
SAMPLE_SNAPSHOT = "/srv/quake/data/earthquake_data_2024_03_15.csv"


# --- stage statistics -------------------------------------------------------

def stage_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, mean and max magnitude, first and last time, region count of the stage table."""
    return analytics.stage_stats(stage_table(spark, folder))


def region_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct regions in the stage table."""
    return analytics.region_count(stage_table(spark, folder))


def region_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the region count, for very large stage tables."""
    return analytics.region_count_approx(stage_table(spark, folder))


def magnitude_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """19-bin magnitude histogram between 20 even edges from minimum to maximum."""
    return analytics.magnitude_histogram(stage_table(spark, folder))


def magnitude_center(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean and median magnitude."""
    return analytics.magnitude_center(stage_table(spark, folder))


def magnitude_center_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean and approximate median magnitude, in one pass."""
    return analytics.magnitude_center_approx(stage_table(spark, folder))


def magnitude_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """The histogram bins, each carrying the mean and median the chart marks."""
    return analytics.magnitude_distribution(stage_table(spark, folder))


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stage rows per calendar date; days without rows are absent."""
    return analytics.daily_counts(stage_table(spark, folder))


def daily_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts with a trailing three-row moving average."""
    return analytics.daily_moving_avg(stage_table(spark, folder))


def peak_day(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest date (earliest on a tie)."""
    return analytics.peak_day(stage_table(spark, folder))


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts, moving average and a flag on the peak day."""
    return analytics.daily_trend(stage_table(spark, folder))


def recent_events(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 500 stage rows, the frame the dashboard analyses."""
    return analytics.recent_events(stage_table(spark, folder))


def region_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stage rows per region."""
    return analytics.region_activity(stage_table(spark, folder))


def top_regions(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent regions, ranked."""
    return analytics.top_regions(stage_table(spark, folder))


def top_regions_text(spark: SparkSession, folder: str) -> DataFrame:
    """The top regions joined with ', ' for the summary table."""
    return analytics.top_regions_text(stage_table(spark, folder))


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's summary table in one row."""
    return analytics.dashboard_summary(stage_table(spark, folder))


def depth_magnitude_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of magnitude on depth with r, p-value and standard error."""
    return regression.depth_magnitude_regression(stage_table(spark, folder))


def regression_line(spark: SparkSession, folder: str) -> DataFrame:
    """End points of the fitted depth-magnitude line, with r squared."""
    return regression.regression_line(stage_table(spark, folder))


# --- per-row projections ----------------------------------------------------

def scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    """Depth against magnitude, one point per row, sized by magnitude."""
    return rows.scatter_points(stage_table(spark, folder))


def event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar date of each stage row."""
    return rows.event_dates(stage_table(spark, folder))


def format_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Event times in the three text formats used by files and pages."""
    return rows.format_dates(stage_table(spark, folder))


def format_fixed2(spark: SparkSession, folder: str) -> DataFrame:
    """Magnitude and depth with exactly two decimals."""
    return rows.format_measurements(stage_table(spark, folder))


def magnitude_class(spark: SparkSession, folder: str) -> DataFrame:
    """Marker colour class of each row."""
    return rows.magnitude_classes(stage_table(spark, folder))


def stage_time_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stage rows whose stored time differs from their raw epoch time."""
    return rows.stage_time_audit(stage_table(spark, folder))


def epoch_ms_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw time as a millisecond timestamp."""
    return rows.epoch_times(raw_table(spark, folder))


def epoch_ms_to_second(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw time truncated to whole seconds."""
    return rows.epoch_seconds(raw_table(spark, folder))


def parse_place(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw place with its region and place parts."""
    return rows.parsed_places(raw_table(spark, folder))


def length_check(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose parsed region or place exceeds the stage column limit."""
    return rows.length_violations(raw_table(spark, folder))


def epoch_window_filter(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF,
                        days: int = DAYS) -> DataFrame:
    """Raw rows in the rebuild window (time truncated to seconds)."""
    return transform.epoch_window_filter(raw_table(spark, folder), as_of, days)


def stage_transform(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF,
                    days: int = DAYS) -> DataFrame:
    """The window's raw rows as stage rows."""
    return transform.stage_transform(
        transform.epoch_window_filter(raw_table(spark, folder), as_of, days))


# --- map layers -------------------------------------------------------------

def heat_points(spark: SparkSession, folder: str) -> DataFrame:
    """Magnitude-weighted points of the heat layer."""
    return maps.heat_points(stage_table(spark, folder))


def heat_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and summed magnitude per 2.5-degree cell."""
    return maps.heat_grid(stage_table(spark, folder))


def map_markers(spark: SparkSession, folder: str) -> DataFrame:
    """One marker per row with position and colour."""
    return maps.map_markers(stage_table(spark, folder))


def marker_popup(spark: SparkSession, folder: str) -> DataFrame:
    """HTML popup text of each marker."""
    return maps.marker_popup(stage_table(spark, folder))


def map_center(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median latitude and longitude."""
    return maps.map_center(stage_table(spark, folder))


def map_center_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median latitude and longitude, in one pass."""
    return maps.map_center_approx(stage_table(spark, folder))


def marker_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Markers merged per grid cell at zoom 3, with centroids."""
    return maps.marker_clusters(stage_table(spark, folder))


def marker_cluster_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Grid clusters at every zoom level and single events, linked to their parent cells."""
    return maps.marker_cluster_tree(stage_table(spark, folder))


# --- raw-table audits -------------------------------------------------------

def event_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many events have each number of raw copies."""
    return audit.event_copies_report(raw_table(spark, folder))


def aftershock_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest event that each stage row is an aftershock of, if any."""
    return aftershocks.aftershock_catalog(stage_table(spark, folder))


def magnitude_revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose raw copies carry different magnitudes."""
    return audit.magnitude_revision_report(raw_table(spark, folder))


def duplicate_snapshot_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot names loaded from more than one folder."""
    return audit.duplicate_snapshot_paths(raw_table(spark, folder))


def arrival_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Events per number of days until their first snapshot."""
    return audit.arrival_lag_report(raw_table(spark, folder))


# --- feed responses ---------------------------------------------------------

def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_docs")


def feed_source(spark: SparkSession, folder: str) -> DataFrame:
    """The usable response chosen for every slice page; fails if a page has none."""
    return feed.feed_source(_docs(spark, folder))


def geojson_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every status-200 response parsed into the feed schema."""
    return feed.geojson_scan(_docs(spark, folder))


def explode_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feature of every parsed response."""
    return feed.explode_features(feed.geojson_scan(_docs(spark, folder)))


def coordinate_or_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Longitude, latitude and depth per feature, 0 where the array is short."""
    return feed.coordinates_or_zero(feed.explode_features(feed.geojson_scan(_docs(spark, folder))))


def flatten_features(spark: SparkSession, folder: str) -> DataFrame:
    """Flat event rows of the chosen responses."""
    return feed.flatten_features(feed.choose_responses(_docs(spark, folder)))


def flatten_features_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Flat event rows, failing on the first feature missing a key."""
    chosen = feed.choose_responses(_docs(spark, folder))
    feed.require_strict(chosen)
    return feed.flatten_features(chosen)


def feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed features of the chosen responses, with a reason each."""
    return feed.feed_validation(feed.choose_responses(_docs(spark, folder), require_all_pages=False))


def tag_source_file(spark: SparkSession, folder: str, run_day: _dt.date = FETCH_DAY) -> DataFrame:
    """Flat event rows tagged with the run's snapshot path."""
    rows_ = feed.flatten_features(feed.choose_responses(_docs(spark, folder)))
    return feed.tag_source_file(rows_, feed.snapshot_path(SNAPSHOT_FOLDER, run_day))


def _extract(spark: SparkSession, folder: str, run_day: _dt.date, strict: bool) -> DataFrame:
    store = SnapshotStore(spark, run_folder(spark, "snapshots"))
    path = etl.extract(store, _docs(spark, folder), SNAPSHOT_FOLDER, run_day, strict=strict).snapshot
    return store.read(path)


def feed_to_snapshot(spark: SparkSession, folder: str, run_day: _dt.date = FETCH_DAY) -> DataFrame:
    """The run's snapshot CSV as written and read back."""
    return _extract(spark, folder, run_day, strict=False)


def feed_to_snapshot_strict(spark: SparkSession, folder: str, run_day: _dt.date = FETCH_DAY) -> DataFrame:
    """The strict extract: no snapshot at all if any feature is malformed."""
    return _extract(spark, folder, run_day, strict=True)


# --- snapshot files ---------------------------------------------------------

def _text(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_text")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_files")


def csv_snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed landed snapshot lines as typed rows."""
    return snapshot_csv.csv_snapshot_scan(_text(spark, folder))


def snapshot_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Landed snapshot lines that cannot be loaded, with a reason each."""
    return snapshot_csv.snapshot_validation(_text(spark, folder))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot file with the newest modification time."""
    return snapshot_files.latest_snapshot(_files(spark, folder), SNAPSHOT_FOLDER)


def snapshot_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot file with its run date, loaded rows and waiting lines."""
    return snapshot_files.snapshot_inventory(_files(spark, folder), raw_table(spark, folder),
                                             _text(spark, folder))


def csv_snapshot_write(spark: SparkSession, folder: str, snapshot: str = SAMPLE_SNAPSHOT) -> DataFrame:
    """Write one loaded snapshot's rows as CSV and read them back."""
    store = SnapshotStore(spark, run_folder(spark, "snapshots"))
    rows_ = raw_table(spark, folder).where(F.col("file_name") == snapshot).select(*SNAPSHOT_COLUMNS)
    store.write(rows_, snapshot)
    return store.read(snapshot)


# --- table maintenance ------------------------------------------------------
#
# These jobs run a table operation in a new warehouse below the session's
# checkpoint folder and return the table as it is afterwards.  Only partitions
# that the operation replaces are copied there from the exported tables; the
# jobs that change a table's layout define a table over the exported files.

# Snapshots the reload job replaces, in order; the second has no landed lines.
RELOAD_SNAPSHOTS = ["/srv/quake/data/earthquake_data_2024_03_28.csv",
                    "/srv/quake/data/earthquake_data_2024_03_20.csv"]
# The snapshot the delete job removes and the one the bulk loader appends.
DELETED_SNAPSHOT = "/srv/quake/data/earthquake_data_2024_03_20.csv"
BULK_SNAPSHOT = "/srv/quake/data/earthquake_data_2024_03_29.csv"
# Run dates of the backfill job.
BACKFILL_DATES = [_dt.date(2024, 3, 26), _dt.date(2024, 3, 27), _dt.date(2024, 3, 28)]


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, run_folder(spark, "warehouse"))


def _raw_warehouse(spark: SparkSession, folder: str, snapshots: list[str]) -> Warehouse:
    """A warehouse in which these snapshots can be replaced and any rows appended."""
    wh = _warehouse(spark)
    wh.raw.import_part(raw_table(spark, folder), F.col("file_name").isin(snapshots))
    return wh


def _import_window(wh: Warehouse, stage: DataFrame, first: _dt.date, last: _dt.date, days: int) -> None:
    """Take over the event dates that rebuilds as of first to last replace."""
    lo, hi = lookback_window(first, days)[0].date(), lookback_window(last, days)[1].date()
    wh.stage.import_part(stage, in_window(_dt.datetime.combine(lo, _dt.time.min), _dt.datetime.combine(hi, _dt.time.max)))


def _stage_over(spark: SparkSession, folder: str, name: str = "quake_stage") -> Warehouse:
    """A warehouse whose stage table stands over the exported files."""
    wh = _warehouse(spark)
    wh.stage.register(f"{folder.rstrip('/')}/{name}.parquet")
    return wh


def delete_by_source(spark: SparkSession, folder: str, path: str = DELETED_SNAPSHOT) -> DataFrame:
    """The raw table without the rows of one snapshot file."""
    return without_source(raw_table(spark, folder), path)


def delete_by_window(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF,
                     days: int = DAYS) -> DataFrame:
    """The stage table without the rows of the rebuild window."""
    lo, hi = lookback_window(as_of, days)
    return without_window(stage_table(spark, folder), lo, hi)


def assign_ids(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF, days: int = DAYS) -> DataFrame:
    """New stage rows numbered above every stored id."""
    rows_ = transform.stage_transform(transform.epoch_window_filter(raw_table(spark, folder), as_of, days))
    return maintenance.assign_ids(rows_, stage_table(spark, folder)).select("id", *TRANSFORMED_COLUMNS)


def audit_timestamp(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF, days: int = DAYS,
                    run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """New stage rows stamped with the run's load time."""
    rows_ = transform.stage_transform(transform.epoch_window_filter(raw_table(spark, folder), as_of, days))
    return stamp_created_at(rows_, run_ts)


def replace_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after reloading two snapshots file by file."""
    wh = _raw_warehouse(spark, folder, RELOAD_SNAPSHOTS)
    etl.load_snapshots(wh, _text(spark, folder), RELOAD_SNAPSHOTS)
    return wh.raw.read()


def load_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after reloading the most recently modified snapshot."""
    latest = snapshot_files.latest_snapshot(_files(spark, folder), SNAPSHOT_FOLDER).collect()
    if not latest:
        return raw_table(spark, folder)
    wh = _raw_warehouse(spark, folder, [latest[0]["file_name"]])
    etl.load_snapshots(wh, _text(spark, folder), [latest[0]["file_name"]])
    return wh.raw.read()


def raw_append(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after appending every landed snapshot line, without dedup."""
    wh = _raw_warehouse(spark, folder, [])
    rows_ = snapshot_csv.csv_snapshot_scan(_text(spark, folder))
    wh.raw.append(rows_)
    return wh.raw.read()


def csv_bulk_load(spark: SparkSession, folder: str, path: str = BULK_SNAPSHOT) -> DataFrame:
    """The raw table after the positional bulk load, which fails on a bad line."""
    wh = _raw_warehouse(spark, folder, [])
    rows_ = (snapshot_csv.bulk_parse(_text(spark, folder).where(F.col("file_name") == path))
             .withColumn("file_name", F.col("source_file")))
    wh.raw.append(rows_)
    return wh.raw.read()


def stage_append(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF, days: int = DAYS,
                 run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """The stage table after appending the window's rows without a delete."""
    wh = _warehouse(spark)
    wh.stage.import_part(stage_table(spark, folder), F.lit(False))
    wh.stage.append_window(raw_table(spark, folder), as_of, days, run_ts)
    return wh.stage.read()


def replace_window(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF, days: int = DAYS,
                   run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """The stage table after rebuilding the window from raw."""
    wh = _warehouse(spark)
    _import_window(wh, stage_table(spark, folder), as_of, as_of, days)
    wh.stage.replace_window(raw_table(spark, folder), as_of, days, run_ts)
    return wh.stage.read()


def stage_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The stage table after rebuilding three run dates in order."""
    wh = _warehouse(spark)
    _import_window(wh, stage_table(spark, folder), min(BACKFILL_DATES), max(BACKFILL_DATES), DAYS)
    etl.backfill(wh, raw_table(spark, folder), BACKFILL_DATES, DAYS)
    return wh.stage.read()


def window_rebuild_delta(spark: SparkSession, folder: str, as_of: _dt.date = AS_OF,
                         days: int = DAYS, run_ts: _dt.datetime = RUN_TS) -> DataFrame:
    """Rows per event date inside the window before and after a rebuild."""
    lo, hi = lookback_window(as_of, days)
    window = in_window(lo, hi + _dt.timedelta(milliseconds=999))

    def per_day(stage: DataFrame, name: str) -> DataFrame:
        return (stage.where(window).groupBy(F.to_date("dt").alias("date"))
                .agg(F.count(F.lit(1)).alias(name)))

    before = per_day(stage_table(spark, folder), "before")
    after = per_day(replace_window(spark, folder, as_of, days, run_ts), "after")
    return (before.join(after, "date", "full")
            .select("date", F.coalesce("before", F.lit(0)).alias("before"),
                    F.coalesce("after", F.lit(0)).alias("after")))


def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stage table after creating missing tables and columns."""
    wh = _stage_over(spark, folder)
    wh.ensure()
    return wh.stage.read()


def add_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The old-layout stage table with depth and raw_time added, NULL in its rows."""
    wh = _stage_over(spark, folder, "stage_legacy")
    wh.stage.ensure()
    return wh.stage.read()


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The stage table in the old layout, without depth and raw_time."""
    wh = _stage_over(spark, folder)
    wh.stage.drop_added_columns()
    return wh.stage.rows().select(*STAGE_V1_COLUMNS)


def _daily(spark: SparkSession, folder: str, as_of: _dt.date, days: int, run_ts: _dt.datetime):
    wh = _raw_warehouse(spark, folder, [feed.snapshot_path(SNAPSHOT_FOLDER, as_of)])
    _import_window(wh, stage_table(spark, folder), as_of, as_of, days)
    store = SnapshotStore(spark, run_folder(spark, "snapshots"))
    return wh, etl.daily_run(wh, store, _docs(spark, folder), SNAPSHOT_FOLDER, as_of, days, run_ts)


def daily_etl_run(spark: SparkSession, folder: str, as_of: _dt.date = FETCH_DAY, days: int = DAYS,
                  run_ts: _dt.datetime = _dt.datetime(2024, 4, 1, 2, 30)) -> DataFrame:
    """The stage table after one daily run: extract, load, rebuild."""
    wh, _ = _daily(spark, folder, as_of, days, run_ts)
    return wh.stage.read()


def run_counts(spark: SparkSession, folder: str, as_of: _dt.date = FETCH_DAY, days: int = DAYS,
               run_ts: _dt.datetime = _dt.datetime(2024, 4, 1, 2, 30)) -> DataFrame:
    """Row counts of each step of one daily run."""
    _, run = _daily(spark, folder, as_of, days, run_ts)
    return spark.createDataFrame(
        [(run.extracted, run.raw_deleted, run.raw_loaded, run.stage_deleted, run.staged)],
        "extracted bigint, raw_deleted bigint, raw_loaded bigint, stage_deleted bigint, staged bigint")


# --- pages ------------------------------------------------------------------

def dashboard_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard panel over the newest 500 rows, stacked."""
    return dashboard.dashboard_datasets(stage_table(spark, folder))


def map_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Every map panel over the whole stage table, stacked."""
    return dashboard.map_datasets(stage_table(spark, folder))


# --- streams ----------------------------------------------------------------

def raw_daily_counts_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per event date, kept by a stream over the raw table."""
    run = run_folder(spark, "raw-daily-stream")
    counts = live_stats.raw_daily_counts_stream(stream_table(spark, folder, "quake_raw"))
    return live_stats.run_complete_to_table(spark, counts, f"{run}/result", f"{run}/checkpoint")


def stage_stats_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """Stage statistics kept by a stream over the stage table."""
    run = run_folder(spark, "stage-stats-stream")
    partials = analytics.region_partials(stream_table(spark, folder, "quake_stage"))
    return live_stats.run_complete_to_table(spark, partials, f"{run}/result", f"{run}/checkpoint",
                                            finish=analytics.stats_from_partials)


def feed_docs_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Flat event rows kept by a stream of feed responses."""
    run = run_folder(spark, "feed-stream")
    table = FlatFeedTable(spark, f"tremorlake_feed_{uuid.uuid4().hex[:12]}", f"{run}/tables")
    return run_feed_stream(spark, stream_table(spark, folder, "feed_docs"), table, f"{run}/checkpoint")


# --- further reports --------------------------------------------------------

def event_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct raw event with copies and latest magnitude."""
    return audit.event_catalog(raw_table(spark, folder))


def region_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stage rows per region and calendar date."""
    return analytics.region_daily_activity(stage_table(spark, folder))


def snapshot_replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Landed snapshot lines against the raw table after a replay, to flag partial or doubled loads."""
    text = _text(spark, folder)
    raw = raw_table(spark, folder).unionByName(read_table(spark, folder, "quake_replay"))
    return history.snapshot_replay_audit(text, snapshot_csv.csv_snapshot_scan(text), raw)


def snapshot_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Events added, revised or withdrawn from each daily snapshot to the next."""
    return history.snapshot_change_log(raw_table(spark, folder))


def stage_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The stage table written anew with the legacy rows in it and all event times in UTC."""
    wh = _warehouse(spark)
    wh.stage.ensure()
    wh.stage.import_rows(history.merged_history(stage_table(spark, folder), read_table(spark, folder, "stage_legacy")))
    return wh.stage.read()
