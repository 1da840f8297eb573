"""The raw and stage tables as partitioned Parquet tables in the session catalog.

* raw ``earthquakes``, partitioned by ``file_name``: a snapshot is the unit
  of replacement, so reloading one overwrites exactly one partition;
* ``stage_earthquakes``, partitioned by ``event_date`` (the date of ``dt``):
  a time window is the unit of replacement, so a rebuild rewrites only the
  dates it touches, and window predicates prune partitions;
* ``stage_earthquakes_stats``, partial statistics of the stage rows per event
  date and region.  A rebuild renews those of its own dates only, so a summary
  of the whole table never reads its rows again.

Replacements are computed into a staging table first, so a failing computation
(a bad line, an over-long place) leaves the target unchanged.  Readers use the
view ``<table>_current``.  One change of this view shows them all replaced
partitions at once, still from the staging table; only then are the table's
own partitions overwritten.  If a run is stopped meanwhile, the view stays whole
and the next change of the table completes the overwriting first.

A change of the stage table's layout changes its definition, not its files.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tremorlake.functions.time import lookback_window
from tremorlake.operators import maintenance
from tremorlake.operators.analytics import region_partials, stats_from_partials
from tremorlake.operators.transform import epoch_window_filter, stage_transform
from tremorlake.schemas import ANALYSIS_COLUMNS, RAW, STAGE, STAGE_COLUMNS, STAGE_V2_ADDED, TRANSFORMED_COLUMNS

def _sql_type(data_type) -> str:
    return data_type.simpleString().upper()


def _ddl(fields) -> str:
    return ", ".join(f"{f.name} {_sql_type(f.dataType)}" for f in fields)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _dates(lo: _dt.datetime, hi: _dt.datetime) -> list[_dt.date]:
    return [lo.date() + _dt.timedelta(days=i) for i in range((hi.date() - lo.date()).days + 1)]


@dataclass
class WindowRun:
    """Counts of one window rebuild."""
    stage_deleted: int
    staged: int


@dataclass
class SourceRun:
    """Counts of one snapshot reload."""
    raw_deleted: int
    raw_loaded: int


class Warehouse:
    """A catalog database holding the raw and stage tables below ``location``."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database or f"tremorlake_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote(self.location)}")
        self.raw = RawTable(self, f"{self.database}.earthquakes")
        self.stage = StageTable(self, f"{self.database}.stage_earthquakes")

    def staged(self, rows: DataFrame, label: str) -> str:
        """Materialise ``rows`` as a staging table of this run; returns its name."""
        name = f"{self.database}._{label}_{uuid.uuid4().hex[:12]}"
        rows.write.format("parquet").saveAsTable(name)
        return name

    def drop_staged(self, name: str) -> None:
        """Drop a staging table, if it is still there."""
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def ensure(self) -> None:
        self.raw.ensure()
        self.stage.ensure()


class _Table:
    def __init__(self, warehouse: Warehouse, name: str):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.elsewhere: DataFrame | None = None

    def stored(self) -> DataFrame:
        """The rows in this table's own partitions, in the current layout."""
        raise NotImplementedError

    def read(self) -> DataFrame:
        """All rows, with those that :meth:`import_part` left where they are."""
        return self.stored() if self.elsewhere is None else self.stored().unionByName(self.elsewhere)

    def import_part(self, rows: DataFrame, touched: Column) -> None:
        """Take over the rows that appends and replacements will touch; the rest is read from where it is.

        ``touched`` selects whole partitions.  Changes of the layout rewrite all
        rows, so they need a table filled by ``import_rows``.
        """
        touched = F.coalesce(touched, F.lit(False))
        self.import_rows(rows.where(touched))
        self.elsewhere = rows.select(*self.stored().columns).where(~touched)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def columns(self) -> list[str]:
        return self.spark.table(self.name).columns

    partition_column = ""
    sort_column = ""

    @property
    def current(self) -> str:
        """The view that readers use."""
        return f"{self.name}_current"

    def rows(self) -> DataFrame:
        """The stored rows with the partition column, whole at any time."""
        return self.spark.table(self.current)

    def properties(self) -> dict[str, str]:
        return {row["key"]: row["value"] for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}

    def _create(self, name: str, fields, location: str, partitioned: bool = True, dropped: tuple[str, ...] = ()) -> None:
        """Define a table over a folder of files, which outlive the definition."""
        kind = {f.name: f for f in self.layout.fields}[self.partition_column] if partitioned else None
        columns = [f for f in fields if kind is None or f.name != kind.name] + ([kind] if kind else [])
        self.spark.sql(f"CREATE TABLE {name} ({_ddl(columns)}) USING parquet"
                       + (f" PARTITIONED BY ({kind.name})" if kind else "")
                       + f" LOCATION {_quote(location)}"
                       + (f" TBLPROPERTIES ('dropped_columns' = {_quote(json.dumps(dropped))})" if dropped else ""))

    def _new_location(self) -> str:
        return f"{self.wh.location}/{self.name.split('.')[-1]}-{uuid.uuid4().hex[:12]}"

    def show_current(self, replacing: dict | None = None) -> None:
        """Let readers see the table's partitions, or a staging table's in place of those being replaced.

        Without names of partitions, the staging table stands for the whole table.
        """
        names = ", ".join(f"`{c}`" for c in self.columns())
        query = f"SELECT {names} FROM {self.name}"
        if replacing and not replacing["filled"] + replacing["emptied"]:
            query = f"SELECT {names} FROM {replacing['staged']}"
        elif replacing:
            data_type = _sql_type(self.spark.table(self.name).schema[self.partition_column].dataType)
            values = ", ".join(f"CAST({_quote(v)} AS {data_type})" for v in replacing["filled"] + replacing["emptied"])
            query += (f" WHERE NOT coalesce({self.partition_column} IN ({values}), false)"
                      f" UNION ALL SELECT {names} FROM {replacing['staged']}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.current} AS {query}")

    def replace_partitions(self, staged: str, filled: list[str], emptied: list[str]) -> None:
        """Replace whole partitions by the rows of a staging table, which is dropped in the end.

        ``filled`` names the partitions that have rows there, ``emptied`` those without.
        If there are no names, the staging table holds all rows of the whole table.
        """
        replacing = {"staged": staged, "filled": filled, "emptied": emptied}
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('replacing' = {_quote(json.dumps(replacing))})")
        self.show_current(replacing)
        self._overwrite(replacing)

    def _overwrite(self, replacing: dict) -> None:
        if replacing["filled"] or not replacing["emptied"]:
            self._insert(self.spark.table(replacing["staged"]), overwrite=True)
        data_type = _sql_type(self.spark.table(self.name).schema[self.partition_column].dataType)
        for value in replacing["emptied"]:
            self._clear_partition(self.partition_column, f"{data_type} {_quote(value)}" if data_type == "DATE" else _quote(value))
        self.show_current()
        self.spark.sql(f"ALTER TABLE {self.name} UNSET TBLPROPERTIES ('replacing')")
        self.wh.drop_staged(replacing["staged"])

    def complete(self) -> bool:
        """Finish a replacement in which an earlier run was stopped; returns whether there was one."""
        replacing = json.loads(self.properties().get("replacing", "null"))
        if replacing is None:
            if not self.spark.catalog.tableExists(self.current):
                self.show_current()
            return False
        self._overwrite(replacing)
        return True

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        if self.partition_column not in self.columns():
            raise ValueError(f"{self.name} stands over files of others, so its rows can't be changed")
        # Group rows by target partition so each partition gets few files (the
        # rebalance hint lets adaptive execution split a skewed partition), and
        # sort them by event time so Parquet row-group statistics let time
        # filters skip most of each file.
        (rows.select(*self.columns()).hint("rebalance", self.partition_column)
         .sortWithinPartitions(self.sort_column).write
         .option("partitionOverwriteMode", "dynamic")
         .insertInto(self.name, overwrite=overwrite))

    def _clear_partition(self, column: str, value_sql: str) -> None:
        data_cols = [c for c in self.columns() if c != column]
        types = {f.name: _sql_type(f.dataType) for f in self.spark.table(self.name).schema.fields}
        nulls = ", ".join(f"CAST(NULL AS {types[c]})" for c in data_cols)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({column} = {value_sql}) "
                       f"SELECT {nulls} WHERE false")


class RawTable(_Table):
    """Raw rows as loaded from snapshots, partitioned by ``file_name``."""

    partition_column = "file_name"
    sort_column = "time"
    layout = RAW

    def ensure(self) -> None:
        """Create the table if it is absent, or complete a stopped replacement."""
        if self.exists():
            self.complete()
        else:
            self._create(self.name, RAW.fields, self._new_location())
            self.show_current()

    def stored(self) -> DataFrame:
        return maintenance.raw_rows(self.rows())

    def import_rows(self, rows: DataFrame) -> None:
        """Append rows that already carry ids (e.g. an exported table)."""
        self.ensure()
        self._insert(maintenance.raw_rows(rows), overwrite=False)

    def append(self, rows: DataFrame) -> int:
        """Append snapshot rows with new ids above every stored id; no dedup."""
        self.ensure()
        numbered = maintenance.assign_ids(rows, self.read())
        staging = self.wh.staged(maintenance.raw_rows(numbered), "raw_append")
        try:
            staged = self.spark.table(staging)
            loaded = staged.count()
            self._insert(staged, overwrite=False)
        finally:
            self.wh.drop_staged(staging)
        return loaded

    def replace_sources(self, rows: DataFrame, paths: list[str]) -> SourceRun:
        """Replace the rows of each snapshot in ``paths`` with its rows in ``rows``.

        ``rows`` carries a ``file_name`` per row; a path without rows ends up
        empty.  New ids are above every stored id.
        """
        self.ensure()
        if not paths:
            return SourceRun(0, 0)
        deleted = self.stored().where(F.col("file_name").isin(paths)).count()
        numbered = maintenance.assign_ids(rows.where(F.col("file_name").isin(paths)), self.read())
        observed = Observation("raw_reload")
        content = maintenance.raw_rows(numbered).observe(
            observed, F.count(F.lit(1)).alias("loaded"), F.collect_set("file_name").alias("paths"))
        staging = self.wh.staged(content, "raw_reload")
        present, loaded = observed.get["paths"], observed.get["loaded"]
        self.replace_partitions(staging, sorted(present), [path for path in paths if path not in present])
        return SourceRun(deleted, loaded)

    def delete_source(self, path: str) -> int:
        """Remove the rows loaded from ``path``."""
        self.ensure()
        deleted = self.stored().where(maintenance.from_source(path)).count()
        if deleted:
            self._clear_partition("file_name", _quote(path))
        return deleted


class StatsTable(_Table):
    """Partial statistics of a stage table per event date and region; it exists once a summary was asked for."""

    partition_column = "event_date"
    sort_column = "region"

    def build(self, stage: DataFrame) -> None:
        region_partials(stage.withColumn("event_date", F.to_date("dt")), "event_date").hint("rebalance", "event_date") \
            .write.format("parquet").partitionBy("event_date").saveAsTable(self.name)

    def renew(self, stored: DataFrame, dates: list[_dt.date]) -> None:
        """Replace the statistics of some dates by those of the stored rows."""
        if not self.exists():
            return
        partials = region_partials(stored.where(F.col("event_date").between(F.lit(dates[0]), F.lit(dates[-1]))), "event_date")
        observed = Observation("stats_dates")
        self._insert(partials.observe(observed, F.collect_set("event_date").alias("dates")), overwrite=True)
        for day in dates:
            if day not in observed.get["dates"]:
                self._clear_partition("event_date", f"DATE {_quote(day.isoformat())}")

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


class StageTable(_Table):
    """Stage rows, partitioned by ``event_date`` = date of ``dt``."""

    partition_column = "event_date"
    sort_column = "dt"
    layout = StructType([*STAGE.fields, StructField("event_date", DateType())])

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse, name)
        self.stats = StatsTable(warehouse, f"{name}_stats")

    def summary(self) -> DataFrame:
        """The summary row of the whole table, from partial statistics.

        The first call reads all rows; later changes of a window renew the statistics
        of its dates.  If a run is stopped in between, its rerun renews them too.
        """
        if not self.stats.exists():
            self.stats.build(self.read())
        return stats_from_partials(self.spark.table(self.stats.name))

    def register(self, files: str) -> None:
        """Make existing Parquet files the table, in whatever layout they have; no row is copied.

        The layout can be changed, the rows can't.  ``files`` is an absolute path.
        """
        self._create(self.name, self.spark.read.parquet(files).schema.fields, files, partitioned=False)
        self.show_current()

    def ensure(self) -> list[str]:
        """Create the table, or add the current columns it lacks; returns those added.

        Added columns read NULL in old rows, and no file is written for them.  Only
        where a column was dropped before and its values are still in the files
        are the rows written anew without them first.
        """
        if not self.exists():
            self._create(self.name, self.layout.fields, self._new_location())
            self.show_current()
            return []
        if self.complete():
            self.stats.drop()
        missing = [f for f in STAGE.fields if f.name not in self.columns()]
        if missing:
            self._forget_dropped()
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({_ddl(missing)})")
            self.show_current()
        return [f.name for f in missing]

    def _forget_dropped(self) -> None:
        """Write files that still hold dropped columns anew, without them."""
        if "dropped_columns" not in self.properties():
            return
        self.replace_partitions(self.wh.staged(self.rows(), "stage_narrow"), [], [])
        self.spark.sql(f"ALTER TABLE {self.name} UNSET TBLPROPERTIES ('dropped_columns')")

    def stored(self) -> DataFrame:
        return maintenance.stage_columns(self.rows())

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("event_date", F.to_date("dt"))

    def import_rows(self, rows: DataFrame) -> None:
        """Append stage rows of any layout (ids kept), creating the table if needed."""
        if not self.exists():
            self._create(self.name, [f for f in STAGE.fields if f.name in rows.columns], self._new_location())
            self.show_current()
        self._insert(self._with_partition(rows), overwrite=False)
        self.stats.drop()

    def fresh_rows(self, raw: DataFrame, as_of: _dt.date, days: int,
                   run_ts: _dt.datetime | None) -> DataFrame:
        """The window's raw rows transformed, with new ids and ``created_at``."""
        transformed = stage_transform(epoch_window_filter(raw, as_of, days))
        numbered = maintenance.assign_ids(transformed, self.read())
        return maintenance.stamp_created_at(numbered.select("id", *TRANSFORMED_COLUMNS), run_ts)

    def append_window(self, raw: DataFrame, as_of: _dt.date, days: int,
                      run_ts: _dt.datetime | None = None) -> int:
        """Append the window's transformed rows without deleting anything."""
        self.ensure()
        staging = self.wh.staged(self._with_partition(self.fresh_rows(raw, as_of, days, run_ts)
                                                      .select(*STAGE_COLUMNS)), "stage_append")
        try:
            staged = self.spark.table(staging)
            n = staged.count()
            self._insert(staged, overwrite=False)
            self.stats.renew(self.rows(), _dates(*lookback_window(as_of, days)))
        finally:
            self.wh.drop_staged(staging)
        return n

    def replace_window(self, raw: DataFrame, as_of: _dt.date, days: int,
                       run_ts: _dt.datetime | None = None) -> WindowRun:
        """Rebuild the rows of ``[as_of - days, as_of + 1 day + 999 ms]`` from raw.

        Rows outside the window, and rows with NULL ``dt``, are kept.  The
        delete uses the same bound as the select (time truncated to seconds),
        so rerunning the same window is idempotent.
        """
        self.ensure()
        lo, hi = lookback_window(as_of, days)
        hi_exact = hi + _dt.timedelta(milliseconds=999)
        dates = _dates(lo, hi)
        touched = maintenance.stage_columns(self.rows().where(
            F.col("event_date").between(F.lit(dates[0]), F.lit(dates[-1]))))
        window = maintenance.in_window(lo, hi_exact)
        # Counts are observed while the staging table is written, not by
        # separate jobs: rows deleted from the window, rows added, dates kept.
        before = Observation("window_before")
        after = Observation("window_after")
        survivors = touched.observe(before, F.count_if(window).alias("deleted")).where(~window)
        fresh = self.fresh_rows(raw, as_of, days, run_ts).select(*STAGE_COLUMNS)
        content = (self._with_partition(survivors.unionByName(fresh))
                   .observe(after, F.count_if(window).alias("added"),
                            F.collect_set("event_date").alias("dates")))
        staging = self.wh.staged(content, "stage_window")
        present = after.get["dates"]
        self.replace_partitions(staging, [day.isoformat() for day in sorted(present)],
                                [day.isoformat() for day in dates if day not in present])
        self.stats.renew(self.rows(), dates)
        return WindowRun(before.get["deleted"], after.get["added"])

    def recent(self, n: int = 500) -> DataFrame:
        """The newest ``n`` stored rows (NULL ``dt`` first, ties by id), reading few partitions.

        Row counts per ``event_date`` come from Parquet footers; only the
        NULL-date partition and the newest dates that can hold the answer are
        then scanned, instead of ordering the whole table.
        """
        table = self.rows()
        counts = table.groupBy("event_date").count().orderBy(F.desc_nulls_first("event_date")).collect()
        keep, seen = [], 0
        for row in counts:
            keep.append(row["event_date"])
            seen += row["count"]
            if seen >= n:
                break
        dated = [d for d in keep if d is not None]
        wanted = F.col("event_date").isin(dated) if dated else F.lit(False)
        if None in keep:
            wanted = wanted | F.col("event_date").isNull()
        return (table.where(wanted).orderBy(F.desc_nulls_first("dt"), F.desc("id")).limit(n)
                .select("id", *ANALYSIS_COLUMNS))

    def drop_added_columns(self) -> None:
        """Return to the first layout, without depth and raw_time: a narrower table over the same files."""
        if not self.exists():
            return
        self.complete()
        dropped = tuple(c for c in STAGE_V2_ADDED if c in self.columns())
        if not dropped:
            return
        details = {row["col_name"]: row["data_type"] for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()}
        if details["Type"] != "EXTERNAL":
            raise ValueError(f"{self.name} owns its files, so they would go with its definition; import its rows into a new table")
        partitioned = self.partition_column in self.columns()
        narrow = f"{self.name}_narrow_{uuid.uuid4().hex[:8]}"
        kept = [f for f in self.spark.table(self.name).schema.fields if f.name not in dropped]
        self._create(narrow, kept, details["Location"], partitioned, dropped)
        if partitioned:
            self.spark.sql(f"MSCK REPAIR TABLE {narrow}")
        self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {narrow}_former")
        self.spark.sql(f"ALTER TABLE {narrow} RENAME TO {self.name}")
        self.spark.sql(f"DROP TABLE {narrow}_former")  # the definition only
        self.show_current()
