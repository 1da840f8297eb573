"""Dashboard and map pages: every panel's dataset from one read.

The panels share one input frame, which is cached; each panel is then one
small aggregate or projection of it.  ``panels`` returns them as named
DataFrames; ``as_long`` stacks them into one DataFrame of
``(panel, data)`` with each row as JSON, and ``write_panels`` stores
each panel as its own Parquet dataset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.operators import analytics, maps, regression, rows

RECENT_ROWS = 500

DASHBOARD_PANELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "magnitude_distribution": analytics.magnitude_distribution,
    "daily_trend": analytics.daily_trend,
    "depth_magnitude_regression": regression.depth_magnitude_regression,
    "regression_line": regression.regression_line,
    "scatter_points": rows.scatter_points,
    "map_center": maps.map_center,
    "heat_points": maps.heat_points,
    "heat_grid": maps.heat_grid,
    "map_markers": maps.map_markers,
    "marker_popup": maps.marker_popup,
    "marker_clusters": maps.marker_clusters,
    "peak_day": analytics.peak_day,
    "region_activity": analytics.region_activity,
    "top_regions": analytics.top_regions,
    "dashboard_summary": analytics.dashboard_summary,
}

MAP_PANELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "map_center": maps.map_center,
    "heat_points": maps.heat_points,
    "heat_grid": maps.heat_grid,
    "map_markers": maps.map_markers,
    "marker_clusters": maps.marker_clusters,
}


def analysis_frame(stage: DataFrame, limit: int | None = RECENT_ROWS) -> DataFrame:
    """The newest ``limit`` stage rows (all rows when ``limit`` is None)."""
    if limit is None:
        return stage
    return stage.orderBy(F.desc_nulls_first("dt"), F.desc("id")).limit(limit)


def panels(frame: DataFrame, which: dict[str, Callable[[DataFrame], DataFrame]]) -> dict[str, DataFrame]:
    return {name: build(frame) for name, build in which.items()}


def as_long(named: dict[str, DataFrame]) -> DataFrame:
    """One DataFrame of ``(panel, data)``; ``data`` is the row as JSON."""
    parts = []
    for name, df in named.items():
        parts.append(df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("data")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_panels(named: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Store each panel as ``{folder}/{panel}`` Parquet; returns the paths."""
    paths = {}
    for name, df in named.items():
        paths[name] = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def dashboard_datasets(stage: DataFrame, limit: int | None = RECENT_ROWS) -> DataFrame:
    """Every dashboard panel over the newest ``limit`` rows, stacked."""
    frame = analysis_frame(stage, limit).cache()
    return as_long(panels(frame, DASHBOARD_PANELS))


def dashboard_from_table(stage_table, limit: int = RECENT_ROWS) -> DataFrame:
    """Every dashboard panel over the newest rows of a stored stage table.

    ``stage_table`` is a :class:`~tremorlake.plans.warehouse.StageTable`; its
    date partitions let the newest rows be found without a full scan.
    """
    frame = stage_table.recent(limit).cache()
    return as_long(panels(frame, DASHBOARD_PANELS))


def map_datasets(stage: DataFrame, limit: int | None = None) -> DataFrame:
    """The map page's panels (whole table by default), stacked."""
    frame = analysis_frame(stage, limit)
    if limit is not None:
        frame = frame.cache()
    return as_long(panels(frame, MAP_PANELS))
