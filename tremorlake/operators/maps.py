"""Map datasets: centre, heat layer, markers and marker clusters.

The browser draws the heat map and merges markers itself; here the same data
is aggregated on the cluster so a map of any table size receives bounded
input: grid cells instead of points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.time import format_stamp
from tremorlake.functions.values import (
    clean, format_fixed2, html_escape, magnitude_class, usable,
)
from tremorlake.operators.ranking import exact_medians, value_counts

HEAT_CELL_DEG = 2.5
CLUSTER_ZOOM = 3
# Deepest zoom with cells in the cluster hierarchy: 90 / 2^16 degrees (~150 m).
MAX_CLUSTER_ZOOM = 16


def cluster_cell_deg(zoom: int) -> float:
    """Grid cell edge for a zoom level: 90 degrees halved per level."""
    return 90.0 / (2 ** zoom)


def _located(stage: DataFrame) -> DataFrame:
    return stage.where(usable(F.col("latitude")) & usable(F.col("longitude")))


def map_center(stage: DataFrame) -> DataFrame:
    """Independent exact medians of latitude and longitude."""
    cols = ["latitude", "longitude"]
    return exact_medians(value_counts(stage, cols), cols).toDF("center_lat", "center_lon")


MAP_CENTER_SQL = """
SELECT (SELECT median(latitude) FROM quake_stage WHERE latitude IS NOT NULL AND NOT CAST(latitude AS VARCHAR) IN ('nan', '-nan')) AS center_lat,
       (SELECT median(longitude) FROM quake_stage WHERE longitude IS NOT NULL AND NOT CAST(longitude AS VARCHAR) IN ('nan', '-nan')) AS center_lon
"""


def map_center_approx(stage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate medians (rank error at most ``1/accuracy``), one pass."""
    lat = F.when(usable(F.col("latitude")), F.col("latitude"))
    lon = F.when(usable(F.col("longitude")), F.col("longitude"))
    return stage.agg(F.percentile_approx(lat, 0.5, accuracy).alias("center_lat"),
                     F.percentile_approx(lon, 0.5, accuracy).alias("center_lon"))


def heat_points(stage: DataFrame) -> DataFrame:
    """One magnitude-weighted point per row."""
    return stage.select("id", clean(F.col("latitude")).alias("latitude"),
                        clean(F.col("longitude")).alias("longitude"),
                        clean(F.col("magnitude")).alias("magnitude"))


HEAT_POINTS_SQL = """
SELECT id, CASE WHEN CAST(latitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE latitude END AS latitude,
       CASE WHEN CAST(longitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE longitude END AS longitude,
       CASE WHEN CAST(magnitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE magnitude END AS magnitude
FROM quake_stage
"""


def heat_grid(stage: DataFrame, cell_deg: float = HEAT_CELL_DEG) -> DataFrame:
    """Rows and summed magnitude per grid cell of ``cell_deg`` degrees."""
    return (_located(stage)
            .groupBy(F.floor(F.col("latitude") / cell_deg).alias("cell_y"),
                     F.floor(F.col("longitude") / cell_deg).alias("cell_x"))
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum(clean(F.col("magnitude"))).alias("weight")))


HEAT_GRID_SQL = """
SELECT CAST(floor(latitude / 2.5) AS BIGINT) AS cell_y, CAST(floor(longitude / 2.5) AS BIGINT) AS cell_x,
       count(*) AS count, sum(CASE WHEN CAST(magnitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE magnitude END) AS weight
FROM quake_stage
WHERE latitude IS NOT NULL AND NOT CAST(latitude AS VARCHAR) IN ('nan', '-nan') AND longitude IS NOT NULL AND NOT CAST(longitude AS VARCHAR) IN ('nan', '-nan')
GROUP BY 1, 2
"""


def map_markers(stage: DataFrame) -> DataFrame:
    """One marker per row: position and colour class."""
    return stage.select("id", clean(F.col("latitude")).alias("latitude"),
                        clean(F.col("longitude")).alias("longitude"),
                        magnitude_class(F.col("magnitude")).alias("color"))


MAP_MARKERS_SQL = """
SELECT id, CASE WHEN CAST(latitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE latitude END AS latitude,
       CASE WHEN CAST(longitude AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE longitude END AS longitude,
       CASE WHEN magnitude < 2.0 THEN 'green' WHEN magnitude < 4.0 THEN 'orange' ELSE 'red' END AS color
FROM quake_stage
"""


def _shown(x):
    return F.coalesce(html_escape(x.cast("string")), F.lit("n/a"))


def marker_popup(stage: DataFrame) -> DataFrame:
    """Popup HTML per marker: magnitude and depth in km, then place and region, then the time.

    Text values are HTML-escaped; missing values print as ``n/a``.
    """
    text = F.concat(
        F.lit("<strong>M "), _shown(format_fixed2(F.col("magnitude"))), F.lit("</strong>, "),
        _shown(format_fixed2(F.col("depth"))), F.lit(" km deep<p>"), _shown(F.col("place")),
        F.lit(" ("), _shown(F.col("region")), F.lit(")</p><time>"), _shown(format_stamp(F.col("dt"))), F.lit("</time>"))
    return stage.select("id", text.alias("popup"))


def marker_clusters(stage: DataFrame, zoom: int = CLUSTER_ZOOM) -> DataFrame:
    """Markers merged per grid cell of ``90 / 2^zoom`` degrees, with centroid."""
    c = cluster_cell_deg(zoom)
    return (_located(stage)
            .groupBy(F.floor(F.col("latitude") / c).alias("cell_y"),
                     F.floor(F.col("longitude") / c).alias("cell_x"))
            .agg(F.count(F.lit(1)).alias("count"),
                 F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")))


MARKER_CLUSTERS_SQL = """
SELECT CAST(floor(latitude / 11.25) AS BIGINT) AS cell_y, CAST(floor(longitude / 11.25) AS BIGINT) AS cell_x,
       count(*) AS count, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM quake_stage
WHERE latitude IS NOT NULL AND NOT CAST(latitude AS VARCHAR) IN ('nan', '-nan') AND longitude IS NOT NULL AND NOT CAST(longitude AS VARCHAR) IN ('nan', '-nan')
GROUP BY 1, 2
"""


def marker_cluster_tree(stage: DataFrame, max_zoom: int = MAX_CLUSTER_ZOOM,
                        min_zoom: int = 0) -> DataFrame:
    """Grid clusters at every zoom from ``min_zoom`` to ``max_zoom``, and single events below, as a tree.

    Cells halve per zoom level, so a cell at zoom ``z + 1`` lies in exactly
    one cell at zoom ``z``: its parent is ``(floor(cell_y / 2), floor(cell_x /
    2))``.  Rows are first aggregated into cells at ``max_zoom``; each of
    those cells is then expanded to its ancestor at every level and all levels
    are aggregated together, so all cells take two aggregates.  Level
    ``max_zoom + 1`` has one row for each located row, with its id and
    position, below its cell at ``max_zoom``; so events at one place stay apart.
    Columns: zoom, cell_y, cell_x (NULL for single events), count, latitude,
    longitude (centroid), parent_y, parent_x (NULL at ``min_zoom``), id (NULL
    for cells).
    """
    c = cluster_cell_deg(max_zoom)
    leaf_y, leaf_x = F.floor(F.col("latitude") / c), F.floor(F.col("longitude") / c)
    leaves = (_located(stage)
              .groupBy(leaf_y.alias("leaf_y"), leaf_x.alias("leaf_x"))
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum("latitude").alias("lat_sum"), F.sum("longitude").alias("lon_sum")))
    zooms = F.sequence(F.lit(min_zoom), F.lit(max_zoom))
    expanded = leaves.select("*", F.explode(zooms).alias("zoom"))
    scale = F.pow(F.lit(2.0), F.lit(max_zoom) - F.col("zoom"))
    cells = (expanded
             .groupBy("zoom", F.floor(F.col("leaf_y") / scale).alias("cell_y"),
                      F.floor(F.col("leaf_x") / scale).alias("cell_x"))
             .agg(F.sum("n").alias("count"), F.sum("lat_sum").alias("lat_sum"),
                  F.sum("lon_sum").alias("lon_sum")))
    has_parent = F.col("zoom") > min_zoom
    clusters = cells.select(
        F.col("zoom").cast("int").alias("zoom"), "cell_y", "cell_x", "count",
        (F.col("lat_sum") / F.col("count")).alias("latitude"),
        (F.col("lon_sum") / F.col("count")).alias("longitude"),
        F.when(has_parent, F.floor(F.col("cell_y") / 2)).alias("parent_y"),
        F.when(has_parent, F.floor(F.col("cell_x") / 2)).alias("parent_x"))
    events = _located(stage).select(
        F.lit(max_zoom + 1).alias("zoom"), F.lit(1).cast("long").alias("count"), "latitude", "longitude",
        leaf_y.alias("parent_y"), leaf_x.alias("parent_x"), "id")
    return clusters.unionByName(events, allowMissingColumns=True)


def _escape_sql(x: str) -> str:
    return (f"replace(replace(replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
            f"'\"', '&quot;'), '''', '&#x27;')")


def _fixed2_sql(x: str) -> str:
    return f"CASE WHEN CAST({x} AS VARCHAR) NOT IN ('nan', '-nan') THEN printf('%.2f', {x}) END"


MARKER_POPUP_SQL = (
    "SELECT id, '<strong>M ' || coalesce(" + _fixed2_sql("magnitude") + ", 'n/a') || '</strong>, ' || "
    "coalesce(" + _fixed2_sql("depth") + ", 'n/a') || ' km deep<p>' || coalesce(" + _escape_sql("place") + ", 'n/a') || "
    "' (' || coalesce(" + _escape_sql("region") + ", 'n/a') || ')</p><time>' || "
    "coalesce(strftime(dt, '%Y-%m-%d %H:%M:%S'), 'n/a') || '</time>' AS popup FROM quake_stage")

MARKER_CLUSTER_TREE_SQL = """
WITH l AS (SELECT floor(latitude / (90.0 / 65536)) AS ly, floor(longitude / (90.0 / 65536)) AS lx, latitude, longitude, id
           FROM quake_stage
           WHERE latitude IS NOT NULL AND CAST(latitude AS VARCHAR) NOT IN ('nan', '-nan')
             AND longitude IS NOT NULL AND CAST(longitude AS VARCHAR) NOT IN ('nan', '-nan')),
z AS (SELECT CAST(t.z AS INTEGER) AS zoom, CAST(floor(ly / pow(2, 16 - t.z)) AS BIGINT) AS cell_y,
             CAST(floor(lx / pow(2, 16 - t.z)) AS BIGINT) AS cell_x, latitude, longitude
      FROM l, range(0, 17) t(z))
SELECT zoom, cell_y, cell_x, count(*) AS count, avg(latitude) AS latitude, avg(longitude) AS longitude,
       CASE WHEN zoom > 0 THEN CAST(floor(cell_y / 2) AS BIGINT) END AS parent_y,
       CASE WHEN zoom > 0 THEN CAST(floor(cell_x / 2) AS BIGINT) END AS parent_x, NULL AS id
FROM z GROUP BY zoom, cell_y, cell_x
UNION ALL
SELECT 17, NULL, NULL, 1, latitude, longitude, CAST(ly AS BIGINT), CAST(lx AS BIGINT), id FROM l
"""
