"""Schemas of the feed, the snapshot CSV and the two tables.

Measurements are eight-byte floating point, so every one is ``DoubleType``.
Columns are always resolved by name: the stage table has existed in two
layouts, and ``created_at`` sits in different positions in them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# GeoJSON feed document, reduced to the fields the extract reads.
FEATURE = T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField("time", T.LongType()),
        T.StructField("place", T.StringType()),
        T.StructField("mag", T.DoubleType()),
    ])),
    T.StructField("geometry", T.StructType([
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
])
FEED = T.StructType([T.StructField("features", T.ArrayType(FEATURE))])

# Snapshot CSV columns in file order.
SNAPSHOT_COLUMNS = ["time", "place", "magnitude", "longitude", "latitude", "depth", "file_name"]
SNAPSHOT = T.StructType([
    T.StructField("time", T.LongType()),
    T.StructField("place", T.StringType()),
    T.StructField("magnitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("depth", T.DoubleType()),
    T.StructField("file_name", T.StringType()),
])

RAW = T.StructType([T.StructField("id", T.LongType(), False)] + SNAPSHOT.fields)
RAW_COLUMNS = [f.name for f in RAW.fields]

STAGE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("dt", T.TimestampNTZType()),
    T.StructField("region", T.StringType()),
    T.StructField("place", T.StringType()),
    T.StructField("magnitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("depth", T.DoubleType()),
    T.StructField("raw_time", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])
STAGE_COLUMNS = [f.name for f in STAGE.fields]

# The first stage layout, before depth and raw_time were added.
STAGE_V1_COLUMNS = ["id", "dt", "region", "place", "magnitude", "latitude", "longitude", "created_at"]
STAGE_V1 = T.StructType([STAGE[name] for name in STAGE_V1_COLUMNS])
STAGE_V2_ADDED = ["depth", "raw_time"]

# Stage rows as the transform produces them, before id and created_at.
TRANSFORMED_COLUMNS = ["dt", "region", "place", "magnitude", "latitude", "longitude", "depth", "raw_time"]

# The frame the dashboard analyses.
ANALYSIS_COLUMNS = ["dt", "region", "place", "magnitude", "latitude", "longitude", "depth"]

# Character limit of the stage table's region and place columns.
TEXT_LIMIT = 255
