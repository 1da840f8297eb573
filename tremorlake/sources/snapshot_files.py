"""The snapshot folder: which file to load next, and a catalogue of files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.audit import base_name, snapshot_run_date
from tremorlake.sources.snapshot_csv import distinct_lines

# Base names the loader accepts: earthquake_data_*.csv, case-sensitive.
CANDIDATE_PATTERN = r"^earthquake_data_[^/]*\.csv$"


def snapshot_candidates(files: DataFrame, folder: str) -> DataFrame:
    """Files directly in ``folder`` named like a snapshot (``.partial`` etc. excluded)."""
    prefix = folder.rstrip("/") + "/"
    name = F.col("file_name")
    return files.where(name.startswith(prefix)
                       & ~F.substring(name, F.lit(len(prefix) + 1), F.length(name)).contains("/")
                       & base_name(name).rlike(CANDIDATE_PATTERN))


def latest_snapshot(files: DataFrame, folder: str) -> DataFrame:
    """The candidate with the newest modification time (then the greater name).

    Modification order is not name order: a rewritten older snapshot wins.
    Zero rows when nothing matches.
    """
    return (snapshot_candidates(files, folder)
            .orderBy(F.desc("modified_at"), F.desc("file_name")).limit(1)
            .select("file_name", "modified_at"))


def listing(spark, folder: str) -> DataFrame:
    """``(file_name, modified_at)`` of the files below ``folder``, read as metadata.

    Uses the binary-file source with the content column pruned, so only file
    status is read.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select(F.col("path").alias("file_name"),
                    F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")))


def snapshot_inventory(files: DataFrame, raw: DataFrame, text: DataFrame) -> DataFrame:
    """Per snapshot file: run date, rows loaded in raw, data lines waiting."""
    loaded = (raw.where(F.col("file_name").isNotNull())
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("raw_rows")))
    waiting = (distinct_lines(text.select("file_name", "chunk", "line_no"))
               .where(F.col("line_no") > 1)
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("text_lines")))
    return (files.join(loaded, "file_name", "left").join(waiting, "file_name", "left")
            .select("file_name", "modified_at", snapshot_run_date(F.col("file_name")).alias("run_date"),
                    F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
                    F.coalesce("text_lines", F.lit(0)).alias("text_lines")))


LATEST_SNAPSHOT_SQL = """
SELECT file_name, modified_at FROM snapshot_files
WHERE starts_with(file_name, '/srv/quake/data/')
  AND regexp_matches(substr(file_name, length('/srv/quake/data/') + 1), '^earthquake_data_[^/]*\\.csv$')
ORDER BY modified_at DESC, file_name DESC LIMIT 1
"""

SNAPSHOT_INVENTORY_SQL = """
WITH r AS (SELECT file_name, count(*) AS raw_rows FROM quake_raw WHERE file_name IS NOT NULL GROUP BY 1),
t AS (SELECT file_name, count(*) AS text_lines FROM
        (SELECT DISTINCT file_name, chunk, line_no FROM snapshot_text WHERE line_no > 1) GROUP BY 1)
SELECT f.file_name, f.modified_at,
       CASE WHEN regexp_matches(regexp_extract(f.file_name, '[^/]*$'), '^earthquake_data_\\d{4}_\\d{2}_\\d{2}\\.csv$')
            THEN try_strptime(regexp_extract(f.file_name, 'earthquake_data_(\\d{4}_\\d{2}_\\d{2})\\.csv$', 1), '%Y_%m_%d')::DATE
       END AS run_date,
       coalesce(r.raw_rows, 0) AS raw_rows, coalesce(t.text_lines, 0) AS text_lines
FROM snapshot_files f LEFT JOIN r USING (file_name) LEFT JOIN t USING (file_name)
"""


def stored_snapshots(spark, store, folder: str) -> DataFrame:
    """Snapshots kept in a :class:`SnapshotStore` below logical ``folder``.

    A stored snapshot is a directory of part files; each part file is mapped
    back to its snapshot (its directory, relative to the store's root) and
    the snapshot's modification time is that of its newest part.  An absent
    folder lists nothing.
    """
    from urllib.parse import urlparse

    from pyspark.errors import AnalysisException
    from pyspark.sql import types as T
    empty = spark.createDataFrame([], T.StructType([T.StructField("file_name", T.StringType()),
                                                    T.StructField("modified_at", T.TimestampNTZType())]))
    try:
        files = listing(spark, store.location(folder))
    except AnalysisException:
        return empty
    root = urlparse(store.root).path.rstrip("/") + "/"
    path = F.col("file_name")
    relative = F.substring(path, F.locate(root, path) + len(root), F.length(path))
    snapshot = F.concat(F.lit("/"), F.regexp_replace(relative, "/[^/]*$", ""))
    return (files.where(~F.substring_index(path, "/", -1).startswith("_"))
            .groupBy(snapshot.alias("file_name")).agg(F.max("modified_at").alias("modified_at")))
