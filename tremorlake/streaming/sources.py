"""Stream sources over exported tables and landed snapshot manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def exported_table_path(folder: str, name: str) -> str:
    """A glob naming exactly ``{folder}/{name}.parquet``.

    The file stream source takes a directory or a glob; a one-character class
    turns the exported file's path into a glob that matches only itself.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """An exported table read as an append-only stream."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exported_table_path(folder, name))
