"""Relational database tables through Spark's JDBC source.

Reads are split into ranges of a numeric column; Spark adds ``OR col IS
NULL`` to the first range, so rows with a NULL split value are read once and
the result does not depend on the number of ranges.  The bounds only shape
the ranges; they never filter rows.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

STAGE_READ_COLUMNS = ["dt", "region", "place", "magnitude", "latitude", "longitude", "depth", "id"]


def connection_from_env(env: Mapping[str, str] = os.environ) -> tuple[str, dict[str, str]]:
    """JDBC URL and properties from DB_HOST, DB_PORT, DB_NAME, DB_USER, DB_PASS."""
    url = f"jdbc:postgresql://{env.get('DB_HOST', 'localhost')}:{env.get('DB_PORT', '5432')}/{env.get('DB_NAME', 'postgres')}"
    props = {"user": env.get("DB_USER", "postgres"), "password": env.get("DB_PASS", ""),
             "driver": env.get("DB_DRIVER", "org.postgresql.Driver")}
    return url, props


def read_ranges(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                column: str = "id", partitions: int = 8, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``table`` read in ``partitions`` parallel ranges of ``column``."""
    bounds = spark.read.jdbc(url, f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table}) b",
                             properties=properties).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=max(1, partitions), properties=properties)
    return df.select(*columns) if columns else df


def read_stage(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partitions: int = 8) -> DataFrame:
    """The stage columns the dashboard reads, split on ``id``."""
    return read_ranges(spark, url, table, properties, "id", partitions, STAGE_READ_COLUMNS)


def append(df: DataFrame, url: str, table: str, properties: dict[str, str], atomic: bool = True,
           batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table``.

    Spark commits one transaction per write partition.  With ``atomic`` the
    rows go through a single partition, hence one transaction, so a failed
    write leaves no partial rows; without it the write is parallel.
    """
    out = df.coalesce(1) if atomic else df
    (out.write.mode("append").option("batchsize", str(batch_size))
     .option("isolationLevel", "READ_COMMITTED").jdbc(url, table, properties=properties))
