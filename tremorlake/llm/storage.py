"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.session import checkpoint_root

#: Python workers get texts in batches of at most this many rows.
BATCH_ROWS = 1000
#: A side of a join is broadcast only if it has been counted to hold at most this many ids.
BROADCAST_ROWS = 2_000_000


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table below spark.checkpoint.dir and read it back.

    This computes it once for all later uses and cuts its lineage, so a lost
    executor costs the tasks that it ran and nothing before them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_ids(df: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Join a large table to a saved table of ids, broadcasting the ids only if they are few."""
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, key, how)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Lower the session's Arrow batches to a size that suits rows with whole texts.

    Spark's default of 10,000 rows holds a batch several times over, in the JVM and
    in Python. A lower setting is left alone.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return docs
