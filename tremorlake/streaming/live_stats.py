"""Statistics kept current while rows arrive as a stream.

No watermark is used: a late row for an old date still counts, and state is
bounded by the number of groups (dates, regions), not by the rows.  Each
micro-batch's complete aggregate replaces a result table, so a restart from
the checkpoint resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.functions.time import epoch_ms_to_date


def raw_daily_counts_stream(raw_stream: DataFrame) -> DataFrame:
    """Streaming rows per UTC event date of ``time`` (NULL times left out)."""
    return (raw_stream.where(F.col("time").isNotNull())
            .groupBy(epoch_ms_to_date(F.col("time")).alias("date"))
            .agg(F.count(F.lit(1)).alias("count")))


def run_complete_to_table(spark: SparkSession, aggregate: DataFrame, table_path: str,
                          checkpoint: str, finish=None) -> DataFrame:
    """Run a streaming aggregate until the source is drained; keep its result.

    Each batch's complete output (optionally post-processed by ``finish``)
    overwrites ``table_path``.  Returns the stored result.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(table_path)

    query = (aggregate.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table_path)


RAW_DAILY_COUNTS_SQL = """
SELECT CAST(make_timestamp(time * 1000) AS DATE) AS date, count(*) AS count
FROM quake_raw WHERE time IS NOT NULL GROUP BY 1
"""
