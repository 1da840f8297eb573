"""Exact nearest vectors by inner product, with vector-approximation files.

A small copy of the vectors holds one byte for each component: which of 256 cells
between the vector's least and greatest component the value lies in. Blocks of
queries scan blocks of this copy, where cells give a lower and an upper bound for
every score. The k vectors with the highest upper bounds are read in full first; then
only those follow whose upper bound reaches the k-th exact score.

Components are whole numbers, floor(scale * x), so scores are exact and ties real.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.llm.storage import saved

BLOCK_ROWS = 4096
QUERY_ROWS = 512
#: Whole components up to this size are told apart; a larger one fails the job.
LARGEST = 1 << 61
#: Scores of larger components are added up in decimals, as steps on the way may not fit into 64 bits.
LARGE = 1 << 26


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Rows (id, cells) with whole components of the vectors that can take part."""
    values = F.col(vector_col)
    finite = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    too_large = F.raise_error(F.lit(f"a vector component reaches {LARGEST / scale}")).cast("long")
    return df.where(F.col(id_col).isNotNull() & values.isNotNull() & (F.size(values) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(values, lambda x: F.when(F.abs(x.cast("double") * scale) < LARGEST, F.floor(x.cast("double") * scale)).otherwise(too_large)).alias("vector"))


def _blocks(vectors: DataFrame, rows: int, cells: bool) -> DataFrame:
    """Packed blocks (width, ids, values, ranges) of vectors of one length; values are bytes if cells.

    ranges has the least component of each vector and the size of its cells.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.array([len(v) for v in batch.column(1)])
            ids = batch.column(0).to_numpy()
            flat, ends = batch.column(1).flatten().to_numpy(), np.concatenate(([0], np.cumsum(widths)))
            for width in sorted(set(widths.tolist())):
                own = np.flatnonzero(widths == width)
                packed = flat[ends[own][:, None] + np.arange(width)]
                low = packed.min(axis=1)
                ranges = np.column_stack((low, (packed.max(axis=1) - low) // 256 + 1))
                if cells:
                    packed = ((packed - ranges[:, :1]) // ranges[:, 1:]).astype(np.uint8)
                for start in range(0, len(own), rows):
                    block = slice(start, start + rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([width], pa.int32()), *(pa.array([x[block].tobytes()], pa.binary()) for x in (ids[own], packed, ranges))],
                        ["width", "ids", "values", "ranges"])

    return vectors.mapInArrow(pack, "width int, ids binary, values binary, ranges binary")


def nearest(vectors: DataFrame, is_query: Column, *, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = 10, scale: int = 1024) -> DataFrame:
    """Rows (query_id, rank, id, score): the k best other rows for each row that is_query selects.

    Equal scores go to the smaller id, and a query with fewer than k others gets
    all of them. Vectors that are null or empty or hold null or non-finite components
    take no part, nor do rows without id. The job fails if a score doesn't fit into 64
    bits, or a component after scaling into 61. Only vectors of equal length are compared. Rows that repeat an id count each, but
    never for a query of that id. Other columns are ignored.
    """
    every = saved(whole_vectors(vectors, id_col, vector_col, scale), "vectors")
    queries = saved(whole_vectors(vectors.where(is_query), id_col, vector_col, scale), "query-vectors")
    # Of equal vectors, only the k + 1 with the smallest ids can be among a query's k best others.
    copies = Window.partitionBy("vector").orderBy("id")
    able = every.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector")
    largest = every.select(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0] or 0

    spread = every.rdd.getNumPartitions()
    files = _blocks(able, BLOCK_ROWS, cells=True).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(spread)))
    asked = _blocks(queries, QUERY_ROWS, cells=False).drop("ranges").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))))
    pairs = files.join(asked.toDF("width", "query_ids", "query_values", "part"), ["part", "width"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                cells = np.frombuffer(row["values"], np.uint8).reshape(len(ids), -1).astype(np.float64)
                asked = np.frombuffer(row["query_values"], np.int64).reshape(len(query_ids), -1).astype(np.float64)
                low, step = np.frombuffer(row["ranges"], np.int64).reshape(-1, 2).T.astype(np.float64)
                total, reach = asked.sum(axis=1)[:, None], np.abs(asked).sum(axis=1)[:, None]
                middle = asked @ cells.T * step + total * (low + (step - 1) / 2)
                # Half a cell for each component, and what floating-point sums may be off.
                slack = reach * ((step - 1) / 2 + 1e-12 * (np.abs(low) + 256 * step)) + 1
                for query, least, most in zip(query_ids, middle - slack, middle + slack):
                    others = np.flatnonzero(ids != query)
                    if len(others) > k:
                        others = others[most[others] >= np.partition(least[others], -k)[-k]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(others), query)), pa.array(ids[others]), pa.array(most[others])], ["query_id", "id", "most"])

    scanned = saved(pairs.select("ids", "values", "ranges", "query_ids", "query_values")
                    .mapInArrow(scan, "query_id long, id long, most double")
                    .groupBy("query_id", "id").agg(F.max("most").alias("most")), "bounded-scores")
    number = "decimal(38,0)" if largest >= LARGE else "long"

    def scored(chosen: DataFrame) -> DataFrame:
        product = F.aggregate(F.zip_with("query", "vector", lambda a, b: a.cast(number) * b.cast(number)), F.lit(0).cast(number),
                              lambda total, x: (total + x).cast(number))
        return (chosen.join(every, "id").join(queries.toDF("query_id", "query"), "query_id").where(F.size("query") == F.size("vector"))
                .select("query_id", "id", product.cast("long").alias("score")))

    by_most = Window.partitionBy("query_id").orderBy(F.desc("most"), "id")
    first = scored(scanned.withColumn("place", F.row_number().over(by_most)).where(F.col("place") <= k).select("query_id", "id"))
    limits = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("limit"))
    exact = scored(scanned.join(limits, "query_id").where("limit is null or most >= limit").select("query_id", "id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (exact.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
