"""Groups of near-duplicate texts, found with SetSketch registers and confirmed on full sets.

1. Every text becomes the set of its word shingles and a row of registers. Texts
   with equal sets are collapsed to one representative before anything else.
2. Bands of registers are hashed. Representatives that share a band meet in a
   bucket; a pair at the threshold shares none of the 25 bands once in a million times.
3. Registers and set sizes give the most likely similarity. Members without a
   likely partner leave the bucket.
4. Within each bucket the full sets confirm the links. A pair is compared only
   in the first band that it shares, and not if other links already connect it.
5. The links' connected components are the groups.

A large bucket is split into blocks. Each block links its own members first;
then only those outside the bucket's main group visit the other blocks, so a
large group of close copies costs time in proportion to its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.components import connected_components
from tremorlake.llm.sketches import REGISTERS, registers, shingle_sets
from tremorlake.llm.storage import in_small_batches, saved, with_ids
from tremorlake.llm.words import mix, text_chunks, word_hashes

BAND_SIZE = 5
BANDS = REGISTERS // BAND_SIZE
#: A pair is compared in full if its likely similarity is at most this far below the threshold.
MARGIN = 0.17
BLOCK_SIZE = 4096


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                          shingle_words: int = 5, threshold: float = 0.8,
                          block_size: int = BLOCK_SIZE) -> DataFrame:
    """Rows (id, n_shingles, component_id, kept), one for each row of docs.

    Two texts are linked if the Jaccard similarity of their shingle sets is at
    least the threshold, taken as a whole percentage. component_id is the
    smallest id reachable through links, and kept marks the row that bears it.

    A null, empty or blank text has no shingles and is linked with nothing; a
    text with fewer words than a shingle has one, made of all its words. Rows
    that repeat an id count as one document. A row without id is linked with
    nothing, has no component and is kept. Other columns are ignored.
    """
    percent = round(100 * threshold)
    texts = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, sets, offsets in _sets(batch.column(1), shingle_words):
                sizes = np.diff(offsets)
                rows = registers(sets, offsets)
                prints = [hashlib.blake2b(sets[a:b], digest_size=16).digest() if b > a else None
                          for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(sizes)), pa.array(sizes), pa.array(prints, pa.binary()),
                     pa.array([r.tobytes() for r in rows], pa.binary())], ["id", "size", "print", "registers"])

    sketches = saved(texts.mapInArrow(sketch, "id long, size long, print binary, registers binary"), "sketches")
    distinct = saved(sketches.where("print is not null and id is not null").groupBy("print")
                     .agg(F.min_by(F.struct("id", "size", "registers"), "id").alias("first"), F.count("*").alias("copies"))
                     .select("print", "copies", "first.*"), "distinct-sets")

    bands = distinct.select("id", "registers").mapInArrow(_band_keys, "bucket long, id long")
    shared = bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / block_size).cast("int")
    members = (bands.join(shared, "bucket").withColumn("blocks", blocks)
               .withColumn("block", F.pmod(F.xxhash64("id", "bucket"), F.col("blocks")).cast("int")))
    likely = saved(_by_block(members.join(distinct.select("id", "size", "registers"), "id")
                             .select("bucket", "block", "blocks", "id", "size", "registers", F.lit(False).alias("visits")))
                   .mapInArrow(_likely_members(percent), "bucket long, block int, blocks int, id long"), "likely-members")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, sets, offsets in _sets(batch.column(1), shingle_words):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(offsets) - 1), pa.array(np.diff(offsets)),
                     pa.array([r.tobytes() for r in registers(sets, offsets)], pa.binary()),
                     pa.array([sets[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                    ["id", "size", "registers", "set"])

    wanted = saved(likely.select("id").distinct(), "likely-ids")
    sets = saved(with_ids(texts, wanted, "id").mapInArrow(full_sets, "id long, size long, registers binary, set binary")
                 .dropDuplicates(["id"]), "sets")
    columns = ["bucket", "block", "id", "size", "registers", "set", "visits"]
    at_home = likely.join(sets, "id").withColumn("visits", F.lit(False))
    links = saved(_by_block(at_home.select(columns)).mapInArrow(_links(percent), "a long, b long"), "links")
    groups = connected_components(links)

    split = likely.where("blocks > 1")
    if not split.isEmpty():
        placed = split.join(groups.withColumnRenamed("node", "id"), "id", "left") \
                      .withColumn("component", F.coalesce("component", "id"))
        main = placed.groupBy("bucket", "component").count().groupBy("bucket").agg(F.max_by("component", "count").alias("main"))
        away = (placed.join(main, "bucket").where("component <> main")
                .withColumn("visited", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("visited <> block")
                .select("bucket", F.col("visited").alias("block"), "id").join(sets, "id").withColumn("visits", F.lit(True)))
        hosts = split.join(sets, "id").withColumn("visits", F.lit(False))
        across = _by_block(away.select(columns).union(hosts.select(columns))).mapInArrow(_links(percent), "a long, b long")
        groups = connected_components(links.union(across))

    moved = (distinct.select("print", "id", "copies").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .where("copies > 1 or component <> id").select("print", F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (sketches.select("id", "size", "print").join(moved, "print", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def _sets(texts: pa.Array, shingle_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for start, data, offsets in text_chunks(texts):
        yield start, *shingle_sets(*word_hashes(data, offsets), shingle_words)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A bucket key for each band of a row of registers; its last five bits number the band."""
    for batch in batches:
        rows = _register_rows(batch.column(1)).astype(np.uint64)
        for band in range(BANDS if len(rows) else 0):
            key = np.full(len(rows), band, np.uint64)
            for k in range(band * BAND_SIZE, (band + 1) * BAND_SIZE):
                key = mix(key * np.uint64(31) + rows[:, k])
            key = (key & ~np.uint64(31)) | np.uint64(band)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0)], ["bucket", "id"])


def _register_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _by_block(members: DataFrame) -> DataFrame:
    return members.repartition("bucket", "block").sortWithinPartitions("bucket", "block", "id")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one block after another, from batches sorted by bucket and block."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket, block = (batch.column(k).to_numpy() for k in ("bucket", "block"))
        cuts = np.flatnonzero((bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1])) + 1
        if rest and (rest[-1]["bucket"][-1].as_py(), rest[-1]["block"][-1].as_py()) != (bucket[0], block[0]):
            yield pa.Table.from_batches(rest)
            rest = []
        start = 0
        for cut in cuts:
            yield pa.Table.from_batches([*rest, batch.slice(start, cut - start)])
            rest, start = [], cut
        rest.append(batch.slice(start))
    if rest:
        yield pa.Table.from_batches(rest)


def _likely_partners(rows: np.ndarray, sizes: np.ndarray, i: int, band: int, percent: int) -> np.ndarray:
    """Later members whose likely similarity with member i nears the threshold and that share no earlier band.

    The trinomial likelihood of the registers' comparison has one peak, so the
    peak lies at or above a similarity if the likelihood still rises there.
    """
    others, mine = rows[i + 1:], rows[i]
    at = percent / 100 - MARGIN
    larger, smaller = (mine > others).sum(axis=1), (mine < others).sum(axis=1)
    equal = REGISTERS - larger - smaller
    u = sizes[i] / (sizes[i] + sizes[i + 1:])
    only_mine, only_other = u - (1 - u) * at, (1 - u) - u * at
    possible = (np.minimum(sizes[i], sizes[i + 1:]) * 100 >= percent * np.maximum(sizes[i], sizes[i + 1:]))
    with np.errstate(divide="ignore", invalid="ignore"):
        rises = equal / at >= larger * (1 - u) / only_mine + smaller * u / only_other
    found = np.flatnonzero(possible & rises)
    if band and len(found):
        same = (others[found, :band * BAND_SIZE] == mine[:band * BAND_SIZE]).reshape(len(found), band, BAND_SIZE)
        found = found[~same.all(axis=2).any(axis=1)]
    return found + i + 1


def _likely_members(percent: int):
    """Keep the members of a block that have a likely partner in it, and all members of split buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _runs(batches):
            block = block.combine_chunks()
            if block["blocks"][0].as_py() == 1:
                rows, sizes = _register_rows(block["registers"]), block["size"].to_numpy()
                band, likely = block["bucket"][0].as_py() & 31, np.zeros(len(rows), bool)
                for i in range(len(rows) - 1):
                    partners = _likely_partners(rows, sizes, i, band, percent)
                    likely[partners] = True
                    likely[i] |= len(partners) > 0
                if not likely.any():
                    continue
                block = block.filter(pa.array(likely))
            yield from block.select(["bucket", "block", "blocks", "id"]).to_batches()

    return run


def _links(percent: int):
    """Links within blocks that connect what the full sets connect; visitors are held against hosts only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _runs(batches):
            rows, sizes, ids = _register_rows(block["registers"]), block["size"].to_numpy(), block["id"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in block["set"].to_pylist()]
            visits = block["visits"].to_numpy()
            band, group, a, b = block["bucket"][0].as_py() & 31, np.arange(len(rows)), [], []
            for i in range(len(rows) - 1):
                for j in _likely_partners(rows, sizes, i, band, percent):
                    if group[i] == group[j] or visits.any() and visits[i] == visits[j]:
                        continue
                    small, large = sorted((sets[i], sets[j]), key=len)
                    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                    common = int((large[at] == small).sum())
                    if 100 * common >= percent * (len(small) + len(large) - common):
                        a.append(ids[i])
                        b.append(ids[j])
                        group[group == group[j]] = group[i]
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run
