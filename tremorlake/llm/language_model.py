"""A word bigram model with interpolated modified Kneser-Ney smoothing.

Training counts word pairs in three steps. Tasks count the pairs of their own
texts; the pairs of one range of first words then meet in one task, and last the
left neighbours of one range of words. Both ranges are written as arrays sorted
by hash to the shared folder. Scoring tasks map these arrays into memory and
search them, so a worker holds only the pages that it reads.

Tokens are the words of a text and then one end token.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.shared_files import map_array, write_array
from tremorlake.llm.storage import in_small_batches
from tremorlake.llm.words import mix, text_chunks, word_hashes
from tremorlake.session import checkpoint_root

BEGIN, END = np.uint64(1), np.uint64(2)
#: A task counts its pairs anew after about this many tokens, which bounds its memory.
COUNTED_TOKENS = 3_000_000

PAIR = np.dtype([("hash", "<u8"), ("count", "<u8")])
FIRST = np.dtype([("hash", "<u8"), ("count", "<u8"), ("once", "<u8"), ("twice", "<u8"), ("more", "<u8")])
WORD = np.dtype([("hash", "<u8"), ("lefts", "<u8")])


@dataclass(frozen=True)
class BigramModel:
    """Where the sorted arrays are, and what holds for the whole model."""

    folder: str
    ranges: int
    tokens: int
    distinct: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_backoff: float


def token_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's predecessor and hash, and the offsets of each text's tokens."""
    hashes, words = word_hashes(data, offsets)
    starts = words + np.arange(len(words))
    token = np.full(len(hashes) + len(words) - 1, END)
    inner = np.ones(len(token), bool)
    inner[starts[1:] - 1] = False
    token[inner] = hashes
    first = np.empty_like(token)
    first[1:] = token[:-1]
    first[starts[:-1]] = BEGIN
    return first, token, starts


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _summed(first: np.ndarray, second: np.ndarray, counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, with their summed counts."""
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    at = np.flatnonzero(new)
    if counts is None:
        summed = np.diff(at, append=len(first))
    else:
        summed = np.add.reduceat(counts[order].astype(np.int64), at) if len(at) else np.zeros(0, np.int64)
    return first[at], second[at], summed


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys starts, and how long it is."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    return at, np.diff(at, append=len(keys))


def _blobs(ranges: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """The columns cut by range; they must be sorted by it."""
    at, lengths = _runs(ranges)
    for start, length in zip(at, lengths):
        yield int(ranges[start]), [c[start:start + length].tobytes() for c in columns]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The rows of one range after another, from batches sorted by their first column."""
    last, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and row[0] != last:
                yield last, rows
                rows = []
            last = row[0]
            rows.append(row[1:])
    if rows:
        yield last, rows


def _discounts(having: list[int]) -> tuple[float, float, float]:
    """Discounts of counts 1, 2 and above from the numbers of items with count 1 to 4.

    Where a small corpus leaves a discount undefined or out of range it is kept
    between a tenth and nine tenths of the count.
    """
    n1, n2, n3, n4 = (max(n, 1e-9) for n in having)
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(float(np.clip(d, 0.1 * c, 0.9 * c)) for c, d in enumerate(raw, 1))


def train(docs: DataFrame, text_col: str = "text") -> BigramModel:
    """Count a model over all rows' whole texts. A null text is empty; other columns are ignored."""
    texts = in_small_batches(docs).select(F.col(text_col).cast("string").alias("text"))
    ranges = max(8, 2 * texts.rdd.getNumPartitions())
    folder = f"{checkpoint_root(docs.sparkSession)}/bigrams-{uuid.uuid4().hex}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            first, second, counts = _summed(*map(np.concatenate, zip(*held)), None)
            at, lengths = _runs(first)
            keys, edges = first[at], _range_of(first[at], ranges)
            for start, length in zip(*_runs(edges)):
                a, b = at[start], at[start + length - 1] + lengths[start + length - 1]
                parts = (keys[start:start + length], lengths[start:start + length].astype("<u4"), second[a:b], counts[a:b].astype("<u4"))
                yield pa.RecordBatch.from_pylist([{"range": int(edges[start])} | {n: p.tobytes() for n, p in zip("abcd", parts)}], schema=pairs_schema)

        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                held.append(token_pairs(data, offsets)[:2])
                size += len(held[-1][0])
                if size >= COUNTED_TOKENS:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    pairs_schema = pa.schema([("range", pa.int32())] + [(n, pa.binary()) for n in "abcd"])

    def by_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in _grouped(batches):
            first = np.concatenate([np.repeat(np.frombuffer(a, "<u8"), np.frombuffer(b, "<u4")) for a, b, _, _ in rows])
            first, second, counts = _summed(first, *(np.concatenate([np.frombuffer(r[k], t) for r in rows]) for k, t in ((2, "<u8"), (3, "<u4"))))
            at, lengths = _runs(first)
            firsts = np.empty(len(at), FIRST)
            firsts["hash"], firsts["count"] = first[at], np.add.reduceat(counts, at)
            for name, held in (("once", counts == 1), ("twice", counts == 2), ("more", counts > 2)):
                firsts[name] = np.add.reduceat(held.astype(np.int64), at)
            write_array(folder, f"first-{number}", firsts)
            pairs = np.empty(len(first), PAIR)
            pairs["hash"], pairs["count"] = _pair_hash(first, second), counts
            pairs.sort(order="hash")
            write_array(folder, f"pair-{number}", pairs)
            known = firsts["hash"] != BEGIN
            totals = [int((counts == c).sum()) for c in range(1, 5)] + [len(first), int(firsts["count"][known].sum()), int(known.sum()), int(firsts["count"][~known].sum())]
            second = np.sort(second)
            at, lengths = _runs(second)
            for k, (target, blobs) in enumerate(_blobs(_range_of(second[at], ranges), second[at], lengths.astype("<u4"))):
                yield pa.RecordBatch.from_pylist([{"range": target, "a": blobs[0], "b": blobs[1], "totals": totals if k == 0 else [0] * 8}], schema=words_schema)

    words_schema = pa.schema([("range", pa.int32()), ("a", pa.binary()), ("b", pa.binary()), ("totals", pa.list_(pa.int64()))])

    def by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in _grouped(batches):
            words, lefts = (np.concatenate([np.frombuffer(r[k], t) for r in rows]) for k, t in ((0, "<u8"), (1, "<u4")))
            order = np.argsort(words)
            at, _ = _runs(words[order])
            found = np.empty(len(at), WORD)
            found["hash"], found["lefts"] = words[order][at], np.add.reduceat(lefts[order].astype(np.int64), at)
            write_array(folder, f"word-{number}", found)
            having = [int((found["lefts"] == c).sum()) for c in range(1, 5)]
            totals = np.sum([r[2] for r in rows], axis=0).tolist() + having + [len(found)]
            yield pa.RecordBatch.from_arrays([pa.array([totals], pa.list_(pa.int64()))], ["totals"])

    # An empty row for each range makes every range write its arrays, so a missing file means lost data.
    every, none = docs.sparkSession.range(0, ranges, 1, 1), F.lit(bytearray())
    counted = (texts.mapInArrow(count, "range int, a binary, b binary, c binary, d binary")
               .union(every.select(F.col("id").cast("int"), none, none, none, none)))
    merged = (counted.repartition(ranges, "range").sortWithinPartitions("range")
              .mapInArrow(by_first, "range int, a binary, b binary, totals array<long>")
              .union(every.select(F.col("id").cast("int"), none, none, F.array_repeat(F.lit(0).cast("long"), 8))))
    totals = (merged.repartition(ranges, "range").sortWithinPartitions("range").mapInArrow(by_word, "totals array<long>")
              .select(*(F.col("totals")[k].alias(f"t{k}") for k in range(13))).agg(*(F.sum(f"t{k}") for k in range(13))).first())
    t = [int(x or 0) for x in totals]
    word_discounts, pairs, distinct = _discounts(t[8:12]), t[4], t[12]
    lost = word_discounts[0] * t[8] + word_discounts[1] * t[9] + word_discounts[2] * (distinct - t[8] - t[9])
    return BigramModel(folder, ranges, t[5] + t[7], distinct, pairs, _discounts(t[:4]), word_discounts, lost / pairs if pairs else 1.0)


_open: dict[tuple[str, str], np.ndarray] = {}


def _look_up(model: BigramModel, kind: str, dtype: np.dtype, ranges: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The entries of hashes in the sorted arrays; where there is none, zeros."""
    out = np.zeros(len(hashes), dtype)
    order = np.lexsort((hashes, ranges))
    for start, length in zip(*_runs(ranges[order])):
        own = order[start:start + length]
        name = f"{kind}-{ranges[own[0]]}"
        if (model.folder, name) not in _open:
            for held in [held for held in _open if held[0] != model.folder]:  # an earlier model's arrays
                del _open[held]
            _open[model.folder, name] = map_array(model.folder, name, dtype)
        table, wanted = _open[model.folder, name], hashes[own]
        if len(table):
            at = np.minimum(np.searchsorted(table["hash"], wanted), len(table) - 1)
            found = table[at]
            hit = found["hash"] == wanted
            out[own[hit]] = found[hit]
    return out


def score(docs: DataFrame, model: BigramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_tokens, n_known, train_tokens, base_score, score) for each row of docs.

    score is the log10 probability of the whole text and its end; base_score is
    that of single tokens with one added to each count. n_known counts the tokens
    seen in training. A null or empty text is its end token alone. If a file of the
    model is missing, the job fails. Repeated rows
    and rows without id stay; other columns are ignored.
    """

    def discount(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
        return np.maximum(counts - np.array([0.0, *discounts])[np.minimum(counts, 3)], 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = model.tokens and int(_look_up(model, "first", FIRST, _range_of(np.array([BEGIN]), model.ranges), np.array([BEGIN]))["count"][0])
        for batch in batches:
            for start, data, offsets in text_chunks(batch.column(1)):
                first, token, starts = token_pairs(data, offsets)
                ordered = np.sort(np.concatenate((token, first)))
                distinct = ordered[_runs(ordered)[0]]
                ranges = _range_of(distinct, model.ranges)
                firsts = _look_up(model, "first", FIRST, ranges, distinct)
                lefts = _look_up(model, "word", WORD, ranges, distinct)["lefts"]
                pairs = _look_up(model, "pair", PAIR, _range_of(first, model.ranges), _pair_hash(first, token))["count"]
                seen = np.where(distinct == END, ends, firsts["count"]).astype(np.float64)
                single = discount(lefts, model.word_discounts) / max(model.pairs, 1) + model.word_backoff / (model.distinct + 1)
                total = np.maximum(firsts["count"], 1).astype(np.float64)
                backoff = np.where(firsts["count"] > 0, sum(d * firsts[n] for d, n in zip(model.pair_discounts, ("once", "twice", "more"))) / total, 1.0)
                at, before = np.searchsorted(distinct, token), np.searchsorted(distinct, first)
                chance = discount(pairs, model.pair_discounts) / total[before] + backoff[before] * single[at]
                base = np.log10((seen[at] + 1) / (model.tokens + model.distinct + 1))
                sums = [np.add.reduceat(x, starts[:-1]) for x in ((seen[at] > 0).astype(np.int64), base, np.log10(chance))]
                rows = len(starts) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, rows), pa.array(np.diff(starts)), pa.array(sums[0]),
                     pa.array(np.full(rows, model.tokens)), pa.array(sums[1]), pa.array(sums[2])], columns)

    columns = [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return source.mapInArrow(run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, n_tokens long, n_known long, "
                                  "train_tokens long, base_score double, score double")
