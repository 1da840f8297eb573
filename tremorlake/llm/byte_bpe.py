"""Byte-level BPE encoding and decoding of whole texts.

A task gathers the distinct pre-tokens of a group of texts into one small corpus
and replays the vocabulary's merges on it. An inverted index leads from the rank
of a token pair to the places where the pair stands, so each merge touches those
places and their neighbours only. Texts are then put together from their
pre-tokens' ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tremorlake.llm.storage import in_small_batches
from tremorlake.llm.vocabulary import learn, parse_ranks, pretoken_groups, read_ranks

_packed: dict[int, tuple[dict[bytes, int], dict[bytes, bytes]]] = {}


def packed_ids(ranks: dict[bytes, int]) -> dict[bytes, bytes]:
    """Each token's id as 4 little-endian bytes."""
    if id(ranks) not in _packed:
        _packed[id(ranks)] = ranks, {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
    return _packed[id(ranks)][1]


def replay_merges(words: list[bytes], ranks: dict[bytes, int]) -> list[bytes]:
    """Token ids of each word, as little-endian unsigned 32-bit integers.

    The pair of lowest rank merges first, and of equal ones the leftmost in a
    word, also where a merge gives rise to a pair of lower rank.
    """
    single = [bytes((b,)) for b in range(256)]
    rank_of = ranks.get
    token: list[bytes | None] = []
    starts, places = [], {}
    for word in words:
        starts.append(len(token))
        at = len(token)
        for end in range(2, len(word) + 1):
            if (rank := rank_of(word[end - 2:end])) is not None:
                if rank in places:
                    places[rank].append(at)
                else:
                    places[rank] = [at]
            at += 1
        token += map(single.__getitem__, word)
        token.append(None)  # parts the words
    after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
    waiting = list(places)
    heapify(waiting)
    while waiting:
        rank = heappop(waiting)
        here = places.pop(rank)
        here.sort(reverse=True)
        while here:
            at = here.pop()
            left, follower = token[at], after[at]
            if left is None or (right := token[follower]) is None or rank_of(merged := left + right) != rank:
                continue
            token[at], token[follower] = merged, None
            after[at] = beyond = after[follower]
            before[beyond] = at
            lower = False
            first = before[at]
            for place, pair in ((first, token[first] and token[first] + merged), (at, token[beyond] and merged + token[beyond])):
                if pair and (new := rank_of(pair)) is not None:
                    if new == rank:
                        here.append(place)
                        here.sort(reverse=True)
                    elif new in places:
                        places[new].append(place)
                    else:
                        places[new] = [place]
                        heappush(waiting, new)
                        lower |= new < rank
            if lower and here:
                places[rank] = here
                heappush(waiting, rank)
                break
    starts.append(len(token))
    packed = packed_ids(ranks)
    return [b"".join(map(packed.__getitem__, filter(None, token[a:b]))) for a, b in zip(starts, starts[1:])]


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Rows (id, token_ids) for each row of docs: the whole text's ids, 4 little-endian bytes each.

    With decoded, the same step also decodes the ids again, into a column as decode()
    gives it. No text is read as a special token. A null or empty text has no ids;
    repeated rows and rows without id stay. Other columns are ignored.
    """
    lines = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = parse_ranks(lines.value)
        tokens = {rank: token for token, rank in ranks.items()} if decoded else {}
        known: dict[str, bytes] = {}
        for batch in batches:
            for start, texts in pretoken_groups(batch.column(1)):
                learn(known, texts, lambda words: replay_merges(words, ranks))
                ids = [b"".join(map(known.__getitem__, text)) for text in texts]
                columns = {id_col: batch.column(0).slice(start, len(texts)), "token_ids": pa.array(ids, pa.binary())}
                if decoded:
                    columns["decoded"] = pa.array([_text_of(x, tokens) for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    source = in_small_batches(docs).select(F.col(id_col), F.col(text_col).cast("string"))
    return source.mapInArrow(run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, token_ids binary" + ", decoded binary" * decoded)


def _text_of(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add decoded, the UTF-8 bytes that token_ids stand for, to rows with such a column.

    Null ids decode to null and no ids to no bytes. An id that the vocabulary lacks fails the job.
    """
    lines = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in parse_ranks(lines.value).items()}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [None if ids is None else _text_of(ids, tokens) for ids in part.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))
