"""Token counts of texts under a unigram model, without producing the tokens.

A task sorts the distinct pre-tokens of a group of texts, which walks their trie
in depth-first order. The best score and token count of a prefix are computed
once and serve all pre-tokens that begin with it; what stands at a pre-token's
last byte is its count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from math import inf, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.storage import in_small_batches
from tremorlake.llm.vocabulary import learn, parse_ranks, pretoken_groups, read_ranks


def with_endings(scores: dict[bytes, float]) -> dict[bytes, float]:
    """Add the endings of all pieces; one that is no piece itself has no probability."""
    endings = {piece[start:]: -inf for piece in scores for start in range(1, len(piece))}
    return endings | scores


@lru_cache(maxsize=4)
def piece_scores(lines: bytes) -> dict[bytes, float]:
    """Log probability of each piece by Zipf's law, from its rank in a vocabulary file, and the pieces' endings."""
    ranks = parse_ranks(lines)
    total = log(sum(1 / (rank + 1) for rank in ranks.values()))
    return with_endings({piece: -log(rank + 1) - total for piece, rank in ranks.items()})


def best_counts(words: list[bytes], scores: dict[bytes, float]) -> list[int]:
    """Number of pieces in each sorted word's most probable split; of equal ones, the fewest pieces.

    scores holds every single byte and the endings of all pieces, so a search
    backwards from a byte stops at the first run of bytes that ends no piece.
    """
    best, pieces, out, last = [0.0], [0], [], b""
    for word in words:
        shared = len(os.path.commonprefix([word, last]))
        del best[shared + 1:], pieces[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, fewest = -inf, 0
            start = end - 1
            while start >= 0 and (score := scores.get(word[start:end])) is not None:
                score += best[start]
                if score > top or score == top and pieces[start] < fewest:
                    top, fewest = score, pieces[start]
                start -= 1
            best.append(top)
            pieces.append(fewest + 1)
        out.append(pieces[-1])
        last = word
    return out


def count_tokens(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_pretokens, n_tokens) for each row of docs, over whole texts.

    The vocabulary must hold every single byte. Null and empty texts count 0;
    repeated rows and rows without id stay. Other columns are ignored.
    """
    lines = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = piece_scores(lines.value)
        known: dict[str, int] = {}
        for batch in batches:
            for start, texts in pretoken_groups(batch.column(1)):
                learn(known, texts, lambda words: best_counts(words, scores))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array([len(t) for t in texts], pa.int64()),
                     pa.array([sum(map(known.__getitem__, t)) for t in texts], pa.int64())],
                    [id_col, "n_pretokens", "n_tokens"])

    source = in_small_batches(docs).select(F.col(id_col), F.col(text_col).cast("string"))
    return source.mapInArrow(run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, n_pretokens long, n_tokens long")
