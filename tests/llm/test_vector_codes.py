"""Vector codes, compared with a plain version that measures every distance."""

import math

import numpy as np
import pytest

from tremorlake.llm import vector_codes
from tremorlake.llm.vector_codes import compress, restored


def plain_codes(rows, parts, entries, rounds, scale):
    kept = sorted((i, [math.floor(scale * x) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // parts
    matrix = np.array([v for _, v in kept]).reshape(len(kept), parts, width)
    books = matrix[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        far = ((matrix[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = far.argmin(axis=2)
        if not last:
            for p in range(parts):
                for e in set(codes[:, p].tolist()):
                    books[p, e] = matrix[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return {i: (bytes(c.tolist()), int(f.min(axis=1).sum())) for (i, _), c, f in zip(kept, codes, far)}, books


@pytest.mark.parametrize("copies", [0, 400])
def test_codes_equal_those_of_all_distances(spark, monkeypatch, copies):
    monkeypatch.setattr(vector_codes, "LEAF_ROWS", 4)
    rng = np.random.default_rng(copies)
    middles = rng.normal(size=(9, 8))
    vectors = np.concatenate([middles[rng.integers(0, 9, 900)] + rng.normal(size=(900, 8)) / 9, np.repeat(middles[:1], copies, axis=0), np.round(rng.normal(size=(200, 8)) * 2) / 4])
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    coded, books = compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), parts=4, entries=16, scale=16)
    expected, expected_books = plain_codes(rows, 4, 16, 2, 16)
    assert (books == expected_books).all()
    found = {r["vec_id"]: (bytes(r["codes"]), r["error"]) for r in coded.collect()}
    assert found == expected
    number, vector = rows[0]
    assert ((restored(found[number][0], books) - np.floor(np.array(vector) * 16)) ** 2).sum() == found[number][1]


def test_alike_parts_are_owned_as_balls():
    rng = np.random.default_rng(1)
    entries = rng.integers(-500, 500, (8, 4))
    tree = vector_codes.Tree((entries[rng.integers(0, 8, 3000)] + rng.integers(-9, 9, (3000, 4))))
    nodes = list(tree.open_nodes(entries))
    assert sum(tree.counts[node] for node, _ in nodes) == 3000
    assert len(nodes) < 50 and all(len(candidates) == 1 for _, candidates in nodes)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 2.0], "a"), (5, [1.0, 2.0], "b"), (None, [3.0, 4.0], None), (6, [nan, 1.0], "c"), (7, [inf, 1.0], "c"), (8, None, "c"),
            (9, [None, 1.0], "c"), (10, [], "d"), (11, [1.0], "d"), (12, [1.0, 2.0, 3.0, 4.0], "d")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, codes string")
    coded, books = compress(table, parts=2, scale=1)
    assert books.tolist() == [[[1], [1]], [[2], [2]]]
    found = sorted(((r["vec_id"], r["codes"] and bytes(r["codes"]), r["error"]) for r in coded.collect()), key=str)
    assert found == [(10, None, None), (11, None, None), (12, None, None), (5, b"\0\0", 0), (5, b"\0\0", 0), (None, b"\0\0", 8)]
    empty, books = compress(table.limit(0))
    assert empty.count() == 0 and books.size == 0
    with pytest.raises(Exception, match="too large for exact errors in vector 1"):
        compress(spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<double>"), parts=2)
