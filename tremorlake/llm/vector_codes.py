"""Vectors compressed to one byte for each part, by codebooks that are learnt on all vectors.

Every part of a vector gets the number of the nearest entry in the part's codebook.
Learning repeats two steps: assign all parts, then move each entry to the mean of its
parts. To save distances, each block of vectors has a metric tree for each part. A
node of it is a ball of alike parts that caches their sum and count. Walking down, a
ball inherits its parent's candidate entries and drops those that can't be nearest to
anything in it. A ball that is left with one entry belongs to it as a whole.

Trees grow from anchors, middle-out: about sqrt(n) anchors share out n parts, then the
balls of the closest anchors are joined upwards, and large ones are split likewise.

Components are whole numbers, so codes, sums and errors are exact.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tremorlake.llm.storage import saved

BLOCK_ROWS = 8192
LEAF_ROWS = 64
#: Sums of squared distances stay exact in 64 bits up to this size of a whole component.
LARGEST = 1 << 24


def whole_parts(df: DataFrame, id_col: str, vector_col: str, scale: int, keep: list[str]) -> DataFrame:
    """Rows (id, row, vector) with components floor(scale * x) of the vectors without null and non-finite components."""
    values, number = F.col(vector_col), F.col(id_col).cast("long")
    finite = F.forall(values, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    small = F.forall("vector", lambda x: F.abs(x) < LARGEST)
    too_large = F.raise_error(F.concat(F.lit("a component is too large for exact errors in vector "), F.col("id").cast("string")))
    return (df.where(values.isNotNull() & finite)
            .select(number.alias("id"), F.struct(number.alias(id_col), *keep).alias("row"), F.transform(values, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
            .select("id", "row", F.when(small, F.col("vector").cast("array<int>")).otherwise(too_large.cast("array<int>")).alias("vector")))


def compress(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", keep: list[str] = (), parts: int = 16,
             entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Rows (id, kept columns, codes, error) for all finite vectors, and the codebooks as an array [part, entry, component].

    codes has one byte for each part: the nearest entry's number, of equally near ones
    the lowest. error is the squared distance to the chosen entries. A codebook starts as
    the parts of the vectors with the smallest ids and has fewer entries if there are
    fewer vectors. After each round an entry is its parts' mean, rounded down; one
    without parts stays.

    Null vectors and those with null or non-finite components are left out. Vectors that
    can't be cut into equal parts, or whose length differs from that of the smallest id,
    have null codes and a null error. Repeated ids count each; rows without id are coded
    but start no entry. Components of 2^24 or more after scaling fail the job.
    """
    whole = saved(whole_parts(vectors, id_col, vector_col, scale, list(keep)), "whole-vectors")
    usable = whole.where((F.size("vector") > 0) & (F.size("vector") % parts == 0) & F.col("id").isNotNull())
    width = usable.agg(F.min_by(F.size("vector"), F.struct("id", "vector"))).first()[0] or 0
    fits = F.size("vector") == (width or -1)
    first = usable.where(fits).orderBy("id", "vector").limit(entries).collect()
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)

    row_type = whole.schema["row"].dataType
    blocks = StructType([StructField("rows", ArrayType(row_type)), StructField("trees", ArrayType(BinaryType()))])
    trees = saved(whole.where(fits).select("row", "vector").mapInArrow(_plant(parts), blocks), "metric-trees")
    for _ in range(rounds if width else 0):
        sums = (trees.select("trees").mapInArrow(_gather(books), "part int, entry int, n long, total array<long>")
                .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width // parts)]).alias("total")))
        books = books.copy()
        for row in sums.collect():  # one row for each entry
            books[row["part"], row["entry"]] = np.array(row["total"]) // row["n"]
    coded = trees.mapInArrow(_codes(books), StructType([StructField("row", row_type), StructField("codes", BinaryType()), StructField("error", LongType())]))
    others = whole.where(~fits).select("row", F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("long").alias("error"))
    return coded.union(others).select("row.*", "codes", "error"), books


class Tree:
    """A metric tree over the rows of a matrix: nodes in the order parent before child, each a run of the ordered rows."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.spans, self.parents = [], []
        self._grow(points, np.arange(len(points)), 0, -1)
        self.spans, self.parents = np.array(self.spans), np.array(self.parents)
        self.points = points[self.order]
        running = np.vstack([np.zeros((1, points.shape[1]), np.int64), np.cumsum(self.points, axis=0, dtype=np.int64)])
        self.sums = running[self.spans[:, 1]] - running[self.spans[:, 0]]
        self.counts = self.spans[:, 1] - self.spans[:, 0]
        self.centres = self.sums / self.counts[:, None]
        self.radii = np.array([np.sqrt(((self.points[a:b] - c) ** 2).sum(axis=1).max()) for (a, b), c in zip(self.spans, self.centres)])

    def _node(self, start: int, n: int, parent: int) -> int:
        self.spans.append((start, start + n))
        self.parents.append(parent)
        return len(self.spans) - 1

    def _grow(self, points: np.ndarray, rows: np.ndarray, start: int, parent: int) -> None:
        """Add the tree of some rows, which take the places from start on."""
        groups = _anchored(points[rows].astype(np.float64)) if len(rows) > LEAF_ROWS else []
        if len(groups) < 2:
            self.order[start:start + len(rows)] = rows
            self._node(start, len(rows), parent)
            return
        waiting = [(_joined(points, [rows[g] for g in groups]), start, parent)]
        while waiting:
            (members, children), at, above = waiting.pop()
            if not children:
                self._grow(points, members, at, above)
                continue
            node = self._node(at, len(members), above)
            for child in children:
                waiting.append((child, at, node))
                at += len(child[0])

    def open_nodes(self, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Nodes with the entries that may be nearest to their points: wholly owned balls, and leaves with several."""
        children: list[list[int]] = [[] for _ in self.spans]
        for node, parent in enumerate(self.parents):
            if parent >= 0:
                children[parent].append(node)
        level, inherited = np.array([0]), np.zeros((1, len(entries)), bool)
        inherited[0, np.unique(entries, axis=0, return_index=True)[1]] = True  # of equal entries only the first can be chosen
        between = np.sqrt(((entries[:, None] - entries[None]) ** 2).sum(axis=2))
        while len(level):
            far = np.where(inherited, ((self.centres[level][:, None] - entries[None]) ** 2).sum(axis=2), np.inf)
            best = far.argmin(axis=1)
            # No point of the ball is nearer to an entry than to the best one if the plane between them misses the ball.
            margin = 2 * self.radii[level][:, None] * between[best]
            least = far[np.arange(len(level)), best][:, None]
            inherited = inherited & (far - least <= margin + 1e-6 * (1 + least + margin))
            alone = inherited.sum(axis=1) == 1
            following, masks = [], []
            for node, mask, owned in zip(level, inherited, alone):
                if owned or not children[node]:
                    yield node, np.flatnonzero(mask)
                else:
                    following += children[node]
                    masks += [mask] * len(children[node])
            level, inherited = np.array(following, int), np.array(masks, bool).reshape(-1, len(entries))

    def nearest(self, entries: np.ndarray, node: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest candidate for each point of a node, and its squared distance."""
        a, b = self.spans[node]
        far = ((self.points[a:b, None] - entries[candidates][None]) ** 2).sum(axis=2)
        chosen = far.argmin(axis=1)
        return candidates[chosen], far[np.arange(b - a), chosen]


def _anchored(points: np.ndarray) -> list[np.ndarray]:
    """Share out points among about sqrt(n) anchors; each new anchor is the point farthest from its own."""
    anchors, owner = [0], np.zeros(len(points), int)
    away = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(anchors) ** 2 < len(points):
        new = int(away.argmax())
        if away[new] == 0:
            break
        gaps = np.sqrt(((points[anchors] - points[new]) ** 2).sum(axis=1))
        # A point within half the way to the new anchor can't be nearer to it.
        near = np.flatnonzero(away > gaps[owner] / 2)
        own = np.sqrt(((points[near] - points[new]) ** 2).sum(axis=1))
        taken = own < away[near]
        owner[near[taken]], away[near[taken]] = len(anchors), own[taken]
        anchors.append(new)
    return [g for k in range(len(anchors)) if len(g := np.flatnonzero(owner == k))]


def _joined(points: np.ndarray, groups: list[np.ndarray]) -> tuple:
    """Join the two groups that make the smallest ball until one is left; a tree of (rows, children)."""
    nodes = [(g, ()) for g in groups]
    centres = np.array([points[g].mean(axis=0) for g in groups])
    radii = np.array([np.sqrt(((points[g] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, centres)])
    size = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2)) + radii[:, None] + radii[None]
    np.fill_diagonal(size, np.inf)
    for _ in range(len(groups) - 1):
        i, j = np.unravel_index(size.argmin(), size.shape)
        (a, _), (b, _) = nodes[i], nodes[j]
        centre = (centres[i] * len(a) + centres[j] * len(b)) / (len(a) + len(b))
        radii[i] = max(np.sqrt(((centres[k] - centre) ** 2).sum()) + radii[k] for k in (i, j))
        nodes[i], centres[i] = (np.concatenate((a, b)), (nodes[i], nodes[j])), centre
        size[j], size[:, j] = np.inf, np.inf
        fresh = np.where(np.isinf(size[i]), np.inf, np.sqrt(((centres - centre) ** 2).sum(axis=1)) + radii + radii[i])
        size[i], size[:, i] = fresh, fresh
    return nodes[int(np.argmax([len(rows) for rows, _ in nodes]))]


_FIELDS = ["order", "spans", "parents", "points", "sums", "counts", "centres", "radii"]


def _packed(tree: Tree) -> bytes:
    out = io.BytesIO()
    np.savez(out, **{name: getattr(tree, name) for name in _FIELDS})
    return out.getvalue()


def _unpacked(data: bytes) -> Tree:
    tree = Tree.__new__(Tree)
    with np.load(io.BytesIO(data)) as arrays:
        for name in _FIELDS:
            setattr(tree, name, arrays[name])
    tree.points = tree.points.astype(np.int64)
    return tree


def _plant(parts: int):
    """Blocks of vectors, as their other columns and a tree for each part."""

    def block(rows: list, vectors: list) -> pa.RecordBatch:
        packed = [_packed(Tree(part)) for part in np.split(np.concatenate(vectors), parts, axis=1)]
        together = pa.concat_arrays(rows)
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(together)], pa.int32()), together),
                                           pa.array([packed], pa.list_(pa.binary()))], ["rows", "trees"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, vectors, n = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                piece = batch.slice(start, BLOCK_ROWS)
                rows.append(piece.column(0))
                vectors.append(piece.column(1).flatten().to_numpy().reshape(piece.num_rows, -1))
                n += piece.num_rows
                if n >= BLOCK_ROWS:
                    yield block(rows, vectors)
                    rows, vectors, n = [], [], 0
        if n:
            yield block(rows, vectors)

    return run


def _gather(books: np.ndarray):
    """Count and sum of the parts of each entry in each block; balls that one entry owns add their cached sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column("trees"):
                for part, packed in enumerate(row):
                    tree, entries = _unpacked(packed.as_py()), books[part]
                    n, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
                    for node, candidates in tree.open_nodes(entries):
                        if len(candidates) == 1:
                            n[candidates[0]] += tree.counts[node]
                            total[candidates[0]] += tree.sums[node]
                        else:
                            a, b = tree.spans[node]
                            chosen, _ = tree.nearest(entries, node, candidates)
                            n += np.bincount(chosen, minlength=len(entries))
                            np.add.at(total, chosen, tree.points[a:b])
                    used = np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(used), part), pa.int32()), pa.array(used, pa.int32()), pa.array(n[used]),
                         pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    return run


def _codes(books: np.ndarray):
    """Codes and error of every vector of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, trees in zip(batch.column("rows"), batch.column("trees")):
                codes, error = np.zeros((len(own), len(books)), np.uint8), np.zeros(len(own), np.int64)
                for part, packed in enumerate(trees):
                    tree = _unpacked(packed.as_py())
                    for node, candidates in tree.open_nodes(books[part]):
                        rows = tree.order[slice(*tree.spans[node])]
                        codes[rows, part], far = tree.nearest(books[part], node, candidates)
                        error[rows] += far
                yield pa.RecordBatch.from_arrays([own.values, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["row", "codes", "error"])

    return run


def restored(codes: bytes, books: np.ndarray) -> np.ndarray:
    """The whole components that a vector's codes stand for."""
    return np.concatenate([book[code] for book, code in zip(books, codes)])
