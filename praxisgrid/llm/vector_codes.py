"""Compression of vectors by product quantisation, with Lloyd's method over cover trees.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest entry
of its position's codebook.  The parts of a chunk of vectors lie in a cover tree: all points of
a node are within its radius of its centre, its children cover it with half the radius and are
farther than that apart.  Nodes know the sum of their points.  If a node's centre is so much
nearer to one entry than to the others that the radius cannot matter (triangle inequality), the
whole subtree goes to that entry at once; only other nodes are opened, down to single points,
which are compared exactly.

Coordinates are whole numbers, so sums and distances are exact and any order of work gives the
same codebooks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ship
from ..operators.graph import materialize

#: Parts of a vector, entries of a codebook, and steps per unit of a coordinate.
PARTS, ENTRIES, STEPS = 16, 64, 256
#: Vectors that share their trees, and points below which a node has no children.
CHUNK, LEAF = 8192, 6



def _level(points: np.ndarray, members: np.ndarray, begin: np.ndarray, centre: np.ndarray) -> dict[str, np.ndarray]:
    """Nodes over ``members``, each from its ``begin`` to that of the next one."""
    size = np.diff(np.append(begin, len(members)))
    own = points[members]
    away = np.sqrt(((own - points[np.repeat(centre, size)]) ** 2).sum(axis=1))
    return {
        "members": members.astype(np.int32), "begin": begin, "size": size, "centre": centre,
        "radius": np.maximum.reduceat(away, begin), "total": np.add.reduceat(own, begin, axis=0),
    }


def cover_tree(points: np.ndarray) -> list[dict[str, np.ndarray]]:
    """The levels of the cover tree of whole-number points (at least one), from the root on.
    A level holds the nodes that the nodes above were split into; ``children`` is where those of
    a node begin and end on the next level."""
    levels = [_level(points, np.arange(len(points)), np.array([0]), np.array([0]))]
    reach = levels[0]["radius"][0] / 2
    while True:
        top = levels[-1]
        split = (top["size"] > LEAF) & (top["radius"] > 0)
        if not split.any():
            top["children"] = np.zeros((len(split), 2), dtype=np.int64)
            return levels
        node = np.repeat(np.arange(len(split)), top["size"])
        inside = split[node]
        node, members = node[inside], top["members"][inside]
        # Each turn adds one child to every node that still has uncovered points: first around the
        # node's own centre, then around any uncovered point.
        turn, chosen, left, centre = np.zeros(len(node), dtype=np.int64), [], np.arange(len(node)), top["centre"].copy()
        while len(left):
            near = ((points[members[left]] - points[centre[node[left]]]) ** 2).sum(axis=1) <= reach * reach
            turn[left[near]] = len(chosen)
            chosen.append(centre.copy())
            left = left[~near]
            owner, first = np.unique(node[left], return_index=True)
            centre[owner] = members[left[first]]
        order = np.lexsort((turn, node))
        node, turn = node[order], turn[order]
        begin = np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (turn[1:] != turn[:-1])))
        parent = node[begin]
        levels.append(_level(points, members[order], begin, np.array(chosen)[turn[begin], parent]))
        top["children"] = np.stack([np.searchsorted(parent, np.arange(len(split)), side) for side in ("left", "right")], axis=1)
        reach /= 2


def squares(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of points (lines) to the entries of a codebook (columns)."""
    return ((points[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)


def spread(levels: list[dict], points: np.ndarray, book: np.ndarray) -> Iterator[tuple[dict | None, np.ndarray, np.ndarray]]:
    """The nearest entry (ties: the first) of all points: ``(level, nodes, entries)`` for whole
    subtrees and ``(None, points, entries)`` for points that had to be looked at alone."""
    todo = np.array([0])
    for level in levels:
        away = np.sqrt(squares(points[level["centre"][todo]], book))
        first = away.argmin(axis=1)
        nearest = away[np.arange(len(todo)), first]
        away[np.arange(len(todo)), first] = np.inf
        # The margin is far above rounding errors; a node held back by it is only opened.
        sure = nearest + 2 * level["radius"][todo] < away.min(axis=1) - 1e-6
        yield level, todo[sure], first[sure]
        todo = todo[~sure]
        children = level["children"][todo]
        leaf = children[:, 0] == children[:, 1]
        alone = level["members"][_ranges(level["begin"][todo[leaf]], level["size"][todo[leaf]])]
        yield None, alone, squares(points[alone], book).argmin(axis=1)
        todo = _ranges(children[~leaf, 0], children[~leaf, 1] - children[~leaf, 0])
        if not len(todo):
            return


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one after another."""
    return np.repeat(begin - np.append(0, size.cumsum()[:-1])[: len(size)], size) + np.arange(size.sum())


def sums(levels: list[dict], points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the sum of the points nearest to it and their number."""
    total, count = np.zeros_like(book), np.zeros(len(book), dtype=np.int64)
    for level, found, entry in spread(levels, points, book):
        np.add.at(total, entry, points[found] if level is None else level["total"][found])
        np.add.at(count, entry, 1 if level is None else level["size"][found])
    return total, count


def nearest(levels: list[dict], points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The nearest entry of every point."""
    out = np.zeros(len(points), dtype=np.int64)
    for level, found, entry in spread(levels, points, book):
        if level is None:
            out[found] = entry
        else:
            out[level["members"][_ranges(level["begin"][found], level["size"][found])]] = np.repeat(entry, level["size"][found])
    return out


# ---- over all vectors ------------------------------------------------------------------


def whole_steps(vectors: np.ndarray) -> np.ndarray:
    """Coordinates as whole numbers, all rounded down."""
    steps = np.floor(vectors.astype(np.float64) * STEPS)
    if len(steps) and np.abs(steps).max() >= 1 << 29:
        raise ValueError("coordinates of 2^21 or more have no exact distances here")
    return steps.astype(np.int64)


def usable(df: DataFrame, vector: str) -> DataFrame:
    """Rows with a vector, all of whose components are finite numbers."""
    return df.filter(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def _lines(column: pa.Array) -> np.ndarray:
    sizes = set(column.value_lengths().to_pylist())
    if len(sizes) != 1 or not (size := sizes.pop()) or size % PARTS:
        raise ValueError(f"vectors must have one length, a multiple of {PARTS}")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def encode_vectors(df: DataFrame, rounds: int = 2) -> tuple[DataFrame, list[np.ndarray]]:
    """``(vec_id, label, code binary, error)`` of every usable row of ``df`` (``vec_id``,
    ``embedding``, ``label``), and the codebooks.

    Codebooks begin with the vectors of the smallest ids.  ``error`` is the squared distance to
    what the code stands for.  Rows without a vector, or with null or infinite components, are
    left out; repeated rows count again; an empty table gives an empty result and no codebooks;
    other columns are not looked at.  Vectors of different lengths raise an error."""
    ship(df.sparkSession)
    kind = df.schema["label"].dataType.simpleString()
    own = usable(df, "embedding").select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    first = own.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).toArrow()
    if not first.num_rows:
        return own.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), []
    start = whole_steps(_lines(first["embedding"].combine_chunks()))
    books = np.split(start, PARTS, axis=1)

    def plant(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                some = batch.slice(at, CHUNK)
                parts = np.split(whole_steps(_lines(some["embedding"])), PARTS, axis=1)
                trees = pickle.dumps([(p, cover_tree(p)) for p in map(np.ascontiguousarray, parts)])
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, some.num_rows], pa.int32()), some[c]) for c in ("vec_id", "label")] + [pa.array([trees], pa.binary())], ["vec_ids", "labels", "trees"])

    # Chunks are planted once and read in every round.
    planted = materialize(own.mapInArrow(plant, f"vec_ids array<long>, labels array<{kind}>, trees binary"))

    def gather(books: list[np.ndarray]):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, counts = [np.zeros_like(b) for b in books], [np.zeros(len(b), dtype=np.int64) for b in books]
            for trees in (t for batch in batches for t in batch["trees"]):
                for k, (points, levels) in enumerate(pickle.loads(trees.as_py())):
                    total, count = sums(levels, points, books[k])
                    totals[k] += total
                    counts[k] += count
            cells = np.concatenate([np.column_stack([t, c]) for t, c in zip(totals, counts, strict=True)]).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

        return run

    for _ in range(rounds):
        # One number per coordinate of the codebooks and one count per entry reach the driver.
        found = planted.select("trees").mapInArrow(gather(books), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toArrow()["n"].to_numpy()
        lines = found.reshape(PARTS, len(start), -1)
        books = [np.where(n[:, -1:] > 0, n[:, :-1] // np.maximum(n[:, -1:], 1), b) for n, b in zip(lines, books, strict=True)]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                error, codes = 0, []
                for (points, levels), book in zip(pickle.loads(batch["trees"][k].as_py()), books, strict=True):
                    codes.append(nearest(levels, points, book))
                    error = error + ((points - book[codes[-1]]) ** 2).sum(axis=1)
                code = np.column_stack(codes).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([batch["vec_ids"][k].values, batch["labels"][k].values, pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)], ["vec_id", "label", "code", "error"])

    return planted.mapInArrow(encode, f"vec_id long, label {kind}, code binary, error long"), books


def books_hash(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' coordinates, in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code, its error, the error of all with its label, and the hash of the
    codebooks."""
    coded, books = encode_vectors(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
    coded = materialize(coded)
    # Written before it is joined, so that the rows of a frequent label can be dealt to many tasks.
    by_label = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    same = coded["label"].eqNullSafe(by_label["label"])
    return coded.join(by_label, same).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books_hash(books)).alias("codebooks_sha256"))
