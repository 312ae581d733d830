"""Groups of documents whose sets of word shingles are alike by Jaccard similarity, exactly.

Two sets can only be alike if they share one of their first shingles in a common order (prefix
filter), so documents are compared within groups that share such a shingle.  Frequent shingles
come last in that order, which keeps the groups of common passages small.

Each group's documents form a signature tree: a node holds the bits of all shingles below it,
combined by OR, and the range of the sets' sizes.  Two trees are walked together, and a pair of
nodes is left as soon as the largest overlap that any two sets below them can have is too small.
What remains are pairs of documents.  Their sets are compared first with 16 bits of each shingle,
which can only match too often, and those that are still alike in full.

Large groups of near copies would give pairs without end.  So groups are searched twice: first
for pairs with the group's central document, then only for pairs with a document that is not yet
connected to it.  Large groups are dealt out in blocks both times.  No link between separate
components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ship
from ..operators.graph import connected_components, materialize
from .common import documents, map_rows

#: Words in a shingle, and least similarity in percent.
WIDTH, ALIKE = 4, 85
#: 64-bit words of a document's signature.
SIGNATURE = 16
#: Buckets in which frequent shingles are counted (a table of fixed size), and shingles counted at once.
BUCKETS, AT_ONCE = 1 << 20, 1 << 22
#: Entries below a node of the tree, documents of a group in one task, and node pairs looked at together.
FAN, BLOCK, PAIRS = 8, 2000, 1 << 16
#: Bits in the map of wanted texts, and in one value of it.
MARKS, PAGE = 1 << 23, 1 << 15
#: What tells one row from another.
KEY = "xxhash64(doc_id, text) as key"
MIX = np.random.default_rng(12).integers(0, 1 << 63, 2 * WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes, width: int = WIDTH) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text, A-Z taken as lower case; with
    fewer words than a shingle has, the one of all words."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(width, len(h))
    out = np.full(len(h) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        out = (out ^ h[k : len(h) - size + 1 + k]) * MIX[k % len(MIX)]
        out ^= out >> np.uint64(32)
    out.sort()
    return out[np.append(True, out[1:] != out[:-1])]


def node_of(found: np.ndarray) -> int:
    """The number that stands for a set: equal sets have the same one."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def frequencies(df: DataFrame) -> np.ndarray:
    """Roughly how frequent the shingles of each bucket are, as powers of two: those that come
    up in several texts of one task are counted.  It only decides the order of shingles."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def settle() -> pa.RecordBatch:
            values, n = np.unique(np.concatenate(held), return_counts=True)
            bucket, where = np.unique(_bucket(values[n > 1]), return_inverse=True)
            return pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(np.bincount(where, n[n > 1], len(bucket)).astype(np.int64))], ["bucket", "n"])

        for batch in batches:
            for text in batch["text"].cast(pa.binary()).to_pylist():
                held.append(shingles(text))
                size += len(held[-1])
                if size > AT_ONCE:
                    yield settle()
                    held, size = [], 0
        if held:
            yield settle()

    found = df.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, dtype=np.uint8)
    out[found["bucket"].to_numpy()] = np.log2(found["n"].to_numpy()) + 1
    return out


def _bucket(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def prefix(found: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The first shingles of a set, rare ones first: any set that is alike shares one of them."""
    ordered = found[np.lexsort((found, frequency[_bucket(found)]))]
    return ordered[: len(found) - -(-ALIKE * len(found) // 100) + 1]


def signature(found: np.ndarray) -> bytes:
    """Bits that a set's shingles set."""
    bits = np.zeros(64 * SIGNATURE, dtype=np.uint8)
    bits[(found & np.uint64(64 * SIGNATURE - 1)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


# ---- signature trees -------------------------------------------------------------------


def grow(cell: np.ndarray, rows: dict[str, np.ndarray]) -> list[dict[str, np.ndarray]]:
    """The trees over entries that are ordered by ``cell``, one tree in each: levels from the
    entries up to the roots.  All trees are equally high."""
    ones = np.bitwise_count(rows["bits"]).sum(axis=1).astype(np.int64)
    level = {
        "cell": cell, "bits": rows["bits"], "least": rows["size"], "most": np.minimum(rows["size"], rows["reach"]),
        "extra": rows["size"] - ones, "low": rows["component"], "high": rows["component"],
    }
    levels = [level]
    while len(level["cell"]) > len(np.unique(level["cell"])):
        starts = np.flatnonzero(np.append(True, level["cell"][1:] != level["cell"][:-1]))
        within = np.arange(len(level["cell"])) - np.repeat(starts, np.diff(np.append(starts, len(level["cell"]))))
        begin = np.flatnonzero(within % FAN == 0)
        joined = {"least": np.minimum, "most": np.maximum, "extra": np.maximum, "low": np.minimum, "high": np.maximum, "bits": np.bitwise_or}
        level = {k: f.reduceat(level[k], begin, axis=0) for k, f in joined.items()} | {"cell": level["cell"][begin], "begin": begin, "end": np.append(begin[1:], len(level["cell"]))}
        levels.append(level)
    return levels


def may_be_alike(a: dict, i: np.ndarray, b: dict, j: np.ndarray) -> np.ndarray:
    """Whether any set below node ``i`` of ``a`` can be alike to one below ``j`` of ``b`` that is
    not yet connected with it."""
    shared = np.bitwise_count(a["bits"][i] & b["bits"][j]).sum(axis=1).astype(np.int64)
    # A set has as many shingles as bits, and some more that fell on the same bits.
    overlap = np.minimum.reduce([a["most"][i], b["most"][j], shared + a["extra"][i], shared + b["extra"][j]])
    connected = (a["low"][i] == a["high"][i]) & (b["low"][j] == b["high"][j]) & (a["low"][i] == b["low"][j])
    return ((100 + ALIKE) * overlap >= ALIKE * (a["least"][i] + b["least"][j])) & ~connected


def walk(a: list[dict], b: list[dict]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Entries of the trees ``a`` and ``b`` that may be alike, cell by cell, walking both trees
    from their roots."""
    _, i, j = np.intersect1d(a[-1]["cell"], b[-1]["cell"], assume_unique=True, return_indices=True)
    todo = [(len(a) - 1, len(b) - 1, i, j)]
    while todo:
        up, down, i, j = todo.pop()
        if len(i) > PAIRS:
            todo += [(up, down, i[k : k + PAIRS], j[k : k + PAIRS]) for k in range(0, len(i), PAIRS)]
            continue
        keep = may_be_alike(a[up], i, b[down], j)
        i, j = i[keep], j[keep]
        if not len(i):
            continue
        if not up and not down:
            yield i, j
        elif up >= down:
            n = a[up]["end"][i] - a[up]["begin"][i]
            todo.append((up - 1, down, np.repeat(a[up]["begin"][i], n) + _count_up(n), np.repeat(j, n)))
        else:
            n = b[down]["end"][j] - b[down]["begin"][j]
            todo.append((up, down - 1, np.repeat(i, n), np.repeat(b[down]["begin"][j], n) + _count_up(n)))


def _count_up(n: np.ndarray) -> np.ndarray:
    """0 to n-1 for each number, one after another."""
    return np.arange(n.sum()) - np.repeat(n.cumsum() - n, n)


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that may be alike, from rows ordered by cell: each cell's seekers against its others."""
    held: list[pa.RecordBatch] = []

    def settle(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        cells = np.stack([rows[c].to_numpy() for c in ("token", "row", "col")], axis=1)
        cell = np.append(0, (cells[1:] != cells[:-1]).any(axis=1).cumsum())
        own = {c: rows[c].to_numpy() for c in ("node", "size", "reach", "component")}
        own["bits"] = np.frombuffer(b"".join(rows["bits"].to_pylist()), dtype=np.uint64).reshape(-1, SIGNATURE)
        seeks = rows["seeks"].to_numpy()
        sides = []
        for some in (np.flatnonzero(seeks), np.flatnonzero(~seeks)):
            sides.append((some, grow(cell[some], {k: v[some] for k, v in own.items()}) if len(some) else None))
        (left, a), (right, b) = sides
        if a and b:
            for i, j in walk(a, b):
                x, y = own["node"][left[i]], own["node"][right[j]]
                apart = x != y
                yield pa.RecordBatch.from_arrays([pa.array(f(x, y)[apart]) for f in (np.minimum, np.maximum)], ["src", "dst"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= 10 * BLOCK:
            rows = pa.Table.from_batches(held)
            tail = [rows[c].to_numpy() for c in ("token", "row", "col")]
            last = int(np.argmax(np.logical_and.reduce([c == c[-1] for c in tail])))  # the last cell may go on
            yield from settle(rows.slice(0, last)) if last else ()
            held = rows.slice(last).combine_chunks().to_batches()
    if held:
        yield from settle(pa.Table.from_batches(held))


def fits(reach, size, other_reach, other_size) -> Column:
    """Whether two sets can be alike by their sizes and what they have from a shared shingle on."""
    return can_be_alike(F.least(reach, other_reach), F.col(size) + F.col(other_size))


def can_be_alike(overlap: Column, sizes: Column) -> Column:
    """Whether sets with ``sizes`` shingles in all are alike if they share ``overlap`` of them."""
    return (100 + ALIKE) * overlap >= ALIKE * sizes


def candidates(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct pairs ``(src, dst)`` of nodes that may be alike, one of them a seeker of a group
    they share.  ``members``: ``token, node, size, reach, component, seeks`` and the numbers of
    members and seekers of the group, ``n`` and ``n_seek``; ``nodes``: ``node, bits``."""
    # A group is a grid: its members are dealt to rows and its seekers to columns, about BLOCK to each.
    own = members.withColumns({"rows": F.ceil(F.col("n") / BLOCK).cast("int"), "cols": F.ceil(F.col("n_seek") / BLOCK).cast("int")})
    own = own.join(nodes, "node")
    dealt = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    keep = ["token", "node", "size", "reach", "bits", "component"]
    roles = F.explode(F.when(F.col("seeks"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))).alias("seeks")
    own = own.select(*keep, "rows", "cols", roles)
    row = F.when(F.col("seeks"), F.sequence(F.lit(0), F.col("rows") - 1)).otherwise(F.array(dealt("rows")))
    col = F.when(F.col("seeks"), F.array(dealt("cols"))).otherwise(F.sequence(F.lit(0), F.col("cols") - 1))
    cells = own.select(*keep, "seeks", F.explode(row).alias("row"), col.alias("cols")).select(*keep, "seeks", "row", F.explode("cols").alias("col"))
    cells = cells.repartition("token", "row", "col").sortWithinPartitions("token", "row", "col", "size")
    return cells.mapInArrow(_search, "src long, dst long").distinct()


# ---- over all documents ----------------------------------------------------------------


def folded(found: np.ndarray) -> np.ndarray:
    """The last 16 bits of each shingle of a set, sorted, repeats included."""
    return np.sort(found.astype(np.uint16))


def numbered(folds: np.ndarray) -> np.ndarray:
    """Sorted folds with their repeats told apart.  Two sets have at least as many of these in
    common as they have shingles."""
    return folds.astype(np.int64) << 32 | (np.arange(len(folds)) - np.searchsorted(folds, folds))


def built_sets(texts: DataFrame, pairs: DataFrame, nodes: DataFrame, form: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``(node, shingles)`` of all nodes in ``pairs``, built again from the texts and put in ``form``.

    Most texts are in no pair.  A bitmap of fixed size, in which the wanted ones are marked, keeps
    nearly all others from being read or moved.  A repeated row gives its set once per task."""
    ends = pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node"))).distinct()
    wanted = nodes.join(ends, "node").select("key")
    mark = F.pmod("key", F.lit(MARKS))
    pages = wanted.groupBy((mark / PAGE).cast("int").alias("page")).agg(F.bitmap_construct_agg(mark % PAGE).alias("bits")).collect()
    marks = np.zeros(MARKS // 8, dtype=np.uint8)
    for p in pages:
        marks[p["page"] * PAGE // 8 : (p["page"] + 1) * PAGE // 8] = np.frombuffer(p["bits"], dtype=np.uint8)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch["key"].to_numpy()
            at = keys % MARKS
            new = (marks[at // 8] >> (at % 8).astype(np.uint8) & 1).astype(bool)
            for k in np.flatnonzero(new).tolist():
                new[k] = keys[k] not in seen
                seen.add(int(keys[k]))
            some = batch.filter(pa.array(new))
            for k in range(0, some.num_rows, 200):
                part = some.slice(k, 200)
                sets = [shingles(t) for t in part["text"].cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(map(node_of, sets), pa.int64()), pa.array([form(s).tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    return texts.select(F.expr(KEY), "text").mapInArrow(build, "node long, shingles binary")


def alike(pairs: DataFrame, sets: DataFrame, read: Callable[[pa.Scalar], np.ndarray]) -> DataFrame:
    """Those of ``pairs`` whose sets (``node, shingles``) are alike; ``read`` gives the different
    values of a set."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["a"], batch["b"], strict=True):
                x, y = read(a), read(b)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= ALIKE * (len(x) + len(y) - both))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    one = pairs.join(sets.select(F.col("node").alias("src"), F.col("shingles").alias("a")), "src")
    two = one.join(sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b")), "dst")
    return two.select("src", "dst", "a", "b").mapInArrow(run, "src long, dst long")


def links_among(pairs: DataFrame, texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those of ``pairs`` that are alike.  Whole sets are moved only for pairs that their folds,
    a quarter of the size, cannot rule out."""
    folds = materialize(built_sets(texts, pairs, nodes, folded))
    likely = materialize(alike(pairs, folds, lambda s: numbered(np.frombuffer(s.as_buffer(), dtype=np.uint16))))
    sets = materialize(built_sets(texts, likely, nodes, lambda found: found))
    return materialize(alike(likely, sets, lambda s: np.frombuffer(s.as_buffer(), dtype=np.uint64)))


def similar_groups(df: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row: rows whose shingle sets are alike,
    directly or through others, share the smallest ``doc_id`` among them.

    Null texts and texts without words have no shingles and are linked with nothing.  Repeated
    rows stay; rows without doc_id take part, and a group of only such rows has a null
    component_id.  An empty table gives an empty result; other columns are not looked at."""
    ship(df.sparkSession)
    own = df.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    frequency = frequencies(own)

    def describe(c: dict[str, list]) -> dict[str, list]:
        sets = [shingles(t) for t in c["text"]]
        tops = [prefix(s, frequency) for s in sets]
        ends = np.cumsum([0, *map(len, tops)])
        return {
            "doc_id": pa.array(c["doc_id"], pa.int64()), "key": c["key"], "node": [node_of(s) for s in sets], "size": [len(s) for s in sets],
            "light": [int((frequency[_bucket(s)] == 0).sum()) for s in sets], "bits": [signature(s) for s in sets],
            "tops": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(tops).view(np.int64))),
        }

    rows = materialize(map_rows(own.select("doc_id", F.expr(KEY), "text"), describe, "doc_id long, key long, node long, size long, light long, bits binary, tops array<long>"))
    nodes = rows.filter("size > 0").groupBy("node").agg(*[F.first(c).alias(c) for c in ("key", "size", "light", "bits")])
    tops = rows.select("node", F.posexplode("tops").alias("place", "token"))
    # Most first shingles are in one text only; they are counted before anything else moves.
    shared = materialize(tops.groupBy("token").count().filter("count > 1").select("token"))
    places = tops.join(shared, "token").distinct()
    groups = materialize(places.join(nodes.select("node", "size", "light"), "node").select("token", "node", "size", "light", (F.col("size") - F.col("place")).alias("reach")))

    # The centre has the fewest shingles of its own, as the source of near copies does.
    centre = F.min(F.struct("light", "node", "size", "reach")).alias("centre")
    # Most groups have two members; their sizes tell at once whether those can be alike.
    totals = groups.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min("reach").alias("least"), F.sum("size").alias("sizes"), centre)
    open_groups = totals.filter((F.col("n") > 2) | (F.col("n") == 2) & can_be_alike(F.col("least"), F.col("sizes")))
    centres = materialize(open_groups.select("token", "n", *[F.col(f"centre.{c}").alias(f"centre_{c}") for c in ("node", "size", "reach")]))
    is_centre = F.col("node") == F.col("centre_node")
    close = (is_centre | fits("reach", "size", "centre_reach", "centre_size")).alias("close")
    # Stored, as it is read three times below.
    members = materialize(groups.join(centres, "token").select("token", "node", "size", "reach", "n", "centre_node", close))
    near = members.filter("close").withColumns({"component": F.col("node"), "seeks": is_centre, "n_seek": F.lit(1)})
    signatures = nodes.select("node", "bits")
    first = materialize(candidates(near, signatures))
    links = links_among(first, own, nodes)

    def labels(links: DataFrame) -> DataFrame:
        ends = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node")))
        return materialize(connected_components(ends, links))

    # Now whoever is not connected to the centre is compared with the whole group.
    known = labels(links)
    label = lambda c: known.select(F.col("node").alias(c), F.col("component").alias(f"{c}_component"))
    placed = members.drop("close").join(label("node"), "node", "left").join(label("centre_node"), "centre_node", "left")
    placed = placed.select("token", "node", "size", "reach", "n", F.coalesce("node_component", "node").alias("component"), (F.coalesce("node_component", "node") != F.coalesce("centre_node_component", "centre_node")).alias("seeks"))
    of_seekers = lambda f, c: f(F.when(F.col("seeks"), F.col(c))).alias(f"seek_{c}")
    seekers = materialize(placed.groupBy("token").agg(F.count_if("seeks").alias("n_seek"), of_seekers(F.min, "size"), of_seekers(F.max, "reach")).filter("n_seek > 0"))
    open_ = placed.join(seekers, "token").filter(F.col("seeks") | fits("reach", "size", "seek_reach", "seek_size"))
    rest = materialize(candidates(open_, signatures).join(first, ["src", "dst"], "left_anti"))
    more = links_among(rest, own, nodes)
    if not more.isEmpty():
        known = labels(links.unionByName(more))
    grouped = rows.join(known, "node", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "node").alias("component"))
    smallest = materialize(grouped.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("first_id")))
    return grouped.join(smallest, "component", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the number of its shingles and the group of similar documents it
    belongs to, named by the smallest doc_id in it."""
    return similar_groups(documents(spark, root))
