"""Near-duplicate groups by SimHash, found with generalised pigeonhole search.

A fingerprint's 64 bits are dealt into parts, correlated bits together.  For fingerprints
that differ by at most ``distance`` bits, any thresholds per part that sum to
``distance - parts + 1`` leave one part that differs by no more than its threshold.  Each
fingerprint picks its own thresholds by dynamic programming, so that the candidates it
expects are fewest: a part whose value is common gets a low one or none.  It then probes the
parts' values within those thresholds, and each candidate is verified on all bits.

Where very many fingerprints crowd around the same part values (a large group of near
copies), candidates would grow with the square of their number.  Those fingerprints meet
instead at the 64-bit values halfway between them, which at most a fixed number of
fingerprints share.  No link is lost: a pair is found if either side probes, or else both
meet halfway.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components, materialize
from .common import documents, map_rows

BITS = 64
#: Shingles counted at a time, which bounds the memory for long texts.
CHUNK = 1 << 15
#: Part values that more fingerprints share than this are not searched pair by pair.
CROWD = 100


def simhash(text: bytes, shingle: int = 3) -> int:
    """Fingerprint of a text: each bit is the majority of that bit over the XXH64 hashes of
    all word shingles (ties give 0), letters A-Z taken as lower case.  A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) >= shingle else iter([b" ".join(words)])
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, total, CHUNK):
        n = min(CHUNK, total - at)
        h = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42, n)), dtype="<u8", count=n)
        ones += np.unpackbits(h.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(df: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` of every row, the fingerprint as a signed long;
    ``text_key`` is a hash of the text.  A null text counts as empty."""

    def rows(c: dict[str, list]) -> dict[str, list]:
        prints = [simhash(t or b"", shingle) for t in c["text"]]
        return {"doc_id": c["doc_id"], "text_key": c["text_key"], "fingerprint": pa.array(prints, pa.int64())}

    own = df.selectExpr("cast(doc_id as long) doc_id", "xxhash64(text) text_key", "text")
    return map_rows(own, rows, "doc_id long, text_key long, fingerprint long")


# ---- search ----------------------------------------------------------------------------


def gather(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    """The given bits of each fingerprint, packed into a number."""
    out = np.zeros(len(prints), dtype=np.uint64)
    for k, b in enumerate(bits):
        out |= ((prints >> np.uint64(b)) & np.uint64(1)) << np.uint64(k)
    return out


def correlated_parts(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Bits 0 to 63 in ``parts`` groups of nearly equal size, each filled with the bits that
    correlate most with those it has.  ``together[i, j]``: fingerprints with both bits set."""
    p = together.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    tie = np.abs(together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        group = [max(left, key=lambda b: (sum(tie[b, x] for x in left), -b))]
        left -= {*group}
        while len(group) < size:
            best = max(left, key=lambda b: (tie[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        out.append(sorted(group))
    return out


class Allocator:
    """Thresholds per part for each fingerprint.

    Expected candidates come from the counts of half-part values (all fingerprints counted),
    with halves taken as independent; a probe itself costs one."""

    def __init__(self, parts: list[list[int]], counts: dict[tuple[int, int], int], n: int, distance: int):
        self.parts, self.distance, self.n = parts, distance, n
        self.halves = [[part[: len(part) // 2], part[len(part) // 2 :]] for part in parts]
        self.near = []  # per half: share of fingerprints at exactly 0, 1, ... bits from a value
        for k, half in enumerate(h for hs in self.halves for h in hs):
            share = np.zeros(1 << len(half), dtype=np.float32)
            for (which, value), count in counts.items():
                if which == k:
                    share[value] = count / max(n, 1)
            values = np.arange(len(share))
            rings = [share]
            for r in range(1, distance + 1):
                rings.append(sum((share[values ^ sum(1 << b for b in bits)] for bits in combinations(range(len(half)), r)), np.zeros_like(share)))
            self.near.append(rings)

    def thresholds(self, prints: np.ndarray) -> np.ndarray:
        """A line per fingerprint: the threshold of each part, -1 for a part not probed."""
        budget = self.distance + 1  # sum of (threshold + 1) over the parts
        best = np.full((budget + 1, len(prints)), np.inf)
        best[0] = 0
        picks = []
        for k, (part, halves) in enumerate(zip(self.parts, self.halves, strict=True)):
            a, b = (gather(prints, h).astype(np.int64) for h in halves)
            near_a, near_b = self.near[2 * k], self.near[2 * k + 1]
            cost, total = [np.zeros(len(prints))], np.zeros(len(prints))
            for r in range(self.distance + 1):
                total = total + len(list(combinations(part, r))) + self.n * sum(near_a[i][a] * near_b[r - i][b] for i in range(r + 1))
                cost.append(total)
            options = np.array([[best[s - t] + cost[t] if t <= s else np.full(len(prints), np.inf) for t in range(budget + 1)] for s in range(budget + 1)])
            picks.append(options.argmin(axis=1))
            best = options.min(axis=1)
        out, left, at = np.zeros((len(prints), len(self.parts)), dtype=np.int8), np.full(len(prints), budget), np.arange(len(prints))
        for k in reversed(range(len(self.parts))):
            t = picks[k][left, at]
            out[:, k] = t - 1
            left = left - t
        return out


def _numbers(column) -> np.ndarray:
    return np.array(column, dtype=np.int64).view(np.uint64)


def _probes(c: dict[str, list], allocator: Allocator) -> dict[str, list]:
    """Every part value that a fingerprint looks up."""
    prints = _numbers(c["fingerprint"])
    limits, out = allocator.thresholds(prints), {"part": [], "value": [], "probe": []}
    for k, part in enumerate(allocator.parts):
        values = gather(prints, part)
        for r in range(allocator.distance + 1):
            if len(at := np.flatnonzero(limits[:, k] >= r)):
                for bits in combinations(range(len(part)), r):
                    out["part"].append(np.full(len(at), k, dtype=np.int32))
                    out["value"].append((values[at] ^ np.uint64(sum(1 << b for b in bits))).view(np.int64))
                    out["probe"].append(prints[at].view(np.int64))
    return {name: pa.array(np.concatenate(x) if x else [], pa.int32() if name == "part" else pa.int64()) for name, x in out.items()}


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """``(src, dst)``: enough pairs within ``distance`` bits to connect all that are, of the
    distinct values in column ``fingerprint``."""
    n = prints.count()
    # Three exact parts are cheapest until their values (21 bits) fill up, then two.
    parts = distance + 1 if n < 1 << 24 else max(1, distance)

    def pairs(c: dict[str, list]) -> dict[str, list]:
        bits = np.unpackbits(_numbers(c["fingerprint"]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        return {"cell": pa.array(np.arange(BITS * BITS), pa.int64()), "n": pa.array((bits.T @ bits).ravel().astype(np.int64))}

    together = np.zeros(BITS * BITS, dtype=np.int64)
    for r in map_rows(prints, pairs, "cell long, n long", 100_000).groupBy("cell").agg(F.sum("n").alias("n")).collect():
        together[r["cell"]] = r["n"]
    groups = correlated_parts(together.reshape(BITS, BITS), n, parts)
    halves = [h for part in groups for h in (part[: len(part) // 2], part[len(part) // 2 :])]

    def half_values(c: dict[str, list]) -> dict[str, list]:
        own = _numbers(c["fingerprint"])
        return {"half": pa.array(np.repeat(np.arange(len(halves), dtype=np.int32), len(own))), "value": pa.array(np.concatenate([gather(own, h) for h in halves]).view(np.int64))}

    # At most 4 x 65,536 or 6 x 2,048 counts, however many fingerprints there are.
    counts = map_rows(prints, half_values, "half int, value long", 100_000).groupBy("half", "value").count().collect()
    allocator = Allocator(groups, {(r["half"], r["value"]): r["count"] for r in counts}, n, distance)

    def entries(c: dict[str, list]) -> dict[str, list]:
        own = _numbers(c["fingerprint"])
        return {"part": pa.array(np.repeat(np.arange(parts, dtype=np.int32), len(own))), "value": pa.array(np.concatenate([gather(own, g) for g in groups]).view(np.int64)), "entry": pa.array(np.tile(own.view(np.int64), parts))}

    index = map_rows(prints, entries, "part int, value long, entry long", 100_000)
    probes = map_rows(prints, lambda c: _probes(c, allocator), "part int, value long, probe long", 10_000)
    crowds = materialize(index.groupBy("part", "value").count().filter(F.col("count") > CROWD).select("part", "value"))
    crowded = materialize(probes.join(crowds, ["part", "value"], "left_semi").select("probe").distinct())
    found = (
        probes.join(crowded, "probe", "left_anti")
        .join(index, ["part", "value"])
        .filter((F.col("probe") != F.col("entry")) & (F.bit_count(F.col("probe").bitwiseXOR(F.col("entry"))) <= distance))
        .select(F.col("probe").alias("src"), F.col("entry").alias("dst"))
    )
    return found.unionByName(_halfway(crowded.withColumnRenamed("probe", "fingerprint"), distance))


def _halfway(prints: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints by the values between them: two within ``distance`` bits share
    a value that is at most half of it (rounded up) from either."""
    reach = (distance + 1) // 2
    flips = [sum(1 << b for b in bits) for r in range(reach + 1) for bits in combinations(range(BITS), r)]

    def around(c: dict[str, list]) -> dict[str, list]:
        own = _numbers(c["fingerprint"])
        return {"middle": pa.array((own[:, None] ^ np.array(flips, dtype=np.uint64)).ravel().view(np.int64)), "fingerprint": pa.array(np.repeat(own.view(np.int64), len(flips)))}

    near = map_rows(prints, around, "middle long, fingerprint long", 10_000)
    # A middle has at most len(flips) fingerprints around it, so these lists are short.
    met = near.groupBy("middle").agg(F.collect_list("fingerprint").alias("all")).filter(F.size("all") > 1)
    both = met.select(F.explode("all").alias("src"), "all").select("src", F.explode("all").alias("dst"))
    return both.filter((F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance)).distinct()


def near_duplicates(df: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``(doc_id, text_key, fingerprint, component_id)`` of every row: rows whose fingerprints
    differ by at most ``distance`` bits, directly or through others, share the smallest
    ``doc_id`` among them.

    Null and empty texts have fingerprint 0 and are linked like any other.  Rows without
    doc_id take part; a group of only such rows has a null component_id.  Repeated rows stay,
    an empty table gives an empty result, and other columns are not looked at."""
    rows = materialize(fingerprints(df, shingle))
    own = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = materialize(links(own.select("fingerprint"), distance))
    groups = connected_components(found.select(F.col("src").alias("node")).unionByName(found.select(F.col("dst").alias("node"))), found)
    grouped = own.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(first, "component").select("fingerprint", "component", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component", "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint (hex) and the group of near copies it
    belongs to, named by the smallest doc_id in it."""
    out = near_duplicates(documents(spark, root))
    return out.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(df: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``df`` without near copies: of each group, the row with the smallest doc_id
    (rows without one come last, ties by text) stays, once, with all its columns."""
    groups = near_duplicates(df, shingle, distance)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = groups.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_text"))
    # All columns travel in one, so none of them can clash with those used here.
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    keyed = rows.select("row", F.col("row.doc_id").alias("own_id"), F.xxhash64("row.text").alias("own_text"))
    one = keyed.join(first, F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_text") == F.col("kept_text")), "left_semi")
    return one.dropDuplicates(["own_id", "own_text"]).select("row.*")
