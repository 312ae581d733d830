"""Exact removal of long strings that occur more than once, by blockwise suffix sorting.

Sorting all suffixes of a corpus at once would take many times its size.  As in blockwise
suffix array construction, a cover sample of positions comes first, and suffixes are then
sorted bucket by bucket.  The sample is chosen by content (the least-hashed short string of
each window), which gives what a difference cover is for: equal strings have a sampled
position at the same offset.  So

1. sampled positions are compared by narrow hashes alone; those with a string of their own
   drop out, and those whose whole surroundings occur again are settled;
2. the remaining suffixes lie in one bucket per sampled string.  Ranks of what precedes and
   of what follows the sampled string are computed once per bucket, byte by byte, and two
   long strings are equal if their two ranks are, so no tie is followed through the text;
3. a sampled string with very many different surroundings is no bucket for one task.  The long
   strings around it are compared by 128-bit hashes, in two steps: what a range of neighbouring
   ones has in common first, and one by one only where that occurs again.

Matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ship
from ..operators.graph import materialize
from ..session import fresh_dir
from .common import documents, map_rows

#: Length of the strings that must not repeat, and of the sampled ones.
LENGTH, SAMPLE = 200, 32
#: Bytes around a sampled string, on either side, that a long string with it can reach.
REACH = LENGTH - SAMPLE
#: Text hashed at a time (positions take 21 bits), and suffixes sorted at a time, about.
PIECE, AT_ONCE = 1 << 20, 50_000
#: A sampled string that occurs more often than this is not sorted in one task.
CROWD = 20_000
#: Long strings around a crowded sampled string that are compared together at first.
RANGE = 13
BYTE_HASH = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)
STEPS = np.random.default_rng(2).integers(0, 1 << 63, SAMPLE.bit_length() - 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def cover_sample(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sampled positions of a text and hashes of the strings there: of every window of
    ``LENGTH`` bytes the position with the least hash, the first of equal ones."""
    places, names = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for begin in range(0, len(text) - LENGTH + 1, PIECE):
        h = BYTE_HASH[np.frombuffer(text[begin : begin + PIECE + LENGTH - 1], dtype=np.uint8)]
        for k, step in enumerate(STEPS):
            h = h[: -(1 << k)] * step + h[1 << k :]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        least = (h >> np.uint64(21) << np.uint64(21)) | np.arange(len(h), dtype=np.uint64)
        span = 1
        while 2 * span <= REACH + 1:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if rest := REACH + 1 - span:
            least = np.minimum(least[:-rest], least[rest:])
        at = np.unique(least & np.uint64((1 << 21) - 1)).astype(np.int64)
        places.append(at + begin)
        names.append(h[at])
    at, first = np.unique(np.concatenate(places), return_index=True)
    return at, np.concatenate(names)[first]


def around(text: bytes, at: int) -> tuple[bytes, bytes]:
    """What precedes and follows the sampled string at a position, as far as it matters."""
    return text[max(at - REACH, 0) : at], text[at + SAMPLE : at + LENGTH]


def sort_bucket(bucket: np.ndarray, before: list[bytes], after: list[bytes]) -> np.ndarray:
    """For suffixes grouped by ``bucket``: whether the long string that begins k bytes before the
    sampled one occurs again, by row and k."""
    n = len(bucket)
    out = np.zeros((n, REACH + 1), dtype=bool)
    left = np.array([len(x) for x in before])
    right = np.array([len(x) for x in after])
    lines = lambda texts: np.frombuffer(b"".join(texts), dtype=np.uint8).reshape(n, REACH).astype(np.int64)
    back, ahead = lines([x[::-1].ljust(REACH, b"\0") for x in before]), lines([x.ljust(REACH, b"\0") for x in after])
    _, start = np.unique(bucket, return_inverse=True)
    following = [start]
    for k in range(REACH):
        following.append(np.unique(following[-1] * 256 + ahead[:, k], return_inverse=True)[1])
    preceding = start
    for k in range(REACH + 1):
        if k:
            preceding = np.unique(preceding * 256 + back[:, k - 1], return_inverse=True)[1]
        whole = np.flatnonzero((left >= k) & (right >= REACH - k))
        if len(whole):
            _, same, count = np.unique(preceding[whole] * n + following[REACH - k][whole], return_inverse=True, return_counts=True)
            out[whole, k] = count[same] > 1
    return out


def _sorted_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``sort_bucket`` over rows that come ordered by bucket, as many buckets at once as fit."""
    held: pa.Table | None = None

    def settle(rows: pa.Table) -> pa.RecordBatch:
        found = sort_bucket(rows["name"].to_numpy(), rows["before"].to_pylist(), rows["after"].to_pylist())
        keep = found.any(axis=1)
        packed = [x.tobytes() for x in np.packbits(found[keep], axis=1)]
        some = rows.select(["k1", "k2", "at"]).filter(pa.array(keep)).combine_chunks()
        return pa.RecordBatch.from_arrays([*(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in some.columns), pa.array(packed, pa.binary())], ["k1", "k2", "at", "starts"])

    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        if held.num_rows >= AT_ONCE:
            names = held["name"].to_numpy()
            if last := int(np.searchsorted(names, names[-1])):  # the last bucket may go on
                yield settle(held.slice(0, last))
                held = held.slice(last)
    if held is not None and held.num_rows:
        yield settle(held)


def _shared(c: dict[str, list], width: int) -> dict[str, pa.Array]:
    """For ranges of ``width`` long strings from ``begin`` to before ``end`` (bytes that they
    begin ahead of the sampled one): hashes of what the strings of a range have in common
    (``core1``, ``core2``) and of all that they cover (``cover``)."""
    places, prints = {n: [] for n in ("k1", "k2", "at", "name", "first")}, []
    for k1, k2, at, name, before, after, begin, end in zip(*(c[n] for n in ("k1", "k2", "at", "name", "before", "after", "begin", "end")), strict=True):
        for first in range(begin, end, width):
            last = first + width - 1
            if len(before) >= first and len(after) >= REACH - last:
                for column, value in zip(places.values(), (k1, k2, at, name, first), strict=True):
                    column.append(value)
                prints.append(xxhash.xxh3_128_digest(before[len(before) - first :] + after[: REACH - last]))
                wide = before[max(len(before) - last, 0) :]
                prints.append(xxhash.xxh3_128_digest(wide + after[: REACH - first], len(wide)))
    hashes = np.frombuffer(b"".join(prints), dtype=np.int64).reshape(-1, 4)
    return {n: pa.array(x, pa.int64()) for n, x in places.items()} | {n: pa.array(hashes[:, k]) for k, n in enumerate(("core1", "core2", "cover"))}


def split_crowds(suffixes: DataFrame) -> DataFrame:
    """``(k1, k2, at, starts)`` as the sort gives them, for sampled strings that occur too often
    for one task.  Counts are combined before they are shuffled, and no string's suffixes ever
    come together."""
    key = ["name", "first", "core1", "core2"]

    def repeated(ranges: DataFrame, width: int) -> DataFrame:
        lines = map_rows(ranges, lambda c: _shared(c, width), "k1 long, k2 long, at long, name long, first long, core1 long, core2 long, cover long")
        again = lines.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), (F.min("cover") == F.max("cover")).alias("alike")).filter("n > 1")
        return lines.join(materialize(again), key).select("k1", "k2", "at", "first", "alike")

    def starts(c: dict[str, list], width: int) -> dict[str, list]:
        bits = (np.arange(REACH + 1) - np.array(c["first"], dtype=np.int64)[:, None]) // width == 0
        return {n: pa.array(c[n], pa.int64()) for n in ("k1", "k2", "at")} | {"starts": pa.array([x.tobytes() for x in np.packbits(bits, axis=1)], pa.binary())}

    schema = "k1 long, k2 long, at long, starts binary"
    wide = materialize(repeated(suffixes.selectExpr("*", "0 begin", f"{REACH + 1} end"), RANGE))
    open_ranges = wide.filter("not alike").selectExpr("k1", "k2", "at", "first begin", f"first + {RANGE} end")
    single = repeated(suffixes.join(open_ranges, ["k1", "k2", "at"]), 1)
    return map_rows(wide.filter("alike"), lambda c: starts(c, RANGE), schema).unionByName(map_rows(single, lambda c: starts(c, 1), schema))


ALL_STARTS = np.packbits(np.ones(REACH + 1, dtype=bool)).tobytes()


def removed(n: int, marks: list[tuple[int, bytes]]) -> np.ndarray:
    """Which of ``n`` bytes are covered by the long strings that ``marks`` tell of: sampled
    positions with the starts before them."""
    edges = np.zeros(n + 1, dtype=np.int64)
    for at, starts in marks:
        begin = at - np.flatnonzero(np.unpackbits(np.frombuffer(starts, dtype=np.uint8))[: REACH + 1])
        begin = begin[(begin >= 0) & (begin <= n - LENGTH)]
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + LENGTH, -1)
    return edges.cumsum()[:-1] > 0


def remove_repeats(df: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept binary)`` of every row: its text as UTF-8
    without the bytes covered by a ``LENGTH``-byte string that also starts anywhere else, in the
    same text or another.

    Strings are judged on the input, not on what is left of it, so all copies go.  Null texts
    count as empty; repeated rows are copies of one another; an empty table stays empty; other
    columns are not looked at.  ``crowd`` only decides where the work is done."""
    ship(df.sparkSession)
    own = df.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = own.select(F.xxhash64("doc_id", "text").alias("k1"), F.xxhash64("text", "doc_id").alias("k2"), "doc_id", "text")

    def samples(c: dict[str, list]) -> dict[str, pa.Array]:
        found = [cover_sample(t) for t in c["text"]]
        sizes = [len(at) for at, _ in found]
        near = [xxhash.xxh64_intdigest(t[max(p - REACH, 0) : p + LENGTH], min(p, REACH)) for t, (at, _) in zip(c["text"], found, strict=True) for p in at.tolist()]
        return {
            "k1": pa.array(np.repeat(np.array(c["k1"], dtype=np.int64), sizes)),
            "k2": pa.array(np.repeat(np.array(c["k2"], dtype=np.int64), sizes)),
            "at": pa.array(np.concatenate([at for at, _ in found])),
            "name": pa.array(np.concatenate([h for _, h in found]).view(np.int64)),
            "near": pa.array(np.array(near, dtype=np.uint64).view(np.int64)),
        }

    sampled = map_rows(keyed.filter(F.octet_length("text") >= LENGTH).select("k1", "k2", "text"), samples, "k1 long, k2 long, at long, name long, near long")
    occurs = F.count(F.lit(1)).alias("n")
    # Most sampled strings occur once; only the others are written and looked at further.
    # Counts are stored before they are joined: a join right on top of an aggregation could
    # not deal the rows of a frequent string to several tasks.
    names = materialize(sampled.groupBy("name").agg(occurs).filter("n > 1").select("name", (F.col("n") > crowd).alias("crowded")))
    path = fresh_dir(df.sparkSession, "repeats") + "/sample.parquet"
    sampled.join(names, "name").write.parquet(path)
    again = df.sparkSession.read.parquet(path)
    kinds = again.groupBy("name", "near", "crowded").agg(occurs, F.min(F.struct("k1", "k2", "at")).alias("first"))
    copied = materialize(kinds.filter("n > 1").select("name", "near"))
    found = again.join(copied, ["name", "near"]).select("k1", "k2", "at", F.lit(ALL_STARTS).alias("starts"))
    # Where kinds of surroundings differ, one suffix stands for all copies of its kind.
    crowds, kinds = kinds.filter("crowded"), kinds.filter("not crowded")
    unsettled = kinds.groupBy("name").agg(occurs, F.min("n").alias("least")).filter("n > 1 and least = 1").select("name")
    some = kinds.join(unsettled, "name").select("first.*", "name", "crowded").unionByName(crowds.select("first.*", "name", "crowded"))

    def cut_out(c: dict[str, list]) -> dict[str, pa.Array]:
        out = [(k1, k2, m["at"], m["name"], m["crowded"], *around(t, m["at"])) for k1, k2, t, marks in zip(c["k1"], c["k2"], c["text"], c["marks"], strict=True) for m in marks]
        types = [pa.int64()] * 4 + [pa.bool_()] + [pa.binary()] * 2
        return {n: pa.array(x, t) for n, x, t in zip(("k1", "k2", "at", "name", "crowded", "before", "after"), zip(*out, strict=True), types, strict=True)}

    # Texts move once for all suffixes, and once more at the end for what is removed.
    by_text = some.groupBy("k1", "k2").agg(F.collect_list(F.struct("at", "name", "crowded")).alias("marks"))
    suffixes = materialize(map_rows(keyed.join(by_text, ["k1", "k2"]).select("k1", "k2", "text", "marks"), cut_out, "k1 long, k2 long, at long, name long, crowded boolean, before binary, after binary", 200))
    if not names.filter("crowded").isEmpty():
        found = found.unionByName(split_crowds(suffixes.filter("crowded").drop("crowded")))
    partly = suffixes.filter("not crowded").drop("crowded").repartition("name").sortWithinPartitions("name").mapInArrow(_sorted_buckets, "k1 long, k2 long, at long, starts binary")
    marks = found.unionByName(partly).groupBy("k1", "k2").agg(F.collect_list(F.struct("at", "starts")).alias("marks"))

    def clean(c: dict[str, list]) -> dict[str, list]:
        out = {"doc_id": pa.array(c["doc_id"], pa.int64()), "n_bytes": [len(t) for t in c["text"]], "n_removed": [], "n_spans": [], "kept": []}
        for text, found in zip(c["text"], c["marks"], strict=True):
            gone = removed(len(text), [(m["at"], m["starts"]) for m in found or []])
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
            out["kept"].append(np.frombuffer(text, dtype=np.uint8)[~gone].tobytes())
        return out

    return map_rows(keyed.join(marks, ["k1", "k2"], "left").select("doc_id", "text", "marks"), clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", 200)


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere and the SHA-256 of what is left."""
    return remove_repeats(documents(spark, root)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
