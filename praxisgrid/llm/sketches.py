"""Threshold-scaled sketches: fingerprints that tell how much of one text is in another.

A sketch holds every word-shingle hash of a text below a fixed fraction of the hash range.
Texts of any length are sampled at the same rate, so the sketches of parts merge by union,
and the share of a small text's hashes found in a large one estimates containment.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ship
from .common import documents

SHINGLE = 5
#: One hash in so many is retained.
SCALE = 8
CHUNK = 1 << 16


def sketch(text: bytes, shingle: int = SHINGLE, scale: int = SCALE) -> np.ndarray:
    """The distinct shingle hashes below 1 / ``scale`` of the range, ascending.  A text with
    fewer words than a shingle is one shingle; one without words has none."""
    words = text.split()
    if len(words) < shingle:
        shingles = iter([b" ".join(words)] if words else [])
    else:
        shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle)), strict=False))
    kept, limit = [], np.uint64((1 << 64) // scale - 1)
    while len(h := np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, CHUNK)), dtype=np.uint64)):
        kept.append(h[h <= limit])
    return np.unique(np.concatenate(kept)) if kept else np.zeros(0, dtype=np.uint64)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts together (but for shingles across the seam)."""
    return np.union1d(a, b)


def to_string(own: np.ndarray, text: bytes) -> str:
    """A hash of the whole text, then the sketch in base64.  The first part tells texts apart
    that are too short for any shingle to be retained."""
    return f"{xxhash.xxh64_hexdigest(text)}:{base64.b64encode(own.astype('<u8').tobytes()).decode()}"


def from_string(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint.partition(":")[2]), dtype="<u8")


def containment(a: str, b: str) -> float:
    """Estimated share of the smaller text's shingles that the other has too, 0 to 1; equal
    texts have 1.  Without retained shingles on one side, texts are either equal or unlike."""
    if a == b:
        return 1.0
    x, y = from_string(a), from_string(b)
    least = min(len(x), len(y))
    return len(np.intersect1d(x, y, assume_unique=True)) / least if least else 0.0


def spliced(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the following text's beginning."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_next(df: DataFrame, per_range: int = 10_000) -> DataFrame:
    """``(range, visits, key, text)``: the rows dealt into ranges of ascending doc_id.  The
    first row of each range also visits the range before it (the very first: the last range),
    so every row finds its successor within its own range."""
    spark = df.sparkSession
    own = df.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    keys = own.select(F.col("key").cast("double").alias("key"))
    wanted = min(own.count() // per_range, 100_000) + 1
    bounds = np.unique(keys.approxQuantile("key", [k / wanted for k in range(1, wanted)], 0.2 / wanted)) if wanted > 1 else np.zeros(0)

    @F.pandas_udf("int")
    def range_of(key):
        import pandas as pd

        return pd.Series(np.searchsorted(bounds, key.to_numpy(dtype=np.float64), side="right").astype(np.int32))

    ranged = own.withColumn("range", range_of("key"))
    firsts = sorted((r["range"], r["first"]) for r in ranged.groupBy("range").agg(F.min("key").alias("first")).collect())
    before = [(key, firsts[k - 1][0]) for k, (_, key) in enumerate(firsts)]
    # One line per range, of which there are 100,001 at most.
    visitors = spark.createDataFrame(before, "key long, before int").coalesce(1)
    both = ranged.join(F.broadcast(visitors), "key", "left").select(
        "key", "text", F.explode(F.when(F.col("before").isNull(), F.array(_place("range", False))).otherwise(F.array(_place("range", False), _place("before", True)))).alias("at")
    )
    return both.select("at.*", "key", "text").repartitionById(len(bounds) + 1, F.col("range")).sortWithinPartitions("range", "visits", "key", "text")


def _place(column: str, visits: bool):
    return F.struct(F.col(column).alias("range"), F.lit(visits).alias("visits"))


def fingerprint_edits(df: DataFrame) -> DataFrame:
    """Per row of ``df``: ``doc_id``, ``text``, ``edited`` (its text with the last half
    replaced from the next row's, by ascending doc_id, the first following the last), both
    texts' fingerprints, and how alike the row's fingerprint is to the edited text's and to the
    next row's.

    Null texts count as empty, rows without doc_id come first, and rows that share a doc_id
    follow one another by text.  A single row is its own successor; an empty table stays empty.
    Other columns are not looked at."""
    ship(df.sparkSession)
    names = ["doc_id", "text", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        last = None  # the row before, until its successor is known
        for at, visits, key, text in ((a, v, k, t) for b in batches for a, v, k, t in zip(*(c.to_pylist() for c in b.columns), strict=True)):
            mark = to_string(sketch(raw := text.encode()), raw)
            if last and last[0] == at:
                _, own_key, own, own_mark = last
                edited = spliced(own, text)
                edited_mark = to_string(sketch(raw := edited.encode()), raw)
                out.append((None if own_key == -(2**63) else own_key, own, edited, own_mark, edited_mark, containment(own_mark, edited_mark), containment(own_mark, mark)))
            last = None if visits else (at, key, text, mark)
            if len(out) >= 500:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if k == 0 else None) for k, x in enumerate(zip(*out, strict=True))], names)

    return with_next(df).mapInArrow(run, "doc_id long, text string, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint next to that of an edited version of it, with the likeness
    of the two and of the document to its successor: what the sketch makes of known changes."""
    return fingerprint_edits(documents(spark, root)).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )
