"""Near-duplicate pages by MinHash locality-sensitive hashing, verified exactly.

A page's content is its set of word 5-shingles (whitespace tokens), each hashed to 64
bits.  Shingle hashes and ``bands x rows`` MinHash values are computed with numpy in
Arrow-batched UDFs where the page is read (multiply-add hashes modulo 2^64); pages that
agree on all values of at least one band become candidates (a keyed equi-join on
``(site, band, bucket)``), and every candidate pair is then verified with the exact
Jaccard similarity of the two shingle sets.  The candidate probability for similarity
``J`` is ``1 - (1 - J^rows)^bands``: with 48 bands of 24 rows a pair at ``J = 0.95`` is
missed with probability below 1e-7, while a pair at ``J = 0.5``, as pages of one site have
by their common frame alone, becomes a candidate with probability below 1e-5.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType

SHINGLE = 5
BANDS = 48
ROWS = 24


# Multiplier folding the hashes of consecutive tokens into one shingle hash.
_FOLD = np.uint64(1099511628211)


def shingle_hashes(text: str, k: int = SHINGLE) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``k``-token shingles of ``text`` (tokens are
    runs of non-whitespace); empty under ``k`` tokens.  Each token is hashed once with
    xxHash64 and the ``k`` hashes of a window are folded arithmetically."""
    toks = text.split()
    n = len(toks) - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.int64)
    th = np.fromiter((xxhash.xxh64_intdigest(t) for t in toks), dtype=np.uint64, count=len(toks))
    h = np.zeros(n, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for j in range(k):
            h = h * _FOLD + th[j:j + n]
    return np.unique(h).view(np.int64)


@pandas_udf(ArrayType(LongType()))
def _shingle_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: shingle_hashes(t).tolist() if t is not None else [])


def shingle_set(text: Column) -> Column:
    """Distinct 64-bit hashes of the word 5-shingles of each text, computed in Arrow
    batches where the page is read."""
    from .. import ship

    ship()
    return _shingle_udf.asNondeterministic()(text)


# Multipliers and offsets of the hash family h_i(x) = a_i * x + c_i (mod 2^64), a_i odd,
# drawn once from a fixed seed so every executor uses the same family.
_RNG = np.random.default_rng(20240607)
_A = (_RNG.integers(0, 2**63 - 1, size=BANDS * ROWS, dtype=np.int64).astype(np.uint64) * np.uint64(2)) + np.uint64(1)
_C = _RNG.integers(0, 2**63 - 1, size=BANDS * ROWS, dtype=np.int64).astype(np.uint64)


# Shingles hashed at a time: every hash function gives a value for each, some 9 KB a shingle.
_BLOCK = 256


def band_keys(hashes: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> list[int]:
    """MinHash signature of one shingle-hash set, folded into one key per band."""
    x = hashes.astype(np.int64).view(np.uint64)
    parts = [(np.multiply.outer(_A, x[i : i + _BLOCK]) + _C[:, None]).min(axis=1) for i in range(0, len(x), _BLOCK)]
    sig = np.min(parts, axis=0).reshape(bands, rows)
    keys = np.zeros(bands, dtype=np.uint64)
    for j in range(rows):
        keys = keys * np.uint64(1099511628211) + sig[:, j]
    return keys.view(np.int64).tolist()


@pandas_udf(ArrayType(LongType()))
def _band_udf(sets: pd.Series) -> pd.Series:
    with np.errstate(over="ignore"):
        return sets.map(lambda s: band_keys(np.asarray(s, dtype=np.int64)) if s is not None and len(s) else [])


def minhash_bands(shingles: Column) -> Column:
    """``BANDS`` bucket keys per set (each folds ``ROWS`` MinHash values); computed with
    numpy in Arrow batches, since one JVM expression per hash function would be
    too large to compile."""
    from .. import ship

    ship()
    return _band_udf.asNondeterministic()(shingles)


def jaccard(a: Column, b: Column) -> Column:
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, F.size(F.array_intersect(a, b)) / union)


def _candidate_pairs(reps: DataFrame) -> DataFrame:
    """Distinct ``(page_a < page_b, site)`` pairs that share a full band bucket."""
    buckets = reps.select("page_id", "site", F.posexplode(minhash_bands(F.col("sh"))).alias("band", "bucket"))
    a = buckets.alias("a")
    b = buckets.alias("b")
    return (
        a.join(
            b,
            (F.col("a.site") == F.col("b.site"))
            & (F.col("a.band") == F.col("b.band"))
            & (F.col("a.bucket") == F.col("b.bucket"))
            & (F.col("a.page_id") < F.col("b.page_id")),
        )
        .select(F.col("a.page_id").alias("page_a"), F.col("b.page_id").alias("page_b"), F.col("a.site").alias("site"))
        .distinct()
    )


def near_duplicates(sets: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs ``(page_a < page_b)`` of the same site with exact Jaccard >= ``threshold``.

    ``sets`` has ``page_id``, ``site`` and ``sh`` (from ``shingle_set``); repeated rows
    of a page are allowed.  Pages with no shingles pair with nothing.

    Pages with identical shingle sets are first grouped under one representative (the
    smallest page_id), so hashing, candidate search and verification run once per
    distinct content.  Result pairs are then expanded from representatives to their
    members by equi-joins that emit only output rows: every pair inside a group of
    identical pages (Jaccard 1) and every member pair of two similar groups."""
    sets = sets.filter(F.size("sh") > 0).select(
        "page_id", "site", "sh", F.xxhash64("sh").alias("content")
    ).dropDuplicates(["page_id"])
    sets = sets.persist()
    groups = sets.groupBy("site", "content").agg(F.min("page_id").alias("rep"))
    members = sets.join(groups, ["site", "content"]).select("page_id", "site", "rep").persist()
    reps = sets.join(groups.select(F.col("rep").alias("page_id")), "page_id", "left_semi")

    ra = reps.select(F.col("page_id").alias("page_a"), F.col("sh").alias("sh_a"))
    rb = reps.select(F.col("page_id").alias("page_b"), F.col("sh").alias("sh_b"))
    similar = (
        _candidate_pairs(reps)
        .join(ra, "page_a")
        .join(rb, "page_b")
        .select("page_a", "page_b", "site", jaccard(F.col("sh_a"), F.col("sh_b")).alias("jaccard"))
        .filter(F.col("jaccard") >= threshold)
    )
    ma = members.select(F.col("page_id").alias("x"), F.col("rep").alias("page_a"))
    mb = members.select(F.col("page_id").alias("y"), F.col("rep").alias("page_b"))
    across = similar.join(ma, "page_a").join(mb, "page_b").select("x", "y", "site", "jaccard")
    inside = (
        members.alias("m1")
        .join(members.alias("m2"), (F.col("m1.rep") == F.col("m2.rep")) & (F.col("m1.page_id") < F.col("m2.page_id")))
        .select(F.col("m1.page_id").alias("x"), F.col("m2.page_id").alias("y"), F.col("m1.site").alias("site"),
                F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(inside).select(
        F.least("x", "y").alias("page_a"), F.greatest("x", "y").alias("page_b"), "site", "jaccard"
    )
