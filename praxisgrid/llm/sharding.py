"""Uniform shuffle of a table into shards of exact size.

The rows lie in groups (by a hash of the whole row).  Group counts and shard sizes fix the
margins of a communication matrix, whose entries (how many rows of a group go to a shard)
are drawn from the multivariate hypergeometric distribution, as a uniform shuffle would
have them.  Each group permutes its rows and deals them out by its line of the matrix;
each shard permutes again what it received.  Shard sizes differ by one row at most, and
all orders are equally likely.

Only counts reach Spark's driver: one number per group and per block of a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents

#: Rows that one task permutes, about.
ROWS_PER_GROUP = 20_000
#: Bound on the groups, and so on the matrix that is broadcast (groups x shards numbers).
MAX_GROUPS = 100_000


def communication_matrix(groups: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each group sends to each shard: line sums are the groups' counts, column
    sums the shards' sizes (as equal as can be)."""
    total, draw = sum(groups), np.random.default_rng(seed)
    left = np.array([total // shards + (s < total % shards) for s in range(shards)], dtype=np.int64)
    out = np.zeros((len(groups), shards), dtype=np.int64)
    for g, n in enumerate(groups):
        rest = n
        for s in range(shards):  # one margin after another, each given those before
            others = int(left[s + 1 :].sum())
            out[g, s] = _hypergeometric(draw, int(left[s]), others, rest)
            rest -= out[g, s]
        left -= out[g]
    return out


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn out of ``good + bad`` are good.

    The distribution is summed outward from its most likely value, each probability following
    from the one beside it, and inverted; so populations may have any size.  Values more than 12
    standard deviations away are left out: no double can hold their share."""
    low, high = max(0, n - bad), min(n, good)
    mode = min(max((n + 1) * (good + 1) // (good + bad + 2), low), high)
    reach = 40 + int(12 * (n * (good / max(good + bad, 1)) * (bad / max(good + bad, 1))) ** 0.5)
    first, last = max(low, mode - reach), min(high, mode + reach)
    k = np.arange(first, last, dtype=np.float64)
    ratio = (good - k) * (n - k) / ((k + 1) * (bad - n + k + 1))  # of the next value's share to this one's
    below, above = ratio[: mode - first], ratio[mode - first :]
    share = np.concatenate([np.cumprod(1 / below[::-1])[::-1], [1.0], np.cumprod(above)]).cumsum()
    return first + int(np.searchsorted(share, draw.random() * share[-1], side="right"))


def shuffle_to_shards(df: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, from 0
    without gaps).

    The same rows always get the same places, however they are stored.  Rows that are equal
    in every column are interchangeable.  Null columns and texts count like any value, an
    empty table stays empty, and columns named ``shard`` or ``slot`` are replaced."""
    spark = df.sparkSession
    own = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    row = df.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"))
    key = F.xxhash64(F.lit(seed), *[F.col("row").getField(c) for c in own])
    total = df.count()
    n_groups = min(MAX_GROUPS, total // ROWS_PER_GROUP + 1)
    blocks = max(1, n_groups // shards)

    def placed(keyed: DataFrame) -> DataFrame:
        """First permutation and exchange, then the block of the shard that a row goes to."""
        order = Window.partitionBy("group").orderBy(_mix("key", 1), "key")
        dealt = keyed.withColumn("nth", F.row_number().over(order)).join(F.broadcast(matrix), "group")
        return dealt.withColumn("shard", F.size(F.filter("up_to", lambda n: n < F.col("nth")))).withColumn("block", F.pmod(_mix("key", 2), F.lit(blocks)).cast("int"))

    keyed = row.withColumn("key", key).withColumn("group", F.pmod(_mix("key", 0), F.lit(n_groups)).cast("int"))
    counts = {r["group"]: r["count"] for r in keyed.groupBy("group").count().collect()}
    lines = communication_matrix([counts.get(g, 0) for g in range(n_groups)], shards, seed)
    matrix = _small(spark, [(g, [int(x) for x in line.cumsum()]) for g, line in enumerate(lines)], "group int, up_to array<long>")
    sizes = {(r["shard"], r["block"]): r["count"] for r in placed(keyed.select("key", "group")).groupBy("shard", "block").count().collect()}
    starts = []
    for s in range(shards):
        at = 0
        for b in range(blocks):
            starts.append((s, b, at))
            at += sizes.get((s, b), 0)
    again = Window.partitionBy("shard", "block").orderBy(_mix("key", 3), "key")
    return (
        placed(keyed)
        .withColumn("place", F.row_number().over(again))
        .join(F.broadcast(_small(spark, starts, "shard int, block int, start long")), ["shard", "block"])
        .select("row.*", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))
    )


def _mix(column: str, purpose: int) -> Column:
    return F.xxhash64(F.lit(purpose), F.col(column))


def _small(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(1)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most: one row per
    document with its size (UTF-8 bytes plus 1), the text's CRC-32, shard and slot."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_to_shards(documents(spark, root).select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
