"""Mixing sources to target weights, by packed blocks.

The words of each source form one stream, packed into blocks of fixed length.  Each output
shard draws how many blocks it takes from each source (multinomially around the source's
share), and its slots are mapped to block numbers by a pseudorandom permutation per source,
so a source is used up evenly before any of it comes again.  Slots and blocks then meet in
a join on (source, block number).

Spark's driver holds one count per source and per group of documents, and the drawn counts
per shard and source.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ship
from .common import documents
from .quality_rules import words_of

WEIGHTS = (3, 1, 2)
#: Words in all of the mix, as a multiple of the words given.
FACTOR = 1.5
#: No source is repeated more often than this.
MOST_PASSES = 2
BLOCK_WORDS = 128
SHARDS = 8
#: Groups that each source's documents are dealt into by hash; a group is packed in one go.
GROUPS = 8192


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, passes: float = MOST_PASSES) -> list[float]:
    """Words to take from each source: ``total`` shared by weight, but no more than ``passes``
    times a source's size; what exceeds that is shared among the others by weight again."""
    out, left, room = [0.0] * len(sizes), float(total), set(range(len(sizes)))
    while room:
        unit = left / sum(weights[s] for s in room)
        full = {s for s in room if weights[s] * unit > passes * sizes[s]}
        for s in full or room:
            out[s] = float(passes * sizes[s]) if full else weights[s] * unit
            left -= out[s] if full else 0
        room = room - full if full else set()
    return out


def draw_counts(wanted: np.ndarray, most: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks that each shard takes from each source.

    Whole parts of what a source is owed so far are fixed and the remaining slots drawn
    multinomially by the fractions, so that each shard is a fair draw and the sums stay within
    a few blocks of ``wanted``; ``most`` is never exceeded."""
    draw = np.random.default_rng(seed)
    slots, out = int(round(wanted.sum())), np.zeros((shards, len(wanted)), dtype=np.int64)
    for k in range(shards):
        taken, size = out.sum(axis=0), slots // shards + (k < slots % shards)
        owed = np.maximum(wanted * (k + 1) / shards - taken, 0)
        whole = np.floor(owed).astype(np.int64)
        while whole.sum() > size:
            whole[np.argmax(whole)] -= 1
        rest, fraction = size - int(whole.sum()), owed - np.floor(owed)
        if rest and fraction.sum() > 0:
            whole += draw.multinomial(rest, fraction / fraction.sum())
        out[k] = np.minimum(whole, most - taken)
    return out


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 to ``n`` - 1 at the given places: a four-round Feistel
    network over the next even power of two, applied again while it leads outside."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for r in range(4):
            mixed = (right + np.uint64((key * 4 + r + 1) & 0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def word_starts(text: bytes) -> np.ndarray:
    """Where each word begins."""
    b = np.frombuffer(text, dtype=np.uint8)
    inside = (b != 32) & ((b < 9) | (b > 13))
    return np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))


def cut(text: bytes, start: int, block: int) -> Iterator[tuple[int, int, int, bytes]]:
    """A text that begins at word ``start`` of its source's stream, cut where blocks end:
    (block number, first word, words, text).  The pieces together are the text."""
    words = word_starts(text)
    n, at, begin = len(words), 0, 0
    while at < n:
        number = (start + at) // block
        to = min(n, (number + 1) * block - start)
        end = len(text) if to == n else int(words[to])
        yield number, at, to - at, text[begin:end]
        at, begin = to, end
    if not n:
        yield -1, 0, 0, text


def pack_and_draw(df: DataFrame, block: int = BLOCK_WORDS, shards: int = SHARDS, weights: Sequence[float] = WEIGHTS, factor: float = FACTOR, seed: int = 29) -> DataFrame:
    """Every piece of every document with the slots that take it.

    Columns: ``row_id`` (of the document's row), ``doc_id``, ``lang``, ``source``, ``size``
    (words), ``source_size``, ``target``, ``block``, ``first_word``, ``n_words``, ``text``,
    ``shard``, ``slot`` and ``pass`` (0 or 1: the source's first or second use).  A piece that
    is taken twice has two rows; one that is left out has a row without shard and slot.

    Sources (ascending, null last) take turns in ``weights``.  Null and empty texts have a
    single piece without words that no slot takes; repeated rows count as often as they occur;
    an empty table stays empty.  Other columns are not looked at."""
    spark = df.sparkSession
    ship(spark)
    own = df.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", F.coalesce("text", F.lit("")).alias("text"))
    keyed = own.withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "text")).withColumn("group", F.pmod(F.xxhash64("order"), F.lit(GROUPS)).cast("int"))
    sums = keyed.groupBy("source", "group").agg(F.sum(F.size(words_of(F.col("text")))).alias("n")).collect()

    names = sorted({r["source"] for r in sums}, key=lambda s: (s is None, s or ""))
    place = {name: k for k, name in enumerate(names)}
    sizes, begins = [0] * len(names), {}
    for r in sorted(sums, key=lambda r: r["group"]):
        k = place[r["source"]]
        begins[(r["source"], r["group"])] = sizes[k]
        sizes[k] += r["n"]
    goal = targets(sizes, [weights[k % len(weights)] for k in range(len(names))], factor * sum(sizes))
    blocks = np.array([-(-n // block) for n in sizes], dtype=np.int64)
    wanted = np.array([g * b / n if n else 0.0 for g, b, n in zip(goal, blocks, sizes, strict=True)])
    counts = draw_counts(wanted, MOST_PASSES * blocks, shards, seed)

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, at, nth = None, 0, 0
        for batch in batches:
            for few in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                out = []
                for source, group, doc_id, lang, text in zip(*(few[c].to_pylist() for c in ("source", "group", "doc_id", "lang", "text")), strict=True):
                    if here != (source, group):
                        here, nth = (source, group), 0
                        at = begins[here]
                    cuts = list(cut(text.encode(), at, block))
                    size, k = sum(c[2] for c in cuts), place[source]
                    row_id = (k * GROUPS + group) << 32 | nth
                    out += [(row_id, doc_id, lang, source, k, size, sizes[k], goal[k], *c[:3], c[3].decode()) for c in cuts]
                    at, nth = at + size, nth + 1
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), PIECE_TYPES, strict=True)], PIECE_NAMES)

    def slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends, before = counts.sum(axis=1).cumsum(), counts.cumsum(axis=0) - counts
        for batch in batches:
            ids = batch["id"].to_numpy()
            of = np.searchsorted(ends, ids, side="right")
            for shard in np.unique(of):
                here = ids[of == shard] - (ends[shard] - counts[shard].sum())
                edges = counts[shard].cumsum()
                source = np.searchsorted(edges, here, side="right")
                nth = here - (edges - counts[shard])[source] + before[shard][source]
                number = np.zeros_like(nth)
                for s in np.unique(source):
                    number[source == s] = permuted(nth[source == s] % blocks[s], int(blocks[s]), seed + int(s))
                slot = permuted(here, int(counts[shard].sum()), ~int(shard) & 0xFFFF)
                full = np.full(len(here), shard, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (source.astype(np.int32), number, full, slot, (nth // blocks[source]).astype(np.int32))], ["source_no", "block", "shard", "slot", "pass"])

    together = keyed.repartition("source", "group").sortWithinPartitions("source", "group", "order", "doc_id", "text")
    drawn = spark.range(int(counts.sum())).mapInArrow(slots, "source_no int, block long, shard int, slot long, pass int")
    schema = ", ".join(f"{n} {t}" for n, t in zip(PIECE_NAMES, ("long", "long", "string", "string", "int", "long", "long", "double", "long", "long", "long", "string"), strict=True))
    return together.mapInArrow(pieces, schema).join(drawn, ["source_no", "block"], "left").drop("source_no")


PIECE_NAMES = ["row_id", "doc_id", "lang", "source", "source_no", "size", "source_size", "target", "block", "first_word", "n_words", "text"]
PIECE_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target."""
    taken = F.sum(F.when(F.col("slot").isNotNull(), F.col("n_words")).otherwise(0))
    own = ["doc_id", "size", "source_size", "target"]
    return pack_and_draw(documents(spark, root)).groupBy("row_id", *own).agg(taken.alias("taken")).select(*own, "taken")


def mixed_texts(df: DataFrame) -> DataFrame:
    """The mix in the form of documents (``doc_id, text, lang, source, n_chars``): a row per
    document and pass with the parts of its text that were drawn, in their order."""
    taken = pack_and_draw(df).filter(F.col("slot").isNotNull())
    parts = F.sort_array(F.collect_list(F.struct("first_word", "text")))  # as long as the text
    text = F.array_join(F.transform(parts, lambda p: p["text"]), "")
    joined = taken.groupBy("row_id", "pass", "doc_id", "lang", "source").agg(text.alias("text"))
    return joined.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))
