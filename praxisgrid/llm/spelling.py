"""Groups of spelling variants in the vocabulary of a corpus: words one edit apart.

Two words one edit apart agree in at least half of the shorter one, at its beginning or at its
end.  So the vocabulary is dealt into blocks of words with that half in common, and each block
is scanned as a sorted list.  A word is compared with all others of its block by one banded
edit matrix whose rows are kept while the list's next word shares its first letters with the
last one.  Once a row has no cell within one edit, all words with that beginning are skipped.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil, log, log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ship
from ..operators.graph import materialize
from .common import documents

#: Letters A to Z and U+00C0 to U+00FF, as UTF-8 in lower case.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
#: One in so many (document, word) pairs loses a letter.
SLIP = 199
#: A word's form occurs at least this many times as often.
FORM_RATIO = 5


def with_slips(doc_id: int | None, text: bytes) -> Counter:
    """How often each word occurs in a text.  Now and then a document loses a letter of a word,
    always the same one, as a typing slip would."""
    words = Counter(RUN.findall(text.lower()))
    start = zlib.crc32(b"%s:" % (b"" if doc_id is None else str(doc_id).encode()))
    slips = [(w, h) for w in words if not (h := zlib.crc32(w, start)) % SLIP]
    found = [(w, h, words.pop(w)) for w, h in slips]
    for word, h, n in found:
        letters = word.decode()
        at = h % len(letters)
        words[(letters[:at] + letters[at + 1 :]).encode()] += n
    return words


def word_counts(df: DataFrame, slips: bool = True) -> DataFrame:
    """``(word, n)``: the words of all texts, each summed up per batch before the shuffle."""
    ship(df.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter = Counter()
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                total.update(with_slips(doc_id, text) if slips else RUN.findall(text.lower()))
            yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()).cast(pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    own = df.filter("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return own.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shared_half(shorter: int) -> int:
    """Letters that two words one edit apart share at the beginning or at the end."""
    return shorter // 2


def scan(words: list[str], half: int) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart in a sorted list of words that all begin with the same ``half``
    letters, each pair once."""
    n = len(words)
    shares = [0] * (n + 1)  # letters that a word shares with the one before it
    for i in range(1, n):
        a, b = words[i - 1], words[i]
        k, most = half, min(len(a), len(b))
        while k < most and a[k] == b[k]:
            k += 1
        shares[i] = k
    for i, query in enumerate(words[:-1]):
        letters = query + "\0\0"  # the band reaches past the end
        # rows[j]: edits that turn the first j-1, j, j+1 letters of query into the first j of a word
        rows, known, at = {half: (1 if half else 2, 0, 1)}, half, i + 1
        while at < n:
            word, known, near = words[at], min(known, shares[at]), True
            while near and known < len(word):
                before, same, after = rows[known]
                letter = word[known]
                first = min(before + (letter != letters[known - 1]), same + 1)
                second = min(same + (letter != letters[known]), first + 1, after + 1)
                third = min(after + (letter != letters[known + 1]), second + 1)
                known += 1
                rows[known] = first, second, third
                near = first < 2 or second < 2 or third < 2
            gap = len(query) - len(word)
            if near and -1 <= gap <= 1 and rows[len(word)][gap + 1] == 1:
                yield query, word
            at += 1
            while not near and at < n and shares[at] >= known:
                at += 1


def _near_in_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs one edit apart, from rows ordered by (side, shorter, part, text)."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    out: list[tuple[str, str]] = []
    for (side, shorter, _), block in groupby(rows(), key=lambda r: r[:3]):
        half = shared_half(shorter)
        for a, b in scan([r[3] for r in block], half):
            if min(len(a), len(b)) != shorter:
                continue
            if side:
                a, b = a[::-1], b[::-1]
                if a[:half] == b[:half]:  # found from the beginning, too
                    continue
            out += [(a, b), (b, a)]
        if len(out) > 50_000:
            yield _pairs(out)
            out = []
    yield _pairs(out)


def _pairs(out: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in out], pa.string()) for k in (0, 1)], ["word", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)``: every pair of different words one insertion, deletion or replacement
    apart, both ways round.  ``words`` has each word once."""
    ship(words.sparkSession)
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("text")), F.struct(F.lit(1).alias("side"), F.reverse("word").alias("text"))))
    # A word can be the shorter one of a pair (or as long), or the longer one.
    lengths = F.explode(F.array(F.length("text"), F.length("text") - 1)).alias("shorter")
    keyed = words.select(sides.alias("s")).select("s.*").select("side", "text", lengths).filter("shorter > 0")
    key = ["side", "shorter", "part"]
    blocks = keyed.select("side", "shorter", F.expr("left(text, shorter div 2)").alias("part"), "text")
    return blocks.repartition(*key).sortWithinPartitions(*key, "text").mapInArrow(_near_in_blocks, "word string, near string")


def spelling_forms(counts: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for ``counts`` (``word, n``).

    A word's form is its near word that occurs most often (ties: the first in code-point order),
    if that is ``FORM_RATIO`` times as often as itself, else null; its root is where following
    forms ends.  An empty table gives an empty result."""
    counts = materialize(counts.select("word", "n"))
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near"))).alias("best")
    pairs = near_words(counts.select("word")).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    found = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = F.col("best.near_n") >= FORM_RATIO * F.col("n")
    rows = materialize(
        counts.join(found, "word", "left").select(
            "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near_n")).alias("form_n")
        )
    )
    # Each step to a form multiplies the count, so few steps lead to any root; each join doubles them.
    most = rows.agg(F.max("n")).first()[0] or 1
    roots = rows.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(log(most, FORM_RATIO) + 2))):
        roots = materialize(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_vocabulary(spark: SparkSession, root: str, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Spelling variants among the words of all documents that are long and frequent enough.
    Null texts have no words; repeated rows count again."""
    words = word_counts(documents(spark, root))
    return spelling_forms(words.filter((F.length("word") >= least_length) & (F.col("n") >= least_count)))
