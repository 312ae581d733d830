"""Quality scores from supervised subword embeddings.

A document is the average of learned vectors of its words and their character n-grams
(hashed into a fixed number of rows), followed by a softmax over the two labels.  Vectors
and weights are trained together by stochastic gradient descent in numpy on a bounded sample
of labelled rows.  As average and output layer are linear, scoring needs just one number per
hashed row: its vector's part in the difference of the two outputs.
"""

from __future__ import annotations

from collections.abc import Iterable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, map_rows, pieces
from .labels import held_out, sample

#: Labelled rows learned from, per label value, at most.
MOST_ROWS = 1500
ROWS, WIDTH, EPOCHS, RATE = 1 << 16, 10, 12, 0.5
THRESHOLD = 0.7
FOLDS, KEPT_BACK = 4, 2
KEPT_WORDS = 300_000
#: Longer words are read in parts of so many bytes.
LONGEST_WORD = 64


def features(word: bytes) -> list[int]:
    """Hashed rows of a word and of its runs of three and four bytes, with its ends marked."""
    marked = b"<" + word + b">"
    grams = {marked[i : i + n] for n in (3, 4) for i in range(len(marked) - n + 1)}
    return [crc32(g) % ROWS for g in (b"=" + word, *grams)]


def tokens(text: bytes) -> Iterable[bytes]:
    """The words; one that repeats the word before it becomes a token of its own, so that
    stuttering text looks alike whatever word it repeats.  Long words come in parts that share
    all n-grams across their borders."""
    words = text.split()
    return pieces([b"\0again" if a == b else a for a, b in zip(words, [b"", *words], strict=False)], LONGEST_WORD, 3)


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 5) -> tuple[np.ndarray, float]:
    """One number per hashed row, and the bias.  ``rows``: label, hashed rows of a document,
    and their shares of it."""
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 1 / WIDTH, (ROWS, WIDTH)).astype(np.float32)
    out, bias = draw.normal(0, 0.5, (2, WIDTH)).astype(np.float32), np.zeros(2, dtype=np.float32)
    for epoch in range(EPOCHS if rows else 0):
        rate = np.float32(RATE * (1 - epoch / EPOCHS))
        for k in draw.permutation(len(rows)):
            label, at, share = rows[k]
            mean = share @ vectors[at]
            z = np.exp((s := out @ mean + bias) - s.max())
            error = z / z.sum()
            error[label] -= 1
            step = out.T @ error
            out -= rate * np.outer(error, mean)
            bias -= rate * error
            vectors[at] -= rate * len(at) ** 0.5 * np.outer(share, step)
    return vectors @ (out[1] - out[0]), float(bias[1] - bias[0])


def shares(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed rows of a text, each once, and their shares of all its features."""
    counts = np.zeros(ROWS, dtype=np.float32)
    found: dict[bytes, int] = {}
    for w in tokens(text):
        found[w] = found.get(w, 0) + 1
    for w, n in found.items():
        np.add.at(counts, features(w), n)
    at = np.flatnonzero(counts)
    return at.astype(np.int32), counts[at] / max(counts.sum(), 1)


def score(df: DataFrame, labelled: DataFrame) -> DataFrame:
    """``(doc_id, score)`` of every row of ``df``: how likely its text has label 1, learned from
    the bounded table ``labelled`` (``label``, ``text``).

    A null or empty text gets the score of the bias alone.  Without labelled rows every score
    is near one half.  Rows keep their number; other columns are not looked at."""

    def counted(c: dict[str, list]) -> dict[str, list]:
        both = [shares(t) for t in c["text"]]
        return {"label": pa.array(c["label"], pa.int32()), "at": [a.tobytes() for a, _ in both], "share": [s.tobytes() for _, s in both]}

    # Sorted, so that training does not depend on the order in which tasks end.
    found = sorted(tuple(r) for r in map_rows(labelled, counted, "label int, at binary, share binary").collect())
    rows = [(a, np.frombuffer(b, dtype=np.int32), np.frombuffer(c, dtype=np.float32)) for a, b, c in found if b]
    weights, bias = train(rows)
    known: dict[bytes, tuple[float, int]] = {}

    def one(text: bytes) -> float:
        total = n = 0
        for w in tokens(text):
            if w not in known:
                if len(known) > KEPT_WORDS:
                    known.clear()
                at = features(w)
                known[w] = (float(weights[at].sum()), len(at))
            s, k = known[w]
            total, n = total + s, n + k
        return float(1 / (1 + np.exp(-(total / max(n, 1) + bias))))

    return map_rows(df.selectExpr("cast(doc_id as long) doc_id", "text"), lambda c: {"doc_id": pa.array(c["doc_id"], pa.int64()), "score": [one(t or b"") for t in c["text"]]}, "doc_id long, score double")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score; a quarter of the labels is held out for evaluation."""
    scored = score(documents(spark, root), sample(spark, root, "quality", FOLDS, KEPT_BACK, MOST_ROWS))
    return scored.select("doc_id", held_out(FOLDS, KEPT_BACK).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
