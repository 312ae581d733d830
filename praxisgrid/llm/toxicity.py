"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters as a learned vector of its own plus learned vectors of its character
n-grams.  Two gated recurrent layers read a window of words in both directions, attention
weighs the states, and a logistic output scores the window.  Every text is scored over all
its overlapping windows, and its score is that of its worst window.

The network is trained in numpy on a bounded sample of labelled rows.  Labels are given per
document, so the windows to learn from are chosen: of toxic documents those with the words
most typical of them, of clean documents random ones, then those that the training so far
still takes for toxic.  A part of the rows is set aside to place the threshold between
whole clean and whole toxic documents.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, map_rows, pieces
from .labels import held_out, sample

#: Labelled rows learned from, per label value, at most.
MOST_ROWS = 1000
WINDOW, STRIDE = 64, 44
WORD_WIDTH = GRAM_WIDTH = STATE = 8
#: Words and n-grams with vectors: the most telling ones of the sample.
MOST_FEATURES = 30_000
GRAMS = (4, 6, 8)
#: Longer words are read in parts of so many bytes.
LONGEST_WORD = 48
EPOCHS, BATCH, RATE = 6, 64, 0.01
FOLDS, KEPT_BACK = 5, 0
KEPT_WORDS = 200_000
STRIP = b".,;:!?\"'()[]*#$%&|"


def word_features(word: bytes) -> set[bytes]:
    """A word (its ends marked) and its byte n-grams."""
    marked = b"<" + word + b">"
    return {marked} | {marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1)}


def split(text: bytes) -> list[bytes]:
    """Lower-case words without the punctuation around them, long ones in parts that share all
    n-grams across their borders."""
    return pieces([w.strip(STRIP) for w in text.decode().lower().encode().split()], LONGEST_WORD, max(GRAMS) - 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Forward and backward pass.  ``p`` holds the parameters by name; inputs have the shape
    (time, windows, width)."""

    def __init__(self, n_features: int, seed: int = 3):
        draw = np.random.default_rng(seed)
        new = lambda *shape: draw.normal(0, shape[-2] ** -0.5 if len(shape) > 1 else 0.1, shape).astype(np.float32)
        width = WORD_WIDTH + GRAM_WIDTH
        self.p = {"features": draw.normal(0, 0.3, (n_features + 1, WORD_WIDTH)).astype(np.float32)}
        for d in "fb":
            self.p |= {f"in_{d}": new(width, 3 * STATE), f"bias_{d}": np.zeros(3 * STATE, dtype=np.float32), f"state_{d}": new(STATE, 3 * STATE)}
        self.p |= {"look": new(2 * STATE), "out": new(2 * STATE), "out_bias": np.full(1, -1, dtype=np.float32)}

    def run(self, projected: dict[str, np.ndarray], real: np.ndarray, keep: bool = False):
        """Scores (before the logistic function) of windows whose inputs are already multiplied
        by the input weights; ``real`` tells words from padding."""
        steps, n = real.shape
        states, kept = np.empty((steps, n, 2 * STATE), dtype=np.float32), {}
        for d, order in (("f", range(steps)), ("b", range(steps - 1, -1, -1))):
            h, u, own = np.zeros((n, STATE), dtype=np.float32), self.p[f"state_{d}"], slice(0, STATE) if d == "f" else slice(STATE, None)
            for t in order:
                x, s = projected[d][t], h @ u
                gates = sigmoid(x[:, : 2 * STATE] + s[:, : 2 * STATE])
                r, z = gates[:, :STATE], gates[:, STATE:]
                c = np.tanh(x[:, 2 * STATE :] + r * s[:, 2 * STATE :])
                if keep:
                    kept[d, t] = (h, r, z, c, s[:, 2 * STATE :])
                h = c + z * (h - c)
                states[t, :, own] = h
        look = states @ self.p["look"]
        look = np.where(real, look, -1e9)
        weight = np.exp(look - look.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnk->nk", weight, states)
        score = pooled @ self.p["out"] + self.p["out_bias"]
        return (score, states, weight, pooled, kept) if keep else score

    def gradients(self, x: np.ndarray, real: np.ndarray, label: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean log loss by parameter, and by input."""
        p, steps = self.p, len(x)
        projected = {d: x @ p[f"in_{d}"] + p[f"bias_{d}"] for d in "fb"}
        score, states, weight, pooled, kept = self.run(projected, real, keep=True)
        error = ((sigmoid(score) - label) / len(label)).astype(np.float32)
        g = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * p["out"]
        by_weight = np.einsum("nk,tnk->tn", to_pooled, states)
        by_look = weight * (by_weight - (weight * by_weight).sum(axis=0))
        g["look"] = np.einsum("tn,tnk->k", by_look, states)
        by_state = weight[:, :, None] * to_pooled + by_look[:, :, None] * p["look"]
        by_input = np.zeros_like(x)
        for d, order in (("f", range(steps - 1, -1, -1)), ("b", range(steps))):
            own, u, back = slice(0, STATE) if d == "f" else slice(STATE, None), p[f"state_{d}"], 0
            g[f"in_{d}"], g[f"state_{d}"], g[f"bias_{d}"] = np.zeros_like(p[f"in_{d}"]), np.zeros_like(u), np.zeros_like(p[f"bias_{d}"])
            for t in order:
                h, r, z, c, s = kept[d, t]
                dh = by_state[t, :, own] + back
                dc = dh * (1 - z) * (1 - c * c)
                dz, dr = dh * (h - c) * z * (1 - z), dc * s * r * (1 - r)
                dx, ds = np.hstack([dr, dz, dc]), np.hstack([dr, dz, dc * r])
                g[f"in_{d}"] += x[t].T @ dx
                g[f"bias_{d}"] += dx.sum(axis=0)
                g[f"state_{d}"] += h.T @ ds
                by_input[t] += dx @ p[f"in_{d}"].T
                back = dh * z + ds @ u.T
        return g, by_input


class Lexicon:
    """Inputs of words: the word's own vector beside the combined vectors of its n-grams."""

    def __init__(self, names: list[bytes]):
        self.at = {f: k + 1 for k, f in enumerate(names)}  # 0: no vector

    def lookup(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line of each word's own vector, number of its n-grams with vectors, their lines."""
        own, sizes, flat = [], [], []
        for w in words:
            marked = b"<" + w + b">"
            first = self.at.get(marked, 0)
            grams = [k for f in word_features(w) if f != marked and (k := self.at.get(f, 0))]
            own.append(first)
            sizes.append(len(grams))
            flat += sorted(grams)
        return np.array(own, dtype=np.int64), np.array(sizes, dtype=np.int64), np.array(flat, dtype=np.int64)

    def combine(self, own: np.ndarray, sizes: np.ndarray, flat: np.ndarray, table: np.ndarray) -> np.ndarray:
        out = np.zeros((len(own), WORD_WIDTH + GRAM_WIDTH), dtype=np.float32)
        out[:, :WORD_WIDTH] = table[own] * (own > 0)[:, None]
        if len(flat):
            full = sizes > 0
            out[full, WORD_WIDTH:] = np.add.reduceat(table[flat], (np.cumsum(sizes) - sizes)[full], axis=0) / np.sqrt(sizes[full])[:, None]
        return out

    def share_out(self, own: np.ndarray, sizes: np.ndarray, flat: np.ndarray, grad: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Gradient of the table from that of the combined vectors."""
        out = np.zeros_like(table)
        np.add.at(out, own[own > 0], grad[own > 0, :WORD_WIDTH])
        np.add.at(out, flat, np.repeat(grad[:, WORD_WIDTH:] / np.sqrt(np.maximum(sizes, 1))[:, None], sizes, axis=0))
        return out


def windows(n: int) -> list[int]:
    """Where windows of a text with ``n`` words begin; together they cover it."""
    return [*range(0, max(n - WINDOW, 0), STRIDE), max(n - WINDOW, 0)]


def train(rows: list[tuple[int, bytes]], seed: int = 11) -> tuple[Lexicon, Network]:
    """Learn from ``(label, text)`` rows."""
    draw = np.random.default_rng(seed)
    texts = [(y, words) for y, t in rows if (words := split(t))]
    order = draw.permutation(len(texts))
    n_aside = len(texts) // 5
    aside, texts = [texts[k] for k in order[:n_aside]], [texts[k] for k in order[n_aside:]]
    of: dict[bytes, set[bytes]] = {w: word_features(w) for w in {w for _, words in texts for w in words}}
    in_docs = (Counter(), Counter())
    for y, words in texts:
        in_docs[y].update(set().union(*(of[w] for w in set(words))))
    n = [sum(y == k for y, _ in texts) for k in (0, 1)]
    common = [f for f in in_docs[0] | in_docs[1] if in_docs[0][f] + in_docs[1][f] > 2]
    odds = {f: np.log((in_docs[1][f] + 0.5) / (n[1] + 1)) - np.log((in_docs[0][f] + 0.5) / (n[0] + 1)) for f in common}
    telling = sorted(odds, key=lambda f: (-abs(odds[f]) * (in_docs[0][f] + in_docs[1][f]) ** 0.5, f))[:MOST_FEATURES]
    lexicon, network = Lexicon(telling), Network(len(telling), seed)
    proof = {f: odds[f] * in_docs[1][f] ** 0.5 for f in telling if odds[f] > 0}
    weigh = {w: max((proof.get(f, 0) for f in fs), default=0) for w, fs in of.items()}
    toxic, clean, rest = [], [], []
    for y, words in texts:
        cuts = [words[s : s + WINDOW] for s in windows(len(words))]
        if y:
            strength = [sum(sorted((weigh[w] for w in c), reverse=True)[:3]) for c in cuts]
            best = np.argsort(strength, kind="stable")[::-1][:3]
            toxic += [(1, cuts[k]) for k in best if strength[k] >= 0.6 * strength[best[0]]]
        else:
            clean += [(0, cuts[k]) for k in draw.permutation(len(cuts))[:3]]
            rest += cuts
    moments: dict[str, list] = {}
    learn(network, lexicon, toxic + clean, moments, draw)
    for _ in range(2 if toxic and clean else 0):
        scores = Scorer(lexicon, network).scores([b" ".join(w) for w in rest])
        clean += [(0, rest[k]) for k in np.argsort(-scores, kind="stable")[: len(toxic)]]
        learn(network, lexicon, toxic + clean, moments, draw)
    if aside:
        scores = Scorer(lexicon, network).scores([b" ".join(words) for _, words in aside])
        network.p["out_bias"] -= threshold(np.log(scores / (1 - scores)), np.array([y for y, _ in aside]))
    return lexicon, network


def threshold(scores: np.ndarray, label: np.ndarray) -> float:
    """Where errors are fewest, in the middle of that stretch; a false alarm counts as two
    misses per row, for clean texts are the many."""
    edges = np.concatenate([[scores.min() - 1], np.sort(scores), [scores.max() + 1]])
    middles = (edges[1:] + edges[:-1]) / 2
    cost = [(scores[label == 1] < m).mean() + 2 * (scores[label == 0] >= m).mean() if 0 < label.sum() < len(label) else abs(m) for m in middles]
    return float(np.mean(middles[np.array(cost) == min(cost)]))


def learn(network: Network, lexicon: Lexicon, examples: list[tuple[int, list[bytes]]], moments: dict, draw: np.random.Generator) -> None:
    """Some epochs of Adam over labelled windows."""
    p, words = network.p, sorted({w for _, ws in examples for w in ws})
    place = {w: k for k, w in enumerate(words)}
    all_at, all_real = _padded([[place[w] for w in ws] for _, ws in examples])
    own, sizes, flat = lexicon.lookup(words)
    begins, labels = np.cumsum(sizes) - sizes, np.array([y for y, _ in examples], dtype=np.float32)
    for _ in range(EPOCHS):
        order = draw.permutation(len(examples))
        for batch in (order[k : k + BATCH] for k in range(0, len(order), BATCH)):
            used, at = np.unique(all_at[:, batch], return_inverse=True)
            at, real, n = at.reshape(WINDOW, len(batch)), all_real[:, batch], sizes[used]
            grams = flat[np.repeat(begins[used] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            found = own[used], n, grams
            x = lexicon.combine(*found, p["features"])[at] * real[:, :, None]
            g, by_input = network.gradients(x, real, labels[batch])
            by_word = np.zeros((len(used), x.shape[2]), dtype=np.float32)
            np.add.at(by_word, at[real], by_input[real])
            g["features"] = lexicon.share_out(*found, by_word, p["features"])
            for name, grad in g.items():
                m = moments.setdefault(name, [np.zeros_like(p[name]), np.zeros_like(p[name]), 0])
                m[0] = 0.9 * m[0] + 0.1 * grad
                m[1] = 0.999 * m[1] + 0.001 * grad * grad
                m[2] += 1
                p[name] -= (RATE * (m[0] / (1 - 0.9 ** m[2])) / (np.sqrt(m[1] / (1 - 0.999 ** m[2])) + 1e-8)).astype(np.float32)


def _padded(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers by (time, window), and which of them are words."""
    at, real = np.zeros((WINDOW, len(rows)), dtype=np.int64), np.zeros((WINDOW, len(rows)), dtype=bool)
    for k, row in enumerate(rows):
        at[: len(row), k], real[: len(row), k] = row, True
    return at, real


class Scorer:
    """Scores whole texts, keeping the network's inputs for words it has met."""

    def __init__(self, lexicon: Lexicon, network: Network):
        self.lexicon, self.network = lexicon, network
        self.forget()

    def forget(self) -> None:
        self.place: dict[bytes, int] = {}
        self.table = {d: self.network.p[f"bias_{d}"][None] for d in "fb"}  # line 0 is padding

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Each text's worst window, as a probability."""
        words = [split(t) for t in texts]
        distinct = set(chain.from_iterable(words))
        if len(self.place) + len(distinct) > KEPT_WORDS:
            self.forget()
        new = sorted(distinct - self.place.keys())
        self.place.update(zip(new, range(len(self.place) + 1, len(self.place) + len(new) + 1), strict=True))
        vectors = self.lexicon.combine(*self.lexicon.lookup(new), self.network.p["features"])
        for d in "fb":
            self.table[d] = np.concatenate([self.table[d], vectors @ self.network.p[f"in_{d}"] + self.network.p[f"bias_{d}"]])
        at = np.fromiter(map(self.place.__getitem__, chain.from_iterable(words)), dtype=np.int64)
        at = np.concatenate([at, np.zeros(WINDOW, dtype=np.int64)])
        begins = [windows(len(w)) for w in words]
        ends = np.cumsum([len(w) for w in words])
        first = np.cumsum([0] + [len(b) for b in begins])
        starts = np.concatenate([np.array(b) + end - len(w) for b, end, w in zip(begins, ends, words, strict=True)])
        until = np.repeat(ends, np.diff(first))
        out = np.empty(len(starts), dtype=np.float32)
        for k in range(0, len(starts), 2048):
            places = starts[k : k + 2048] + np.arange(WINDOW)[:, None]
            real = places < until[k : k + 2048]
            some = np.where(real, at[places], 0)
            out[k : k + 2048] = self.network.run({d: self.table[d][some] for d in "fb"}, real)
        return sigmoid(np.maximum.reduceat(out, first[:-1]).astype(np.float64))


def score(df: DataFrame, labelled: DataFrame) -> DataFrame:
    """``(doc_id, score)`` of every row of ``df``: how likely its text has label 1, learned from
    the bounded table ``labelled`` (``label``, ``text``).

    A null or empty text is one empty window.  Without labelled rows the network is untrained
    and scores mean nothing, but are defined.  Rows keep their number; other columns are not
    looked at."""
    rows = sorted((r["label"], r["text"].encode()) for r in labelled.select("label", "text").collect())
    scorer = Scorer(*train(rows))

    def scored(c: dict[str, list]) -> dict[str, list]:
        return {"doc_id": pa.array(c["doc_id"], pa.int64()), "score": scorer.scores([t or b"" for t in c["text"]])}

    return map_rows(df.selectExpr("cast(doc_id as long) doc_id", "text"), scored, "doc_id long, score double")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the labels is held out for evaluation."""
    scored = score(documents(spark, root), sample(spark, root, "toxic", FOLDS, KEPT_BACK, MOST_ROWS))
    return scored.select("doc_id", held_out(FOLDS, KEPT_BACK).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
