"""Similar documents, vector codes and spelling variants against brute force, on small invented
rows with nulls, empty texts, repeated rows and a column whose name clashes with a result's."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from praxisgrid.llm import shingle_join, spelling, vector_codes

SCHEMA = "doc_id long, text string, component_id string"


def invented() -> list[tuple]:
    """Texts of unrelated words, and three groups of copies with more and more words replaced."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghé", k=draw.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(60)]
    for size in (30, 80, 150):
        base = draw.choices(words, k=size)
        for k in range(60):
            copy = list(base)
            for at in draw.sample(range(size), k % 6):
                copy[at] = draw.choice(words)
            texts.append(" ".join(copy[: size - k % 3]).upper() if k % 7 == 0 else " ".join(copy))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return [*rows, (900, None, None), (901, "", None), (902, " \n", None), (903, "two words", None), (904, "two  Words", None), rows[70], rows[71], (None, texts[72], None)]


def lowered(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def sets_of(rows: list[tuple]) -> list[frozenset]:
    words = [lowered(t or "").split() for _, t, _ in rows]
    return [frozenset(tuple(w[i : i + 4]) for i in range(max(len(w) - 3, min(len(w), 1)))) for w in words]


@pytest.mark.parametrize("block", [shingle_join.BLOCK, 7])  # groups in one task, or dealt to many
def test_similar_documents(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rows = invented()
    sets, group = sets_of(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((r[0] for r, x in zip(rows, group, strict=True) if x == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group, strict=True))
    got = shingle_join.similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert Counter(map(tuple, got.collect())) == want
    assert len(set(first.values())) < len(rows) - 50


def test_no_documents(spark):
    assert shingle_join.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trees_lose_no_pair():
    """Walking two forests gives every pair that the sets' sizes and bits allow."""
    draw = np.random.default_rng(5)
    found = [np.unique(draw.integers(0, 1 << 63, draw.integers(5, 60), dtype=np.uint64)) for _ in range(12)]
    sets = [np.unique(np.append(f[draw.integers(0, 3) :], draw.integers(0, 1 << 63, draw.integers(0, 3), dtype=np.uint64))) for f in found for _ in range(15)]
    order = sorted(range(len(sets)), key=lambda i: (i % 3, len(sets[i])))
    size = np.array([len(sets[i]) for i in order])
    bits = np.frombuffer(b"".join(shingle_join.signature(sets[i]) for i in order), dtype=np.uint64).reshape(len(order), -1)
    trees = shingle_join.grow(np.array([i % 3 for i in order]), {"size": size, "reach": size, "bits": bits, "component": np.arange(len(order))})
    met = {(order[a], order[b]) for i, j in shingle_join.walk(trees, trees) for a, b in zip(i, j, strict=True)}
    alike = {(a, b) for a in order for b in order if a != b and a % 3 == b % 3 and 185 * len(np.intersect1d(sets[a], sets[b])) >= 85 * (len(sets[a]) + len(sets[b]))}
    assert alike and alike <= met
    assert len(met) < len(order) ** 2 / 6


def test_vector_codes(spark):
    draw = np.random.default_rng(2)
    vectors = np.round(draw.normal(size=(30, 32))[draw.integers(0, 30, 700)] + draw.normal(size=(700, 32)) / 8, 2).astype(np.float32)
    vectors[5:9] = vectors[4]
    rows = [(1000 - i, v.tolist(), int(i % 4) if i % 4 else None, "x") for i, v in enumerate(vectors)]
    odd = [(2000, None, 1, None), (2001, [None, *rows[0][1][1:]], 1, None), (2002, [float("nan")] * 32, 1, None), (2003, [float("inf")] * 32, 1, None)]
    schema = "vec_id long, embedding array<float>, label int, code string"
    coded, books = vector_codes.encode_vectors(spark.createDataFrame(rows + odd + rows[:1], schema).repartition(3))
    got = Counter((r.vec_id, r.label, tuple(r.code), r.error) for r in coded.collect())

    kept = sorted(rows + rows[:1], key=lambda r: (r[0], r[1]))
    steps = np.floor(256 * np.array([r[1] for r in kept])).astype(int).reshape(len(kept), 16, 2)
    own = steps[:64].transpose(1, 0, 2).copy()
    nearest = lambda: np.array([((steps[:, p, None] - own[p]) ** 2).sum(axis=2).argmin(axis=1) for p in range(16)])
    for _ in range(2):
        for p, codes in enumerate(nearest()):
            for e in set(codes.tolist()):
                own[p, e] = steps[codes == e, p].sum(axis=0) // (codes == e).sum()
    codes = nearest()
    error = sum(((steps[:, p] - own[p][codes[p]]) ** 2).sum(axis=1) for p in range(16))
    assert all((a == b).all() for a, b in zip(books, own, strict=True))
    assert got == Counter((r[0], r[2], tuple(codes[:, i].tolist()), int(error[i])) for i, r in enumerate(kept))
    none, books = vector_codes.encode_vectors(spark.createDataFrame(odd, schema))
    assert none.count() == 0 and books == []


def test_cover_tree_laws():
    """Children cover their parent's points within half its reach and lie farther apart."""
    points = np.random.default_rng(1).integers(-60, 60, (3000, 3))
    levels = vector_codes.cover_tree(points)
    reach = levels[0]["radius"][0]
    for up, down in zip(levels, levels[1:], strict=False):
        reach /= 2
        assert (down["radius"] <= reach).all()
        for begin, end in up["children"]:
            centres = points[down["centre"][begin:end]]
            away = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2))
            assert (away[~np.eye(len(centres), dtype=bool)] > reach).all()
    book = points[:20]
    assert (vector_codes.nearest(levels, points, book) == vector_codes.squares(points, book).argmin(axis=1)).all()
    whole = sum(int(level["size"][found].sum()) for level, found, _ in vector_codes.spread(levels, points, book) if level)
    assert whole > len(points) / 4


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_words_one_edit_apart(spark):
    draw = random.Random(6)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 9))) for _ in range(500)}
    got = [tuple(r) for r in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and edits(a, b) == 1}


def test_spelling_forms(spark):
    counts = {"kingdom": 500, "kingdon": 60, "kingdn": 7, "kindom": 100, "kindon": 5, "lonely": 9, "castle": 30, "cattle": 30, "caszle": 6}
    got = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in spelling.spelling_forms(spark.createDataFrame(counts.items(), "word string, n long")).collect()}
    assert got["kingdn"] == ("kingdon", "kingdom", 1, 60)
    assert got["kindom"] == ("kingdom", "kingdom", 2, 500)
    assert got["lonely"] == (None, "lonely", 0, None)
    assert got["caszle"] == ("castle", "castle", 1, 30)
    assert got["castle"] == (None, "castle", 2, None)
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_word_counts(spark):
    draw = random.Random(9)
    words = ["".join(draw.choices("abcÉé", k=draw.randint(1, 7))) for _ in range(200)]
    rows = [(i, " 1-".join(draw.choices(words, k=50)).upper() if i % 2 else "_".join(draw.choices(words, k=50)), None) for i in range(60)] + [(99, None, None), (None, "no id", None)]
    want: Counter = Counter()
    for i, text, _ in rows:
        runs = "".join(c if c.isalpha() and c <= "ÿ" else " " for c in lowered(text or "")).split()
        for run in runs:
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            want[run if h % 199 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    assert {r.word: r.n for r in spelling.word_counts(spark.createDataFrame(rows, SCHEMA)).collect()} == want


def test_folds_rule_out_no_link():
    draw = np.random.default_rng(3)
    for size in (1, 40, 3000, 90_000):  # the largest has more shingles than there are folds
        pool = np.unique(draw.integers(0, 1 << 63, 2 * size, dtype=np.uint64))
        for share in (0.1, 0.9):
            a, b = (np.sort(draw.permutation(pool)[: int(len(pool) * share) or 1]) for _ in range(2))
            folds = [shingle_join.numbered(shingle_join.folded(x)) for x in (a, b)]
            assert [len(np.unique(x)) for x in folds] == [len(a), len(b)]
            assert len(np.intersect1d(*folds)) >= len(np.intersect1d(a, b))
