"""The corpus operators against brute force, on small invented documents with odd rows: nulls,
empty texts, repeated rows and a column whose name clashes with a result's."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from praxisgrid.llm import bpe, mixing, personal_data, quality_classifier, quality_rules, repeats, sharding, simhash, sketches, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string"


def invented(n: int = 60) -> list[tuple]:
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(n):
        text = " ".join(draw.choices(words, k=draw.randint(1, 200))).capitalize() + ".\n"
        rows.append((i, text, "en", f"s{i % 3}", len(text), "x"))
    shared = " ".join(words[:60])
    rows[5] = (5, rows[5][1] + shared, "en", "s0", 0, None)
    rows[6] = (6, shared + rows[6][1], "en", "s0", 0, None)
    rows += [(100, None, None, None, None, None), (101, "", "en", "s1", 0, None), (102, " \n\t", "en", None, 3, None)]
    return [*rows, rows[7], (103, rows[7][1], "en", "s2", 0, None), (None, "no id here", None, "s1", 10, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_groups(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(invented())
    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if ((a.fingerprint ^ b.fingerprint) & (2**64 - 1)).bit_count() <= 2:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    for g in set(group):
        ids = [r.doc_id for r, x in zip(rows, group, strict=True) if x == g]
        assert {r.component_id for r, x in zip(rows, group, strict=True) if x == g} == {min((i for i in ids if i is not None), default=None)}
    assert simhash.first_of_each_group(docs).count() == len(set(group))
    assert simhash.near_duplicates(empty).count() == 0
    clashing = docs.withColumns({c: F.lit("own") for c in ("k", "kept_text", "kept_id", "own_id", "row")})
    kept = simhash.first_of_each_group(clashing).collect()
    assert len(kept) == len(set(group)) and {(r.k, r.kept_text, r.kept_id, r.own_id, r.row) for r in kept} == {("own",) * 5}


def test_crowded_fingerprints_keep_their_links(spark):
    """More values around one point than are searched pair by pair."""
    near = [1 << a | 1 << b for a in range(40) for b in range(a)] + [(1 << 60) - 1]
    found = simhash.links(spark.createDataFrame([(x,) for x in near], "fingerprint long")).collect()
    assert all((r.src ^ r.dst).bit_count() <= 2 for r in found)
    assert {r.src for r in found} | {r.dst for r in found} == set(near[:-1])


def test_quality_counts(docs, empty):
    for r in quality_rules.judge(docs.filter("doc_id < 60")).collect():
        words = next(x[1] for x in invented() if x[0] == r.doc_id).split()
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        assert r.n_words == len(words)
        assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
    assert quality_rules.judge(docs).count() == len(invented())
    assert quality_rules.good_texts(docs).columns == docs.columns
    assert quality_rules.judge(empty).count() == 0


def test_line_rules(spark):
    """For each rule a line that fails it and one like it that passes."""
    plain = "the cat sat on a mat and looked at us "
    lines = {
        "symbols": ("buy now!! cheap## offer$$ today", "buy it now, cheap offer today!!"),
        "navigation": ("Home > News > Sport > Football", "We went home > and then to sport and football again"),
        "no stops": (plain * 4, plain * 4 + "."),
        "boilerplate": ("All rights reserved.", "All rights are kept by them."),
    }
    rows = [(rule, k, line) for rule, pair in lines.items() for k, line in enumerate(pair)]
    df = spark.createDataFrame(rows, "rule string, k int, line string").withColumn("fault", quality_rules.line_fault(F.col("line"), F.size(quality_rules.words_of(F.col("line")))))
    assert {(r.rule, r.k): r.fault for r in df.collect()} == {(rule, k): None if k else rule for rule in lines for k in (0, 1)}
    word = lambda k: "".join(chr(97 + int(d)) for d in str(k))
    unstopped = "\n".join(" ".join(word(59 * i + k) for k in range(59)) for i in range(4))
    texts = spark.createDataFrame([(1, unstopped), (2, unstopped.replace("\n", ".\n")), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality_rules.judge(texts).collect()} == {1: False, 2: True, 3: False}


def test_sketches(docs, empty):
    rows = sketches.fingerprint_edits(docs).collect()
    assert len(rows) == len(invented())
    texts = {r.text: r.fingerprint for r in rows}
    assert all(texts[r.text] == r.fingerprint and 0 <= r.near_edited <= 1 for r in rows)
    in_order = [x[1] or "" for x in sorted(invented(), key=lambda x: (x[0] is not None, x[0] or 0, x[1] or ""))]
    assert Counter(r.edited for r in rows) == Counter(sketches.spliced(a, b) for a, b in zip(in_order, in_order[1:] + in_order[:1], strict=True))
    assert sketches.fingerprint_edits(empty).count() == 0


def test_mix_near_targets(docs, empty):
    pieces = mixing.pack_and_draw(docs, block=16).collect()
    assert len({r.row_id for r in pieces}) == len(invented())
    taken, target = Counter(), {}
    for r in pieces:
        taken[r.source] += r.n_words if r.slot is not None else 0
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 16 * 4 for s in target)
    slots = [(r.shard, r.slot) for r in pieces if r.slot is not None]
    assert max(s for _, s in slots) < len(slots)
    assert mixing.pack_and_draw(empty).count() == 0


def test_mixed_pieces_are_the_texts_cut_at_block_ends(docs):
    """Against the streams packed anew: pieces of a source in their order, 16 words to a block."""
    pieces = {(r.row_id, r.first_word): r for r in mixing.pack_and_draw(docs, block=16).collect()}
    texts, stream = {}, {}
    for (row, _), r in sorted(pieces.items()):
        texts[row] = texts.get(row, "") + r.text
        if r.n_words:
            at = stream.get(r.source, 0)
            assert r.block == at // 16 == (at + r.n_words - 1) // 16
            assert r.n_words == len(r.text.split())
            stream[r.source] = at + r.n_words
    assert sorted(texts.values()) == sorted(x[1] or "" for x in invented())
    assert all(r.source_size == stream[r.source] for r in pieces.values() if r.n_words)


def test_targets_stop_at_two_passes():
    assert mixing.targets([10, 1000, 1000], [3, 1, 2], 1500) == [20, pytest.approx(1480 / 3), pytest.approx(2960 / 3)]


def test_permutation_is_one():
    for n in (1, 2, 5, 64, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 7)) == list(range(n))


def test_bpe_of_a_batch_without_new_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        own = bpe.WordBpe(f.read())
    first = own.encode_batch(["again and again", ""])
    assert own.encode_batch(["again and again", ""]) == first and own.encode_batch([""]) == [first[1]]


def test_bpe_equals_the_library(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["It's 12% Ünïcödé ΣΑΣ é <|endoftext|>x<|EndOfText|>", "aaaaaaaa 🙂🙂 \x1c 日本語", "", *[x[1] or "" for x in invented()]]
    with open(path, encoding="utf-8") as f:
        own = bpe.WordBpe(f.read())
    for text, ids in zip(odd, own.encode_batch(odd), strict=True):
        assert list(ids) == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == library.decode(list(ids), skip_special_tokens=False)
    assert bpe.encode(docs, path).count() == len(invented())
    assert bpe.encode(empty, path).count() == 0


def test_surrogates(spark, docs, empty):
    # Invented contact data and credentials.
    text = "Frau Anna Muster, a.b@mail.example, +1 (319) 555-5132, 50.81.121.243, 4111111111111111, password=f2f5acd241f026fd29, a.b@mail.example."
    new = personal_data.replace_personal_data(spark.createDataFrame([(1, text), (2, "nothing 2020"), (3, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert not any(x in new[0].text for x in ("Anna", "Muster", "a.b@", "555-5132", "50.81.121.243", "4111111111111111", "f2f5acd"))
    parts = new[0].text.split(", ")
    assert parts[1] == parts[-1][:-1]
    assert new[0].text.startswith("Frau ")
    digits = [int(c) for c in reversed(parts[4])]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert [r.text for r in new[1:]] == ["nothing 2020", None]
    assert personal_data.replace_personal_data(docs).count() == len(invented())
    assert personal_data.replace_personal_data(empty).count() == 0


def test_names_are_replaced_in_the_whole_text(spark):
    """A name given with a title once goes everywhere, into its own script."""
    # Invented names.
    texts = ["Frau Anna Muster came. Muster said hello to Anna. Musterhaus stays.", "Dr. Παπάς and Παπάς"]
    new = [r.text for r in personal_data.replace_personal_data(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), "a key").orderBy("doc_id").collect()]
    first, last = new[0].split(" ")[1:3]
    assert new[0] == f"Frau {first} {last} came. {last} said hello to {first}. Musterhaus stays." and not {"Anna", "Muster"} & {first, last}
    greek = new[1].split(" ")[1]
    assert new[1] == f"Dr. {greek} and {greek}" and greek != "Παπάς" and all("\u0370" <= c <= "\u03ff" for c in greek)


def test_no_surrogate_is_real(spark):
    """Values that no permutation changes, and short formats of which most values are real."""
    # Invented names and credentials.
    short = [f"Dr. {a}{b}" for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"]
    first = [f"Frau {x}" for x in personal_data.FIRST_NAMES[0]]
    values = [*short, *first, "password: ********", "Dr. Παπάς", "+100000", "a@b.co"]
    df = spark.createDataFrame([(i, f"{v} / {v}", "x") for i, v in enumerate(values)], "doc_id long, text string, others string")
    rows = personal_data.replace_personal_data(df).orderBy("doc_id").collect()
    parts = [r.text.split(" / ") for r in rows]
    assert all(a == b for a, b in parts)
    assert len({a for a, _ in parts} | set(values)) == 2 * len(values)
    assert {r.others for r in rows} == {"x"}


def without_repeats(texts: list[tuple]) -> Counter:
    """What brute force leaves of each text: (doc_id, bytes removed, hash of the rest)."""
    often = Counter(t[p : p + 200] for _, t in texts for p in range(len(t) - 199))
    want = Counter()
    for i, t in texts:
        gone = {q for p in range(len(t) - 199) if often[t[p : p + 200]] > 1 for q in range(p, p + 200)}
        want[i, len(gone), hashlib.sha256(bytes(b for q, b in enumerate(t) if q not in gone)).hexdigest()] += 1
    return want


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])  # sorted in buckets, or compared by hashes
def test_repeated_strings(spark, docs, empty, crowd):
    draw = random.Random(8)
    noise = lambda n: "".join(draw.choices("abcdefghij ", k=n))
    passage = noise(600)
    slices = [(i, noise(draw.randint(0, 250)) + passage[(a := draw.randint(0, 400)) : a + draw.randint(150, 450)] + noise(draw.randint(0, 250))) for i in range(80)]
    for df, rows in ((docs, invented()), (spark.createDataFrame(slices, "doc_id long, text string"), slices)):
        got = Counter((r.doc_id, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in repeats.remove_repeats(df, crowd).collect())
        assert got == without_repeats([(x[0], (x[1] or "").encode()) for x in rows])
    assert repeats.remove_repeats(empty, crowd).count() == 0


def test_shards(docs, empty):
    rows = sharding.shuffle_to_shards(docs, 4).collect()
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((x[0], x[1]) for x in invented())
    assert sharding.shuffle_to_shards(empty).count() == 0


def test_exact_draws_for_any_population():
    """Shares of a small population, and the mean of one beyond a billion rows."""
    draw = np.random.default_rng(3)
    got = Counter(sharding._hypergeometric(draw, 7, 5, 6) for _ in range(20_000))
    want = {k: math.comb(7, k) * math.comb(5, 6 - k) / math.comb(12, 6) for k in range(1, 7)}
    assert set(got) <= set(want) and all(abs(got[k] / 20_000 - p) < 0.02 for k, p in want.items())
    large = [sharding._hypergeometric(draw, 3 * 10**11, 10**11, 10**6) for _ in range(400)]
    assert abs(np.mean(large) - 750_000) < 100 and 350 < np.std(large) < 520
    assert [sharding._hypergeometric(draw, *x) for x in ((0, 5, 3), (5, 0, 3), (5, 5, 0), (4, 4, 8))] == [0, 3, 0, 4]
    assert sharding.communication_matrix([2 * 10**9, 10**9], 4, 1).sum(axis=0).tolist() == [750_000_000] * 4


def test_a_small_sample_is_calibrated(spark, empty):
    """Forty invented labelled texts are enough to tell two words apart."""
    draw = random.Random(2)
    text = lambda bad: " ".join(draw.choices(["one", "two", "three", "four"], k=30) + ["dreadful"] * bad)
    rows = [(i % 2, text(i % 2)) for i in range(40)]
    new = spark.createDataFrame([(0, text(0), None), (1, text(1), None), (2, None, None), (3, "", None)], "doc_id long, text string, score string")
    got = {r.doc_id: r.score for r in toxicity.score(new, spark.createDataFrame(rows, "label int, text string")).collect()}
    assert got[1] >= 0.5 > got[0] and got[2] == got[3] < 0.5
    assert toxicity.score(empty, spark.createDataFrame(rows, "label int, text string")).count() == 0


def test_long_words_are_read_to_their_end():
    """Text without spaces is one word; each of its n-grams counts, wherever it stands."""
    text = "".join(chr(0x4E00 + k) + "a" * (k % 3) for k in range(200)).encode()
    for n, found in ((8, toxicity.split(text)), (4, quality_classifier.tokens(text))):
        assert {text[i : i + n] for i in range(len(text) - n + 1)} == {w[i : i + n] for w in found for i in range(len(w) - n + 1)}
        assert max(map(len, found)) <= 64
        assert all(w.decode() for w in found)
    in_full = {g for w in toxicity.split(text) for g in toxicity.word_features(w)}
    assert text[-8:] in in_full


def test_network_gradients():
    draw = np.random.default_rng(0)
    net = toxicity.Network(3)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x, real, label = draw.normal(size=(5, 4, 16)), np.ones((5, 4), dtype=bool), np.array([0, 1, 1, 0])
    real[3:, 2] = False

    def loss() -> float:
        s = toxicity.sigmoid(net.run({d: x @ net.p[f"in_{d}"] + net.p[f"bias_{d}"] for d in "fb"}, real).astype(np.float64))
        return float(-np.mean(label * np.log(s) + (1 - label) * np.log(1 - s)))

    g, _ = net.gradients(x, real, label)
    for name in ("in_f", "state_b", "look", "out"):
        flat = net.p[name].reshape(-1)
        flat[1] += 1e-3
        up = loss()
        flat[1] -= 2e-3
        down = loss()
        flat[1] += 1e-3
        assert (up - down) / 2e-3 == pytest.approx(g[name].reshape(-1)[1], abs=2e-3)
