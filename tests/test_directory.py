"""Directory tables, their CSV files, physician matching and crawl graphs on small invented
rows (all names, numbers and addresses here are made up)."""

from __future__ import annotations

import csv
import tracemalloc
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from praxisgrid.operators import graph, similarity, sites

SPECIALTIES = ["site", "PhysicianPrimaryID", "SpecialtyName"]


def specialties(spark, *rows):
    return spark.createDataFrame(list(rows), "site string, PhysicianPrimaryID string, SpecialtyName string")


def test_hops_lead_over_shared_keys(spark):
    starts = spark.createDataFrame([(1,)], "node long")
    links = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (9, "c")], "src long, key string")
    served = spark.createDataFrame([("a", 2), ("a", 3), ("b", 4), ("b", 1), ("c", 8)], "key string, dst long")
    assert {(r.node, r.hops) for r in graph.hop_counts(starts, links, served, 5).collect()} == {(1, 0), (2, 1), (3, 1), (4, 2)}
    assert {r.node for r in graph.hop_counts(starts, links, served, 1).collect()} == {1, 2, 3}


def test_pages_with_a_common_frame_are_no_candidates(spark):
    frame = " ".join(f"frame{i}" for i in range(200))
    texts = [(n, "x", f"{frame} " + " ".join(f"p{n}w{i}" for i in range(120))) for n in range(60)]
    texts.append((60, "x", texts[0][2] + " end"))
    pages = spark.createDataFrame(texts, "page_id long, site string, text string")
    sets = pages.select("page_id", "site", similarity.shingle_set(F.col("text")).alias("sh"))
    assert [(r.page_a, r.page_b) for r in similarity._candidate_pairs(sets).collect()] == [(0, 60)]


def test_rows_are_sorted_once_to_drop_copies(spark):
    """Before the shuffle, sorting would cost as much again and find hardly any copy."""
    rows = spark.createDataFrame([(1, 0, "a"), (1, 0, "a"), (1, 1, "b")], "page_id long, record_pos int, name string")
    once = sites.one_per_record(rows)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
    assert sorted(map(tuple, once.collect())) == [(1, 0, "a"), (1, 1, "b")]


def test_long_pages_take_no_more_memory_to_hash():
    shingles = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, size=5000, dtype=np.int64)
    tracemalloc.start()
    with np.errstate(over="ignore"):
        keys = similarity.band_keys(shingles)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        least = (np.multiply.outer(similarity._A, shingles.view(np.uint64)) + similarity._C[:, None]).min(axis=1)
        whole = np.zeros(similarity.BANDS, dtype=np.uint64)
        for value in least.reshape(similarity.BANDS, similarity.ROWS).T:
            whole = whole * np.uint64(1099511628211) + value
    assert keys == whole.view(np.int64).tolist()
    assert peak < 10_000_000
