"""Jobs over the sample tables checked against brute-force Python versions, plus laws
(restart, idempotent merge, one-site rewrite)."""

from __future__ import annotations

import csv
import io
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from praxisgrid.functions.urls import request_key_sql
from praxisgrid.plans import  extraction, similarity, snapshots
from praxisgrid.streaming import jobs

from .conftest import rows_of, sql_rows


def _canon_key(duck):
    return request_key_sql()


def _shingles(text):
    toks = text.split()
    return {" ".join(toks[i:i + 5]) for i in range(len(toks) - 4)}


def test_near_duplicates_brute_force(spark, duck, data_root):
    rows = duck.sql(
        "select page_id, site, url, html from captures where kind = 'detail' and status between 200 and 299 "
        "and html is not null and length(html) > 0"
    ).fetchall()
    first = {}
    for pid, site, url, html in rows:
        if url not in first or pid < first[url][0]:
            first[url] = (pid, site, html)
    pages = [(pid, site, url, _shingles(html)) for url, (pid, site, html) in first.items()]
    must, allowed = set(), set()
    by_site = defaultdict(list)
    for p in pages:
        if p[3]:
            by_site[p[1]].append(p)
    for group in by_site.values():
        group.sort()
        for i, a in enumerate(group):
            for b in group[i + 1:]:
                j = len(a[3] & b[3]) / len(a[3] | b[3])
                if j >= 0.95:
                    must.add((a[0], b[0]))
                if j >= 0.85:
                    allowed.add((a[0], b[0]))
    got = {(r.page_a, r.page_b) for r in similarity.near_duplicate_detail_pages(spark, data_root).collect()}
    assert must <= got <= allowed


def test_assign_record_ids_law(spark, data_root):
    rows = extraction.assign_record_ids(spark, data_root).collect()
    by_site = defaultdict(list)
    for r in rows:
        by_site[r.site].append((r.page_id, r.generated_id))
    for items in by_site.values():
        items.sort()
        assert [g for _, g in items] == list(range(1, len(items) + 1))


def test_snapshot_merge_is_idempotent_and_split_free(spark, duck, data_root, tmp_path):
    from praxisgrid.sources.tables import captures

    rows = snapshots.detail_rows(captures(spark, data_root))
    cut = rows.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    path = lambda k: str(tmp_path / str(k))
    whole = snapshots.merge_pages(rows, path(1))
    once = rows_of(whole)
    assert once == sql_rows(duck, snapshots.LATEST_DETAIL_SNAPSHOT_SQL, whole.columns)
    assert rows_of(snapshots.merge_pages(rows, path(2), path(1))) == once
    snapshots.merge_pages(rows.filter(F.col("fetched_at") > cut), path(3))
    assert rows_of(snapshots.merge_pages(rows.filter(F.col("fetched_at") <= cut), path(4), path(3))) == once


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.stream_capture_dedup, jobs.FIRST_CAPTURE_PER_REQUEST_SQL),
        (jobs.stream_pages_per_hour, jobs.PAGES_PER_HOUR_SQL),
        (jobs.stream_crawl_sessions, jobs.CRAWL_SESSIONS_SQL),
        (jobs.stream_pending_requests, jobs.PENDING_REQUESTS_SQL),
        (jobs.stream_late_rows, jobs.LATE_ROWS_SQL),
        (jobs.stream_latest_snapshot, snapshots.LATEST_DETAIL_SNAPSHOT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_stream_matches_sql_and_survives_restart(spark, duck, data_root, job, sql):
    base = tempfile.mkdtemp(prefix="stream-")
    first = job(spark, data_root, base=base)
    want = sql_rows(duck, sql, first.columns)
    assert rows_of(first) == want
    again = job(spark, data_root, base=base)
    assert rows_of(again) == want


@pytest.fixture
def in_three_batches(spark, data_root, tmp_path):
    """Runs a job over captures that arrive in three files, with a restart after the second."""
    cap = spark.read.parquet(f"{data_root}/captures.parquet")
    order = sorted(r[0] for r in cap.select("received_at").distinct().collect())
    lower, upper = order[len(order) // 3], order[2 * len(order) // 3]
    at = F.col("received_at")
    parts = [cap.filter(at < lower), cap.filter((at >= lower) & (at < upper)), cap.filter(at >= upper)]
    spark.read.parquet(f"{data_root}/crawl_requests.parquet").write.parquet(f"{tmp_path}/crawl_requests.parquet")

    def run(job):
        for k, part in enumerate(parts):
            part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/captures.parquet")
            if k:
                result = job(spark, str(tmp_path), base=str(tmp_path / "run"))
        return result

    spark.conf.set(jobs.FILES_PER_TRIGGER, "1")
    yield run
    spark.conf.unset(jobs.FILES_PER_TRIGGER)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.stream_capture_dedup, jobs.FIRST_CAPTURE_PER_REQUEST_SQL),
        (jobs.stream_pages_per_hour, jobs.PAGES_PER_HOUR_SQL),
        (jobs.stream_crawl_sessions, jobs.CRAWL_SESSIONS_SQL),
        (jobs.stream_pending_requests, jobs.PENDING_REQUESTS_SQL),
        (jobs.stream_latest_snapshot, snapshots.LATEST_DETAIL_SNAPSHOT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_stream_over_batches_and_a_restart(duck, in_three_batches, job, sql):
    result = in_three_batches(job)
    assert rows_of(result) == sql_rows(duck, sql, result.columns)


def test_requests_that_share_a_group_are_told_apart(duck, in_three_batches, monkeypatch):
    monkeypatch.setattr(jobs, "REQUEST_GROUPS", 3)
    result = in_three_batches(jobs.stream_capture_dedup)
    assert rows_of(result) == sql_rows(duck, jobs.FIRST_CAPTURE_PER_REQUEST_SQL, result.columns)


def test_requests_are_forgotten_after_the_horizon(spark, tmp_path):
    """A request fetched again after two months is new, and the state no longer holds the first."""
    fetched = ["2026-01-01 00:00:00", "2026-01-20 00:00:00", "2026-03-25 00:00:00", "2026-03-26 00:00:00", "2026-03-27 00:00:00"]
    urls = ["a", "a", "b", "a", "a"]
    spark.conf.set(jobs.FILES_PER_TRIGGER, "1")
    try:
        for k, (url, at) in enumerate(zip(urls, fetched, strict=True)):
            row = spark.createDataFrame([(k, url, at)], "page_id long, url string, at string")
            row = row.selectExpr("page_id", "'x' site", "'list' kind", "'GET' method", "concat('https://x.example/', url) url", "cast(at as timestamp_ntz) fetched_at", "cast(at as timestamp_ntz) received_at")
            row.coalesce(1).write.mode("append").parquet(f"{tmp_path}/captures.parquet")
            result = jobs.stream_capture_dedup(spark, str(tmp_path), base=str(tmp_path / "run"))
    finally:
        spark.conf.unset(jobs.FILES_PER_TRIGGER)
    assert sorted(r.page_id for r in result.collect()) == [0, 2, 3]


def test_sessions_end_after_more_than_half_an_hour(spark):
    at = ["00:10", "00:29", "00:59", "01:29:00.000001", "01:40"]
    fetched = spark.createDataFrame([(s, f"2026-01-01 {t}") for t in at for s in "ab"], "site string, at string").selectExpr("site", "cast(at as timestamp_ntz) at")
    spans = fetched.groupBy("site", F.window("at", "30 minutes")).agg(F.min("at").alias("first_fetch"), F.max("at").alias("last_fetch"), F.count("at").alias("pages"))
    got = sorted((r.site, str(r.session_start)[11:16], str(r.last_fetch)[11:16], r.pages) for r in jobs.sessions(spans).collect())
    assert got == [(s, *rest) for s in "ab" for rest in (("00:10", "00:59", 3), ("01:29", "01:40", 2))]


def test_length_quantiles_within_rank_error(spark, duck, data_root):
    from praxisgrid.plans import reports

    sizes = defaultdict(list)
    for pid, site, size in duck.sql(
        "select distinct page_id, site, length(html) from captures where status between 200 and 299 and html is not null"
    ).fetchall():
        sizes[site].append(size)
    for r in reports.html_length_quantiles(spark, data_root).collect():
        values = sorted(sizes[r.site])
        n = len(values)
        assert r.pages == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


def test_distinct_detail_estimate_within_five_percent(spark, duck, data_root):
    from praxisgrid.plans import reports

    exact = dict(
        duck.sql(
            f"select site, count(distinct {request_key_sql()}) from captures where kind = 'detail' "
            "and status between 200 and 299 and html is not null and length(html) > 0 group by site"
        ).fetchall()
    )
    got = {r.site: r.distinct_details for r in reports.approx_distinct_detail_pages(spark, data_root).collect()}
    assert set(got) == set(exact)
    for site, n in exact.items():
        assert abs(got[site] - n) <= 0.05 * n
