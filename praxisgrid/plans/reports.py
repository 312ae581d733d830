"""Operational reports over the capture store: volumes, sizes, failures, latency, hot URLs,
crawl progress and re-crawl changes.

Every report is one aggregation plan.  Per-page facts are first reduced to narrow
columns (a length, a hash, a key), then copies of a page are removed on those columns,
so the HTML itself is never shuffled.  Aggregations use partial (map-side) aggregation;
percentiles and distinct counts use mergeable sketches instead of sorts.

Each job takes ``(spark, root)`` where ``root`` holds the ``<table>.parquet`` files.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named after the
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.urls import canonical_url, canonical_url_sql, request_key_sql
from ..operators.requests import distinct_pages, first_by, successful, with_request_key
from ..sources.tables import captures, crawl_requests, is_ok, meta_field

KEY_SQL = request_key_sql()


def delay_seconds(start: str, end: str):
    """Seconds from ``start`` to ``end`` (zone-free timestamps), fractional."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(1_000_000.0)


# ---- hot URLs -----------------------------------------------------------------------------------


def top_captured_urls(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` canonical URLs with the most distinct captures and their share of all.

    Top-k is ``orderBy().limit()``, which Spark plans as a per-partition top-k plus one
    small merge; the total comes from the same per-URL counts as a scalar subquery."""
    per_url = (
        captures(spark, root)
        .select("page_id", canonical_url("url").alias("url"))
        .groupBy("url")
        .agg(F.count_distinct("page_id").alias("captures"))
    )
    total = per_url.select(F.sum("captures")).scalar()
    top = per_url.orderBy(F.desc("captures"), F.asc("url")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("captures"), F.asc("url"))).cast("int").alias("rank"),
        "url",
        "captures",
        (F.col("captures") / total).alias("share"),
    )


TOP_CAPTURED_URLS_SQL = f"""
with p as (select distinct page_id, {canonical_url_sql('url')} as url from captures),
u as (select url, count(distinct page_id) as captures from p group by url),
t as (select sum(captures) as total from u)
select cast(row_number() over (order by captures desc, url asc) as integer) as rank, url, captures,
       captures / total as share
from u, t order by captures desc, url asc limit 10
"""


# ---- sizes ------------------------------------------------------------------------------------


def _page_sizes(spark: SparkSession, root: str) -> DataFrame:
    ok = captures(spark, root).filter(is_ok() & F.col("html").isNotNull())
    return distinct_pages(ok.select("page_id", "site", "kind", F.length("html").cast("bigint").alias("size")), "site", "kind", "size")


def page_size_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Pages and body sizes (characters) per site and page kind."""
    return _page_sizes(spark, root).groupBy("site", "kind").agg(
        F.count(F.lit(1)).alias("pages"),
        F.avg("size").alias("avg_chars"),
        F.max("size").alias("max_chars"),
        F.sum("size").alias("total_chars"),
    )


PAGE_SIZE_BY_SITE_SQL = """
with p as (select distinct page_id, site, kind, length(html) as size from captures
           where status between 200 and 299 and html is not null)
select site, kind, count(*) as pages, avg(size) as avg_chars, max(size) as max_chars, sum(size) as total_chars
from p group by site, kind
"""


def html_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 page length per site from a mergeable quantile sketch
    (``percentile_approx``, rank error about ``1 / accuracy``); the page count is exact."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (
        _page_sizes(spark, root)
        .groupBy("site")
        .agg(F.count(F.lit(1)).alias("pages"), q.alias("q"))
        .select("site", "pages", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_distinct_detail_pages(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct served detail requests per site."""
    ok = successful(captures(spark, root)).filter(F.col("kind") == "detail")
    return with_request_key(ok.select("site", "method", "url", "body")).groupBy("site").agg(
        F.approx_count_distinct("request_key", rsd).alias("distinct_details")
    )


# ---- failures and latency -----------------------------------------------------------------------


def fetch_errors_by_site_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct captures per site, fetch day and outcome."""
    s = F.col("status")
    blank = F.col("html").isNull() | F.col("html").rlike(r"(?U)^\s*$")
    outcome = (
        F.when(s.between(200, 299) & ~blank, "ok")
        .when(s.between(200, 299), "empty")
        .when(s.between(400, 499), "client_error")
        .when(s.between(500, 599), "server_error")
        .otherwise("other")
    )
    pages = distinct_pages(
        captures(spark, root).select(
            "page_id", "site", F.to_date("fetched_at").alias("day"), outcome.alias("outcome")
        ),
        "site",
        "day",
        "outcome",
    )
    return pages.groupBy("site", "day", "outcome").agg(F.count(F.lit(1)).alias("pages"))


FETCH_ERRORS_BY_SITE_DAY_SQL = """
with p as (select distinct page_id, site, cast(fetched_at as date) as day,
  case when status between 200 and 299 and html is not null and not regexp_full_match(html, '\\s*') then 'ok'
       when status between 200 and 299 then 'empty'
       when status between 400 and 499 then 'client_error'
       when status between 500 and 599 then 'server_error' else 'other' end as outcome from captures)
select site, day, outcome, count(*) as pages from p group by site, day, outcome
"""


def late_arrivals_by_site(spark: SparkSession, root: str, late_after_s: float = 3600.0) -> DataFrame:
    """How late captures reach the store: counts, the worst delay and the late share."""
    pages = distinct_pages(
        captures(spark, root).select("page_id", "site", delay_seconds("fetched_at", "received_at").alias("delay")),
        "site",
        "delay",
    )
    late = F.col("delay") > late_after_s
    return (
        pages.groupBy("site")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count(F.when(late, 1)).alias("late_pages"),
            F.max("delay").alias("max_delay_s"),
        )
        .withColumn("late_share", F.col("late_pages") / F.col("pages"))
    )


LATE_ARRIVALS_BY_SITE_SQL = """
with p as (select distinct page_id, site,
  date_diff('microsecond', fetched_at, received_at) / 1000000.0 as delay from captures)
select site, count(*) as pages, count(*) filter (where delay > 3600) as late_pages,
       max(delay) as max_delay_s, (count(*) filter (where delay > 3600)) / count(*) as late_share
from p group by site
"""


# ---- crawl state --------------------------------------------------------------------------------


def crawl_progress_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per site and kind, split into served, failed and pending.

    Both sides are reduced to one row per request_key before the join (partial
    aggregation), so a hot key costs one row, not all its captures."""
    req = (
        with_request_key(crawl_requests(spark, root))
        .groupBy("request_key")
        .agg(first_by(["issued_at", "request_id"], "site", "kind").alias("r"))
        .select("request_key", "r.site", "r.kind")
    )
    cap = (
        with_request_key(captures(spark, root).select("method", "url", "body", "status"))
        .groupBy("request_key")
        .agg(F.max(is_ok()).alias("any_ok"))
    )
    state = F.when(F.col("any_ok"), "served").when(F.col("any_ok").isNotNull(), "failed").otherwise("pending")
    joined = req.join(cap, "request_key", "left").select("site", "kind", state.alias("state"))
    return joined.groupBy("site", "kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("state") == "served", 1)).alias("served"),
        F.count(F.when(F.col("state") == "failed", 1)).alias("failed"),
        F.count(F.when(F.col("state") == "pending", 1)).alias("pending"),
    )


CRAWL_PROGRESS_BY_SITE_SQL = f"""
with r as (select {KEY_SQL} as k, site, kind, issued_at, request_id from crawl_requests),
f as (select k, arg_min(site, (issued_at, request_id)) as site, arg_min(kind, (issued_at, request_id)) as kind
      from r group by k),
c as (select {KEY_SQL} as k, bool_or(status between 200 and 299) as any_ok from captures group by 1),
s as (select site, kind, case when any_ok then 'served' when any_ok is not null then 'failed' else 'pending' end as st
      from f left join c using (k))
select site, kind, count(*) as requests, count(*) filter (where st = 'served') as served,
       count(*) filter (where st = 'failed') as failed, count(*) filter (where st = 'pending') as pending
from s group by site, kind
"""


def brandenburg_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per Brandenburg search session (its view-state token): facet, pages and
    detail panels fetched, successes and time span."""
    raw = F.regexp_extract(F.col("body"), r"(?:^|&)javax\.faces\.ViewState=([^&]*)", 1)
    session = F.when(F.col("body").rlike(r"(?:^|&)javax\.faces\.ViewState="), F.try_url_decode(raw))
    pages = distinct_pages(
        captures(spark, root)
        .filter(F.col("site") == "brandenburg")
        .select(
            "page_id",
            session.alias("session"),
            meta_field("facet").alias("facet"),
            "kind",
            is_ok().alias("ok"),
            "fetched_at",
        ),
        "session",
        "facet",
        "kind",
        "ok",
        "fetched_at",
    ).filter(F.col("session").isNotNull())
    return pages.groupBy("session").agg(
        F.min_by("facet", F.struct("fetched_at", "page_id")).alias("facet"),
        F.count(F.when(F.col("kind") == "list", 1)).alias("list_pages"),
        F.count(F.when(F.col("kind") == "detail", 1)).alias("detail_pages"),
        F.count(F.when(F.col("ok"), 1)).alias("ok_pages"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


BRANDENBURG_SESSIONS_SQL = r"""
with p as (select distinct page_id,
             url_decode(replace(regexp_extract(body, '(?:^|&)javax\.faces\.ViewState=([^&]*)', 1), '+', '%20')) as session,
             json_extract_string(meta, '$.facet') as facet, kind, status, fetched_at
           from captures
           where site = 'brandenburg' and regexp_matches(body, '(?:^|&)javax\.faces\.ViewState='))
select session, arg_min(facet, (fetched_at, page_id)) as facet,
       count(*) filter (where kind = 'list') as list_pages, count(*) filter (where kind = 'detail') as detail_pages,
       count(*) filter (where status between 200 and 299) as ok_pages,
       min(fetched_at) as first_fetched, max(fetched_at) as last_fetched
from p group by session
"""


def recrawl_changes(spark: SparkSession, root: str) -> DataFrame:
    """Detail requests fetched more than once, and whether the page content changed.

    Content is compared by SHA-256 of the HTML plus its length, computed where the page
    is read, so only the digest is shuffled."""
    ok = successful(captures(spark, root)).filter(F.col("kind") == "detail")
    pages = distinct_pages(
        with_request_key(ok).select(
            "page_id",
            "request_key",
            "site",
            "fetched_at",
            F.concat(F.sha2("html", 256), F.lit(":"), F.length("html").cast("string")).alias("digest"),
        ),
        "request_key",
        "site",
        "fetched_at",
        "digest",
    )
    return (
        pages.groupBy("request_key")
        .agg(
            F.min_by("site", "page_id").alias("site"),
            F.count(F.lit(1)).alias("captures"),
            F.count_distinct("digest").alias("versions"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
        .filter(F.col("captures") >= 2)
        .select(
            "request_key",
            "site",
            "captures",
            "versions",
            (F.col("versions") > 1).alias("changed"),
            "first_fetched",
            "last_fetched",
        )
    )


RECRAWL_CHANGES_SQL = f"""
with p as (select distinct page_id, {KEY_SQL} as request_key, site, fetched_at, html from captures
           where kind = 'detail' and status between 200 and 299 and html is not null and length(html) > 0)
select request_key, min(site) as site, count(*) as captures, count(distinct html) as versions,
       count(distinct html) > 1 as changed, min(fetched_at) as first_fetched, max(fetched_at) as last_fetched
from p group by request_key having count(*) >= 2
"""
