"""Structured Streaming jobs over the capture (and request) stream.

Every job reads the tables as file streams, keeps its state in the checkpoint folder,
runs until the available input is processed (``availableNow``) and can be restarted
from the same folder.  Each returns its final result as a DataFrame read from its sink.

Lateness allowances of 30 days are longer than the data's span, so no row is dropped
as too late; watermarks still bound state on an endless stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import ship
from ..operators import sites as S
from ..operators.directory import numbered_records
from ..functions.urls import request_key_sql
from ..operators.requests import with_request_key
from ..sources.tables import has_html, is_ok, read_stream
from .sinks import ChangeLog, StreamRun

LATENESS = "30 days"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def instant(col: str) -> Column:
    """A zone-free timestamp read as UTC and typed as an instant, which event-time
    watermarks and windows need; independent of the session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), F.col(col)))


def local(c: Column) -> Column:
    """Back from an instant to the zone-free (UTC) timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(_EPOCH))


# Session setting that bounds micro-batches (files per trigger) for every stream here.
FILES_PER_TRIGGER = "praxisgrid.stream.maxFilesPerTrigger"


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    limit = spark.conf.get(FILES_PER_TRIGGER, None)
    return read_stream(spark, root, name, int(limit) if limit else None)


def _captures(spark: SparkSession, root: str) -> DataFrame:
    return _stream(spark, root, "captures")


def _unique_pages(df: DataFrame) -> DataFrame:
    """Drop repeated rows of a page, adding the event time ``ts``.  Copies are identical,
    so the event time is part of the key and lets the watermark evict old keys."""
    return df.withColumn("ts", instant("fetched_at")).withWatermark("ts", LATENESS).dropDuplicates(["page_id", "ts"])


def _changelog_run(spark, name, base, stream: DataFrame) -> tuple[StreamRun, ChangeLog]:
    run = StreamRun(spark, name, base)
    log = ChangeLog(spark, run.out)
    run.run(stream.writeStream.outputMode("update").foreachBatch(log.write_batch))
    return run, log


# ---- de-duplication --------------------------------------------------------------------------------


FIRST_CAPTURE = "request_key string, page_id bigint, site string, fetched_at timestamp_ntz, received_at timestamp_ntz"
HORIZON_MS = 30 * 24 * 3600 * 1000


# Requests share this many groups, since each call of a Python function has a fixed cost.
REQUEST_GROUPS = 1 << 9


def first_captures(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first capture to arrive of each request of a group that is new within the horizon.

    The state holds the requests and the time of their latest fetch; once the watermark is past the
    horizon after it, a request is forgotten."""
    oldest = state.getCurrentWatermarkMs() - HORIZON_MS
    latest = {k: ms for k, ms in zip(*state.get) if ms > oldest} if state.exists else {}
    if not state.hasTimedOut:
        rows = pd.concat(chunks).sort_values(["received_at", "page_id"])
        first = rows.drop_duplicates("request_key")
        yield first.loc[~first["request_key"].isin(list(latest)), ["request_key", "page_id", "site", "fetched_at", "received_at"]]
        for k, ms in zip(rows["request_key"], rows["event_ms"].tolist()):
            latest[k] = max(latest.get(k, 0), ms)
    if latest:
        state.update((list(latest), list(latest.values())))
        state.setTimeoutTimestamp(max(min(latest.values()) + HORIZON_MS, state.getCurrentWatermarkMs() + 1))
    else:
        state.remove()


def stream_capture_dedup(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """The first capture to arrive for each request key, emitted once.

    Which requests were emitted is keyed state in the checkpoint, so a restart emits nothing again,
    and requests not fetched for 30 days leave it.  The file sink commits each batch once."""
    ship(spark)
    rows = with_request_key(_captures(spark, root)).withColumn("ts", instant("fetched_at")).withWatermark("ts", LATENESS)
    keyed = rows.select("request_key", "page_id", "site", "fetched_at", "received_at", "ts", F.unix_millis("ts").alias("event_ms"))
    keyed = keyed.withColumn("group", F.pmod(F.xxhash64("request_key"), F.lit(REQUEST_GROUPS)))
    known = "requests array<string>, latest_ms array<bigint>"
    emitted = keyed.groupBy("group").applyInPandasWithState(first_captures, FIRST_CAPTURE, known, "append", GroupStateTimeout.EventTimeTimeout)
    run = StreamRun(spark, "capture-dedup", base)
    run.run(emitted.writeStream.format("parquet").option("path", run.out).outputMode("append"))
    return spark.read.schema(FIRST_CAPTURE).parquet(run.out)


# ---- windowed counts ---------------------------------------------------------------------------------


def stream_pages_per_hour(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Distinct pages and successful pages per site and hour of fetch time."""
    pages = _unique_pages(_captures(spark, root).select("page_id", "site", "fetched_at", "status"))
    agg = pages.groupBy("site", F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("pages"), F.count(F.when(is_ok(), 1)).alias("ok_pages")
    ).select("site", local(F.col("w.start")).alias("window_start"), "pages", "ok_pages")
    _, log = _changelog_run(spark, "pages-per-hour", base, agg)
    return log.latest(["site", "window_start"], "site string, window_start timestamp_ntz, pages bigint, ok_pages bigint")


def stream_fetch_error_alerts(spark: SparkSession, root: str, base: str | None = None, min_failures: int = 3) -> DataFrame:
    """Sites and 15-minute spans of fetch time with at least ``min_failures`` failed
    fetches, with the failing statuses."""
    failed = _unique_pages(
        _captures(spark, root).filter(~is_ok()).select("page_id", "site", "fetched_at", "status")
    )
    agg = failed.groupBy("site", F.window("ts", "15 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("failures"), F.collect_set("status").alias("statuses")
    ).select("site", local(F.col("w.start")).alias("window_start"), "failures", "statuses")
    _, log = _changelog_run(spark, "fetch-error-alerts", base, agg)
    latest = log.latest(
        ["site", "window_start"], "site string, window_start timestamp_ntz, failures bigint, statuses array<int>"
    )
    return latest.filter(F.col("failures") >= min_failures).select(
        "site", "window_start", "failures", F.array_sort("statuses").alias("statuses")
    )


GAP = "INTERVAL '30' MINUTE"


def sessions(spans: DataFrame) -> DataFrame:
    """Crawl sessions from the half hours with fetches of each site: a gap of more than 30 minutes
    between the last fetch of one and the first of the next starts a new session."""
    in_time = Window.partitionBy("site").orderBy("first_fetch")  # at most 17,568 rows a year for a site
    opens = F.coalesce(F.col("first_fetch") > F.lag("last_fetch").over(in_time) + F.expr(GAP), F.lit(True))
    numbered = spans.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(in_time))
    totals = numbered.groupBy("site", "session").agg(F.min("first_fetch").alias("session_start"), F.max("last_fetch").alias("last_fetch"), F.sum("pages").alias("pages"))
    return totals.drop("session")


def stream_crawl_sessions(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Per site, crawl sessions separated by more than 30 minutes without a fetch.

    Fetches within the same half hour always share a session.  So the stream keeps the first and
    last fetch of each half hour and emits only those that a batch changed; half hours are joined
    to sessions when the result is read."""
    pages = _unique_pages(_captures(spark, root).select("page_id", "site", "fetched_at"))
    spans = pages.groupBy("site", F.window("ts", "30 minutes").alias("w")).agg(
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"), F.count(F.lit(1)).alias("pages")
    ).select("site", local(F.col("w.start")).alias("half_hour"), "first_fetch", "last_fetch", "pages")
    _, log = _changelog_run(spark, "crawl-sessions", base, spans)
    schema = "site string, half_hour timestamp_ntz, first_fetch timestamp_ntz, last_fetch timestamp_ntz, pages bigint"
    return sessions(log.latest(["site", "half_hour"], schema))


# ---- side tables and snapshots -------------------------------------------------------------------------


def stream_late_rows(spark: SparkSession, root: str, base: str | None = None, late_after_s: float = 3600.0) -> DataFrame:
    """Captures that reached the store more than an hour after they were fetched, written
    to a side table (a Parquet file sink, exactly once) for a later batch rerun."""
    delay = F.expr("timestampdiff(MICROSECOND, fetched_at, received_at)") / F.lit(1_000_000.0)
    late = (
        _captures(spark, root)
        .select("page_id", "site", "fetched_at", instant("received_at").alias("ts"), delay.alias("delay_s"))
        .filter(F.col("delay_s") > late_after_s)
        .withWatermark("ts", LATENESS)
        .dropDuplicatesWithinWatermark(["page_id"])
        .drop("ts")
    )
    run = StreamRun(spark, "late-rows", base)
    run.run(late.writeStream.format("parquet").option("path", run.out).outputMode("append"))
    return spark.read.schema("page_id bigint, site string, fetched_at timestamp_ntz, delay_s double").parquet(run.out)


def stream_latest_snapshot(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Newest successful capture per detail request and how many it has, as a streaming
    aggregation: each batch gives only the requests it changed, and an older page that arrives
    late changes no more than their number."""
    caps = _captures(spark, root).filter((F.col("kind") == "detail") & is_ok() & has_html())
    pages = _unique_pages(with_request_key(caps).select("request_key", "site", "page_id", "fetched_at"))
    newest = F.max_by(F.struct("site", "page_id", "fetched_at"), F.struct("fetched_at", "page_id")).alias("r")
    agg = pages.groupBy("request_key").agg(newest, F.count(F.lit(1)).alias("captures"))
    _, log = _changelog_run(spark, "latest-snapshot", base, agg.select("request_key", "r.*", "captures"))
    return log.latest(["request_key"], "request_key string, site string, page_id bigint, fetched_at timestamp_ntz, captures bigint")


def stream_pending_requests(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Issued requests still lacking a successful capture, while requests and captures
    both stream in.  Both streams are keyed by request_key and unioned; a streaming
    aggregation keeps, per key, the earliest request and whether any capture served it,
    so a later capture retracts the key."""
    reqs = with_request_key(_stream(spark, root, "crawl_requests")).select(
        "request_key",
        F.struct("request_id", "site", "url").alias("req"),
        F.struct("issued_at", "request_id").alias("ord"),
        F.lit(False).alias("served"),
    )
    caps = with_request_key(_captures(spark, root)).select(
        "request_key",
        F.lit(None).cast("struct<request_id:bigint,site:string,url:string>").alias("req"),
        F.lit(None).cast("struct<issued_at:timestamp_ntz,request_id:bigint>").alias("ord"),
        is_ok().alias("served"),
    )
    agg = reqs.unionByName(caps).groupBy("request_key").agg(
        F.min_by("req", "ord").alias("req"), F.bool_or("served").alias("served")
    )
    _, log = _changelog_run(spark, "pending-requests", base, agg)
    latest = log.latest(
        ["request_key"], "request_key string, req struct<request_id:bigint,site:string,url:string>, served boolean"
    )
    return latest.filter(F.col("req").isNotNull() & ~F.col("served")).select(
        "request_key", "req.request_id", "req.site", "req.url"
    )


def stream_directory(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Extract directory records of all six sites as captured pages arrive, appending
    each batch's records to a batch folder.  The result numbers the records per site, each once,
    as the batch export does."""
    run = StreamRun(spark, "directory", base)
    log = ChangeLog(spark, run.out)

    def extract(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(S.extract_sites(batch), batch_id)

    run.run(_captures(spark, root).writeStream.foreachBatch(extract))
    rows = log.rows()
    if rows is None:
        return spark.createDataFrame([], "site string")
    records = S.one_per_record(rows.drop("batch_id"))
    return numbered_records(records).select(
        "site", "generated_id", "page_id", "record_pos", "url", "site_key", "full_name", "first_name", "last_name",
        "specialties", "location_name", "address", "phone", "email", "website",
    )


# ---- final results stated in DuckDB SQL (views named after the tables) -------------------------

_KEY_SQL = request_key_sql()

FIRST_CAPTURE_PER_REQUEST_SQL = f"""
with p as (select distinct {_KEY_SQL} as request_key, page_id, site, fetched_at, received_at from captures)
select request_key, arg_min(page_id, (received_at, page_id)) as page_id, arg_min(site, (received_at, page_id)) as site,
       arg_min(fetched_at, (received_at, page_id)) as fetched_at, min(received_at) as received_at
from p group by request_key
"""

PAGES_PER_HOUR_SQL = """
with p as (select distinct page_id, site, fetched_at, status from captures)
select site, date_trunc('hour', fetched_at) as window_start, count(*) as pages,
       count(*) filter (where status between 200 and 299) as ok_pages
from p group by 1, 2
"""

FETCH_ERROR_ALERTS_SQL = """
with p as (select distinct page_id, site, fetched_at, status from captures where not (status between 200 and 299))
select site, time_bucket(interval 15 minutes, fetched_at) as window_start, count(*) as failures,
       list_sort(list_distinct(list(status))) as statuses
from p group by 1, 2 having count(*) >= 3
"""

CRAWL_SESSIONS_SQL = """
with p as (select distinct page_id, site, fetched_at from captures),
g as (select *, case when lag(fetched_at) over (partition by site order by fetched_at) is null
                      or fetched_at - lag(fetched_at) over (partition by site order by fetched_at) > interval 30 minutes
                 then 1 else 0 end as new_session from p),
s as (select *, sum(new_session) over (partition by site order by fetched_at rows unbounded preceding) as sid from g)
select site, min(fetched_at) as session_start, max(fetched_at) as last_fetch, count(*) as pages from s group by site, sid
"""

LATE_ROWS_SQL = """
select distinct page_id, site, fetched_at, date_diff('microsecond', fetched_at, received_at) / 1000000.0 as delay_s
from captures where date_diff('microsecond', fetched_at, received_at) / 1000000.0 > 3600
"""

PENDING_REQUESTS_SQL = f"""
with r as (select {_KEY_SQL} as request_key, * from crawl_requests),
f as (select request_key, arg_min(request_id, (issued_at, request_id)) as request_id,
             arg_min(site, (issued_at, request_id)) as site, arg_min(url, (issued_at, request_id)) as url
      from r group by request_key),
s as (select distinct {_KEY_SQL} as request_key from captures where status between 200 and 299)
select * from f where request_key not in (select request_key from s)
"""
