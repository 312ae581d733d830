"""A table of the newest successful capture per detail request, brought up to date in batches.

What is kept is one narrow row per request and page.  Merging is a union without copies, so the
same rows again, or the same rows in any split, give the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.urls import request_key_sql
from ..operators.requests import successful, with_request_key
from ..session import fresh_dir
from ..sources.tables import captures

KEY_SQL = request_key_sql()


def detail_rows(cap: DataFrame) -> DataFrame:
    """``(request_key, site, page_id, fetched_at)`` of successful detail captures."""
    ok = successful(cap).filter(F.col("kind") == "detail")
    return with_request_key(ok.select("site", "method", "url", "body", "page_id", "fetched_at")).select(
        "request_key", "site", "page_id", "fetched_at"
    )


def newest_per_request(pages: DataFrame) -> DataFrame:
    """``(request_key, site, page_id, fetched_at, captures)``: the newest page of each request and
    how many it has, from one row per request and page."""
    newest = F.max_by(F.struct("site", "page_id", "fetched_at"), F.struct("fetched_at", "page_id")).alias("r")
    return pages.groupBy("request_key").agg(newest, F.count(F.lit(1)).alias("captures")).select("request_key", "r.*", "captures")


def merge_pages(rows: DataFrame, path: str, earlier: str | None = None) -> DataFrame:
    """Add ``rows`` to the pages kept in ``earlier``, if given, write them to the new folder
    ``path`` and return the newest per request."""
    spark = rows.sparkSession
    known = spark.read.schema(rows.schema).parquet(earlier) if earlier else rows.limit(0)
    known.unionByName(rows).distinct().write.parquet(path)
    return newest_per_request(spark.read.schema(rows.schema).parquet(path))


def upsert_detail_snapshot(spark: SparkSession, root: str, path: str | None = None, earlier: str | None = None) -> DataFrame:
    """Merge the captures into the pages kept in ``earlier`` (none by default), write the result to
    the new folder ``path`` (by default in the work folder), and return the newest per request."""
    return merge_pages(detail_rows(captures(spark, root)), path or fresh_dir(spark, "detail-pages"), earlier)


LATEST_DETAIL_SNAPSHOT_SQL = f"""
with p as (select distinct page_id, {KEY_SQL} as request_key, site, fetched_at from captures
           where kind = 'detail' and status between 200 and 299 and html is not null and length(html) > 0)
select request_key, arg_max(site, (fetched_at, page_id)) as site, arg_max(page_id, (fetched_at, page_id)) as page_id,
       max(fetched_at) as fetched_at, count(*) as captures
from p group by request_key
"""
