"""Declared schemas and readers for the crawl tables.

Every reader takes a path (or a folder holding ``<name>.parquet``) and applies a fixed
schema, so a file with drifting types fails loudly instead of being re-inferred.  At scale
``captures`` is best stored partitioned by ``site`` (see ``load_captures``), which turns
every per-site filter into partition pruning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CAPTURES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("site", StringType()),
        StructField("kind", StringType()),
        StructField("method", StringType()),
        StructField("url", StringType()),
        StructField("body", StringType()),
        StructField("meta", StringType()),
        StructField("depth", IntegerType()),
        StructField("status", IntegerType()),
        StructField("content_type", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("html", StringType()),
    ]
)

CRAWL_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("site", StringType()),
        StructField("kind", StringType()),
        StructField("method", StringType()),
        StructField("url", StringType()),
        StructField("body", StringType()),
        StructField("meta", StringType()),
        StructField("depth", IntegerType()),
        StructField("parent_page_id", LongType()),
        StructField("dont_filter", BooleanType()),
        StructField("issued_at", TimestampNTZType()),
    ]
)

START_PAGES = StructType(
    [
        StructField("start_id", LongType()),
        StructField("site", StringType()),
        StructField("list_type", StringType()),
        StructField("method", StringType()),
        StructField("url", StringType()),
        StructField("body", StringType()),
        StructField("meta", StringType()),
    ]
)

POSTAL_LOOKUP = StructType([StructField("line_no", LongType()), StructField("line", StringType())])

LINK_CACHE = StructType(
    [StructField("cache_key", StringType()), StructField("stats", StringType()), StructField("link", StringType())]
)

SCHEMAS = {
    "captures": CAPTURES,
    "earlier_captures": CAPTURES,
    "crawl_requests": CRAWL_REQUESTS,
    "start_pages": START_PAGES,
    "postal_lookup": POSTAL_LOOKUP,
    "link_cache": LINK_CACHE,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "captures")


def all_captures(spark: SparkSession, root: str) -> DataFrame:
    """The captures of this crawl and of the earlier one."""
    return captures(spark, root).unionByName(read_table(spark, root, "earlier_captures"))


def crawl_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_requests")


def stream_path(root: str, name: str) -> str:
    """Path for a file stream over one table.  A file stream source needs a folder or a
    glob; the bracket turns a single-file table into a one-file glob."""
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(root, name))


# ---- common predicates ---------------------------------------------------------------


def is_ok(status: Column | str = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.between(200, 299)


def has_html(html: Column | str = "html") -> Column:
    h = F.col(html) if isinstance(html, str) else html
    return h.isNotNull() & (h != "")


def ok_pages(df: DataFrame, site: str | list[str] | None = None, kind: str | list[str] | None = None) -> DataFrame:
    """Successful captures with a non-empty body, optionally of some sites and kinds.

    Repeated rows of one page_id are identical, so callers that need one row per page
    drop copies on the small extracted result rather than shuffling the HTML."""
    cond = is_ok()
    if site is not None:
        cond = cond & (F.col("site").isin(site) if isinstance(site, list) else (F.col("site") == site))
    if kind is not None:
        cond = cond & (F.col("kind").isin(kind) if isinstance(kind, list) else (F.col("kind") == kind))
    return df.filter(cond & has_html())


def meta_field(path: str, meta: Column | str = "meta") -> Column:
    m = F.col(meta) if isinstance(meta, str) else meta
    return F.get_json_object(m, f"$.{path}")
