"""Requests and captures as relations: request keys, de-duplication, matching pages to
the requests that asked for them, and finding requests nobody has served yet.

A request's identity is its ``request_key``: method, canonical URL (lower-case scheme
and host, no fragment, query parameters sorted) and form body.  Every operator here is a
keyed aggregation or an equi-join on that key, so Spark hash-partitions on it and runs
partial (map-side) aggregation first.  Only narrow columns are shuffled; HTML never is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import urls as U
from ..sources.tables import has_html, is_ok, meta_field


def with_request_key(df: DataFrame, name: str = "request_key") -> DataFrame:
    return df.withColumn(name, U.request_key("method", "url", "body"))


def first_by(order: list[str], *cols: str) -> Column:
    """``min_by`` of a struct of ``cols`` ordered by ``order`` (a deterministic 'first')."""
    return F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))


def distinct_pages(captures: DataFrame, *cols: str) -> DataFrame:
    """One row per page_id over a narrow projection (copies of a page are identical)."""
    keep = ["page_id", *[c for c in cols if c != "page_id"]]
    return captures.select(*keep).dropDuplicates(["page_id"])


def successful(captures: DataFrame) -> DataFrame:
    """Captures with a 2xx status and a non-empty body."""
    return captures.filter(is_ok() & has_html())


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per request_key: the earliest issued request (ties to the smaller id)
    with its context, and how many requests collapsed into it."""
    keyed = with_request_key(requests)
    first = first_by(["issued_at", "request_id"], "request_id", "site", "kind", "url", "meta", "depth")
    return (
        keyed.groupBy("request_key")
        .agg(first.alias("r"), F.count(F.lit(1)).alias("copies"))
        .select("request_key", "r.*", "copies")
    )


def served_keys(captures: DataFrame) -> DataFrame:
    """Distinct request keys of captures with a 2xx status."""
    return with_request_key(captures.filter(is_ok()).select("method", "url", "body")).select("request_key").distinct()


def pending_requests(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Requests no 2xx capture has served, once per key (earliest request wins).

    The anti-join runs after the per-key reduction, so both sides are already one row
    per key; AQE picks broadcast or sort-merge from their measured sizes."""
    keyed = with_request_key(requests)
    first = first_by(["issued_at", "request_id"], "request_id", "site", "kind", "url", "parent_page_id")
    per_key = keyed.groupBy("request_key").agg(first.alias("r")).select("request_key", "r.*")
    return per_key.join(served_keys(captures), "request_key", "left_anti")


def match_captures(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """One row per (request, successful capture) with equal request keys; the request's
    context (the Bremen list label) travels to the page."""
    req = with_request_key(requests).select("request_key", "request_id", meta_field("list_type").alias("list_type"))
    pages = with_request_key(
        distinct_pages(successful(captures), "site", "method", "url", "body", "fetched_at")
    ).select("request_key", "page_id", "site", "fetched_at")
    return req.join(pages, "request_key").select("request_id", "page_id", "site", "list_type", "fetched_at")


def site_domains(start_pages: DataFrame) -> DataFrame:
    """A site's domain: the last two labels of its start pages' hosts."""
    host = U.host("url")
    labels = F.split(host, r"\.")
    domain = F.when(F.size(labels) >= 2, F.array_join(F.slice(labels, -2, 2), ".")).otherwise(host)
    return start_pages.select("site", domain.alias("domain")).filter(F.col("domain").isNotNull()).distinct()


def filter_domains(requests: DataFrame, start_pages: DataFrame) -> DataFrame:
    """Flag each request whose host is outside its site's domain (start requests and
    ``dont_filter`` form posts are exempt).  The domain table has a handful of rows per
    site, so the join broadcasts it."""
    domains = site_domains(start_pages).groupBy("site").agg(F.collect_set("domain").alias("domains"))
    h = U.host("url")
    inside = F.exists(F.col("domains"), lambda d: (F.col("host") == d) | F.col("host").endswith(F.concat(F.lit("."), d)))
    return (
        requests.select("request_id", "site", "parent_page_id", "dont_filter", h.alias("host"))
        .join(F.broadcast(domains), "site", "left")
        .select(
            "request_id",
            "site",
            "host",
            (F.col("parent_page_id").isNull() | F.col("dont_filter") | F.coalesce(inside, F.lit(False))).alias(
                "allowed"
            ),
        )
    )


def _template(text: str) -> Column:
    """``{column}`` placeholders of ``text`` filled with that column's form-encoded value;
    the rest is literal (so a ``%`` in the template needs no escaping)."""
    import re

    parts = re.split(r"\{(\w+)\}", text)
    cols = [F.lit(p) if i % 2 == 0 else U.form_encode(F.col(p).cast("string")) for i, p in enumerate(parts) if p != "" or i % 2]
    return F.concat(*cols) if cols else F.lit("")


def build_requests(
    df: DataFrame,
    url: str | Column,
    form: dict[str, str] | None = None,
    method: str | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Request rows from data rows: ``url`` is a template (``{column}`` placeholders) or
    a column; ``form`` maps form field names to columns, in order, and becomes a
    form-encoded POST body.  ``keep`` carries further columns along."""
    url_col = _template(url) if isinstance(url, str) else url
    if form:
        pieces = []
        for i, (name, column) in enumerate(form.items()):
            pieces += [F.lit(("&" if i else "") + name + "="), U.form_encode(F.coalesce(F.col(column).cast("string"), F.lit("")))]
        body = F.concat(*pieces)
    else:
        body = F.lit(None).cast("string")
    verb = method or ("POST" if form else "GET")
    return df.select(*(keep or []), F.lit(verb).alias("method"), url_col.alias("url"), body.alias("body"))
