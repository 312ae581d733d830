"""Per-site extraction jobs and the record-level reports built on them.

Each job filters captures to one site and page kind (the filter reaches the Parquet
scan), repairs and cuts the HTML in one Arrow-batched pass, reads fields there (lists) or with
the JVM's ``xpath`` functions (detail pages), and only then removes copies of a page on the narrow extracted
rows.  Record-level reports (contacts, numbers, names, practices, list membership,
specialty counts, postal enrichment) reuse the site specs in ``operators.sites``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.urls import between
from ..operators import directory as D
from ..operators import pages as P
from ..operators import sites as S
from ..sources import lookups
from ..session import fresh_dir
from ..sources.tables import captures, meta_field, ok_pages, read_table

log = logging.getLogger(__name__)


def _site_records(spark: SparkSession, root: str, spec: S.SiteSpec) -> DataFrame:
    return S.one_per_record(S.extract_site(captures(spark, root), spec))


def _accepted(spark: SparkSession, root: str, spec: S.SiteSpec) -> DataFrame:
    # Copies of a page are identical, so rejects are dropped before the copy-removing
    # shuffle rather than after it.
    return S.one_per_record(S.accepted(S.extract_site(captures(spark, root), spec)))


# ---- the six site extractors ----------------------------------------------------------------


def extract_bremen_physicians(spark: SparkSession, root: str) -> DataFrame:
    """One record per Bremen detail page, tagged with the seed list it was reached from."""
    return _accepted(spark, root, S.BREMEN).select(
        "page_id",
        "url",
        "site_key",
        "list_type",
        "full_name",
        "first_name",
        "last_name",
        "specialties",
        "location_name",
        "address",
        F.col("phone").alias("phones"),
    )


def extract_hamburg_physicians(spark: SparkSession, root: str) -> DataFrame:
    """One record per Hamburg (physician, practice) detail page."""
    return _accepted(spark, root, S.HAMBURG).select(
        "page_id",
        "aid",
        "pid",
        "full_name",
        "first_name",
        "last_name",
        "remarks",
        "specialties",
        "address",
        "phone",
        "website",
    )


def extract_berlin_physicians(spark: SparkSession, root: str) -> DataFrame:
    """One record per Berlin detail page, with headed specialty lists and contacts."""
    return _accepted(spark, root, S.BERLIN).select(
        "page_id",
        F.col("berlin_key").alias("site_key"),
        "full_name",
        "first_name",
        "last_name",
        "specialties",
        "location_name",
        "address",
        F.col("phone").alias("phones"),
        "email",
        "website",
    )


def extract_brandenburg_physicians(spark: SparkSession, root: str) -> DataFrame:
    """One record per Brandenburg detail panel, read from a partial response's embedded
    JSON and contact list."""
    return _accepted(spark, root, S.BRANDENBURG).select(
        "page_id",
        "facet",
        "list_first",
        "list_index",
        "full_name",
        "first_name",
        "last_name",
        "phone",
        "specialties",
        "remarks",
        "location_name",
        "address",
    )


def extract_baden_physicians(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted record of the Baden result lists, with LANR, decoded e-mails and map
    link; one row per (page_id, record_pos)."""
    return _accepted(spark, root, S.BADEN).select(
        "page_id",
        "record_pos",
        "url",
        "full_name",
        "first_name",
        "last_name",
        F.col("lanr_value").alias("lanr"),
        "specialties",
        "location_name",
        "address",
        F.col("phone").alias("phones"),
        F.col("email_list").alias("emails"),
        F.col("website_list").alias("websites"),
        "map_link",
    )


def extract_bayern_physicians(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted person or organization record of the Bayern result lists."""
    return _accepted(spark, root, S.BAYERN).select(
        "page_id",
        "record_pos",
        "url",
        "full_name",
        "is_person",
        "first_name",
        "last_name",
        "remarks",
        "specialties",
        "location_name",
        "address",
        F.col("phone").alias("phones"),
        "email",
        "website",
    )


# ---- record blocks and partial responses -----------------------------------------------------


def split_list_records(spark: SparkSession, root: str) -> DataFrame:
    """Number of result blocks on every Baden and Bayern list page (0 when none)."""
    frames = []
    for spec in (S.BADEN, S.BAYERN):
        pages = ok_pages(captures(spark, root), site=spec.site, kind="list")
        frames.append(
            pages.select(
                "page_id",
                "site",
                "url",
                F.coalesce(F.size(P.block_values("html", spec.block, spec.picks)), F.lit(0)).cast("int").alias("record_count"),
            )
        )
    return frames[0].unionByName(frames[1]).dropDuplicates(["page_id"])


def unwrap_partial_responses(spark: SparkSession, root: str) -> DataFrame:
    """One row per closed update element of each Brandenburg partial response."""
    pages = ok_pages(captures(spark, root), site="brandenburg").select("page_id", "html")
    return (
        pages.select("page_id", F.posexplode(P.partial_updates("html")).alias("update_pos", "u"))
        .select("page_id", F.col("update_pos").cast("int"), "u.update_id", "u.content")
        .dropDuplicates(["page_id", "update_pos"])
    )


PARTIAL_UPDATES_SQL = r"""
with p as (select distinct page_id, html from captures
           where site = 'brandenburg' and status between 200 and 299 and html is not null and length(html) > 0),
i as (select page_id, regexp_extract(html, '(?s)<partial-response\b[^>]*>.*?<changes\b[^>]*>(.*)', 1) as inside from p),
u as (select page_id, unnest(l) as u, generate_subscripts(l, 1) - 1 as update_pos
      from (select page_id, regexp_extract_all(inside, '(?s)<update\b[^>]*>.*?</update>') as l from i))
select page_id, cast(update_pos as integer) as update_pos,
       regexp_extract(u, '(?s)^<update\b[^>]*?\bid\s*=\s*"([^"]*)"', 1) as update_id,
       regexp_replace(regexp_extract(u, '(?s)<update\b[^>]*>(.*?)</update>', 1), '<!\[CDATA\[|\]\]>', '', 'g') as content
from u
"""


# ---- record-level reports --------------------------------------------------------------------


def baden_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Decoded e-mail addresses and websites of every Baden result record."""
    return _site_records(spark, root, S.BADEN).select(
        "page_id", F.col("record_pos").cast("int"), F.col("email_list").alias("emails"), F.col("website_list").alias("websites")
    )


def baden_record_numbers(spark: SparkSession, root: str) -> DataFrame:
    """LANR and map link of every Baden result record, with malformed ones flagged."""
    return _site_records(spark, root, S.BADEN).select(
        "page_id",
        F.col("record_pos").cast("int"),
        F.col("lanr_value").alias("lanr"),
        "lanr_invalid",
        "map_link",
        "map_invalid",
    )


def bayern_person_names(spark: SparkSession, root: str) -> DataFrame:
    """Persons versus organizations among Bayern records, with person name parts."""
    return (
        _site_records(spark, root, S.BAYERN)
        .filter(F.col("full_name").isNotNull())
        .select(
            "page_id",
            F.col("record_pos").cast("int"),
            F.col("full_name").alias("name"),
            "is_person",
            "first_name",
            "last_name",
        )
    )


def _hamburg_keys(spark: SparkSession, root: str) -> DataFrame:
    pages = ok_pages(captures(spark, root), site="hamburg", kind="detail")
    aid = between("url", "AID/", "/PID").try_cast("bigint")
    pid = between("url", "PID/", None).try_cast("bigint")
    return pages.select("page_id", aid.alias("aid"), pid.alias("pid")).filter(
        F.col("aid").isNotNull() & F.col("pid").isNotNull()
    )


def hamburg_practices(spark: SparkSession, root: str) -> DataFrame:
    """Each Hamburg physician with all practices, as one row per physician: a grouped
    aggregation instead of a self-join, so repeated keys cannot fan out."""
    return (
        _hamburg_keys(spark, root)
        .groupBy("aid")
        .agg(F.array_sort(F.collect_set("pid")).alias("practices"), F.count_distinct("page_id").alias("pages"))
        .select("aid", "practices", F.size("practices").cast("int").alias("n_practices"), "pages")
    )


HAMBURG_PRACTICES_SQL = """
with p as (select page_id, try_cast(regexp_extract(url, 'AID/(.*?)/PID', 1) as bigint) as aid,
                  try_cast(regexp_extract(url, 'PID/(.*)$', 1) as bigint) as pid
           from captures where site = 'hamburg' and kind = 'detail' and status between 200 and 299
             and html is not null and length(html) > 0
             and regexp_matches(url, 'AID/(.*?)/PID') and regexp_matches(url, 'PID/(.*)$'))
select aid, list_sort(list_distinct(list(pid))) as practices, cast(count(distinct pid) as integer) as n_practices,
       count(distinct page_id) as pages
from p where aid is not null and pid is not null group by aid
"""


def _bremen_details(spark: SparkSession, root: str) -> DataFrame:
    pages = ok_pages(captures(spark, root), site="bremen", kind="detail")
    return pages.select(
        "page_id", "fetched_at", "html", between("url", "dpage/", "/").alias("site_key"), meta_field("list_type").alias("list_type")
    ).filter(F.col("site_key").isNotNull())


def bremen_list_membership(spark: SparkSession, root: str) -> DataFrame:
    """Which Bremen seed lists each physician appears on, and the label of the earliest
    capture (the one the directory records)."""
    pages = _bremen_details(spark, root).drop("html").dropDuplicates(["page_id"])
    return pages.groupBy("site_key").agg(
        F.array_sort(F.collect_set("list_type")).alias("list_types"),
        F.min_by("list_type", F.struct("fetched_at", "page_id")).alias("first_list_type"),
        F.count(F.lit(1)).alias("pages"),
    )


BREMEN_LIST_MEMBERSHIP_SQL = """
with p as (select distinct page_id, fetched_at, regexp_extract(url, 'dpage/(.*?)/', 1) as site_key,
                  json_extract_string(meta, '$.list_type') as list_type
           from captures where site = 'bremen' and kind = 'detail' and status between 200 and 299
             and html is not null and length(html) > 0 and regexp_matches(url, 'dpage/(.*?)/'))
select site_key, list_sort(list_distinct(list(list_type) filter (where list_type is not null))) as list_types,
       arg_min(list_type, (fetched_at, page_id)) as first_list_type, count(*) as pages
from p group by site_key
"""


def bremen_specialty_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct Bremen physicians per specialty as written on their detail pages."""
    pages = _bremen_details(spark, root)
    nodes = P.texts(P.xhtml("html"), '//div[@class="speciality"]/text()')
    specs = pages.select("site_key", F.explode(F.transform(nodes, T.strip_ws)).alias("specialty")).filter(
        F.col("specialty") != ""
    )
    return specs.groupBy("specialty").agg(F.count_distinct("site_key").alias("physicians"))


def bayern_postal_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every Bayern result record with the postal lookup's values for its town line.

    The lookup is reduced to one row per postal code before the join; AQE broadcasts it
    when its measured size is under the broadcast threshold, else sort-merges."""
    records = _site_records(spark, root, S.BAYERN)
    first5 = F.substr("town_line", F.lit(1), F.lit(5))
    recs = records.select(
        "page_id",
        F.col("record_pos").cast("int"),
        F.when(first5.rlike("^[0-9]{5}$"), first5).alias("postal_code"),
    )
    lookup = lookups.read_lookup(read_table(spark, root, "postal_lookup")).select(
        "postal_code", F.get("field_values", 0).alias("stats"), F.get("field_values", 1).alias("town")
    )
    return recs.join(lookup, "postal_code", "left").select("page_id", "record_pos", "postal_code", "stats", "town")


# ---- directory-level steps ----------------------------------------------------------------


def assign_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free per-site counters for accepted detail pages in page_id order."""
    pages = ok_pages(captures(spark, root), kind="detail").select("site", "page_id").dropDuplicates(["page_id"])
    return D.assign_ids(pages, ["page_id"], "generated_id").select("site", "page_id", "generated_id")


RECORD_IDS_SQL = """
with p as (select distinct site, page_id from captures
           where kind = 'detail' and status between 200 and 299 and html is not null and length(html) > 0)
select site, page_id, row_number() over (partition by site order by page_id) as generated_id from p
"""


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Record fragments of every site that fail their site's rules, with the reasons."""
    return D.rejects(S.one_per_record(S.extract_sites(captures(spark, root))))


def load_captures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read captures with their declared schema and return the valid ones, each page
    once, columns unchanged.  The quarantine ``(page_id, reason)`` and a one-row report
    of repeated rows removed are written under ``out`` (a new folder; by default in the work folder)
    and the count is logged."""
    loaded = D.load_captures(captures(spark, root))
    out = out or fresh_dir(spark, "load-captures")
    loaded.quarantine.write.parquet(f"{out}/quarantine")
    loaded.repeated_rows.write.parquet(f"{out}/report")
    repeated = spark.read.parquet(f"{out}/report").first().repeated_rows
    log.info("load_captures: %d repeated rows removed; quarantine at %s/quarantine", repeated, out)
    return loaded.valid


# Result records a full list page holds on each site; fewer means the last page of a
# search or a page that was cut off.
LIST_PAGE_SIZE = {"baden": 20, "bayern": 25}


def list_page_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per Baden and Bayern list page: result blocks found, accepted records and whether
    the page is short of a full page while its pager still offers a next page (a sign
    of a cut-off capture).  One extraction pass gives both counts."""
    from ..operators import discovery as G

    cap = captures(spark, root)
    frags = S.one_per_record(S.extract_sites(cap, ["baden", "bayern"]))
    counts = frags.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("record_count"), F.count(F.when(F.size("errors") == 0, 1)).alias("accepted")
    )
    pages = ok_pages(cap, site=["baden", "bayern"], kind="list").select("page_id", "site", "url").dropDuplicates(["page_id"])
    continues = G.next_page_baden(cap).select("page_id").unionByName(G.next_page_bayern(cap).select("page_id"))
    size = F.when(F.col("site") == "baden", LIST_PAGE_SIZE["baden"]).otherwise(LIST_PAGE_SIZE["bayern"])
    has_next = F.coalesce("has_next", F.lit(False))
    record_count = F.coalesce("record_count", F.lit(0))
    return (
        pages.join(counts, "page_id", "left")
        .join(continues.withColumn("has_next", F.lit(True)), "page_id", "left")
        .select(
            "page_id",
            "site",
            "url",
            record_count.cast("int").alias("record_count"),
            F.coalesce("accepted", F.lit(0)).alias("accepted"),
            has_next.alias("has_next"),
            ((record_count < size) & has_next).alias("short_with_next"),
        )
    )


VALID_CAPTURES_SQL = r"""
select distinct * from captures
where status between 200 and 299 and html is not null and not regexp_full_match(html, '\s*')
  and (contains(lower(html), '</html>') or contains(lower(html), '</partial-response>'))
"""
