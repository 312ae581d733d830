"""Site extractors: captured pages in, one row per physician record out.

A site is a declarative ``SiteSpec``: which captures it reads, how a page is cut into
record blocks, which XPath values it reads from a block (``raw``), how fields derive
from them (``derive``) and when a record is rejected.  ``extract_site`` turns a spec into
one DataFrame plan: filter (pushed to the scan) -> one Arrow pass that repairs the HTML
and cuts blocks -> JVM-side ``xpath`` and string/array expressions.  Nothing is
collected; every page is processed where it is read.

Every record carries the unified directory columns (``RECORD_COLUMNS``) plus the
site's own extra columns, and an ``errors`` array; a record is accepted when it is empty.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import contacts as C
from ..functions import details
from ..functions import text as T
from ..functions.markup import Block, Pick, Step
from ..functions.urls import between
from ..sources.tables import meta_field, ok_pages
from . import pages as P

Raw = Callable[[Column], dict]
Derive = Callable[[Callable[[str], Column]], dict]

# Columns every site produces, in order.  Keys are text; counters are assigned later.
RECORD_COLUMNS = [
    "site",
    "page_id",
    "record_pos",
    "url",
    "site_key",
    "location_key",
    "list_type",
    "full_name",
    "first_name",
    "last_name",
    "state_name",
    "lanr",
    "remarks",
    "specialties",
    "specialty_list",
    "location_name",
    "address",
    "email",
    "phone",
    "website",
    "hbsnr",
    "gmaps_link",
    "phone_list",
    "email_list",
    "website_list",
    "address_lines",
    "fetched_at",
    "errors",
]

_RECORD_TYPES = {
    "site_key": "string",
    "location_key": "string",
    "list_type": "string",
    "first_name": "string",
    "last_name": "string",
    "lanr": "string",
    "remarks": "string",
    "specialties": "string",
    "specialty_list": "array<string>",
    "location_name": "string",
    "address": "string",
    "email": "string",
    "phone": "string",
    "website": "string",
    "hbsnr": "string",
    "gmaps_link": "string",
    "address_lines": "array<string>",
}


@dataclass(frozen=True)
class SiteSpec:
    """Declarative description of one directory site.

    ``raw(doc)`` returns XPath-based columns read from a record fragment; ``derive``
    stages (each ``col -> dict``) compute fields from earlier columns; ``rejects`` maps a
    reason to a condition.  ``block`` cuts list pages into records; without it a page is
    one record.  ``picks`` are values read while the page is cut, ``parts`` those of a page that is one
    record: ``raw`` then gets a struct of their texts instead of a fragment, which spares parsing
    every record once per XPath.
    ``unwrap`` reads the HTML out of partial responses first."""

    site: str
    state: str
    kind: str
    raw: Raw
    derive: tuple[Derive, ...] = ()
    rejects: Derive = lambda c: {}
    block: Block | None = None
    picks: dict[str, Pick] | None = None
    parts: dict[str, details.Part] | None = None
    unwrap: bool = False
    extras: tuple = field(default_factory=tuple)
    reads: str | None = None

    @property
    def source(self) -> str:
        """The capture ``site`` this spec reads (its own label unless ``reads`` is set)."""
        return self.reads or self.site


_BASE = ["site", "page_id", "record_pos", "url", "meta", "fetched_at"]


def extract_site(captures: DataFrame, spec: SiteSpec, *stages: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run one site spec over captures; ``stages`` are later ``DataFrame -> DataFrame``
    steps (post-processing), applied with ``DataFrame.transform``."""
    pages = ok_pages(captures, site=spec.source, kind=spec.kind).select(
        F.lit(spec.site).alias("site"), "page_id", "url", "meta", "fetched_at", "html"
    )
    if spec.unwrap:
        pages = pages.withColumn("html", P.unwrap_partial("html"))
    if spec.block is not None:
        frags = P.split_records(pages, spec.block, picks=spec.picks)
    else:
        page = P.xhtml("html") if spec.parts is None else P.page_values("html", spec.parts)
        frags = pages.select("site", "page_id", "url", "meta", "fetched_at", F.lit(0).alias("record_pos"), page.alias("xml"))
    raw = spec.raw(F.col("xml"))
    df = frags.select(*_BASE, *[e.alias(k) for k, e in raw.items()])
    for stage in spec.derive:
        df = df.withColumns(stage(F.col))
    reasons = spec.rejects(F.col)
    errors = F.filter(
        F.array(*[F.when(cond, F.lit(r)) for r, cond in reasons.items()]) if reasons else F.array().cast("array<string>"),
        lambda x: x.isNotNull(),
    )
    df = df.withColumn("errors", errors.cast("array<string>")).withColumn("state_name", F.lit(spec.state))
    for c, t in _RECORD_TYPES.items():
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(t))
    # A site without lists of its own has at most one value.
    df = df.withColumns({f"{c}_list": F.array(c) for c in ("phone", "email", "website") if f"{c}_list" not in df.columns})
    out = df.select(*RECORD_COLUMNS, *spec.extras)
    for stage in stages:
        out = out.transform(stage)
    return out


def accepted(records: DataFrame) -> DataFrame:
    return records.filter(F.size("errors") == 0)


def one_per_record(records: DataFrame) -> DataFrame:
    """Collapse copies of a page (identical rows) on the small extracted rows, so the
    HTML itself is never shuffled.  Copies are rare, so rows are brought together by page first:
    looking for copies before the shuffle as well would sort all rows once more."""
    return records.repartition("page_id").dropDuplicates(["page_id", "record_pos"])


# ---- Bremen: one record per detail page ---------------------------------------------------


def _bremen_raw(page):
    return {name: page[name] for name in details.BREMEN} | {"add_info": T.first(page["add_info"])}


def _bremen_fields(c):
    return {
        "site_key": between(c("url"), "dpage/", "/"),
        "full_name": T.clean_text(F.get(c("h1"), 0)),
        "list_type": meta_field("list_type"),
        "specialty_list": c("spec_nodes"),
        "specialties": T.join_values(c("spec_nodes")),
        "address": F.when(
            F.size(c("addr")) >= 2,
            F.concat(F.get(c("addr"), 0), F.lit(", "), F.get(c("addr"), 1), F.lit(", Germany")),
        ),
        "address_lines": F.slice(c("addr"), 1, 2),
        "phone": T.join_values(c("tel")),
        "phone_list": c("tel"),
    }


def _bremen_names(c):
    n = T.split_name(c("full_name"))
    return {
        "first_name": n["first"],
        "last_name": n["last"],
        "location_name": F.coalesce(c("add_info"), c("full_name")),
    }


BREMEN = SiteSpec(
    site="bremen",
    state="Bremen",
    kind="detail",
    raw=_bremen_raw,
    parts=details.BREMEN,
    derive=(_bremen_fields, _bremen_names),
    rejects=lambda c: {
        "no_site_key": c("site_key").isNull(),
        "short_name": T.token_count(c("full_name")) < 2,
    },
)


# ---- Hamburg: one record per (physician, practice) detail page ------------------------------

def _hamburg_raw(page):
    return {name: page[name] for name in details.HAMBURG} | {
        "head": T.clean_all(page["head"]),
        "head_link": T.first(page["head_link"]),
    }


def _hamburg_fields(c):
    head = c("head")
    h3 = F.get(head, 3)
    h4 = F.get(head, 4)
    specs = T.drop_blank(T.clean_all(c("spec_nodes")))
    aid = between(c("url"), "AID/", "/PID").try_cast("bigint")
    pid = between(c("url"), "PID/", None).try_cast("bigint")
    return {
        "aid": aid,
        "pid": pid,
        "site_key": aid.cast("string"),
        "location_key": pid.cast("string"),
        "hbsnr": pid.cast("string"),
        "full_name": F.get(head, 0),
        "remarks": T.clean_text(F.get(c("remark_nodes"), 1)),
        "specialty_list": specs,
        "specialties": T.join_values(specs),
        "address": F.concat(F.get(head, 1), F.get(head, 2), F.lit(", Germany")),
        "address_lines": F.slice(head, 2, 2),
        "phone": F.when(h3.contains("Tel."), T.clean_text(F.replace(h3, F.lit("Tel."), F.lit("")))),
        "website": F.when(h4.contains("Internet"), c("head_link")),
    }


def _hamburg_names(c):
    n = T.split_name(c("full_name"))
    return {"first_name": n["first"], "last_name": n["last"], "location_name": c("full_name")}


HAMBURG = SiteSpec(
    site="hamburg",
    state="Hamburg",
    kind="detail",
    raw=_hamburg_raw,
    parts=details.HAMBURG,
    derive=(_hamburg_fields, _hamburg_names),
    rejects=lambda c: {
        "bad_site_key": c("aid").isNull() | c("pid").isNull(),
        "short_head": F.size(c("head")) < 3,
        "short_name": T.token_count(c("full_name")) < 2,
        "no_remarks": c("remarks").isNull(),
    },
    extras=("aid", "pid"),
)


# ---- Berlin: one record per detail page -------------------------------------------------------

def _berlin_raw(page):
    return {name: page[name] for name in details.BERLIN} | {"h1": T.first(page["h1"]), "h2": T.first(page["h2"])}


def _berlin_fields(c):
    specs = T.clean_all(c("spec_nodes"))
    addr = c("addr")
    lines = T.clean_all(c("contact"))
    phones = F.transform(
        F.filter(lines, lambda x: x.contains("Nummer")),
        lambda x: F.replace(F.substr(x, F.instr(x, ":") + 1), F.lit(" "), F.lit("")),
    )
    emails = F.transform(F.filter(c("links"), lambda x: x.contains("@")), lambda x: F.replace(x, F.lit("mailto:"), F.lit("")))
    sites = F.filter(c("links"), lambda x: ~x.contains("@") & x.contains("http"))
    names = T.split_name(c("h1"), runs=True)
    key = between(c("url"), "id=", "&go").try_cast("bigint")
    return {
        "berlin_key": key,
        "site_key": key.cast("string"),
        "full_name": c("h1"),
        "first_name": names["first"],
        "last_name": names["last"],
        "specialty_list": specs,
        "specialties": T.join_values(specs),
        "location_name": c("h2"),
        "address": F.when(
            F.size(addr) >= 2,
            F.concat(T.clean_text(F.get(addr, 0)), F.lit(", "), T.clean_text(F.get(addr, 1)), F.lit(", Germany")),
        ),
        "address_lines": T.clean_all(F.slice(addr, 1, 2)),
        "phone": T.join_values(phones),
        "phone_list": phones,
        "email": T.first(emails),
        "website": T.first(sites),
    }


BERLIN = SiteSpec(
    site="berlin",
    state="Berlin",
    kind="detail",
    raw=_berlin_raw,
    parts=details.BERLIN,
    derive=(_berlin_fields,),
    rejects=lambda c: {
        "bad_site_key": c("berlin_key").isNull(),
        "no_name": c("full_name").isNull(),
        "no_location": c("location_name").isNull(),
    },
    extras=("berlin_key",),
)


# ---- Brandenburg: one record per detail panel of a partial response --------------------------

_BB_JSON = "name string, telefon string, fachgebiet string"


def _brandenburg_raw(page):
    return {name: page[name] for name in details.BRANDENBURG} | {
        "js": T.first(page["js"]),
        "contact": T.clean_all(page["contact"]),
    }


def _brandenburg_json(c):
    return {"j": F.from_json(c("js"), _BB_JSON)}


def _brandenburg_fields(c):
    j = c("j")
    contact = c("contact")
    fach = j["fachgebiet"]
    specs = F.concat(
        F.when((fach.isNotNull()) & (fach != ""), F.array(fach)).otherwise(F.array().cast("array<string>")),
        T.clean_all(c("agreements")),
    )
    town = F.array_join(F.slice(F.split(F.get(contact, 3), " "), 1, 2), " ")
    full = T.clean_text(j["name"])
    names = T.split_name(full)
    return {
        "facet": meta_field("facet"),
        "list_first": meta_field("first").try_cast("int"),
        "list_index": meta_field("index").try_cast("int"),
        "full_name": full,
        "first_name": names["first"],
        "last_name": names["last"],
        "phone": j["telefon"],
        "specialty_list": specs,
        "specialties": T.join_values(specs),
        "remarks": T.clean_text(T.last(c("titles"))),
        "location_name": F.get(contact, 1),
        "address": F.concat(F.get(contact, 2), F.lit(", "), town, F.lit(", Germany")),
        "address_lines": F.array(F.get(contact, 2), town),
    }


BRANDENBURG = SiteSpec(
    site="brandenburg",
    state="Brandenburg",
    kind="detail",
    raw=_brandenburg_raw,
    parts=details.BRANDENBURG,
    derive=(_brandenburg_json, _brandenburg_fields),
    rejects=lambda c: {
        "no_json": c("j").isNull() | c("js").isNull(),
        "no_name": c("j")["name"].isNull(),
        "no_phone": c("j")["telefon"].isNull(),
        "short_name": T.token_count(c("full_name")) < 2,
        "short_contact": F.coalesce(F.size(c("contact")), F.lit(0)) < 4,
    },
    unwrap=True,
    extras=("facet", "list_first", "list_index"),
)


# ---- Baden: many records per result list page --------------------------------------------

BADEN_BLOCK = Block("li", "class", "resultrow", contains=True)
_DL, _DD = Step("dl"), Step("dd")
_BW_ADDR = (Step("li"), _DL, Step("dd", "adresse"))
BADEN_PICKS = {
    "name_nodes": Pick((Step("li"), _DL, Step("dd", "name"), _DL, Step("dt", nth=1))),
    "keys": Pick((Step("dd", "detaildaten", contains=True), Step("div", "column", contains=True), _DL, _DD)),
    "addr": Pick((*_BW_ADDR, Step("p"))),
    "numbers": Pick((*_BW_ADDR, _DL, _DD)),
    "links": Pick((*_BW_ADDR, _DL, _DD, Step("a"))),
    "onclick": Pick((Step("button", "kv-button"),), attr="onclick"),
    "spec_nodes": Pick((Step("dl", "bulletlist"), _DD)),
}


def _baden_raw(record):
    return {name: record[name] for name in BADEN_PICKS} | {"onclick": T.first(record["onclick"])}


def _baden_fields(c):
    links = c("links")
    websites = F.filter(links, lambda x: x.contains("http"))
    emails = F.transform(F.filter(links, lambda x: ~x.contains("http")), C.decode_email)
    lanr_line = C.labeled_line(c("keys"), "LANR")
    lanr = C.number_after_colon(lanr_line)
    addr = c("addr")
    full = F.when(F.size(c("name_nodes")) > 0, F.array_join(c("name_nodes"), " "))
    names = T.split_name(full)
    phones = C.labeled_phones(c("numbers"), ["Telefon", "Telefax", "Mobil"])
    return {
        "full_name": full,
        "first_name": names["first"],
        "last_name": names["last"],
        "lanr_line": lanr_line,
        "lanr_value": lanr,
        "lanr": lanr.cast("string"),
        "lanr_invalid": lanr_line.isNotNull() & lanr.isNull(),
        "map_link": C.map_link(c("onclick")),
        "gmaps_link": C.map_link(c("onclick")),
        "map_invalid": C.map_link_invalid(c("onclick")),
        "location_name": F.get(addr, 0),
        "address": F.when(
            F.size(addr) >= 3,
            F.concat(F.get(addr, 1), F.lit(", "), F.get(addr, 2), F.lit(", Germany")),
        ),
        "address_lines": F.slice(addr, 2, 2),
        "phone": T.join_values(phones),
        "phone_list": phones,
        "email_list": emails,
        "website_list": websites,
        "email": T.join_values(emails),
        "website": T.join_values(websites, " "),
        "specialty_list": c("spec_nodes"),
        "specialties": T.join_values(c("spec_nodes")),
    }


BADEN = SiteSpec(
    site="baden",
    state="Baden-Württemberg",
    kind="list",
    raw=_baden_raw,
    derive=(_baden_fields,),
    rejects=lambda c: {
        "short_name": T.token_count(c("full_name")) < 2,
        "bad_lanr": c("lanr_invalid"),
        "short_address": (F.size(c("addr")) > 0) & (F.size(c("addr")) < 3),
        "bad_map_link": c("map_invalid"),
    },
    block=BADEN_BLOCK,
    picks=BADEN_PICKS,
    extras=("lanr_value", "lanr_invalid", "map_link", "map_invalid"),
)


# ---- Bayern: many person or organisation records per result list page ---------------------

BAYERN_BLOCK = Block(
    "div", "class", "suchergebnisse_praxis_tabelle", parent=Block("div", "class", "suchergebnisse_liste")
)


_TR, _TD = Step("tr"), Step("td")
_BY_EXTRA = Step("td", "suchergebnisse_zusatzinfo_zweite_spalte")
BAYERN_PICKS = {
    "name": Pick((Step("td", "titel_name_zelle"), Step("a"))),
    "remark_nodes": Pick((Step("td", "name_zelle"), Step("table", "name_tabelle", nth=2), _TR, _TD)),
    "spec_a": Pick((Step("td", "fachgebiet_zelle"),)),
    "spec_b": Pick((replace(_BY_EXTRA, nth=1), Step("span", "zusatzinfo_text")), beside=_BY_EXTRA),
    "addr": Pick((Step("table", "adresse_tabelle"), _TR, _TD)),
    "tel": Pick((Step("td", nth=2),), beside=Step("td", "tel_td")),
    "links": Pick((Step("table", "tel_tabelle"), _TR, _TD, Step("a"))),
}


def _bayern_raw(record):
    return {name: record[name] for name in BAYERN_PICKS} | {
        "name": T.first(record["name"]),
        "addr": T.drop_blank(T.clean_all(record["addr"])),
        "links": T.clean_all(record["links"]),
    }


def _bayern_fields(c):
    name = c("name")
    person = T.is_person(name)
    names = T.split_name(name)
    remarks = T.drop_blank(T.clean_all(c("remark_nodes")))
    specs = T.drop_blank(T.clean_all(F.concat(c("spec_a"), c("spec_b"))))
    addr = c("addr")
    street = F.element_at(addr, -2)
    town = F.element_at(addr, -1)
    ok_addr = F.size(addr) >= 2
    links = c("links")
    sites = F.transform(
        F.filter(links, lambda x: x.contains("http") & x.contains(";")), lambda x: F.split_part(x, F.lit(";"), F.lit(1))
    )
    mails = F.filter(links, lambda x: ~x.contains("http") & x.contains("@"))
    phones = T.drop_blank(T.clean_all(c("tel")))
    return {
        "full_name": name,
        "is_person": person,
        "first_name": F.when(person, names["first"]),
        "last_name": F.when(person, names["last"]),
        "remarks": T.join_values(remarks),
        "specialty_list": specs,
        "main_specialties": T.drop_blank(T.clean_all(c("spec_a"))),
        "specialties": T.join_values(specs),
        "town_line": T.last(addr),
        "address": F.when(ok_addr, F.concat(street, F.lit(", "), town, F.lit(", Germany"))),
        "address_lines": F.when(ok_addr, F.array(street, town)),
        "location_name": F.when(ok_addr, F.concat(street, F.lit(" "), town)),
        "phone": T.join_values(phones),
        "email": T.join_values(mails),
        "website": T.join_values(sites),
        "phone_list": phones,
        "email_list": mails,
        "website_list": sites,
    }


BAYERN = SiteSpec(
    site="bayern",
    state="Bayern",
    kind="list",
    raw=_bayern_raw,
    derive=(_bayern_fields,),
    rejects=lambda c: {
        "no_name": c("name").isNull(),
        "short_address": F.size(c("addr")) < 2,
    },
    block=BAYERN_BLOCK,
    picks=BAYERN_PICKS,
    extras=("is_person", "town_line", "main_specialties"),
)


SITES = {s.site: s for s in (BADEN, BAYERN, BERLIN, BRANDENBURG, BREMEN, HAMBURG)}


def extract_sites(captures: DataFrame, sites: list[str] | None = None, repair: bool = False) -> DataFrame:
    """All records of the chosen sites in the unified layout; ``repair`` applies the
    corrected readings."""
    specs = site_specs(repair)
    frames = [extract_site(captures, specs[s]).select(*RECORD_COLUMNS) for s in (sites or list(specs))]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- corrected readings (repair=True) -----------------------------------------------------------
#
# By default the extractors keep each directory's established reading rules.  With
# ``repair=True`` a stage appended after a site's own stages corrects the known slips:
# whole-token person markers and plain-URL websites (Bayern), link classification by
# the link itself and digit-preserving LANR and trimmed phones (Baden), the whole town
# name (Brandenburg), a separator before the postal line, optional remarks and a
# label-matched website (Hamburg).

_ORG_TOKENS = ["KfH", "GmbH", "AG", "Institute", "Inst", "Inst.", "gGmbH", "MVZ", "Klinik", "Hospital", "hospital"]


def _baden_repair(c):
    links = c("links")

    def is_site(x):
        return x.contains("http") | F.lower(x).startswith("www.")

    websites = F.filter(links, is_site)
    emails = F.transform(F.filter(links, lambda x: ~is_site(x)), C.decode_email)
    digits = T.clean_text(F.split_part(c("lanr_line"), F.lit(":"), F.lit(2)))
    phones = T.drop_blank(F.transform(C.labeled_phones(c("numbers"), ["Telefon", "Telefax", "Mobil"]), T.strip_ws))
    return {
        "email_list": emails,
        "website_list": websites,
        "email": T.join_values(emails),
        "website": T.join_values(websites, " "),
        "lanr": F.when(digits.rlike("^[0-9]+$"), digits),
        "phone": T.join_values(phones),
        "phone_list": phones,
    }


def _bayern_repair(c):
    name = c("name")
    toks = F.split(T.strip_ws(name), r"(?U)\s+")
    titled = F.exists(toks, lambda t: t.rlike(r"^(Dr|Prof|Dipl)([.\-]|$)"))
    org = F.exists(toks, lambda t: F.regexp_replace(t, r"[.,;:]+$", "").isin(_ORG_TOKENS))
    person = F.when(name.isNull(), F.lit(None)).when(titled, True).when(org, False).otherwise(True)
    names = T.split_name(name)
    sites = F.transform(F.filter(c("links"), lambda x: x.contains("http")), lambda x: F.split_part(x, F.lit(";"), F.lit(1)))
    return {
        "is_person": person,
        "first_name": F.when(person, names["first"]),
        "last_name": F.when(person, names["last"]),
        "website": T.join_values(sites),
        "website_list": sites,
    }


def _brandenburg_repair(c):
    contact = c("contact")
    return {
        "address": F.concat(F.get(contact, 2), F.lit(", "), F.get(contact, 3), F.lit(", Germany")),
        "address_lines": F.slice(contact, 3, 2),
    }


def _hamburg_repair(c):
    head = c("head")
    return {
        "address": F.concat(F.get(head, 1), F.lit(", "), F.get(head, 2), F.lit(", Germany")),
        "website": F.when(F.exists(head, lambda x: x.contains("Internet")), c("head_link")),
    }


def _hamburg_repair_rejects(c):
    return {
        "bad_site_key": c("aid").isNull() | c("pid").isNull(),
        "short_head": F.size(c("head")) < 3,
        "short_name": T.token_count(c("full_name")) < 2,
    }


_REPAIRS = {
    "baden": (_baden_repair, None),
    "bayern": (_bayern_repair, None),
    "brandenburg": (_brandenburg_repair, None),
    "hamburg": (_hamburg_repair, _hamburg_repair_rejects),
}


def repaired(spec: SiteSpec) -> SiteSpec:
    """The spec with its corrections applied (unchanged for sites without any)."""
    stage, rejects = _REPAIRS.get(spec.site, (None, None))
    if stage is None:
        return spec
    return replace(spec, derive=spec.derive + (stage,), rejects=rejects or spec.rejects)


def site_specs(repair: bool = False) -> dict[str, SiteSpec]:
    return {name: (repaired(s) if repair else s) for name, s in SITES.items()}
