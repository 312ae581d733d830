"""Page-level operators: repair HTML, cut record blocks, unwrap partial responses, and
build XPath expressions over the repaired fragments.

The repair is the only Python step of extraction; it runs as an Arrow-batched pandas UDF.
Field extraction then uses Spark's ``xpath`` family, which parses each fragment in the
JVM, so record fragments are kept small.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from .. import ship
from ..functions import markup
from ..functions.text import col


@pandas_udf(StringType())
def _repair(html: pd.Series) -> pd.Series:
    return markup.repair_series(html)


# Marked non-deterministic so the optimizer never copies the call into a pushed-down
# filter: each page is repaired exactly once per plan.
_xhtml = _repair.asNondeterministic()


def xhtml(html: Column | str) -> Column:
    """The page as well-formed XHTML under a ``<doc>`` root."""
    ship()
    return _xhtml(col(html))


@lru_cache(maxsize=None)
def _blocks_udf(block: markup.Block):
    @pandas_udf(ArrayType(StringType()))
    def split(html: pd.Series) -> pd.Series:
        return markup.blocks_series(html, block)

    return split.asNondeterministic()


def record_blocks(html: Column | str, block: markup.Block) -> Column:
    """Array of XHTML fragments, one per element matching ``block``, in page order."""
    ship()
    return _blocks_udf(block)(col(html))


def block_values(html: Column | str, block: markup.Block, picks: dict[str, markup.Pick]) -> Column:
    """Array of structs, one per element matching ``block``, in page order: the texts that each
    of ``picks`` finds in it."""
    ship()
    kind = pa.list_(pa.struct([(name, pa.list_(pa.string())) for name in picks]))

    @arrow_udf(ArrayType(StructType([StructField(name, ArrayType(StringType())) for name in picks])))
    def read(pages: pa.Array) -> pa.Array:
        reader = markup.block_reader(block, picks)
        return pa.array((reader.read(page.as_py()) for page in pages), kind)

    return read.asNondeterministic()(col(html))


def page_values(html: Column | str, parts: dict[str, Callable]) -> Column:
    """Struct of the texts that each of ``parts`` finds in the page, which is parsed once."""
    ship()
    kind = pa.struct([(name, pa.list_(pa.string())) for name in parts])

    @arrow_udf(StructType([StructField(name, ArrayType(StringType())) for name in parts]))
    def read(pages: pa.Array) -> pa.Array:
        return pa.array((markup.page_values(page.as_py(), parts) for page in pages), kind)

    return read.asNondeterministic()(col(html))


def split_records(
    df: DataFrame, block: markup.Block, html: str = "html", picks: dict[str, markup.Pick] | None = None
) -> DataFrame:
    """One row per record block with 0-based ``record_pos`` and, in ``xml``, the fragment or the
    values of ``picks``.  ``posexplode_outer`` keeps the UDF planned once; pages without blocks are
    dropped."""
    records = record_blocks(html, block) if picks is None else block_values(html, block, picks)
    return (
        df.select("*", F.posexplode_outer(records).alias("record_pos", "xml"))
        .filter(F.col("xml").isNotNull())
        .drop(html)
    )


# ---- partial responses --------------------------------------------------------------

_UPDATE = r"(?s)<update\b([^>]*)>(.*?)</update>"


def partial_updates(html: Column | str) -> Column:
    """``array<struct<update_id, content>>`` of the closed ``update`` elements inside
    ``partial-response/changes`` in document order, CDATA markers removed."""
    h = col(html)
    inside = F.regexp_extract(h, r"(?s)<partial-response\b[^>]*>.*?<changes\b[^>]*>(.*)", 1)
    raw = F.regexp_extract_all(inside, F.lit(_UPDATE), 0)
    return F.transform(
        raw,
        lambda u: F.struct(
            F.regexp_extract(u, r'(?s)^<update\b[^>]*?\bid\s*=\s*"([^"]*)"', 1).alias("update_id"),
            F.regexp_replace(F.regexp_extract(u, _UPDATE, 2), r"<!\[CDATA\[|\]\]>", "").alias("content"),
        ),
    )


def unwrap_partial(html: Column | str) -> Column:
    """HTML carried by a partial response (all update contents, in order); a page that
    is not a partial response is returned as is."""
    h = col(html)
    ups = partial_updates(h)
    is_partial = h.rlike(r"<partial-response\b")
    return F.when(is_partial, F.array_join(F.transform(ups, lambda u: u["content"]), "")).otherwise(h)


# ---- XPath helpers ------------------------------------------------------------------


def texts(doc: Column | str, path: str) -> Column:
    """All string values selected by ``path`` (text nodes or attributes)."""
    return F.xpath(col(doc), F.lit(path))


def text(doc: Column | str, path: str) -> Column:
    """First value selected by ``path``, NULL when nothing matches."""
    return F.get(texts(doc, path), 0)


def exists(doc: Column | str, path: str) -> Column:
    return F.xpath_boolean(col(doc), F.lit(f"boolean({path})"))
