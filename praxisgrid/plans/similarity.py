"""Content-similarity jobs over captured detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import similarity as SIM
from ..sources.tables import captures, ok_pages


def near_duplicate_detail_pages(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of distinct detail pages of one site (different URLs) whose shingle sets are
    nearly the same.  Per URL only its earliest capture (smallest page_id) is compared;
    that choice is a keyed ``min`` over narrow columns.  Shingle sets are computed where
    the page is read, so the HTML itself is never shuffled."""
    pages = ok_pages(captures(spark, root), kind="detail")
    first_per_url = pages.groupBy("url").agg(F.min("page_id").alias("page_id")).select("page_id")
    sets = pages.select("page_id", "site", SIM.shingle_set(F.col("html")).alias("sh")).join(
        first_per_url, "page_id", "left_semi"
    )
    return SIM.near_duplicates(sets, threshold)
