"""Values of the per-site reports on small invented pages (all names, numbers and addresses
here are made up)."""

from __future__ import annotations

import pytest

from praxisgrid.plans import extraction
from praxisgrid.sources.tables import POSTAL_LOOKUP

from .pages import BAYERN, BREMEN, HAMBURG, capture, captures_df


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("crawl"))
    pages = [
        capture(1, "bremen", "detail", "https://hb.example/dpage/7/x", BREMEN),
        capture(2, "bremen", "detail", "https://hb.example/dpage/7/x", BREMEN, minutes=5),
        capture(3, "bremen", "detail", "https://hb.example/dpage/8/x", BREMEN.replace("<br>Geriatrie", "<br> ").replace("28000", "29000")),
        capture(4, "bayern", "list", "https://by.example/l", BAYERN),
        capture(5, "hamburg", "detail", "https://hh.example/AID/3/PID/4", HAMBURG),
    ]
    captures_df(spark, pages + pages[:1]).write.parquet(f"{path}/captures.parquet")
    lines = [(1, "28000,9,Bremen"), (2, "80000,1,Anderswo"), (3, "80000,12,Teststadt")]
    spark.createDataFrame(lines, POSTAL_LOOKUP).write.parquet(f"{path}/postal_lookup.parquet")
    return path


def test_bremen_specialties_count_physicians_once(spark, root):
    rows = extraction.bremen_specialty_counts(spark, root).collect()
    assert {tuple(r) for r in rows} == {("Allgemeinmedizin", 2), ("Geriatrie", 1)}


def test_bayern_records_get_the_last_lookup_line(spark, root):
    assert [tuple(r) for r in extraction.bayern_postal_enrichment(spark, root).collect()] == [(4, 0, "80000", "12", "Teststadt")]
