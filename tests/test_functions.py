"""Column functions and small operators on hand-made values."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from praxisgrid.functions import contacts as C
from praxisgrid.functions import text as T
from praxisgrid.functions import urls as U


def one(spark, col, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first().out


def test_clean_text(spark):
    assert one(spark, T.clean_text("s"), " a&nbsp;\n b\t") == "a b"
    assert one(spark, T.clean_text("s"), " x y ") == "x y"


def test_split_name(spark):
    n = one(spark, T.split_name("s"), "Anna Muster ")
    assert (n.first, n.last) == ("Muster", "")
    n = one(spark, T.split_name("s"), "Muster")
    assert (n.first, n.last) == (None, None)
    n = one(spark, T.split_name("s", runs=True), "  Cem   Probe ")
    assert (n.first, n.last) == ("Cem", "Probe")


def test_is_person(spark):
    got = [one(spark, T.is_person("s"), v) for v in ["Anna Muster-Probe", "Dr. Anna Muster-Probe", "Klinik Dresden GmbH"]]
    assert got == [False, True, True]


def test_decode_email(spark):
    assert one(spark, C.decode_email("s"), "@ILF.YRD4SWY@FO3G@") == "info@example.org"


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet="abcxyzQWE123456789.-_@", min_size=1, max_size=20).filter(lambda s: not s.startswith("@") and not s.endswith("@")))
def test_email_round_trip(spark, s):
    assert one(spark, C.decode_email(C.encode_email("s")), s) == s


def test_lanr(spark):
    lines = F.array(F.lit("LANR: 1"), F.lit("BSNR: 2"), F.lit("LANR: 03"))
    df = spark.range(1).select(C.number_after_colon(C.labeled_line(lines, "LANR")).alias("n"))
    assert df.first().n == 3


def test_map_link(spark):
    assert one(spark, C.map_link("s"), "window.open('http://maps.example/?q=1&output=embed')") == "http://maps.example/?q=1"
    assert one(spark, C.map_link_invalid("s"), "alert(1)") is True


def test_canonical_url(spark):
    got = one(spark, U.canonical_url("s"), "HTTPS://Www.X.Example/a/B?z=1&a-b=2&a=3#frag")
    assert got == "https://www.x.example/a/B?a=3&a-b=2&z=1"


def test_split_address(spark):
    split = lambda town: tuple(spark.range(1).select(C.split_address(F.array(F.lit(" Am\u00a0 Test  1"), F.lit(town))).alias("v")).first().v)
    assert split(" 04000  Bad Teststadt ") == ("Am Test 1", "04000", "Bad Teststadt")
    assert split("Teststadt") == ("Am Test 1", None, "Teststadt")
    assert split("040001 Teststadt") == ("Am Test 1", None, "040001 Teststadt")


def test_build_requests(spark):
    from praxisgrid.operators.requests import build_requests

    df = spark.createDataFrame([("Kinder- und Jugendmedizin", "Mitte Süd", 3)], "f string, s string, n int")
    get = build_requests(df, "https://x.example/s?fach={f}&page={n}").first()
    assert (get.method, get.url, get.body) == ("GET", "https://x.example/s?fach=Kinder-+und+Jugendmedizin&page=3", None)
    post = build_requests(df, F.lit("https://x.example/s"), form={"Fachgebiet": "f", "Stadtteil": "s"}).first()
    assert post.method == "POST"
    assert post.body == "Fachgebiet=Kinder-+und+Jugendmedizin&Stadtteil=Mitte+S%C3%BCd"


def test_all_white_space_is_cut_off_the_ends(spark):
    """The same characters as Python's ``strip``, whatever stands inside."""
    white = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
    rows = [white + "a" + white + "b" + white, white, "", "a  \x0b b\x0cc d", "ä\u200b ", None]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, s string")
    got = df.orderBy("i").select(T.strip_ws("s"), T.clean_text("s")).collect()
    assert [r[0] for r in got] == [r and r.strip() for r in rows]
    assert [r[1] for r in got[1:]] == ["", "", "a b c d", "ä\u200b", None]
