"""Text normalisation as Spark ``Column`` expressions (JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as whitespace: Unicode White_Space plus the
# ASCII information separators 0x1c-0x1f.
OUTER_WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode whitespace (including U+00A0) from both ends."""
    return F.btrim(col(c), F.lit(OUTER_WS))


def clean_text(c: Column | str) -> Column:
    """Newline, tab, CR and the literal text ``&nbsp;`` become spaces; the ends are
    stripped; inner runs of ASCII whitespace collapse to one space.  An inner U+00A0
    survives, as in the directory sites' own cleaning."""
    s = F.translate(col(c), "\n\t\r", "   ")
    s = F.replace(s, F.lit("&nbsp;"), F.lit(" "))
    s = strip_ws(s)
    return F.regexp_replace(s, r"[ \x0B\f]{2,}|[\x0B\f]", " ")


def tokens(c: Column | str, runs: bool = False) -> Column:
    """Split a name into tokens: on single spaces (empty tokens kept), or on whitespace
    runs after stripping when ``runs`` is set."""
    if runs:
        return F.split(strip_ws(c), r"(?U)[\s\x1c-\x1f]+")
    return F.split(col(c), " ")


def split_name(c: Column | str, runs: bool = False) -> Column:
    """``struct(first, last)``: the second-last and last token as they are (empty where two
    spaces meet or one trails), NULL under two tokens."""
    t = tokens(c, runs)
    ok = F.size(t) >= 2
    return F.struct(
        F.when(ok, F.element_at(t, -2)).alias("first"),
        F.when(ok, F.element_at(t, -1)).alias("last"),
    )


def token_count(c: Column | str, runs: bool = False) -> Column:
    return F.coalesce(F.size(tokens(c, runs)), F.lit(0))


# Title and organisation markers used by the Bayern directory to tell persons from
# organisations (case-sensitive substrings).
PERSON_MARKERS = ["Dr", "Dipl"]
ORGANISATION_MARKERS = ["-", "KfH", "hospital", "GmbH", "AG", "Institute", "Inst"]


def is_person(c: Column | str) -> Column:
    name = col(c)

    def any_of(words):
        out = F.lit(False)
        for w in words:
            out = out | name.contains(w)
        return out

    return F.when(any_of(PERSON_MARKERS), True).when(any_of(ORGANISATION_MARKERS), False).otherwise(True)


def join_values(arr: Column, sep: str = ", ") -> Column:
    """Join an array; NULL when the array is NULL or empty."""
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def clean_all(arr: Column) -> Column:
    return F.transform(arr, clean_text)


def drop_blank(arr: Column) -> Column:
    return F.filter(arr, lambda x: x != "")


def first(arr: Column) -> Column:
    return F.get(arr, 0)


def last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


def one_space(c: Column | str) -> Column:
    """Runs of white space as one space, none at the ends."""
    return strip_ws(F.regexp_replace(col(c), r"(?U)[\s\x1c-\x1f]+", " "))
