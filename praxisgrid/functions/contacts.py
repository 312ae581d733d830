"""Contact and identifier rules: scrambled e-mails, map links, labelled numbers, phones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import clean_text, col, one_space

# The 61-character ring the Baden directory scrambles e-mail addresses with (it has no 0).
EMAIL_RING = "123456789qwertzuiopasdfghjklyxcvbnmMNBVCXYLKJHGFDSAPOIUZTREWQ"
# Decoding moves each ring character 30 places back, i.e. 31 places forward.
EMAIL_SHIFT = 31


def decode_email(c: Column | str) -> Column:
    """Reverse the text, map ring character ``A[i]`` to ``A[(i + 31) mod 61]`` (other
    characters pass through), then strip ``@`` from both ends."""
    shifted = EMAIL_RING[EMAIL_SHIFT:] + EMAIL_RING[:EMAIL_SHIFT]
    return F.btrim(F.translate(F.reverse(col(c)), EMAIL_RING, shifted), F.lit("@"))


def encode_email(c: Column | str) -> Column:
    """Inverse of ``decode_email`` for addresses without outer ``@`` (used in tests)."""
    shifted = EMAIL_RING[EMAIL_SHIFT:] + EMAIL_RING[:EMAIL_SHIFT]
    return F.reverse(F.translate(col(c), shifted, EMAIL_RING))


_MAP = r"window\.open(.*?)&output=embed"


def map_link(onclick: Column | str) -> Column:
    """Text between ``window.open`` and ``&output=embed`` without ``(`` and ``'``."""
    c = col(onclick)
    return F.when(c.rlike(_MAP), F.translate(F.regexp_extract(c, _MAP, 1), "('", ""))


def map_link_invalid(onclick: Column | str) -> Column:
    c = col(onclick)
    return c.isNotNull() & ~c.rlike(_MAP)


def labeled_line(lines: Column, label: str) -> Column:
    """The last line containing ``label``."""
    return F.try_element_at(F.filter(lines, lambda x: x.contains(label)), F.lit(-1))


def number_after_colon(line: Column) -> Column:
    """Integer between the first and second colon, trimmed (leading zeros are lost)."""
    return clean_text(F.split_part(line, F.lit(":"), F.lit(2))).try_cast("bigint")


def labeled_phones(lines: Column, labels: list[str]) -> Column:
    """Lines containing one of ``labels``, reduced to the part after the first colon."""

    def keep(x):
        cond = F.lit(False)
        for lab in labels:
            cond = cond | x.contains(lab)
        return cond

    return F.transform(F.filter(lines, keep), lambda x: F.split_part(x, F.lit(":"), F.lit(2)))


def split_address(lines: Column | str) -> Column:
    """``struct(street, postal_code, town)`` of the two lines of an address, white space collapsed.
    The postal code is the town line's first word if it has five digits, as text; else it is NULL
    and the town is the whole line."""
    street, town_line = one_space(F.get(col(lines), 0)), one_space(F.get(col(lines), 1))
    has_code = town_line.rlike("^[0-9]{5}( |$)")
    return F.struct(
        street.alias("street"),
        F.when(has_code, F.left(town_line, F.lit(5))).alias("postal_code"),
        F.when(has_code, F.substring(town_line, 7, 1 << 30)).otherwise(town_line).alias("town"),
    )
