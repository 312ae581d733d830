"""URL handling: canonical form, request keys, query parameters and link resolution.

Everything except link resolution is a built-in Spark expression.  Resolving a relative
reference against its page (RFC 3986 section 5) is done by the standard library's
``urljoin`` inside an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from .text import col

_URL_PARTS = r"^([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?([^#]*))?"


def canonical_url(url: Column | str) -> Column:
    """Lower-case scheme and host, drop the ``#`` fragment, and sort query parameters by
    name then value (each parameter's text is kept as written)."""
    u = F.regexp_replace(col(url), r"(?s)#.*$", "")
    scheme = F.lower(F.regexp_extract(u, _URL_PARTS, 1))
    authority = F.lower(F.regexp_extract(u, _URL_PARTS, 2))
    path = F.regexp_extract(u, _URL_PARTS, 3)
    query = F.regexp_extract(u, _URL_PARTS, 5)
    params = F.transform(
        F.split(query, "&"),
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("name"),
            F.when(F.instr(p, "=") > 0, F.substr(p, F.instr(p, "=") + 1)).otherwise(F.lit("")).alias("value"),
            p.alias("text"),
        ),
    )
    ordered = F.array_join(F.transform(F.array_sort(params), lambda s: s["text"]), "&")
    return F.concat(scheme, authority, path, F.when(query != "", F.concat(F.lit("?"), ordered)).otherwise(F.lit("")))


def request_key(method: Column | str, url: Column | str, body: Column | str) -> Column:
    """``method + ' ' + canonical(url) + ' ' + body`` (empty for NULL)."""
    return F.concat(col(method), F.lit(" "), canonical_url(url), F.lit(" "), F.coalesce(col(body), F.lit("")))


def query_param(url: Column | str, name: str) -> Column:
    return F.try_parse_url(col(url), F.lit("QUERY"), F.lit(name))


def host(url: Column | str) -> Column:
    return F.lower(F.try_parse_url(col(url), F.lit("HOST")))


def between(url: Column | str, left: str, right: str | None) -> Column:
    """Text between the first ``left`` and the next ``right`` (NULL when absent)."""
    import re

    pat = re.escape(left) + (r"(.*?)" + re.escape(right) if right else r"(.*)$")
    c = col(url)
    return F.when(c.rlike(pat), F.regexp_extract(c, pat, 1))


def set_query_param(url: Column | str, name: str, value: Column) -> Column:
    """Replace the value of ``name`` in the query (or append the parameter)."""
    c = col(url)
    pat = rf"([?&]){name}=[^&#]*"
    has = c.rlike(pat)
    replaced = F.regexp_replace(c, pat, F.concat(F.lit("$1" + name + "="), value.cast("string")))
    sep = F.when(F.instr(c, "?") > 0, F.lit("&")).otherwise(F.lit("?"))
    appended = F.concat(c, sep, F.lit(name + "="), value.cast("string"))
    return F.when(has, replaced).otherwise(appended)


def resolve_url(base: Column | str, ref: Column | str) -> Column:
    """Resolve ``ref`` against ``base`` by the standard relative-reference rules."""
    from .. import ship

    ship()
    return _resolve(col(base), col(ref))


@pandas_udf(StringType())
def _resolve(base: pd.Series, ref: pd.Series) -> pd.Series:
    out = []
    for b, r in zip(base, ref):
        if r is None or b is None:
            out.append(None)
        else:
            try:
                out.append(urljoin(b, r))
            except ValueError:
                out.append(None)
    return pd.Series(out, dtype=object)


def form_encode(c: Column | str) -> Column:
    """``application/x-www-form-urlencoded`` value: UTF-8 percent-encoding, space as
    ``+``, unreserved characters kept."""
    encoded = F.replace(F.url_encode(col(c)), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


# ---- the same rules in DuckDB SQL, for the statements the tests compare jobs with -----------

_SQL_URL_PARTS = r"'^([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?([^#]*))?'"


def canonical_url_sql(u: str) -> str:
    """DuckDB expression equal to ``canonical_url`` for the SQL column ``u``."""
    v = f"regexp_replace({u}, '(?s)#.*$', '')"
    q = f"regexp_extract({v}, {_SQL_URL_PARTS}, 5)"
    params = (
        f"list_transform(string_split({q}, '&'), lambda p: {{'n': split_part(p, '=', 1), "
        f"'v': case when strpos(p, '=') > 0 then substr(p, strpos(p, '=') + 1) else '' end, 't': p}})"
    )
    return (
        f"concat(lower(regexp_extract({v}, {_SQL_URL_PARTS}, 1)), lower(regexp_extract({v}, {_SQL_URL_PARTS}, 2)), "
        f"regexp_extract({v}, {_SQL_URL_PARTS}, 3), case when {q} <> '' then '?' || "
        f"array_to_string(list_transform(list_sort({params}), lambda s: s.t), '&') else '' end)"
    )


def request_key_sql(method: str = "method", url: str = "url", body: str = "body") -> str:
    """DuckDB expression equal to ``request_key``."""
    return f"concat({method}, ' ', {canonical_url_sql(url)}, ' ', coalesce({body}, ''))"
