"""Personal data replaced by surrogates, as column expressions only.

One pattern finds addresses, numbers, credentials and titled names.  Each is replaced by a
keyed surrogate of the same kind and format: letters stay letters of their script and case,
digits digits, hexadecimal strings hexadecimal, IP addresses valid, card numbers keep their
check digit, and first names their gender.  The replacement permutes all strings of one
format, so different originals never share a surrogate, and the same original has the same
one everywhere.  Where a text gives a name with a title, its parts are replaced in all of that
text, with or without a title.  A check over all distinct originals finds surrogates that are somebody's
real value; their originals get others, drawn again until every one is free.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from .common import documents

#: Session setting with the key of the surrogates.  Who has it can undo them, so it has no default:
#: without it, each run draws a key of its own and forgets it.
KEY_SETTING = "praxisgrid.surrogates.key"
#: Draws after which surrogates grow longer, where their format allows it.
SAME_LENGTH = 2
#: Draws after which a format counts as full, which is an error.
MOST_DRAWS = 60

TITLE = r"(?:Mrs?|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Господин|Госпожа)\.? "
PATTERNS = [
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    r"(?<![0-9+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])",
    r"(?<![0-9+(])\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![0-9])",
    r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    r"(?<![0-9A-Za-z-])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    r"\bA[KS]IA[A-Z0-9]{16}\b",
    r"(?i:\b(?:password|passwd|pwd|secret|token|api_?key)\b) ?[=:] ?[\"']?[^\s\"']{6,}",
    r"\b" + TITLE + r"\p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)?",
]
PERSONAL = "|".join(PATTERNS)
#: Texts without any of these have no match.
HINT = r"[0-9@]|[=:]|\b" + TITLE

#: Letters change within their line: vowels and consonants of each script and case, digits.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουωάέήίόύώ", "βγδζθκλμνξπρστφχψς", "ΑΕΗΙΟΥΩΆΈΉΊΌΎΏ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"]
HEX = ["0123456789abcdef"]
FIRST_NAMES = [
    ["Anna", "Maria", "Julia", "Laura", "Sophie", "Emma", "Clara", "Lucia", "Elena", "Marta", "Claire", "Alice", "Mary", "Sarah", "Emily", "Karin"],
    ["Peter", "Paul", "Thomas", "Martin", "David", "Daniel", "Lukas", "Jan", "John", "James", "Robert", "Pierre", "Louis", "Carlos", "Pablo", "Stefan"],
    ["Анна", "Мария", "Елена", "Ольга", "Ирина", "Наталья", "Татьяна", "Светлана"],
    ["Иван", "Пётр", "Сергей", "Алексей", "Дмитрий", "Николай", "Андрей", "Михаил"],
]


def _turn(key: Column, seen: Column, size: Column | int) -> Column:
    """A keyed number below ``size`` that depends on ``seen``."""
    return F.pmod(F.conv(F.substring(F.sha2(F.concat_ws("|", key, seen).cast("binary"), 256), 1, 12), 16, 10).cast("long"), F.lit(size))


def permuted(value: Column, key: Column, alphabets: list[str]) -> Column:
    """A keyed permutation of all strings of one format: each character moves within its
    alphabet by an amount that depends on those before it, then the same from the end."""

    def once(text: Column, turn: str) -> Column:
        def step(seen: Column, c: Column) -> Column:
            moved = reduce(lambda rest, a: F.when(F.instr(F.lit(a), c) > 0, F.substring(F.lit(a), ((F.instr(F.lit(a), c) - 1 + _turn(F.concat(key, F.lit(turn)), seen, len(a))) % len(a) + 1).cast("int"), F.lit(1))).otherwise(rest), reversed(alphabets), c)
            return F.concat(seen, F.when(c == "", c).otherwise(moved))

        return F.aggregate(F.split(text, ""), F.lit(""), step)

    return F.reverse(once(F.reverse(once(value, "a")), "b"))


def _ip(value: Column, key: Column) -> Column:
    """As ``permuted``, with numbers 0 to 255 for characters."""

    def once(parts: Column, turn: str) -> Column:
        step = lambda seen, n: F.concat(seen, F.array((n + _turn(F.concat(key, F.lit(turn)), F.array_join(seen.cast("array<string>"), "."), 256)) % 256))
        return F.aggregate(parts, F.array().cast("array<long>"), step)

    return F.array_join(F.reverse(once(F.reverse(once(F.split(value, r"\.").cast("array<long>"), "a")), "b")).cast("array<string>"), ".")


def _luhn(value: Column) -> Column:
    """Sum of the digits of a card number without its last one, every second digit doubled."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "").cast("array<int>")
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, (2 * d) % 10 + F.when(d > 4, 1).otherwise(0)).otherwise(d))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)))


def _card(value: Column, key: Column) -> Column:
    """All digits but the last are permuted; the last one keeps its distance from the check
    digit, so valid numbers stay valid."""
    body = F.substring(value, F.lit(1), F.length(value) - 1)
    moved = permuted(body, key, ALPHABETS[:1])
    return F.concat(moved, F.pmod(F.right(value, F.lit(1)).cast("int") + _luhn(body) - _luhn(moved), F.lit(10)).cast("string"))


def _name(value: Column, key: Column) -> Column:
    """First names change within their gender and script; other names letter by letter."""

    def one(part: Column) -> Column:
        out = permuted(part, key, ALPHABETS)
        for names in FIRST_NAMES:
            here = F.array(*map(F.lit, names))
            moved = (F.array_position(here, part) + _turn(key, F.lit(names[0]), len(names) - 1)) % len(names)
            out = F.when(F.array_contains(here, part), F.get(here, moved.cast("int"))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(value, " "), one), " ")


#: What a replaced string keeps: country code, key type, the name of a credential, a title.
KEPT = r"^(?:\+[0-9]{1,3}[ .-]?|A[KS]IA(?=[A-Z0-9]{16}$)|(?i:password|passwd|pwd|secret|token|api_?key) ?[=:] ?[\"']?|" + TITLE + ")"


def surrogate(value: Column, key: Column) -> Column:
    """What stands for a found string."""
    head = F.regexp_extract(value, KEPT, 0)
    rest = F.substring(value, F.length(head) + 1, F.length(value))
    letters = lambda text: permuted(text, key, ALPHABETS)
    mail_end = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    return (
        F.when(head.rlike("^" + TITLE), F.concat(head, _name(rest, key)))
        .when(head != "", F.concat(head, F.when(rest.rlike("^[0-9a-f]+$"), permuted(rest, key, HEX)).otherwise(letters(rest))))
        .when(F.contains(value, F.lit("@")), F.concat(letters(F.substring(value, F.lit(1), F.length(value) - F.length(mail_end))), mail_end))
        .when(value.rlike(r"^(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"), _ip(value, key))
        .when(value.rlike(r"^[0-9 -]{13,}$"), _card(value, key))
        .otherwise(letters(value))
    )


def found(text: Column) -> Column:
    """All personal data in a text, in order."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))).otherwise(F.array().cast("array<string>"))


def redrawn(value: Column, key: str, draw: int) -> Column:
    """Another surrogate for a string whose first one is taken.

    The key depends on the string, so two strings that met once go apart.  Characters that the
    permutation leaves alone are replaced before it, and after some draws names, credentials,
    mail addresses and international numbers grow, so that short formats do not run full."""
    more = max(0, draw - SAME_LENGTH)
    head = F.regexp_extract(value, KEPT, 0)
    rest = F.substring(value, F.length(head) + 1, F.length(value))
    plain = F.regexp_replace(F.regexp_replace(rest, r"[\p{Lu}&&[^A-ZА-ЯΆ-Ώ]]", "B"), r"[\p{L}&&[^A-Za-zА-Яа-яΆ-ώ]]", "b")
    masked = F.when(rest.rlike(r"[0-9\p{L}]"), plain).otherwise(F.regexp_replace(rest, ".", "b"))
    wider = (
        F.when(head.rlike("^" + TITLE), F.concat(head, plain, F.lit(("ab" * more)[:more])))
        .when(head.rlike("[=:]"), F.concat(head, masked, F.lit("0" * more)))
        .when(head.startswith("+"), F.concat(value, F.lit("0" * more)))
        .when((head == "") & F.contains(value, F.lit("@")), F.concat(F.lit(("ab" * more)[:more]), value))
        .otherwise(value)
    )
    # Bound by a lambda, ``wider`` is worked out once and not at each of its uses.
    return F.transform(F.array(wider), lambda w: surrogate(w, F.concat(F.lit(f"{key}/{draw}/"), value)))[0]


def _free(drawn: DataFrame, taken: DataFrame) -> DataFrame:
    """The rows (value, new) of ``drawn`` whose ``new`` is not in ``taken``; of several rows with
    the same ``new``, one."""
    both = drawn.select("new", "value", F.lit(0).alias("real")).unionByName(taken.select("new", F.lit(None).cast("string").alias("value"), F.lit(1).alias("real")))
    return both.groupBy("new").agg(F.min("value").alias("value"), F.max("real").alias("real")).filter("real = 0").select("value", "new")


def exceptions(originals: DataFrame, key: str, folder: str) -> DataFrame | None:
    """Surrogates (value, new) for those of the distinct ``originals`` whose first surrogate is
    the real value of an original or that of another one; None if there are no such.

    Each draw is written under ``folder``, so the work of a draw does not grow with those before."""
    spark = originals.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema("value string, new string").parquet(f"{folder}/{name}")

    first = kept(originals.select("value", surrogate(F.col("value"), F.lit(key)).alias("new")), "first")
    real = first.select(F.col("value").alias("new"))
    left = kept(first.join(_free(first, real), "value", "left_anti"), "left-0")
    taken, settled = real.unionByName(first.select("new")), None
    for draw in range(1, MOST_DRAWS + 1):
        if left.isEmpty():
            return settled
        drawn = kept(left.select("value", redrawn(F.col("value"), key, draw).alias("new")), f"drawn-{draw}")
        kept(_free(drawn, taken if settled is None else taken.unionByName(settled.select("new"))), f"settled/draw={draw}")
        settled = spark.read.schema("value string, new string").parquet(*[f"{folder}/settled/draw={n}" for n in range(1, draw + 1)])
        left = kept(drawn.join(settled, "value", "left_anti"), f"left-{draw}")
    if left.isEmpty():
        return settled
    raise ValueError(f"no free surrogates for {left.count()} values: their formats are full")


def replace_personal_data(df: DataFrame, key: str | None = None) -> DataFrame:
    """``df`` with surrogates for the personal data in ``text``; all other columns and rows stay
    as they are, and so do null and empty texts.  The same ``key`` (by default the one in session
    setting ``KEY_SETTING``) gives the same surrogates.

    Pieces between the finds and the surrogates are put together again, so a text takes time
    in proportion to its length."""
    spark, folder = df.sparkSession, fresh_dir(df.sparkSession, "surrogates")
    key = key or spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)
    df.select(F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(found(F.col("text")))).alias("value")).write.parquet(f"{folder}/finds")
    finds = spark.read.schema("text_key long, value string").parquet(f"{folder}/finds")
    others = exceptions(finds.select("value").distinct(), key, folder)
    if others is None:
        return df.withColumn("text", _replaced(F.col("text"), lambda v: surrogate(v, F.lit(key))))
    # Texts that share a key share a map, which only adds entries that they do not look up.
    finds.join(others, "value").groupBy("text_key").agg(F.map_from_entries(F.collect_set(F.struct("value", "new"))).alias("others")).write.parquet(f"{folder}/by-text")
    by_text = spark.read.schema("text_key long, others map<string, string>").parquet(f"{folder}/by-text")
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.xxhash64("text").alias("text_key")).join(by_text, "text_key", "left")
    text = _replaced(F.col("row.text"), lambda v: F.coalesce(F.col("others")[v], surrogate(v, F.lit(key))))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in df.columns])


def _replaced(text: Column, new: Callable[[Column], Column]) -> Column:
    pairs = F.transform(found(text), lambda v: F.struct(v.alias("old"), new(v).alias("new")))
    # Bound by lambdas, finds and names are worked out once and not at each of their uses.
    named = F.transform(F.array(pairs), lambda p: F.struct(p.alias("pairs"), _name_parts(p).alias("names")))
    between = F.split(text, PERSONAL, -1)
    whole = F.transform(named, lambda x: F.array_join(F.zip_with(
        F.when(F.size(x["names"]) > 0, F.transform(between, lambda piece: _renamed(piece, x["names"]))).otherwise(between),
        x["pairs"],
        lambda piece, pair: F.concat(piece, F.coalesce(pair["new"], F.lit(""))),
    ), ""))
    return F.when(F.size(found(text)) > 0, whole[0]).otherwise(text)


def _name_parts(pairs: Column) -> Column:
    """First and last names in the titled names of a text, with their surrogates."""
    parts = lambda name: F.split(F.regexp_replace(name, "^" + TITLE, ""), " ")
    titled = F.filter(pairs, lambda p: p["old"].rlike("^" + TITLE))
    return F.flatten(F.transform(titled, lambda p: F.zip_with(parts(p["old"]), parts(p["new"]), lambda a, b: F.struct(a.alias("old"), b.alias("new")))))


def _renamed(piece: Column, names: Column) -> Column:
    """A piece of text with all whole words among ``names`` replaced.  Names are letters, hyphens
    and apostrophes, so they stand for themselves in a pattern."""
    old = F.transform(names, lambda n: n["old"])
    pattern = F.concat(F.lit(r"(?<![\p{L}'-])(?:"), F.array_join(old, "|"), F.lit(r")(?![\p{L}-])"))
    new = F.transform(F.regexp_extract_all(piece, pattern, F.lit(0)), lambda hit: F.get(names, (F.array_position(old, hit) - 1).cast("int"))["new"])
    return F.array_join(F.zip_with(F.split(piece, pattern, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def replace_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their personal data replaced by surrogates."""
    return with_length(replace_personal_data(documents(spark, root)))


def with_length(df: DataFrame) -> DataFrame:
    return df.withColumn("n_chars", F.length("text").cast("long"))
