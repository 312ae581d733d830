"""Line-first quality rules, as column expressions only.

Every line of a text is judged by itself: its punctuation and symbols, whether it is a
navigation bar, and whether it is boilerplate.  Lines that fail are removed, and a text
that loses too much of itself with them is rejected, as is one that is very short or
mostly repeats itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import GAP, documents

SYMBOL = r"[#*$%&|<>]"
#: A word that ends in a run of symbols, or shouts.
MARKED_WORD = r"[#*$%&<>~^=_]{2,}(?=\s|$)|[!?]{2,}"
#: What separates the entries of a navigation bar.
MENU_MARK = r"\s[|»›•·>/](?=\s|$)"
STOP = r"[.!?,;:…。，]"
#: Lines that site templates and licences add to texts, in lower case.
BOILERPLATE = [
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "accept cookies",
    "subscribe to our",
    "sign up for our",
    "share on facebook",
    "share on twitter",
    "enable javascript",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "diese website verwendet cookies",
    "tous droits réservés",
    "politique de confidentialité",
    "todos los derechos reservados",
    "política de privacidad",
]
#: Of a line's words, this share may be marked.
MAX_MARKED = 0.2
#: Of a line's words, this share may stand before a menu mark.
MAX_MENU = 0.2
#: Words that a line may have without any stop or comma.
MAX_UNSTOPPED = 30
#: Boilerplate lines are short; a longer one is text that mentions the phrase.
MAX_BOILERPLATE_WORDS = 25
#: A text may lose this share of its words with the failed lines.
MAX_LOST = 0.3


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP), "")


def line_fault(line: Column, n_words: Column) -> Column:
    """Why a line fails (``symbols``, ``navigation``, ``no stops``, ``boilerplate``), or null."""
    low = F.lower(line)
    phrase = reduce(lambda a, b: a | b, (F.contains(low, F.lit(p)) for p in BOILERPLATE))
    return (
        F.when(F.regexp_count(line, F.lit(MARKED_WORD)) > MAX_MARKED * n_words, "symbols")
        .when(F.regexp_count(line, F.lit(MENU_MARK)) > MAX_MENU * n_words, "navigation")
        .when((n_words > MAX_UNSTOPPED) & ~line.rlike(STOP), "no stops")
        .when((n_words <= MAX_BOILERPLATE_WORDS) & phrase, "boilerplate")
    )


def repeated_words(df: DataFrame, words: str, out: str, window: int = 3) -> DataFrame:
    """Adds ``out``: how many words of array column ``words`` lie in a window of ``window``
    words that the array holds twice or more.

    Windows are hashed and sorted within their row, so equal ones become neighbours; then the
    stretches that repeated windows cover are added up."""
    last = F.size(words) - window
    hashes = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(F.xxhash64(*[F.get(F.col(words), i + k) for k in range(window)]).alias("h"), i.alias("i"))))
    twice = F.filter(
        "sorted_windows",
        lambda x, i: F.coalesce(F.get(F.col("sorted_windows"), i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(F.col("sorted_windows"), i + 1)["h"] == x["h"], F.lit(False)),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, i: F.struct((seen["n"] + i + window - F.greatest(i, seen["end"])).alias("n"), (i + window).alias("end")),
        lambda seen: seen["n"],
    )
    return df.withColumn("sorted_windows", F.sort_array(hashes)).withColumn(out, F.coalesce(covered, F.lit(0)).cast("long")).drop("sorted_windows")


def judge(df: DataFrame) -> DataFrame:
    """One row per row of ``df`` with ``doc_id``, the counts, ``base_failed``, ``kept``,
    ``clean_text`` (without the lines that failed) and ``other`` (all columns but the text).

    A null text counts as empty, and a text of fewer than 50 words is never kept.  Rows keep
    their number."""
    text = F.coalesce("text", F.lit(""))
    other = F.struct(*[F.col(f"`{c}`") for c in df.columns if c.lower() != "text"]).alias("other")
    own = df.select("doc_id", other, text.alias("text"), words_of(text).alias("words"), F.split(text, "\n").alias("lines"))
    full = F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = repeated_words(own, "words", "n_repeat_words").select(
        "doc_id",
        "other",
        "n_repeat_words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", GAP, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
        F.transform("lines", lambda x: F.struct(x.alias("line"), F.size(words_of(x)).alias("n_words"))).alias("lines"),
    )
    ruled = counted.withColumn("lines", F.transform("lines", lambda x: F.struct(x["line"].alias("line"), x["n_words"].alias("n_words"), line_fault(x["line"], x["n_words"]).alias("fault"))))
    lost = F.aggregate(F.filter("lines", lambda x: x["fault"].isNotNull()), F.lit(0), lambda n, x: n + x["n_words"])
    return (
        ruled.withColumn("n_lost_words", lost.cast("long"))
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_lost_words") <= MAX_LOST * F.col("n_words")))
        .withColumn("clean_text", F.array_join(F.transform(F.filter("lines", lambda x: x["fault"].isNull()), lambda x: x["line"]), "\n"))
        .drop("lines")
    )


def good_texts(df: DataFrame) -> DataFrame:
    """The rows of ``df`` that the rules keep, their texts without the lines that failed and
    ``n_chars`` to match; other columns stay.

    Null and short texts go, repeated rows are judged alike, and an empty table stays empty."""
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    row = F.struct(*[(new[c] if c in new else F.col("other").getField(c)).alias(c) for c in df.columns])
    # Not a filter: that would be pushed below the counts and work them out again and again.
    return judge(df).select(F.inline(F.when(F.col("kept"), F.array(row))))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what the quality rules count and whether the document is kept."""
    return judge(documents(spark, root)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words")
