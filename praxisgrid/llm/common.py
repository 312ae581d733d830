"""What the corpus operators share: reading documents and mapping Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .. import ship

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: What stands between words.
GAP = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def map_rows(df: DataFrame, rows: Callable[[dict[str, list]], dict[str, list]], schema: str, at_once: int = 1000) -> DataFrame:
    """``df`` with ``rows`` applied to column lists of at most ``at_once`` rows; text comes
    as bytes (UTF-8).  ``rows`` returns one list per column of ``schema``."""
    ship(df.sparkSession)
    names = [x.split()[0] for x in schema.split(",")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                out = rows({n: as_bytes(c).to_pylist() for n, c in zip(part.schema.names, part.columns, strict=True)})
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in (out[n] for n in names)], names)

    return df.mapInArrow(run, schema)


def as_bytes(column: pa.Array) -> pa.Array:
    """Text without decoding it; other columns as they are."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        return column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary())
    return column


def pieces(words: list[bytes], width: int, shared: int) -> list[bytes]:
    """``words`` with those of more than ``width`` bytes cut into parts of at most that length.

    Neighbouring parts share at least ``shared`` bytes and are cut between characters.  Scripts
    without spaces have whole sentences for words."""
    if max(map(len, words), default=0) <= width:
        return words
    out = []
    for word in words:
        at = 0
        while len(word) - at > width:
            end = _character(word, at + width)
            out.append(word[at:end])
            at = _character(word, end - shared)
        out.append(word[at:])
    return out


def _character(text: bytes, at: int) -> int:
    """Where the UTF-8 character that ``at`` is in begins."""
    return next((k for k in range(at, at - 4, -1) if text[k] & 0xC0 != 0x80), at)
