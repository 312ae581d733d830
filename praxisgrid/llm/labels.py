"""Labelled documents for training: which rows may be learned from, and a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def held_out(folds: int, kept_back: int) -> Column:
    return F.coalesce(fold(folds) == kept_back, F.lit(False))


def sample(spark: SparkSession, root: str, label: str, folds: int, kept_back: int, most: int) -> DataFrame:
    """``(label, text)`` of at most ``most`` labelled documents per label value, chosen by a
    hash of doc_id, none of them from the fold that is kept back."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(folds, kept_back)).select("doc_id", F.col(label).alias("label")).distinct()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.filter("label = 0").orderBy(*order).limit(most).unionByName(known.filter("label = 1").orderBy(*order).limit(most))
    # The broadcast side has at most 2 x ``most`` rows.
    documents = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return documents.join(F.broadcast(chosen), "doc_id").select(F.col("label").cast("int").alias("label"), F.coalesce("text", F.lit("")).alias("text"))
