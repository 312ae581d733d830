"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``; so a lost executor costs part of one stage.  All
but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praxisgrid.llm import bpe, common, mixing, personal_data, quality_rules, simhash
from praxisgrid.session import fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without their navigation and licence lines."""
    return quality_rules.good_texts(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.first_of_each_group(docs)


def anonymous_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return personal_data.with_length(personal_data.replace_personal_data(docs))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The parts of documents that a mix of the sources by target weights takes."""
    return mixing.mixed_texts(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids (little-endian, four bytes each) of each text, and their number."""
    ids = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("personal data", anonymous_documents),
    ("source mixing", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; returns the last one's rows."""
    docs, folder = common.documents(spark, root), fresh_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}.parquet"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
