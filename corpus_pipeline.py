"""Preparing a corpus for training: five stages from raw documents to packed sequences.

Each stage takes (spark, docs, root) and returns a DataFrame. ``run`` writes
every stage's result as Parquet under the session's shared folder and reads it
back for the next, so a lost executor repeats one stage at most. All stages but
the last return the columns of ``documents``.

An empty table gives an empty result. Rows without text go in the first stage.
Repeated rows of one document become one row in the second; rows without a
``doc_id`` pass it as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachledger.llm.decontamination import benchmark_leaks
from coachledger.llm.language_id import keep_identified
from coachledger.llm.near_duplicates import group_near_duplicates
from coachledger.llm.packing import pack_pieces, token_pieces
from coachledger.llm.personal_data import redact_personal_data
from coachledger.llm.staging import staged
from coachledger.operators.joins import checked_broadcast


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``dropped``."""
    ids = staged(dropped.select("doc_id").distinct(), "dropped-documents")
    return docs.join(checked_broadcast(ids), "doc_id", "left_anti").select(*docs.columns)


def one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``doc_id``: of several, the one whose text comes first. Rows without an id all stay."""
    repeated = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    repeated = staged(repeated.select("doc_id"), "repeated-documents")
    if repeated.isEmpty():
        return docs
    rows = docs.join(checked_broadcast(repeated), "doc_id", "left_semi")
    first = rows.groupBy("doc_id").agg(F.min(F.struct("text", *[c for c in docs.columns if c != "text"])).alias("_row"))
    return without(docs, repeated).unionByName(first.select("_row.*").select(*docs.columns))


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text in any of the languages that ``docs`` is labelled with."""
    return keep_identified(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once."""
    return one_row_each(without(docs, group_near_duplicates(docs).where(~F.col("kept"))))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, also with other numbers or names."""
    return without(docs, benchmark_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data in the texts; ``n_chars`` follows."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens, each piece with its sequence and offset there."""
    return pack_pieces(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("language", known_languages),
    ("near-duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
