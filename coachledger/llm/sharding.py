"""Weighted rendezvous hashing of rows to shards.

Every shard draws a number from a hash of the row's key and the shard's own
number, scaled by the shard's weight; the highest draw takes the row. A draw
depends on nothing but the key and that one shard, so a shard that joins
takes rows only into itself, and the rows of a shard that leaves are the only
ones that move. All of it is built-in column expressions.

Rows with equal keys share a shard. A NULL key counts as a key of its own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachledger.llm.staging import PART, numbered, staged

SHARDS = 8


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of ``key``; ``weights`` maps each shard's number to its share of the rows."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every shard needs a weight above 0")
    shards = F.array(*[F.struct(F.lit(n).alias("shard"), F.lit(float(w)).alias("weight")) for n, w in sorted(weights.items())])

    def draw(shard: Column) -> Column:
        uniform = (F.pmod(F.xxhash64(shard["shard"], key), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((shard["weight"] / -F.log(uniform)).alias("draw"), shard["shard"].alias("shard"))

    return F.array_max(F.transform(shards, draw))["shard"]


def assign_shards(docs: DataFrame, key: str, weights: Mapping[int, float], grown: Mapping[int, float]) -> DataFrame:
    """``docs`` with ``shard`` and ``grown_shard``, the shard once the shards are those of ``grown``."""
    return docs.withColumns(
        {"shard": rendezvous_shard(F.col(key), weights), "grown_shard": rendezvous_shard(F.col(key), grown)}
    )


def write_shards(sharded: DataFrame, path: str, files_per_shard: int = 16) -> None:
    """Write each shard's rows to its own folder ``shard=N`` under ``path``, in several files each."""
    salt = F.pmod(F.xxhash64(*[c for c, kind in sharded.dtypes if not kind.startswith("map")]), F.lit(files_per_shard))
    sharded.repartition(F.col("shard"), salt).write.partitionBy("shard").parquet(path)


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's shard, its place there, and its shard if there were one more.

    One row per row of ``docs``. ``size`` is the text's UTF-8 length plus 1
    and ``text_crc32`` its checksum; a NULL text counts as empty. ``slot``
    numbers a shard's rows from 0 without gaps. Repeated rows stay and get
    slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    even = {n: 1.0 for n in range(shards)}
    assigned = assign_shards(narrow, "doc_id", even, even | {shards: 1.0})
    table = staged(assigned.withColumn(PART, F.spark_partition_id()), "shards")
    return numbered(table, ["shard"], ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shards of all documents under ``root``."""
    return shard_documents(spark.read.parquet(f"{root}/documents.parquet"))
