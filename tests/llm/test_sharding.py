"""Rendezvous hashing: weights, stability when shards join or leave, and gapless places."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coachledger.llm.sharding import rendezvous_shard, shard_documents, write_shards


def shards_of(spark, weights):
    keys = spark.range(20_000).select("id", rendezvous_shard(F.col("id"), weights).alias("shard"))
    return {r.id: r.shard for r in keys.collect()}


def test_weights_and_few_moves(spark):
    three, more = shards_of(spark, {0: 1, 1: 1, 2: 2}), shards_of(spark, {0: 1, 1: 1, 2: 2, 7: 1})
    assert abs(Counter(three.values())[2] - 10_000) < 400
    moved = {key for key in three if three[key] != more[key]}
    assert {more[key] for key in moved} == {7} and abs(len(moved) - 4_000) < 300
    fewer = shards_of(spark, {0: 1, 2: 2})
    assert all(fewer[key] == three[key] for key in three if three[key] != 1)
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), {0: 0})


def test_places_have_no_gaps(spark, tmp_path):
    texts = [None, "", "é", "same", "same"] * 40
    rows = [(n // 2, text, 99) for n, text in enumerate(texts)] + [(None, "no id", 99)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(5)
    out = shard_documents(docs).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in out) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows
    )
    for shard in range(8):
        places = sorted(r.slot for r in out if r.shard == shard)
        assert places == list(range(len(places)))
    assert all(r.grown_shard in (r.shard, 8) for r in out)
    assert shard_documents(docs.limit(0)).count() == 0
    write_shards(docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), {0: 1, 1: 1})), str(tmp_path / "out"), 2)
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)
