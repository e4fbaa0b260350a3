"""The corpus pipeline: each stage's decisions on a small corpus with planted cases."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from coachledger.llm import personal_data


def test_stages_drop_what_they_should_and_keep_the_rest(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    item = spark.read.parquet(f"{root}/benchmark.parquet").where("length(text) > 100").first()
    clean = docs.first()
    # Made-up documents: a copy, one with a benchmark item, one with an invented address, and one without text.
    planted = [
        (10_001, clean.text.replace(" ", "  "), "en", "x", 0),
        (10_002, f"Some words before it. {item.text} Some words after it.", "en", "x", 0),
        (10_003, "Write to someone@mail.test about the thing that was there and the other thing.", "en", "x", 0),
        (10_004, None, "en", "x", 0),
    ]
    docs = docs.unionByName(spark.createDataFrame(planted, docs.schema))
    left, texts = [], {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.staged(stage(spark, docs, root), "test-stage")
        assert after.columns == docs.columns
        texts = {r.doc_id: r.text for r in after.collect()}
        left.append({doc_id for doc_id in (10_001, 10_002, 10_003, 10_004) if doc_id in texts})
        docs = after
    assert left == [{10_001, 10_002, 10_003}, {10_002, 10_003}, {10_003}, {10_003}]
    assert texts[10_003].startswith("Write to <EMAIL> about")
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == len(texts)
    assert [r.doc_id for r in packed.where("length(ids) <> 4 * length").collect()] == []


def test_repeated_rows_become_one_and_empty_tables_stay_empty(spark, prose):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    schema = spark.read.parquet(f"{root}/documents.parquet").schema
    text = prose(1, 80)
    rows = [(5, text, "en", "x", 1), (5, text, "en", "x", 1), (5, text, "en", "y", 1), (9, text, "en", "x", 1), (11, prose(2, 80), "en", None, None)]
    group = dict(corpus_pipeline.STAGES)["near-duplicates"]
    assert sorted(tuple(r)[0] for r in group(spark, spark.createDataFrame(rows, schema), root).collect()) == [5, 11]
    docs = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
        assert docs.isEmpty()


def test_masking_learns_from_every_document(spark, monkeypatch):
    """The numbers, one in each of 40,000 documents, are made up for the test."""
    learned, staged = {}, personal_data.staged
    monkeypatch.setattr(personal_data, "staged", lambda table, name: learned.setdefault(name, staged(table, name)))
    text = F.concat(F.lit("a total of "), F.col("id") + 1_000_000)
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.length(text).cast("long").alias("n_chars"))
    assert corpus_pipeline.without_personal_data(spark, docs, "").count() == 40_000
    seven_digits = learned["personal-data-examples"].where("digits = 7 AND others = 0 AND label = 0 AND letter_before = 0")
    assert seven_digits.agg(F.sum("weight")).first()[0] >= 40_000
