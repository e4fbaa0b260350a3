"""Fingerprints: edits, order of documents, and odd cases."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from coachledger.llm.fingerprints import PIECES, fingerprint_documents, fingerprint_edits, fingerprints, likeness

SCHEMA = "doc_id long, text string"


def alike(spark, pairs):
    """The likeness of the fingerprints of each pair of texts."""
    rows = [(n, *fingerprints(list(pair))) for n, pair in enumerate(pairs)]
    table = spark.createDataFrame(rows, "n int, a string, b string")
    return [r.x for r in table.select("n", likeness(F.col("a"), F.col("b")).alias("x")).orderBy("n").collect()]


def test_edits_move_a_fingerprint_little_and_other_texts_have_another(spark, prose):
    texts = [prose(n, 30 + 40 * n) for n in range(20)]
    edited = [text[: len(text) // 2] + " some new words " + text[len(text) // 2 :] for text in texts]
    cut = [text[len(text) // 10 :] for text in texts]
    assert min(alike(spark, zip(texts, edited))) > 0.75
    assert min(alike(spark, zip(texts, cut))) > 0.7
    assert max(alike(spark, zip(texts, texts[1:]))) < 0.3
    assert alike(spark, [("", ""), ("a", ""), (texts[0], texts[0]), ("a", "b" * 10**6)]) == [1, 0, 1, 0]


def test_signatures_are_short_and_the_same_wherever_a_text_stands(prose):
    texts = ["", "a", "ab" * 50_000, "a" * 10**6, prose(1, 20_000), "é" * 70, prose(2, 9)]
    together = fingerprints(texts)
    assert together == [fingerprints([text])[0] for text in texts]
    assert all(len(part) <= PIECES for one in together for part in one.split(":")[1:])


def test_every_document_meets_the_next_one(spark, prose):
    texts = [prose(n, n % 37) for n in range(300)] + [None, "", "x" * 200_000, "x" * 200_000]
    rows = [(7 * n - 100, text) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows[::-1], SCHEMA).withColumn("fingerprint", F.lit(1)).repartition(5)
    got = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    plain = {r.doc_id: r.fingerprint for r in fingerprint_documents(docs).collect()}
    assert len(got) == len(rows)
    for (doc_id, text), (following, other) in zip(rows, rows[1:] + rows[:1]):
        text, other, row = text or "", other or "", got[doc_id]
        edited = text[: len(text) - len(text) // 4] + other[: len(text) // 4]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint, row.next_fingerprint) == (plain[doc_id], plain[following])
        assert [row.edited_fingerprint] == fingerprints([edited])


def test_missing_and_repeated_ids(spark):
    rows = [(None, "b"), (5, "abcd"), (5, "abcd"), (5, None)]
    got = fingerprint_edits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 1), (5, 0), (5, 4), (5, 4)]
    alone = fingerprint_edits(spark.createDataFrame([(1, "abcd")], SCHEMA)).collect()
    assert [(r.edited_sha256, r.next_fingerprint) for r in alone] == [(hashlib.sha256(b"abca").hexdigest(), alone[0].fingerprint)]
    assert fingerprint_edits(spark.createDataFrame([], SCHEMA)).collect() == []
