"""Exact search against a sort of all products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from coachledger.llm import topk_search


def test_best_products_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "TILE_ROWS", 16)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(120, 6)).round(1)
    vectors[40:80] = vectors[40]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (204, [1.0, 2.0]), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    found = topk_search.top_products(df.where("id % 10 = 0"), df, 5).collect()
    whole = np.floor(vectors * 1024).astype(int)
    for query in range(0, 120, 10):
        scores = sorted((-int(whole[query] @ whole[i]), i) for i in range(120) if i != query)[:5]
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert got == [(n + 1, i, -score) for n, (score, i) in enumerate(scores)]
    assert {r.query_id for r in found} == set(range(0, 120, 10))


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "id long, vector array<double>")
    assert topk_search.top_products(df.where("id = 0"), df, 5).select("vec_id").collect() == [(1,)]
    assert topk_search.top_products(df.where(F.lit(False)), df, 5).count() == 0
    assert topk_search.top_products(df, df.where(F.lit(False)), 5).count() == 0
