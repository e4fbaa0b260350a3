"""Whitening against covariances in exact fractions, and its odd cases."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from coachledger.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>"


def exact_covariance(vectors: list[list[float]]) -> tuple[list[list[int]], list[Fraction], np.ndarray]:
    """The grid values, their means and their covariance, without any rounding before the last step."""
    x = [[math.floor(64 * c) + 1_000_000 for c in vector] for vector in vectors]
    n, size = len(x), range(len(x[0]))
    mean = [Fraction(sum(row[d] for row in x), n) for d in size]
    cov = [[float(sum((row[a] - mean[a]) * (row[b] - mean[b]) for row in x) / n) for b in size] for a in size]
    return x, mean, np.array(cov)


@pytest.mark.parametrize("scale", [0.3, 3e8])
def test_components_are_those_of_the_exact_covariance(spark, scale):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(60, 5)) @ draw.normal(size=(5, 5)) * scale).tolist()
    vectors[1] = vectors[0]
    got = whiten(spark.createDataFrame(list(enumerate(vectors)), SCHEMA).repartition(7), components=4).orderBy("vec_id").collect()
    x, mean, cov = exact_covariance(vectors)
    values = np.linalg.eigvalsh(cov)[::-1]
    assert [r.deviation for r in got] == [sum((60 * c - 60 * m) ** 2 for c, m in zip(row, mean)) for row in x]
    assert np.allclose(got[0].explained, values[:4] / values.sum(), rtol=1e-9)
    white = np.array([r.whitened for r in got])
    assert np.allclose(white.T @ white / 60, np.eye(4), atol=1e-7) and np.allclose(white.mean(axis=0), 0, atol=1e-7)
    centred = np.array([[float(c - m) for c, m in zip(row, mean)] for row in x])
    axes = centred.T @ white / 60 / np.sqrt(values[:4])
    assert np.allclose(cov @ axes, axes * values[:4], rtol=1e-6, atol=1e-6 * values[0])
    assert all(r.n == 60 and r.identity_error < 1e-7 for r in got)


def test_vectors_that_take_no_part(spark):
    rows = [(1, [0.0, 1.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (None, [3.0, 3.0])]
    odd = [(5, None), (6, []), (7, [1.0, None]), (8, [float("nan"), 1.0]), (9, [float("-inf"), 1.0]), (10, [1.0, 2.0, 3.0])]
    plain, mixed = (whiten(spark.createDataFrame(r, SCHEMA).withColumn("n", F.lit("clash"))) for r in (rows, rows + odd))
    assert mixed.count() == 4 and {r.n for r in mixed.collect()} == {4}
    assert sorted(map(str, plain.select("vec_id", "deviation").collect())) == sorted(map(str, mixed.select("vec_id", "deviation").collect()))


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    same = whiten(spark.createDataFrame([(1, [2.0, 1.0]), (2, [2.0, 1.0])], SCHEMA))
    assert [(r.whitened, r.deviation, r.identity_error) for r in same.collect()] == [([], 0, 0.0)] * 2
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
