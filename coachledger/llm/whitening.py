"""Whitening of embeddings from exact covariances, by polarisation.

Entries are put on a grid of whole numbers, so every sum is exact whatever the
order of its parts. Two scans gather the sums: first those of the dimensions,
then the centred squares of each dimension and of each sum of two dimensions.
The covariance of two dimensions is half of what the variance of their sum
exceeds their own variances by. The matrix has one row per dimension, however
many vectors there are, and its eigenvectors are found on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachledger.llm.staging import small_batches

GRID = 64
ZERO = 1_000_000
COMPONENTS = 32
# An eigenvalue below this share of the largest one is rounding noise.
NOISE = 1e-12
_LONG = 2**62


def on_grid(vectors: np.ndarray) -> np.ndarray:
    """Entries as whole numbers: ``GRID`` steps a unit, with 0 at ``ZERO``."""
    return np.floor(GRID * vectors).astype(np.int64) + ZERO


def roomy(values: np.ndarray, largest: int) -> np.ndarray:
    """``values``, as Python's unlimited integers if results up to ``largest`` pass 64 bits."""
    return values if largest < _LONG else values.astype(object)


def largest_of(values: np.ndarray) -> int:
    """The largest absolute value."""
    return int(np.abs(values).max(initial=0))


class Centre(NamedTuple):
    """The mean of ``n`` vectors: ``whole`` is the nearest whole number of each dimension, ``rest / n`` what is left."""

    n: int
    whole: np.ndarray
    rest: list[int]

    def shares(self) -> np.ndarray:
        """What is left of the mean, as fractions."""
        return np.array([rest / self.n for rest in self.rest])

    def deviations(self, offsets: np.ndarray) -> list[int]:
        """For each row of ``offsets`` from ``whole``, the sum of squares of ``n`` times its distance from the mean."""
        most = self.n * (largest_of(offsets) + 1)
        scaled = roomy(offsets, most * most * offsets.shape[1]) * self.n - np.array(self.rest)
        return (scaled * scaled).sum(axis=1).tolist()


def comparable(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """(vec_id, embedding as doubles) of the vectors that take part, with their number and length.

    They have neither NULL nor non-finite entries, and the most frequent
    length (of two as frequent, the greater).
    """
    entries = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = entries.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    sizes = whole.groupBy(F.size("embedding").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.orderBy(F.desc("n"), F.desc("length")).first()
    length, n = (most["length"], most["n"]) if most else (0, 0)
    return small_batches(whole.where(F.size("embedding") == length)), n, length


def totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all vectors of what ``measure`` gives for a matrix of them, each task adding up its own first."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + measure(np.stack(batch["embedding"].to_list()))
        if not np.isscalar(total):
            yield pd.DataFrame({"place": np.arange(len(total)), "total": [str(x) for x in total.tolist()]})

    parts = vectors.mapInPandas(add, "place int, total string")
    return [row["total"] for row in parts.groupBy("place").agg(F.sum(F.col("total").cast(kind)).alias("total")).orderBy("place").collect()]


def sums(vectors: np.ndarray) -> np.ndarray:
    """The sum of each dimension."""
    x = on_grid(vectors)
    return roomy(x, largest_of(x) * len(x)).sum(axis=0).astype(object)


def squares_of_sums(offsets: np.ndarray) -> np.ndarray:
    """The squares of each dimension, followed by those of its sums with each later dimension, added up."""
    offsets = roomy(offsets, 4 * largest_of(offsets) ** 2 * len(offsets))
    out = []
    for i in range(offsets.shape[1]):
        pairs = offsets[:, i:] + offsets[:, i : i + 1]
        pairs[:, 0] = offsets[:, i]
        out.append((pairs * pairs).sum(axis=0))
    return np.concatenate(out).astype(object)


def covariances(centre: Centre, squares: list[int]) -> np.ndarray:
    """The covariance matrix from the sums that ``squares_of_sums`` gives, each entry rounded once."""
    n, rest, size = centre.n, centre.rest, len(centre.rest)
    first, second = np.triu_indices(size)
    spread = {}  # n^2 times the variance of a dimension (i, i) or of a sum of two
    for i, j, total in zip(first.tolist(), second.tolist(), squares):
        spread[i, j] = n * total - (rest[i] if i == j else rest[i] + rest[j]) ** 2
    matrix = np.zeros((size, size))
    for (i, j), own in spread.items():
        both = 2 * own if i == j else own - spread[i, i] - spread[j, j]
        matrix[i, j] = matrix[j, i] = both / (2 * n * n)
    return matrix


def moments(whitened: np.ndarray) -> np.ndarray:
    """The sums of the columns, followed by those of their products."""
    return np.concatenate([whitened.sum(axis=0), (whitened.T @ whitened).ravel()])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vectors`` (vec_id, embedding) on their leading principal axes, each scaled to variance 1.

    Per vector: ``whitened``, one value per component by falling variance, and
    ``deviation``, the exact sum of squares of n times its distance from the
    mean on the grid. The same in every row: ``n``, the number of vectors;
    ``explained``, each component's share of all variance; ``identity_error``,
    the largest entry by which the covariance of ``whitened`` misses the
    identity.

    Vectors that are NULL, empty, or hold NULL or non-finite entries are left
    out, as are those of another length than most. Repeated rows count as often
    as they occur. Directions without variance give no component, so a table of
    equal vectors has empty ``whitened``. Other columns are ignored.
    """
    fit, n, length = comparable(vectors)
    schema = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    sum_of = [int(total) for total in totals(fit, sums, "decimal(38,0)")]
    middle = [(2 * total + n) // (2 * n) for total in sum_of]
    centre = Centre(n, np.array(middle), [total - n * whole for total, whole in zip(sum_of, middle)])
    squares = totals(fit, lambda x: squares_of_sums(on_grid(x) - centre.whole), "decimal(38,0)")
    matrix = covariances(centre, [int(total) for total in squares])
    values, axes = np.linalg.eigh(matrix)
    kept = [i for i in range(length)[::-1] if values[i] > NOISE * values[-1]][:components]
    axes, left = axes[:, kept] / np.sqrt(values[kept]), centre.shares()

    def project(x: np.ndarray) -> np.ndarray:
        return (on_grid(x) - centre.whole - left) @ axes

    error = 0.0
    if kept:
        found = np.array(totals(fit, lambda x: moments(project(x)), "double")) / n
        means, products = found[: len(kept)], found[len(kept) :].reshape(len(kept), -1)
        error = float(np.abs(products - np.outer(means, means) - np.eye(len(kept))).max())

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["embedding"].to_list())
                far = [str(total) for total in centre.deviations(on_grid(x) - centre.whole)]
                yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "deviation": far, "whitened": list(project(x))})

    explained = F.array(*[F.lit(float(values[i] / np.trace(matrix))) for i in kept]).cast("array<double>")
    return fit.mapInPandas(place, "vec_id long, deviation string, whitened array<double>").select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        explained.alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """One row per embedding under ``root`` and component."""
    out = whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    return out.select("*", F.posexplode("whitened").alias("_place", "_value")).select(
        "vec_id",
        (F.col("_place") + 1).cast("int").alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        F.col("_value").alias("whitened"),
        F.col("explained")[F.col("_place")].alias("explained"),
        "identity_error",
    )
