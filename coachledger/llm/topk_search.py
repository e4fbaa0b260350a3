"""Exact search for the vectors with the highest inner products.

Vectors are packed into tiles, matrices of up to ``TILE_ROWS`` rows. Each tile
of queries meets each tile of candidates once, in blocks dealt over the
cluster, and their matrix product gives all scores of the pair. Only the best
``k`` of each query leave a product; they are merged with the lists that the
same task has from other tiles, then with those of other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachledger.llm.staging import staged

TILE_ROWS = 2048
SCALE = 1024
HELD_QUERIES = 100_000
EXACT_DOUBLE = float(2**53)

_TILE = "size int, ids binary, vectors binary"


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False)
    )


def tiles_of(vectors: DataFrame) -> DataFrame:
    """``vectors`` (id, vector) as tiles: rows of equal ``size``, their ids, and their components times ``SCALE``, floored."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def tile(size: int) -> pd.DataFrame:
            ids, rows = zip(*waiting.pop(size))
            grid = np.floor(np.array(rows, dtype=np.float64).reshape(len(ids), size) * SCALE)
            return pd.DataFrame({"size": [size], "ids": [np.array(ids, dtype=np.int64).tobytes()], "vectors": [grid.tobytes()]})

        for batch in batches:
            for name, vector in zip(batch["id"], batch["vector"]):
                waiting.setdefault(len(vector), []).append((name, vector))
                if len(waiting[len(vector)]) == TILE_ROWS:
                    yield tile(len(vector))
        for size in list(waiting):
            yield tile(size)

    return vectors.mapInPandas(pack, _TILE)


def best_of_tiles(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, id, score) of each query's ``k`` highest products; smaller ids first among equals, own ids left out."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(queries.shape[1], 1)
    if bound < EXACT_DOUBLE:
        scores = (queries @ vectors.T).astype(np.int64)
    else:
        scores = queries.astype(np.int64) @ vectors.astype(np.int64).T
    least = -(2**62)
    scores[query_ids[:, None] == ids[None, :]] = least
    rows = np.arange(len(query_ids))[:, None]
    if len(ids) > k:
        edge = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        above, level = scores > edge, scores == edge
        room = k - above.sum(axis=1, keepdims=True)
        picked = above | (level & (np.cumsum(level, axis=1) <= room))
        columns = np.nonzero(picked)[1].reshape(len(query_ids), k)
    else:
        columns = np.broadcast_to(np.arange(len(ids)), scores.shape)
    top = scores[rows, columns]
    keep = top > least
    return np.broadcast_to(query_ids[:, None], top.shape)[keep], ids[columns][keep], top[keep]


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query with ``vectors``.

    Both sides have the columns ``id`` and ``vector``. Scores are products of
    whole numbers (components times ``SCALE``, floored). Equal scores rank by
    the smaller id. A query does not meet rows of its own id, and vectors
    meet only those of their own size. NULL vectors, and those with a NULL or
    non-finite component, take no part; neither do NULL ids. When several
    rows share a query's id, the smallest vector asks. Fewer than ``k``
    candidates give fewer rows.
    """
    part = F.col("id").isNotNull() & usable(F.col("vector"))
    asking, found = (side.where(part).select(F.col("id").cast("long").alias("id"), "vector") for side in (queries, vectors))
    asked = staged(tiles_of(asking.groupBy("id").agg(F.min("vector").alias("vector"))), "query-tiles")
    stored = staged(tiles_of(found).withColumn("lane", F.monotonically_increasing_id()), "vector-tiles")
    lanes = max(1, min(stored.count(), 4 * queries.sparkSession.sparkContext.defaultParallelism))
    stored = stored.withColumn("lane", F.pmod(F.xxhash64("lane"), F.lit(lanes)))
    everywhere = asked.select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "size", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> pd.DataFrame:
            found = pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*held)))))
            return found.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id", sort=False).head(k)

        for batch in batches:
            for size, names, asking, ids, grid in zip(*(batch[c] for c in ("size", "query_ids", "queries", "ids", "vectors"))):
                own, other = np.frombuffer(names, np.int64), np.frombuffer(ids, np.int64)
                a, b = (np.frombuffer(x, np.float64).reshape(len(n), size) for x, n in ((asking, own), (grid, other)))
                held.append(best_of_tiles(own, a, other, b, k))
            if sum(len(x[0]) for x in held) > k * HELD_QUERIES:
                yield merged()
                held.clear()
        if held:
            yield merged()

    pairs = everywhere.join(stored, ["lane", "size"])
    partial = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        partial.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding under ``root`` among all others."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return top_products(vectors.where(F.col("id") % 100 == 0), vectors, 10)
