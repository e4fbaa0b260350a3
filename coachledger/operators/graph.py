"""Connected components of linked ids.

Links are rewritten in alternating steps until every id links straight to the
smallest id of its component. In a wide step each id hands its larger
neighbours to its smallest neighbour; in a narrow step it hands its smaller
neighbours and itself to the smallest of them. The number of rounds grows with
the logarithm of the longest chain, so no bound on rounds is needed. Each step
is a grouped minimum joined back to the links, and every round's links are
checkpointed, so lineage stays short and a lost executor repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachledger.session import shared_dir


def _handed_over(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the smallest ``b`` of each ``a`` as ``low``."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def _wide_step(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lower = F.least("a", "low")
    return _handed_over(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), lower.alias("b")).distinct()


def _narrow_step(links: DataFrame) -> DataFrame:
    low = _handed_over(links)
    ends = F.explode(F.array("a", "b")).alias("a")
    return low.select(ends, F.col("low").alias("b")).where(F.col("a") != F.col("b")).distinct()


def smallest_linked(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (a, b) that is not the smallest of its component.

    Links of an id with itself and links with a NULL end count for nothing.
    """
    shared_dir(links.sparkSession)
    links = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, seen = links.distinct().checkpoint(), None
    while True:
        digest = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if digest == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        links, seen = _narrow_step(_wide_step(links)).checkpoint(), digest


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "PersonId", key: str = "key") -> DataFrame:
    """(node, cluster_id, cluster_size) for every node; ``edges`` holds (node, key), and equal keys link nodes.

    The cluster's id is its smallest node. A node without edges is alone.
    """
    held = edges.where(F.col(node).isNotNull() & F.col(key).isNotNull()).select(F.col(node).alias("a"), key)
    stars = held.join(held.groupBy(key).agg(F.min("a").alias("b")), key).select("a", "b")
    roots = smallest_linked(stars).withColumnRenamed("id", node)
    labels = nodes.select(node).where(F.col(node).isNotNull()).distinct().join(roots, node, "left")
    labels = labels.select(node, F.coalesce("root", node).alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select(node, "cluster_id", "cluster_size")
