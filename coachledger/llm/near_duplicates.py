"""Near-duplicate documents by one-permutation min-hashing and verified star-shaped links.

A document is the set of its five-word shingles. One hash deals the shingles
into ``BINS`` bins, and the smallest hash of each bin is the bin's value; an
empty bin takes the value of another bin, found by a hash of its own number, so
that similar sets borrow alike. Bins are read in bands, and documents that
agree on a whole band share a bucket.

A bucket does not list all of its pairs. Its most popular members, those that
share buckets with the most others, are its hubs, and each member pairs with
the hubs alone: in a group of edited copies the hub is the text the others were
made from, or the copy closest to it. Pairs are confirmed on the full shingle
sets. Exact copies are one member throughout.

Where the hubs leave a bucket in several groups, its members may still link with
each other. An exact prefix-filter join finds those links: two sets that are
alike enough share one of their rarest shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachledger.llm.language_id import in_chunks
from coachledger.llm.staging import small_batches, staged
from coachledger.llm.word_hashes import mixed, shingle_sets
from coachledger.operators.graph import smallest_linked
from coachledger.operators.joins import checked_broadcast

BINS = 96
BAND = 3
HUBS = 2
PERCENT = 75


def bin_values(shingles: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The smallest hash in each bin of a set that is not empty, with empty bins filled from others."""
    hashes = np.sort(mixed(shingles ^ np.uint64(bins)))
    numbers = np.arange(bins, dtype=np.uint64)
    own = ((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.minimum(np.searchsorted(own, numbers), len(hashes) - 1)
    full = own[first] == numbers
    source, attempt = np.arange(bins), 0
    while not full[source].all():
        attempt += 1
        other = (mixed(numbers * np.uint64(1 << 20) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        source = np.where(full[source], source, other)
    return hashes[first[source]]


def band_buckets(values: np.ndarray, band: int = BAND) -> np.ndarray:
    """A hash of each band's values and number."""
    bands = values.reshape(-1, band)
    total = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        total = mixed(total) + column
    return mixed(total).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, content, buckets); ``content`` identifies the shingle set, NULL when it is empty."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            for start, end in in_chunks(texts):
                sets = shingle_sets(texts[start:end])
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[start:end].array,
                        "n_shingles": [len(own) for own in sets],
                        "content": [hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None for own in sets],
                        "buckets": [band_buckets(bin_values(own)) if len(own) else None for own in sets],
                    }
                )

    return small_batches(docs.select("doc_id", "text")).mapInPandas(sign, "doc_id long, n_shingles long, content binary, buckets array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """(id, shingles) of each document."""

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            for start, end in in_chunks(texts):
                sets = [own.view(np.int64) for own in shingle_sets(texts[start:end])]
                yield pd.DataFrame({"id": batch["doc_id"].iloc[start:end].array, "shingles": sets})

    return small_batches(docs.select("doc_id", "text")).mapInPandas(shingle, "id long, shingles array<long>")


def shared_buckets(members: DataFrame) -> DataFrame:
    """(bucket, id, size) of the buckets that several of ``members`` (id, buckets) share."""
    held = members.select("id", F.explode("buckets").alias("bucket"))
    shared = held.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    return staged(held.join(shared, "bucket"), "shared-buckets")


def candidate_pairs(held: DataFrame) -> DataFrame:
    """(hub, id) pairs worth confirming among the members of the buckets ``held``."""
    popular = held.groupBy("id").agg(F.sum("size").alias("popularity"))
    ranked = held.select("id", "bucket").join(popular, "id")
    best = Window.partitionBy("bucket").orderBy(F.desc("popularity"), "id")
    hubs = ranked.withColumn("_nth", F.row_number().over(best)).where(F.col("_nth") <= HUBS).select("bucket", F.col("id").alias("hub"))
    return held.join(hubs, "bucket").where(F.col("id") != F.col("hub")).select("hub", "id").distinct()


def confirmed_links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose documents share at least ``PERCENT`` of their joint shingles."""
    wanted = staged(pairs.select(F.explode(F.array("hub", "id")).alias("doc_id")).distinct(), "paired-documents")
    sets = staged(full_sets(docs.join(checked_broadcast(wanted), "doc_id", "left_semi")), "shingle-sets")
    both = (
        pairs.join(sets, "id")
        .withColumnRenamed("shingles", "_own")
        .join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("_hub")), "hub")
        .select("hub", "id", F.size(F.array_intersect("_own", "_hub")).alias("_both"), (F.size("_own") + F.size("_hub")).alias("_all"))
    )
    enough = 100 * F.col("_both") >= PERCENT * (F.col("_all") - F.col("_both"))
    return both.where(enough).select(F.col("hub").alias("a"), F.col("id").alias("b"))


def unsettled_members(held: DataFrame, roots: DataFrame) -> DataFrame:
    """(id, root) of the members of buckets that hold several groups and pairs that were not compared."""
    large = held.where(F.col("size") > HUBS + 1).select("bucket", "id")
    large = large.join(roots, "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
    split = large.groupBy("bucket").agg(F.min("root").alias("_low"), F.max("root").alias("_high")).where(F.col("_low") < F.col("_high"))
    return large.join(split.select("bucket"), "bucket").select("id", "root").distinct()


def prefix_pairs(members: DataFrame, docs: DataFrame) -> DataFrame:
    """(hub, id) pairs of ``members`` (id, root) with different roots, among them all that are alike enough.

    Shingles are ordered from rare to frequent. Two sets that are alike enough
    share at least 6/7 of the smaller one and 3/4 of the larger one (at 75 %), and
    the first shingle they share has all others behind it in either. So it stands
    early in both, and earlier still in the smaller. What a large family of pages
    has in common stands too late in pages that are not alike, and pairs none.
    """
    own = full_sets(docs.join(checked_broadcast(members.select(F.col("id").alias("doc_id"))), "doc_id", "left_semi"))
    own = own.select("id", F.xxhash64("shingles").alias("set"), F.size("shingles").alias("n"), "shingles").dropDuplicates(["id", "set"])
    held = staged(own.select("id", "set", "n", F.explode("shingles").alias("shingle")), "unsettled-shingles")
    often = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("_often")).where(F.col("_often") > 1)
    nth = F.row_number().over(Window.partitionBy("id", "set").orderBy("_often", "shingle"))
    # Shingles of one set alone come first and pair nothing, so they only shift the places of the others.
    alone = F.col("n") - F.count(F.lit(1)).over(Window.partitionBy("id", "set"))
    placed = held.join(often, "shingle").withColumn("left", F.col("n") - alone - nth + 1)
    prefix = placed.where(100 * F.col("left") >= PERCENT * F.col("n")).join(members, "id")
    prefix = staged(prefix.select("shingle", "id", "root", "n", "left"), "rare-shingles")
    groups = prefix.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("_n")).groupBy("shingle")
    mixed_groups = groups.agg(F.max_by("root", "_n").alias("_main"), F.count(F.lit(1)).alias("_roots")).where(F.col("_roots") > 1)
    prefix = prefix.join(mixed_groups, "shingle").withColumn("_apart", F.col("root") != F.col("_main"))
    smaller = prefix.where((100 + PERCENT) * F.col("left") >= 2 * PERCENT * F.col("n"))
    larger = prefix.select("shingle", *[F.col(c).alias(f"_{c}") for c in ("id", "root", "n", "left")], F.col("_apart").alias("_other_apart"))
    # Most holders of a shingle may be in one group already; they meet only those outside of it.
    met = smaller.where("_apart").join(larger, "shingle").unionByName(smaller.where("NOT _apart").join(larger.where("_other_apart"), "shingle"))
    alike = (100 + PERCENT) * F.least("left", "_left") >= PERCENT * (F.col("n") + F.col("_n"))
    pairs = met.where((F.col("n") <= F.col("_n")) & (F.col("root") != F.col("_root")) & alike)
    return pairs.select(F.least("id", "_id").alias("hub"), F.greatest("id", "_id").alias("id")).distinct()


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: the size of its shingle set, its group, and whether it is the one to keep.

    One row per row of ``docs``. ``component_id`` is the smallest ``doc_id``
    that links lead to. A text without words links with nothing, nor does a
    row whose ``doc_id`` is NULL, which is kept. Rows that share a ``doc_id``
    are versions of one document: what one links with, all do.
    """
    signed = staged(signatures(docs), "signatures")
    members = signed.where(F.col("content").isNotNull() & F.col("doc_id").isNotNull())
    copies = staged(members.groupBy("content").agg(F.min("doc_id").alias("id"), F.first("buckets").alias("buckets")), "distinct-texts")
    held = shared_buckets(copies.select("id", "buckets"))
    links = staged(confirmed_links(staged(candidate_pairs(held), "candidate-pairs"), docs), "links")
    roots = smallest_linked(links)
    unsettled = staged(unsettled_members(held, roots), "unsettled-members")
    if not unsettled.isEmpty():
        pairs = staged(prefix_pairs(unsettled, docs), "remaining-pairs")
        roots = smallest_linked(links.unionByName(confirmed_links(pairs, docs)))
    groups = copies.select("content", "id").join(roots, "id", "left").select("content", F.coalesce("root", "id").alias("component_id"))
    own = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component_id")), F.col("doc_id"))
    return signed.join(groups, "content", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept")
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all documents under ``root``."""
    return group_near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
