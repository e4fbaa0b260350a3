"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash of the last eight bytes decides where a piece of the text ends,
so an edit moves only the piece ends next to it. Each piece gives one character
of the signature. A piece ends where the rolling hash has enough zero bits at
its end; one bit more makes pieces twice as long on average. A text takes the
shortest pieces that give at most ``PIECES`` of them, and keeps a second signature
with pieces twice as long. Two fingerprints can be compared, by edit distance,
where they have a signature of the same piece length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachledger.llm.language_id import in_chunks
from coachledger.llm.staging import PART, small_batches, staged
from coachledger.llm.word_hashes import mixed

PIECES = 64
WINDOW = 8
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """For each byte of ``data``, a hash of it and the seven before it."""
    total, span = _VALUES[data], 1
    while span < WINDOW:
        longer = total.copy()
        longer[span:] += total[:-span] * np.uint64(pow(_BASE, span, 2**64))
        total, span = longer, 2 * span
    return mixed(total)


def signature(hashes: np.ndarray, ends: np.ndarray) -> str:
    """One character for each piece of a text; ``ends`` are the last bytes of all pieces but the last."""
    starts = np.concatenate([[0], ends + 1])
    pieces = np.add.reduceat(hashes, starts[starts < len(hashes)])
    return _LETTERS[(mixed(pieces) >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprints(texts: list[str]) -> list[str]:
    """``length:signature:signature`` of each text; ``length`` is the mean length of the first signature's pieces, in bytes."""
    gap = bytes(WINDOW)
    coded = [text.encode() for text in texts]
    hashes = rolling_hashes(np.frombuffer(gap + gap.join([*coded, b""]), dtype=np.uint8))
    zeros = np.bitwise_count((hashes & -hashes) - np.uint64(1))
    out, start = [], WINDOW
    for text in coded:
        own, level = hashes[start : start + len(text)], zeros[start : start + len(text)]
        start += len(text) + WINDOW
        if not len(own):
            out.append("1::")
            continue
        ends = len(own) - np.cumsum(np.bincount(level, minlength=66))
        bits = int(np.argmax(np.concatenate([[len(own)], ends]) < PIECES))
        places = np.flatnonzero(level >= bits)
        out.append(f"{1 << bits}:{signature(own, places)}:{signature(own, places[level[places] > bits])}")
    return out


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; 0 where they have no signature of the same piece length."""
    (size_a, fine_a, rough_a), (size_b, fine_b, rough_b) = ([F.split_part(x, F.lit(":"), F.lit(n)) for n in (1, 2, 3)] for x in (a, b))
    size_a, size_b = size_a.cast("decimal(20,0)"), size_b.cast("decimal(20,0)")

    def alike(x: Column, y: Column) -> Column:
        return 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))

    return (
        F.when(a == b, F.lit(1.0))
        .when(size_a == size_b, alike(fine_a, fine_b))
        .when(size_a == 2 * size_b, alike(fine_a, rough_b))
        .when(size_b == 2 * size_a, alike(rough_a, fine_b))
        .when(a.isNotNull() & b.isNotNull(), F.lit(0.0))
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of each row of ``docs`` (doc_id, text). A NULL text counts as empty; equal texts have equal fingerprints."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, names = [text or "" for text in batch["text"]], batch["doc_id"].astype("Int64").array
            for start, end in in_chunks(texts):
                yield pd.DataFrame({"doc_id": names[start:end], "fingerprint": fingerprints(texts[start:end])})

    return small_batches(docs.select(F.col("doc_id").cast("string"), "text")).mapInPandas(sign, "doc_id long, fingerprint string")


def with_new_end(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints hold up when the last quarter of each text gives way to the start of the next document.

    Documents (doc_id, text) follow each other by ``doc_id``, NULL first and
    rows with equal ids by their texts; the first one comes after the last. Per
    document: ``n_chars``, ``edited_sha256``, and the fingerprints of the text,
    of the edited text and of the next document. A NULL text counts as empty; a
    single document follows itself. Other columns are ignored.

    Each task reads one range of the order and knows all followers but that of
    its last document, whose text it hands on.
    """
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"]
    schema = f"doc_id long, n_chars long, {', '.join(f'{c} string' for c in columns[2:])}, {PART} int, _first string, _last string"
    every = [*columns, PART, "_first", "_last"]

    def compared(names: list, texts: list[str], prints: list[str]) -> pd.DataFrame:
        """All documents but the last, each compared with its follower."""
        edited = [with_new_end(*pair) for pair in zip(texts, texts[1:])]
        sums = [hashlib.sha256(text.encode()).hexdigest() for text in edited]
        rows = zip(names, map(len, texts), sums, prints, fingerprints(edited), prints[1:])
        return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    def in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, first, held = TaskContext.get().partitionId(), None, ([], [], [])
        for batch in batches:
            texts, names = [text or "" for text in batch["text"]], [None if pd.isna(x) else int(x) for x in batch["doc_id"].array]
            for start, end in in_chunks(texts):
                own = names[start:end], texts[start:end], fingerprints(texts[start:end])
                first = first or (own[1][0], own[2][0])
                held = tuple(before[-1:] + new for before, new in zip(held, own))
                yield compared(*held).reindex(columns=every).astype(object)
        if first:
            (doc_id,), (last,), (own,) = (values[-1:] for values in held)
            ends = {"doc_id": [doc_id, None], "n_chars": [len(last), None], "fingerprint": [own, first[1]], "_first": [None, first[0]], "_last": [last, None]}
            yield pd.DataFrame(ends | {PART: part}).astype({"doc_id": "Int64", "n_chars": "Int64"}).reindex(columns=every).astype(object)

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield compared([None if pd.isna(row.doc_id) else int(row.doc_id)], [row.last, row.first], [row.own, row.next])

    ordered = docs.select(F.col("doc_id").cast("string"), "text", F.col("doc_id").alias("_order"))
    ordered = ordered.repartitionByRange(F.col("_order").asc_nulls_first(), F.xxhash64("text"))
    ordered = ordered.sortWithinPartitions(F.col("_order").asc_nulls_first(), F.xxhash64("text")).drop("_order")
    done = staged(small_batches(ordered).mapInPandas(in_order, schema), "fingerprints")
    starts = done.where(F.col("_first").isNotNull())
    parts = sorted(row[PART] for row in starts.select(PART).collect())
    follower = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), f"{PART} int, _next int")
    ends = (
        done.where(F.col("_last").isNotNull())
        .join(F.broadcast(follower), PART)
        .select(F.col("doc_id").cast("string"), F.col("_last").alias("last"), F.col("fingerprint").alias("own"), "_next")
        .join(starts.select(F.col(PART).alias("_next"), F.col("_first").alias("first"), F.col("fingerprint").alias("next")), "_next")
    )
    inner = done.where(F.col("_first").isNull() & F.col("_last").isNull()).select(*columns)
    return inner.unionByName(ends.mapInPandas(across, inner.schema))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents under ``root``, with their likeness to the edited text's and to the next document's."""
    own = F.col("fingerprint")
    return fingerprint_edits(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
        likeness(own, F.col("next_fingerprint")).alias("near_next"),
    )
