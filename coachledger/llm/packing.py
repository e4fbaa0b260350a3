"""Packing tokenized documents into as few fixed-length sequences as possible.

A whole corpus is packed from the histogram of its piece lengths, by linear
grouping. Large lengths are sorted into groups of equal cardinality and
rounded up to their group's longest, which leaves few sizes; full
configurations of those sizes are chosen and repeated; the actual pieces then
take the places of the rounded ones, which frees some room; last, small pieces
go where they fit best. The plan works on counts alone. Its size depends on
the sequence length, not on the number of documents, so the driver makes it
and each piece finds its place from its length and its rank among equal
lengths, by a join.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator, Mapping
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachledger.llm.byte_tokens import byte_encoding
from coachledger.llm.staging import PART, piece_starts, small_batches, staged
from coachledger.operators.joins import checked_broadcast

SEQUENCE = 2048
GROUPS = 1024
SMALL_SHARE = 16
END = 0

# Pieces of one length and consecutive ranks, and where they go: the n-th of
# them to the n-th sequence from ``sequence``, all at the same ``offset``.
_RUN = "length long, first_rank long, next_rank long, sequence long, offset long"


def grouped_lengths(counts: Mapping[int, int], groups: int) -> list[tuple[int, deque[list[int]]]]:
    """``counts`` in at most ``groups`` groups of equal cardinality, longest first.

    Each group has its longest length, which stands for all of it, and runs of
    (length, first rank, count).
    """
    members = -(-sum(counts.values()) // groups)
    out: list[tuple[int, deque[list[int]]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            if not room:
                out.append((length, deque()))
                room = members
            take = min(room, counts[length] - rank)
            out[-1][1].append([length, rank, take])
            rank, room = rank + take, room - take
    return out


def fullest(sizes: list[int], left: list[int], room: int) -> dict[int, int]:
    """How many of each of ``sizes`` (by index, at most ``left``) fill ``room`` best; larger sizes are preferred."""
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for index, size in enumerate(sizes):
        if size > room:
            continue
        for _ in range(min(left[index], room // size)):
            steps.append((index, size, reached))
            reached |= (reached << size) & mask
            if reached >> room & 1:
                break
        if reached >> room & 1:
            break
    at, chosen = reached.bit_length() - 1, {}
    for index, size, before in reversed(steps):
        if not before >> at & 1:
            chosen[index] = chosen.get(index, 0) + 1
            at -= size
    return chosen


def plan_sequences(counts: Mapping[int, int], capacity: int = SEQUENCE, groups: int = GROUPS) -> list[tuple[int, ...]]:
    """Runs (length, first rank, next rank, sequence, offset) that place every piece counted in ``counts``."""
    counts = {length: count for length, count in counts.items() if count}
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    small = {length: n for length, n in counts.items() if length <= capacity // SMALL_SHARE}
    large = grouped_lengths({length: n for length, n in counts.items() if length not in small}, groups)
    sizes, left = [size for size, _ in large], [sum(run[2] for run in runs) for _, runs in large]
    runs: list[tuple[int, ...]] = []
    open_room: dict[int, list[tuple[int, int]]] = {}
    next_sequence = 0

    def place(index: int, sequence: int, filled: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Put the next pieces of a group into the sequences from ``sequence`` on; ``filled`` are runs of (count, offset)."""
        queue, after = large[index][1], []
        for count, offset in filled:
            while count:
                length, rank, there = queue[0]
                take = min(count, there)
                runs.append((length, rank, rank + take, sequence, offset))
                after.append((take, offset + length))
                if take == there:
                    queue.popleft()
                else:
                    queue[0] = [length, rank + take, there - take]
                count, sequence = count - take, sequence + take
        return after

    for index, size in enumerate(sizes):
        while left[index]:
            left[index] -= 1
            uses = fullest(sizes, left, capacity - size)
            left[index] += 1
            uses[index] = uses.get(index, 0) + 1
            times = min(left[other] // n for other, n in uses.items())
            filled = [(times, 0)]
            for other in sorted(uses):
                left[other] -= times * uses[other]
                for _ in range(uses[other]):
                    filled = place(other, next_sequence, filled)
            for count, offset in filled:
                open_room.setdefault(capacity - offset, []).append((next_sequence, count))
                next_sequence += count

    for length in sorted(small, reverse=True):
        rank, count = 0, small[length]
        while rank < count:
            room = min((r for r, there in open_room.items() if there and r >= length), default=None)
            if room is None:
                new = -(-(count - rank) // (capacity // length))
                open_room.setdefault(capacity, []).append((next_sequence, new))
                next_sequence, room = next_sequence + new, capacity
            sequence, there = open_room[room].pop()
            take = min(there, count - rank)
            runs.append((length, rank, rank + take, sequence, capacity - room))
            open_room.setdefault(room - length, []).append((sequence, take))
            if take < there:
                open_room[room].append((sequence + take, there - take))
            rank += take
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """``docs`` as pieces (doc_id, piece, start, length, ids_crc32, ids), staged with each piece's place among its task's equal lengths.

    ``tokenizer`` is the path of a byte-level tokenizer definition, which the
    driver reads. ``ids`` are unsigned 32-bit numbers, lowest byte first: a
    document's tokens and then the id 0. They are NULL unless ``with_ids``;
    their checksum is always there. A NULL text counts as empty. A document
    longer than ``capacity`` is cut; its first piece takes the rest.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", PART, "_nth"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, part = byte_encoding(definition.value), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), np.uint32(END)).astype("<u4", copy=False)
                starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity), len(ids)]
                for piece, (start, stop) in enumerate(zip(starts, starts[1:])):
                    own = ids[start:stop].tobytes()
                    rows.append((doc_id, piece, start, stop - start, crc32(own), own if with_ids else None, part, seen[stop - start]))
                    seen[stop - start] += 1
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    schema = f"doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, {PART} int, _nth long"
    return staged(small_batches(docs.select("doc_id", "text")).mapInPandas(cut, schema), "token-pieces")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """``pieces`` with the sequence each goes to and its offset there.

    ``pieces`` come from ``token_pieces``; columns may have been dropped or
    derived since. Every sequence is filled without gaps from offset 0.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(plan_sequences(counts, capacity), _RUN)
    starts = checked_broadcast(staged(piece_starts(pieces, ["length"], "_start"), "piece-starts"))
    ranked = pieces.join(starts, ["length", PART]).withColumn("_rank", F.col("_start") + F.col("_nth"))
    return (
        ranked.join(F.broadcast(plan), "length")
        .where((F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("next_rank")))
        .withColumn("sequence_id", F.col("sequence") + F.col("_rank") - F.col("first_rank"))
        .select(*[c for c in pieces.columns if c not in (PART, "_nth")], "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per piece of each document: its tokens' place in the document and in the packed sequences, and their checksum.

    Repeated rows are packed as often as they occur.
    """
    return pack_pieces(token_pieces(docs, tokenizer, with_ids=False).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` packed with the tokenizer in ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)
