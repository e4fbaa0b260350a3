"""Finding benchmark questions in documents, also when their numbers and names were changed.

Texts are turned into templates: numbers, units after numbers, and names in
the middle of a sentence become typed placeholders, and runs of one type
become one. Windows of five template words are joined by their hashes. Where
windows of a question are found at one offset of a document, the values in
their slots must correspond: a value of the question that comes twice must have
one value in the document. A document holds a question when enough of the
question's windows are found that way.

A short question, such as a sum of two numbers, is nearly all placeholders. Its
own words are its windows, values included, so it is found word for word.

The benchmark's windows are also marked in a bitmap of fixed size, which all
tasks hold. Only document windows that hit a mark leave the task that reads
the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachledger.llm.language_id import in_chunks
from coachledger.llm.staging import small_batches, staged
from coachledger.llm.word_hashes import RUN, hashes_of_spans, mixed, run_hashes

# Units that count as such after a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons pound pounds ounce ounces "
    "ml l liter liters litre litres second seconds minute minutes hour hours day days week weeks month months year years "
    "percent dollar dollars euro euros cent cents degree degrees"
)

NUMBER, UNIT, NAME = mixed(np.arange(1, 4, dtype=np.uint64))
MARKS = 1 << 24
MIN_PLAIN = 3
MIN_SHARE = 0.75
# An item of fewer words is no question.
MIN_WORDS = 3

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWER = (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
_WORD = _DIGIT | _UPPER | _LOWER | (_BYTES >= 128)
_STOP = np.isin(_BYTES, [ord(c) for c in ".!?:\n"])


def _hashes_of_words(words: list[str]) -> np.ndarray:
    data, ends = np.frombuffer("".join(words).encode(), dtype=np.uint8), np.cumsum([len(word) for word in words])
    return hashes_of_spans(data, np.concatenate([[0], ends[:-1]]), ends)


_UNIT_HASHES = np.sort(_hashes_of_words(UNITS.split()))


def template_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The template of ``text``: each word's hash or placeholder, and where its span of UTF-8 bytes starts and ends; last, the hashes of the words as they are."""
    data, lowered = (np.frombuffer(form.encode(), dtype=np.uint8) for form in (text, text.lower()))
    if len(lowered) != len(data):  # a few letters have longer lower-case forms
        lowered = data
    inside = np.concatenate([[False], _WORD[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    words = hashes_of_spans(lowered, starts, ends)
    if not len(words):
        return words, starts, ends, words
    digits, stops = (np.concatenate([[0], np.cumsum(table[data])]) for table in (_DIGIT, _STOP))
    number = digits[ends] > digits[starts]
    new_sentence = np.concatenate([[True], stops[starts[1:]] > stops[ends[:-1]]])
    second = data[np.minimum(starts + 1, len(data) - 1)]
    name = _UPPER[data[starts]] & _LOWER[second] & (ends - starts > 1) & ~new_sentence & ~number
    unit = np.concatenate([[False], number[:-1]]) & (_UNIT_HASHES[np.searchsorted(_UNIT_HASHES, words) % len(_UNIT_HASHES)] == words)
    own, words = words, np.select([number, unit, name], [NUMBER, UNIT, NAME], words)
    slot = number | unit | name
    first = np.flatnonzero(np.concatenate([[True], ~(slot[1:] & (words[1:] == words[:-1]) & ~new_sentence[1:])]))
    return words[first], starts[first], ends[np.concatenate([first[1:], [len(words)]]) - 1], own


def word_windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of each ``length`` words as they are, which differ from those of templates."""
    return mixed(run_hashes(words, length)) if len(words) >= length else words[:0]


def template_windows(texts: DataFrame, marks: np.ndarray | None = None, lengths: tuple[int, ...] = ()) -> DataFrame:
    """(id, position, count, window, slots, words) for the windows in ``texts`` (id, text), or only for those that hit ``marks``.

    ``count`` is how many windows the text has. A window with fewer than
    ``MIN_PLAIN`` plain words says too little and is left out. Without ``marks``, a
    text with no other window gives windows of its own words, ``words`` long each
    (0 in other windows). With ``marks``, a text gives such windows of each of
    ``lengths``.
    """
    shared = None if marks is None else texts.sparkSession.sparkContext.broadcast(marks)

    def marked(windows: np.ndarray, known: np.ndarray) -> np.ndarray:
        bit = windows % np.uint64(MARKS)
        return (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def windows_of(doc_id: int, text: str, known: np.ndarray | None) -> list[tuple]:
        coded = text.encode()
        words, starts, ends, own = template_words(text)
        slot = np.isin(words, [NUMBER, UNIT, NAME])
        plain = np.concatenate([[0], np.cumsum(~slot)])
        windows = run_hashes(words) if len(words) >= RUN else words[:0]
        wanted = plain[RUN:] - plain[:-RUN] >= MIN_PLAIN if len(windows) else np.zeros(0, dtype=bool)
        count = int(wanted.sum())
        if known is not None:
            wanted &= marked(windows, known)
        rows = [
            (doc_id, at, count, windows[at].astype(np.int64), [coded[starts[i] : ends[i]].decode().lower() for i in range(at, at + RUN) if slot[i]], 0)
            for at in np.flatnonzero(wanted).tolist()
        ]
        short = (min(len(own), RUN),) if known is None and not count and len(own) >= MIN_WORDS else lengths
        for length in short:
            exact = word_windows(own, length)
            hit = np.arange(len(exact)) if known is None else np.flatnonzero(marked(exact, known))
            rows += [(doc_id, at, len(exact), exact[at].astype(np.int64), [], length) for at in hit.tolist()]
        return rows

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = None if shared is None else shared.value
        for batch in batches:
            names, own = batch["id"].array, batch["text"].tolist()
            for start, end in in_chunks(own):
                rows = [row for doc_id, text in zip(names[start:end], own[start:end]) for row in windows_of(doc_id, text, known)]
                yield pd.DataFrame(rows, columns=["id", "position", "count", "window", "slots", "words"])

    wanted = texts.where(F.col("id").isNotNull() & F.col("text").isNotNull()).select("id", "text")
    return small_batches(wanted).mapInPandas(cut, "id long, position int, count int, window long, slots array<string>, words int")


def bitmap_of(windows: DataFrame) -> np.ndarray:
    """A bitmap of ``MARKS`` bits in which every value of ``window`` has set the bit of its remainder."""
    bit = F.col("window").bitwiseAND(F.lit(MARKS - 1)) + 1
    parts = windows.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    size = 4096
    marks = np.zeros(max(MARKS // 8, size), dtype=np.uint8)
    for row in parts.collect():
        marks[(row["part"] - 1) * size : row["part"] * size] = np.frombuffer(row["bits"], dtype=np.uint8)
    return marks


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share) for each document in ``docs`` that holds an item of ``benchmark``.

    ``share`` is the part of the item's windows found in the document. NULL
    ids and texts hold nothing, nor do items of fewer than ``MIN_WORDS`` words. A
    document whose values contradict each other does not hold the item there.
    Repeated rows count once. Other columns are ignored.
    """
    items = staged(template_windows(benchmark.select(F.col("item_id").alias("id"), "text")), "benchmark-windows")
    lengths = tuple(row["words"] for row in items.where("words > 0").select("words").distinct().collect())
    found = template_windows(docs.select(F.col("doc_id").alias("id"), "text"), bitmap_of(items), lengths)
    asked = items.select(F.col("id").alias("item_id"), F.col("position").alias("at"), "count", "window", F.col("slots").alias("asked")).distinct()
    hits = found.select(F.col("id").alias("doc_id"), "position", "window", "slots").join(asked, "window")
    hits = staged(hits.withColumn("offset", F.col("position") - F.col("at")).drop("window", "position"), "benchmark-hits")
    place = ["doc_id", "item_id", "offset"]
    values = hits.select(*place, F.explode(F.arrays_zip("asked", "slots")).alias("slot"))
    values = values.groupBy(*place, "slot.asked").agg(F.min("slot.slots").alias("low"), F.max("slot.slots").alias("high"))
    mixed_up = values.where(F.col("low") != F.col("high")).select(*place).distinct()
    return (
        hits.join(mixed_up, place, "left_anti")
        .groupBy("doc_id", "item_id", "count")
        .agg(F.count_distinct("at").alias("found"))
        .withColumn("share", F.col("found") / F.col("count"))
        .where(F.col("share") >= MIN_SHARE)
        .select("doc_id", "item_id", "share")
    )


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of the benchmark under ``root`` in all documents there."""
    return benchmark_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
