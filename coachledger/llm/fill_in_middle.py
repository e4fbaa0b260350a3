"""Fill-in-the-middle examples: documents cut at two line ends and put in another order.

Where a document is cut is drawn in lines, but texts are cut in code points.
The lines form an indexable skip list. Its lowest lane has a node for each
line; each lane above skips most nodes of the one below. A node knows how many
lines and how many code points lie between it and the next node of its lane, so
a walk from the top lane down adds up both and ends exactly at the wanted line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachledger.llm.staging import small_batches
from coachledger.llm.word_hashes import mixed

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
# Of how many nodes in a lane one also stands in the next, on average.
SKIP = 4


def line_widths(text: str) -> np.ndarray:
    """The code points of each line with its line feed; the last line may have none."""
    widths = np.fromiter(map(len, text.split("\n")), dtype=np.int64) + 1
    widths[-1] -= 1
    return widths if widths[-1] else widths[:-1]


class LineIndex:
    """An indexable skip list over lines of the given widths."""

    def __init__(self, widths: np.ndarray) -> None:
        self.size = len(widths)
        number, lines, points = np.arange(self.size), np.ones(self.size, dtype=np.int64), widths
        below = number
        # Each lane: per node its place in the lane below, and the lines and code points up to the next node.
        self.lanes = [(below, lines, points)]
        while len(number) > SKIP:
            stands = mixed(number.astype(np.uint64) + np.uint64(len(self.lanes) << 40)) % np.uint64(SKIP) == 0
            stands[0] = True
            below = np.flatnonzero(stands)
            number, lines, points = number[below], np.add.reduceat(lines, below), np.add.reduceat(points, below)
            self.lanes.append((below, lines, points))

    def start_of(self, rank: int) -> int:
        """How many code points lie before line ``rank``; the end of the text for one past the last line."""
        node = passed = point = 0
        for below, lines, points in reversed(self.lanes):
            while node < len(lines) and passed + lines[node] <= rank:
                passed, point, node = passed + int(lines[node]), point + int(points[node]), node + 1
            if passed == rank:
                break
            node = int(below[node])
        return point


def cut_and_order(doc_id: str, text: str, seed: int, share: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """(lines, form, prefix code points, middle code points, output) of one document."""
    widths = line_widths(text)
    draws = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    first, second, whether, order = (int(draws[at : at + 8], 16) for at in range(0, 32, 8))
    n = len(widths)
    if not text or whether % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    index = LineIndex(widths)
    start, end = (index.start_of(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        return n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = SEED, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """Each document of ``docs`` (doc_id, text) as a training example whose middle comes last.

    Returns ``n``, the number of lines; ``form``: ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``; ``prefix_chars`` and
    ``middle_chars``; and ``output``. ``share`` percent of the documents are
    cut, and of these ``suffix_first`` percent start with the suffix. The draws
    depend on ``seed`` and ``doc_id`` alone; a NULL ``doc_id`` draws as an empty
    one.

    Empty texts, NULL among them, and texts that hold one of the marks stay as
    they are, as ``plain``. Repeated rows give repeated examples. Other columns
    are ignored.
    """

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = ["" if pd.isna(doc_id) else str(int(doc_id)) for doc_id in batch["doc_id"].array]
            rows = [cut_and_order(name, text or "", seed, share, suffix_first) for name, text in zip(names, batch["text"])]
            out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return small_batches(docs.select(F.col("doc_id").cast("string"), "text")).mapInPandas(convert, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that an example of ``fill_in_middle`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_examples(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` as fill-in-the-middle examples, with checksums of the example and of the text rebuilt from it."""
    out = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    return out.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
