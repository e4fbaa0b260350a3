"""Fill-in-the-middle examples against plain slicing, and exact round trips."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from coachledger.llm.fill_in_middle import LineIndex, fill_in_middle, line_widths, restored

SCHEMA = "doc_id long, text string"


def test_the_skip_list_reaches_every_line():
    draw = random.Random(1)
    for size in [0, 1, 2, 5, 40, 3000]:
        widths = np.array([draw.randint(1, 9) for _ in range(size)], dtype=np.int64)
        index = LineIndex(widths)
        assert [index.start_of(rank) for rank in range(size + 1)] == [0, *np.cumsum(widths).tolist()]
        assert size < 3000 or 4 < len(index.lanes) < 9


def test_line_widths_follow_line_feeds_alone():
    for text in ["", "a", "\n", "a\n", "a\n\nb", "ä\r\n𝔘b c\n", "\n\n"]:
        assert line_widths(text).tolist() == [len(line) for line in re.findall(r"[^\n]*\n|[^\n]+", text)]


def test_examples_are_cut_at_lines_and_can_be_undone(spark):
    draw = random.Random(2)
    texts = ["".join(draw.choice(["x", "\n", "𝔘 ", "<", "P>", "end"]) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    rows = list(enumerate([*texts, None, "", "one <M> mark", "line\n" * 50_000, "<S", "same\ntext", "same\ntext"]))
    rows += [(None, "no\nid\n"), rows[-1]]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("output", F.lit("clash"))
    out = fill_in_middle(docs).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    text_of = dict(rows)
    assert len(out) == len(rows) and {r.form for r in out} == {"plain", "psm", "spm"}
    for r in out:
        text = text_of[r.doc_id] or ""
        assert r.restored == text
        assert (r.form == "plain") == (not text or bool(re.search("<[PSM]>", text)))
        if r.form != "plain":
            ends = {0, *(m.end() for m in re.finditer("\n", text)), len(text)}
            assert {r.prefix_chars, r.prefix_chars + r.middle_chars} <= ends
            prefix, middle = text[: r.prefix_chars], text[r.prefix_chars :][: r.middle_chars]
            assert r.output.endswith(f"<M>{middle}") and f"<P>{prefix}<" in r.output


def test_shares_and_empty_tables(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = [r.form for r in fill_in_middle(docs, seed=1, share=50, suffix_first=0).collect()]
    assert 140 < forms.count("plain") < 260 and "spm" not in forms
    assert fill_in_middle(docs.limit(0)).collect() == []
