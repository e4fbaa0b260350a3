"""Finding license phrases and notices by votes on alignment diagonals.

Every run of up to three words in a text is looked up, by its hash, among the
runs of the templates. A hit at text position p for a template's position t
votes for the diagonal p - t. The votes of a diagonal and of its neighbours
(a word more or less shifts what follows by one) are one candidate span, which
counts when enough of the template's runs were found in it. A phrase of up to
three words is a single run, so its hits are its exact places.

Templates are phrases, the opening words of notices, and the whole texts of
licenses in the folder ``license_texts``. All steps are built-in functions and
joins. The templates come with this module, so they may be broadcast at any size of
the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that name a license, with its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Opening words of common notices, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version": "gpl-notice",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-notice",
}

RUN = 3
# Diagonals this far apart still belong together: two words, or a twentieth of a longer template.
NEIGHBOURS = 2
NEIGHBOURS_SHARE = 0.05
MIN_SHARE = 0.75

_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The runs of digits, letters and characters beyond ASCII in ``text``; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _NOT_WORD, -1), "")


def _plain(word: str) -> Column:
    """``word`` with A-Z in lower case and all other letters as they are."""
    return F.translate(F.col(word), _UPPER, _LOWER)


def license_texts() -> dict[str, str]:
    """The whole text of each license in ``license_texts``, with its label ``<license>-text``."""
    files = [file for file in resources.files(__package__).joinpath("license_texts").iterdir() if file.name.endswith(".txt")]
    return {file.read_text(encoding="utf-8"): f"{file.name.removesuffix('.txt')}-text" for file in files}


def template_runs(spark: SparkSession, templates: Mapping[str, str]) -> DataFrame:
    """One row for each run of each template: its words, its position, and how many runs the template has.

    ``templates`` maps each text to its label; no two share one.
    """
    if len(set(templates.values())) < len(templates):
        raise ValueError("two templates have the same label")
    rows = []
    for template, label in templates.items():
        words = [word for word in re.split(_NOT_WORD, template.lower()) if word]
        if len(words) < 2:
            raise ValueError(f"a template needs two words or more: {template!r}")
        length = min(RUN, len(words))
        count = len(words) - length + 1
        rows += [(label, at, count, *(words[at : at + length] + [None])[:RUN]) for at in range(count)]
    schema = "label string, at int, runs int, t0 string, t1 string, t2 string"
    return spark.createDataFrame(rows, schema).withColumn("_hash", F.xxhash64("t0", "t1"))


def license_spans(docs: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    """(doc_id, text_hash, label, first_word, last_word, share) of every span found in ``docs``.

    ``first_word`` is the text position where the template would begin and
    ``last_word`` where the last run found begins, counting words from 0;
    ``share`` is the found part of the template's runs. Rows that repeat a
    document and its text are scanned as one.
    """
    words = words_of(F.col("text"))
    runs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words.alias("_w")).select(
        "doc_id",
        "text_hash",
        F.posexplode(
            F.arrays_zip(
                F.col("_w").alias("w0"),
                F.slice("_w", F.lit(2), F.greatest(F.size("_w"), F.lit(1))).alias("w1"),
                F.slice("_w", F.lit(3), F.greatest(F.size("_w"), F.lit(1))).alias("w2"),
            )
        ).alias("position", "_run"),
    )
    runs = runs.select("doc_id", "text_hash", "position", "_run.*").withColumn(
        "_hash", F.xxhash64(F.lower("w0"), F.lower("w1"))
    )
    known = template_runs(docs.sparkSession, templates)
    same = (
        (runs["_hash"] == known["_hash"])
        & (_plain("w0") == F.col("t0"))
        & (_plain("w1") == F.col("t1"))
        & (F.col("t2").isNull() | (_plain("w2") == F.col("t2")))
    )
    diagonal = ["doc_id", "text_hash", "label", "runs"]
    votes = (
        runs.join(F.broadcast(known), same)
        .groupBy(*diagonal, (F.col("position") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("_found"), F.max("position").alias("_last"))
    )
    along = Window.partitionBy(*diagonal).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("runs") > 1, F.greatest(F.lit(NEIGHBOURS), F.col("runs") * NEIGHBOURS_SHARE)).otherwise(0)
    spans = (
        votes.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("_span", F.sum("_new").over(along))
        .groupBy(*diagonal, "_span")
        .agg(
            F.min("diagonal").alias("first_word"),
            F.max("_last").alias("last_word"),
            F.size(F.array_distinct(F.flatten(F.collect_list("_found")))).alias("_n"),
        )
        .withColumn("share", F.col("_n") / F.col("runs"))
    )
    return spans.where(F.col("share") >= MIN_SHARE).select(
        "doc_id", "text_hash", "label", "first_word", "last_word", "share"
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: its words, the places of the phrases, and the labels of phrases, notices and whole licenses.

    One row per row of ``docs``; a NULL or empty text has no words and no
    labels. ``score`` is the largest found share of any template, 0 without
    a span.
    """
    spans = license_spans(docs, PHRASES | NOTICES | license_texts())
    phrase = F.col("label").isin(*PHRASES.values())
    found = spans.groupBy("doc_id", "text_hash").agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    counted = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.size(words_of(F.col("text"))).cast("long").alias("n_words")
    )
    same = counted["doc_id"].eqNullSafe(found["doc_id"]) & (counted["text_hash"] == found["text_hash"])
    return counted.join(found, same, "left").select(
        counted["doc_id"],
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in all documents under ``root``."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
