"""Language identification, license scan, decontamination and repeated passages on small texts."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from coachledger.llm.decontamination import benchmark_leaks
from coachledger.llm.language_id import build_parser, identify_languages, keep_identified, symbols_of
from coachledger.llm.license_scan import PHRASES, license_texts, scan_licenses


def test_held_out_accuracy_and_unknown_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "123 !?")], "doc_id long, text string")
    out = identify_languages(docs.unionByName(odd, allowMissingColumns=True)).cache()
    scored = out.join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL")
    assert scored.where("lang = lang_pred").count() >= 0.98 * scored.count() > 100
    assert {r.lang_pred for r in out.where("doc_id < 0").collect()} == {"und"}
    assert out.where("score NOT BETWEEN 0 AND 1").count() == 0
    assert {r.lang_pred for r in identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_only_texts_in_no_language_are_rejected(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    draw = random.Random(1)
    noise = " ".join("".join(draw.choice("qxzjkvwpy") for _ in range(7)) for _ in range(60))
    odd = spark.createDataFrame([(-1, None), (-2, "..."), (-3, noise)], "doc_id long, text string")
    kept = keep_identified(docs.unionByName(odd, allowMissingColumns=True))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in docs.collect())


def test_license_phrases_and_notices(spark):
    rows = [
        (1, "The MIT-License, an mit license. MIT  LICENSE"),
        (2, "Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software."),
        (3, "GNU General Public\nLicense; général public license"),
        (4, None),
        (5, "mit licensed apache licence"),
        (5, "mit licensed apache licence"),
        (6, "mit"),
    ]
    out = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in out.collect())
    assert got == [
        (1, 8, 3, 1, 6, "mit", "mit"),
        (2, 18, 0, None, None, "", "mit-notice"),
        (3, 7, 1, 1, 1, "gpl", "gpl"),
        (4, 0, 0, None, None, "", ""),
        (5, 4, 0, None, None, "", ""),
        (5, 4, 0, None, None, "", ""),
        (6, 1, 0, None, None, "", ""),
    ]


def test_whole_licenses_with_changes(spark):
    """Each license is told from the others, also in capitals, after a preface, and with a long holder's name or lines left out."""
    texts = {label: text for text, label in license_texts().items()}
    named = texts["bsd-3-clause-text"].replace("the copyright holder nor", "The Imaginary River and Lake Society of Software nor")
    short = " ".join(texts["mit-text"].split()[:-30])
    rows = list(enumerate([*texts.values(), named, "Preface, in many words. " * 50 + short.upper(), " ".join(texts["mit-text"].split()[:60])]))
    got = {r.doc_id: {v for v in r.labels.split(",") if v.endswith("-text")} for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[n] for n, _ in rows] == [*[{label} for label in texts], {"bsd-3-clause-text"}, {"mit-text"}, set()]


def test_phrases_are_found_where_a_plain_search_finds_them(spark):
    draw = random.Random(5)
    words = ["mit", "License", "apache", "general", "PUBLIC", "license", "é", "gnu"]
    rows = [(n, "".join(draw.choice(words) + draw.choice([" ", "-", "\n", "\u00a0", ". "]) for _ in range(draw.choice([0, 1, 5, 300])))) for n in range(80)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, label string, runs int")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in scan_licenses(docs).collect()}
    for n, text in rows:
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hits = [(at, label) for phrase, label in PHRASES.items() for at in range(len(found)) if found[at : at + len(phrase.split())] == phrase.split()]
        places = [at for at, _ in hits] or [None]
        assert got[n] == (len(found), len(hits), min(places), max(places), ",".join(sorted({label for _, label in hits})))
    assert scan_licenses(docs.limit(0)).collect() == []


def test_questions_are_found_with_other_numbers_and_names(spark):
    question = "A train leaves Boston at 5 pm with 40 people and then 40 people leave it near Salem after 12 km of travel"
    changed = "Riddle. A train leaves Denver at 7 pm with 55 people and then 55 people leave it near Aspen after 99 miles of travel"
    bench = spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string")
    reworded = question.replace("train", "bus").replace("people", "guests").replace("travel", "road")
    part = "A train leaves Boston at 5 pm, and nothing else happens here"
    docs = [(1, changed), (2, reworded), (3, None), (4, ""), (5, part), (None, question)]
    leaks = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench)
    assert sorted((r.doc_id, r.item_id) for r in leaks.collect()) == [(1, 1)]


def test_short_questions_are_found_word_for_word_and_contradictions_are_not(spark, prose):
    question = "A train leaves Boston at 5 pm with 40 people and then 40 people leave it near Salem after 12 km of travel"
    other = question.replace("40 people and", "55 people and").replace("40 people leave", "88 people leave")
    sum_of, pair = "What is 17 + 25?", "Add 3, 4, 5, 6, 7, 8 and 9"
    bench = spark.createDataFrame([(1, question), (2, sum_of), (3, pair), (4, "Yes"), (5, "")], "item_id long, text string")
    rows = [
        (1, other),
        (2, question),
        (3, f"{prose(1, 40)}. {sum_of} {prose(2, 40)}"),
        (4, f"{prose(1, 40)}. What is 18 + 25? {prose(2, 40)} yes"),
        (5, f"{prose(1, 30_000)} {pair}."),
        (6, "Add 3, 4, 5"),
        (2, question),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks(docs, bench).collect()) == [(2, 1), (3, 2), (5, 3)]
    assert benchmark_leaks(docs.limit(0), bench).collect() == [] == benchmark_leaks(docs, bench.limit(0)).collect()


def test_parsing_cuts_whole_texts_into_longest_phrases(prose):
    samples = {"a": [prose(1, 300)], "b": [prose(2, 300).upper(), "é漢字 " * 50]}
    texts = [prose(1, 290), prose(3, 2000), "é漢字" * 900, "x", prose(2, 100) + prose(1, 200)]
    parser = build_parser(samples)
    entropy, _ = parser.entropies(["", *texts])
    for number, language in enumerate(parser.languages):
        known, _ = symbols_of(samples[language], parser.table)
        known = "".join(map(chr, known))
        for text, got in zip(texts, entropy[1:, number]):
            symbols, _ = symbols_of([text], parser.table)
            line, at, phrases = "".join(map(chr, symbols)), 0, 0
            while at < len(line):
                length = 1
                while at + length < len(line) and line[at : at + length + 1] in known:
                    length += 1
                at, phrases = at + length, phrases + 1
            assert round(got * len(line) / parser.weights[number], 6) == phrases
