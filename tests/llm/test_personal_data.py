"""Strict formats against a scan of each text, and redaction. All personal data here is made up."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from coachledger.llm import personal_data
from coachledger.llm.personal_data import find_personal_data, learn_score, redact_personal_data, weighted_examples

TEXTS = [
    "a@b.c_d@e.f.g x..y@z.co- 1.2.3.4.5.6.7.8 256.1.1.1 007.0.0.1",
    "4111 1111 1111 1111 then 4111-1111-1111-1112 or +1 (222) 333-4444 😀 a@b.de +12 (((",
    None,
    "",
    "9" * 5000 + " " + "a" * 5000 + "@",
    "a@b.cc " * 2500,
    "+1 222 333 4444 and 1.1.1.1; " * 30,
    "plain words, 12 of them, with 3.5 and 2024-01-02",
]
KINDS = ["email", "ip", "card", "phone"]


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + n % 2) for n, c in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def spans_of(text: str) -> list[tuple[int, int, int]]:
    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, ok) in enumerate(checks) for m in re.finditer(pattern, text) if ok(m))


def test_strict_formats_are_all_found(spark):
    docs = spark.createDataFrame([(n, text, "x") for n, text in enumerate(TEXTS)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    for n, text in enumerate(TEXTS):
        want = spans_of(text or "")
        listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in want)
        assert found[n].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), n
        assert [found[n][f"n_{kind}"] for kind in KINDS] == [sum(k == i for _, k, _ in want) for i in range(4)]
        assert set(filter(None, listed.split(","))) <= set(found[n].spans.split(","))


def test_redaction_masks_spans_and_nothing_else(spark):
    docs = spark.createDataFrame([(1, "Write to a@b.de or +49 123 456 789, not 1.2.3.", 9), (2, None, 9)], "doc_id long, text string, n_chars long")
    assert sorted(map(tuple, redact_personal_data(docs).collect())) == [(1, "Write to <EMAIL> or <PHONE>, not 1.2.3.", 9), (2, None, 9)]
    assert redact_personal_data(docs.limit(0)).count() == 0


def test_local_numbers_and_spelled_out_addresses_are_added(spark, prose):
    """All numbers and addresses here are made up for the test."""
    phones = ["555 013 4477", "(555) 013-4477", "0171 5550134", "555-013-4477"]
    plain = ["1234567", "10 000 000", "2024-01-15", "15.01.2024", "4012888888881882", "123 456 789"]
    rows = []
    for n in range(400):
        number, other = phones[n % 4].replace("13", str(10 + n % 90)), plain[n % 6]
        rows.append((n, f"{prose(n, 12)} call me at {number} or later"))
        rows.append((1000 + n, f"{prose(n, 12)} write to some.one{n} (at) mail.test or later"))
        rows.append((2000 + n, f"{prose(n, 12)} a total of {other} or more"))
    out = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    gained = [sum(bool(r.spans) for r in out if r.doc_id // 1000 == part) for part in range(3)]
    assert gained[0] >= 380 and gained[1] >= 380 and gained[2] == 0
    assert {(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in out} == {(0, 0, 0, 0)}


def test_empty_tables_and_repeated_rows(spark):
    rows = [(1, "to someone@mail.test"), (1, "to someone@mail.test"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.spans, r.doc_id) for r in find_personal_data(docs).collect()) == [("", None), ("email:3:20", 1), ("email:3:20", 1)]
    assert find_personal_data(docs.limit(0)).collect() == []


def test_every_document_gives_examples(spark):
    """The numbers, two in each of 50,000 documents, are made up for the test."""
    text = F.concat(F.lit("a total of "), F.col("id") + 1_000_000, F.lit(" or call "), F.col("id") + 2_000_000)
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    made = weighted_examples(docs.where("doc_id < 0")).agg(F.sum("weight")).first()[0]
    assert weighted_examples(docs).agg(F.sum("weight")).first()[0] == 100_000 + made * 2.5
    assert weighted_examples(docs.unionAll(docs).where("doc_id < 10000")).agg(F.sum("weight")).first()[0] == 20_000 + made


def test_trees_and_threshold_come_from_every_example(spark, monkeypatch):
    """The numbers are made up for the test."""
    text = F.concat(F.lit("a total of "), F.col("id") + 1_000_000, F.lit(" or call "), F.col("id") + 2_000_000)
    docs = spark.range(500).select(F.col("id").alias("doc_id"), text.alias("text"))
    learned, learn = [], personal_data.boosted_trees

    def noted(spans):
        learned.append(spans.agg(F.sum("weight")).first()[0])
        return learn(spans)

    monkeypatch.setattr(personal_data, "boosted_trees", noted)
    assert learn_score(docs) is not None
    total = weighted_examples(docs).agg(F.sum("weight")).first()[0]
    assert learned[0] == total and sum(total - part for part in learned[1:]) == total
