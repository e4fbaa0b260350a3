"""Near-duplicate groups against an exact comparison of all pairs."""

from __future__ import annotations

import random
import re

from coachledger.llm.near_duplicates import group_near_duplicates

SCHEMA = "doc_id long, text string, kept string"


def exact_groups(rows) -> dict:
    sets = {}
    for doc_id, text, _ in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    group = {doc_id: doc_id for doc_id in sets}

    def top(doc_id):
        while group[doc_id] != doc_id:
            doc_id = group[doc_id]
        return doc_id

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {doc_id: (len(sets[doc_id]), top(doc_id)) for doc_id in sets}


def test_groups_match_all_pairs(spark, prose):
    draw = random.Random(3)
    rows = []
    for base in range(12):
        text = prose(base, 150).split()
        for _ in range(6):
            copy = list(text)
            for _ in range(draw.randint(0, 7)):
                copy[draw.randrange(len(copy))] = "edited"
            rows.append(" ".join(copy))
    rows += [rows[0].upper(), rows[0].replace(" ", "\n\t"), "one two", "One  two", "", " \n", None, prose(99, 30_000)]
    rows = [(i, text, "clashing column") for i, text in enumerate(rows)]
    random.Random(4).shuffle(rows)
    out = group_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == exact_groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(5, "a b c d e f", None), (5, "a b c d e f", None), (None, "a b c d e f", None), (3, "A b c d e f", None)]
    out = group_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, out), key=str) == sorted([(5, 2, 3, False), (5, 2, 3, False), (None, 2, None, True), (3, 2, 3, True)], key=str)
    assert group_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_versions_of_pages_from_one_template(spark, prose):
    template, rows = prose(1, 255), []
    for page in range(300):
        own = template + " " + prose(1000 + page, 14)
        rows += [(2 * page + k, own + " " + prose(2000 + 2 * page + k, 35), None) for k in range(2)]
    out = group_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in out} == {doc_id: doc_id - doc_id % 2 for doc_id, _, _ in rows}
