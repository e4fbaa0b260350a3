"""Near-duplicate persons against a comparison of every two persons."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from coachledger import queries
from coachledger.operators.similarity import chunk_keys, deletion_keys, probe_keys
from coachledger.plans.person_matches import near_duplicate_persons, near_names
from coachledger.sources.tables import read_tables
from tests.conftest import rows_of
from tests.tables import make_tables


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng: random.Random, text: str, times: int) -> str:
    for _ in range(times):
        at, kind = rng.randint(0, len(text)), rng.randrange(3)
        text = text[:at] + (rng.choice("abå@") if kind else "") + text[at + (kind != 1):]
    return text


def test_near_texts_always_share_a_key(spark):
    """Random texts of 0 to 30 characters, each with a copy that had up to as many edits as allowed."""
    rng = random.Random(5)
    texts = ["".join(rng.choices("abå@", k=rng.randint(0, 30))) for _ in range(3000)]
    rows = spark.createDataFrame([(a, edited(rng, a, rng.randint(0, 2)), edited(rng, a, rng.randint(0, 3))) for a in texts], "a string, b string, c string")
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    by_deletion = F.arrays_overlap(deletion_keys(a, 2), deletion_keys(b, 2))
    by_chunk = F.arrays_overlap(chunk_keys(a, 3), probe_keys(c, 3)) & F.arrays_overlap(chunk_keys(c, 3), probe_keys(a, 3))
    assert rows.where(~by_deletion | ~by_chunk).collect() == []


def test_pairs_equal_those_of_a_full_comparison(spark):
    """Names and addresses are invented; many persons share one name, one inbox, or lack a part."""
    rng = random.Random(8)
    people, contacts = [], []
    for n in range(160):
        first, last = rng.choice([("Åsa", "Holm"), ("Bo", "Li"), ("Christopher", "Vandenberg")])
        first = edited(rng, first, rng.choice([0, 0, 1, 2]))
        people.append({"PersonId": n, "FirstName": None if n % 40 == 7 else first, "LastName": last + " " * (n % 3)})
        for _ in range(rng.choice([0, 1, 1, 2])):
            address = edited(rng, rng.choice(["a@b", "christopher.v@club.example", "office@club.example", f"{n * 7919}@post.example"]), rng.randint(0, 3))
            contacts.append({"ContactMethodId": len(contacts), "PersonId": n, "ContactTypeId": rng.choice(["PEML", "ateml ", "FAX"]), "ContactValue": address})
    contacts += [contacts[0], contacts[0] | {"ContactValue": None}]
    name = {p["PersonId"]: f"{p['FirstName'].lower().rstrip(' ')} {p['LastName'].lower().rstrip(' ')}" for p in people if p["FirstName"] is not None}
    held = {n: {c["ContactValue"].lower().rstrip(" ") for c in contacts if c["PersonId"] == n and c["ContactTypeId"] != "FAX" and c["ContactValue"] is not None} for n in name}
    expected = set()
    for a, b in combinations(name, 2):
        apart = min((edits(x, y) for x in held[a] for y in held[b]), default=9)
        if apart <= 3 and edits(name[a], name[b]) <= 2:
            expected.add((a, b, edits(name[a], name[b]), apart))
    got = [tuple(r) for r in near_duplicate_persons(make_tables(spark, person=people, contact_method=contacts)).collect()]
    assert len(expected) > 100 and len(got) == len(set(got)) and set(got) == expected
    assert near_duplicate_persons(make_tables(spark)).collect() == []


def test_pairs_of_the_extracts(spark, root):
    """All persons of the extracts, compared one by one."""
    t = read_tables(spark, root, ["person", "contact_method"])
    name = F.lower(F.concat(F.rtrim("FirstName"), F.lit(" "), F.rtrim("LastName"))).alias("name")
    mail = t["contact_method"].where(F.upper(F.rtrim("ContactTypeId")).isin("PEML", "ATEML"))
    held = t["person"].select("PersonId", name).join(mail.select("PersonId", F.lower(F.rtrim("ContactValue")).alias("address")), "PersonId").dropna()
    a, b = held.alias("a"), held.alias("b")
    apart = [F.levenshtein(f"a.{c}", f"b.{c}").alias(c) for c in ("name", "address")]
    pairs = a.join(b, F.col("a.PersonId") < F.col("b.PersonId")).select("a.PersonId", F.col("b.PersonId").alias("other"), *apart)
    pairs = pairs.where("name <= 2 and address <= 3").groupBy("PersonId", "other").agg(F.min("name"), F.min("address"))
    assert rows_of(queries.near_duplicate_persons(spark, root)) == rows_of(pairs)


def test_keys_are_never_broadcast(spark, root):
    t = read_tables(spark, root, ["person"])
    names = t["person"].select(F.col("LoginUserName").alias("name")).dropna()
    assert "SortMergeJoin" in near_names(names)._jdf.queryExecution().executedPlan().toString()
