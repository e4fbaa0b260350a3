"""Resolving revisits: URL forms, validators, merged headers, and hot URLs against a sequential pass. All records are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from coachledger.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp_ntz, status int, headers map<string,string>, body string, outcome string"
START = dt.datetime(2026, 1, 1)


def test_canonical_urls(spark):
    forms = {
        "HTTP://Www.Site.test:80": "www.site.test/",
        "https://a.test/x?b=2&utm_source=q&a=1#part": "a.test/x?a=1&b=2",
        " not a url ": "not a url",
        "//user:pw@h.test./p?": "h.test/p",
        None: None,
    }
    rows = spark.createDataFrame([(url,) for url in forms], "url string").select("url", canonical_url(F.col("url")).alias("form"))
    assert {r.url: r.form for r in rows.collect()} == forms


def test_latest_earlier_response_with_agreeing_validators(spark):
    draw, records = random.Random(8), []
    for n in range(600):
        url = "http://hot.test/" if draw.random() < 0.5 else f"http://site.test/{draw.randrange(30)}"
        full = draw.random() < 0.3
        tag = draw.choice(['"a"', 'W/"a"', '"b"', None])
        headers = {"etag": tag, "last-modified": draw.choice(["Mon", "Tue"]), "content-length": str(n), "date": str(n)}
        headers = {k: v for k, v in headers.items() if v}
        at = START + dt.timedelta(minutes=draw.randrange(300))
        records.append((n, url, at, 200 if full else 304, headers, f"body {n}" if full else None, "x"))
    records.append((900, None, START, 304, {"etag": '"a"'}, None, "x"))
    records.append((901, "http://gone.test/", START, 404, None, None, "x"))
    latest, want = {}, {900: ("missing", None, {"etag": '"a"'})}
    for n, url, _, status, headers, body, _ in sorted(records[:600], key=lambda r: (r[2], r[0])):
        if status == 200:
            latest[url] = (headers, body)
            continue
        stored = latest.get(url)
        tags = [h.get("etag", "").removeprefix("W/") for h in (headers, stored[0])] if stored else ["", ""]
        same = tags[0] == tags[1] if all(tags) else stored and headers["last-modified"] == stored[0]["last-modified"]
        outcome = "missing" if not stored else "resolved" if same else "changed"
        updates = {k: v for k, v in headers.items() if k != "content-length"}
        want[n] = (outcome, stored[1], {**stored[0], **updates}) if outcome == "resolved" else (outcome, None, updates)
    found = resolve_revisits(spark.createDataFrame(records, SCHEMA)).collect()
    assert {r.record_id: (r.outcome, r.body, r.headers) for r in found} == want
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
