"""Exports, snapshots, extract validation, sketches and identity clusters."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from coachledger import queries
from coachledger.operators.graph import connected_components
from coachledger.plans import diagnostics as dg
from coachledger.plans import jobs
from coachledger.schemas import SCHEMAS
from coachledger.sources.extract import extract_tables
from coachledger.sources.sinks import export_report, read_report
from coachledger.sources.tables import read_tables
from tests.conftest import rows_of
from tests.tables import make_tables, ts


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_awkward_values(spark):
    # Invented log lines whose text holds delimiters, quotes, line breaks and blanks.
    rows = [
        (1, ' lead and trail ', 'REG_REMINDER', ts("2026-01-08 12:00:00.123456")),
        (2, 'a,b "quoted" c', 'line\nbreak', ts("2026-01-08 12:00:00")),
        (3, '', None, None),
        (4, None, 'Ünïcödé 名前', ts("2019-03-01 00:00:00.000001")),
        (4, None, 'Ünïcödé 名前', ts("2019-03-01 00:00:00.000001")),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["email_log"])
    path = os.path.join(scratch(), "log")
    assert export_report(df, path) == 5
    back = read_report(spark, path, SCHEMAS["email_log"])
    assert rows_of(back) == rows_of(df)
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.startswith("part-"))) as fh:
        assert fh.readline().strip() == "EmailLogId,toEmail,emailType,dateCreated"


def test_snapshot_rerun_replaces_and_bad_date_writes_nothing(spark):
    out = scratch()
    first = spark.createDataFrame([(1,), (2,)], "SeasonId long")
    second = spark.createDataFrame([(3,)], "SeasonId long")
    jobs.dated_snapshot_export(spark, first, out, prefix="weekly", report_date="2026-01-11")
    (row,) = jobs.dated_snapshot_export(spark, second, out, prefix="weekly", report_date="2026-01-11").collect()
    assert (row.snapshot_name, row.rows_written) == ("weekly_01_11_2026", 1)
    back = spark.read.option("header", True).csv(os.path.join(out, "weekly_01_11_2026"))
    assert [r.SeasonId for r in back.collect()] == ["3"]
    with pytest.raises(ValueError):
        jobs.dated_snapshot_export(spark, second, out, prefix="weekly", report_date="11-01-2026")
    assert sorted(os.listdir(out)) == ["weekly_01_11_2026"]


def test_daily_run_is_repeatable(spark, root):
    tables = read_tables(spark, root)
    out = scratch()
    a = jobs.season_activity_daily_run(spark, tables, out).collect()
    b = jobs.season_activity_daily_run(spark, tables, out).collect()
    assert a == b and a[0].snapshot_name == "season_activity_01_11_2026"
    written = spark.read.option("header", True).option("multiLine", True).csv(os.path.join(out, a[0].snapshot_name))
    assert written.count() == a[0].rows_written
    assert written.columns[0] == "Report Period" and len(written.columns) == 46


def test_daily_run_rejects_a_bad_date_before_any_work(spark, root):
    out = scratch()
    with pytest.raises(ValueError):
        jobs.season_activity_daily_run(spark, read_tables(spark, root), out, report_date="2026-1-11")
    assert os.listdir(out) == []


def test_extract_quarantines_unreadable_and_keyless_rows(spark):
    src = scratch()
    folder = os.path.join(src, "organization")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w") as fh:
        fh.write("OrgId,OrgName,orgStatus\n1,North,Active\nabc,Bad Key,Active\n,No Key,Active\n1,North,Active\n")
    summary = extract_tables(spark, src, os.path.join(src, "out"), ["organization"], fmt="csv").collect()
    assert [tuple(r) for r in summary] == [("organization", 4, 2, 2)]
    clean = spark.read.parquet(os.path.join(src, "out", "clean", "organization"))
    assert clean.schema == SCHEMAS["organization"] and clean.count() == 2
    bad = spark.read.parquet(os.path.join(src, "out", "quarantine", "organization"))
    assert sorted(r.OrgName for r in bad.collect()) == ["Bad Key", "No Key"]


def test_extract_reads_the_librarys_own_text_export(spark):
    src = scratch()
    rows = [(1, 'Says "hi", twice\nand leaves', ""), (2, None, "Active"), (3, " blanks ", None)]
    df = spark.createDataFrame(rows, SCHEMAS["organization"])
    export_report(df, os.path.join(src, "organization"), "csv")
    summary = extract_tables(spark, src, os.path.join(src, "out"), ["organization"], fmt="csv").collect()
    assert [tuple(r) for r in summary] == [("organization", 3, 0, 3)]
    assert sorted(map(tuple, spark.read.parquet(os.path.join(src, "out", "clean", "organization")).collect())) == rows


def test_extract_quarantines_lossy_values_and_misshapen_records(spark):
    src = scratch()
    stored = spark.createDataFrame([(1.0, "Whole", "Active"), (1.7, "Part", "Active")], "OrgId double, OrgName string, orgStatus string")
    stored.write.parquet(os.path.join(src, "organization.parquet"))
    summary = extract_tables(spark, src, os.path.join(src, "out"), ["organization"]).collect()
    assert [tuple(r) for r in summary] == [("organization", 2, 1, 1)]
    os.makedirs(os.path.join(src, "organization"))
    with open(os.path.join(src, "organization", "part-0.csv"), "w") as fh:
        fh.write("OrgId,OrgName,orgStatus\n1,North,Active\n2,Too,Many,Fields\n3,Few\n")
    summary = extract_tables(spark, src, os.path.join(src, "out2"), ["organization"], fmt="csv").collect()
    assert [tuple(r) for r in summary] == [("organization", 3, 2, 1)]


def test_report_text_runs_over_every_table(spark, root):
    text = "SELECT (SELECT count(*) FROM coach_class) AS courses, (SELECT count(*) FROM email_log) AS messages"
    tables = read_tables(spark, root)
    out = scratch()
    run = jobs.ad_hoc_report_run(spark, tables, text, out, report_date="2026-01-11", report_name="Volumes").first()
    assert run.snapshot_name == "Volumes_01_11_2026" and run.rows_written == 1
    row = spark.read.option("header", True).csv(os.path.join(out, run.snapshot_name)).first()
    assert (int(row.courses), int(row.messages)) == (tables["coach_class"].count(), tables["email_log"].count())
    assert jobs.ad_hoc_report_run(spark, tables, text, out, prefix="p", report_name="Volumes").first().snapshot_name.startswith("p_")


def test_a_batch_of_reports_accounts_for_each(spark, root):
    tables, out = read_tables(spark, root), scratch()
    got = {r.source: tuple(r)[1:] for r in queries.report_batch_run(spark, root).collect()}
    assert got == {
        "stored/season_week.sql": ("season_week_01_11_2026", "OK", queries.season_activity_report(spark, root).count()),
        "stored/form_week.sql": ("forms_01_11_2026", "OK", queries.weekly_form_activity(spark, root).count()),
        "stored/courses.open.sql": ("courses.open_01_12_2026", "OK", tables["coach_class"].where("OverallDateCompleted IS NULL").count()),
        "": ("Report_01_12_2026", "OK", 12),
        "stored/broken.sql": (None, "FAILED", None),
    }
    ordered = jobs.Report("SELECT OrgId FROM organization ORDER BY OrgId DESC", "a/orgs.sql")
    failing = jobs.Report("SELECT raise_error(OrgName) AS x FROM organization", "b/orgs.sql")
    assert [r.status for r in jobs.report_batch_run(spark, tables, [ordered, failing], out).collect()] == ["OK", "FAILED"]
    assert os.listdir(out) == ["orgs_01_12_2026"]
    ids = [int(r.OrgId) for r in spark.read.option("header", True).csv(os.path.join(out, "orgs_01_12_2026")).collect()]
    assert ids == sorted(ids, reverse=True) and len(ids) == tables["organization"].count()


def test_an_empty_report_date_is_rejected(spark, root):
    tables, out = read_tables(spark, root), scratch()
    with pytest.raises(ValueError):
        jobs.season_activity_daily_run(spark, tables, out, report_date="")
    with pytest.raises(ValueError):
        jobs.ad_hoc_report_run(spark, tables, "SELECT 1 AS one", out, report_date="")
    assert os.listdir(out) == []


def test_extract_summary_adds_up(spark, root):
    rows = queries.source_table_extract(spark, root).collect()
    assert len(rows) == 12
    assert all(r.rows_written + r.rows_quarantined == r.rows_read for r in rows)


def test_approximate_distinct_coaches_within_tolerance(spark, root):
    exact = {r.SeasonId: r.distinct_members for r in queries.distinct_coaches_per_season(spark, root).collect()}
    approx = {r.SeasonId: r.members_estimate for r in queries.approx_distinct_coaches_per_season(spark, root).collect()}
    assert set(exact) == set(approx)
    for season, n in exact.items():
        assert abs(approx[season] - n) <= max(0.05 * n, 2 if n < 40 else 0), season


def test_latency_quantiles_within_one_percent_of_rank(spark, root):
    t = read_tables(spark, root, ["registration"])
    got = {r.seasonId: r for r in dg.approx_submission_latency_quantiles(t).collect()}
    rows = t["registration"].where(
        F.col("active") & F.col("createdDate").isNotNull() & F.col("submittedDate").isNotNull() & (F.col("submittedDate") >= F.col("createdDate"))
    )
    hours = (F.timestamp_diff("MICROSECOND", "createdDate", "submittedDate") / F.lit(3.6e9)).alias("h")
    values: dict = {}
    for r in rows.select("seasonId", hours).collect():
        values.setdefault(r.seasonId, []).append(r.h)
    for season, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[season].forms == n
        for q, v in ((0.5, got[season].p50_hours), (0.9, got[season].p90_hours)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, v, rel_tol=1e-9, abs_tol=1e-9)]
            allowed = 0 if n <= 100 else 0.01 * n
            assert ranks and min(abs(k - target) for k in ranks) <= allowed, (season, q)


def test_identity_clusters_follow_chains(spark):
    # Invented persons: 1 and 2 share an inbox, 2 and 3 share a login, 4 is alone.
    t = make_tables(
        spark,
        person=[
            {"PersonId": 1},
            {"PersonId": 2, "LoginUserName": "shared.login@example.test"},
            {"PersonId": 3, "LoginUserName": "Shared.Login@example.test "},
            {"PersonId": 4, "LoginUserName": "alone@example.test"},
        ],
        contact_method=[
            {"ContactMethodId": 1, "PersonId": 1, "ContactTypeId": "PEML", "ContactValue": "team@example.test"},
            {"ContactMethodId": 2, "PersonId": 2, "ContactTypeId": "ateml ", "ContactValue": "TEAM@example.test"},
            {"ContactMethodId": 3, "PersonId": 5, "ContactTypeId": "CLFON", "ContactValue": "team@example.test"},
        ],
    )
    got = {r.PersonId: (r.cluster_id, r.cluster_size) for r in dg.person_identity_clusters(t).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_components_on_a_long_chain_in_the_hardest_order(spark):
    # The smallest id comes first and the rest descend, so each id's smaller neighbour lies away from the root.
    order = [0, *range(299, 0, -1)]
    edges = spark.createDataFrame([(n, key) for at, n in enumerate(order) for key in (at, at + 1)], "PersonId long, key long")
    out = connected_components(edges.select("PersonId"), edges).collect()
    assert len(out) == 300
    assert {(r.cluster_id, r.cluster_size) for r in out} == {(0, 300)}


def test_components_with_popular_keys_match_union_find(spark):
    # A star around one shared key, a chain, and a second star.
    pairs = [(i, 1000) for i in range(1, 60)] + [(i, 2000 + i) for i in range(100, 130)]
    pairs += [(i + 1, 2000 + i) for i in range(100, 129)] + [(i, 3000) for i in range(200, 240)] + [(59, 3000)]
    lone = [300, 301]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in pairs:
        find(n)
        if k in by_key:
            parent[find(n)] = find(by_key[k])
        by_key.setdefault(k, n)
    members = {}
    for n in list(parent) + lone:
        members.setdefault(find(n), []).append(n)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}

    edges = spark.createDataFrame(pairs, "PersonId long, key long")
    nodes = edges.select("PersonId").unionByName(spark.createDataFrame([(n,) for n in lone], "PersonId long"))
    out = connected_components(nodes, edges).collect()
    assert {r.PersonId: (r.cluster_id, r.cluster_size) for r in out} == want
