"""Totals per level, links that lead nowhere, scoped and stored reports, on tables built by hand."""

from __future__ import annotations

from coachledger import queries
from coachledger.plans import jobs
from coachledger.plans.oversight import LINKS, compliance_rollup, form_backlog_history, table_link_check
from coachledger.plans.season_activity import season_activity_report
from coachledger.sources.tables import read_tables
from tests.tables import live_season_world, make_tables, ts


def test_rollup_counts_places_and_people_at_every_level(spark):
    """Person 1 coaches in two seasons of two organizations, person 2 in one; one program is in no league."""
    world = live_season_world(
        program=[{"id": 20, "orgId": 2, "leagueId": 7, "includeRegistrationModule": True}],
        season=[{"SeasonId": 200, "programId": 20, "DefaultEndDate": ts("2026-06-30 00:00:00")}],
        division=[{"DivisionId": 600, "SeasonId": 200}],
        org_member=[{"OrgMemberId": m, "PersonId": p, "OrgId": 1} for m, p in ((11, 1), (12, 1), (13, 2), (14, None))],
        person=[{"PersonId": 1}, {"PersonId": 2}],
        person_object_role=[
            {"PersonObjectRoleId": n, "memberId": member, "RoleId": "HC", "MappedObjectId": division, "DeletedFlag": False}
            for n, (member, division) in enumerate([(11, 500), (12, 600), (13, 600), (14, 600)])
        ],
        registration=[{"id": 1, "memberId": 13, "seasonId": 200, "active": True, "submittedDate": ts("2026-01-01 00:00:00")}],
    )
    got = {(r.level, r.id): tuple(r)[2:] for r in compliance_rollup(make_tables(spark, **world)).collect()}
    assert got == {
        ("all", None): (4, 2, 0, 0, 2, 1),
        ("league", None): (1, 0, 0, 0, 1, 0),
        ("league", 7): (3, 2, 0, 0, 2, 1),
        ("organization", 1): (1, 0, 0, 0, 1, 0),
        ("organization", 2): (3, 2, 0, 0, 2, 1),
        ("program", 10): (1, 0, 0, 0, 1, 0),
        ("program", 20): (3, 2, 0, 0, 2, 1),
        ("season", 100): (1, 0, 0, 0, 1, 0),
        ("season", 200): (3, 2, 0, 0, 2, 1),
    }
    assert compliance_rollup(make_tables(spark)).collect() == []


def test_backlog_of_past_dates(spark):
    """The second form replaces the first on the 3rd (Eastern midnight is 05:00 UTC) and is handed in on the 4th."""
    forms = [
        {"id": 1, "memberId": 1, "seasonId": 9, "createdDate": ts("2026-01-01 05:00:00"), "bgcSubmittedDate": ts("2026-01-02 05:00:00")},
        {"id": 2, "memberId": 1, "seasonId": 9, "createdDate": ts("2026-01-03 04:00:00"), "submittedDate": ts("2026-01-03 05:00:01")},
        {"id": 3, "memberId": 2, "seasonId": 9, "createdDate": ts("2026-01-04 06:00:00")},
    ]
    out = form_backlog_history(make_tables(spark, registration=forms), "2025-12-31", "2026-01-05").orderBy("report_date").collect()
    assert [(r.report_date.day, r.forms, r.reg_open, r.bgc_open) for r in out] == [(1, 1, 1, 1), (2, 1, 1, 0), (3, 1, 1, 1), (4, 1, 0, 1), (5, 2, 1, 2)]


def test_links_that_lead_nowhere(spark):
    roles = [("od ", 1), ("OD", 5), ("HC", 500), ("AC", 9), ("AC", 9), ("HC", None), ("TM", 77)]
    world = live_season_world(person_object_role=[{"PersonObjectRoleId": n, "memberId": 1, "RoleId": r, "MappedObjectId": m} for n, (r, m) in enumerate(roles)])
    got = {(r.link, r.parent): tuple(r)[2:] for r in table_link_check(make_tables(spark, **world)).collect()}
    assert len(got) == len(LINKS) == 18
    assert got["person_object_role.MappedObjectId", "organization"] == (2, 0, 1, 1)
    assert got["person_object_role.MappedObjectId", "division"] == (4, 1, 2, 1)
    assert got["division.SeasonId", "season"] == (2, 0, 0, 0)
    assert got["coach_class.seasonId", "season"] == (0, 0, 0, 0)


def test_a_scoped_report_keeps_its_metrics(spark, root):
    tables = read_tables(spark, root)
    whole = season_activity_report(tables).collect()
    season, program = whole[0].SeasonId, whole[-1].programId
    assert season_activity_report(tables, seasons=[season]).collect() == [r for r in whole if r.SeasonId == season]
    assert season_activity_report(tables, programs=[program]).collect() == [r for r in whole if r.programId == program]
    league = tables["program"].where("leagueId IS NOT NULL").first().leagueId
    members = {r.id for r in tables["program"].where(f"leagueId = {league}").collect()}
    assert season_activity_report(tables, leagues=[league]).collect() == [r for r in whole if r.programId in members]


def test_the_stored_week_reads_and_joins_little(spark, root):
    plan = queries.weekly_form_activity(spark, root)._jdf.queryExecution().executedPlan().toString()
    forms = next(line for line in plan.splitlines() if "FileScan" in line and "registrationStatus" in line)
    assert "GreaterThanOrEqual(createdDate," in forms.split("PushedFilters")[1]
    join = next(n for n, line in enumerate(plan.splitlines()) if "Join" in line)
    assert any("HashAggregate" in line and "count" in line for line in plan.splitlines()[join:])


def test_any_failing_report_leaves_the_others(spark, tmp_path):
    broken = tmp_path / "broken.parquet"
    broken.write_text("not a table")
    reports = [
        jobs.Report("SELECT 1 AS n", "dated.sql", report_date="2026-13-45"),
        jobs.Report(f"SELECT * FROM parquet.`{broken}`", "unreadable.sql"),
        jobs.Report("SELECT 1 AS n", "good.sql"),
    ]
    got = jobs.report_batch_run(spark, {}, reports, str(tmp_path / "out")).collect()
    assert [(r.source, r.status, r.rows_written) for r in got] == [("dated.sql", "FAILED", None), ("unreadable.sql", "FAILED", None), ("good.sql", "OK", 1)]
