"""Coaches' steps, needless reminders, reusable checks, follow-up packs and changed reports, on tables built by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from coachledger.plans import jobs
from coachledger.plans.coach_history import needless_reminders, onboarding_paths, reusable_background_checks
from coachledger.plans.season_activity import season_activity_report
from tests.tables import live_season_world, make_tables, ts


def day(n: int, clock: str = "00:00:00"):
    return ts(f"2026-01-{n:02d} {clock}")


def coach(n: int, member: int, **more) -> dict:
    return {"PersonObjectRoleId": n, "memberId": member, "RoleId": "hc ", "MappedObjectId": 500, "DeletedFlag": False, "DateCreated": day(2)} | more


def test_paths_show_the_order_of_steps(spark):
    """Member 1 gave the background check before the role and never trained; 2 stopped at the role; 3 did two steps at once."""
    world = live_season_world(
        person_object_role=[coach(1, 1), coach(2, 1, DateCreated=day(4)), coach(3, 2), coach(4, 3), coach(5, 4, DateCreated=None), coach(6, 5, DeletedFlag=True)],
        registration=[
            {"id": 1, "memberId": 1, "seasonId": 100, "bgcSubmittedDate": day(1)},
            {"id": 2, "memberId": 1, "seasonId": 100, "bgcSubmittedDate": day(9), "submittedDate": day(3, "12:00:00")},
            {"id": 3, "memberId": 3, "seasonId": 100, "submittedDate": day(2)},
            {"id": 4, "memberId": 2, "seasonId": 200, "submittedDate": day(2)},
        ],
        coach_class=[
            {"memberId": 3, "seasonId": 100, "CourseId": 52, "OverallStatusId": "c ", "OverallDateCompleted": day(5)},
            {"memberId": 2, "seasonId": 100, "CourseId": 50, "OverallStatusId": "C", "OverallDateCompleted": day(5)},
        ],
    )
    got = {tuple(r) for r in onboarding_paths(make_tables(spark, **world)).collect()}
    assert got == {(100, "background > role > registration", 1, 2.5), (100, "role", 1, 0.0), (100, "role > registration > training", 1, 3.0)}
    assert onboarding_paths(make_tables(spark)).collect() == []


@pytest.mark.parametrize("partitions", [1, 7])
def test_reminders_without_an_open_form(spark, partitions):
    """Persons 1 and 2 share an inbox; their forms are open from the 2nd to the 4th and from the 6th to the 8th."""
    sent = [1, 2, 3, 4, 5, 6, 8, 9]
    log = [{"EmailLogId": n, "toEmail": "Shared@club.example ", "emailType": "reg_reminder", "dateCreated": day(n)} for n in sent]
    other = {"EmailLogId": 50, "toEmail": "nobody@club.example", "emailType": "REG_REMINDER", "dateCreated": day(1)}
    check = {"EmailLogId": 51, "toEmail": "shared@club.example", "emailType": "BGC_REMINDER", "dateCreated": day(5)}
    tables = make_tables(
        spark,
        email_log=[*log, log[0], other, check],
        contact_method=[{"ContactMethodId": p, "PersonId": p, "ContactTypeId": "PEML", "ContactValue": "shared@club.example"} for p in (1, 2)],
        org_member=[{"OrgMemberId": 10 * p, "PersonId": p} for p in (1, 2)],
        registration=[
            {"id": 1, "memberId": 10, "seasonId": 1, "createdDate": day(2), "submittedDate": day(4)},
            {"id": 2, "memberId": 20, "seasonId": 1, "createdDate": day(6), "submittedDate": day(8)},
            {"id": 3, "memberId": 20, "seasonId": 1, "createdDate": day(9, "01:00:00"), "submittedDate": day(1), "bgcSubmittedDate": day(3)},
        ],
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.EmailLogId: r.last_submitted for r in needless_reminders(tables).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == {1: None, 5: day(4), 9: day(8)}


def test_checks_already_given_for_an_overlapping_season(spark):
    """The coach's latest fitting check is offered, under another membership; a season that ended before is no match."""
    spans = {1: (day(1), ts("2026-03-01 00:00:00")), 2: (ts("2025-11-01 00:00:00"), day(1)), 3: (ts("2025-10-01 00:00:00"), day(20)), 4: (ts("2025-01-01 00:00:00"), ts("2025-12-31 00:00:00"))}
    forms = [(1, 10, 1, "REQUIRED", None), (2, 20, 2, "provided ", day(1)), (3, 20, 3, "PROVIDED", None), (4, 10, 4, "PROVIDED", day(9)), (5, 30, 1, "REQUIRED", None)]
    tables = make_tables(
        spark,
        season=[{"SeasonId": s, "programId": 1, "DefaultStartDate": a, "DefaultEndDate": b} for s, (a, b) in spans.items()],
        org_member=[{"OrgMemberId": 10, "PersonId": 1}, {"OrgMemberId": 20, "PersonId": 1}, {"OrgMemberId": 30, "PersonId": 2}],
        registration=[{"id": i, "memberId": m, "seasonId": s, "bgcActive": True, "bgcStatus": status, "bgcSubmittedDate": at} for i, m, s, status, at in forms],
    )
    assert [tuple(r) for r in reusable_background_checks(tables).collect()] == [(1, 10, 1, 2, 2, day(1))]


def test_each_organization_gets_its_own_folder(spark, tmp_path):
    world = live_season_world(
        organization=[{"OrgId": 2, "OrgName": "South Club"}],
        program=[{"id": 20, "orgId": 2, "includeRegistrationModule": True}, {"id": 30, "orgId": 99, "includeRegistrationModule": True}],
        season=[{"SeasonId": s, "programId": s // 10, "DefaultEndDate": ts("2026-06-30 00:00:00")} for s in (200, 300)],
        division=[{"DivisionId": 600, "SeasonId": 200}, {"DivisionId": 700, "SeasonId": 300}],
        person_object_role=[coach(n, n, MappedObjectId=d) for n, d in enumerate([500, 600, 600, 700])]
        + [{"PersonObjectRoleId": 9, "PersonId": 7, "RoleId": "OD", "MappedObjectId": 2, "DeletedFlag": False}],
        person=[{"PersonId": 7}],
        contact_method=[
            {"ContactMethodId": n, "PersonId": 7, "ContactTypeId": "PEML", "ContactValue": v, "ActiveFlag": True}
            for n, v in enumerate(["b@club.example", "A@club.example ", "a@club.example"])
        ],
    )
    tables = make_tables(spark, **world)
    for _ in range(2):
        got = jobs.director_followup_packs(spark, tables, str(tmp_path)).collect()
        assert [tuple(r) for r in got] == [(2, "South Club", "a@club.example, b@club.example", 2)]
    folder = tmp_path / "coach_followup_01_12_2026"
    assert [p.name for p in folder.iterdir() if p.is_dir()] == ["OrgId=2"]
    for file in folder.glob("OrgId=2/*.csv"):
        assert file.read_text().startswith("SeasonId,memberId,") or file.read_text().startswith("memberId,SeasonId,")


def test_changed_metrics_between_two_reports(spark):
    """A coach joins on the second day, and a season ends between the two."""
    world = live_season_world(
        season=[{"SeasonId": 101, "programId": 10, "DefaultEndDate": day(11, "20:00:00")}],
        division=[{"DivisionId": 502, "SeasonId": 101}],
        person_object_role=[coach(1, 1), coach(2, 2, DateCreated=day(10, "12:00:00")), coach(3, 3, MappedObjectId=502)],
    )
    tables = make_tables(spark, **world)
    first = season_activity_report(tables, "2026-01-10", now="2026-01-11 11:00:00")
    second = season_activity_report(tables, "2026-01-11", now="2026-01-12 11:00:00")
    got = {(r.SeasonId, r.metric): (r.before, r.after, r.found_in) for r in jobs.snapshot_changes(first, second).collect()}
    assert got[100, "cumulative_associations"] == (Decimal(1), Decimal(2), "both")
    assert got[101, "cumulative_associations"] == (Decimal(1), None, "first")
    assert (100, "cumulative_reg_submissions") not in got
    assert jobs.snapshot_changes(first, first).collect() == []
