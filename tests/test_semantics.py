"""Hand-built cases for the reports' boundary, NULL, text, ranking and time-zone rules.

All names, addresses and ids in these tables are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coachledger.functions.numeric import percent
from coachledger.functions.time import report_window
from coachledger.plans import registration_status as rs
from coachledger.plans import season_activity as sa
from coachledger.sources.sinks import snapshot_name
from tests.tables import live_season_world, make_tables, ts


def window_bounds(spark, day):
    w = report_window(day)
    row = spark.range(1).select(w.start.alias("s"), w.end.alias("e"), w.label.alias("l")).collect()[0]
    return row.s, row.e, row.l


def report_rows(spark, world, **kw):
    return sa.season_activity_report(make_tables(spark, **world), **kw).collect()


# ---------------------------------------------------------------- the week


def test_week_bounds_default(spark):
    s, e, label = window_bounds(spark, "2026-01-11")
    assert (s, e) == (ts("2026-01-04 04:59:59"), ts("2026-01-11 05:00:00"))
    assert label == "Report for (UTC): 01/04/2026 04:59:59 to 01/11/2026 05:00:00"


def test_week_bounds_across_spring_change(spark):
    s, e, _ = window_bounds(spark, "2026-03-11")
    assert (s, e) == (ts("2026-03-04 04:59:59"), ts("2026-03-11 04:00:00"))


def test_week_bounds_across_autumn_change(spark):
    s, e, _ = window_bounds(spark, "2025-11-05")
    assert (s, e) == (ts("2025-10-29 03:59:59"), ts("2025-11-05 05:00:00"))


def test_both_week_ends_are_inclusive(spark):
    forms = [
        {"id": i, "seasonId": 100, "programId": 10, "active": True, "submittedDate": ts(t)}
        for i, t in enumerate(["2026-01-04 04:59:58", "2026-01-04 04:59:59", "2026-01-11 05:00:00", "2026-01-11 05:00:01"])
    ]
    t = make_tables(spark, registration=forms)
    row = sa.submissions(t, report_window("2026-01-11"), "reg").collect()[0]
    assert (row.cumulative_reg_submissions, row.new_reg_submissions_today) == (3, 2)
    assert row.percent_new_reg_submissions == Decimal("66.67")


def test_malformed_report_date_is_rejected():
    with pytest.raises(ValueError):
        report_window("01/11/2026")


# ---------------------------------------------------------------- form blocks


def test_required_counts_only_forms_created_in_the_week(spark):
    world = live_season_world(
        registration=[{"id": 1, "seasonId": 100, "programId": 10, "active": True, "createdDate": ts("2025-12-01 10:00:00"), "registrationStatus": "Required"}]
    )
    (row,) = report_rows(spark, world)
    assert row.total_reg_required is None and row.reg_still_outstanding is None


def test_blocks_of_several_programs_sum_per_season(spark):
    forms = [
        {"id": i, "seasonId": 100, "programId": p, "active": True, "bgcActive": False,
         "createdDate": ts("2026-01-08 12:00:00"), "registrationStatus": "Required"}
        for i, p in ((1, 10), (2, 11))
    ]
    world = live_season_world(registration=forms)
    rows = report_rows(spark, world)
    assert len(rows) == 1
    assert (rows[0].total_reg_required, rows[0].reg_still_outstanding) == (2, 2)
    assert rows[0].percent_reg_outstanding == Decimal("100.00")
    per_program = sa.required(make_tables(spark, **world), report_window(), "reg").collect()
    assert sorted(r.programId for r in per_program) == [10, 11]


def test_live_season_without_facts_has_null_metrics_and_zero_mail(spark):
    (row,) = report_rows(spark, live_season_world())
    d = row.asDict()
    for col in sa.METRIC_COLUMNS:
        assert d[col] is None, col
    for col in ("training_reminders_sent_today", "content_packages_sent_today"):
        assert d[col] == 0
    assert len(d) == 46


def test_null_status_is_required_but_never_outstanding(spark):
    world = live_season_world(
        registration=[{"id": 1, "seasonId": 100, "programId": 10, "active": True, "createdDate": ts("2026-01-08 12:00:00")}]
    )
    (row,) = report_rows(spark, world)
    assert row.total_reg_required == 1
    assert row.reg_still_outstanding is None and row.percent_reg_outstanding is None


def test_satisfied_status_ignores_case_and_trailing_blanks(spark):
    forms = [{"id": 1, "seasonId": 100, "programId": 10, "active": True, "createdDate": ts("2026-01-08 12:00:00"), "registrationStatus": "provided "}]
    t = make_tables(spark, registration=forms)
    assert sa.outstanding(t, report_window(), "reg").count() == 0
    assert sa.required(t, report_window(), "reg").collect()[0].total_reg_required == 1


def test_switched_off_module_still_counts(spark):
    forms = [{"id": 1, "seasonId": 100, "programId": 10, "bgcActive": True, "createdDate": ts("2026-01-08 12:00:00")}]
    (row,) = report_rows(spark, live_season_world(registration=forms))
    assert row.BGC is False and row.total_bgc_required == 1


# ---------------------------------------------------------------- spine, directors and coaches


def test_season_ended_before_now_is_left_out(spark):
    world = live_season_world()
    world["season"] = [{"SeasonId": 100, "programId": 10, "DefaultEndDate": ts("2026-01-20 00:00:00")}]
    assert report_rows(spark, world, now="2026-02-01 00:00:00") == []
    assert len(report_rows(spark, world, now="2026-01-12 11:00:00")) == 1


def test_tiers_and_director_emails_multiply_rows(spark):
    world = live_season_world(
        program_subscription=[{"programId": 10, "levelOfServiceId": 4, "levelOfServiceName": "Pro", "isActive": True}],
        person=[{"PersonId": 7, "FirstName": "Ann"}, {"PersonId": 8, "FirstName": "Bo"}],
        person_object_role=[
            {"PersonObjectRoleId": 1, "PersonId": 7, "memberId": 70, "RoleId": "OD", "MappedObjectId": 1, "DeletedFlag": False},
            {"PersonObjectRoleId": 2, "PersonId": 8, "memberId": 80, "RoleId": "od ", "MappedObjectId": 1, "DeletedFlag": False},
        ],
        contact_method=[
            {"ContactMethodId": 1, "PersonId": 7, "ContactTypeId": "PEML", "ContactValue": "ann@example.test", "ActiveFlag": True},
            {"ContactMethodId": 2, "PersonId": 8, "ContactTypeId": "PEML", "ContactValue": "bo@example.test", "ActiveFlag": True},
        ],
    )
    assert len(report_rows(spark, world)) == 4
    world["program_subscription"] = [dict(r, isActive=False) for r in world["program_subscription"]]
    assert report_rows(spark, world) == []


def test_director_phones_sorted_and_joined(spark):
    world = {
        "organization": [{"OrgId": 1}],
        "person": [{"PersonId": 7, "FirstName": "Ann"}],
        "person_object_role": [{"PersonObjectRoleId": 1, "PersonId": 7, "memberId": 70, "RoleId": "OD", "MappedObjectId": 1, "DeletedFlag": False}],
        "contact_method": [
            {"ContactMethodId": i, "PersonId": 7, "ContactTypeId": "CLFON", "ContactValue": v, "ActiveFlag": True}
            for i, v in enumerate(["2", None, "1", "1"])
        ],
    }
    (row,) = sa.director_contacts(make_tables(spark, **world)).collect()
    assert row.OD_contact_number == "1, 1, 2" and row.OD_Email_Address is None


def test_repeated_director_emails_each_give_a_row(spark):
    world = {
        "organization": [{"OrgId": 1}],
        "person": [{"PersonId": 7, "FirstName": "Ann"}],
        "person_object_role": [{"PersonObjectRoleId": 1, "PersonId": 7, "memberId": 70, "RoleId": "OD", "MappedObjectId": 1, "DeletedFlag": False}],
        "contact_method": [
            {"ContactMethodId": i, "PersonId": 7, "ContactTypeId": "PEML", "ContactValue": v, "ActiveFlag": a}
            for i, (v, a) in enumerate([("a@example.test", True), ("a@example.test", True), (None, True), (None, True), ("b@example.test", None)])
        ],
    }
    rows = sa.director_contacts(make_tables(spark, **world)).collect()
    assert sorted((r.OD_Email_Address or "") for r in rows) == ["", "", "a@example.test", "a@example.test"]


def test_phone_lists_keep_repeats_in_code_point_order(spark):
    contacts = [(1, "CLFON", v, True) for v in ["b", "B", "\u00e9", "b", None, "a", "b"]]
    contacts += [(2, "hmfon ", None, True), (2, "OFON", None, True), (3, "OFON", "9", None), (4, "PEML", "x", True)]
    world = {
        "contact_method": [
            {"ContactMethodId": i, "PersonId": p, "ContactTypeId": t, "ContactValue": v, "ActiveFlag": a}
            for i, (p, t, v, a) in enumerate(contacts)
        ]
    }
    got = {r.PersonId: (r.phones, r.phone_count) for r in sa.phone_list_per_person(make_tables(spark, **world)).collect()}
    assert got == {1: ("B, a, b, b, b, \u00e9", 6), 2: (None, 0)}


def test_missing_slug_gives_null_link(spark):
    world = live_season_world()
    world["program"] = [dict(world["program"][0], urlFriendlyName=None)]
    (row,) = sa.season_spine(make_tables(spark, **world)).collect()
    assert row.CEE_link is None


def test_coach_in_two_divisions_counts_twice(spark):
    roles = [
        {"PersonObjectRoleId": i, "PersonId": 7, "memberId": 70, "RoleId": r, "MappedObjectId": d, "DeletedFlag": False, "DateCreated": ts("2025-12-01 00:00:00")}
        for i, r, d in ((1, "HC", 500), (2, "ac", 501))
    ]
    t = make_tables(spark, **live_season_world(person_object_role=roles))
    (row,) = sa.coach_associations(t, report_window()).collect()
    assert row.cumulative_associations == 2 and row.new_associations_today == 0


# ---------------------------------------------------------------- message attribution


def _mail_world(contacts, roles):
    return live_season_world(
        org_member=[{"OrgMemberId": 70, "PersonId": 7, "OrgId": 1}],
        person_object_role=roles,
        contact_method=contacts,
        email_log=[{"EmailLogId": 1, "toEmail": "Coach@Example.test ", "emailType": "reg_reminder", "dateCreated": ts("2026-01-08 12:00:00")}],
    )


def _role(i, division, role="HC"):
    return {"PersonObjectRoleId": i, "PersonId": 7, "memberId": 70, "RoleId": role, "MappedObjectId": division, "DeletedFlag": False}


def test_message_counts_once_per_coach_role(spark):
    contacts = [{"ContactMethodId": 1, "PersonId": 7, "ContactTypeId": "PEML", "ContactValue": "coach@example.test", "ActiveFlag": True}]
    t = make_tables(spark, **_mail_world(contacts, [_role(1, 500), _role(2, 501)]))
    (row,) = sa.email_activity(t, report_window()).collect()
    assert row.reg_reminders_sent_today == 2
    (first,) = sa.email_activity_first_role(t, report_window()).collect()
    assert first.reg_reminders_sent_today == 1


def test_message_counts_per_contact_row_ignoring_active_flag(spark):
    contacts = [
        {"ContactMethodId": 1, "PersonId": 7, "ContactTypeId": "PEML", "ContactValue": "coach@example.test", "ActiveFlag": False},
        {"ContactMethodId": 2, "PersonId": 7, "ContactTypeId": "ATEML", "ContactValue": "COACH@example.test", "ActiveFlag": True},
    ]
    t = make_tables(spark, **_mail_world(contacts, [_role(1, 500)]))
    (row,) = sa.email_activity(t, report_window()).collect()
    assert row.reg_reminders_sent_today == 2
    (rep,) = sa.season_activity_report(t).collect()
    assert rep.reg_reminders_sent_today == 2 and rep.training_reminders_sent_today == 0


# ---------------------------------------------------------------- versions


def test_version_ties_and_null_times(spark):
    forms = [
        {"id": 1, "memberId": 70, "seasonId": 100, "active": True, "lastModifiedDate": ts("2026-01-05 00:00:00")},
        {"id": 2, "memberId": 70, "seasonId": 100, "active": True, "lastModifiedDate": ts("2026-01-05 00:00:00")},
        {"id": 3, "memberId": 70, "seasonId": 100, "active": False},
    ]
    t = make_tables(spark, registration=forms)
    got = {r.id: (r.rn, r.regStatusDupIndicator) for r in rs.classify_versions(t["registration"]).collect()}
    assert got == {2: (1, "LATEST_ACTIVE"), 1: (2, "OLD_ACTIVE_ANOMALY"), 3: (3, "HISTORICAL")}


def test_null_flag_on_latest_version_is_historical(spark):
    t = make_tables(spark, registration=[{"id": 1, "memberId": 70, "seasonId": 100, "active": None, "bgcActive": False}])
    (row,) = rs.classify_versions(t["registration"]).collect()
    assert (row.regStatusDupIndicator, row.bgcStatusDupIndicator) == ("HISTORICAL", "LATEST_INACTIVE")


def _status_world(forms, seasons=None):
    return {
        "organization": [{"OrgId": 1, "OrgName": "North Club"}],
        "program": [{"id": 10, "orgId": 1, "name": "Soccer"}],
        "season": seasons or [{"SeasonId": 100, "programId": 10, "DefaultEndDate": ts("2026-06-30 00:00:00")}],
        "org_member": [{"OrgMemberId": 70, "PersonId": 7, "OrgId": 1}],
        "person": [{"PersonId": 7, "FirstName": "Ann"}],
        "registration": forms,
    }


def test_rank_is_taken_before_lookups(spark):
    forms = [
        {"id": 1, "memberId": 70, "seasonId": 100, "programId": 10, "lastModifiedDate": ts("2026-01-01 00:00:00")},
        {"id": 2, "memberId": 70, "seasonId": 100, "programId": 999, "lastModifiedDate": ts("2026-01-02 00:00:00")},
    ]
    rows = rs.registration_status_report(make_tables(spark, **_status_world(forms))).collect()
    assert [(r.registrationFormId, r.rn) for r in rows] == [(1, 2)]


def test_eastern_times_and_their_order(spark):
    forms = [
        {"id": 1, "memberId": 70, "seasonId": 100, "programId": 10, "lastModifiedDate": ts("2026-07-01 12:00:00")},
        {"id": 2, "memberId": 71, "seasonId": 100, "programId": 10, "lastModifiedDate": ts("2025-11-02 05:45:00")},
        {"id": 3, "memberId": 72, "seasonId": 100, "programId": 10, "lastModifiedDate": ts("2025-11-02 06:15:00")},
    ]
    world = _status_world(forms)
    world["org_member"] += [{"OrgMemberId": 71, "PersonId": 7, "OrgId": 1}, {"OrgMemberId": 72, "PersonId": 7, "OrgId": 1}]
    rows = rs.registration_status_report(make_tables(spark, **world)).collect()
    assert [(r.registrationFormId, r.LastModifiedDateEastern) for r in rows] == [
        (1, ts("2026-07-01 08:00:00")),
        (2, ts("2025-11-02 01:45:00")),
        (3, ts("2025-11-02 01:15:00")),
    ]


def test_reports_differ_on_season_scope(spark):
    now = "2026-01-12 11:00:00"
    seasons = [
        {"SeasonId": 100, "programId": 10, "DefaultEndDate": ts(now)},
        {"SeasonId": 101, "programId": 10, "DefaultEndDate": None},
        {"SeasonId": 10000, "programId": 10, "DefaultEndDate": ts("2026-06-30 00:00:00")},
    ]
    forms = [{"id": i, "memberId": 70, "seasonId": s["SeasonId"], "programId": 10} for i, s in enumerate(seasons)]
    world = _status_world(forms, seasons)
    world["program_subscription"] = [{"programId": 10, "levelOfServiceId": 1, "levelOfServiceName": "Base", "isActive": True}]
    t = make_tables(spark, **world)
    weekly = sorted(r.SeasonId for r in sa.season_activity_report(t, now=now).collect())
    status = sorted((r.registrationFormId, r["Activation Season?"]) for r in rs.registration_status_report(t, now=now).collect())
    assert weekly == [100, 10000]
    assert status == [(0, "Active"), (1, "Active")]


# ---------------------------------------------------------------- helpers


def test_percent_rounds_half_up_and_guards_zero(spark):
    pairs = [(23, 4000), (201, 20000), (1, 32), (1, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.p for r in df.select(percent(F.col("n"), F.col("d")).alias("p")).collect()]
    assert got == [Decimal("0.58"), Decimal("1.01"), Decimal("3.13"), None]


def test_snapshot_names():
    assert snapshot_name("weekly", "2026-01-11") == "weekly_01_11_2026"
    assert snapshot_name(None, None, "2026-01-12 11:00:00") == "Report_01_12_2026"
    with pytest.raises(ValueError):
        snapshot_name("weekly", "2026-13-45x")


def test_report_window_contains_is_inclusive(spark):
    w = report_window(dt.date(2026, 1, 11))
    df = spark.createDataFrame([(ts("2026-01-11 05:00:00"),), (None,)], "t timestamp_ntz")
    assert [r.c for r in df.select(w.contains(F.col("t")).alias("c")).collect()] == [True, None]


# ---------------------------------------------------------------- order and scope


def test_weekly_report_order(spark, root):
    from coachledger import queries

    rows = queries.season_activity_report(spark, root).select("OrgName", "reg_still_outstanding").collect()
    keys = [((r.OrgName or "").rstrip(" ").lower() if r.OrgName is not None else None, r.reg_still_outstanding) for r in rows]
    for (name_a, out_a), (name_b, out_b) in zip(keys, keys[1:]):
        if name_a is None or name_b is None:
            assert name_a is None or name_b is not None
            continue
        assert name_a <= name_b
        if name_a == name_b and out_a is not None and out_b is not None:
            assert out_a >= out_b
        if name_a == name_b and out_a is None:
            assert out_b is None


def test_status_report_order(spark, root):
    from coachledger import queries

    times = [r.LastModifiedDateEastern for r in queries.registration_status_report(spark, root).select("LastModifiedDateEastern").collect()]
    present = [x for x in times if x is not None]
    assert present == sorted(present, reverse=True)
    assert times[: len(present)] == present


def test_scope_keeps_whole_table_ranks(spark):
    forms = [
        {"id": 1, "memberId": 70, "seasonId": 100, "programId": 10, "lastModifiedDate": ts("2026-01-01 00:00:00"), "active": True},
        {"id": 2, "memberId": 70, "seasonId": 100, "programId": 11, "lastModifiedDate": ts("2026-01-02 00:00:00"), "active": True},
    ]
    world = _status_world(forms)
    world["program"] = [{"id": 10, "orgId": 1, "leagueId": 5}, {"id": 11, "orgId": 1}]
    t = make_tables(spark, **world)
    rows = rs.scoped_registration_report(t).collect()
    assert [(r.registrationFormId, r.rn, r.regStatusDupIndicator) for r in rows] == [(1, 2, "OLD_ACTIVE_ANOMALY")]
    assert rs.scoped_registration_report(t, members=[71], require_league=False).count() == 0
    assert rs.scoped_registration_report(t, programs=[11], require_league=False).collect()[0].rn == 1


def test_stored_weekly_form_report(spark):
    from coachledger.plans import jobs

    end, start = ts("2026-01-11 05:00:00"), ts("2026-01-04 04:59:59")
    early, old = ts("2026-01-04 04:59:58"), ts("2025-12-01 00:00:00")
    forms = [
        {"id": 1, "seasonId": 1, "active": True, "createdDate": start, "submittedDate": end, "registrationStatus": "Pending"},
        {"id": 2, "seasonId": 1, "active": True, "createdDate": end, "registrationStatus": "pending "},
        {"id": 3, "seasonId": 1, "active": True, "createdDate": start, "registrationStatus": "PROVIDED "},
        {"id": 4, "seasonId": 1, "active": None, "createdDate": start, "bgcActive": True, "bgcStatus": "REQUIRED"},
        {"id": 5, "seasonId": 1, "active": True, "createdDate": early, "submittedDate": early, "bgcActive": True, "bgcSubmittedDate": start},
        {"id": 6, "seasonId": 2, "active": True, "createdDate": start},
    ]
    seasons = [
        {"SeasonId": 1, "programId": 1, "SeasonShortName": "Fall ", "DefaultEndDate": ts("2026-03-01 00:00:00")},
        {"SeasonId": 2, "programId": 1, "DefaultEndDate": old},
        {"SeasonId": 3, "programId": 1, "DefaultEndDate": ts("2026-01-12 11:00:00")},
    ]
    report = jobs.dated_sql_report(spark, make_tables(spark, registration=forms, season=seasons), jobs.stored_report("weekly_form_activity"))
    assert sorted(map(tuple, report.collect())) == [(1, "Fall ", 1, 3, 1, 1, 1, 1), (3, None, 0, 0, 0, 0, 0, 0)]
