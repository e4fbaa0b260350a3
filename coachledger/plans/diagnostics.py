"""Data-quality and follow-up queries around the two reports.

They explain where report rows come from (shared inboxes, several programs
per season, unresolved references), give per-day and per-person views of the
same facts, and back-fill the weekly metrics over a range of report dates.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachledger import config
from coachledger.functions.numeric import percent
from coachledger.functions.text import canonical_code, match_key, text_equals, text_in, text_not_in
from coachledger.functions.time import (
    ReportWindow,
    eastern_date,
    expiry_status,
    first_report_date_covering,
    parse_report_date,
    timestamp_literal,
    to_local,
)
from coachledger.operators.graph import connected_components
from coachledger.operators.joins import checked_broadcast
from coachledger.operators.ranking import first_per_group, latest_sort_key
from coachledger.plans.season_activity import coach_rows, counted_completions, live_seasons

Tables = Mapping[str, DataFrame]

TRACKS = {
    "reg": ("active", "submittedDate", "registrationStatus", config.REG_SATISFIED),
    "bgc": ("bgcActive", "bgcSubmittedDate", "bgcStatus", config.BGC_SATISFIED),
}


def _now(now: str | Column) -> Column:
    return now if isinstance(now, Column) else timestamp_literal(now)


def track_events(
    forms: DataFrame, keep: Sequence[str] = ("seasonId", "programId"), wanted: Callable[[Column], Column] | None = None
) -> DataFrame:
    """One row per form and track with the flag set and a submission time: (track, ts, keep...).

    ``wanted`` may restrict the time. Both tracks come from a single scan:
    forms with neither submission are filtered there, and each of the others
    yields up to two rows.
    """
    found, events = None, []
    for track, (flag, ts, _, _) in TRACKS.items():
        counts = F.col(flag) & F.col(ts).isNotNull()
        if wanted is not None:
            counts = counts & wanted(F.col(ts))
        found = counts if found is None else found | counts
        events.append(F.when(counts, F.struct(F.lit(track).alias("track"), F.col(ts).alias("ts"))))
    exploded = forms.where(found).select(*keep, F.explode(F.array(*events)).alias("_e")).where(F.col("_e").isNotNull())
    return exploded.select(F.col("_e.track").alias("track"), F.col("_e.ts").alias("ts"), *keep)


# ---------------------------------------------------------------- contacts and messages


def shared_contact_addresses(t: Tables) -> DataFrame:
    """E-mail addresses held by two or more persons, with person and row counts."""
    rows = t["contact_method"].where(
        text_in("ContactTypeId", config.ATTRIBUTION_EMAIL_TYPES) & F.col("ContactValue").isNotNull()
    )
    return (
        rows.groupBy(match_key("ContactValue").alias("address"))
        .agg(F.count_distinct("PersonId").alias("persons"), F.count(F.lit(1)).alias("contact_rows"))
        .where(F.col("persons") >= 2)
    )


def daily_email_volume(t: Tables, zone: str = config.REPORT_ZONE) -> DataFrame:
    """Messages per Eastern calendar day and (trimmed, upper-cased) message type."""
    log = t["email_log"].where(F.col("dateCreated").isNotNull())
    return log.groupBy(
        eastern_date(F.col("dateCreated"), zone).alias("day"), canonical_code("emailType").alias("emailType")
    ).agg(F.count(F.lit(1)).alias("messages"))


def repeated_log_lines(t: Tables) -> DataFrame:
    """Log ids occurring more than once, and whether all their rows are equal."""
    log = t["email_log"]
    variants = log.groupBy("EmailLogId", "toEmail", "emailType", "dateCreated").agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy("EmailLogId")
        .agg(F.sum("_n").cast("bigint").alias("occurrences"), (F.count(F.lit(1)) == 1).alias("identical"))
        .where(F.col("occurrences") >= 2)
    )


# ---------------------------------------------------------------- forms


def daily_submission_counts(t: Tables, zone: str = config.REPORT_ZONE) -> DataFrame:
    """Submissions per Eastern calendar day, track and season."""
    ev = track_events(t["registration"], ["seasonId"])
    return ev.groupBy(eastern_date(F.col("ts"), zone).alias("day"), "track", "seasonId").agg(
        F.count(F.lit(1)).alias("submissions")
    )


def approx_submission_latency_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of creation-to-submission hours per season.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a large season never has to be sorted in one place.
    """
    rows = t["registration"].where(
        F.col("active")
        & F.col("createdDate").isNotNull()
        & F.col("submittedDate").isNotNull()
        & (F.col("submittedDate") >= F.col("createdDate"))
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("createdDate"), F.col("submittedDate")).cast("double") / F.lit(3.6e9)
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (
        rows.groupBy("seasonId")
        .agg(F.count(F.lit(1)).alias("forms"), q.alias("_q"))
        .select("seasonId", "forms", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
    )


def multi_program_seasons(t: Tables) -> DataFrame:
    """Seasons whose forms carry several program ids (NULL counting as one value)."""
    season = checked_broadcast(t["season"].select(F.col("SeasonId").alias("_season"), F.col("programId").alias("_own")))
    forms = t["registration"].where(F.col("seasonId").isNotNull()).select("seasonId", "programId")
    j = forms.join(season, F.col("seasonId") == F.col("_season"), "left")
    return (
        j.groupBy("seasonId")
        .agg(
            (F.count_distinct("programId") + F.max(F.col("programId").isNull().cast("int"))).cast("bigint").alias("program_values"),
            F.count(F.lit(1)).alias("forms"),
            F.count_if(F.col("programId") == F.col("_own")).cast("bigint").alias("own_program_forms"),
        )
        .where(F.col("program_values") >= 2)
    )


def coach_compliance_status(t: Tables) -> DataFrame:
    """Per member and season: the latest form's state on both tracks and counted courses completed."""
    forms = t["registration"].where(F.col("memberId").isNotNull() & F.col("seasonId").isNotNull())
    payload = ["id", "active", "registrationStatus", "submittedDate", "bgcActive", "bgcStatus", "bgcSubmittedDate"]
    latest = first_per_group(forms, ["memberId", "seasonId"], latest_sort_key("lastModifiedDate", "id"), payload)
    counted = F.col("CourseId").isin(list(config.COUNTED_COURSES)) & text_equals("OverallStatusId", config.COMPLETED_STATUS)
    courses = t["coach_class"].groupBy("memberId", "seasonId").agg(F.count_if(counted).cast("bigint").alias("courses_completed"))
    j = latest.join(courses, ["memberId", "seasonId"], "full_outer")
    return j.select(
        "memberId",
        "seasonId",
        F.col("id").alias("form_id"),
        F.col("active").alias("reg_active"),
        "registrationStatus",
        "submittedDate",
        F.col("bgcActive").alias("bgc_active"),
        "bgcStatus",
        "bgcSubmittedDate",
        F.coalesce(F.col("courses_completed"), F.lit(0).cast("bigint")).alias("courses_completed"),
    )


def _open_on(track: str) -> Column:
    flag, ts, status, satisfied = TRACKS[track]
    return F.col(flag) & F.col(ts).isNull() & text_not_in(status, satisfied)


def outstanding_form_list(t: Tables, window: ReportWindow) -> DataFrame:
    """Forms created in the week still outstanding, one row per form and track, with the member's name."""
    forms = t["registration"].where(window.contains(F.col("createdDate")))
    items = F.array(
        *[
            F.when(_open_on(track), F.struct(F.lit(track).alias("track"), F.col(TRACKS[track][2]).alias("status")))
            for track in TRACKS
        ]
    )
    rows = forms.select("id", "seasonId", "programId", "memberId", F.explode(items).alias("_i")).where(F.col("_i").isNotNull())
    members = t["org_member"].select(F.col("OrgMemberId"), F.col("PersonId").alias("_pid"))
    people = t["person"].select(F.col("PersonId").alias("_person"), "FirstName", "LastName", "LoginUserName")
    j = rows.join(members, F.col("memberId") == F.col("OrgMemberId"), "left").join(
        people, F.col("_pid") == F.col("_person"), "left"
    )
    return j.select(
        "id", F.col("_i.track").alias("track"), "seasonId", "programId", "memberId", "FirstName", "LastName",
        "LoginUserName", F.col("_i.status").alias("status"),
    )


def season_backlog_summary(t: Tables, window: ReportWindow, now: str | Column = config.DEFAULT_NOW) -> DataFrame:
    """Per live season: week-created required and outstanding forms on both tracks, summed over programs."""
    created_in = window.contains(F.col("createdDate"))
    counts = (
        t["registration"]
        .where(created_in & (F.col("active") | F.col("bgcActive")))
        .groupBy(F.col("seasonId").alias("_season"))
        .agg(
            F.count_if(F.col("active")).cast("bigint").alias("reg_required"),
            F.count_if(_open_on("reg")).cast("bigint").alias("reg_outstanding"),
            F.count_if(F.col("bgcActive")).cast("bigint").alias("bgc_required"),
            F.count_if(_open_on("bgc")).cast("bigint").alias("bgc_outstanding"),
        )
    )
    seasons = live_seasons(t, now).select("SeasonId")
    j = seasons.join(counts, F.col("SeasonId") == F.col("_season"), "left")
    z = F.lit(0).cast("bigint")
    cols = {c: F.coalesce(F.col(c), z) for c in ("reg_required", "reg_outstanding", "bgc_required", "bgc_outstanding")}
    return j.select(
        "SeasonId",
        cols["reg_required"].alias("reg_required"),
        cols["reg_outstanding"].alias("reg_outstanding"),
        percent(cols["reg_outstanding"], cols["reg_required"]).alias("percent_reg_outstanding"),
        cols["bgc_required"].alias("bgc_required"),
        cols["bgc_outstanding"].alias("bgc_outstanding"),
        percent(cols["bgc_outstanding"], cols["bgc_required"]).alias("percent_bgc_outstanding"),
    )


def reg_submissions_history(
    t: Tables,
    first_date: str | _dt.date = "2025-11-01",
    last_date: str | _dt.date = "2026-02-15",
    zone: str = config.REPORT_ZONE,
) -> DataFrame:
    """Weekly submission metrics on both tracks for every report date in a range.

    Each submission is counted once, on the first report date whose week end
    covers it. A week is 7 days and 1 second, so report date D's new count is
    the submissions first covered on D-6 .. D, plus those first covered on
    D-7 that fell in the last second before that midnight (the second two
    weeks share). Both are range-window sums over per-day counts, and the
    cumulative count is a running sum, so no submission is copied per week
    and no report date is crossed with the data.
    """
    d0, d1 = parse_report_date(first_date), parse_report_date(last_date)
    lo, hi = F.lit(d0.isoformat()).cast("date"), F.lit(d1.isoformat()).cast("date")
    keys = ["track", "seasonId", "programId"]
    last_end = F.convert_timezone(F.lit(zone), F.lit(config.UTC), hi.cast("timestamp_ntz"))
    ev = track_events(t["registration"], wanted=lambda ts: ts <= last_end)

    cover = first_report_date_covering(F.col("ts"), zone)
    local = to_local(F.col("ts"), zone)
    # The shared second: within one second before the covering date's midnight.
    in_shared_second = F.timestamp_add("SECOND", F.lit(config.WINDOW_EXTRA_SECONDS), local) >= cover.cast("timestamp_ntz")
    # Submissions older than any week in the range only feed the running sum.
    floor = F.date_sub(lo, config.WINDOW_DAYS + 1)
    day = F.greatest(cover, floor)
    zero = F.lit(0).cast("bigint")
    per_day = ev.groupBy(*keys, day.alias("report_date")).agg(
        F.count(F.lit(1)).alias("_arr"), F.count_if(in_shared_second & (cover > floor)).cast("bigint").alias("_edge")
    )
    # Each day with submissions also gives the days up to the next one, so every report date has a row.
    following = F.lead("report_date").over(Window.partitionBy(*keys).orderBy("report_date"))
    first = F.col("_date") == F.col("report_date")
    filled = per_day.withColumn("_until", F.coalesce(F.date_sub(following, 1), hi)).select(
        *keys, "report_date", "_arr", "_edge", F.explode(F.sequence("report_date", "_until")).alias("_date")
    )
    filled = filled.select(
        *keys, F.col("_date").alias("report_date"), *[F.when(first, F.col(c)).otherwise(zero).alias(c) for c in ("_arr", "_edge")]
    )
    by_day = Window.partitionBy(*keys).orderBy(F.unix_date("report_date"))
    week = by_day.rangeBetween(-(config.WINDOW_DAYS - 1), 0)
    shared = by_day.rangeBetween(-config.WINDOW_DAYS, -config.WINDOW_DAYS)
    out = filled.select(
        "report_date", *keys,
        F.sum("_arr").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("cumulative"),
        (F.sum("_arr").over(week) + F.coalesce(F.sum("_edge").over(shared), zero)).cast("bigint").alias("new"),
    )
    return out.where((F.col("report_date") >= lo) & (F.col("cumulative") > 0)).select(
        "report_date", "track", "seasonId", "programId", "cumulative", "new"
    )


def window_only_metrics(t: Tables, window: ReportWindow) -> DataFrame:
    """Counts restricted to the week for associations, both submission tracks and training."""
    assoc = (
        coach_rows(t)
        .where(window.contains(F.col("DateCreated")))
        .groupBy(F.col("SeasonId").alias("seasonId"), "programId")
        .agg(F.count(F.lit(1)).alias("windowed_count"))
        .select(F.lit("associations").alias("block"), "seasonId", "programId", "windowed_count")
    )
    subs = (
        track_events(t["registration"], wanted=window.contains)
        .groupBy(F.concat(F.col("track"), F.lit("_submissions")).alias("block"), "seasonId", "programId")
        .agg(F.count(F.lit(1)).alias("windowed_count"))
    )
    train = (
        counted_completions(t)
        .where(window.contains(F.col("OverallDateCompleted")))
        .groupBy("seasonId")
        .agg(F.count(F.lit(1)).alias("windowed_count"))
        .select(F.lit("training_completions").alias("block"), "seasonId", F.lit(None).cast("bigint").alias("programId"), "windowed_count")
    )
    return assoc.unionByName(subs).unionByName(train)


# ---------------------------------------------------------------- seasons, coaches, directors


def season_expiry_status(t: Tables, now: str | Column = config.DEFAULT_NOW) -> DataFrame:
    """Each season's status against ``now``, test flag, and whether the weekly report keeps it."""
    n = _now(now)
    return t["season"].select(
        "SeasonId",
        expiry_status(F.col("DefaultEndDate"), n).alias("activation_status"),
        (F.col("SeasonId") >= F.lit(config.TEST_SEASON_FLOOR)).alias("is_test"),
        F.coalesce(F.col("DefaultEndDate") >= n, F.lit(False)).alias("live_in_weekly_report"),
    )


def distinct_coaches_per_season(t: Tables) -> DataFrame:
    """Coach role rows per season next to distinct members and persons."""
    return coach_rows(t).groupBy("SeasonId").agg(
        F.count(F.lit(1)).alias("coach_rows"),
        F.count_distinct("memberId").alias("distinct_members"),
        F.count_distinct("PersonId").alias("distinct_persons"),
    )


def approx_distinct_coaches_per_season(t: Tables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct coach members per season (mergeable sketches per task)."""
    return coach_rows(t).groupBy("SeasonId").agg(
        F.approx_count_distinct("memberId", rsd).cast("double").alias("members_estimate")
    )


def organizations_without_director(t: Tables, now: str | Column = config.DEFAULT_NOW) -> DataFrame:
    """Organizations with live, subscribed seasons but no undeleted director role."""
    subscribed = t["program_subscription"].where(F.col("isActive")).select(F.col("programId").alias("_sub_prog"))
    prog = t["program"].join(subscribed, F.col("id") == F.col("_sub_prog"), "left_semi").select(
        F.col("id").alias("_prog"), F.col("orgId").alias("_prog_org")
    )
    seasons = live_seasons(t, now).select("SeasonId", "programId")
    org = t["organization"].select("OrgId", "OrgName")
    live = seasons.join(prog, F.col("programId") == F.col("_prog")).join(org, F.col("_prog_org") == F.col("OrgId"))
    directors = (
        t["person_object_role"]
        .where(text_in("RoleId", config.DIRECTOR_ROLES) & (F.col("DeletedFlag") == F.lit(False)))
        .select(F.col("MappedObjectId").alias("_dir_org"))
    )
    return (
        live.join(directors, F.col("OrgId") == F.col("_dir_org"), "left_anti")
        .groupBy("OrgId", "OrgName")
        .agg(F.count_distinct("SeasonId").alias("live_seasons"))
    )


def person_identity_clusters(t: Tables) -> DataFrame:
    """Persons linked, directly or through others, by a shared e-mail address or login."""
    contacts, people = t["contact_method"], t["person"]
    nodes = people.select("PersonId").unionByName(contacts.select("PersonId"))
    emails = contacts.where(
        text_in("ContactTypeId", config.ATTRIBUTION_EMAIL_TYPES) & F.col("ContactValue").isNotNull()
    ).select("PersonId", match_key("ContactValue").alias("key"))
    logins = people.where(F.col("LoginUserName").isNotNull()).select("PersonId", match_key("LoginUserName").alias("key"))
    return connected_components(nodes, emails.unionByName(logins))


def training_progress(t: Tables) -> DataFrame:
    """Per season: counted course rows, those completed, those still open, and both shares.

    Completion is the status alone (a completed row without a completion
    time still counts); repeated rows count again.
    """
    counted = t["coach_class"].where(F.col("CourseId").isin(list(config.COUNTED_COURSES)))
    done = text_equals("OverallStatusId", config.COMPLETED_STATUS)
    per_season = counted.groupBy("seasonId").agg(
        F.count(F.lit(1)).alias("course_rows"), F.count_if(done).cast("bigint").alias("completed_rows")
    )
    open_rows = F.col("course_rows") - F.col("completed_rows")
    return per_season.select(
        "seasonId",
        "course_rows",
        "completed_rows",
        open_rows.alias("outstanding_rows"),
        percent(F.col("completed_rows"), F.col("course_rows")).alias("percent_completed"),
        percent(open_rows, F.col("course_rows")).alias("percent_outstanding"),
    )


def form_provision_rates(t: Tables) -> DataFrame:
    """Per season and track: forms with the track's flag set, those handed in, and the share.

    A form is handed in when it has a submission time or a satisfied status
    (ignoring case and trailing blanks). Both tracks come from one scan.
    """
    tracks = F.array(
        *[
            F.when(
                F.col(flag),
                F.struct(
                    F.lit(track).alias("track"),
                    (F.col(ts).isNotNull() | text_in(status, satisfied)).alias("provided"),
                ),
            )
            for track, (flag, ts, status, satisfied) in TRACKS.items()
        ]
    )
    rows = t["registration"].select("seasonId", F.explode(tracks).alias("_t")).where(F.col("_t").isNotNull())
    per = rows.groupBy("seasonId", F.col("_t.track").alias("track")).agg(
        F.count(F.lit(1)).alias("forms"), F.count_if(F.col("_t.provided")).cast("bigint").alias("provided")
    )
    return per.select("seasonId", "track", "forms", "provided", percent(F.col("provided"), F.col("forms")).alias("percent_provided"))
