"""The registration status report: every form version, ranked and labelled.

Versions are ranked over the whole form table (per member and season, newest
first) before any lookup join, so a version whose program or member does not
resolve still takes its place in the ranking. The rank is added as a column,
never by joining the table to a ranked copy of itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachledger import config
from coachledger.functions.time import expiry_status, timestamp_literal, to_local
from coachledger.operators.joins import checked_broadcast, hot_keys, measured_rows, skew_safe_join
from coachledger.operators.ranking import first_per_group, latest_first_order, latest_sort_key, rank_within_groups

Tables = Mapping[str, DataFrame]

VERSION_KEYS = ("memberId", "seasonId")


def version_label(rn: Column, flag: Column) -> Column:
    """Latest version: active or inactive by its flag; older and set: anomaly; else historical.

    A NULL flag matches neither test, so it is always historical.
    """
    return (
        F.when((rn == 1) & (flag == F.lit(True)), F.lit(config.LATEST_ACTIVE))
        .when((rn == 1) & (flag == F.lit(False)), F.lit(config.LATEST_INACTIVE))
        .when((rn > 1) & (flag == F.lit(True)), F.lit(config.OLD_ACTIVE_ANOMALY))
        .otherwise(F.lit(config.HISTORICAL))
    )


def rank_versions(
    forms: DataFrame,
    keys: Sequence[str] = VERSION_KEYS,
    ts: str = "lastModifiedDate",
    tie: str = "id",
    hot_group_rows: int = config.HOT_GROUP_ROWS,
    sample_fraction: float = 0.01,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Forms with ``rn``: 1 for the newest version per group (NULL time last, higher id first)."""
    return rank_within_groups(
        forms, list(keys), latest_first_order(ts, tie), "rn", hot_group_rows=hot_group_rows, sample_fraction=sample_fraction, hot=hot
    )


def classify_versions(
    forms: DataFrame,
    keys: Sequence[str] = VERSION_KEYS,
    hot_group_rows: int = config.HOT_GROUP_ROWS,
    sample_fraction: float = 0.01,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Every form with its rank and one label per track; ``hot`` as in ``rank_within_groups``."""
    ranked = rank_versions(forms, keys, hot_group_rows=hot_group_rows, sample_fraction=sample_fraction, hot=hot)
    return ranked.withColumn("regStatusDupIndicator", version_label(F.col("rn"), F.col("active"))).withColumn(
        "bgcStatusDupIndicator", version_label(F.col("rn"), F.col("bgcActive"))
    )


def latest_form_per_member_season(t: Tables) -> DataFrame:
    """The newest version per member and season, with the group's version count."""
    payload = ["id", "lastModifiedDate", "active", "registrationStatus", "bgcActive", "bgcStatus"]
    return first_per_group(
        t["registration"], list(VERSION_KEYS), latest_sort_key("lastModifiedDate", "id"), payload, count_col="versions"
    ).select(*VERSION_KEYS, *payload, F.col("versions").cast("bigint").alias("versions"))


def report_rows(
    t: Tables,
    test_season_floor: int = config.TEST_SEASON_FLOOR,
    hot_group_rows: int = config.HOT_GROUP_ROWS,
    sample_fraction: float = 0.01,
    ranked: bool = True,
) -> DataFrame:
    """Labelled versions joined to program, season, member, person and organization.

    Internal column names; ``registration_status_report`` applies the display
    names. Test seasons are removed after ranking. Without ``ranked`` the rows
    are the same but have no rank and no labels.
    """
    # Without a hot member, hash-partitioning the forms by member once serves
    # both the ranking window (member, season) and the member join, so the
    # wide form rows cross the network once. With one, that partitioning
    # would gather the member's forms into one task, so the ranking and the
    # join plan their own shuffles: hot (member, season) groups are ranked by
    # range partitioning and hot members meet their member row by broadcast.
    # Forms without a member match no member row, so they are left out first;
    # then no group can be hot unless its member is. Both samples read the
    # table itself, not the partitioned rows.
    table = t["registration"].where(F.col("memberId").isNotNull())
    hot_members = hot_keys(table, ["memberId"], hot_group_rows, sample_fraction)
    spread = measured_rows(hot_members) == 0
    labelled = table.repartition("memberId") if spread else table
    if ranked:
        keys = list(VERSION_KEYS)
        hot = table.select(*keys).where(F.lit(False)) if spread else hot_keys(table, keys, hot_group_rows, sample_fraction, keep_nulls=True)
        labelled = classify_versions(labelled, hot=hot)
    prog = checked_broadcast(
        t["program"].select(
            F.col("id").alias("_prog_id"),
            F.col("orgId").alias("_prog_org"),
            F.col("leagueId"),
            F.col("name").alias("ProgramName"),
            "includeRegistrationModule", "automatedRegistrationReminders",
            "includeBGCModule", "automatedBackgroundCheckReminders",
            "includeTrainingModule", "automatedTrainingReminders",
        )
    )
    season = checked_broadcast(
        t["season"]
        .where(F.col("SeasonId") < F.lit(test_season_floor))
        .select(F.col("SeasonId").alias("_season"), "SeasonShortName", "ActivationDate", "DefaultStartDate", "DefaultEndDate")
    )
    org = checked_broadcast(t["organization"].select(F.col("OrgId").alias("_org"), "OrgName", "orgStatus"))
    # Members are resolved to persons first (two narrower activity tables),
    # then joined to the forms on the member id they are partitioned by.
    person = t["person"].select(
        F.col("PersonId").alias("_person"), "FirstName", "LastName", "LoginUserName", "LoginVerifiedFlag", "lastLoginDate"
    )
    members = (
        t["org_member"]
        .select(F.col("OrgMemberId").alias("memberId"), "OrgMemberId", F.col("PersonId").alias("_member_person"))
        .join(person, F.col("_member_person") == F.col("_person"))
        .drop("_member_person", "_person")
    )
    described = (
        labelled.join(prog, F.col("programId") == F.col("_prog_id"))
        .join(season, F.col("seasonId") == F.col("_season"))
        .join(org, F.col("_prog_org") == F.col("_org"))
    )
    if spread:
        return described.join(members, "memberId")
    return skew_safe_join(described, members, "memberId", hot=hot_members)


def registration_status_report(
    t: Tables,
    now: str | Column = config.DEFAULT_NOW,
    zone: str = config.REPORT_ZONE,
    hot_group_rows: int = config.HOT_GROUP_ROWS,
    sample_fraction: float = 0.01,
) -> DataFrame:
    """The 46-column registration status report, newest Eastern modification first."""
    now_c = now if isinstance(now, Column) else timestamp_literal(now)
    rows = report_rows(t, hot_group_rows=hot_group_rows, sample_fraction=sample_fraction)
    out = rows.select(
        to_local(F.col("lastModifiedDate"), zone).alias("LastModifiedDateEastern"),
        "coachYouthOrgBefore",
        "OrgName",
        F.col("orgStatus").alias("OrgStatus"),
        "ProgramName",
        "SeasonShortName",
        "ActivationDate",
        F.col("DefaultStartDate").alias("FPD"),
        F.col("DefaultEndDate").alias("End"),
        expiry_status(F.col("DefaultEndDate"), now_c).alias("Activation Season?"),
        F.col("OrgMemberId").alias("Member Id"),
        F.col("FirstName").alias("Member First Name"),
        F.col("LastName").alias("Member Last Name"),
        F.col("LoginUserName").alias("Member Email"),
        "LoginVerifiedFlag",
        "lastLoginDate",
        F.col("includeRegistrationModule").alias("REG mod"),
        F.col("automatedRegistrationReminders").alias("REG reminders"),
        F.col("registrationStatus").alias("REG Status"),
        F.col("active").alias("REG Active"),
        to_local(F.col("submittedDate"), zone).alias("REG submittedDate Eastern"),
        "acknowledgementAccepted", "signedFirstName", "signedLastName", "hardCopyProvided",
        F.col("includeBGCModule").alias("BGC mod"),
        F.col("automatedBackgroundCheckReminders").alias("BGC reminders"),
        F.col("bgcStatus").alias("BGC Status"),
        F.col("bgcActive").alias("BGC Active"),
        to_local(F.col("bgcSubmittedDate"), zone).alias("BGC submittedDate Eastern"),
        "backgroundCheckAckAccepted", "backgroundCheckAckFirstName", "backgroundCheckAckLastName",
        "migrationStatus",
        "createdDate",
        to_local(F.col("createdDate"), zone).alias("REG createdDate Eastern"),
        F.col("id").alias("registrationFormId"),
        "originallySubmittedRegistrationId", "originallySubmittedBgcFormId",
        "orgStandardBgcProgramRevisionVersion", "orgStandardProgramRevisionVersion",
        F.col("includeTrainingModule").alias("TRAIN mod"),
        F.col("automatedTrainingReminders").alias("TRAIN reminders"),
        "rn",
        "regStatusDupIndicator",
        "bgcStatusDupIndicator",
    )
    return out.orderBy(F.col("LastModifiedDateEastern").desc_nulls_last(), F.col("registrationFormId").desc())


def form_counts(t: Tables) -> DataFrame:
    """Report rows per program name, season name and organization name, as stored."""
    return report_rows(t, ranked=False).groupBy("ProgramName", "SeasonShortName", "OrgName").agg(
        F.count(F.lit(1)).alias("form_count")
    )


def version_anomalies(t: Tables) -> DataFrame:
    """Report rows where an older version is still active on either track."""
    anomaly = F.lit(config.OLD_ACTIVE_ANOMALY)
    rows = report_rows(t).where((F.col("regStatusDupIndicator") == anomaly) | (F.col("bgcStatusDupIndicator") == anomaly))
    return rows.select(
        F.col("id").alias("registrationFormId"), "memberId", "seasonId", "rn", "regStatusDupIndicator", "bgcStatusDupIndicator"
    )


def deep_history(t: Tables, n: int = 2) -> DataFrame:
    """Report rows ranked beyond ``n``: the older versions of long chains."""
    return report_rows(t).where(F.col("rn") > F.lit(n)).select(
        F.col("id").alias("registrationFormId"), "memberId", "seasonId", "rn", "lastModifiedDate"
    )


def recent_inactive_bgc(t: Tables, now: str | Column = config.DEFAULT_NOW) -> DataFrame:
    """Report rows with an inactive background-check track changed within a day of ``now``."""
    now_c = now if isinstance(now, Column) else timestamp_literal(now)
    since = F.timestamp_add("DAY", F.lit(-1), now_c)
    rows = report_rows(t, ranked=False).where((F.col("bgcActive") == F.lit(False)) & (F.col("lastModifiedDate") >= since))
    return rows.select(F.col("id").alias("registrationFormId"), "memberId", "seasonId", "bgcStatus", "lastModifiedDate")


def scoped_registration_report(
    t: Tables,
    seasons: Sequence[int] | None = None,
    programs: Sequence[int] | None = None,
    members: Sequence[int] | None = None,
    leagues: Sequence[int] | None = None,
    require_league: bool = True,
) -> DataFrame:
    """Report rows restricted to chosen seasons, programs, members or leagues.

    By default only programs that belong to a league are kept. The
    restriction applies after ranking, so ranks and labels are those of the
    whole table and a kept row may have rn > 1 with its rn = 1 row left out.
    """
    rows = report_rows(t)
    if require_league:
        rows = rows.where(F.col("leagueId").isNotNull())
    for col, values in (("seasonId", seasons), ("programId", programs), ("memberId", members), ("leagueId", leagues)):
        if values is not None:
            rows = rows.where(F.col(col).isin(list(values)))
    return rows.select(
        F.col("id").alias("registrationFormId"), "programId", "leagueId", "rn", "regStatusDupIndicator", "bgcStatusDupIndicator"
    )


def orphan_registrations(t: Tables) -> DataFrame:
    """Forms that drop out of the report because a reference does not resolve, with the reasons."""
    programs = checked_broadcast(
        t["program"]
        .join(checked_broadcast(t["organization"].select(F.col("OrgId").alias("_org"))), F.col("orgId") == F.col("_org"), "left")
        .select(F.col("id").alias("_prog_id"), F.col("_org").isNull().alias("_no_org"))
    )
    seasons = checked_broadcast(t["season"].select(F.col("SeasonId").alias("_season")))
    members = (
        t["org_member"]
        .join(t["person"].select(F.col("PersonId").alias("_person")), F.col("PersonId") == F.col("_person"), "left")
        .select(F.col("OrgMemberId").alias("_member"), F.col("_person").isNull().alias("_no_person"))
    )
    forms = t["registration"].select("id", "programId", "seasonId", "memberId")
    j = (
        forms.join(programs, F.col("programId") == F.col("_prog_id"), "left")
        .join(seasons, F.col("seasonId") == F.col("_season"), "left")
        .join(members, F.col("memberId") == F.col("_member"), "left")
    )
    flags = j.select(
        "id",
        F.col("_prog_id").isNull().alias("no_program"),
        F.col("_season").isNull().alias("no_season"),
        F.col("_member").isNull().alias("no_member"),
        F.coalesce(F.col("_no_person"), F.lit(False)).alias("no_person"),
        F.coalesce(F.col("_no_org"), F.lit(False)).alias("no_organization"),
    )
    return flags.where(F.col("no_program") | F.col("no_season") | F.col("no_member") | F.col("no_person") | F.col("no_organization"))
