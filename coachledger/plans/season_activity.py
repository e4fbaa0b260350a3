"""The weekly season activity report and its building blocks.

Every block is aggregated to one row per season (and program) before it is
joined, so the report's joins only ever see small pre-aggregated sides.
Reference tables (program, season, division, organization) are broadcast
behind a row-count check; activity tables (roles, members, contacts, forms,
messages) are left to the planner and adaptive execution.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachledger import config
from coachledger.functions.numeric import percent, zero_if_null
from coachledger.functions.text import match_key, text_equals, text_in, text_not_in
from coachledger.functions.time import ReportWindow, report_window, timestamp_literal
from coachledger.operators.joins import checked_broadcast, skew_safe_join
from coachledger.operators.metrics import backlog_counts, join_strings, period_metrics, pivot_counts, repeat_counts, sorted_join
from coachledger.operators.ranking import first_per_group

Tables = Mapping[str, DataFrame]

SPINE_COLUMNS = [
    "league_name", "OrgId", "orgStatus", "OrgName", "programId", "DEFAULTONBOARD",
    "BGC", "BGCREMIND", "REG", "REGREMIND", "TRAIN", "TRAINREMIND",
    "ProgramName", "LOS", "id", "CEE_link", "SeasonId", "SeasonShortName",
]
DIRECTOR_COLUMNS = ["OD_First_Name", "OD_Last_Name", "OD_Email_Address", "OD_contact_number"]
METRIC_COLUMNS = [
    "cumulative_associations", "new_associations_today", "percent_new_associations",
    "percent_reg_outstanding", "total_reg_required", "reg_still_outstanding",
    "cumulative_reg_submissions", "new_reg_submissions_today", "percent_new_reg_submissions",
    "percent_bgc_outstanding", "total_bgc_required", "bgc_still_outstanding",
    "cumulative_bgc_submissions", "new_bgc_submissions_today", "percent_new_bgc_submissions",
    "cumulative_training_completions", "new_training_completions_today", "percent_new_training_completions",
]
REPORT_COLUMNS = ["Report Period", *SPINE_COLUMNS, *DIRECTOR_COLUMNS, *METRIC_COLUMNS, *config.MESSAGE_COLUMNS]


def _not_deleted() -> Column:
    return F.col("DeletedFlag") == F.lit(False)


def _now(now: str | Column) -> Column:
    return now if isinstance(now, Column) else timestamp_literal(now)


# ---------------------------------------------------------------- spine and contacts


def live_seasons(t: Tables, now: str | Column = config.DEFAULT_NOW) -> DataFrame:
    """Seasons whose end is at or after ``now``; a NULL end is dropped."""
    return t["season"].where(F.col("DefaultEndDate") >= _now(now))


def season_spine(
    t: Tables, now: str | Column = config.DEFAULT_NOW, link_base: str = config.DEFAULT_LINK_BASE
) -> DataFrame:
    """Live seasons x their program's active service tiers, with organization and league.

    A repeated active tier row repeats the season; a program without an
    active tier, or whose organization is unknown, contributes nothing.
    """
    prog = t["program"].select(
        F.col("id").alias("_prog_id"),
        F.col("orgId").alias("_prog_org"),
        F.col("leagueName").alias("league_name"),
        F.col("name").alias("ProgramName"),
        F.col("urlFriendlyName"),
        F.col("defaultOnBoardingCoachStatusNumber").alias("DEFAULTONBOARD"),
        F.col("includeBGCModule").alias("BGC"),
        F.col("automatedBackgroundCheckReminders").alias("BGCREMIND"),
        F.col("includeRegistrationModule").alias("REG"),
        F.col("automatedRegistrationReminders").alias("REGREMIND"),
        F.col("includeTrainingModule").alias("TRAIN"),
        F.col("automatedTrainingReminders").alias("TRAINREMIND"),
    )
    tiers = (
        t["program_subscription"]
        .where(F.col("isActive"))
        .select(F.col("programId").alias("_tier_prog"), F.col("levelOfServiceName").alias("LOS"), F.col("levelOfServiceId").alias("id"))
    )
    seasons = live_seasons(t, now).select("SeasonId", F.col("programId"), "SeasonShortName")
    org = t["organization"].select("OrgId", "OrgName", "orgStatus")
    spine = (
        seasons.join(prog, seasons["programId"] == prog["_prog_id"])
        .join(tiers, F.col("_tier_prog") == F.col("_prog_id"))
        .join(org, F.col("_prog_org") == org["OrgId"])
    )
    return spine.select(
        "league_name", "OrgId", "orgStatus", "OrgName", "programId", "DEFAULTONBOARD",
        "BGC", "BGCREMIND", "REG", "REGREMIND", "TRAIN", "TRAINREMIND", "ProgramName", "LOS", "id",
        F.concat(F.lit(link_base), F.col("urlFriendlyName")).alias("CEE_link"),
        "SeasonId", "SeasonShortName",
    )


def phone_list_per_person(t: Tables, phone_types: Sequence[str] = config.PHONE_TYPES) -> DataFrame:
    """Each person's active phone values, sorted and joined by ', ', with their count."""
    phones = t["contact_method"].where(F.col("ActiveFlag") & text_in("ContactTypeId", phone_types))
    return join_strings(phones, ["PersonId"], "ContactValue", "phones").withColumnRenamed("phones_count", "phone_count")


def director_contacts(
    t: Tables,
    director_roles: Sequence[str] = config.DIRECTOR_ROLES,
    email_types: Sequence[str] = config.DIRECTOR_EMAIL_TYPES,
    phone_types: Sequence[str] = config.PHONE_TYPES,
) -> DataFrame:
    """One row per undeleted director role and active primary e-mail (NULL when none)."""
    roles = t["person_object_role"].where(text_in("RoleId", director_roles) & _not_deleted())
    orgs = checked_broadcast(t["organization"].select(F.col("OrgId").alias("_org")))
    directors = (
        roles.select("PersonId", "MappedObjectId")
        .join(t["person"].select("PersonId", "FirstName", "LastName"), "PersonId")
        .join(orgs, F.col("MappedObjectId") == F.col("_org"))
        .select(F.col("_org").alias("OrgId"), "PersonId", F.col("FirstName").alias("OD_First_Name"), F.col("LastName").alias("OD_Last_Name"))
    )
    # One pass over the directors' contact rows gives both their e-mails (as a
    # list, exploded after the join) and their joined phone numbers; the semi
    # join keeps every other person's contacts out of the aggregation.
    # Repeated contact values are counted before the per-person step, so a
    # person with many copies of one value moves one row per value.
    contacts = t["contact_method"].join(roles.select("PersonId"), "PersonId", "left_semi")
    tagged = contacts.select(
        "PersonId", "ContactValue",
        F.coalesce(text_in("ContactTypeId", email_types) & F.col("ActiveFlag"), F.lit(False)).alias("_is_email"),
        F.coalesce(F.col("ActiveFlag") & text_in("ContactTypeId", phone_types), F.lit(False)).alias("_is_phone"),
    )
    counted = repeat_counts(tagged, ["PersonId"], "ContactValue", ["_is_email", "_is_phone"])
    value, repeats = F.col("ContactValue"), F.col("_repeats")
    per_person = counted.groupBy("PersonId").agg(
        F.collect_list(F.when(F.col("_is_email"), F.struct(value.alias("v"), repeats.alias("n")))).alias("_emails"),
        sorted_join(F.when(F.col("_is_phone"), value)).alias("OD_contact_number"),
    )
    # Every e-mail row yields one address row, a NULL address included.
    emails = F.flatten(F.transform("_emails", lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
    joined = directors.join(per_person, "PersonId", "left")
    return joined.select(
        "OrgId", "PersonId", "OD_First_Name", "OD_Last_Name",
        F.explode_outer(emails).alias("OD_Email_Address"), "OD_contact_number",
    )


def live_season_directory(
    t: Tables, now: str | Column = config.DEFAULT_NOW, link_base: str = config.DEFAULT_LINK_BASE
) -> DataFrame:
    """The report's contact sheet: spine rows x their organization's director rows."""
    spine = season_spine(t, now, link_base)
    od = director_contacts(t).withColumnRenamed("OrgId", "_od_org").drop("PersonId")
    return spine.join(od, spine["OrgId"] == od["_od_org"], "left").select(*SPINE_COLUMNS, *DIRECTOR_COLUMNS)


# ---------------------------------------------------------------- metric blocks


def _coach_roles(t: Tables) -> DataFrame:
    return t["person_object_role"].where(text_in("RoleId", config.COACH_ROLES) & _not_deleted())


def _division_seasons(t: Tables) -> DataFrame:
    """DivisionId -> SeasonId and the season's programId, for divisions of existing seasons."""
    seasons = t["season"].select(F.col("SeasonId").alias("_season"), F.col("programId").alias("_season_program"))
    divs = t["division"].select("DivisionId", F.col("SeasonId").alias("_div_season"))
    return checked_broadcast(
        divs.join(seasons, divs["_div_season"] == seasons["_season"]).select(
            "DivisionId", F.col("_season").alias("SeasonId"), F.col("_season_program").alias("programId")
        )
    )


def coach_rows(t: Tables) -> DataFrame:
    """Undeleted coach role grants mapped through their division to a season."""
    return _coach_roles(t).join(_division_seasons(t), F.col("MappedObjectId") == F.col("DivisionId"))


def coach_associations(t: Tables, window: ReportWindow) -> DataFrame:
    """Per season: coach grants up to the week's end, those within the week, and the share."""
    return period_metrics(
        coach_rows(t), ["SeasonId", "programId"], "DateCreated", window,
        "cumulative_associations", "new_associations_today", "percent_new_associations",
    )


def _reg_flags(track: str) -> tuple[str, str, str, Sequence[str]]:
    if track == "reg":
        return "active", "submittedDate", "registrationStatus", config.REG_SATISFIED
    return "bgcActive", "bgcSubmittedDate", "bgcStatus", config.BGC_SATISFIED


def submissions(t: Tables, window: ReportWindow, track: str) -> DataFrame:
    """Per season and program as stored: forms submitted up to the week's end, new, share."""
    flag, submitted, _, _ = _reg_flags(track)
    rows = t["registration"].where(F.col(flag))
    return period_metrics(
        rows, ["seasonId", "programId"], submitted, window,
        f"cumulative_{track}_submissions", f"new_{track}_submissions_today", f"percent_new_{track}_submissions",
    )


def _is_open(track: str) -> Column:
    _, submitted, status, satisfied = _reg_flags(track)
    return F.col(submitted).isNull() & text_not_in(status, satisfied)


def backlog(t: Tables, window: ReportWindow, track: str) -> DataFrame:
    """Per season and program: forms created within the week, and those still open."""
    flag, _, _, _ = _reg_flags(track)
    return backlog_counts(
        t["registration"].where(F.col(flag)), ["seasonId", "programId"], "createdDate", _is_open(track), window,
        f"total_{track}_required", f"{track}_still_outstanding",
    )


def required(t: Tables, window: ReportWindow, track: str) -> DataFrame:
    """Per season and program: forms of the track created within the week."""
    return backlog(t, window, track).select("seasonId", "programId", f"total_{track}_required")


def outstanding(t: Tables, window: ReportWindow, track: str) -> DataFrame:
    """Per season and program: still-open forms created within the week, and their share of required."""
    b = backlog(t, window, track).where(F.col(f"{track}_still_outstanding") > 0)
    return b.select(
        "seasonId", "programId", f"{track}_still_outstanding",
        percent(F.col(f"{track}_still_outstanding"), F.col(f"total_{track}_required")).alias(f"percent_{track}_outstanding"),
    )


def counted_completions(t: Tables) -> DataFrame:
    """Course rows of the counted courses with a completed status."""
    return t["coach_class"].where(
        F.col("CourseId").isin(list(config.COUNTED_COURSES)) & text_equals("OverallStatusId", config.COMPLETED_STATUS)
    )


def training_completions(t: Tables, window: ReportWindow) -> DataFrame:
    """Per season: counted courses completed up to the week's end, those within it, and the share."""
    return period_metrics(
        counted_completions(t), ["seasonId"], "OverallDateCompleted", window,
        "cumulative_training_completions", "new_training_completions_today", "percent_new_training_completions",
    )


# ---------------------------------------------------------------- message attribution


def _window_messages(t: Tables, window: ReportWindow, types: Sequence[str]) -> DataFrame:
    log = t["email_log"]
    return log.where(window.contains(F.col("dateCreated")) & text_in("emailType", types))


def _message_counts_by_address(messages: DataFrame, types: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One count per message type and normalized recipient; repeated log rows count again."""
    keyed = messages.select(match_key("toEmail").alias("_addr"), match_key("emailType").alias("_type"))
    return pivot_counts(keyed, ["_addr"], F.col("_type"), [v.lower() for v in types], names)


def _members_of_known_orgs(t: Tables) -> DataFrame:
    orgs = checked_broadcast(t["organization"].select(F.col("OrgId").alias("_org")))
    return t["org_member"].join(orgs, F.col("OrgId") == F.col("_org"), "left_semi").select("OrgMemberId", "PersonId", "OrgId")


def _attribute(per_person: DataFrame, roles_by_member: DataFrame, t: Tables, names: Sequence[str]) -> DataFrame:
    """Spread per-person counts over memberships and each membership's coach seasons.

    ``roles_by_member`` holds (memberId, SeasonId, _roles), the number of
    matching role rows; every (contact, membership, role) combination counts.
    """
    per_member = _members_of_known_orgs(t).join(per_person, "PersonId").groupBy("OrgMemberId", "OrgId").agg(
        *[F.sum(n).alias(n) for n in names]
    )
    joined = per_member.join(roles_by_member, per_member["OrgMemberId"] == roles_by_member["memberId"])
    return joined.groupBy("OrgId", "SeasonId").agg(
        *[F.sum(F.col(n) * F.col("_roles")).cast("bigint").alias(n) for n in names]
    )


def _per_person_from_contacts(t: Tables, per_addr: DataFrame, names: Sequence[str]) -> DataFrame:
    contacts = t["contact_method"].where(
        text_in("ContactTypeId", config.ATTRIBUTION_EMAIL_TYPES) & F.col("ContactValue").isNotNull()
    ).select("PersonId", match_key("ContactValue").alias("_addr"))
    # A shared inbox may hold a large share of all contact rows: its rows meet
    # their single pre-aggregated address row through a broadcast instead of
    # landing in one shuffle task.
    return skew_safe_join(contacts, per_addr, "_addr").groupBy("PersonId").agg(*[F.sum(n).alias(n) for n in names])


def _coach_seasons_by_member(roles: DataFrame, t: Tables) -> DataFrame:
    return (
        roles.join(_division_seasons(t), F.col("MappedObjectId") == F.col("DivisionId"))
        .groupBy("memberId", "SeasonId")
        .agg(F.count(F.lit(1)).alias("_roles"))
    )


def email_activity(
    t: Tables,
    window: ReportWindow,
    types: Sequence[str] = config.MESSAGE_TYPES,
    names: Sequence[str] = config.MESSAGE_COLUMNS,
) -> DataFrame:
    """Week messages per organization and season, through contact, membership and coach role.

    Messages are first reduced to counts per address, then carried through
    the joins as sums, so a busy address never multiplies log rows. Every
    matching (contact row, membership, role) combination counts once.
    """
    per_addr = _message_counts_by_address(_window_messages(t, window, types), types, names)
    per_person = _per_person_from_contacts(t, per_addr, names)
    return _attribute(per_person, _coach_seasons_by_member(_coach_roles(t), t), t, names).select(
        "OrgId", "SeasonId", *names
    )


def attribution_weights(t: Tables) -> DataFrame:
    """For each normalized e-mail address, the organizations and seasons a message to it is credited to.

    ``weight`` is the number of (contact row, membership, coach role)
    combinations behind each (address, OrgId, SeasonId), i.e. how many times
    one message to the address counts there.
    """
    contacts = t["contact_method"].where(
        text_in("ContactTypeId", config.ATTRIBUTION_EMAIL_TYPES) & F.col("ContactValue").isNotNull()
    ).select("PersonId", match_key("ContactValue").alias("_addr"))
    per_member = (
        contacts.join(_members_of_known_orgs(t), "PersonId")
        .groupBy("_addr", "OrgMemberId", "OrgId")
        .agg(F.count(F.lit(1)).alias("_contacts"))
    )
    roles = _coach_seasons_by_member(_coach_roles(t), t)
    return (
        per_member.join(roles, per_member["OrgMemberId"] == roles["memberId"])
        .groupBy("_addr", "OrgId", "SeasonId")
        .agg(F.sum(F.col("_contacts") * F.col("_roles")).cast("bigint").alias("weight"))
    )


def first_role_per_member(t: Tables) -> DataFrame:
    """Each membership's undeleted role grant with the smallest id."""
    payload = ["PersonObjectRoleId", "PersonId", "RoleId", "MappedObjectId", "DateCreated"]
    undeleted = t["person_object_role"].where(_not_deleted())
    return first_per_group(undeleted, ["memberId"], F.col("PersonObjectRoleId"), payload, largest=False).select(
        "memberId", *payload
    )


def email_activity_first_role(
    t: Tables,
    window: ReportWindow,
    types: Sequence[str] = config.MESSAGE_TYPES,
    names: Sequence[str] = config.MESSAGE_COLUMNS,
) -> DataFrame:
    """As ``email_activity``, but crediting only each membership's first undeleted role."""
    first = first_role_per_member(t).where(text_in("RoleId", config.COACH_ROLES))
    per_addr = _message_counts_by_address(_window_messages(t, window, types), types, names)
    per_person = _per_person_from_contacts(t, per_addr, names)
    return _attribute(per_person, _coach_seasons_by_member(first, t), t, names).select("OrgId", "SeasonId", *names)


def email_by_login(
    t: Tables,
    window: ReportWindow,
    types: Sequence[str] = config.MESSAGE_TYPES,
    names: Sequence[str] = config.MESSAGE_COLUMNS,
) -> DataFrame:
    """As ``email_activity``, matching recipients to persons' login names instead of contacts."""
    per_addr = _message_counts_by_address(_window_messages(t, window, types), types, names)
    logins = t["person"].where(F.col("LoginUserName").isNotNull()).select(
        "PersonId", match_key("LoginUserName").alias("_addr")
    )
    per_person = logins.join(per_addr, "_addr").groupBy("PersonId").agg(*[F.sum(n).alias(n) for n in names])
    return _attribute(per_person, _coach_seasons_by_member(_coach_roles(t), t), t, names).select("OrgId", "SeasonId", *names)


def unattributed_emails(t: Tables, window: ReportWindow, types: Sequence[str] = config.MESSAGE_TYPES) -> DataFrame:
    """Week messages whose recipient matches no e-mail contact row, per message type."""
    known = (
        t["contact_method"]
        .where(text_in("ContactTypeId", config.ATTRIBUTION_EMAIL_TYPES) & F.col("ContactValue").isNotNull())
        .select(match_key("ContactValue").alias("_addr"))
        .distinct()
    )
    per_addr_type = (
        _window_messages(t, window, types)
        .groupBy(match_key("toEmail").alias("_addr"), F.upper(F.rtrim("emailType")).alias("emailType"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    orphans = per_addr_type.join(known, "_addr", "left_anti")
    return orphans.groupBy("emailType").agg(
        F.sum("_n").cast("bigint").alias("messages"), F.count_distinct("_addr").alias("addresses")
    )


# ---------------------------------------------------------------- the report


def _form_counts(t: Tables, window: ReportWindow, keys: Sequence[str]) -> DataFrame:
    """One scan of the forms: the eight form measures of the report per group of ``keys``."""
    end = window.end
    relevant = (F.col("active") | F.col("bgcActive")) & (
        (F.col("submittedDate") <= end) | (F.col("bgcSubmittedDate") <= end) | window.contains(F.col("createdDate"))
    )
    created_in = window.contains(F.col("createdDate"))
    aggs = []
    for track in ("reg", "bgc"):
        flag, submitted, _, _ = _reg_flags(track)
        f, sub = F.col(flag), F.col(submitted)
        aggs += [
            F.count_if(f & (sub <= end)).cast("bigint").alias(f"{track}_cum"),
            F.count_if(f & window.contains(sub)).cast("bigint").alias(f"{track}_new"),
            F.count_if(f & created_in).cast("bigint").alias(f"{track}_req"),
            F.count_if(f & created_in & _is_open(track)).cast("bigint").alias(f"{track}_out"),
        ]
    return t["registration"].where(relevant).groupBy(*keys).agg(*aggs)


def _block_columns(track: str, c: dict[str, Column]) -> list[Column]:
    """The six report columns of one track; an empty block leaves its columns NULL."""
    cum, new, req, out = c["cum"], c["new"], c["req"], c["out"]
    return [
        F.when(out > 0, percent(out, req)).alias(f"percent_{track}_outstanding"),
        F.when(req > 0, req).alias(f"total_{track}_required"),
        F.when(out > 0, out).alias(f"{track}_still_outstanding"),
        F.when(cum > 0, cum).alias(f"cumulative_{track}_submissions"),
        F.when(cum > 0, new).alias(f"new_{track}_submissions_today"),
        F.when(cum > 0, percent(new, cum)).alias(f"percent_new_{track}_submissions"),
    ]


def _summed_blocks(t: Tables, window: ReportWindow) -> DataFrame:
    """Per season: each form block summed over the season's program ids."""
    counts = _form_counts(t, window, ["seasonId"])
    cols = []
    for track in ("reg", "bgc"):
        cols += _block_columns(track, {k: F.col(f"{track}_{k}") for k in ("cum", "new", "req", "out")})
    return counts.select(F.col("seasonId").alias("_blk_season"), *cols)


FORM_BLOCK_COLUMNS = [
    "percent_reg_outstanding", "total_reg_required", "reg_still_outstanding",
    "cumulative_reg_submissions", "new_reg_submissions_today", "percent_new_reg_submissions",
    "percent_bgc_outstanding", "total_bgc_required", "bgc_still_outstanding",
    "cumulative_bgc_submissions", "new_bgc_submissions_today", "percent_new_bgc_submissions",
]


def season_activity_report(
    t: Tables,
    report_date: str = config.DEFAULT_REPORT_DATE,
    now: str | Column = config.DEFAULT_NOW,
    link_base: str = config.DEFAULT_LINK_BASE,
    zone: str = config.REPORT_ZONE,
    seasons: Sequence[int] | None = None,
    programs: Sequence[int] | None = None,
    leagues: Sequence[int] | None = None,
) -> DataFrame:
    """The 46-column weekly report, in report order.

    One row per live season, active tier and director contact row. Each form
    block is summed over the season's program ids, so a season whose forms
    carry several program ids still gives one row (joining per-program
    blocks on season alone would multiply its rows by the number of program
    combinations). An empty block leaves its columns NULL; only the e-mail
    counts are zero-filled.

    ``seasons``, ``programs`` and ``leagues`` (ids) restrict the rows, and leave
    the metrics of those that stay as they are.
    """
    w = report_window(report_date, zone)
    scoped = dict(t)
    for name, column, ids in (("season", "SeasonId", seasons), ("program", "id", programs), ("program", "leagueId", leagues)):
        if ids is not None:
            scoped[name] = scoped[name].where(F.col(column).isin(list(ids)))
    spine = season_spine(scoped, now, link_base)
    od = director_contacts(t).withColumnRenamed("OrgId", "_od_org").drop("PersonId")
    assoc = coach_associations(t, w).select(F.col("SeasonId").alias("_as_season"), *METRIC_COLUMNS[:3])
    blocks = _summed_blocks(t, w)
    train = training_completions(t, w).withColumnRenamed("seasonId", "_tr_season")
    mail = email_activity(t, w).select(
        F.col("OrgId").alias("_em_org"), F.col("SeasonId").alias("_em_season"), *config.MESSAGE_COLUMNS
    )
    rep = (
        spine.join(od, spine["OrgId"] == od["_od_org"], "left")
        .join(assoc, F.col("SeasonId") == F.col("_as_season"), "left")
        .join(blocks, F.col("SeasonId") == F.col("_blk_season"), "left")
        .join(train, F.col("SeasonId") == F.col("_tr_season"), "left")
        .join(mail, (F.col("OrgId") == F.col("_em_org")) & (F.col("SeasonId") == F.col("_em_season")), "left")
    )
    out = rep.select(
        w.label.alias("Report Period"),
        *SPINE_COLUMNS,
        *DIRECTOR_COLUMNS,
        *METRIC_COLUMNS[:3],
        *FORM_BLOCK_COLUMNS,
        *METRIC_COLUMNS[15:],
        *[zero_if_null(F.col(c)).alias(c) for c in config.MESSAGE_COLUMNS],
    )
    return out.orderBy(*report_order())


def report_order() -> list[Column]:
    """Organization name ignoring case and trailing blanks, then outstanding forms descending.

    Ties are broken on ids and contact columns so that the order is stable.
    """
    return [
        match_key("OrgName").asc_nulls_first(),
        F.col("reg_still_outstanding").desc_nulls_last(),
        F.col("OrgId").asc_nulls_first(),
        F.col("SeasonId").asc_nulls_first(),
        F.col("id").asc_nulls_first(),
        F.col("OD_Last_Name").asc_nulls_first(),
        F.col("OD_First_Name").asc_nulls_first(),
        F.col("OD_Email_Address").asc_nulls_first(),
        F.col("total_reg_required").desc_nulls_last(),
        F.col("cumulative_reg_submissions").desc_nulls_last(),
        F.col("bgc_still_outstanding").desc_nulls_last(),
        F.col("total_bgc_required").desc_nulls_last(),
        F.col("cumulative_bgc_submissions").desc_nulls_last(),
    ]
