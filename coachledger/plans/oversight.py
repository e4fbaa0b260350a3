"""Views for those who oversee programs: totals at every level, the backlog of past dates, and links that lead nowhere."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachledger import config
from coachledger.functions.text import text_in
from coachledger.functions.time import first_report_date_covering, parse_report_date
from coachledger.plans.follow_up import coach_clearance_list

Tables = Mapping[str, DataFrame]

# Each link between the tables: the column that holds it, the parent table and its key, and the roles it holds for.
LINKS = [
    ("program", "orgId", "organization", "OrgId", None),
    ("org_member", "OrgId", "organization", "OrgId", None),
    ("person_object_role", "MappedObjectId", "organization", "OrgId", config.DIRECTOR_ROLES),
    ("program_subscription", "programId", "program", "id", None),
    ("season", "programId", "program", "id", None),
    ("registration", "programId", "program", "id", None),
    ("division", "SeasonId", "season", "SeasonId", None),
    ("registration", "seasonId", "season", "SeasonId", None),
    ("coach_class", "seasonId", "season", "SeasonId", None),
    ("person_object_role", "MappedObjectId", "division", "DivisionId", config.COACH_ROLES),
    ("org_member", "PersonId", "person", "PersonId", None),
    ("person_object_role", "PersonId", "person", "PersonId", None),
    ("contact_method", "PersonId", "person", "PersonId", None),
    ("person_object_role", "memberId", "org_member", "OrgMemberId", None),
    ("registration", "memberId", "org_member", "OrgMemberId", None),
    ("coach_class", "memberId", "org_member", "OrgMemberId", None),
    ("registration", "originallySubmittedRegistrationId", "registration", "id", None),
    ("registration", "originallySubmittedBgcFormId", "registration", "id", None),
]


def compliance_rollup(t: Tables, now: str | Column = config.DEFAULT_NOW) -> DataFrame:
    """What coaches of live seasons still lack, for everything and per league, organization, program and season.

    A place is one coach in one season. Places add up to the same total at every
    level; people are counted once in each group, however many places they have.
    Places without a league, or whose program is unknown, have a group with a
    NULL ``id``.
    """
    programs = t["program"].select(F.col("id").alias("program"), F.col("orgId").alias("organization"), F.col("leagueId").alias("league"))
    seasons = t["season"].select(F.col("SeasonId").alias("season"), F.col("programId").alias("program")).join(programs, "program", "left")
    people = t["org_member"].select(F.col("OrgMemberId").alias("memberId"), "PersonId")
    places = coach_clearance_list(t, now).withColumnRenamed("SeasonId", "season").join(seasons, "season").join(people, "memberId", "left")
    levels = ["league", "organization", "program", "season"]

    def lacking(state: str) -> Column:
        return F.count_if(F.col(state).isin("missing", "open"))

    per_person = places.groupBy(*levels, "PersonId").agg(
        F.count(F.lit(1)).alias("places"),
        lacking("registration_state").alias("reg_lacking"),
        lacking("bgc_state").alias("bgc_lacking"),
        F.sum("courses_open").alias("courses_open"),
        F.when(~F.every("cleared"), F.col("PersonId")).alias("_lacking"),
    )
    sums = [F.sum(name).cast("bigint").alias(name) for name in ("places", "reg_lacking", "bgc_lacking", "courses_open")]
    people_counts = [F.count_distinct("PersonId").alias("coaches"), F.count_distinct("_lacking").alias("coaches_lacking")]
    sets = per_person.groupingSets([[], *[[F.col(level)] for level in levels]], *[F.col(level) for level in levels])
    totals = sets.agg(*sums, *people_counts, *[F.grouping(level).alias(f"_no_{level}") for level in levels]).where(F.col("places") > 0)
    own = [F.when(F.col(f"_no_{level}") == 0, F.struct(F.lit(level).alias("level"), F.col(level).alias("id"))) for level in levels]
    everything = F.struct(F.lit("all").alias("level"), F.lit(None).cast("bigint").alias("id"))
    names = ["places", "reg_lacking", "bgc_lacking", "courses_open", "coaches", "coaches_lacking"]
    return totals.withColumn("_group", F.coalesce(*own, everything)).select("_group.level", "_group.id", *names)


def form_backlog_history(
    t: Tables, first_date: str | _dt.date = "2025-11-01", last_date: str | _dt.date = "2026-02-15", zone: str = config.REPORT_ZONE
) -> DataFrame:
    """Per report date and season: the forms in force as that date began, and those not yet handed in on either track.

    A form is in force from its creation to that of the member's next one. So
    it adds one on its first date and takes it away on the first date after, and
    running sums over these changes give all dates; no form is copied per date.
    Present flags and statuses play no part: a date's figures never change later.
    """
    first, last = (F.lit(parse_report_date(day).isoformat()).cast("date") for day in (first_date, last_date))
    never = F.date_add(last, 1)
    versions = Window.partitionBy("memberId", "seasonId").orderBy("createdDate", "id")
    forms = t["registration"].where(F.col("memberId").isNotNull() & F.col("seasonId").isNotNull() & F.col("createdDate").isNotNull())

    def date_of(instant: Column) -> Column:
        return F.greatest(first, F.least(never, F.coalesce(first_report_date_covering(instant, zone), never)))

    spans = forms.select(
        "seasonId",
        date_of(F.col("createdDate")).alias("start"),
        date_of(F.lead("createdDate").over(versions)).alias("end"),
        *[date_of(F.col(done)).alias(done) for done in ("submittedDate", "bgcSubmittedDate")],
    ).where(F.col("start") < F.col("end"))

    def change(day: Column, *counts: int) -> Column:
        return F.struct(day.alias("day"), *[F.lit(n).alias(name) for name, n in zip(("forms", "reg_open", "bgc_open"), counts)])

    def handed_in(done: str) -> Column:
        return F.greatest("start", F.least("end", done))

    changes = F.array(
        change(F.col("start"), 1, 1, 1), change(F.col("end"), -1, 0, 0),
        change(handed_in("submittedDate"), 0, -1, 0), change(handed_in("bgcSubmittedDate"), 0, 0, -1),
    )
    names = ["forms", "reg_open", "bgc_open"]
    per_day = spans.select("seasonId", F.explode(changes).alias("c")).groupBy("seasonId", "c.day").agg(*[F.sum(f"c.{n}").alias(n) for n in names])
    by_day = Window.partitionBy("seasonId").orderBy("day")
    so_far = per_day.select(
        "seasonId",
        F.sequence("day", F.date_sub(F.coalesce(F.lead("day").over(by_day), F.greatest("day", never) + F.lit(1)), 1)).alias("days"),
        *[F.sum(n).over(by_day).cast("bigint").alias(n) for n in names],
    )
    out = so_far.where(F.col("forms") > 0).select(F.explode("days").alias("report_date"), "seasonId", *names)
    return out.where(F.col("report_date") <= last)


def table_link_check(t: Tables) -> DataFrame:
    """For every link between the tables, how many rows point to nothing and would silently drop out of reports."""

    def check(table: str, column: str, parent: str, key: str, roles: tuple[str, ...] | None) -> DataFrame:
        rows = t[table].where(text_in("RoleId", roles)) if roles else t[table]
        values = rows.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
        keys = t[parent].select(F.col(key).alias("_value"), F.lit(True).alias("_known")).distinct()
        empty, lost = F.col("_value").isNull(), F.col("_value").isNotNull() & F.col("_known").isNull()

        def total(which: Column) -> Column:
            return F.coalesce(F.sum(F.when(which, F.col("_rows"))), F.lit(0)).cast("bigint")

        return values.join(keys, "_value", "left").agg(
            F.lit(f"{table}.{column}").alias("link"),
            F.lit(parent).alias("parent"),
            total(F.lit(True)).alias("rows_checked"),
            total(empty).alias("null_rows"),
            total(lost).alias("unresolved_rows"),
            F.count_if(lost).alias("unresolved_values"),
        )

    return reduce(DataFrame.unionByName, [check(*link) for link in LINKS])
