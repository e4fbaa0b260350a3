"""Lists for following up with coaches: what is missing, what reminders achieved, what old checks still carry."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachledger import config
from coachledger.functions.text import match_key, text_equals, text_in
from coachledger.operators.pieces import carried_forward, staged
from coachledger.operators.ranking import first_per_group, latest_sort_key
from coachledger.plans.season_activity import coach_rows, live_seasons

Tables = Mapping[str, DataFrame]


def coach_clearance_list(t: Tables, now: str | Column = config.DEFAULT_NOW) -> DataFrame:
    """Every coach of a live season with what the season's program still lacks from them.

    A form's state is ``off`` when the program does not ask for it, ``missing``
    without a current form, ``provided`` once handed in, and else ``open``.
    """
    seasons = live_seasons(t, now).select("SeasonId", F.col("programId").alias("_program"))
    modules = t["program"].select(F.col("id").alias("_program"), "includeRegistrationModule", "includeBGCModule", "includeTrainingModule")
    coaches = coach_rows(t).select("memberId", "SeasonId").distinct().join(seasons, "SeasonId").join(modules, "_program", "left")

    pair = ["memberId", "SeasonId"]
    fields = ["active", "submittedDate", "registrationStatus", "bgcActive", "bgcSubmittedDate", "bgcStatus"]
    forms = t["registration"].withColumnRenamed("seasonId", "SeasonId")
    latest = first_per_group(forms, pair, latest_sort_key("lastModifiedDate", "id"), fields)
    courses = t["coach_class"].where(F.col("CourseId").isin(list(config.COUNTED_COURSES))).withColumnRenamed("seasonId", "SeasonId")
    finished = F.max(F.coalesce(text_equals("OverallStatusId", config.COMPLETED_STATUS), F.lit(False)))
    left_open = courses.groupBy(*pair, "CourseId").agg(finished.alias("_done")).groupBy(*pair).agg(F.count_if(~F.col("_done")).alias("_open"))
    people = t["person"].select("PersonId", "FirstName", "LastName")
    names = t["org_member"].select(F.col("OrgMemberId").alias("memberId"), "PersonId").join(people, "PersonId").drop("PersonId")

    def state(module: str, active: str, submitted: str, status: str, satisfied: tuple[str, ...]) -> Column:
        handed_in = F.col(submitted).isNotNull() | F.coalesce(text_in(status, satisfied), F.lit(False))
        return (
            F.when(~F.coalesce(F.col(module), F.lit(False)), "off")
            .when(~F.coalesce(F.col(active), F.lit(False)), "missing")
            .when(handed_in, "provided")
            .otherwise("open")
        )

    trained = F.coalesce(F.when(F.col("includeTrainingModule"), F.col("_open")), F.lit(0)).cast("bigint")
    out = coaches.join(latest, pair, "left").join(left_open, pair, "left").join(names, "memberId", "left").select(
        *pair,
        "FirstName",
        "LastName",
        state("includeRegistrationModule", "active", "submittedDate", "registrationStatus", config.REG_SATISFIED).alias("registration_state"),
        state("includeBGCModule", "bgcActive", "bgcSubmittedDate", "bgcStatus", config.BGC_SATISFIED).alias("bgc_state"),
        trained.alias("courses_open"),
    )
    done = ["off", "provided"]
    return out.withColumn("cleared", F.col("registration_state").isin(done) & F.col("bgc_state").isin(done) & (F.col("courses_open") == 0))


def form_origins(forms: DataFrame) -> DataFrame:
    """(id, origin_id, links) for each form that names an earlier one, followed to the first.

    Each round doubles the distance covered, so a path of any length takes a
    number of rounds that grows with its logarithm. A round that settles no
    form leaves only paths that lead into a circle; their origin is NULL.
    """
    named = forms.select("id", F.col("originallySubmittedBgcFormId").alias("to")).join(forms.select(F.col("id").alias("to")), "to")
    further = named.select(F.col("id").alias("to"), F.lit(True).alias("_more"))
    steps = named.join(further, "to", "left")
    table = staged(steps.select("id", "to", F.lit(1).cast("bigint").alias("links"), F.col("_more").isNull().alias("done")), "form-origins")
    waiting = table.where(~F.col("done")).count()
    while waiting:
        ahead = table.select(F.col("id").alias("to"), F.col("to").alias("_to"), F.col("links").alias("_links"), F.col("done").alias("_done"))
        moved = table.where(~F.col("done")).join(ahead, "to").select(
            "id", F.col("_to").alias("to"), (F.col("links") + F.col("_links")).alias("links"), F.col("_done").alias("done")
        )
        table = staged(table.where("done").unionByName(moved), "form-origins")
        waiting, before = table.where(~F.col("done")).count(), waiting
        if waiting == before:
            break
    done = F.col("done")
    return table.select("id", F.when(done, F.col("to")).alias("origin_id"), F.when(done, F.col("links")).alias("links"))


def carried_over_checks(t: Tables) -> DataFrame:
    """Each member's current background check with the original submission that it rests on."""
    forms = t["registration"].where(F.col("memberId").isNotNull() & F.col("seasonId").isNotNull())
    latest = first_per_group(forms, ["memberId", "seasonId"], latest_sort_key("lastModifiedDate", "id"), ["id", "bgcActive", "bgcStatus"])
    current = latest.where(F.col("bgcActive") & text_in("bgcStatus", config.BGC_SATISFIED))
    traced = current.join(form_origins(t["registration"]).withColumn("_traced", F.lit(True)), "id", "left")
    own = F.col("_traced").isNull()
    origin = traced.select(
        F.col("id").alias("form_id"),
        "memberId",
        "seasonId",
        F.when(own, F.col("id")).otherwise(F.col("origin_id")).alias("origin_id"),
        F.when(own, F.lit(0)).otherwise(F.col("links")).cast("bigint").alias("links"),
    )
    submitted = t["registration"].select(F.col("id").alias("origin_id"), F.col("bgcSubmittedDate").alias("origin_submitted"))
    return origin.join(submitted, "origin_id", "left").select("form_id", "memberId", "seasonId", "origin_id", "links", "origin_submitted")


REMINDERS = {"reg": ("active", "submittedDate", "REG_REMINDER"), "bgc": ("bgcActive", "bgcSubmittedDate", "BGC_REMINDER")}


def reminder_response(t: Tables) -> DataFrame:
    """Per season and track: forms, those reminded of, those then handed in, and the mean hours from the last reminder.

    The last reminder up to a form's submission is looked up per address in
    time order, so a shared inbox is never joined with all of its persons.
    """
    tracks = F.explode(
        F.array(*[F.struct(F.lit(n).alias("track"), F.col(f).alias("flag"), F.col(s).alias("submitted")) for n, (f, s, _) in REMINDERS.items()])
    )
    forms = t["registration"].where(F.col("createdDate").isNotNull()).select("id", "memberId", "seasonId", "createdDate", tracks.alias("_t"))
    forms = forms.where("_t.flag").select("id", "memberId", "seasonId", "createdDate", "_t.track", "_t.submitted")
    contacts = t["contact_method"].where(text_in("ContactTypeId", config.ATTRIBUTION_EMAIL_TYPES) & F.col("ContactValue").isNotNull())
    members = t["org_member"].select(F.col("OrgMemberId").alias("memberId"), "PersonId")
    addresses = members.join(contacts.select("PersonId", match_key("ContactValue").alias("address")).distinct(), "PersonId")
    asked = forms.join(addresses, "memberId").select(
        "address", "track", F.coalesce("submitted", F.lit("9999-12-31").cast("timestamp_ntz")).alias("at"), F.lit(1).alias("kind"), "id", "createdDate"
    )
    track = F.coalesce(*[F.when(text_equals("emailType", kind), F.lit(n)) for n, (_, _, kind) in REMINDERS.items()])
    sent = t["email_log"].select(match_key("toEmail").alias("address"), track.alias("track"), F.col("dateCreated").alias("at"))
    sent = sent.where(F.col("track").isNotNull() & F.col("at").isNotNull()).distinct().withColumn("kind", F.lit(0)).withColumn("sent", F.col("at"))
    both = asked.unionByName(sent, allowMissingColumns=True)
    found = carried_forward(both, ["address", "track"], ["at", "kind", "id"], "sent", "reminders")
    last = found.where((F.col("kind") == 1) & (F.col("sent") >= F.col("createdDate"))).groupBy("id", "track").agg(F.max("sent").alias("sent"))
    hours = F.timestamp_diff("MICROSECOND", F.col("sent"), F.col("submitted")) / F.lit(3.6e9)
    return (
        forms.join(last, ["id", "track"], "left")
        .groupBy("seasonId", "track")
        .agg(
            F.count(F.lit(1)).alias("forms"),
            F.count("sent").alias("reminded"),
            F.count_if(F.col("sent").isNotNull() & F.col("submitted").isNotNull()).alias("submitted_after_reminder"),
            F.avg(hours).alias("avg_hours_to_submission"),
        )
    )
