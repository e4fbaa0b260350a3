"""What coaches went through over time: their steps in a season, reminders they did not need, checks they already have."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachledger import config
from coachledger.functions.text import match_key, text_equals, text_in
from coachledger.operators.pieces import running_totals
from coachledger.operators.ranking import first_per_group, latest_sort_key
from coachledger.plans.follow_up import REMINDERS
from coachledger.plans.season_activity import coach_rows, live_seasons

Tables = Mapping[str, DataFrame]

# The steps of a coach in a season; steps of the same moment keep this order.
STEPS = ("role", "registration", "background", "training")


def onboarding_paths(t: Tables) -> DataFrame:
    """Per season: each order in which coaches took their steps, how many did so, and their mean days from first to last.

    A step counts at its earliest time and is left out while it has none, so a
    path ends where its coaches stopped. The sources are stacked and reduced to one row
    per coach and season together, in a single shuffle.
    """
    pair = ["memberId", "SeasonId"]
    roles = coach_rows(t).where(F.col("DateCreated").isNotNull()).select(*pair, F.col("DateCreated").alias("role"))
    forms = t["registration"].select(
        "memberId", F.col("seasonId").alias("SeasonId"), F.col("submittedDate").alias("registration"), F.col("bgcSubmittedDate").alias("background")
    )
    courses = t["coach_class"].where(F.col("CourseId").isin(list(config.COUNTED_COURSES)) & text_equals("OverallStatusId", config.COMPLETED_STATUS))
    trained = courses.select("memberId", F.col("seasonId").alias("SeasonId"), F.col("OverallDateCompleted").alias("training"))
    sources = [roles, *[rows.dropna(subset=pair) for rows in (forms, trained)]]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    coaches = stacked.groupBy(*pair).agg(*[F.min(step).alias(step) for step in STEPS]).where(F.col("role").isNotNull())
    moments = F.array(*[F.struct(F.col(step).alias("at"), F.lit(n).alias("nth"), F.lit(step).alias("step")) for n, step in enumerate(STEPS)])
    taken = coaches.select("SeasonId", F.array_sort(F.filter(moments, lambda m: m["at"].isNotNull())).alias("steps"))
    micros = F.timestamp_diff("MICROSECOND", F.col("steps")[0]["at"], F.element_at("steps", -1)["at"])
    return (
        taken.select("SeasonId", F.array_join(F.transform("steps", lambda m: m["step"]), " > ").alias("path"), micros.alias("_micros"))
        .groupBy("SeasonId", "path")
        .agg(F.count(F.lit(1)).alias("coaches"), (F.avg("_micros") / F.lit(86_400e6)).alias("avg_days"))
    )


def needless_reminders(t: Tables) -> DataFrame:
    """Reminders sent to an address while none of its persons' forms was open, with the last submission before each.

    Forms opening (+1) and handed in (-1) are put in time order with the reminders
    of their address, so a running sum tells how many forms were open at each. A
    shared inbox is never joined with the forms of all its persons.
    """
    contacts = t["contact_method"].where(text_in("ContactTypeId", config.ATTRIBUTION_EMAIL_TYPES) & F.col("ContactValue").isNotNull())
    addresses = contacts.select("PersonId", match_key("ContactValue").alias("address")).distinct()
    members = t["org_member"].select(F.col("OrgMemberId").alias("memberId"), "PersonId")
    forms = t["registration"].join(members, "memberId").join(addresses, "PersonId")

    def event(track: str, at: Column, kind: int, change: Column, submitted: Column) -> Column:
        return F.struct(
            F.lit(track).alias("track"), at.alias("at"), F.lit(kind).alias("kind"), change.cast("bigint").alias("open"), submitted.alias("submitted")
        )

    events = []
    for track, (_, done, _) in REMINDERS.items():
        created, submitted = F.col("createdDate"), F.col(done)
        ever_open = F.coalesce(created <= submitted, F.lit(True)).cast("int")
        events.append(event(track, created, 1, ever_open, F.lit(None).cast("timestamp_ntz")))
        events.append(F.when(submitted.isNotNull(), event(track, submitted, 3, -ever_open, submitted)))
    changes = forms.select("address", "id", F.explode(F.array_compact(F.array(*events))).alias("_e")).select("address", "id", "_e.*")
    listed = addresses.select("address", F.explode(F.array(*map(F.lit, REMINDERS))).alias("track"), F.lit(0).alias("kind"), F.lit(True).alias("listed"))

    track = F.coalesce(*[F.when(text_equals("emailType", kind), F.lit(name)) for name, (_, _, kind) in REMINDERS.items()])
    reminders = t["email_log"].withColumn("track", track).where(F.col("track").isNotNull() & F.col("dateCreated").isNotNull())
    sent = reminders.dropDuplicates(["EmailLogId"]).select(
        match_key("toEmail").alias("address"), F.col("EmailLogId").alias("id"), "track", F.col("dateCreated").alias("at"), F.lit(2).alias("kind")
    )
    line = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [changes, listed.distinct(), sent])
    counted = running_totals(line, ["address", "track"], ["at", "kind", "id"], ["open"], ["submitted", "listed"], "open-forms")
    return counted.where((F.col("kind") == 2) & F.col("listed") & (F.col("open") == 0)).select(
        F.col("id").alias("EmailLogId"), "track", "address", F.col("at").alias("dateCreated"), F.col("submitted").alias("last_submitted")
    )


def reusable_background_checks(t: Tables, now: str | Column = config.DEFAULT_NOW) -> DataFrame:
    """Open background checks of live seasons whose coach provided one for another season that overlaps in time.

    Persons are matched by season, not by form: each has at most one provided
    form and one open entry per season before the two meet, however many
    memberships or forms a person has.
    """
    fields = ["id", "bgcActive", "bgcStatus", "bgcSubmittedDate"]
    forms = t["registration"].dropna(subset=["memberId", "seasonId"])
    latest = first_per_group(forms, ["memberId", "seasonId"], latest_sort_key("lastModifiedDate", "id"), fields)
    members = t["org_member"].select(F.col("OrgMemberId").alias("memberId"), "PersonId").dropna()
    current = latest.where(F.col("bgcActive")).join(members, "memberId")
    satisfied = text_in("bgcStatus", config.BGC_SATISFIED)

    def spans(seasons: DataFrame, prefix: str) -> DataFrame:
        return seasons.select(
            F.col("SeasonId").alias(f"{prefix}seasonId"), F.col("DefaultStartDate").alias(f"{prefix}start"), F.col("DefaultEndDate").alias(f"{prefix}end")
        )

    waiting = current.where(~satisfied & F.col("bgcSubmittedDate").isNull()).join(spans(live_seasons(t, now), ""), "seasonId")
    given = first_per_group(current.where(satisfied), ["PersonId", "seasonId"], latest_sort_key("bgcSubmittedDate", "id"), ["id", "bgcSubmittedDate"])
    given = given.select(
        "PersonId", F.col("seasonId").alias("provided_seasonId"), F.col("id").alias("provided_form_id"), F.col("bgcSubmittedDate").alias("provided_date")
    ).join(spans(t["season"], "provided_"), "provided_seasonId")
    places = waiting.select("PersonId", "seasonId", "start", "end").distinct()
    overlap = (F.col("start") <= F.col("provided_end")) & (F.col("provided_start") <= F.col("end")) & (F.col("seasonId") != F.col("provided_seasonId"))
    best = first_per_group(
        places.join(given, "PersonId").where(overlap), ["PersonId", "seasonId"],
        latest_sort_key("provided_date", "provided_form_id"), ["provided_form_id", "provided_seasonId", "provided_date"],
    )
    return waiting.join(best, ["PersonId", "seasonId"]).select(
        F.col("id").alias("form_id"), "memberId", "seasonId", "provided_form_id", F.col("provided_seasonId").alias("provided_season_id"), "provided_date"
    )
