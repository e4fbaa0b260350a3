"""Every query of the library as a function of (spark, root).

``root`` is the folder holding the table extracts (``<root>/<table>.parquet``).
Each function reads the tables it needs with their explicit schemas and runs
the query with its default parameters; jobs that write output put it in a
new folder under the session's shared checkpoint folder and return the row
describing the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coachledger import config
from coachledger.functions.time import report_window
from coachledger.plans import diagnostics as dg
from coachledger.plans import coach_history, follow_up, jobs, oversight, person_matches
from coachledger.plans import registration_status as rs
from coachledger.plans import season_activity as sa
from coachledger.session import run_dir
from coachledger.sources.extract import extract_tables
from coachledger.sources.tables import read_table, read_tables, stream_source


def _window():
    return report_window(config.DEFAULT_REPORT_DATE)


# ---------------------------------------------------------------- weekly report and blocks


def season_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly report: one row per live season, active tier and director contact, 46 metric columns."""
    return sa.season_activity_report(read_tables(spark, root))


def season_spine(spark: SparkSession, root: str) -> DataFrame:
    """Live seasons with their program, active service tiers, organization, league and entry link."""
    return sa.season_spine(read_tables(spark, root, ["program", "season", "program_subscription", "organization"]))


def director_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Each organization director's name, active primary e-mails and joined active phone numbers."""
    return sa.director_contacts(read_tables(spark, root, ["person_object_role", "person", "contact_method", "organization"]))


def live_season_directory(spark: SparkSession, root: str) -> DataFrame:
    """Contact sheet: every live, subscribed season with its director contacts, without metrics."""
    return sa.live_season_directory(read_tables(spark, root))


def phone_list_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Each person's active phone numbers, sorted and joined into one text value."""
    return sa.phone_list_per_person(read_tables(spark, root, ["contact_method"]))


def coach_associations(spark: SparkSession, root: str) -> DataFrame:
    """Per season: coach role grants up to the week's end, those within the week, and their share."""
    return sa.coach_associations(read_tables(spark, root, ["person_object_role", "division", "season"]), _window())


def reg_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Per season and program: registration forms submitted up to the week's end, within it, and the share."""
    return sa.submissions(read_tables(spark, root, ["registration"]), _window(), "reg")


def bgc_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Per season and program: background-check forms submitted up to the week's end, within it, and the share."""
    return sa.submissions(read_tables(spark, root, ["registration"]), _window(), "bgc")


def reg_required(spark: SparkSession, root: str) -> DataFrame:
    """Per season and program: registration forms required that were created within the week."""
    return sa.required(read_tables(spark, root, ["registration"]), _window(), "reg")


def bgc_required(spark: SparkSession, root: str) -> DataFrame:
    """Per season and program: background-check forms required that were created within the week."""
    return sa.required(read_tables(spark, root, ["registration"]), _window(), "bgc")


def reg_outstanding(spark: SparkSession, root: str) -> DataFrame:
    """Per season and program: week-created registration forms still open, and their share of required."""
    return sa.outstanding(read_tables(spark, root, ["registration"]), _window(), "reg")


def bgc_outstanding(spark: SparkSession, root: str) -> DataFrame:
    """Per season and program: week-created background-check forms still open, and their share of required."""
    return sa.outstanding(read_tables(spark, root, ["registration"]), _window(), "bgc")


def training_completions(spark: SparkSession, root: str) -> DataFrame:
    """Per season: counted courses completed up to the week's end, within it, and the share."""
    return sa.training_completions(read_tables(spark, root, ["coach_class"]), _window())


_MAIL_TABLES = ["email_log", "contact_method", "org_member", "person_object_role", "division", "season", "organization"]


def email_activity(spark: SparkSession, root: str) -> DataFrame:
    """Week reminder and code e-mails per organization and season, through contact, membership and coach role."""
    return sa.email_activity(read_tables(spark, root, _MAIL_TABLES), _window())


def email_activity_first_role(spark: SparkSession, root: str) -> DataFrame:
    """As email_activity, crediting each membership's first undeleted role only."""
    return sa.email_activity_first_role(read_tables(spark, root, _MAIL_TABLES), _window())


def email_by_login(spark: SparkSession, root: str) -> DataFrame:
    """As email_activity, matching recipients to login names instead of contact rows."""
    tables = ["email_log", "person", "org_member", "person_object_role", "division", "season", "organization"]
    return sa.email_by_login(read_tables(spark, root, tables), _window())


def first_role_per_member(spark: SparkSession, root: str) -> DataFrame:
    """Each membership's undeleted role grant with the smallest id."""
    return sa.first_role_per_member(read_tables(spark, root, ["person_object_role"]))


def unattributed_emails(spark: SparkSession, root: str) -> DataFrame:
    """Week messages whose recipient matches no e-mail contact, per message type."""
    return sa.unattributed_emails(read_tables(spark, root, ["email_log", "contact_method"]), _window())


# ---------------------------------------------------------------- registration status


_STATUS_TABLES = ["registration", "program", "season", "org_member", "person", "organization"]


def registration_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Every form version outside test seasons, ranked and labelled, with lookups and Eastern times."""
    return rs.registration_status_report(read_tables(spark, root, _STATUS_TABLES))


def classify_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every form version's rank per member and season and its label on each track."""
    out = rs.classify_versions(read_table(spark, root, "registration"))
    return out.select("id", "memberId", "seasonId", "rn", "regStatusDupIndicator", "bgcStatusDupIndicator")


def latest_form_per_member_season(spark: SparkSession, root: str) -> DataFrame:
    """The newest form version per member and season, with the number of versions."""
    return rs.latest_form_per_member_season(read_tables(spark, root, ["registration"]))


def form_counts(spark: SparkSession, root: str) -> DataFrame:
    """Status report rows per program, season and organization name."""
    return rs.form_counts(read_tables(spark, root, _STATUS_TABLES))


def version_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Status report rows where an older version is still active on either track."""
    return rs.version_anomalies(read_tables(spark, root, _STATUS_TABLES))


def deep_history(spark: SparkSession, root: str) -> DataFrame:
    """Status report rows ranked beyond the second version."""
    return rs.deep_history(read_tables(spark, root, _STATUS_TABLES))


def recent_inactive_bgc(spark: SparkSession, root: str) -> DataFrame:
    """Status report rows with an inactive background-check track changed within the last day."""
    return rs.recent_inactive_bgc(read_tables(spark, root, _STATUS_TABLES))


def scoped_registration_report(spark: SparkSession, root: str) -> DataFrame:
    """Status report rows of programs that belong to a league, ranked over the whole table."""
    return rs.scoped_registration_report(read_tables(spark, root, _STATUS_TABLES))


def orphan_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Forms that drop out of the status report, with which reference does not resolve."""
    return rs.orphan_registrations(read_tables(spark, root, _STATUS_TABLES))


# ---------------------------------------------------------------- diagnostics


def shared_contact_addresses(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses held by more than one person."""
    return dg.shared_contact_addresses(read_tables(spark, root, ["contact_method"]))


def daily_email_volume(spark: SparkSession, root: str) -> DataFrame:
    """Messages per Eastern calendar day and message type."""
    return dg.daily_email_volume(read_tables(spark, root, ["email_log"]))


def daily_submission_counts(spark: SparkSession, root: str) -> DataFrame:
    """Form submissions per Eastern calendar day, track and season."""
    return dg.daily_submission_counts(read_tables(spark, root, ["registration"]))


def repeated_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Message log ids occurring more than once, and whether their rows are identical."""
    return dg.repeated_log_lines(read_tables(spark, root, ["email_log"]))


def organizations_without_director(spark: SparkSession, root: str) -> DataFrame:
    """Organizations with live, subscribed seasons but no director on record."""
    tables = ["organization", "program", "program_subscription", "season", "person_object_role"]
    return dg.organizations_without_director(read_tables(spark, root, tables))


def distinct_coaches_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Coach role rows per season next to distinct members and persons."""
    return dg.distinct_coaches_per_season(read_tables(spark, root, ["person_object_role", "division", "season"]))


def approx_distinct_coaches_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct coach members per season."""
    return dg.approx_distinct_coaches_per_season(read_tables(spark, root, ["person_object_role", "division", "season"]))


def approx_submission_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of creation-to-submission hours per season."""
    return dg.approx_submission_latency_quantiles(read_tables(spark, root, ["registration"]))


def coach_compliance_status(spark: SparkSession, root: str) -> DataFrame:
    """Per member and season: the latest form's state on both tracks and counted courses completed."""
    return dg.coach_compliance_status(read_tables(spark, root, ["registration", "coach_class"]))


def season_expiry_status(spark: SparkSession, root: str) -> DataFrame:
    """Each season's status against the clock, with test and weekly-report flags."""
    return dg.season_expiry_status(read_tables(spark, root, ["season"]))


def window_only_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Week-only counts for associations, both submission tracks and training completions."""
    tables = ["person_object_role", "division", "season", "registration", "coach_class"]
    return dg.window_only_metrics(read_tables(spark, root, tables), _window())


def reg_submissions_history(spark: SparkSession, root: str) -> DataFrame:
    """Weekly submission metrics on both tracks for every report date in a range."""
    return dg.reg_submissions_history(read_tables(spark, root, ["registration"]))


def outstanding_form_list(spark: SparkSession, root: str) -> DataFrame:
    """Week-created forms still outstanding, per form and track, with the member's name and login."""
    return dg.outstanding_form_list(read_tables(spark, root, ["registration", "org_member", "person"]), _window())


def season_backlog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per live season: week-created required and outstanding forms on both tracks, summed over programs."""
    return dg.season_backlog_summary(read_tables(spark, root, ["registration", "season"]), _window())


def multi_program_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Seasons whose forms carry more than one program id."""
    return dg.multi_program_seasons(read_tables(spark, root, ["registration", "season"]))


def training_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per season: counted course rows, completed and still open, with both shares."""
    return dg.training_progress(read_tables(spark, root, ["coach_class"]))


def form_provision_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per season and track: flagged forms, those handed in, and the share provided."""
    return dg.form_provision_rates(read_tables(spark, root, ["registration"]))


def person_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Persons linked by shared e-mail addresses or logins, grouped into clusters."""
    return dg.person_identity_clusters(read_tables(spark, root, ["person", "contact_method"]))


def coach_clearance_list(spark: SparkSession, root: str) -> DataFrame:
    """Coaches of live seasons and what their program still lacks from them."""
    names = ["person_object_role", "division", "season", "program", "registration", "coach_class", "org_member", "person"]
    return follow_up.coach_clearance_list(read_tables(spark, root, names))


def carried_over_checks(spark: SparkSession, root: str) -> DataFrame:
    """Current background checks traced to the original submission they rest on."""
    return follow_up.carried_over_checks(read_tables(spark, root, ["registration"]))


def reminder_response(spark: SparkSession, root: str) -> DataFrame:
    """Per season and track: forms reminded of, those then handed in, and how soon."""
    return follow_up.reminder_response(read_tables(spark, root, ["registration", "org_member", "contact_method", "email_log"]))


def compliance_rollup(spark: SparkSession, root: str) -> DataFrame:
    """What coaches still lack, in total and per league, organization, program and season."""
    names = ["person_object_role", "division", "season", "program", "registration", "coach_class", "org_member", "person"]
    return oversight.compliance_rollup(read_tables(spark, root, names))


def form_backlog_history(spark: SparkSession, root: str) -> DataFrame:
    """Per report date and season: forms in force then, and those not yet handed in."""
    return oversight.form_backlog_history(read_tables(spark, root, ["registration"]))


def table_link_check(spark: SparkSession, root: str) -> DataFrame:
    """Per link between the tables: rows that point to nothing."""
    return oversight.table_link_check(read_tables(spark, root))


def onboarding_paths(spark: SparkSession, root: str) -> DataFrame:
    """Per season: the orders in which coaches went through their steps, and where they stopped."""
    return coach_history.onboarding_paths(read_tables(spark, root, ["person_object_role", "division", "season", "registration", "coach_class"]))


def needless_reminders(spark: SparkSession, root: str) -> DataFrame:
    """Reminders sent to people who had nothing left to hand in at that moment."""
    return coach_history.needless_reminders(read_tables(spark, root, ["email_log", "contact_method", "org_member", "registration"]))


def reusable_background_checks(spark: SparkSession, root: str) -> DataFrame:
    """Open background checks of coaches who already provided one for an overlapping season."""
    return coach_history.reusable_background_checks(read_tables(spark, root, ["registration", "org_member", "season"]))


def near_duplicate_persons(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of person records with nearly equal names and e-mail addresses, for review before merging."""
    return person_matches.near_duplicate_persons(read_tables(spark, root, ["person", "contact_method"]))


# ---------------------------------------------------------------- runs, sources and sinks


def season_activity_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Build the weekly report for the previous Eastern day and store it as a dated snapshot."""
    return jobs.season_activity_daily_run(spark, read_tables(spark, root), run_dir(spark, "snapshots"))


def registration_status_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the status report now and store it as a snapshot dated with today's UTC date."""
    return jobs.registration_status_run(spark, read_tables(spark, root, _STATUS_TABLES), run_dir(spark, "snapshots"))


def dated_sql_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the stored weekly form SQL report with its report date bound as a typed parameter."""
    tables = read_tables(spark, root)
    return jobs.dated_sql_report(spark, tables, jobs.stored_report("weekly_form_activity"))


def weekly_form_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per live season: both tracks' forms submitted, required and outstanding in the report week."""
    return jobs.dated_sql_report(spark, read_tables(spark, root, ["season", "registration"]), jobs.stored_report("weekly_form_activity"))


def ad_hoc_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Run report SQL text over all tables and save it as a dated, prefixed snapshot."""
    tables = read_tables(spark, root)
    return jobs.ad_hoc_report_run(
        spark, tables, jobs.stored_report("weekly_form_activity"), run_dir(spark, "snapshots"),
        report_date=config.DEFAULT_REPORT_DATE, prefix="weekly",
    )


def report_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Run a batch of reports over all tables, one of which fails, and account for each."""
    tables = read_tables(spark, root)
    day = config.DEFAULT_REPORT_DATE
    counts = " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in sorted(tables))
    reports = [
        jobs.Report("SELECT * FROM season_activity_report", "stored/season_week.sql", report_date=day),
        jobs.Report(jobs.stored_report("weekly_form_activity"), "stored/form_week.sql", prefix="forms", report_date=day),
        jobs.Report("SELECT * FROM coach_class WHERE OverallDateCompleted IS NULL", "stored/courses.open.sql"),
        jobs.Report(counts),
        jobs.Report("SELECT * FROM no_such_table", "stored/broken.sql"),
    ]
    views = {**tables, "season_activity_report": sa.season_activity_report(tables, day)}
    return jobs.report_batch_run(spark, views, reports, run_dir(spark, "snapshots"))


def director_followup_packs(spark: SparkSession, root: str) -> DataFrame:
    """Write each organization's list of coaches who still lack something, and name the directors to send it to."""
    return jobs.director_followup_packs(spark, read_tables(spark, root), run_dir(spark, "snapshots"))


def report_changes(spark: SparkSession, root: str) -> DataFrame:
    """Store the weekly report of two days and list every season metric that changed between them."""
    return jobs.report_changes(spark, read_tables(spark, root), run_dir(spark, "snapshots"))


def dated_snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """Store the season table as a dated snapshot, replacing an earlier one of the same name."""
    return jobs.dated_snapshot_export(spark, read_table(spark, root, "season"), run_dir(spark, "snapshots"))


def csv_export_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export the message log as delimited text with a header and read it back unchanged."""
    path = run_dir(spark, "exports") + "/email_log"
    return jobs.csv_export_roundtrip(spark, read_table(spark, root, "email_log"), "email_log", path)


def source_table_extract(spark: SparkSession, root: str) -> DataFrame:
    """Load the twelve extracts with explicit schemas, quarantine bad rows, write clean tables."""
    return extract_tables(spark, root, run_dir(spark, "extract"))


# ---------------------------------------------------------------- streams over the extracts


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_dir(spark, f"streams/{name}")
    return f"{base}/checkpoint", f"{base}/table"


def _finish(spark: SparkSession, query, table) -> DataFrame:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return table.current(spark)
