"""Scheduled and ad hoc runs: compute a report, store it as a dated snapshot.

A run resolves its dates once, up front (a malformed date fails before any
Spark work), writes the report with a header row and in report order, and
returns one small row describing what it wrote. The report itself never
reaches the driver.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib import resources
from pathlib import PurePosixPath
from zoneinfo import ZoneInfo

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from coachledger import config
from coachledger.functions.text import match_key
from coachledger.functions.time import parse_instant, parse_report_date
from coachledger.operators.pieces import staged
from coachledger.plans.follow_up import coach_clearance_list
from coachledger.plans.registration_status import registration_status_report
from coachledger.plans.season_activity import METRIC_COLUMNS, REPORT_COLUMNS, director_contacts, season_activity_report
from coachledger.schemas import SCHEMAS
from coachledger.sources.sinks import export_folders, export_report, export_snapshot, read_report, snapshot_name
from coachledger.sources.tables import register_views

Tables = Mapping[str, DataFrame]
logger = logging.getLogger(__name__)

RUN_SCHEMA = StructType(
    [StructField("snapshot_name", StringType()), StructField("report_date", DateType()), StructField("rows_written", LongType())]
)
STATUS_RUN_SCHEMA = StructType(
    [StructField("snapshot_name", StringType()), StructField("snapshot_date", DateType()), StructField("rows_written", LongType())]
)
SNAPSHOT_SCHEMA = StructType([StructField("snapshot_name", StringType()), StructField("rows_written", LongType())])


def previous_local_day(run_instant: str | _dt.datetime, zone: str = config.REPORT_ZONE) -> _dt.date:
    """The calendar date before the run instant's date in ``zone``."""
    instant = parse_instant(run_instant).replace(tzinfo=_dt.timezone.utc)
    return instant.astimezone(ZoneInfo(zone)).date() - _dt.timedelta(days=1)


def season_activity_daily_run(
    spark: SparkSession,
    t: Tables,
    output_root: str,
    run_instant: str = config.DEFAULT_NOW,
    report_date: str | None = None,
    zone: str = config.REPORT_ZONE,
) -> DataFrame:
    """Build the season activity report for the previous Eastern day and store it.

    The snapshot is ``season_activity_MM_DD_YYYY`` for the report date; the
    report's clock is the run instant.
    """
    day = parse_report_date(report_date) if report_date is not None else previous_local_day(run_instant, zone)
    now = parse_instant(run_instant).isoformat(sep=" ")
    name = snapshot_name("season_activity", day)
    report = season_activity_report(t, day.isoformat(), now=now, zone=zone)
    _, rows = export_snapshot(report, output_root, name)
    return spark.createDataFrame([(name, day, rows)], RUN_SCHEMA)


def registration_status_run(
    spark: SparkSession, t: Tables, output_root: str, run_instant: str = config.DEFAULT_NOW
) -> DataFrame:
    """Run the registration status report at ``run_instant``, stored under its UTC date."""
    instant = parse_instant(run_instant)
    name = snapshot_name("registration_status", run_instant=instant)
    report = registration_status_report(t, now=instant.isoformat(sep=" "))
    _, rows = export_snapshot(report, output_root, name)
    return spark.createDataFrame([(name, instant.date(), rows)], STATUS_RUN_SCHEMA)


def stored_report(name: str) -> str:
    """Text of a report query shipped with the library (``stored/<name>.sql``)."""
    return resources.files("coachledger.plans").joinpath("stored", f"{name}.sql").read_text(encoding="utf-8")


def dated_sql_report(
    spark: SparkSession,
    t: Tables,
    sql_text: str,
    report_date: str | _dt.date = config.DEFAULT_REPORT_DATE,
    now: str | None = config.DEFAULT_NOW,
) -> DataFrame:
    """Run report text over the registered tables with its dates bound as typed parameters.

    ``:report_date`` is bound as a DATE and ``:now`` as a TIMESTAMP_NTZ; the
    text is never edited.
    """
    day = parse_report_date(report_date)
    register_views(t)
    args: dict[str, object] = {"report_date": day}
    if now is not None and ":now" in sql_text:
        args["now"] = parse_instant(now)
    if ":report_date" not in sql_text:
        args.pop("report_date")
    return spark.sql(sql_text, args=args) if args else spark.sql(sql_text)


def ad_hoc_report_run(
    spark: SparkSession,
    t: Tables,
    sql_text: str,
    output_root: str,
    report_date: str | None = None,
    prefix: str | None = None,
    run_instant: str = config.DEFAULT_NOW,
    fmt: str = "csv",
    report_name: str | None = None,
) -> DataFrame:
    """Run user-supplied report text and save it as ``<name>_MM_DD_YYYY``.

    The name is the prefix, else ``report_name`` (such as the name of the file
    that the text came from), else ``Report``.

    The snapshot is dated by the report date if one is given, else by the
    run instant's UTC date; the same date is bound into the query.
    """
    day = parse_report_date(report_date) if report_date is not None else parse_instant(run_instant).date()
    name = snapshot_name(prefix or report_name, day)
    report = dated_sql_report(spark, t, sql_text, day, parse_instant(run_instant).isoformat(sep=" "))
    _, rows = export_snapshot(report, output_root, name, fmt)
    return spark.createDataFrame([(name, day, rows)], RUN_SCHEMA)


@dataclass(frozen=True)
class Report:
    """Report text with the path it came from, an optional name prefix and an optional report date."""

    text: str
    source: str = ""
    prefix: str | None = None
    report_date: str | None = None


def report_batch_run(
    spark: SparkSession, t: Tables, reports: Sequence[Report], output_root: str, run_instant: str = config.DEFAULT_NOW
) -> DataFrame:
    """Run every report and keep each result as a dated snapshot; one row per report says how it went.

    A snapshot is named after the prefix, else the source's file name, else
    ``Report``. A result is computed in full before its snapshot is written, so
    a report that fails leaves an earlier snapshot as it was and no part of a
    new one, and the others run all the same. Wrong text, a malformed report
    date and input that can't be read all count as failures of that report.
    """
    rows = []
    for report in reports:
        try:
            name = snapshot_name(report.prefix or PurePosixPath(report.source).stem or None, report.report_date or None, run_instant)
            day = report.report_date or parse_instant(run_instant).date()
            found = dated_sql_report(spark, t, report.text, day, run_instant)
            kept = staged(found.withColumn("_row", F.monotonically_increasing_id()), "report-results")
            _, count = export_snapshot(kept.orderBy("_row").drop("_row"), output_root, name)
            rows.append((report.source, name, "OK", count))
        except (PySparkException, Py4JError, ValueError) as failure:
            logger.warning("report %r failed: %s", report.source, failure)
            rows.append((report.source, None, "FAILED", None))
    return spark.createDataFrame(rows, "source string, snapshot_name string, status string, rows_written bigint")


def director_followup_packs(spark: SparkSession, t: Tables, output_root: str, run_instant: str = config.DEFAULT_NOW) -> DataFrame:
    """Write one folder per organization with the coaches who still lack something; one row per folder says whom to mail it to.

    The folders ``OrgId=<id>`` lie in the snapshot ``coach_followup_MM_DD_YYYY``,
    which a rerun on the same date replaces as a whole. An organization without
    a director's address has its folder too, with NULL ``recipients``.
    """
    instant = parse_instant(run_instant)
    owners = t["season"].select("SeasonId", F.col("programId").alias("id")).join(t["program"].select("id", F.col("orgId").alias("OrgId")), "id").drop("id")
    owners = owners.join(t["organization"].select("OrgId"), "OrgId")
    lacking = coach_clearance_list(t, instant.isoformat(sep=" ")).where(~F.col("cleared")).join(owners, "SeasonId")
    path = f"{output_root.rstrip('/')}/{snapshot_name('coach_followup', run_instant=instant)}"
    export_folders(lacking, path, "OrgId")
    written = read_report(spark, path, lacking.schema).groupBy("OrgId").agg(F.count(F.lit(1)).alias("rows_written"))
    addresses = director_contacts(t).groupBy("OrgId").agg(F.array_sort(F.collect_set(match_key("OD_Email_Address"))).alias("_to"))
    recipients = F.when(F.size("_to") > 0, F.array_join("_to", ", ")).alias("recipients")
    names = t["organization"].select("OrgId", "OrgName")
    return written.join(names, "OrgId").join(addresses, "OrgId", "left").select("OrgId", "OrgName", recipients, "rows_written")


def report_changes(
    spark: SparkSession, t: Tables, output_root: str, first_run: str = "2026-01-11 11:00:00", second_run: str = config.DEFAULT_NOW
) -> DataFrame:
    """Store the season activity report of two runs, and list every season metric whose stored value differs.

    Both snapshots are read back, so the list shows what readers of the files
    saw. ``found_in`` tells seasons that only the ``first`` or ``second`` holds.
    """
    stored = [season_activity_daily_run(spark, t, output_root, run).first()["snapshot_name"] for run in (first_run, second_run)]
    return snapshot_changes(*[read_report(spark, f"{output_root.rstrip('/')}/{name}", _STORED_REPORT) for name in stored])


_STORED_REPORT = StructType([StructField(name, StringType()) for name in REPORT_COLUMNS])


def snapshot_changes(first: DataFrame, second: DataFrame) -> DataFrame:
    """(SeasonId, metric, before, after, found_in) for each metric that two season activity reports give differently.

    All report rows of a season hold the same metrics, so one of them stands for the season.
    """
    metrics = [*METRIC_COLUMNS, *config.MESSAGE_COLUMNS]

    def per_season(report: DataFrame, side: str) -> DataFrame:
        values = F.struct(*[F.col(m).cast("decimal(20,2)").alias(m) for m in metrics])
        return report.groupBy(F.col("SeasonId").cast("bigint").alias("SeasonId")).agg(F.first(values).alias(side))

    both = per_season(first, "first").join(per_season(second, "second"), "SeasonId", "full")
    found_in = F.when(F.col("second").isNull(), "first").when(F.col("first").isNull(), "second").otherwise("both")
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"first.{m}").alias("before"), F.col(f"second.{m}").alias("after")) for m in metrics])
    changed = F.filter(values, lambda v: ~v["before"].eqNullSafe(v["after"]))
    return both.select("SeasonId", F.explode(changed).alias("_c"), found_in.alias("found_in")).select("SeasonId", "_c.*", "found_in")


def dated_snapshot_export(
    spark: SparkSession,
    df: DataFrame,
    output_root: str,
    prefix: str | None = None,
    report_date: str | None = None,
    run_instant: str = config.DEFAULT_NOW,
) -> DataFrame:
    """Write ``df`` as ``<prefix or Report>_MM_DD_YYYY``, replacing an earlier write."""
    name = snapshot_name(prefix, report_date, run_instant)
    _, rows = export_snapshot(df, output_root, name)
    return spark.createDataFrame([(name, rows)], SNAPSHOT_SCHEMA)


def csv_export_roundtrip(spark: SparkSession, df: DataFrame, table: str, path: str) -> DataFrame:
    """Export ``df`` as delimited text and read it back with ``table``'s schema."""
    export_report(df, path, "csv")
    return read_report(spark, path, SCHEMAS[table], "csv")
