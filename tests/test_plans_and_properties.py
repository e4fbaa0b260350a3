"""Plan shapes and properties: skew-safe ranking, partition independence, scans and pushdown."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coachledger import queries
from coachledger.functions.time import report_window
from coachledger.operators.joins import hot_keys
from coachledger.operators.ranking import latest_first_order, rank_within_groups
from coachledger.plans import registration_status as rs
from coachledger.plans import season_activity as sa
from coachledger.sources.tables import read_table, read_tables
from tests.conftest import data_root, rows_of


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("keys", "hot_rows"), [(["seasonId"], 1000), (["memberId", "seasonId"], 3)])
def test_hot_groups_rank_like_a_plain_window(spark, keys, hot_rows):
    # All columns are read, on enough rows that range boundaries are sampled.
    forms = read_table(spark, data_root("sf0.1"), "registration")
    order = latest_first_order("lastModifiedDate", "id")
    plain = rank_within_groups(forms, keys, order, hot_group_rows=10**12)
    split = rank_within_groups(forms, keys, order, hot_group_rows=hot_rows, sample_fraction=1.0)
    assert "_piece" in plan_text(split)
    assert "_piece" not in plan_text(plain)
    assert split.columns == plain.columns
    digest = F.xxhash64(*plain.columns)
    assert split.count() == plain.count() == forms.count()
    assert split.select(digest).exceptAll(plain.select(digest)).count() == 0


def test_one_rank_one_per_member_and_season(spark, root):
    ranked = rs.classify_versions(read_table(spark, root, "registration"))
    firsts = ranked.where(F.col("rn") == 1).groupBy("memberId", "seasonId").count()
    groups = ranked.select("memberId", "seasonId").distinct().count()
    assert firsts.count() == groups and firsts.where(F.col("count") != 1).count() == 0


def test_results_do_not_depend_on_partitioning(spark, root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(queries.season_activity_report(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(queries.season_activity_report(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_weekly_report_reads_the_form_table_once(spark, root):
    plan = plan_text(queries.season_activity_report(spark, root))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "registration.parquet" in line]
    assert len(scans) == 1, scans


@pytest.mark.parametrize("name", ["season_activity_report", "registration_status_report", "email_activity", "reg_submissions_history"])
def test_no_python_in_plans(spark, root, name):
    plan = plan_text(getattr(queries, name)(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_week_bounds_reach_the_scan(spark, root):
    t = read_tables(spark, root, ["registration"])
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_text(sa.required(t, report_window(), "reg"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "GreaterThanOrEqual(createdDate,2026-01-04T04:59:59)" in scan
    assert "LessThanOrEqual(createdDate,2026-01-11T05:00)" in scan
    assert "ReadSchema: struct<seasonId:bigint,programId:bigint,createdDate:timestamp_ntz" in scan


def test_new_never_exceeds_cumulative_and_outstanding_never_exceeds_required(spark, root):
    t = read_tables(spark, root, ["registration", "person_object_role", "division", "season", "coach_class"])
    w = report_window()
    for track in ("reg", "bgc"):
        sub = sa.submissions(t, w, track)
        assert sub.where(F.col(f"new_{track}_submissions_today") > F.col(f"cumulative_{track}_submissions")).count() == 0
        b = sa.backlog(t, w, track)
        assert b.where(F.col(f"{track}_still_outstanding") > F.col(f"total_{track}_required")).count() == 0
    assert sa.training_completions(t, w).where(F.col("new_training_completions_today") > F.col("cumulative_training_completions")).count() == 0


def test_skew_safe_join_matches_a_plain_join(spark, root):
    from coachledger.functions.text import match_key
    from coachledger.operators.joins import skew_safe_join

    contacts = read_table(spark, root, "contact_method").select("PersonId", match_key("ContactValue").alias("_addr"))
    per_addr = (
        read_table(spark, root, "email_log").groupBy(match_key("toEmail").alias("_addr")).agg(F.count("*").alias("n"))
    )
    plain = contacts.join(per_addr, "_addr")
    split = skew_safe_join(contacts, per_addr, "_addr", hot_rows=3, sample_fraction=1.0)
    assert "BroadcastHashJoin" in plan_text(split)
    cols = ["_addr", "PersonId", "n"]
    assert rows_of(plain.select(*cols)) == rows_of(split.select(*cols))


def test_hot_null_group_with_tied_timestamps_ranks_like_a_plain_window(spark):
    # Hand-built versions: a NULL season holding most rows, ties and NULL times inside it, and a small group.
    rows = [(i, None, None if i % 5 == 0 else f"2026-01-0{1 + i % 3} 10:00:00") for i in range(1, 41)]
    rows += [(100 + i, 7, "2026-01-02 09:00:00") for i in range(3)]
    forms = spark.createDataFrame(rows, "id int, seasonId int, ts string").withColumn("ts", F.to_timestamp("ts"))
    order = latest_first_order("ts", "id")
    plain = rank_within_groups(forms, ["seasonId"], order, hot_group_rows=10**12)
    split = rank_within_groups(forms, ["seasonId"], order, hot_group_rows=10, sample_fraction=1.0)
    assert "_piece" in plan_text(split)
    assert rows_of(plain.select("id", "rn")) == rows_of(split.select("id", "rn"))
    nulls_last = split.where(F.col("seasonId").isNull() & F.col("ts").isNull()).agg(F.min("rn")).first()[0]
    assert nulls_last == 33


def test_reports_without_ranks_do_not_rank(spark, root):
    t = read_tables(spark, root)
    for report in (rs.form_counts(t), rs.recent_inactive_bgc(t)):
        assert "Window" not in plan_text(report)


def test_sizing_grows_with_input_and_keeps_every_core_busy():
    from coachledger.session import sizing_conf

    small = sizing_conf(1024, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    tb = 1024**4
    big = sizing_conf(100 * tb, total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * tb // (256 * 1024**2)
    assert big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == big["spark.sql.shuffle.partitions"]


def test_status_report_with_hot_members_matches_the_spread_plan(spark, root):
    t = read_tables(spark, root)
    spread = rs.registration_status_report(t, hot_group_rows=10**12)
    hot = rs.registration_status_report(t, hot_group_rows=8, sample_fraction=1.0)
    assert hot_keys(t["registration"], ["memberId"], 8, 1.0).count() > 0
    assert "_piece" in plan_text(hot)
    assert rows_of(spread) == rows_of(hot)


def test_a_table_replaced_under_its_name_is_measured_again(spark, tmp_path):
    from coachledger.operators.joins import measured_rows

    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    assert measured_rows(spark.read.parquet(path)) == 5
    spark.range(9).write.mode("overwrite").parquet(path)
    assert measured_rows(spark.read.parquet(path)) == 9


@pytest.mark.parametrize("name", ["reg_submissions_history", "window_only_metrics"])
def test_submission_reports_scan_forms_once_with_date_filters(spark, root, name):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_text(getattr(queries, name)(spark, root))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "registration.parquet" in line]
    assert len(scans) == 1
    assert "LessThanOrEqual(submittedDate" in scans[0]


def test_broadcast_needs_both_row_and_byte_bounds(spark):
    from coachledger.operators.joins import checked_broadcast, measured_size

    rows = [(1, "ab", 1.5), (2, None, None), (3, "héllo", 2.0), (None, "", 0.0)]
    df = spark.createDataFrame(rows, "id bigint, name string, score double")
    # Fixed widths: 8 (bigint) + 8 (double) per row; strings by their UTF-8 bytes.
    want = len(rows) * 16 + sum(len(r[1].encode()) for r in rows if r[1] is not None)
    assert measured_size(df) == (len(rows), want)

    def hinted(d):
        return "broadcast" in d._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(checked_broadcast(df, max_rows=4, max_bytes=want))
    assert not hinted(checked_broadcast(df, max_rows=4, max_bytes=want - 1))
    assert not hinted(checked_broadcast(df, max_rows=3, max_bytes=want))
