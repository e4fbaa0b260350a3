"""Reading tables: explicit schemas, database column matching, stream patterns."""

from __future__ import annotations

import datetime as dt

import pytest

from coachledger.schemas import SCHEMAS, TABLE_NAMES
from coachledger.sources.tables import JDBC_SPLIT_COLUMNS, conform, read_jdbc_table, read_tables, stream_source


def test_every_table_reads_with_its_schema(spark, root):
    tables = read_tables(spark, root)
    assert set(tables) == set(TABLE_NAMES)
    for name, df in tables.items():
        assert df.schema == SCHEMAS[name]


def test_database_columns_are_matched_ignoring_case_and_cast(spark):
    # Column names folded to upper case, as some databases return them; values invented.
    raw = spark.createDataFrame(
        [(1, "x@example.test", "REG_REMINDER", dt.datetime(2026, 1, 8, 12, 0), "extra")],
        "EMAILLOGID int, TOEMAIL string, EMAILTYPE string, DATECREATED timestamp_ntz, OTHER string",
    )
    df = conform(raw, "email_log")
    assert df.schema == SCHEMAS["email_log"]
    with pytest.raises(ValueError):
        conform(raw.drop("TOEMAIL"), "email_log")


def test_partitioned_database_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc_table(spark, "jdbc:none", "t", "organization", partition_column="OrgId", num_partitions=4)


def test_every_table_has_a_split_column():
    assert set(JDBC_SPLIT_COLUMNS) == set(TABLE_NAMES)
    for name, column in JDBC_SPLIT_COLUMNS.items():
        assert column in SCHEMAS[name].fieldNames()


def test_stream_pattern_names_one_extract():
    assert stream_source("/data/x/", "email_log") == "/data/x/{email_log.parquet}"
