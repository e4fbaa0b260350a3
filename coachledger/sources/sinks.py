"""Writing reports: delimited text or Parquet, and dated snapshots.

Writes are distributed: every task writes its own part file, in partition
order, so a sorted report keeps its order across the part files. Row counts
come from an ``Observation`` on the write itself, so nothing is collected and
the report is not computed twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from coachledger.functions.time import parse_instant, parse_report_date

# Options that let spreadsheets and this library read the text back unchanged:
# quotes doubled inside quoted values, blanks kept, NULL written as an empty
# field and '' as a quoted empty field (Spark's default), timestamps to the
# microsecond.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# On read a quoted empty field is parsed to a marker and turned back into '',
# because the reader would otherwise give NULL for both kinds of empty field.
_EMPTY_MARK = "\u0000empty\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": _EMPTY_MARK}


def export_report(df: DataFrame, path: str, fmt: str = "csv") -> int:
    """Write ``df`` to ``path`` (replacing it) with a header row and no index column.

    Returns the number of rows written.
    """
    obs = Observation("export")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return int(obs.get["rows"])


def export_folders(df: DataFrame, path: str, key: str) -> None:
    """Write ``df`` to ``path`` (replacing it) as delimited text, one folder ``<key>=<value>`` for each value of ``key``.

    Every file has a header row, and ``key`` stands in the folder's name only.
    Small folders take one file; a large one is shared out among tasks.
    """
    dealt = df.hint("rebalance", F.col(key))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**CSV_OPTIONS).partitionBy(key).csv(path)


def restored_text(name: str) -> Column:
    """A text column read with ``CSV_READ_OPTIONS``, with its quoted empty fields as ''."""
    return F.when(F.col(name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(name)).alias(name)


def read_report(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Read an exported report back with the given schema."""
    if fmt != "csv":
        return spark.read.schema(schema).parquet(path)
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(
        *[
            restored_text(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in schema.fields
        ]
    )


def snapshot_name(
    prefix: str | None = None,
    report_date: str | _dt.date | None = None,
    run_instant: str | _dt.datetime | None = None,
    default_name: str = "Report",
) -> str:
    """``<name>_MM_DD_YYYY``: the prefix (else ``default_name``), dated by the report
    date, else by the UTC date of the run instant. A malformed date raises."""
    if report_date is not None:
        day = parse_report_date(report_date)
    elif run_instant is not None:
        day = parse_instant(run_instant).date()
    else:
        day = _dt.datetime.now(_dt.timezone.utc).date()
    name = prefix if prefix else default_name
    return f"{name}_{day.month:02d}_{day.day:02d}_{day.year:04d}"


def export_snapshot(df: DataFrame, root: str, name: str, fmt: str = "csv") -> tuple[str, int]:
    """Write ``df`` as snapshot ``name`` under ``root``; a rerun replaces it.

    Returns the snapshot's path and the rows written.
    """
    path = f"{root.rstrip('/')}/{name}"
    return path, export_report(df, path, fmt)
