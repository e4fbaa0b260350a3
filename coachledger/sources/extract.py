"""Loading raw extracts into clean tables, with bad rows set aside.

Each column is converted to the table's documented type with ``try_cast``;
a row is bad when a present value does not convert without loss, its record
does not fit the columns, or its key column is NULL. Bad rows keep their raw values (as text) in a quarantine folder per
table; clean rows are written as Parquet. Repeated rows and repeated keys are
kept, since the reports count rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from coachledger.schemas import KEY_COLUMNS, SCHEMAS, TABLE_NAMES
from coachledger.sources.sinks import CSV_READ_OPTIONS, restored_text
from coachledger.sources.tables import table_path

EXTRACT_SUMMARY = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("rows_read", LongType(), False),
        StructField("rows_quarantined", LongType(), False),
        StructField("rows_written", LongType(), False),
    ]
)


# A delimited record that does not fit the table's columns is kept here whole.
CORRUPT = "_corrupt_record"


def _raw(spark: SparkSession, path: str, name: str, fmt: str) -> DataFrame:
    """An extract's documented columns, before conversion.

    Delimited text is read as the library's own exports are written, every
    column as text. Parquet columns are read in the documented type, or in the
    type they were stored in when that differs.
    """
    fields = SCHEMAS[name].fields
    if fmt == "parquet":
        stored = {f.name.lower(): f for f in spark.read.parquet(path).schema.fields}
        present = [(f, stored[f.name.lower()]) for f in fields if f.name.lower() in stored]
        return spark.read.schema(StructType([StructField(own.name, own.dataType, True) for _, own in present])).parquet(path)
    if fmt == "csv":
        text = StructType([StructField(f.name, StringType(), True) for f in fields] + [StructField(CORRUPT, StringType(), True)])
        options = {**CSV_READ_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
        raw = spark.read.schema(text).options(**options).csv(path)
        return raw.select(*[restored_text(f.name) for f in fields], CORRUPT)
    raise ValueError(f"unknown format {fmt!r}")


def typed_with_flag(raw: DataFrame, name: str) -> DataFrame:
    """The documented columns converted to their types, plus ``_raw`` and ``_bad``.

    A row is bad when its record is corrupt, its key is NULL, or a value has no
    equal in the documented type (``1.7`` is no whole number).
    """
    present = {c.lower(): c for c in raw.columns}
    cols, bad = [], [F.col(CORRUPT).isNotNull()] if CORRUPT in raw.columns else []
    for field in SCHEMAS[name].fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        stored = raw.schema[src].dataType
        converted = F.col(src).try_cast(field.dataType) if stored != field.dataType else F.col(src)
        cols.append(converted.alias(field.name))
        if stored != field.dataType:
            same = converted.isNotNull() if isinstance(stored, StringType) else converted.try_cast(stored).eqNullSafe(F.col(src))
            bad.append(F.col(src).isNotNull() & ~same)
    key = KEY_COLUMNS.get(name)
    if key is not None:
        bad.append(F.col(present[key.lower()]).isNull() if key.lower() in present else F.lit(True))
    text = [F.col(c).cast("string").alias(c) for c in raw.columns]
    return raw.select(*cols, F.struct(*text).alias("_raw"), reduce(or_, bad, F.lit(False)).alias("_bad"))


def extract_table(spark: SparkSession, source: str, name: str, out_root: str, fmt: str = "parquet") -> tuple[int, int]:
    """Split one extract into ``<out_root>/clean/<name>`` and ``<out_root>/quarantine/<name>``.

    Returns (rows written clean, rows quarantined).
    """
    tagged = typed_with_flag(_raw(spark, source, name, fmt), name)
    good_obs, bad_obs = Observation(f"clean_{name}"), Observation(f"bad_{name}")
    clean = tagged.where(~F.col("_bad")).drop("_raw", "_bad").observe(good_obs, F.count(F.lit(1)).alias("n"))
    clean.write.mode("overwrite").parquet(f"{out_root}/clean/{name}")
    bad = tagged.where(F.col("_bad")).select("_raw.*").observe(bad_obs, F.count(F.lit(1)).alias("n"))
    bad.write.mode("overwrite").parquet(f"{out_root}/quarantine/{name}")
    return int(good_obs.get["n"]), int(bad_obs.get["n"])


def extract_tables(
    spark: SparkSession, source_root: str, out_root: str, names: Iterable[str] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Extract every table; one summary row per table (rows_written + rows_quarantined = rows_read)."""
    rows = []
    for name in names or TABLE_NAMES:
        path = table_path(source_root, name) if fmt == "parquet" else f"{source_root.rstrip('/')}/{name}"
        good, bad = extract_table(spark, path, name, out_root, fmt)
        rows.append((name, good + bad, bad, good))
    return spark.createDataFrame(rows, EXTRACT_SUMMARY)
