"""Reading the source tables.

Every table is read with its explicit schema, from Parquet extracts or over
JDBC. Reads are lazy: Catalyst prunes columns and pushes filters into each
scan of the returned DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from coachledger.schemas import KEY_COLUMNS, SCHEMAS, TABLE_NAMES


def table_path(root: str, name: str) -> str:
    """Location of one extract under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_source(root: str, name: str) -> str:
    """A path pattern matching exactly one table's extract (file or folder), for stream reads.

    A file stream source needs a folder or a pattern; the braces make the
    extract's own name a pattern that matches nothing else.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One extract, read as Parquet with its explicit schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """A name-to-DataFrame mapping of the extracts under ``root``."""
    return {name: read_table(spark, root, name) for name in (names or TABLE_NAMES)}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """One table straight from the operational database.

    With a numeric ``partition_column`` and bounds, Spark issues
    ``num_partitions`` range queries in parallel, one per task, instead of a
    single connection reading everything. Columns are selected and cast to
    the table's schema so that downstream code sees the same types as from
    an extract.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return conform(df, name)


# Numeric column each table is split on for parallel database reads: the key
# where the table has one, else the column it is most often joined on.
JDBC_SPLIT_COLUMNS = {**KEY_COLUMNS, "program_subscription": "programId", "coach_class": "SeasonAssignId"}


def key_bounds(spark: SparkSession, url: str, table: str, column: str, options: Mapping[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column`` in ``table``, from one aggregate query."""
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    row = reader.option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}").load().collect()[0]
    return int(row[0] or 0), int(row[1] or 0)


def read_jdbc_tables(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, str],
    num_partitions: int,
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """The source tables from the database, each read in ``num_partitions`` parallel key ranges.

    ``tables`` maps each table name to its name in the database. Ranges are
    cut between the split column's smallest and largest values, so every
    task reads one slice and rows outside the bounds still land in the end
    slices.
    """
    out = {}
    for name, db_table in tables.items():
        column = JDBC_SPLIT_COLUMNS[name]
        lo, hi = key_bounds(spark, url, db_table, column, options)
        out[name] = read_jdbc_table(spark, url, db_table, name, column, lo, max(hi, lo + 1), num_partitions, options)
    return out


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's columns in schema order, cast to the schema's types.

    Column names are matched ignoring case, since databases fold identifiers.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in SCHEMAS[name].fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            raise ValueError(f"table {name!r} lacks column {field.name!r}")
        cols.append(df[src].cast(field.dataType).alias(field.name))
    return df.select(*cols)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its table name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
