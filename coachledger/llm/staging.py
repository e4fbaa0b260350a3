"""Gapless numbering of the rows of staged tables, and batches of texts for Python workers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coachledger.operators.pieces import staged

__all__ = ["PART", "numbered", "piece_starts", "small_batches", "staged"]

PART = "_part"


def small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, after limiting the session's batches for Python workers.

    By default a batch has 10,000 rows, which for whole texts takes hundreds of
    megabytes in a worker and again in its executor.
    """
    conf = texts.sparkSession.conf
    for key, most in (("spark.sql.execution.arrow.maxRecordsPerBatch", 1000), ("spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20)):
        now = int(conf.get(key).removesuffix("b"))
        if not 0 < now <= most:
            conf.set(key, str(most))
    return texts


def piece_starts(table: DataFrame, group: Sequence[str], name: str) -> DataFrame:
    """For each ``group`` and writing task of a staged table, how many rows of the group earlier tasks wrote.

    ``table`` carries the column ``_part``, the number of the task that wrote
    the row. A row's place in its group is this start plus its place among
    the rows of its own task, so a group with most of the rows can be numbered
    without gathering it.
    """
    sizes = table.groupBy(*group, PART).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(*group, PART, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias(name))


def numbered(table: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps in each ``group`` of a staged table with the column ``_part``."""
    nth = F.row_number().over(Window.partitionBy(*group, PART).orderBy(*order))
    return (
        table.withColumn("_nth", nth)
        .join(piece_starts(table, group, "_start"), [*group, PART])
        .withColumn(name, (F.col("_start") + F.col("_nth") - 1).cast("long"))
        .drop("_nth", "_start", PART)
    )
