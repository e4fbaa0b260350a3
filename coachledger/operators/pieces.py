"""Tables that a job writes once and reads several times, and groups cut into ordered pieces.

A group that holds a large share of a table cannot be sorted in one task. Its
rows are dealt by ranges of their sort order instead, so that each task gets
one piece. The pieces are written before anything is computed from them: every
later read then finds each row in the piece it was dealt to, whichever columns
it reads and whichever executor runs it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachledger.session import run_dir

PIECE = "_piece"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared folder, and read back.

    The table stays until the shared folder is cleaned.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ordered_pieces(df: DataFrame, keys: Sequence[str], order: Sequence[Column], purpose: str) -> DataFrame:
    """``df`` staged with the column ``_piece``: within a group of ``keys``, pieces follow each other in ``order``.

    Only rows that are equal in ``keys`` and ``order`` are sure to share a
    piece.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(parts, *[F.col(k).asc_nulls_first() for k in keys], *order)
    return staged(dealt.withColumn(PIECE, F.spark_partition_id()), purpose)


def carried_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, purpose: str) -> DataFrame:
    """``df`` with each NULL ``value`` replaced by the last one before it in its group of ``keys``.

    Rows follow each other in the ascending order of the columns ``order``,
    NULLs first; end it with a unique column. Rows with a NULL key are a group
    of their own. Groups of any size are spread over their pieces.
    """
    rows = ordered_pieces(df, keys, [F.col(c).asc_nulls_first() for c in order], purpose)
    so_far = Window.partitionBy(*keys, PIECE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    near = rows.withColumn(value, F.last(value, ignorenulls=True).over(so_far))
    ends = rows.groupBy(*keys, PIECE).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_end"))
    before = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    far = ends.select(*[F.col(k).alias(f"_of_{k}") for k in (*keys, PIECE)], F.last("_end", ignorenulls=True).over(before).alias("_far"))
    same = reduce(and_, [near[k].eqNullSafe(far[f"_of_{k}"]) for k in (*keys, PIECE)])
    values = {c: F.coalesce(value, "_far").alias(value) if c == value else F.col(c) for c in df.columns}
    return near.join(far, same).select(*values.values())


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Sequence[str], maxima: Sequence[str], purpose: str) -> DataFrame:
    """``df`` with each column of ``sums`` and ``maxima`` replaced by its sum or maximum so far in its group of ``keys``.

    A row's own value counts. Rows follow each other as in ``carried_forward``,
    and groups of any size are spread over their pieces in the same way.
    """
    rows = ordered_pieces(df, keys, [F.col(c).asc_nulls_first() for c in order], purpose)
    so_far = Window.partitionBy(*keys, PIECE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = {c: F.sum(c) for c in sums} | {c: F.max(c) for c in maxima}
    near = rows.withColumns({c: total.over(so_far) for c, total in totals.items()})
    pieces = rows.groupBy(*keys, PIECE).agg(*[total.alias(c) for c, total in totals.items()])
    before = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    far = pieces.select(*[F.col(k).alias(f"_of_{k}") for k in (*keys, PIECE)], *[total.over(before).alias(f"_far_{c}") for c, total in totals.items()])
    same = reduce(and_, [near[k].eqNullSafe(far[f"_of_{k}"]) for k in (*keys, PIECE)])
    added = {c: F.coalesce(c, F.lit(0)) + F.coalesce(f"_far_{c}", F.lit(0)) for c in sums}
    values = added | {c: F.greatest(c, f"_far_{c}") for c in maxima}
    return near.join(far, same).select(*[values[c].alias(c) if c in values else F.col(c) for c in df.columns])
