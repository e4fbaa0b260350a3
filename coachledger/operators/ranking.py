"""Ranking rows within groups, and picking one row per group.

``rank_within_groups`` numbers rows like ``row_number() OVER (PARTITION BY
keys ORDER BY order)``. A plain window sends each group to one task, so a
group holding a large share of the table would make one task sort it alone.
Groups estimated (from a sample) to exceed ``hot_group_rows`` are therefore
cut into ordered pieces, which are written once; each piece is numbered on its
own and starts after the rows of the pieces before it. Which branch a group
takes only affects speed; both give the same numbers.

``first_per_group`` needs only the top row, so it uses an aggregate
(``max_by``/``min_by`` over a sort key), which combines partially on the map
side and never gathers a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coachledger import config
from coachledger.operators.joins import checked_broadcast, hot_keys, measured_rows, null_safe_on
from coachledger.operators.pieces import PIECE, ordered_pieces


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rn",
    hot_group_rows: int = config.HOT_GROUP_ROWS,
    sample_fraction: float = 0.01,
    seed: int = 7,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``df`` with ``rank_col`` = 1, 2, ... per group of ``keys`` in ``order``.

    NULL key values form groups. ``order`` must be a total order within each
    group (end it with a unique column) for the numbers to be reproducible.
    ``hot`` may give the keys of the large groups when the caller knows them.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    if hot is None:
        hot = hot_keys(df, keys, hot_group_rows, sample_fraction, seed, keep_nulls=True)
    if measured_rows(hot) == 0:
        return df.withColumn(rank_col, F.row_number().over(window).cast("bigint"))

    marks = checked_broadcast(hot.select(*[F.col(k).alias(f"_hot_{k}") for k in keys]))
    is_hot = null_safe_on(df, marks, [(k, f"_hot_{k}") for k in keys])
    normal = df.join(marks, is_hot, "left_anti").withColumn(rank_col, F.row_number().over(window).cast("bigint"))

    pieces = ordered_pieces(df.join(marks, is_hot, "left_semi"), keys, order, "ranked-pieces")
    sizes = pieces.groupBy(*keys, PIECE).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys],
        F.col(PIECE).alias("_of_piece"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
    )
    local = pieces.withColumn("_nth", F.row_number().over(Window.partitionBy(*keys, PIECE).orderBy(*order)))
    same_piece = null_safe_on(local, starts, [(k, f"_of_{k}") for k in keys]) & (local[PIECE] == starts["_of_piece"])
    ranked = local.join(starts, same_piece).select(*df.columns, (F.col("_start") + F.col("_nth")).cast("bigint").alias(rank_col))
    return normal.unionByName(ranked)


def latest_first_order(ts: str, tie: str) -> list[Column]:
    """Newest first with NULL timestamps last, the larger ``tie`` first among equals."""
    return [F.col(ts).desc_nulls_last(), F.col(tie).desc()]


def latest_sort_key(ts: str, tie: str) -> Column:
    """A struct that is largest for the row ``latest_first_order`` puts first."""
    return F.struct(F.col(ts).isNotNull().alias("_has_ts"), F.col(ts).alias("_ts"), F.col(tie).alias("_tie"))


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    payload: Sequence[str],
    largest: bool = True,
    count_col: str | None = None,
) -> DataFrame:
    """One row per group: the ``payload`` of the row with the largest (or smallest) ``sort_key``.

    With ``count_col`` the group's row count is added.
    """
    row = F.struct(*[F.col(c) for c in payload])
    pick = F.max_by(row, sort_key) if largest else F.min_by(row, sort_key)
    aggs = [pick.alias("_row")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_col] if count_col else []
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload if c not in keys], *extra)
