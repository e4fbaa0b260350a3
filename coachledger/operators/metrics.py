"""Report metric operators.

All are single ``groupBy().agg()`` steps over built-in aggregates, so Spark
combines partial counts on the map side before shuffling; a hot key costs one
row per map task, not one row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachledger.functions.numeric import percent
from coachledger.functions.time import ReportWindow


def period_metrics(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    window: ReportWindow,
    cumulative: str,
    new: str,
    share: str,
) -> DataFrame:
    """Cumulative, new-in-week and percent-new counts per group.

    Rows count when ``ts`` is at or before the week's end (NULL fails); they
    are new when ``ts`` falls inside the week. Groups without such rows are
    absent, and ``new`` never exceeds ``cumulative``.
    """
    rows = df.where(window.up_to_end(F.col(ts)))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(cumulative),
        F.count_if(window.contains(F.col(ts))).alias(new),
    ).withColumn(share, percent(F.col(new), F.col(cumulative)))


def backlog_counts(
    df: DataFrame,
    keys: Sequence[str],
    created: str,
    is_open: Column,
    window: ReportWindow,
    required: str,
    outstanding: str,
) -> DataFrame:
    """Rows created within the week (``required``) and those still open (``outstanding``).

    One row per group with at least one required row; ``outstanding`` may be 0.
    """
    rows = df.where(window.contains(F.col(created)))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(required),
        F.count_if(is_open).alias(outstanding),
    )


def pivot_counts(
    df: DataFrame,
    keys: Sequence[str],
    category: Column,
    values: Sequence[str],
    names: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """One count column per fixed category value; a category with no rows gives 0.

    ``weight`` lets already aggregated rows carry their counts.
    """
    w = weight if weight is not None else F.lit(1).cast("bigint")
    aggs = [
        F.coalesce(F.sum(F.when(category == F.lit(v), w).otherwise(F.lit(0).cast("bigint"))), F.lit(0))
        .cast("bigint")
        .alias(n)
        for v, n in zip(values, names, strict=True)
    ]
    return df.groupBy(*keys).agg(*aggs)


def repeat_counts(df: DataFrame, keys: Sequence[str], value: str, flags: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` counted per ``keys``, ``value`` and ``flags`` (column ``_repeats``).

    The first step of the sorted-join aggregates below: repeats collapse on
    the map side, so a group holding many copies of a value sends it through
    the shuffle once with its count instead of once per row.
    """
    return df.groupBy(*keys, value, *flags).agg(F.count(F.lit(1)).alias("_repeats"))


def sorted_join(values: Column, repeats: str = "_repeats", sep: str = ", ") -> Column:
    """Aggregate over ``repeat_counts`` rows: the non-NULL values sorted ascending
    by code point, each written ``repeats`` times, joined by ``sep``.

    A group whose values are all NULL gives NULL.
    """
    entries = F.array_sort(F.collect_list(F.when(values.isNotNull(), F.struct(values.alias("v"), F.col(repeats).alias("n")))))
    spelled = F.flatten(F.transform(entries, lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
    return F.when(F.size(entries) > 0, F.array_join(spelled, sep))


def join_strings(df: DataFrame, keys: Sequence[str], col: str, alias: str, sep: str = ", ") -> DataFrame:
    """Per group, the sorted non-NULL values of ``col`` (repeats kept) joined by ``sep``, with their count."""
    return repeat_counts(df, keys, col).groupBy(*keys).agg(
        sorted_join(F.col(col), sep=sep).alias(alias),
        F.sum(F.when(F.col(col).isNotNull(), F.col("_repeats")).otherwise(F.lit(0))).cast("bigint").alias(f"{alias}_count"),
    )
