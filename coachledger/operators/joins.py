"""Join helpers: size-checked broadcasts and NULL-safe key matching."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachledger import config

_MEASURED: dict[tuple, object] = {}

# Bytes per value of fixed-width types; any other type is measured as the
# byte length of its value (strings, binaries) or of its JSON text.
_FIXED_WIDTH = {
    "boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "date": 4, "float": 4,
    "bigint": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8,
}


def _sources(df: DataFrame) -> tuple:
    """Each file source of ``df``: its paths with their times of change, and its length in bytes.

    A table replaced under the same name differs in these. Only the paths that
    were asked for are looked at, not the files below them.
    """
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    leaves, found = df._jdf.queryExecution().analyzed().collectLeaves(), []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            continue
        if leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            location = leaf.relation().location()
            paths = [location.rootPaths().apply(j) for j in range(location.rootPaths().size())]
            changed = [path.getFileSystem(conf).getFileStatus(path).getModificationTime() for path in paths]
            found.append((*map(str, paths), *changed, location.sizeInBytes()))
    return tuple(found)


def _cache_key(df: DataFrame, what: str) -> tuple:
    return (what, id(df.sparkSession), df.semanticHash(), _sources(df))


def measured_rows(df: DataFrame) -> int:
    """Row count of ``df``, taken once per plan and set of input files in a session.

    The count is a distributed aggregate (partial counts per task). Repeated
    builds of the same report reuse it; changed input files give a new count.
    """
    key = _cache_key(df, "rows")
    if key not in _MEASURED:
        _MEASURED[key] = df.count()
    return _MEASURED[key]


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes of values) of ``df``, in one distributed aggregate, cached like ``measured_rows``.

    Fixed-width columns count their width in every row; strings and binaries
    their byte length; other values the byte length of their JSON text. A
    NULL of a variable-width column counts 0.
    """
    key = _cache_key(df, "size")
    if key not in _MEASURED:
        fixed, variable = 0, []
        for field in df.schema.fields:
            name = field.dataType.simpleString()
            if name in _FIXED_WIDTH:
                fixed += _FIXED_WIDTH[name]
            elif name.startswith("decimal"):
                fixed += 16
            elif name in ("string", "binary"):
                variable.append(F.octet_length(F.col(field.name)))
            else:
                variable.append(F.octet_length(F.to_json(F.struct(F.col(field.name)))))
        spread = [F.coalesce(F.sum(v), F.lit(0)) for v in variable]
        row = df.agg(F.count(F.lit(1)).alias("rows"), *[v.alias(f"_b{i}") for i, v in enumerate(spread)]).collect()[0]
        rows = int(row["rows"])
        _MEASURED[key] = (rows, rows * fixed + sum(int(row[f"_b{i}"]) for i in range(len(spread))))
    return _MEASURED[key]


def checked_broadcast(
    df: DataFrame, max_rows: int = config.BROADCAST_MAX_ROWS, max_bytes: int = config.BROADCAST_MAX_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    The decision rests on the measured size of the (already filtered and
    projected) side. Beyond either limit the side is left to the planner,
    which shuffles both sides, and adaptive execution may still switch to a
    broadcast at run time.
    """
    rows, size = measured_size(df)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return df


def null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition where NULL matches NULL on every key pair (NULL is a group value)."""
    return reduce(lambda a, b: a & b, [left[lk].eqNullSafe(right[rk]) for lk, rk in pairs])


def hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    hot_rows: int,
    sample_fraction: float = 0.01,
    seed: int = 11,
    keep_nulls: bool = False,
) -> DataFrame:
    """Key values estimated, from a sample, to occur in more than ``hot_rows`` rows of ``df``.

    There can be at most (rows of df) / ``hot_rows`` of them. With
    ``keep_nulls`` a NULL key value counts as a group of its own (as in
    grouping); otherwise rows with a NULL key are left out (as in joining).
    """
    sample = df.select(*keys)
    if not keep_nulls:
        sample = sample.dropna(how="any")
    if sample_fraction < 1.0:
        sample = sample.sample(withReplacement=False, fraction=sample_fraction, seed=seed)
    threshold = max(1.0, hot_rows * sample_fraction)
    return sample.groupBy(*keys).count().where(F.col("count") >= F.lit(threshold)).select(*keys)


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot_rows: int = config.HOT_GROUP_ROWS,
    sample_fraction: float = 0.01,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner equi-join on ``key`` that never sends a hot key of ``big`` to one task.

    Rows of ``big`` whose key is hot meet the matching rows of ``small`` through
    a broadcast (map side, so the hot key stays spread over ``big``'s own
    partitions); all other rows take the ordinary shuffle join. The broadcast
    part is used only while its measured size is under the broadcast bound;
    past it the whole join is left to the planner and adaptive skew handling.
    ``hot`` may give the hot key values (one column named ``key``) when the
    caller can estimate them more cheaply than by sampling ``big``.
    """
    if hot is None:
        hot = hot_keys(big, [key], hot_rows, sample_fraction)
    if not 0 < measured_rows(hot) <= config.BROADCAST_MAX_ROWS:
        return big.join(small, key)
    marks = F.broadcast(hot)
    small_hot = small.join(marks, key, "left_semi")
    rows, size = measured_size(small_hot)
    if rows > config.BROADCAST_MAX_ROWS or size > config.BROADCAST_MAX_BYTES:
        return big.join(small, key)
    hot_part = big.join(marks, key, "left_semi").join(F.broadcast(small_hot), key)
    rest = big.join(marks, key, "left_anti").join(small.join(marks, key, "left_anti"), key)
    return hot_part.unionByName(rest)
