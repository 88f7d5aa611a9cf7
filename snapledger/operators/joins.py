"""Join building blocks: null-safe key joins and size-checked broadcasts.

Comparisons of posting keys treat null as equal to null, so every key join is
written with `<=>` (eqNullSafe). Spark still plans these as equi-joins (hash
or sort-merge), never as nested loops.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor. Sides derived
# by aggregation (one row per website or per snapshot) are checked against it
# before the hint is given; anything larger takes a shuffle join.
DEFAULT_BROADCAST_ROWS = 2_000_000


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str],
                 right_keys: list[str] | None = None) -> Column:
    """Join condition comparing key columns with null equal to null."""
    right_keys = right_keys or keys
    conds = [left[lk].eqNullSafe(right[rk]) for lk, rk in zip(keys, right_keys)]
    return reduce(lambda a, b: a & b, conds)


def prefixed(df: DataFrame, keys: list[str], prefix: str) -> tuple[DataFrame, list[str]]:
    """Rename key columns so both join sides can be referenced unambiguously."""
    names = [prefix + k for k in keys]
    return df.select(*[F.col(k).alias(n) for k, n in zip(keys, names)]), names


def distinct_keys(df: DataFrame, keys: list[str], prefix: str = "_k_") -> tuple[DataFrame, list[str]]:
    """Distinct key tuples of `df`, renamed with `prefix`.

    Deduplicating before a semi or anti join lets the partial aggregate
    collapse repeated keys map-side, so a hot key never reaches the shuffle
    more than once per map task.
    """
    renamed, names = prefixed(df, keys, prefix)
    return renamed.distinct(), names


def anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `left` whose key matches no row of `right` (null equals null)."""
    rk, rnames = distinct_keys(right, keys)
    return left.join(rk, null_safe_on(left, rk, keys, rnames), "left_anti")


def semi_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of `left` whose key matches some row of `right` (null equals null)."""
    rk, rnames = distinct_keys(right, keys)
    return left.join(rk, null_safe_on(left, rk, keys, rnames), "left_semi")


def mark_matches(left: DataFrame, right: DataFrame, keys: list[str],
                 marker: str = "_matched") -> DataFrame:
    """All rows of `left` plus a boolean `marker`: does any `right` row share the key?

    The right side is reduced to distinct keys first, so the left join never
    multiplies rows.
    """
    rk, rnames = distinct_keys(right, keys)
    rk = rk.withColumn("_hit", F.lit(True))
    out = left.join(rk, null_safe_on(left, rk, keys, rnames), "left")
    return out.withColumn(marker, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit", *rnames)


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                    known_rows: int | None = None) -> DataFrame:
    """Broadcast `df` only after checking it holds at most `max_rows` rows.

    Meant for small derived sides (one row per website or snapshot). Above
    the bound the frame is returned as is and Spark shuffles instead. A row
    count already known (observed while the side was written) skips the
    counting pass.
    """
    n = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_values(df: DataFrame, column: str, max_values: int = 10_000):
    """Collect the distinct values of one column when there are at most `max_values`.

    Returns None when the bound is exceeded. A short literal list lets the
    scan use `IN` filters (partition pruning, Parquet row-group skipping),
    which a semi join cannot give.
    """
    vals = df.select(column).distinct().limit(max_values + 1).collect()
    if len(vals) > max_values:
        return None
    return [r[0] for r in vals]


def in_values(column: str, values: list) -> Column:
    """`column IN values`, with nulls matching when the list holds a null."""
    non_null = [v for v in values if v is not None]
    cond = F.col(column).isin(non_null) if non_null else F.lit(False)
    if len(non_null) != len(values):
        cond = cond | F.col(column).isNull()
    return cond
