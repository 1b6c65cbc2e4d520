"""Aggregate and window operators written to survive skewed keys.

Per-key counts are built with ``groupBy`` (map-side partial aggregation) and joined back
rather than computed with a window over the key, so a key holding a large share of the rows
is never sorted inside a single task. Top-1-per-key selections use ``row_number``/``rank``
with a filter, which Spark plans with a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_on(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (PostgreSQL's ``DISTINCT ON``).

    Put a total order in ``order`` for a deterministic pick.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Every row whose ``order_col`` equals the greatest of its key; ties are all kept."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("__rk", F.rank().over(w)).where("__rk = 1").drop("__rk")


def flag_count(df: DataFrame, entity: Sequence[str], flag: Column, name: str) -> DataFrame:
    """Attach to every row the number of rows of its entity where ``flag`` is true.

    NULL flags add nothing. The count is a grouped aggregate joined back on the entity.
    """
    counts = df.groupBy(*entity).agg(F.count(F.when(flag, F.lit(1))).alias(name))
    return df.join(counts, list(entity), "left")


def share_of_total(grouped: DataFrame, parent: Sequence[str], measure: str, name: str,
                   scale: int = 4) -> DataFrame:
    """Each group's share of its parent's total of ``measure``, rounded half away from zero.

    ``grouped`` is already aggregated, so the window over the parent sees one row per group.
    """
    from tidemark.functions import exact_ratio

    total = F.sum(measure).over(Window.partitionBy(*parent))
    return grouped.withColumn(name, exact_ratio(F.col(measure), total, scale, precision=6))


def dimension_grid(per_dimension: Sequence[DataFrame], key: str) -> DataFrame:
    """Per ``key``, the cross product of each dimension's observed values.

    Each input holds the distinct values of one dimension per key (already aggregated), so
    the result has the product of the distinct counts per key and never touches fact rows.
    """
    out = per_dimension[0]
    for part in per_dimension[1:]:
        out = out.join(part, key, "inner")
    return out


def average_per_period(df: DataFrame, keys: Sequence[str], period: str,
                       measures: Sequence[str]) -> DataFrame:
    """Average over periods of per-period sums, per key (two aggregation steps).

    Periods whose sum is NULL (no non-NULL value) are left out of that measure's average.
    """
    daily = df.groupBy(*keys, period).agg(*[F.sum(m).alias(m) for m in measures])
    return daily.groupBy(*keys).agg(*[F.avg(m).alias(m) for m in measures])
