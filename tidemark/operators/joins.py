"""Join operators: lookups, NULL-safe joins and band (range) joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(fact: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str] | Column]]) -> DataFrame:
    """Chain left lookups onto a fact: each ``(dim, keys)`` is ``fact.join(dim, keys, 'left')``.

    A key with several dimension rows yields one fact row each, as a SQL left join does.
    """
    out = fact
    for dim, keys in lookups:
        out = out.join(dim, keys if isinstance(keys, Column) else list(keys), "left")
    return out


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join where NULL keys match each other (``<=>``); keeps one copy of each key column.

    Spark still plans this as an equi-join (hash or sort-merge), not a nested loop.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def band_join(df: DataFrame, bands: DataFrame, value: str, lo: str, hi: str, broadcast: bool = True) -> DataFrame:
    """Attach to each row the bands with ``lo <= value <= hi`` (inclusive); rows outside every
    band keep NULL band columns.

    A short list of ranges is broadcast: the join runs as a ``BroadcastNestedLoopJoin`` with no
    shuffle of ``df``. For a band table of any other size, ``broadcast=False`` gives the same
    rows by an equi-join (``interval_join``).
    """
    if not broadcast:
        return interval_join(df, bands, value, lo, hi)
    side = F.broadcast(bands)
    return df.join(side, (df[value] >= side[lo]) & (df[value] <= side[hi]), "left")


def interval_join(df: DataFrame, bands: DataFrame, value: str, lo: str, hi: str) -> DataFrame:
    """The rows of ``band_join`` for band tables too large to broadcast.

    Numbers fall into cells. A band uses the narrowest cells, out of widths 1, 16, 256 and so on,
    that are no narrower than itself, so it touches two of them at most, however long it is.
    Every distinct value is looked up once for each width in use. Rows then join by their value,
    a plain equality whose hot keys adaptive execution splits."""
    number = lambda c: F.col(c).cast("double")
    cell = lambda c: F.floor(number(c) / F.pow(F.lit(16.0), F.col("__width")))
    length = number(hi) - number(lo)
    sized = bands.where(F.col(lo) <= F.col(hi)).withColumn(
        "__width", F.when(length <= 1, 0).otherwise(F.ceil(F.log2(length) / 4)).cast("int"))
    widths = [r[0] for r in sized.select("__width").distinct().collect()]
    cells = sized.withColumn("__cell", F.explode(F.sequence(cell(lo), cell(hi))))
    values = df.select(F.col(value).alias("__value")).where("__value IS NOT NULL").distinct()
    asked = values.withColumn("__width", F.explode(F.array(*map(F.lit, widths)).cast("array<int>"))).withColumn("__cell", cell("__value"))
    found = (asked.join(cells, ["__width", "__cell"]).where(F.col("__value").between(F.col(lo), F.col(hi)))
             .select("__value", *bands.columns))
    return df.join(found, df[value] == found["__value"], "left").drop("__value")
