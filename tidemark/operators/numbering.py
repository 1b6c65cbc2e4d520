"""Consecutive row numbers over rows that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.parquet import materialize


def with_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a column that numbers its rows from 0, without gaps.

    Rows are stored with their place in their partition. Only the partitions' row counts are
    summed up in order; rows are not sorted or gathered. The order within the table is the one
    that ``df`` has."""
    place = F.monotonically_increasing_id()
    stored = materialize(df.withColumns({"__part": F.shiftright(place, 33).cast("int"), "__place": place.bitwiseAND(F.lit((1 << 33) - 1))}), "numbered")
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("__part").count().select("__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    return stored.join(starts, "__part").withColumn(name, F.col("__start") + F.col("__place")).drop("__part", "__place", "__start")
