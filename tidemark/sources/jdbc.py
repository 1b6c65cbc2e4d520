"""Database tables over JDBC: parallel reads by key range, batched writes from the executors,
and a snapshot of a database table into the catalog as Parquet.

Connection details (URL, user, password, driver) are always the caller's; nothing here
stores them. The database must be reachable from every executor.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, options: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """Read a table; with ``partition_column`` and bounds, ``partitions`` tasks each read one
    key range in parallel (rows outside the bounds land in the first and last ranges, and
    NULL keys in the first, so nothing is lost)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(options or {}))
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("key-range reads need lower and upper bounds")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def key_bounds(df: DataFrame, column: str) -> tuple[int | None, int | None]:
    """Smallest and largest key, for choosing key ranges (one aggregate row)."""
    row = df.agg(F.min(column), F.max(column)).first()
    return row[0], row[1]


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               options: Mapping[str, str] | None = None, batch_size: int = 10_000,
               truncate: bool = True) -> None:
    """Bulk-load rows into a database table, columns matched by name, in batches sent from
    the executors. ``overwrite`` empties the table first (``truncate`` keeps its definition)."""
    (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).option("truncate", str(truncate).lower())
     .options(**(options or {})).save())


def over_length(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Per column, how many values are longer than the target column's length."""
    return df.agg(*[F.count(F.when(F.char_length(c) > n, F.lit(1))).alias(f"{c}_over_{n}")
                    for c, n in limits.items()])


def snapshot_table(spark: SparkSession, url: str, table: str, target: str, options: Mapping[str, str] | None,
                   partition_column: str, partitions: int) -> DataFrame:
    """Copy a database table into the catalog as Parquet, replacing the previous snapshot;
    the read is split into ``partitions`` key ranges between the key's bounds."""
    bounds = read_jdbc(spark, url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                   f"FROM {table}) b", options).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        df = read_jdbc(spark, url, table, options)
    else:
        df = read_jdbc(spark, url, table, options, partition_column, int(lo), int(hi) + 1, partitions)
    df.write.mode("overwrite").format("parquet").saveAsTable(target)
    return spark.table(target)
