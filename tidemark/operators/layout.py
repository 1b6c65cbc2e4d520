"""Data layout: partition and file profiles, for spotting skew without collecting partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per Spark partition of ``df``: ``partition_id``, ``rows``, and ``skew`` (rows over
    the mean rows of a non-empty partition). Only counts reach the driver."""
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("skew", F.col("rows") / F.avg("rows").over(_all()))


def file_profile(df: DataFrame) -> DataFrame:
    """Rows per input file of a file-based DataFrame: ``file``, ``rows``, ``skew``."""
    counts = df.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("skew", F.col("rows") / F.avg("rows").over(_all()))


def _all():
    from pyspark.sql import Window

    return Window.partitionBy()
