"""Delimited files: read with or without a header, write one file per task or a set number of
files, write directory-partitioned layouts, and read a layout back with a key filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# Keep text exactly as it is: Spark's CSV writer trims surrounding spaces unless told not to.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Layouts of a partitioned write.
LAYOUT_AS_IS = "as_is"                  # every task writes its rows into each key folder
LAYOUT_REPARTITIONED = "repartitioned"  # shuffle by key first: fewer, larger files per folder
LAYOUT_COALESCED = "coalesced"          # merge partitions without a shuffle first


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                   schema: StructType | str | None = None, infer: bool = False,
                   null_value: str | None = None) -> DataFrame:
    """Read delimited text. Without a schema every column is a string unless ``infer`` is set
    (inference costs an extra pass over the data, so give a schema at scale)."""
    reader = spark.read.options(**_KEEP_SPACES).option("sep", sep).option("header", str(header).lower())
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    files: int | None = None, mode: str = "overwrite") -> None:
    """Write delimited text: one file per partition, or ``files`` files (merged without a
    shuffle when reducing the count). NULL is written as an empty field, so an empty string
    reads back as NULL; use the text tables of ``catalog`` when the two must stay apart."""
    out = df.coalesce(files) if files else df
    out.write.mode(mode).options(**_KEEP_SPACES).option("sep", sep).option("header", str(header).lower()).csv(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], layout: str = LAYOUT_AS_IS,
                      partitions: int | None = None, sep: str = ",", header: bool = True,
                      fmt: str = "csv", mode: str = "overwrite", spread: int = 1) -> None:
    """Write one folder per value of ``by`` (``key=value``; NULL goes to the default folder).

    ``repartitioned`` shuffles on the keys so that each folder gets its files from the tasks
    owning that key. ``spread`` deals each key's rows over up to that many tasks, by a hash
    of the row, so that a hot key is not written by a single task.
    ``coalesced`` merges to ``partitions`` tasks without a shuffle.
    """
    out = df
    if layout == LAYOUT_REPARTITIONED:
        from pyspark.sql import functions as F

        keys = [F.col(c) for c in by]
        if spread > 1:
            keys.append(F.pmod(F.xxhash64(*df.columns), F.lit(spread)))
        out = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    elif layout == LAYOUT_COALESCED:
        out = df.coalesce(partitions or 1)
    writer = out.write.mode(mode).partitionBy(*by)
    if fmt == "csv":
        writer = writer.options(**_KEEP_SPACES).option("sep", sep).option("header", str(header).lower())
    writer.format(fmt).save(path)


def read_partition(spark: SparkSession, path: str, schema: StructType | str, where: Column | None = None,
                   sep: str = ",", header: bool = True) -> DataFrame:
    """Read a written layout back, optionally with a key filter; on a partitioned layout a
    filter on the partition column prunes folders (``PartitionFilters`` in the plan)."""
    df = spark.read.options(**_KEEP_SPACES).option("sep", sep).option("header", str(header).lower()) \
        .schema(schema).csv(path)
    return df.where(where) if where is not None else df
