"""Parquet table access: one table per ``<folder>/<name>.parquet`` path."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


_temporary: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared work root and read it back:
    one job, lineage cut, and later branches read the files instead of recomputing. The folder
    stays, unless a ``temporary_tables`` block owns it."""
    from tidemark.session import new_work_dir

    path = new_work_dir(df.sparkSession, label)
    if (owned := _temporary.get()) is not None:
        owned.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Own what ``materialize`` writes inside the block, and delete it at the end, also after a
    failure. Results that read such tables must be written before."""
    owned: list[str] = []
    token = _temporary.set(owned)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in owned:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
