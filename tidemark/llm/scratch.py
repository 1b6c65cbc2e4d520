"""Intermediate tables in the shared work folder, deleted again once they are superseded."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_work_dir


_open: ContextVar[list | None] = ContextVar("scratch_open", default=None)


class Scratch:
    """Writes tables to fresh folders of the shared work root.

    A written table cuts lineage: a lost executor costs a re-read, not a recomputation.
    ``drop`` deletes only folders which this object made."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.root, self._count = spark, new_work_dir(spark, label), 0
        self._made: set[str] = set()
        if (opened := _open.get()) is not None:
            opened.append(self)

    def folder(self) -> str:
        """A new folder path for this object's files."""
        self._count += 1
        path = f"{self.root}/{self._count:04d}"
        self._made.add(path)
        return path

    def put(self, df: DataFrame) -> tuple[DataFrame, str]:
        """Write ``df`` as Parquet; the table read back, and its folder."""
        path = self.folder()
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def drop(self, path: str) -> None:
        if path in self._made:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            self._made.discard(path)

    def drop_all(self) -> None:
        for path in list(self._made):
            self.drop(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete, at the end of the block, all tables that operators wrote to scratch inside it.
    Results must have been stored by then."""
    made: list[Scratch] = []
    token = _open.set(made)
    try:
        yield
    finally:
        _open.reset(token)
        for scratch in made:
            scratch.drop_all()
