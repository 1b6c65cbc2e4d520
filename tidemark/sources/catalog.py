"""Catalog tables: create (managed or external, text or Parquet, with column comments),
append by position, replace, reload one partition, and add existing files.

All statements go through Spark SQL with the ``USING`` syntax, so they work with the
session's default catalog; ``STORED AS`` Hive formats are used only when asked for and the
session was built with Hive support.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Tab-delimited text: no header, NULL written as \N, white space kept. A field is quoted
# only when it must be (an empty string is written "", so it stays apart from NULL).
TEXT_TABLE_OPTIONS = {"sep": "\t", "header": "false", "nullValue": "\\N", "ignoreLeadingWhiteSpace": "false",
                      "ignoreTrailingWhiteSpace": "false", "multiLine": "false"}


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _literal(value) -> str:
    import datetime as dt

    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def column_ddl(schema: StructType, comments: Mapping[str, str] | None = None) -> str:
    """``name type COMMENT '...'`` list for a schema."""
    parts = []
    for f in schema.fields:
        col = f"`{f.name}` {f.dataType.simpleString()}"
        if comments and f.name in comments:
            col += f" COMMENT {_literal(comments[f.name])}"
        parts.append(col)
    return ", ".join(parts)


def create_table(spark: SparkSession, name: str, schema: StructType, fmt: str = "parquet",
                 comments: Mapping[str, str] | None = None, location: str | None = None,
                 partitioned_by: Sequence[str] = (), sep: str = "\t", null_value: str = "\\N",
                 if_not_exists: bool = True) -> None:
    """Create a catalog table. ``fmt='text'`` gives a delimited text table (no header, fields
    separated by ``sep``, one line per row, NULL written as ``null_value``); with a
    ``location`` the table is external and dropping it keeps the files."""
    exists = "IF NOT EXISTS " if if_not_exists else ""
    if fmt == "text":
        using = "USING csv"
        opts = dict(TEXT_TABLE_OPTIONS, sep=sep, nullValue=null_value)
    else:
        using, opts = f"USING {fmt}", {}
    options = ""
    if opts:
        options = " OPTIONS (" + ", ".join(f"{_literal(k)} {_literal(v)}" for k, v in opts.items()) + ")"
    part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partitioned_by)})" if partitioned_by else ""
    loc = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE TABLE {exists}{_quote(name)} ({column_ddl(schema, comments)}) {using}{options}{part}{loc}")


def write_text_files(df: DataFrame, path: str, sep: str = "\t", null_value: str = "\\N") -> None:
    """Write rows as Hive-style delimited text files (see ``TEXT_TABLE_OPTIONS``)."""
    df.write.mode("overwrite").options(**dict(TEXT_TABLE_OPTIONS, sep=sep, nullValue=null_value)).csv(path)


def describe(spark: SparkSession, name: str) -> dict[str, str]:
    """``DESCRIBE TABLE EXTENDED`` as a dict (provider, location, comments per column...)."""
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()}


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table: a managed table loses its files, an external one keeps them."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


@contextmanager
def bucketed_files(spark: SparkSession, path: str, columns: str, keys: Sequence[str], buckets: int,
                   partitioned_by: Sequence[str] = ()) -> Iterator[str]:
    """A table name for the Parquet files in ``path``: what is inserted goes into ``buckets`` by a
    hash of ``keys``, and plans that read it need no shuffle on them. ``columns`` is a DDL list.
    The name lasts as long as the block; the files stay."""
    name = f"bucketed_{uuid.uuid4().hex}"
    listed = lambda cols: ", ".join(f"`{c}`" for c in cols)
    parts = f" PARTITIONED BY ({listed(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{parts} CLUSTERED BY ({listed(keys)}) INTO {buckets} BUCKETS "
              f"LOCATION {_literal(path)}")
    try:
        yield name
    finally:
        drop_table(spark, name)


def append_table(df: DataFrame, name: str) -> None:
    """Insert rows into an existing table by column position (``INSERT INTO``)."""
    df.write.insertInto(name, overwrite=False)


def replace_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Rebuild a table from a query: the old contents are replaced in one write."""
    df.write.mode("overwrite").format(fmt).saveAsTable(name)


def replace_partition(spark: SparkSession, df: DataFrame, name: str, key: str, value) -> None:
    """Idempotent reload of one partition: ``INSERT OVERWRITE ... PARTITION (key = value)``.

    The static partition spec clears that partition even when ``df`` is empty, and leaves
    every other partition untouched. ``df`` holds the table's other columns, in order.
    """
    view = f"_tidemark_reload_{abs(hash((name, str(value)))) % 10 ** 12}"
    df.createOrReplaceTempView(view)
    try:
        cols = ", ".join(f"`{c}`" for c in df.columns)
        spark.sql(f"INSERT OVERWRITE TABLE {_quote(name)} PARTITION (`{key}` = {_literal(value)}) "
                  f"SELECT {cols} FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)


def load_files(spark: SparkSession, path: str, name: str) -> int:
    """Add existing Parquet files to a catalog table that already holds rows, moving them in.

    The files are moved (renamed) into the table's folder, as ``LOAD DATA INPATH`` does, so
    the same files cannot be loaded twice; no data is rewritten. Returns the number of files
    moved. The table must be an unpartitioned Parquet table.

    All files are loaded or none. A file whose name the table has already stops the load before
    anything moves. The moves are noted beside the table's files first; if a load is broken off,
    the next one for this table finishes it.
    """
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'").first()["data_type"]
    hadoop = spark._jvm.org.apache.hadoop.fs
    at = lambda folder, *parts: hadoop.Path("/".join([folder.rstrip("/"), *parts]))
    store = at(location).getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(at(location))
    finish_loads(spark, location)

    source = at(path).getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in source.listStatus(at(path)) if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
    clashes = [n for n in names if store.exists(at(location, f"loaded-{n}"))]
    if clashes:
        raise FileExistsError(f"already loaded into {name}, nothing moved: {clashes}")
    if names:
        note = at(location, f"_load-{uuid.uuid4().hex}.json")
        out = store.create(note, False)
        out.write(json.dumps({"path": path, "names": names}).encode())
        out.close()
        finish_loads(spark, location)
    spark.sql(f"REFRESH TABLE {_quote(name)}")
    return len(names)


def finish_loads(spark: SparkSession, location: str) -> None:
    """Carry out the noted moves that are still open. A finished note is renamed and stays."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    store = hadoop.Path(location).getFileSystem(conf)
    for note in [s.getPath() for s in store.listStatus(hadoop.Path(location)) if re.fullmatch(r"_load-\w+\.json", s.getPath().getName())]:
        stream = store.open(note)
        moves = json.loads(bytes(stream.readAllBytes()))
        stream.close()
        for file in moves["names"]:
            source, target = hadoop.Path(moves["path"], file), hadoop.Path(location, f"loaded-{file}")
            if not store.exists(target) and not store.rename(source, target):
                raise OSError(f"could not move {source} to {target}; the next load tries again")
        store.rename(note, hadoop.Path(location, note.getName().replace("_load-", "_loaded-")))
