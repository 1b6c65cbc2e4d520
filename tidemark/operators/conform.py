"""Typing, stamping and updating whole tables: the table-level counterparts of the column
helpers."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StructType, TimestampType

from tidemark.functions import strip_spaces


def _lenient(c: Column, dtype: DataType) -> Column:
    if isinstance(dtype, IntegralType):
        # '12.7' types to 12 through a decimal (a direct try_cast would give NULL).
        return strip_spaces(c).try_cast("decimal(38,10)").try_cast(dtype)
    if isinstance(dtype, DateType):
        return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))
    if isinstance(dtype, (DecimalType, TimestampType)):
        return strip_spaces(c).try_cast(dtype)
    return c.try_cast(dtype)


def conform(df: DataFrame, schema: StructType | str, strict: bool = True) -> DataFrame:
    """Type raw (text) columns to ``schema``, in its column order.

    ``strict`` casts, so bad input fails the job (ANSI mode); otherwise bad input becomes
    NULL, integers accept fixed-point text truncated toward zero, and dates must be
    ``yyyy-MM-dd``. Columns missing from ``df`` are an error.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        cols.append((c.cast(f.dataType) if strict else _lenient(c, f.dataType)).alias(f.name))
    return df.select(*cols)


def bounded_text(c: Column | str, n: int) -> Column:
    """Text cut to at most ``n`` characters (a bounded text column's cast)."""
    return F.substring(F.col(c) if isinstance(c, str) else c, 1, n)


def current_rows(df: DataFrame, by: str = "flag", flag: str = "is_current", valid_to: str = "effective_to",
                 open_end=None, deleted: str | None = None) -> DataFrame:
    """Current rows of a versioned table: by flag (``is_current = 1``, NULL not current) or
    by an open validity end (and, with ``deleted``, a deleted flag that is not ``'Y'``)."""
    if by == "flag":
        return df.where(F.col(flag) == 1)
    cond = F.col(valid_to) == F.lit(open_end)
    if deleted:
        cond = cond & (F.col(deleted) != "Y")
    return df.where(cond)


def stamp_load(df: DataFrame, key_columns: Sequence[str], key_name: str = "load_key",
               as_of: _dt.date | _dt.datetime | None = None, version: int | None = None,
               as_of_name: str = "load_date", version_name: str = "etl_version") -> DataFrame:
    """Add a surrogate key hashed from the natural key (NULL-marked, so NULLs in different
    columns never collide by construction), the load date or time, and the job version.
    The load time is a parameter, so a re-run stamps the same values."""
    parts: list[Column] = []
    for c in key_columns:
        parts += [F.col(c).isNull(), F.col(c)]
    out = df.withColumn(key_name, F.xxhash64(*parts))
    if as_of is not None:
        out = out.withColumn(as_of_name, F.lit(as_of))
    if version is not None:
        out = out.withColumn(version_name, F.lit(version).cast("int"))
    return out


def update_from(target: DataFrame, changes: DataFrame, keys: Sequence[str], assignments: Mapping[str, Column],
                when: Column | None = None) -> DataFrame:
    """``UPDATE target SET ... FROM changes`` as a rewrite: rows of ``target`` matching a
    change on ``keys`` (and ``when``) take the assigned values; others are unchanged.

    ``assignments`` map target columns to expressions over ``t.<col>`` (target) and
    ``c.<col>`` (change) columns. ``changes`` must hold at most one row per key, as an
    update needs; the result has the target's columns, in order.
    """
    t = target.alias("t")
    c = changes.alias("c")
    cond = None
    for k in keys:
        part = F.col(f"t.{k}") == F.col(f"c.{k}")
        cond = part if cond is None else cond & part
    joined = t.join(c, cond, "left")
    matched = F.col(f"c.{keys[0]}").isNotNull()
    if when is not None:
        matched = matched & when
    out = [F.when(matched, assignments[col]).otherwise(F.col(f"t.{col}")).alias(col) if col in assignments
           else F.col(f"t.{col}").alias(col) for col in target.columns]
    return joined.select(*out)
