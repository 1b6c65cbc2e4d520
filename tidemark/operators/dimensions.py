"""Checks for versioned dimension tables (``is_current``, ``version_number``, validity dates)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import valid_date_text


def key_violations(df: DataFrame, name: str, key: str) -> DataFrame:
    """One row of counts for a versioned dimension keyed by ``key``: rows, current rows,
    keys without / with several current rows, repeated (key, version) pairs, unset flags and
    unparseable validity dates."""
    current = F.col("is_current") == 1
    bad_date = (valid_date_text("effective_from") == F.lit(False)) | (valid_date_text("effective_to") == F.lit(False))
    # (key, version) -> key -> table: each step is a partially aggregated shuffle.
    per_version = df.groupBy(key, "version_number").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(current, F.lit(1))).alias("cur"),
        F.count(F.when(F.col("is_current").isNull(), F.lit(1))).alias("null_cur"),
        F.count(F.when(bad_date, F.lit(1))).alias("bad"))
    per_key = per_version.groupBy(key).agg(
        F.sum("n").alias("n"), F.sum("cur").alias("cur"), F.sum("null_cur").alias("null_cur"),
        F.sum("bad").alias("bad"), F.count(F.when(F.col("n") > 1, F.lit(1))).alias("repeated"))
    out = per_key.agg(
        F.sum("n").alias("rows"), F.sum("cur").alias("current_rows"),
        F.count(F.when(F.col("cur") == 0, F.lit(1))).alias("keys_without_current"),
        F.count(F.when(F.col("cur") > 1, F.lit(1))).alias("keys_with_several_current"),
        F.sum("repeated").alias("repeated_versions"), F.sum("null_cur").alias("null_is_current"),
        F.sum("bad").alias("bad_dates"))
    return out.select(F.lit(name).alias("dimension"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                        ["rows", "current_rows", "keys_without_current", "keys_with_several_current",
                         "repeated_versions", "null_is_current", "bad_dates"]])


def violating_keys(df: DataFrame, key: str, check: str) -> DataFrame:
    """The keys failing one check: ``keys_without_current``, ``keys_with_several_current``
    or ``repeated_versions``."""
    current = F.col("is_current") == 1
    if check == "repeated_versions":
        return df.groupBy(key, "version_number").count().where("count > 1").select(key, "version_number")
    per_key = df.groupBy(key).agg(F.count(F.when(current, F.lit(1))).alias("current_rows"))
    if check == "keys_without_current":
        return per_key.where("current_rows = 0")
    if check == "keys_with_several_current":
        return per_key.where("current_rows > 1")
    raise ValueError(f"unknown check {check}")
