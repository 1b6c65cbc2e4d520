"""Constraint checks as queries: NOT NULL, allowed values, length, and key uniqueness.

A check never collects rows: it returns a DataFrame of violation counts, and the matching
``*_rows`` helpers return the violating rows so that a job can quarantine them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def check_constraints(df: DataFrame, rules: Mapping[str, Column],
                      unique_keys: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Count rows breaking each rule (a boolean Column, true = violation), plus, for each
    named key, the number of key values occurring on more than one row (rows with a NULL
    in any key column are not compared, as a SQL ``UNIQUE`` constraint does).

    Returns one row per check: ``check_name``, ``violations``.
    """
    row_checks = df.agg(*[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in rules.items()]) \
        if rules else None
    parts = []
    if row_checks is not None:
        stack = ", ".join(f"'{n}', `{n}`" for n in rules)
        parts.append(row_checks.selectExpr(f"stack({len(rules)}, {stack}) AS (check_name, violations)"))
    for name, keys in (unique_keys or {}).items():
        complete = F.lit(True)
        for k in keys:
            complete = complete & F.col(k).isNotNull()
        dup = (df.where(complete).groupBy(*keys).count().where("count > 1")
               .agg(F.count(F.lit(1)).alias("violations"))
               .select(F.lit(name).alias("check_name"), "violations"))
        parts.append(dup)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("violations", F.col("violations").cast("bigint"))


def split_violations(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (clean, quarantined); quarantined rows carry ``failed_checks``."""
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    tagged = df.withColumn("failed_checks", failed)
    bad = tagged.where(F.size("failed_checks") > 0)
    good = tagged.where(F.size("failed_checks") == 0).drop("failed_checks")
    return good, bad


def count_during_write(df: DataFrame, conditions: Mapping[str, Column]) -> tuple[DataFrame, Observation]:
    """``df`` unchanged, counting the rows that meet each condition while they pass by.

    Write the result, then ask for the counts (``store_counts``): no second pass over the input."""
    counts = Observation()
    return df.observe(counts, *[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in conditions.items()]), counts


def store_counts(spark: SparkSession, counts: Observation, path: str) -> DataFrame:
    """Store the counts of a finished write as a table of ``name`` and ``rows``."""
    spark.createDataFrame(sorted(counts.get.items()), "name string, rows bigint").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema("name string, rows bigint").parquet(path)
