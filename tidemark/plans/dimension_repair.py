"""Repair versioned dimensions: validity periods without gaps or overlaps, and one current version at most.

A start decides where a version begins; its end is then the day before the next one starts, and only
the last version keeps its own end. Of several versions with one start, the one with the highest version
number stays, then the latest end, then the smallest name. Rows whose start is no date are set
aside. Repeated rows of a key are reduced by partial aggregation before the shuffle; what is left
per key is one row per start day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import OPEN_END_DATE, START_DATE, changed, lenient_date
from tidemark.operators.quality import count_during_write
from tidemark.plans.dimension_load import DIMENSIONS, common_columns
from tidemark.session import new_work_dir
from tidemark.sources.catalog import replace_table
from tidemark.sources.parquet import read_tables

COUNTS_SCHEMA = "dimension string, fault string, rows bigint"
FAULTS = ("quarantined", "dropped", "changed")


def start_of(c: str) -> Column:
    """The first day of a version: open if missing, NULL if the text is no date."""
    return F.when(F.col(c).isNull(), F.lit(START_DATE)).otherwise(lenient_date(F.col(c).cast("string")))


def repaired_versions(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The versions that stay, with all their columns, repaired dates and flag.

    ``rows`` have readable starts. ``__copies`` is the number of rows dropped for a version, and
    ``__changed`` says whether its own dates or flag were corrected."""
    start, end = start_of("effective_from"), lenient_date(F.col("effective_to").cast("string"))
    end = F.when(end >= start, end).otherwise(F.lit(OPEN_END_DATE))
    others = [c for c in rows.columns if c not in (key, name, "version_number")]
    # Smallest first; the other columns only settle ties between rows that differ in nothing else.
    order = F.struct(-F.col("version_number"), -F.unix_date(end), name, *[F.struct(F.col(c).isNull(), c) for c in others])
    versions = (rows.groupBy(key, start.alias("__start"))
                .agg(F.min_by(F.struct(*rows.columns, end.alias("__end")), order).alias("v"), (F.count(F.lit(1)) - 1).alias("__copies")))
    following = F.lead("__start").over(Window.partitionBy(key).orderBy("__start"))
    versions = versions.withColumn("__until", F.coalesce(F.date_sub(following, 1), "v.__end"))
    repaired = {"effective_from": F.col("__start"), "effective_to": F.col("__until"), "is_current": (F.col("__until") == F.lit(OPEN_END_DATE)).cast("int")}
    corrected = F.lit(False)
    for c, value in repaired.items():
        corrected = corrected | changed(value.cast("string"), F.col(f"v.{c}").cast("string"))
    return versions.select(*[repaired.get(c, F.col(f"v.{c}")).alias(c) for c in rows.columns], "__copies", corrected.alias("__changed"))


def repair_dimensions(spark: SparkSession, dimensions: Mapping[str, DataFrame], prefix: str) -> DataFrame:
    """Write each dimension repaired to the table ``<prefix>_<dimension>``, and its rows without a readable
    start to ``<prefix>_<dimension>_quarantine``.

    Returns the table ``<prefix>_repair_counts``: for each dimension the rows quarantined, dropped for
    another version of the same start, and changed. They are counted while the tables are written."""
    counts = []
    for dimension, raw in dimensions.items():
        readable = start_of("effective_from").isNotNull()
        aside, quarantined = count_during_write(raw.where(~readable), {"rows": F.lit(True)})
        replace_table(aside, f"{prefix}_{dimension}_quarantine")

        versions = repaired_versions(raw.where(readable), raw.columns[0], DIMENSIONS[dimension])
        seen = Observation()
        versions = versions.observe(seen, F.count_if("__changed").alias("changed"), F.coalesce(F.sum("__copies"), F.lit(0)).alias("dropped"))
        replace_table(versions.drop("__copies", "__changed"), f"{prefix}_{dimension}")
        found = {"quarantined": quarantined.get.get("rows", 0), **seen.get}
        counts += [(dimension, fault, found.get(fault, 0)) for fault in FAULTS]
    replace_table(spark.createDataFrame(counts, COUNTS_SCHEMA).coalesce(1), f"{prefix}_repair_counts")
    return spark.table(f"{prefix}_repair_counts")


def dimension_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the six dimensions; the common columns of the repaired tables."""
    prefix = "repaired_" + new_work_dir(spark, "dimensions").rsplit("-", 1)[-1]
    repair_dimensions(spark, read_tables(spark, folder, DIMENSIONS), prefix)
    return common_columns(spark, prefix).select("dimension", "key_id", "version_number", "name", "effective_from", "effective_to", "is_current")
