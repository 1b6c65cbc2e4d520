"""Load all versions of the dimensions into typed warehouse tables with bounded text.

The source delivers numbers and dates as text of any length. Each dimension becomes a catalog
table with all its columns: money and percentages as decimals, dates as dates, names and places
cut to the length that the warehouse allows. A missing validity bound is open and gets the date
that stands for it; text that is no date stays NULL, so bad data never looks open. Values that were
cut or could not be read are counted while the tables are written.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import lenient_date, strip_spaces
from tidemark.functions.columns import OPEN_END_DATE, START_DATE
from tidemark.operators.conform import bounded_text
from tidemark.operators.quality import count_during_write
from tidemark.session import new_work_dir
from tidemark.sources.catalog import replace_table
from tidemark.sources.parquet import read_tables

# Each dimension with its name column; the first column of a dimension is its key.
DIMENSIONS = {"products": "product_name", "categories": "category_name", "departments": "department_name",
              "promotions": "promo_name", "stores": "store_name", "shoppers": "customer_name"}
TEXT_LENGTHS = {**dict.fromkeys(DIMENSIONS.values(), 128), "city": 128, "region": 128, "phone_number": 20}
DECIMALS = {"price": "decimal(10,2)", "discount_percent": "decimal(5,2)"}
# Dates, with what a missing one stands for.
DATES = {"start_date": None, "end_date": None, "registration_date": None, "effective_from": START_DATE, "effective_to": OPEN_END_DATE}
COUNTS_SCHEMA = "dimension string, column_name string, fault string, rows bigint"


@dataclass(frozen=True)
class TypedColumn:
    """A column as the warehouse holds it, and which rows lose something by it."""

    value: Column
    fault: str
    faulty: Column


def typed_column(name: str) -> TypedColumn | None:
    """How a raw column is typed; None if it stays as it is."""
    raw = F.col(name)
    if name in TEXT_LENGTHS:
        return TypedColumn(bounded_text(raw, TEXT_LENGTHS[name]), "cut", F.char_length(raw) > TEXT_LENGTHS[name])
    if name in DECIMALS:
        value = strip_spaces(raw).try_cast(DECIMALS[name])
        return TypedColumn(value, "unreadable", raw.isNotNull() & value.isNull())
    if name in DATES:
        value = lenient_date(raw)
        unreadable = raw.isNotNull() & value.isNull()
        if DATES[name]:
            value = F.when(raw.isNull(), F.lit(DATES[name])).otherwise(value)
        return TypedColumn(value, "unreadable", unreadable)
    return None


def load_dimensions(spark: SparkSession, dimensions: Mapping[str, DataFrame], prefix: str) -> DataFrame:
    """Write each dimension to the table ``<prefix>_<dimension>``, replacing an earlier load.

    Returns the table ``<prefix>_load_counts``: for each dimension and typed column the number of
    rows whose text was cut or could not be read."""
    counts = []
    for dimension, raw in dimensions.items():
        typed = {c: t for c in raw.columns if (t := typed_column(c))}
        counted, seen = count_during_write(raw, {c: t.faulty for c, t in typed.items()})
        replace_table(counted.select(*[typed[c].value.alias(c) if c in typed else F.col(c) for c in raw.columns]), f"{prefix}_{dimension}")
        counts += [(dimension, c, t.fault, seen.get.get(c, 0)) for c, t in typed.items()]
    replace_table(spark.createDataFrame(counts, COUNTS_SCHEMA).coalesce(1), f"{prefix}_load_counts")
    return spark.table(f"{prefix}_load_counts")


def common_columns(spark: SparkSession, prefix: str) -> DataFrame:
    """All versions of all loaded dimensions: key, name and validity."""
    out = None
    for dimension, name in DIMENSIONS.items():
        table = spark.table(f"{prefix}_{dimension}")
        part = table.select(F.lit(dimension).alias("dimension"), F.col(table.columns[0]).alias("key_id"), F.col(name).alias("name"),
                            "effective_from", "effective_to", "is_current", "version_number")
        out = part if out is None else out.unionByName(part)
    return out


def dimension_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six dimensions; their common columns, read from the tables."""
    prefix = "dim_" + new_work_dir(spark, "dimensions").rsplit("-", 1)[-1]
    load_dimensions(spark, read_tables(spark, folder, DIMENSIONS), prefix)
    return common_columns(spark, prefix)
