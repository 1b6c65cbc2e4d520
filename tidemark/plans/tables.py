"""Catalog table jobs: a managed text table filled by position, an external text table over
existing files, text-to-Parquet conversion, and adding Parquet files to a table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import catalog
from tidemark.sources.parquet import read_table

# Column comments of the store dimension, as shown by DESCRIBE.
STORE_COMMENTS = {
    "store_id": "store key",
    "store_name": "store name",
    "city": "city (NULL for the online store)",
    "region": "sales region",
    "effective_from": "version valid from (yyyy-MM-dd)",
    "effective_to": "version valid to (yyyy-MM-dd)",
    "is_current": "1 for the current version",
    "version_number": "version of the store row",
}


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def text_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Create a managed tab-delimited text table shaped like the stores table (with column
    comments), insert the current rows and then the rest by position, and scan it."""
    stores = read_table(spark, folder, "stores")
    name = _name("stores_text")
    catalog.create_table(spark, name, stores.schema, fmt="text", comments=STORE_COMMENTS)
    current = F.coalesce(F.col("is_current") == 1, F.lit(False))
    catalog.append_table(stores.where(current), name)
    catalog.append_table(stores.where(~current), name)
    return spark.table(name)


def external_text_table(spark: SparkSession, name: str, schema, location: str,
                        comments: dict[str, str] | None = None) -> DataFrame:
    """Declare an external tab-delimited table over existing files and scan it. Dropping it
    later keeps the files; no copy of the data is made."""
    catalog.create_table(spark, name, schema, fmt="text", location=location, comments=comments)
    return spark.table(name)


def text_to_parquet(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert a text table into a managed Parquet table with the same columns, types and
    comments by inserting a select of all its rows; the source is left unchanged."""
    src = spark.table(source)
    info = spark.sql(f"DESCRIBE TABLE {source}").collect()
    comments = {r["col_name"]: r["comment"] for r in info if r["comment"] and not r["col_name"].startswith("#")}
    catalog.create_table(spark, target, src.schema, fmt="parquet", comments=comments)
    spark.sql(f"INSERT INTO {target} SELECT * FROM {source}")
    return spark.table(target)


def new_table_name(prefix: str) -> str:
    return _name(prefix)


# Reference SQL: a round trip through a text table gives back exactly the stores rows.
STORES_ROWS_SQL = "SELECT * FROM stores"
