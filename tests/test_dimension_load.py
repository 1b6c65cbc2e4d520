"""The typed dimension tables against reference SQL, and the counts of what the load changed."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import SMALL_SETS, data_dir
from tests.oracle import assert_matches, rows_of
from tidemark.plans.dimension_load import DIMENSIONS, dimension_tables_load, load_dimensions
from tidemark.plans.dimension_load_sql import DIMENSION_TABLES_LOAD_SQL
from tidemark.sources.parquet import read_tables


@pytest.mark.parametrize("tables", SMALL_SETS)
def test_common_columns_match_reference(spark, duck, tables):
    folder = data_dir(tables)
    assert_matches(dimension_tables_load(spark, folder), duck(folder), DIMENSION_TABLES_LOAD_SQL)


def test_columns_are_typed_and_losses_counted(spark):
    # Made-up stores and promotions with overlong text and dates that do not exist.
    stores = spark.createDataFrame([(1, "ё" * 130, "c" * 128, None, "2024-02-30", None, 1, 1), (2, "s", None, "r" * 200, None, "soon", 0, 2)],
                                   "store_id long, store_name string, city string, region string, effective_from string, effective_to string, is_current int, version_number int")
    promotions = spark.createDataFrame([(7, "p", " 12.50 ", "2024-01-01", "never"), (8, "p", "a lot", None, "2024-01-05"), (9, "p", "1234.5", None, None)],
                                       "promo_id long, promo_name string, discount_percent string, start_date string, end_date string")
    counts = {r[:3]: r[3] for r in rows_of(load_dimensions(spark, {"stores": stores, "promotions": promotions}, "load_test"))}
    assert {k: n for k, n in counts.items() if n} == {
        ("stores", "store_name", "cut"): 1, ("stores", "region", "cut"): 1, ("stores", "effective_from", "unreadable"): 1,
        ("stores", "effective_to", "unreadable"): 1, ("promotions", "discount_percent", "unreadable"): 2, ("promotions", "end_date", "unreadable"): 1}
    assert sorted(rows_of(spark.table("load_test_stores"))) == [
        (1, "ё" * 128, "c" * 128, None, None, dt.date(9999, 12, 31), 1, 1), (2, "s", None, "r" * 128, dt.date(1900, 1, 1), None, 0, 2)]
    assert sorted(rows_of(spark.table("load_test_promotions"))) == [
        (7, "p", Decimal("12.5"), dt.date(2024, 1, 1), None), (8, "p", None, None, dt.date(2024, 1, 5)), (9, "p", None, None, None)]


def test_every_column_and_version_is_loaded(spark):
    raw = read_tables(spark, data_dir("odd"), DIMENSIONS)
    # A second load replaces the first.
    for _ in range(2):
        load_dimensions(spark, raw, "load_again")
    for name, df in raw.items():
        table = spark.table(f"load_again_{name}")
        assert table.columns == df.columns and table.count() == df.count()
    assert dict(spark.table("load_again_products").dtypes)["price"] == "decimal(10,2)"
    assert dict(spark.table("load_again_shoppers").dtypes)["registration_date"] == "date"
