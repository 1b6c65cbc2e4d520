"""The shopper mart against reference SQL, its rounding and choices on made-up sales, and reloads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import SMALL_SETS, data_dir
from tests.oracle import assert_matches, rows_of
from tidemark.plans.shopper_mart import load_shopper_day, shopper_mart, shopper_mart_daily_load
from tidemark.plans.shopper_mart_sql import SHOPPER_MART_SQL


@pytest.mark.parametrize("tables", SMALL_SETS)
def test_day_matches_reference(spark, duck, tables):
    folder = data_dir(tables)
    assert_matches(shopper_mart_daily_load(spark, folder), duck(folder), SHOPPER_MART_SQL)


def made_up_tables(spark) -> dict:
    day = lambda n: int(dt.datetime(2024, 5, n, 12, tzinfo=dt.timezone.utc).timestamp())
    return {
        "shoppers": spark.createDataFrame([(1, 1), (1, 1), (2, 1), (3, 0)], "customer_id long, is_current int"),
        "products": spark.createDataFrame([(1, 10, "3.35", 1, 1), (1, 99, "9.99", 1, 0), (2, 20, None, 1, 1), (3, 5, "1.00", 1, 1), (3, 4, "2.00", 1, 1)],
                                          "product_id long, category_id long, price string, version_number int, is_current int"),
        "promotions": spark.createDataFrame([(1, "a", "50.00", 1, 1), (2, "b", None, 1, 1), (3, "c", "50.00", 1, 0)],
                                            "promo_id long, promo_name string, discount_percent string, version_number int, is_current int"),
        "retail_sales": spark.createDataFrame(
            [(1, 1, 1, day(1), 1), (1, 1, 3, day(2), 1), (1, 1, 2, day(3), 1), (1, 2, None, day(4), 1), (1, 3, None, day(4), 2), (1, 1, None, day(5), None),
             (1, 1, None, day(20), 7), (3, 1, None, day(1), 1), (None, 1, None, day(1), 1)],
            "customer_id long, product_id long, promo_id long, sale_time long, quantity int")}


def test_rounding_discounts_and_top_category(spark):
    d = lambda n: dt.date(2024, 5, n)
    # 3.35 at half price is 1.68; a promotion out of date takes nothing off; an unknown discount earns nothing.
    assert sorted(rows_of(shopper_mart(made_up_tables(spark), d(10)))) == [
        (1, 6, 6, 2, Decimal("9.03"), d(1), d(5), 5, 10), (2, 0, 0, 0, Decimal(0), None, None, None, None)]


def test_reload_replaces_its_day_only(spark, tmp_path):
    tables = made_up_tables(spark)
    for day in (10, 25, 25):
        load_shopper_day(spark, tables, "shopper_probe", str(tmp_path / "mart"), dt.date(2024, 5, day))
    rows = rows_of(spark.table("shopper_probe").select("calculation_date", "customer_id", "sales_rows"))
    assert sorted(rows) == [(dt.date(2024, 5, d), c, n) for d, c, n in ((10, 1, 6), (10, 2, 0), (25, 1, 7), (25, 2, 0))]
    spark.sql("DROP TABLE shopper_probe")
