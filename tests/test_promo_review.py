"""Promotion reviews against reference SQL, and on made-up sales with known figures."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import SMALL_SETS, data_dir
from tests.oracle import assert_matches, rows_of
from tidemark.plans import mart, promo_review
from tidemark.plans.promo_review_sql import PROMO_MART_RECONCILIATION_SQL, PROMO_UPLIFT_SQL

SALES = "promo_id long, product_id long, store_id long, customer_id long, sale_time long, quantity int"


def day(month: int, number: int) -> int:
    return int(dt.datetime(2024, month, number, 23, 59, tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize("tables", SMALL_SETS)
@pytest.mark.parametrize("query,sql", [(promo_review.promo_uplift_query, PROMO_UPLIFT_SQL),
                                       (promo_review.promo_mart_reconciliation_query, PROMO_MART_RECONCILIATION_SQL)])
def test_query_matches_reference(spark, duck, tables, query, sql):
    folder = data_dir(tables)
    assert_matches(query(spark, folder), duck(folder), sql)


def test_uplift_compares_equally_long_periods(spark):
    promotions = spark.createDataFrame(
        [(1, "spring", "2024-03-10", "2024-03-11", 1, 1), (1, "old", "2024-01-01", "2024-01-31", 0, 2),
         (2, "no sales", "2024-03-10", "2024-03-10", 1, 1), (3, "reversed", "2024-03-10", "2024-03-09", 1, 1), (4, "no date", "2024-02-30", "2024-03-09", 1, 1)],
        "promo_id long, promo_name string, start_date string, end_date string, is_current int, version_number int")
    sales = spark.createDataFrame([
        (1, 5, 1, 1, day(3, 10), 2), (None, 5, 1, 1, day(3, 11), 3), (None, 5, 1, 1, day(3, 9), 4), (None, 5, 1, 1, day(3, 8), -1),
        (None, 5, 1, 1, day(3, 7), 50), (None, 5, 1, 1, day(3, 12), 50), (1, 6, 1, 1, day(3, 12), 9), (None, 7, 1, 1, day(3, 10), 9),
        (1, None, 1, 1, day(3, 10), 9), (1, 8, 1, 1, day(3, 10), None)], SALES)
    d = lambda n: dt.date(2024, 3, n)
    assert sorted(rows_of(promo_review.promo_uplift(sales, promotions))) == [
        (1, d(10), d(11), 2, 5, 3, Decimal("1.6667")), (2, d(10), d(10), 0, 0, 0, None)]


def test_reconciliation_adds_up_to_the_sales_and_to_the_mart(spark):
    folder = data_dir("odd")
    report = {outcome: (n, quantity) for outcome, n, quantity in rows_of(promo_review.promo_mart_reconciliation_query(spark, folder))}
    sales = mart.read_star(spark, folder).sales
    fact = sales.selectExpr("count(*)", "sum(quantity)").first()
    assert tuple(map(sum, zip(*[report[o] for o in promo_review.OUTCOMES]))) == tuple(fact)
    in_mart = mart.promo_totals_query(spark, folder).selectExpr("sum(total_sales_quantity)").first()[0]
    assert report["in_mart"][1] + report["counted_again"][1] == in_mart


def test_reconciliation_of_no_sales_has_every_outcome(spark):
    star = mart.read_star(spark, data_dir("odd"))
    empty = promo_review.mart_reconciliation(spark.createDataFrame([], SALES), star.promotions, {"product_id": star.products})
    assert sorted(rows_of(empty)) == sorted((o, 0, 0) for o in (*promo_review.OUTCOMES, promo_review.COUNTED_AGAIN))
