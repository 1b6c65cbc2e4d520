"""Promotion mart: each query against its reference SQL, on the small and the odd table sets."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import SMALL_SETS, data_dir
from tests.oracle import assert_matches, rows_of
from tidemark.plans import mart, mart_sql

CASES = [
    (mart.current_promotions_query, mart_sql.CURRENT_PROMOTIONS_SQL),
    (mart.current_products_query, mart_sql.CURRENT_PRODUCTS_SQL),
    (mart.current_shoppers_query, mart_sql.CURRENT_SHOPPERS_SQL),
    (mart.category_hierarchy_query, mart_sql.CATEGORY_HIERARCHY_SQL),
    (mart.promo_sales_extended_query, mart_sql.PROMO_SALES_EXTENDED_SQL),
    (mart.promo_totals_query, mart_sql.PROMO_TOTALS_SQL),
    (mart.promo_daily_averages_query, mart_sql.PROMO_DAILY_AVERAGES_SQL),
    (mart.promo_shares_by_category_query, mart_sql.PROMO_SHARES_BY_CATEGORY_SQL),
    (mart.promo_shares_by_region_query, mart_sql.PROMO_SHARES_BY_REGION_SQL),
    (mart.promo_shares_by_loyalty_query, mart_sql.PROMO_SHARES_BY_LOYALTY_SQL),
    (mart.promo_grid_query, mart_sql.PROMO_GRID_SQL),
    (mart.promo_summary_query, mart_sql.PROMO_SUMMARY_SQL),
    (mart.top_promotions_by_revenue_query, mart_sql.TOP_PROMOTIONS_BY_REVENUE_SQL),
    (mart.dimension_key_violations_query, mart_sql.DIMENSION_KEY_VIOLATIONS_SQL),
    (mart.sales_distinct_rows_query, mart_sql.SALES_DISTINCT_ROWS_SQL),
    (mart.sales_quality_counts_query, mart_sql.SALES_QUALITY_COUNTS_SQL),
    (mart.daily_region_sales_query, mart_sql.DAILY_REGION_SALES_SQL),
    (mart.promo_grid_breakdowns_query, mart_sql.PROMO_GRID_BREAKDOWNS_SQL),
    (mart.promo_mart_backfill_query, mart_sql.PROMO_MART_BACKFILL_SQL),
    (mart.sales_versions_at_sale_date_query, mart_sql.SALES_VERSIONS_AT_SALE_DATE_SQL),
]


@pytest.mark.parametrize("tables", SMALL_SETS)
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference(spark, duck, tables, query, sql):
    folder = data_dir(tables)
    assert_matches(query(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("tables", SMALL_SETS)
def test_daily_load_matches_reference_and_is_unique(spark, duck, tables):
    folder = data_dir(tables)
    df = mart.promo_mart_daily_load_query(spark, folder)
    assert df.columns == mart.MART_COLUMNS
    assert df.select("analysis_id").distinct().count() == df.count()
    assert df.select(*mart.GRAIN).distinct().count() == df.count()
    got = df.drop("analysis_id", "calculation_date", "etl_version")
    assert_matches(got, duck(folder), mart_sql.PROMO_MART_ROWS_SQL)
    assert {r[0] for r in df.select("calculation_date").distinct().collect()} == {dt.date(2025, 1, 15)}


def test_day_reload_keeps_each_day_once(spark):
    folder = data_dir("sf0.001")
    df = mart.promo_mart_day_reload_query(spark, folder)
    days = {r[0]: r[1] for r in df.groupBy("calculation_date").count().collect()}
    assert set(days) == {dt.date(2025, 1, 14), dt.date(2025, 1, 15)}
    assert days[dt.date(2025, 1, 14)] == days[dt.date(2025, 1, 15)]
    one = df.where("calculation_date = DATE'2025-01-15'").drop("calculation_date")
    other = df.where("calculation_date = DATE'2025-01-14'").drop("calculation_date")
    assert sorted(rows_of(one), key=repr) == sorted(rows_of(other), key=repr)


def test_reload_with_empty_result_empties_the_day(spark, tmp_path):
    from tidemark.sources.catalog import create_table, replace_partition

    table = "reload_probe"
    base = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 2))], "v int, d date")
    create_table(spark, table, base.schema, location=str(tmp_path / "t"), partitioned_by=["d"])
    replace_partition(spark, base.where("d = DATE'2025-01-01'").drop("d"), table, "d", dt.date(2025, 1, 1))
    replace_partition(spark, base.where("d = DATE'2025-01-02'").drop("d"), table, "d", dt.date(2025, 1, 2))
    replace_partition(spark, base.where("false").drop("d"), table, "d", dt.date(2025, 1, 2))
    assert rows_of(spark.table(table)) == [(1, dt.date(2025, 1, 1))]
    spark.sql(f"DROP TABLE {table}")


def test_golden_promotion_case(spark):
    """Two sales of one promotion, one promotion without sales, four current customers."""
    from pyspark.sql import functions as F

    promos = spark.createDataFrame(
        [(1, "P1", "10.00", "2024-01-01", "2024-01-10", None, None, 1, 1),
         (2, "P2", "5.00", "2024-02-01", "2024-02-02", None, None, 1, 1)],
        "promo_id bigint, promo_name string, discount_percent string, start_date string, end_date string, "
        "effective_from string, effective_to string, is_current int, version_number int")
    products = spark.createDataFrame(
        [(1, "a", 1, "10.00", None, None, None, 1, 1), (2, "b", 2, "3.35", None, None, None, 1, 1)],
        "product_id bigint, product_name string, category_id bigint, price string, brand_id bigint, "
        "effective_from string, effective_to string, is_current int, version_number int")
    categories = spark.createDataFrame(
        [(1, "c1", 1, None, None, 1, 1), (2, "c2", 1, None, None, 1, 1)],
        "category_id bigint, category_name string, department_id bigint, effective_from string, "
        "effective_to string, is_current int, version_number int")
    departments = spark.createDataFrame([(1, "d1", None, None, 1, 1)],
                                        "department_id bigint, department_name string, effective_from string, "
                                        "effective_to string, is_current int, version_number int")
    stores = spark.createDataFrame(
        [(1, "s1", "x", "North", None, None, 1, 1), (2, "s2", "y", "South", None, None, 1, 1)],
        "store_id bigint, store_name string, city string, region string, effective_from string, "
        "effective_to string, is_current int, version_number int")
    shoppers = spark.createDataFrame(
        [(i, f"n{i}", "2020-01-01", i, None, None, None, 1, 1) for i in (1, 2, 3, 4)],
        "customer_id bigint, customer_name string, registration_date string, loyalty_level smallint, "
        "phone_number string, effective_from string, effective_to string, is_current int, version_number int")
    day = 1704067200
    sales = spark.createDataFrame(
        [(1, 1, 1, 1, day, 2, 1), (2, 2, 2, 2, day + 86400, 1, 1)],
        "sale_id bigint, product_id bigint, store_id bigint, customer_id bigint, sale_time bigint, "
        "quantity int, promo_id bigint")
    star = mart.Star(sales, promos, products, categories, departments, stores, shoppers)
    rows = mart.mart_rows(star, dt.date(2025, 1, 15), 1)
    assert rows.count() == 9
    p1 = rows.where("promo_id = 1").select(
        "promo_duration_days", "total_sales_quantity", "total_revenue", "avg_daily_sales", "avg_daily_revenue",
        "unique_customers_count", "conversion_rate", "effectiveness_ratio", "revenue_per_day").distinct().collect()
    assert len(p1) == 1
    from decimal import Decimal as D
    assert tuple(p1[0]) == (10, 3, D("21.02"), D("1.5000"), D("10.5100"), 2, D("0.5000"), D("0.9002"), D("2.1020"))
    groups = rows.where("promo_id = 1").groupBy("category_id", "group_sales_quantity", "group_revenue",
                                                 "group_sales_ratio").count().collect()
    assert sorted(tuple(g) for g in groups) == [(1, 2, D("18.00"), D("0.6667"), 4), (2, 1, D("3.02"), D("0.3333"), 4)]
    empty = rows.where("promo_id = 2").collect()
    assert len(empty) == 1 and empty[0]["total_revenue"] is None and empty[0]["category_id"] is None
    assert rows.where(F.col("analysis_id").isNull()).count() == 0


def test_approximate_distinct_counts_within_five_percent(spark):
    folder = data_dir("sf0.01")
    approx = {r[0]: r[1:] for r in mart.promo_unique_counts_approx_query(spark, folder).collect()}
    exact = {r[0]: r[1:] for r in mart.promo_totals_query(spark, folder).select(
        "promo_id", "unique_customers_count", "unique_products_count", "unique_stores_count").collect()}
    assert set(approx) == set(exact)
    for promo, counts in exact.items():
        for est, true in zip(approx[promo], counts):
            assert (true == 0 and est == 0) or abs(est - true) <= 0.05 * true


def test_violating_keys_listed_per_check(spark):
    from tidemark.operators.dimensions import violating_keys

    # Made-up versions: key 1 has two current rows, key 2 none, key 3 one version delivered twice.
    dim = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (2, 1, 0), (3, 1, 1), (3, 1, 1)],
                                "k bigint, version_number int, is_current int")
    assert sorted(r[0] for r in violating_keys(dim, "k", "keys_with_several_current").collect()) == [1, 3]
    assert [r[0] for r in violating_keys(dim, "k", "keys_without_current").collect()] == [2]
    assert [tuple(r) for r in violating_keys(dim, "k", "repeated_versions").collect()] == [(3, 1)]


def test_load_joins_the_sales_once_and_leaves_no_work_tables(spark, tmp_path, monkeypatch):
    import os

    from tidemark.session import work_root

    joined = []
    extend = mart.extend_sales
    monkeypatch.setattr(mart, "extend_sales", lambda star, **more: joined.append(1) or extend(star, **more))
    work = os.path.join(work_root(spark).removeprefix("file:"), "tidemark")
    folders = lambda: {f for f in os.listdir(work) if f.startswith("mart_")} if os.path.isdir(work) else set()
    before = folders()
    star = mart.read_star(spark, data_dir("sf0.001"))
    mart.load_mart_day(spark, star, "mart_probe", str(tmp_path / "mart"), dt.date(2025, 1, 15), 1)
    assert len(joined) == 1 and folders() == before
    spark.sql("DROP TABLE mart_probe")


def test_backfill_with_repeated_keys_publishes_nothing(spark, tmp_path, monkeypatch):
    # A key that is unique on the first day of the range only.
    from pyspark.sql import functions as F

    key = mart.grain_key
    monkeypatch.setattr(mart, "grain_key", lambda cols: F.when(F.col("calculation_date") == dt.date(2025, 1, 1), key(cols)).otherwise(F.lit(7)))
    with pytest.raises(ValueError, match="not unique"):
        mart.load_mart_range(spark, mart.read_star(spark, data_dir("sf0.001")), "mart_clash", str(tmp_path / "mart"),
                             dt.date(2025, 1, 1), dt.date(2025, 1, 2), 1)
    assert not spark.catalog.tableExists("mart_clash")
