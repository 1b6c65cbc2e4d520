"""Daily shopper mart: what each current shopper bought, what it earned, and when they last bought.

Products and promotions are reduced to one row per key before the join, so no sale is counted
twice. The sales are summed per shopper and category first and per shopper after, both with partial
sums before the shuffle, so a shopper with very many sales does not slow one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import discounted_revenue, epoch_utc_date, from_cents, line_amount, strip_spaces, to_cents
from tidemark.operators.aggregates import distinct_on
from tidemark.session import new_work_dir
from tidemark.sources.catalog import create_table, replace_partition
from tidemark.sources.parquet import materialize, read_tables, temporary_tables

TABLES = ("retail_sales", "shoppers", "products", "promotions")
DAY = "calculation_date"


def _current(dimension: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One current row per key: the highest version, then the smallest attributes in order, NULLs last."""
    order = [F.col("version_number").desc_nulls_last(), *[F.col(a).asc_nulls_last() for a in attributes]]
    return distinct_on(dimension.where("is_current = 1"), [key], order).select(key, *attributes)


def shopper_sales(sales: DataFrame, products: DataFrame, promotions: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per customer with sales up to ``as_of``: their number, quantities, revenue, dates and top category.

    Revenue is rounded to cents per sale, before and after the discount. A sale without a price, a
    quantity or its promotion's discount earns nothing; without a current promotion nothing is taken off.
    """
    items = _current(products.withColumn("price", strip_spaces("price").try_cast("decimal(10,2)")), "product_id", ["category_id", "price"])
    offers = _current(promotions.withColumn("discount_percent", strip_spaces("discount_percent").try_cast("decimal(5,2)")),
                      "promo_id", ["promo_name", "discount_percent"]).withColumn("promoted", F.lit(True))
    rows = (sales.where(F.col("customer_id").isNotNull()).withColumn("sale_date", epoch_utc_date("sale_time")).where(F.col("sale_date") <= F.lit(as_of))
            .join(items, "product_id", "left").join(offers, "promo_id", "left"))
    discount = F.when(F.col("promoted"), F.col("discount_percent")).otherwise(F.lit(0).cast("decimal(5,2)"))
    revenue = discounted_revenue(line_amount("price", "quantity", precision=25), discount, precision=25)

    per_category = rows.groupBy("customer_id", "category_id").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("q"),
        F.sum(F.when(F.col("promoted"), F.col("quantity"))).alias("pq"), F.sum(to_cents(revenue)).alias("cents"),
        F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    top = F.max(F.when(F.col("category_id").isNotNull(), F.struct("q", (-F.col("category_id")).alias("smallest"))))
    return per_category.groupBy("customer_id").agg(
        F.sum("n").alias("sales_rows"), F.sum("q").alias("quantity"), F.sum("pq").alias("promo_quantity"), F.sum("cents").alias("cents"),
        F.min("first").alias("first_sale_date"), F.max("last").alias("last_sale_date"), (-top["smallest"]).alias("top_category_id"))


def shopper_mart(tables: dict[str, DataFrame], as_of: _dt.date) -> DataFrame:
    """The mart rows of one day, one per current shopper, also those without sales."""
    shoppers = tables["shoppers"].where("is_current = 1").select("customer_id").distinct()
    bought = shopper_sales(tables["retail_sales"], tables["products"], tables["promotions"], as_of)
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return shoppers.join(bought, "customer_id", "left").select(
        "customer_id", number("sales_rows"), number("quantity"), number("promo_quantity"),
        from_cents(F.coalesce("cents", F.lit(0)), precision=25).alias("revenue"), "first_sale_date", "last_sale_date",
        F.datediff(F.lit(as_of), "last_sale_date").alias("days_since_last_sale"), "top_category_id")


def load_shopper_day(spark: SparkSession, tables: dict[str, DataFrame], table: str, location: str, as_of: _dt.date) -> None:
    """Load the day ``as_of`` into the mart table: that day is replaced, others stay as they are.

    The table (Parquet, partitioned by day, at ``location``) is created on first use. The rows are
    stored and checked to hold each shopper once before anything is published."""
    with temporary_tables(spark):
        rows = materialize(shopper_mart(tables, as_of), "shopper_mart")
        found = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("shoppers")).first()
        if found["rows"] != found["shoppers"]:
            raise ValueError(f"{found['rows']} rows for {found['shoppers']} shoppers on {as_of}; nothing published")
        create_table(spark, table, rows.withColumn(DAY, F.lit(as_of)).schema, location=location, partitioned_by=[DAY],
                     comments={"promo_quantity": "quantity sold under a current promotion"})
        replace_partition(spark, rows, table, DAY, as_of)


def shopper_mart_daily_load(spark: SparkSession, folder: str, as_of: _dt.date = _dt.date(2025, 1, 15)) -> DataFrame:
    """Load one day into a fresh table; return that day."""
    location = new_work_dir(spark, "shopper_mart")
    table = "shopper_mart_" + location.rsplit("-", 1)[-1]
    load_shopper_day(spark, read_tables(spark, folder, TABLES), table, location, as_of)
    day = spark.table(table).where(F.col(DAY) == F.lit(as_of))
    return day.select(DAY, *[c for c in day.columns if c != DAY])
