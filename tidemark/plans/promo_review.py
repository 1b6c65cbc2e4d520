"""Reviews of promotions over the sales fact: did they sell more, and does the mart account for
every sale?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import epoch_utc_date, exact_ratio, inclusive_days, lenient_date
from tidemark.operators.aggregates import distinct_on
from tidemark.sources.parquet import materialize, read_table

# --------------------------------------------------------------------------- uplift


def promotion_periods(promotions: DataFrame) -> DataFrame:
    """One row per current promotion with its first and last day. Promotions whose days cannot be
    read, or that end before they start, are left out."""
    dated = promotions.where("is_current = 1").select(
        "promo_id", "promo_name", "version_number", lenient_date("start_date").alias("start_date"), lenient_date("end_date").alias("end_date"))
    best = distinct_on(dated, ["promo_id"], [F.col("version_number").desc_nulls_last(), F.col("promo_name").asc_nulls_last(),
                                             F.col("start_date").asc_nulls_last(), F.col("end_date").asc_nulls_last()])
    return best.where("start_date <= end_date").select("promo_id", "start_date", "end_date")


def promo_uplift(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per promotion, the quantity of its products during the promotion against the equally long
    period before it.

    A promotion's products are those sold under it on its days; all their sales count, with or
    without the promotion. Sales are summed per product and day before they meet the promotions,
    so a product that sells everywhere joins with a few hundred rows, not with its sales.
    """
    periods = promotion_periods(promotions)
    sales = sales.where(F.col("product_id").isNotNull()).withColumn("sale_date", epoch_utc_date("sale_time"))
    daily = sales.groupBy("product_id", "sale_date").agg(F.sum("quantity").alias("quantity"))
    products = (sales.where(F.col("promo_id").isNotNull()).select("promo_id", "product_id", "sale_date").distinct()
                .join(periods, "promo_id").where("sale_date BETWEEN start_date AND end_date")
                .select("promo_id", "product_id", "start_date", "end_date").distinct())

    before = F.date_sub("start_date", inclusive_days("start_date", "end_date"))
    during = F.col("sale_date") >= F.col("start_date")
    sold = (products.join(daily, "product_id").where(F.col("sale_date").between(before, F.col("end_date")))
            .groupBy("promo_id").agg(
                F.count_distinct("product_id").alias("products"), F.sum(F.when(during, F.col("quantity"))).alias("promo_quantity"),
                F.sum(F.when(~during, F.col("quantity"))).alias("baseline_quantity")))
    rows = periods.join(sold, "promo_id", "left").fillna(0, ["products", "promo_quantity", "baseline_quantity"])
    return rows.select("promo_id", "start_date", "end_date", "products", "promo_quantity", "baseline_quantity",
                       exact_ratio("promo_quantity", "baseline_quantity", 4, 25).alias("uplift_ratio"))


def promo_uplift_query(spark: SparkSession, folder: str) -> DataFrame:
    return promo_uplift(read_table(spark, folder, "retail_sales"), read_table(spark, folder, "promotions"))


# --------------------------------------------------------------------------- reconciliation

OUTCOMES = ("no_promotion", "unknown_promotion", "no_current_promotion", "in_mart")
COUNTED_AGAIN = "counted_again"


def repeated_current_rows(dimension: DataFrame, key: str) -> DataFrame:
    """Keys with several current rows, and how many. Stored, so that the planner knows the size of
    this usually tiny table: it is broadcast only where it is small, and the sales stay in place."""
    counts = dimension.where("is_current = 1").groupBy(key).agg(F.count(F.lit(1)).alias(f"{key}_rows"))
    return materialize(counts.where(f"{key}_rows > 1"), "repeated_keys")


def mart_reconciliation(sales: DataFrame, promotions: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Account for every sale: why the promotion mart leaves it out, or how often it counts it.

    ``dimensions`` maps a sale's keys to the dimensions that the mart joins. Each current row of a key
    counts the sale once more. One pass over the sales; always one row per outcome.
    """
    known = materialize(promotions.groupBy("promo_id").agg(F.max(F.coalesce(F.col("is_current") == 1, F.lit(False))).alias("is_promoted")),
                        "promotion_keys")
    rows = sales.select("promo_id", "quantity", *dimensions).join(known, "promo_id", "left")
    for key, dimension in dimensions.items():
        rows = rows.join(repeated_current_rows(dimension, key), key, "left")
    combinations = F.lit(1).cast("bigint")
    for key in dimensions:
        combinations = combinations * F.coalesce(f"{key}_rows", F.lit(1))
    outcome = (F.when(F.col("promo_id").isNull(), OUTCOMES[0]).when(F.col("is_promoted").isNull(), OUTCOMES[1])
               .when(~F.col("is_promoted"), OUTCOMES[2]).otherwise(OUTCOMES[3]))
    rows = rows.select(outcome.alias("outcome"), "quantity", (combinations - 1).alias("again"))

    def totals(name: str, condition: Column, times: Column) -> list[Column]:
        return [F.sum(F.when(condition, times)).alias(f"{name}_rows"), F.sum(F.when(condition, F.col("quantity") * times)).alias(f"{name}_quantity")]

    in_mart = F.col("outcome") == OUTCOMES[3]
    sums = [c for name in OUTCOMES for c in totals(name, F.col("outcome") == name, F.lit(1).cast("bigint"))]
    sums += totals(COUNTED_AGAIN, in_mart, F.col("again"))
    report = F.array(*[F.struct(F.lit(name).alias("outcome"), F.coalesce(f"{name}_rows", F.lit(0)).cast("bigint").alias("sales_rows"),
                                F.coalesce(f"{name}_quantity", F.lit(0)).cast("bigint").alias("quantity"))
                       for name in (*OUTCOMES, COUNTED_AGAIN)])
    return rows.agg(*sums).select(F.inline(report))


def promo_mart_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    keys = {"product_id": "products", "store_id": "stores", "customer_id": "shoppers"}
    return mart_reconciliation(read_table(spark, folder, "retail_sales"), read_table(spark, folder, "promotions"),
                               {key: read_table(spark, folder, table) for key, table in keys.items()})
