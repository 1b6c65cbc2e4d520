"""Promotion-effectiveness mart over the retail star schema.

The mart answers "what did each promotion earn, and what share of list price did it keep?"
per day of calculation, on a grid of the product categories, store regions and shopper
loyalty levels each promotion actually reached.

Plan shape: the promotion sales are enriched with the current dimension rows (the planner and
adaptive execution choose each join by measured sizes), then reduced by partial aggregation to a few rows per promotion before anything
is joined again. The grid is built from those aggregates, never from fact rows, so its cost
depends on the dimension cardinalities rather than on the sales volume.

Money stays in exact decimals and is rounded half away from zero where the business rule
rounds: per sale to cents, per ratio to four places (``exact_ratio``).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import (
    OPEN_END_DATE,
    START_DATE,
    discounted_revenue,
    epoch_utc_date,
    exact_ratio,
    fill_validity,
    from_cents,
    inclusive_days,
    lenient_date,
    line_amount,
    to_cents,
)
from tidemark.operators.aggregates import distinct_on
from tidemark.sources.parquet import read_table

STAR_TABLES = ("retail_sales", "promotions", "products", "categories", "departments", "stores", "shoppers")


@dataclass(frozen=True)
class Star:
    """Raw star-schema inputs: the sales fact and six versioned dimensions."""

    sales: DataFrame
    promotions: DataFrame
    products: DataFrame
    categories: DataFrame
    departments: DataFrame
    stores: DataFrame
    shoppers: DataFrame


def read_star(spark: SparkSession, folder: str) -> Star:
    t = {n: read_table(spark, folder, n) for n in STAR_TABLES}
    return Star(t["retail_sales"], t["promotions"], t["products"], t["categories"],
                t["departments"], t["stores"], t["shoppers"])


# --------------------------------------------------------------------------- dimensions

def _current(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_current") == 1)


def _validity() -> list[Column]:
    return [fill_validity("effective_from", open_end=False).alias("effective_from"),
            fill_validity("effective_to", open_end=True).alias("effective_to"),
            F.col("is_current"), F.col("version_number")]


def current_promotions(promotions: DataFrame) -> DataFrame:
    """Typed current promotion rows with validity filled and inclusive duration in days."""
    return (_current(promotions)
            .select("promo_id", "promo_name",
                    F.col("discount_percent").cast("decimal(5,2)").alias("discount_percent"),
                    F.to_date("start_date", "yyyy-MM-dd").alias("start_date"),
                    F.to_date("end_date", "yyyy-MM-dd").alias("end_date"),
                    *_validity())
            .withColumn("promo_duration_days", inclusive_days("start_date", "end_date").cast("int")))


def current_products(products: DataFrame) -> DataFrame:
    """Typed current product rows; names kept exactly, price as decimal(10,2)."""
    return _current(products).select(
        "product_id", "product_name", "category_id",
        F.col("price").cast("decimal(10,2)").alias("price"), "brand_id", *_validity())


def current_shoppers(shoppers: DataFrame) -> DataFrame:
    """Typed current shopper rows: registration date, loyalty level and phone kept exactly."""
    return _current(shoppers).select(
        "customer_id", "customer_name",
        F.to_date("registration_date", "yyyy-MM-dd").alias("registration_date"),
        F.col("loyalty_level").cast("smallint").alias("loyalty_level"), "phone_number", *_validity())


def current_stores(stores: DataFrame) -> DataFrame:
    return _current(stores).select("store_id", "store_name", "city", "region", *_validity())


def promotion_lookup(promotions: DataFrame) -> DataFrame:
    """One current row per promotion: highest version, then smallest name (then the other
    attributes, for a total order)."""
    cur = current_promotions(promotions)
    return distinct_on(cur, ["promo_id"], [
        F.col("version_number").desc_nulls_last(), F.col("promo_name").asc_nulls_last(),
        F.col("discount_percent").asc_nulls_last(), F.col("start_date").asc_nulls_last(),
        F.col("end_date").asc_nulls_last()])


def category_hierarchy(categories: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per current category with its current department (NULL when it has none)."""
    cats = _current(categories).select(
        "category_id", "category_name", F.col("department_id").alias("category_department_id"),
        F.col("version_number").alias("category_version"))
    deps = _current(departments).select("department_id", "department_name")
    joined = cats.join(deps, cats["category_department_id"] == deps["department_id"], "left")
    best = distinct_on(joined, ["category_id"], [
        F.col("category_version").desc_nulls_last(), F.col("category_name").asc_nulls_last(),
        F.col("department_id").asc_nulls_last(), F.col("department_name").asc_nulls_last()])
    return best.select("category_id", "category_name", "department_id", "department_name")


# --------------------------------------------------------------------------- sales

def extend_sales(star: Star, with_shoppers: bool = True, with_stores: bool = True) -> DataFrame:
    """Promotion sales (non-NULL ``promo_id``) enriched with current dimension rows.

    Every join is a left join on the dimension key; key and attribute columns come from the
    dimension side, so they are NULL when unmatched. A key with several current rows
    matches each of them. ``potential_revenue = r2(price x quantity)`` and
    ``revenue_with_discount = r2(potential x (1 - discount_percent / 100))``.

    The join strategy is left to Catalyst and adaptive execution: a dimension is broadcast
    only when its measured size (file statistics, then the runtime size of its shuffle
    output) is under the broadcast threshold; larger ones (products, shoppers at scale) are
    sort-merge joined, with skewed keys split by adaptive execution.
    """
    sales = star.sales.where(F.col("promo_id").isNotNull()).select(
        "sale_id", epoch_utc_date("sale_time").alias("sale_date"), "quantity",
        F.col("promo_id").alias("s_promo_id"), F.col("product_id").alias("s_product_id"),
        F.col("customer_id").alias("s_customer_id"), F.col("store_id").alias("s_store_id"))
    promo = promotion_lookup(star.promotions).select("promo_id", "discount_percent")
    prods = current_products(star.products).select(
        "product_id", "price", F.col("category_id").alias("p_category_id"))
    hier = category_hierarchy(star.categories, star.departments)

    ext = (sales.join(promo, F.col("s_promo_id") == F.col("promo_id"), "left")
           .join(prods, F.col("s_product_id") == F.col("product_id"), "left")
           .join(hier, F.col("p_category_id") == F.col("category_id"), "left"))
    if with_shoppers:
        shop = current_shoppers(star.shoppers).select("customer_id", "loyalty_level")
        ext = ext.join(shop, F.col("s_customer_id") == F.col("customer_id"), "left")
    else:
        ext = ext.withColumn("customer_id", F.lit(None).cast("bigint")) \
                 .withColumn("loyalty_level", F.lit(None).cast("smallint"))
    if with_stores:
        stor = current_stores(star.stores).select("store_id", "region")
        ext = ext.join(stor, F.col("s_store_id") == F.col("store_id"), "left")
    else:
        ext = ext.withColumn("store_id", F.lit(None).cast("bigint")) \
                 .withColumn("region", F.lit(None).cast("string"))
    potential = line_amount("price", "quantity")
    return ext.select(
        "sale_id", "sale_date", "quantity", "promo_id", "discount_percent", "product_id", "price",
        "customer_id", "loyalty_level", "store_id", "region", "category_id", "category_name",
        "department_id", "department_name",
        potential.alias("potential_revenue"),
        discounted_revenue(potential, "discount_percent").alias("revenue_with_discount"))


def current_shopper_count(star: Star) -> Column:
    """Distinct customer ids with a current shopper row, as a scalar subquery (run once)."""
    return current_shoppers(star.shoppers).agg(F.count_distinct("customer_id")).scalar()


# --------------------------------------------------------------------------- aggregates

def promo_metrics(ext: DataFrame, shopper_count: Column | int) -> DataFrame:
    """Per promotion with sales: totals, daily averages, distinct counts and ratios.

    The average of per-day sums over the days that had sales equals the total divided by
    the number of days with a non-NULL value, so one aggregation gives every metric.
    """
    g = ext.where(F.col("promo_id").isNotNull()).groupBy("promo_id").agg(
        F.sum("quantity").cast("bigint").alias("total_sales_quantity"),
        F.sum(to_cents("revenue_with_discount")).alias("revenue_cents"),
        F.sum(to_cents("potential_revenue")).alias("potential_cents"),
        F.count_distinct("customer_id").alias("unique_customers_count"),
        F.count_distinct("product_id").alias("unique_products_count"),
        F.count_distinct("store_id").alias("unique_stores_count"),
        F.count_distinct(F.when(F.col("quantity").isNotNull(), F.col("sale_date"))).alias("quantity_days"),
        F.count_distinct(F.when(F.col("revenue_with_discount").isNotNull(), F.col("sale_date"))).alias("revenue_days"))
    shoppers = shopper_count if isinstance(shopper_count, Column) else F.lit(shopper_count)
    return g.select(
        "promo_id", "total_sales_quantity",
        from_cents("revenue_cents").alias("total_revenue"),
        exact_ratio("total_sales_quantity", "quantity_days", 4, 15).alias("avg_daily_sales"),
        exact_ratio("revenue_cents", F.col("revenue_days") * 100, 4, 15).alias("avg_daily_revenue"),
        F.col("unique_customers_count").cast("bigint").alias("unique_customers_count"),
        F.col("unique_products_count").cast("bigint").alias("unique_products_count"),
        F.col("unique_stores_count").cast("bigint").alias("unique_stores_count"),
        exact_ratio("unique_customers_count", shoppers, 4, 6).alias("conversion_rate"),
        exact_ratio("revenue_cents", "potential_cents", 4, 6).alias("effectiveness_ratio"))


def promo_shares(ext: DataFrame, group: list[str], carry: list[str] | None = None) -> DataFrame:
    """Per promotion and group: quantity, revenue, and the group's r4 share of the
    promotion's quantity, from enriched sales. NULL group values form their own group."""
    cells = ext.where(F.col("promo_id").isNotNull()).select(
        "promo_id", *group, *(carry or []), "quantity", to_cents("revenue_with_discount").alias("revenue_cents"))
    return shares_from_cells(cells, group, carry)


def shares_from_cells(cells: DataFrame, group: list[str], carry: list[str] | None = None) -> DataFrame:
    """The same breakdown from rows carrying ``quantity`` and ``revenue_cents`` (sales or
    pre-aggregated grid cells): sums are re-aggregated, and the share is taken over the
    promotion's total by a window over the (already small) grouped rows."""
    from tidemark.operators.aggregates import share_of_total

    g = cells.groupBy("promo_id", *group, *(carry or [])).agg(
        F.sum("quantity").cast("bigint").alias("group_sales_quantity"),
        from_cents(F.sum("revenue_cents")).alias("group_revenue"))
    return share_of_total(g, ["promo_id"], "group_sales_quantity", "group_sales_ratio")


_CATEGORY_NAMES = ["category_name", "department_id", "department_name"]


def promo_grid_from_shares(by_category: DataFrame, by_region: DataFrame, by_loyalty: DataFrame,
                           lookup: DataFrame) -> DataFrame:
    """Per current promotion, the cross product of its observed categories, regions and
    loyalty levels, carrying each breakdown's measures; promotions without sales get one
    row of NULLs. Inputs are aggregates, so the join is over a few rows per promotion."""
    cat = by_category.select("promo_id", "category_id", *_CATEGORY_NAMES,
                             *[F.col(c).alias(f"cat_{c}") for c in _MEASURES])
    reg = by_region.select("promo_id", "region", *[F.col(c).alias(f"reg_{c}") for c in _MEASURES])
    loy = by_loyalty.select("promo_id", "loyalty_level", *[F.col(c).alias(f"loy_{c}") for c in _MEASURES])
    current = lookup.select("promo_id")
    grid = cat.join(reg, "promo_id").join(loy, "promo_id")
    empty = current.join(cat.select("promo_id"), "promo_id", "left_anti")
    return grid.unionByName(empty, allowMissingColumns=True)


_MEASURES = ["group_sales_quantity", "group_revenue", "group_sales_ratio"]


def promo_summary_from_metrics(lookup: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every current promotion with its attributes and metrics (NULL metrics without sales)."""
    out = lookup.select("promo_id", "promo_name", "discount_percent", "start_date", "end_date",
                        "promo_duration_days").join(metrics, "promo_id", "left")
    return out.withColumn("revenue_per_day",
                          exact_ratio(to_cents("total_revenue"), F.col("promo_duration_days") * 100, 4, 15))


SUMMARY_COLUMNS = [
    "promo_id", "promo_name", "discount_percent", "start_date", "end_date", "promo_duration_days",
    "total_sales_quantity", "total_revenue", "avg_daily_sales", "avg_daily_revenue",
    "unique_customers_count", "unique_products_count", "unique_stores_count", "conversion_rate",
    "effectiveness_ratio", "revenue_per_day"]

MART_COLUMNS = (["analysis_id"] + SUMMARY_COLUMNS +
                ["category_id", "category_name", "department_id", "department_name", "region",
                 "loyalty_level", "group_sales_quantity", "group_revenue", "group_sales_ratio",
                 "calculation_date", "etl_version"])
GRAIN = ["calculation_date", "promo_id", "category_id", "region", "loyalty_level"]


def grain_key(cols: list[str]) -> Column:
    """A bigint key hashed from the grain, with explicit NULL markers so that a NULL in one
    column never hashes like a NULL in another."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def grid_cells(ext: DataFrame) -> DataFrame:
    """Quantity and revenue per promotion and observed (category, region, loyalty level).

    One partially aggregated pass over the sales; the category, region and loyalty
    breakdowns, the grid and the promotion totals are all re-aggregations of these cells,
    whose number is bounded by the dimension cardinalities, not by the sales volume.
    """
    return ext.where(F.col("promo_id").isNotNull()).groupBy(
        "promo_id", "category_id", *_CATEGORY_NAMES, "region", "loyalty_level").agg(
        F.sum("quantity").alias("quantity"), F.sum(to_cents("revenue_with_discount")).alias("revenue_cents"))


def mart_rows(star: Star, as_of: _dt.date, etl_version: int) -> DataFrame:
    """The mart rows of one calculation day (not yet written)."""
    return stamped(grid_metrics(star), as_of, etl_version)


def stamped(rows: DataFrame, as_of: _dt.date | Column, etl_version: int) -> DataFrame:
    """Mart rows with their calculation day, job version and the key hashed from the grain."""
    rows = rows.withColumn("calculation_date", F.lit(as_of).cast("date")) \
               .withColumn("etl_version", F.lit(etl_version).cast("int"))
    return rows.withColumn("analysis_id", grain_key(GRAIN)).select(*MART_COLUMNS)


def grid_metrics(star: Star) -> DataFrame:
    """The mart rows without a calculation day: the grid with each promotion's metrics.

    The star join runs once: the promotion sales are stored with the columns that the metrics
    and the grid need, numbers and a region each. Two passes read them, one for the distinct
    counts and one for the grid cells. The cells are small (a few rows per promotion and
    dimension value) and feed four branches, so they are stored as well; a lost executor costs
    a re-read, not a recomputation.
    """
    from tidemark.sources.parquet import materialize

    ext = materialize(extend_sales(star).where(F.col("promo_id").isNotNull()).select(
        "promo_id", "sale_date", "quantity", "potential_revenue", "revenue_with_discount", "customer_id", "product_id", "store_id",
        "category_id", *_CATEGORY_NAMES, "region", "loyalty_level"), "mart_sales")
    lookup = promotion_lookup(star.promotions)
    metrics = promo_metrics(ext, current_shopper_count(star))
    summary = promo_summary_from_metrics(lookup, metrics)
    cells = materialize(grid_cells(ext), "mart_cells")
    grid = promo_grid_from_shares(shares_from_cells(cells, ["category_id"], _CATEGORY_NAMES),
                                  shares_from_cells(cells, ["region"]), shares_from_cells(cells, ["loyalty_level"]),
                                  lookup)
    rows = grid.join(summary, "promo_id", "inner")
    for m in _MEASURES:
        rows = rows.withColumn(m, F.coalesce(f"cat_{m}", f"reg_{m}", f"loy_{m}"))
    return rows


# --------------------------------------------------------------------------- queries

def _ext(spark: SparkSession, folder: str, **kw) -> tuple[Star, DataFrame]:
    star = read_star(spark, folder)
    return star, extend_sales(star, **kw)


def current_promotions_query(spark: SparkSession, folder: str) -> DataFrame:
    return current_promotions(read_table(spark, folder, "promotions"))


def current_products_query(spark: SparkSession, folder: str) -> DataFrame:
    return current_products(read_table(spark, folder, "products"))


def current_shoppers_query(spark: SparkSession, folder: str) -> DataFrame:
    return current_shoppers(read_table(spark, folder, "shoppers"))


def category_hierarchy_query(spark: SparkSession, folder: str) -> DataFrame:
    return category_hierarchy(read_table(spark, folder, "categories"), read_table(spark, folder, "departments"))


def promo_sales_extended_query(spark: SparkSession, folder: str) -> DataFrame:
    return _ext(spark, folder)[1]


def promo_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    star, ext = _ext(spark, folder)
    return promo_metrics(ext, current_shopper_count(star)).select(
        "promo_id", "total_sales_quantity", "total_revenue", "unique_customers_count",
        "unique_products_count", "unique_stores_count", "conversion_rate", "effectiveness_ratio")


def promo_daily_averages_query(spark: SparkSession, folder: str) -> DataFrame:
    star, ext = _ext(spark, folder)
    return promo_metrics(ext, 1).select("promo_id", "avg_daily_sales", "avg_daily_revenue")


def promo_shares_by_category_query(spark: SparkSession, folder: str) -> DataFrame:
    _, ext = _ext(spark, folder, with_shoppers=False, with_stores=False)
    return promo_shares(ext, ["category_id"])


def promo_shares_by_region_query(spark: SparkSession, folder: str) -> DataFrame:
    _, ext = _ext(spark, folder, with_shoppers=False)
    return promo_shares(ext, ["region"])


def promo_shares_by_loyalty_query(spark: SparkSession, folder: str) -> DataFrame:
    _, ext = _ext(spark, folder, with_stores=False)
    return promo_shares(ext, ["loyalty_level"])


def _observed_grid(spark: SparkSession, folder: str) -> DataFrame:
    from tidemark.sources.parquet import materialize

    star, ext = _ext(spark, folder)
    cells = materialize(grid_cells(ext), "grid_cells")
    return promo_grid_from_shares(shares_from_cells(cells, ["category_id"], _CATEGORY_NAMES),
                                  shares_from_cells(cells, ["region"]), shares_from_cells(cells, ["loyalty_level"]),
                                  promotion_lookup(star.promotions))


def promo_grid_query(spark: SparkSession, folder: str) -> DataFrame:
    return _observed_grid(spark, folder).select("promo_id", "category_id", "region", "loyalty_level", *_CATEGORY_NAMES)


def promo_grid_breakdowns_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each grid row with the figures of its category, its region and its loyalty level."""
    measures = {"quantity": "group_sales_quantity", "revenue": "group_revenue", "ratio": "group_sales_ratio"}
    return _observed_grid(spark, folder).select(
        "promo_id", "category_id", "region", "loyalty_level",
        *[F.col(f"{group[:3]}_{column}").alias(f"{group}_{measure}")
          for group in ("category", "region", "loyalty") for measure, column in measures.items()])


def promo_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    star, ext = _ext(spark, folder)
    metrics = promo_metrics(ext, current_shopper_count(star))
    return promo_summary_from_metrics(promotion_lookup(star.promotions), metrics).select(*SUMMARY_COLUMNS)


def promo_unique_counts_approx_query(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimates (1% relative standard error) of the distinct matched
    customers, products and stores per promotion; mergeable partial sketches, no shuffle
    of distinct ids."""
    _, ext = _ext(spark, folder)
    return ext.where(F.col("promo_id").isNotNull()).groupBy("promo_id").agg(
        F.approx_count_distinct("customer_id", 0.01).cast("double").alias("approx_customers"),
        F.approx_count_distinct("product_id", 0.01).cast("double").alias("approx_products"),
        F.approx_count_distinct("store_id", 0.01).cast("double").alias("approx_stores"))


def top_promotions_by_revenue_query(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` current promotions by discounted revenue (a top-k report)."""
    from pyspark.sql import Window

    star, ext = _ext(spark, folder, with_shoppers=False, with_stores=False)
    rev = ext.where(F.col("promo_id").isNotNull()).groupBy("promo_id").agg(
        from_cents(F.sum(to_cents("revenue_with_discount"))).alias("total_revenue"))
    names = promotion_lookup(star.promotions).select("promo_id", "promo_name")
    ranked = (rev.where(F.col("total_revenue").isNotNull()).join(names, "promo_id")
              .orderBy(F.col("total_revenue").desc(), F.col("promo_id").asc()).limit(top))
    w = Window.orderBy(F.col("total_revenue").desc(), F.col("promo_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank_no"), "promo_id", "promo_name",
                         "total_revenue")


# --------------------------------------------------------------------------- daily load

def dimension_key_violations(star: Star) -> DataFrame:
    """Constraint report of the six versioned dimensions (one row per dimension)."""
    from tidemark.operators.dimensions import key_violations

    dims = [("products", star.products), ("categories", star.categories),
            ("departments", star.departments), ("promotions", star.promotions),
            ("stores", star.stores), ("shoppers", star.shoppers)]
    out = None
    for name, df in dims:
        part = key_violations(df, name, df.columns[0])
        out = part if out is None else out.unionByName(part)
    return out


def load_mart_range(spark: SparkSession, star: Star, table: str, location: str, first: _dt.date, last: _dt.date,
                    etl_version: int) -> None:
    """Load every calculation day from ``first`` to ``last`` into the mart table.

    The table (Parquet, partitioned by ``calculation_date``, at ``location``) is created on
    first use and never dropped. The rows do not depend on the day, so they are computed and
    staged once, and their grain and ``analysis_id`` are checked to be unique. Only then does a
    static ``INSERT OVERWRITE ... PARTITION`` replace each day of the range; others stay as they are.
    """
    from tidemark.sources.parquet import temporary_tables

    with temporary_tables(spark):
        _load_days(spark, star, table, location, first, last, etl_version)


def _load_days(spark: SparkSession, star: Star, table: str, location: str, first: _dt.date, last: _dt.date, etl_version: int) -> None:
    from tidemark.sources.catalog import create_table, replace_partition
    from tidemark.sources.parquet import materialize

    days = [first + _dt.timedelta(days=k) for k in range((last - first).days + 1)]
    if not days:
        raise ValueError(f"the range from {first} to {last} holds no day")
    staged = materialize(grid_metrics(star), "mart_staging")
    # The day is part of the hashed key, so the rows of every day are checked, in one job, before the first is published.
    rows = stamped(staged.withColumn("day", F.explode(F.lit(days))), F.col("day"), etl_version)
    check = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct(*GRAIN)).alias("grains"),
                     F.count_distinct("analysis_id").alias("ids")).first()
    if not check["n"] == check["grains"] == check["ids"]:
        raise ValueError(f"mart grain is not unique from {first} to {last}; nothing published")
    create_table(spark, table, rows.schema, fmt="parquet", location=location, partitioned_by=["calculation_date"],
                 comments={"analysis_id": "hash of the grain", "calculation_date": "day of calculation"})
    for day in days:
        replace_partition(spark, stamped(staged, day, etl_version).drop("calculation_date"), table, "calculation_date", day)


def load_mart_day(spark: SparkSession, star: Star, table: str, location: str, as_of: _dt.date,
                  etl_version: int) -> DataFrame:
    """Load one calculation day (``load_mart_range``); write and return the dimension-key report."""
    load_mart_range(spark, star, table, location, as_of, as_of, etl_version)
    report_path = f"{location.rstrip('/')}_reports/dimension_keys/calculation_date={as_of.isoformat()}"
    dimension_key_violations(star).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def promo_mart_daily_load_query(spark: SparkSession, folder: str, as_of: _dt.date = _dt.date(2025, 1, 15),
                                etl_version: int = 1) -> DataFrame:
    """Load the mart for ``as_of`` into a fresh table under the work folder; return that day."""
    from tidemark.session import new_work_dir

    location = new_work_dir(spark, "promo_mart")
    table = "promo_mart_" + location.rsplit("-", 1)[-1]
    load_mart_day(spark, read_star(spark, folder), table, location, as_of, etl_version)
    return spark.table(table).where(F.col("calculation_date") == F.lit(as_of)).select(*MART_COLUMNS)


def promo_mart_day_reload_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load 2025-01-14, then 2025-01-15, then 2025-01-15 again; return the whole table."""
    from tidemark.session import new_work_dir

    location = new_work_dir(spark, "promo_mart")
    table = "promo_mart_" + location.rsplit("-", 1)[-1]
    star = read_star(spark, folder)
    for day in (_dt.date(2025, 1, 14), _dt.date(2025, 1, 15), _dt.date(2025, 1, 15)):
        load_mart_day(spark, star, table, location, day, 1)
    return spark.table(table).select(
        "calculation_date", "promo_id", "category_id", "region", "loyalty_level",
        "total_sales_quantity", "total_revenue", "group_sales_quantity")


def promo_mart_backfill_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load 14 and 16 January, then backfill 15 to 17 January as version 2; return the whole table."""
    from tidemark.session import new_work_dir

    location = new_work_dir(spark, "promo_mart")
    table = "promo_mart_" + location.rsplit("-", 1)[-1]
    star = read_star(spark, folder)
    for first, last, version in ((14, 14, 1), (16, 16, 1), (15, 17, 2)):
        load_mart_range(spark, star, table, location, _dt.date(2025, 1, first), _dt.date(2025, 1, last), version)
    return spark.table(table).select(
        "calculation_date", "etl_version", "promo_id", "category_id", "region", "loyalty_level",
        "total_sales_quantity", "total_revenue", "group_sales_quantity", "group_revenue")


def dimension_key_violations_query(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_key_violations(read_star(spark, folder))


# --------------------------------------------------------------------------- fact quality

def sales_distinct_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct rows of the sales fact (re-sent batches removed), all columns kept."""
    return read_table(spark, folder, "retail_sales").distinct()


def sales_quality_counts(star: Star) -> DataFrame:
    """One row of data-quality counts for the sales fact.

    Row-level counts come from one pass over the fact. Each unknown-key count groups the
    fact by that key first (one column read, partially aggregated, so only one row per key
    value is shuffled), then anti-joins the dimension's keys; only the exact repeat count
    needs a shuffle of whole rows. The parts are combined as scalar subqueries.
    """
    sales = star.sales

    def unknown(dim: DataFrame, key: str) -> Column:
        per_key = sales.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        missing = per_key.join(dim.select(key).distinct(), key, "left_anti")
        return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar()

    repeats = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("n")) \
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint")).scalar()

    def count(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    base = sales.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        count(F.col("product_id").isNull()).alias("null_product"),
        count(F.col("customer_id").isNull()).alias("null_customer"),
        count(F.col("promo_id").isNull()).alias("null_promo"),
        count(F.col("quantity").isNull()).alias("null_quantity"),
        count(F.col("quantity") <= 0).alias("nonpositive_quantity"))
    return base.select(
        "rows", repeats.alias("repeated_rows"), "null_product", "null_customer", "null_promo", "null_quantity",
        unknown(star.products, "product_id").alias("unknown_product"),
        unknown(star.stores, "store_id").alias("unknown_store"),
        unknown(star.shoppers, "customer_id").alias("unknown_customer"),
        unknown(star.promotions, "promo_id").alias("unknown_promo"),
        "nonpositive_quantity")


def sales_quality_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return sales_quality_counts(read_star(spark, folder))


def daily_region_sales(star: Star) -> DataFrame:
    """Daily quantity and list-price revenue per store region, over all sales.

    ``r2(price x quantity)`` is exact for a two-place price and a whole quantity, so the
    sales are pre-aggregated per (day, store, product) before the dimension joins; the
    joins then see one row per combination instead of one per sale.
    """
    pre = star.sales.groupBy(epoch_utc_date("sale_time").alias("sale_date"), "store_id", "product_id").agg(
        F.sum("quantity").alias("q"), F.count(F.lit(1)).alias("n"))
    prods = current_products(star.products).select("product_id", "price")
    stor = current_stores(star.stores).select(F.col("store_id").alias("st_id"), "region")
    joined = (pre.join(prods, "product_id", "left")
              .join(stor, F.col("store_id") == F.col("st_id"), "left"))
    return joined.groupBy("sale_date", "region").agg(
        F.sum("q").cast("bigint").alias("quantity"),
        from_cents(F.sum(to_cents("price") * F.col("q")), precision=25).alias("list_revenue"),
        F.sum("n").cast("bigint").alias("sales_rows"))


def daily_region_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    return daily_region_sales(read_star(spark, folder))


# --------------------------------------------------------------------------- versions at the sale date

def versions_by_key(dimension: DataFrame, key: str, attributes: dict[str, Column]) -> DataFrame:
    """One row per key with its distinct versions, the preferred first: the highest version
    number, then the smallest attributes in order, NULLs last. A version whose dates cannot be
    read is left out. A key has as many versions as it had changes, so the list stays short."""
    def bound(c: str, missing: _dt.date) -> Column:
        return F.when(F.col(c).isNull(), F.lit(missing)).otherwise(lenient_date(c))

    ranked = [(-F.col("version_number")).alias("rank")]
    for name, value in attributes.items():
        ranked += [value.isNull().alias(f"no_{name}"), value.alias(name)]
    version = F.struct(*ranked, "version_number", bound("effective_from", START_DATE).alias("since"),
                       bound("effective_to", OPEN_END_DATE).alias("until"))
    rows = dimension.select(key, version.alias("v")).where("v.since <= v.until")
    return rows.groupBy(key).agg(F.array_sort(F.collect_set("v")).alias(f"{key}_versions"))


def sales_at_sale_date(sales: DataFrame, products: DataFrame, stores: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every sale with the product, store and shopper version in force on its UTC day.

    Each dimension is reduced to one row per key first, so the joins are plain equi-joins that
    never multiply sales, and a hot key can be split by adaptive execution."""
    rows = sales.withColumn("sale_date", epoch_utc_date("sale_time"))
    for key, dimension, attributes in (
            ("product_id", products, {"category_id": F.col("category_id"), "price": F.col("price").try_cast("decimal(10,2)")}),
            ("store_id", stores, {"region": F.col("region")}),
            ("customer_id", shoppers, {"loyalty_level": F.col("loyalty_level").cast("smallint")})):
        rows = rows.join(versions_by_key(dimension, key, attributes), key, "left")

    def in_force(key: str) -> Column:
        return F.get(F.filter(f"{key}_versions", lambda v: F.col("sale_date").between(v["since"], v["until"])), F.lit(0))

    rows = rows.select("*", *[in_force(k).alias(k[:-3]) for k in ("product_id", "store_id", "customer_id")])
    return rows.select(
        "sale_id", "sale_date", "product_id", "store_id", "customer_id", "promo_id", "quantity",
        F.col("product.version_number").alias("product_version"), "product.category_id", "product.price",
        "store.region", "customer.loyalty_level", line_amount("product.price", "quantity").alias("list_revenue"))


def sales_versions_at_sale_date_query(spark: SparkSession, folder: str) -> DataFrame:
    return sales_at_sale_date(*[read_table(spark, folder, t) for t in ("retail_sales", "products", "stores", "shoppers")])
