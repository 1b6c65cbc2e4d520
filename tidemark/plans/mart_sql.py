"""Reference SQL (DuckDB dialect) for the promotion-mart queries, over views named after the
raw tables. Used by the tests to check the Spark jobs against an independent formulation.

Money is handled in integer cents and ratios are rounded half away from zero with integer
arithmetic, so the reference needs no decimal-rounding behaviour from the engine.
"""

from __future__ import annotations


def ratio_sql(n: str, d: str, scale: int = 4) -> str:
    """``n / d`` rounded half away from zero to ``scale`` places, as DECIMAL(18+scale, scale)."""
    unit = 10 ** scale
    q = (f"sign({n}) * sign({d}) * ((2 * abs(CAST({n} AS HUGEINT)) * {unit} + abs(CAST({d} AS HUGEINT)))"
         f" // (2 * abs(CAST({d} AS HUGEINT))))")
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST({q} AS DECIMAL(18,0)) * {1 / unit:.{scale}f} END)"


def cents_sql(c: str) -> str:
    return f"CAST(CAST({c} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2))"


def _date(c: str) -> str:
    return f"CAST(strptime({c}, '%Y-%m-%d') AS DATE)"


def _validity() -> str:
    return ("COALESCE(CAST(try_strptime(effective_from, '%Y-%m-%d') AS DATE), DATE '1900-01-01') AS effective_from, "
            "COALESCE(CAST(try_strptime(effective_to, '%Y-%m-%d') AS DATE), DATE '9999-12-31') AS effective_to, "
            "is_current, version_number")


CURRENT_PROMOTIONS_SQL = f"""
SELECT promo_id, promo_name, CAST(discount_percent AS DECIMAL(5,2)) AS discount_percent,
       {_date('start_date')} AS start_date, {_date('end_date')} AS end_date, {_validity()},
       CAST(date_diff('day', {_date('start_date')}, {_date('end_date')}) + 1 AS INTEGER) AS promo_duration_days
FROM promotions WHERE is_current = 1
"""

CURRENT_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category_id, CAST(price AS DECIMAL(10,2)) AS price, brand_id, {_validity()}
FROM products WHERE is_current = 1
"""

CURRENT_SHOPPERS_SQL = f"""
SELECT customer_id, customer_name, {_date('registration_date')} AS registration_date,
       CAST(loyalty_level AS SMALLINT) AS loyalty_level, phone_number, {_validity()}
FROM shoppers WHERE is_current = 1
"""

CATEGORY_HIERARCHY_SQL = """
SELECT category_id, category_name, department_id, department_name FROM (
  SELECT c.category_id, c.category_name, d.department_id, d.department_name,
         row_number() OVER (PARTITION BY c.category_id ORDER BY c.version_number DESC NULLS LAST,
           c.category_name ASC NULLS LAST, d.department_id ASC NULLS LAST, d.department_name ASC NULLS LAST) AS rn
  FROM categories c
  LEFT JOIN (SELECT department_id, department_name FROM departments WHERE is_current = 1) d
    ON c.department_id = d.department_id
  WHERE c.is_current = 1) WHERE rn = 1
"""


def star_ctes(shoppers: bool = True, stores: bool = True) -> str:
    """CTEs ``promo``, ``prod``, ``shop``, ``hier`` and ``ext`` (promotion sales extended)."""
    shop_join = "LEFT JOIN shop sh ON s.customer_id = sh.customer_id" if shoppers else ""
    stor_join = "LEFT JOIN stor st ON s.store_id = st.store_id" if stores else ""
    shop_cols = "sh.customer_id, sh.loyalty_level" if shoppers else \
        "CAST(NULL AS BIGINT) AS customer_id, CAST(NULL AS SMALLINT) AS loyalty_level"
    stor_cols = "st.store_id, st.region" if stores else \
        "CAST(NULL AS BIGINT) AS store_id, CAST(NULL AS VARCHAR) AS region"
    return f"""
WITH promo AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY promo_id ORDER BY version_number DESC NULLS LAST,
      promo_name ASC NULLS LAST, discount_percent ASC NULLS LAST, start_date ASC NULLS LAST,
      end_date ASC NULLS LAST) AS rn
    FROM ({CURRENT_PROMOTIONS_SQL})) WHERE rn = 1),
prod AS ({CURRENT_PRODUCTS_SQL}),
shop AS ({CURRENT_SHOPPERS_SQL}),
stor AS (SELECT store_id, region FROM stores WHERE is_current = 1),
hier AS ({CATEGORY_HIERARCHY_SQL}),
ext0 AS (
  SELECT s.sale_id, DATE '1970-01-01' + CAST(s.sale_time // 86400 AS INTEGER) AS sale_date, s.quantity,
         pr.promo_id, pr.discount_percent, p.product_id, p.price, {shop_cols}, {stor_cols},
         h.category_id, h.category_name, h.department_id, h.department_name,
         CAST(p.price * 100 AS HUGEINT) * s.quantity AS potential_cents,
         CAST(p.price * 100 AS HUGEINT) * s.quantity * (10000 - CAST(pr.discount_percent * 100 AS HUGEINT)) AS disc_n
  FROM retail_sales s
  LEFT JOIN promo pr ON s.promo_id = pr.promo_id
  LEFT JOIN prod p ON s.product_id = p.product_id
  LEFT JOIN hier h ON p.category_id = h.category_id
  {shop_join}
  {stor_join}
  WHERE s.promo_id IS NOT NULL),
ext AS (
  SELECT * EXCLUDE (disc_n), sign(disc_n) * ((2 * abs(disc_n) + 10000) // 20000) AS revenue_cents FROM ext0)
"""


PROMO_SALES_EXTENDED_SQL = star_ctes() + f"""
SELECT sale_id, sale_date, quantity, promo_id, discount_percent, product_id, price, customer_id, loyalty_level,
       store_id, region, category_id, category_name, department_id, department_name,
       {cents_sql('potential_cents')} AS potential_revenue, {cents_sql('revenue_cents')} AS revenue_with_discount
FROM ext
"""

_TOTALS_CTES = """,
g AS (SELECT promo_id, SUM(quantity) AS q, SUM(revenue_cents) AS rc, SUM(potential_cents) AS pc,
             COUNT(DISTINCT customer_id) AS uc, COUNT(DISTINCT product_id) AS up, COUNT(DISTINCT store_id) AS us
      FROM ext WHERE promo_id IS NOT NULL GROUP BY promo_id),
daily AS (SELECT promo_id, sale_date, SUM(quantity) AS dq, SUM(revenue_cents) AS dr
          FROM ext WHERE promo_id IS NOT NULL GROUP BY promo_id, sale_date),
avgs AS (SELECT promo_id, SUM(dq) AS sdq, COUNT(dq) AS ndq, SUM(dr) AS sdr, COUNT(dr) AS ndr
         FROM daily GROUP BY promo_id),
nshop AS (SELECT COUNT(DISTINCT customer_id) AS n FROM shop),
metrics AS (
  SELECT g.promo_id, CAST(q AS BIGINT) AS total_sales_quantity, rc, """ + cents_sql("rc") + f""" AS total_revenue,
         CAST({ratio_sql('sdq', 'ndq')} AS DECIMAL(15,4)) AS avg_daily_sales,
         CAST({ratio_sql('sdr', 'ndr * 100')} AS DECIMAL(15,4)) AS avg_daily_revenue,
         CAST(uc AS BIGINT) AS unique_customers_count, CAST(up AS BIGINT) AS unique_products_count,
         CAST(us AS BIGINT) AS unique_stores_count,
         CAST({ratio_sql('uc', 'nshop.n')} AS DECIMAL(6,4)) AS conversion_rate,
         CAST({ratio_sql('rc', 'pc')} AS DECIMAL(6,4)) AS effectiveness_ratio
  FROM g JOIN avgs ON g.promo_id = avgs.promo_id CROSS JOIN nshop)
"""

PROMO_TOTALS_SQL = star_ctes() + _TOTALS_CTES + """
SELECT promo_id, total_sales_quantity, total_revenue, unique_customers_count, unique_products_count,
       unique_stores_count, conversion_rate, effectiveness_ratio FROM metrics
"""

PROMO_DAILY_AVERAGES_SQL = star_ctes() + _TOTALS_CTES + """
SELECT promo_id, avg_daily_sales, avg_daily_revenue FROM metrics
"""

_SUMMARY_SELECT = f"""
SELECT p.promo_id, p.promo_name, p.discount_percent, p.start_date, p.end_date, p.promo_duration_days,
       m.total_sales_quantity, m.total_revenue, m.avg_daily_sales, m.avg_daily_revenue,
       m.unique_customers_count, m.unique_products_count, m.unique_stores_count, m.conversion_rate,
       m.effectiveness_ratio, CAST({ratio_sql('m.rc', 'p.promo_duration_days * 100')} AS DECIMAL(15,4)) AS revenue_per_day
FROM promo p LEFT JOIN metrics m ON p.promo_id = m.promo_id
"""

PROMO_SUMMARY_SQL = star_ctes() + _TOTALS_CTES + _SUMMARY_SELECT


def shares_sql(group: str, shoppers: bool, stores: bool) -> str:
    return star_ctes(shoppers, stores) + f""",
g AS (SELECT promo_id, {group}, SUM(quantity) AS q, SUM(revenue_cents) AS rc
      FROM ext WHERE promo_id IS NOT NULL GROUP BY promo_id, {group}),
t AS (SELECT promo_id, SUM(q) AS tq FROM g GROUP BY promo_id)
SELECT g.promo_id, g.{group}, CAST(q AS BIGINT) AS group_sales_quantity, {cents_sql('rc')} AS group_revenue,
       CAST({ratio_sql('q', 'tq')} AS DECIMAL(6,4)) AS group_sales_ratio
FROM g JOIN t ON g.promo_id = t.promo_id
"""


PROMO_SHARES_BY_CATEGORY_SQL = shares_sql("category_id", shoppers=False, stores=False)
PROMO_SHARES_BY_REGION_SQL = shares_sql("region", shoppers=False, stores=True)
PROMO_SHARES_BY_LOYALTY_SQL = shares_sql("loyalty_level", shoppers=True, stores=False)

PROMO_GRID_SQL = star_ctes() + """,
c AS (SELECT DISTINCT promo_id, category_id, category_name, department_id, department_name
      FROM ext WHERE promo_id IS NOT NULL),
r AS (SELECT DISTINCT promo_id, region FROM ext WHERE promo_id IS NOT NULL),
l AS (SELECT DISTINCT promo_id, loyalty_level FROM ext WHERE promo_id IS NOT NULL)
SELECT c.promo_id, c.category_id, r.region, l.loyalty_level, c.category_name, c.department_id, c.department_name
FROM c JOIN r ON c.promo_id = r.promo_id JOIN l ON c.promo_id = l.promo_id
UNION ALL
SELECT promo_id, NULL, NULL, NULL, NULL, NULL, NULL FROM promo WHERE promo_id NOT IN (SELECT promo_id FROM c)
"""

TOP_PROMOTIONS_BY_REVENUE_SQL = star_ctes(shoppers=False, stores=False) + f""",
rev AS (SELECT promo_id, SUM(revenue_cents) AS rc FROM ext WHERE promo_id IS NOT NULL GROUP BY promo_id)
SELECT CAST(row_number() OVER (ORDER BY rev.rc DESC, rev.promo_id ASC) AS INTEGER) AS rank_no,
       rev.promo_id, p.promo_name, {cents_sql('rev.rc')} AS total_revenue
FROM rev JOIN promo p ON rev.promo_id = p.promo_id
WHERE rev.rc IS NOT NULL
ORDER BY rev.rc DESC, rev.promo_id ASC
LIMIT 10
"""

# Mart rows without the hashed key, for comparing a loaded day with the reference.
PROMO_MART_ROWS_SQL = star_ctes() + _TOTALS_CTES + """,
summary AS (""" + _SUMMARY_SELECT + """),
cat AS (SELECT promo_id, category_id, category_name, department_id, department_name,
               SUM(quantity) AS q, SUM(revenue_cents) AS rc FROM ext WHERE promo_id IS NOT NULL GROUP BY ALL),
reg AS (SELECT promo_id, region, SUM(quantity) AS q, SUM(revenue_cents) AS rc FROM ext WHERE promo_id IS NOT NULL GROUP BY ALL),
loy AS (SELECT promo_id, loyalty_level, SUM(quantity) AS q, SUM(revenue_cents) AS rc FROM ext WHERE promo_id IS NOT NULL GROUP BY ALL),
tot AS (SELECT promo_id, SUM(quantity) AS tq FROM ext WHERE promo_id IS NOT NULL GROUP BY promo_id),
grid AS (
  SELECT cat.promo_id, cat.category_id, cat.category_name, cat.department_id, cat.department_name,
         reg.region, loy.loyalty_level,
         COALESCE(cat.q, reg.q, loy.q) AS gq, COALESCE(cat.rc, reg.rc, loy.rc) AS grc,
         COALESCE(""" + ratio_sql("cat.q", "tot.tq") + ", " + ratio_sql("reg.q", "tot.tq") + ", " + \
    ratio_sql("loy.q", "tot.tq") + """) AS gr
  FROM cat JOIN reg ON cat.promo_id = reg.promo_id JOIN loy ON cat.promo_id = loy.promo_id
  JOIN tot ON cat.promo_id = tot.promo_id)
SELECT s.*, g.category_id, g.category_name, g.department_id, g.department_name, g.region, g.loyalty_level,
       CAST(g.gq AS BIGINT) AS group_sales_quantity, """ + cents_sql("g.grc") + """ AS group_revenue,
       CAST(g.gr AS DECIMAL(6,4)) AS group_sales_ratio
FROM summary s LEFT JOIN grid g ON s.promo_id = g.promo_id
"""


def _dimension_violations_sql(table: str, key: str) -> str:
    bad = ("(effective_from IS NOT NULL AND (NOT regexp_matches(effective_from, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
           "OR try_strptime(effective_from, '%Y-%m-%d') IS NULL)) OR "
           "(effective_to IS NOT NULL AND (NOT regexp_matches(effective_to, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
           "OR try_strptime(effective_to, '%Y-%m-%d') IS NULL))")
    return f"""
SELECT '{table}' AS dimension,
  (SELECT COUNT(*) FROM {table}) AS rows,
  (SELECT COUNT(*) FROM {table} WHERE is_current = 1) AS current_rows,
  (SELECT COUNT(*) FROM (SELECT {key} FROM {table} GROUP BY {key}
                         HAVING COUNT(*) FILTER (WHERE is_current = 1) = 0)) AS keys_without_current,
  (SELECT COUNT(*) FROM (SELECT {key} FROM {table} GROUP BY {key}
                         HAVING COUNT(*) FILTER (WHERE is_current = 1) > 1)) AS keys_with_several_current,
  (SELECT COUNT(*) FROM (SELECT {key}, version_number FROM {table} GROUP BY ALL HAVING COUNT(*) > 1)) AS repeated_versions,
  (SELECT COUNT(*) FROM {table} WHERE is_current IS NULL) AS null_is_current,
  (SELECT COUNT(*) FROM {table} WHERE {bad}) AS bad_dates
"""


DIMENSION_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _dimension_violations_sql(t, k) for t, k in [
        ("products", "product_id"), ("categories", "category_id"), ("departments", "department_id"),
        ("promotions", "promo_id"), ("stores", "store_id"), ("shoppers", "customer_id")])

SALES_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM retail_sales"

SALES_QUALITY_COUNTS_SQL = """
SELECT COUNT(*) AS rows,
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM retail_sales)) AS repeated_rows,
  COUNT(*) FILTER (WHERE product_id IS NULL) AS null_product,
  COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
  COUNT(*) FILTER (WHERE promo_id IS NULL) AS null_promo,
  COUNT(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
  COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)) AS unknown_product,
  COUNT(*) FILTER (WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores)) AS unknown_store,
  COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers)) AS unknown_customer,
  COUNT(*) FILTER (WHERE promo_id IS NOT NULL AND promo_id NOT IN (SELECT promo_id FROM promotions)) AS unknown_promo,
  COUNT(*) FILTER (WHERE quantity <= 0) AS nonpositive_quantity
FROM retail_sales
"""

DAILY_REGION_SALES_SQL = """
SELECT DATE '1970-01-01' + CAST(s.sale_time // 86400 AS INTEGER) AS sale_date, st.region,
       CAST(SUM(s.quantity) AS BIGINT) AS quantity,
       CAST(CAST(SUM(CAST(CAST(p.price AS DECIMAL(10,2)) * 100 AS HUGEINT) * s.quantity) AS DECIMAL(27,0)) * 0.01
            AS DECIMAL(25,2)) AS list_revenue,
       CAST(COUNT(*) AS BIGINT) AS sales_rows
FROM retail_sales s
LEFT JOIN (SELECT store_id, region FROM stores WHERE is_current = 1) st ON s.store_id = st.store_id
LEFT JOIN (SELECT product_id, price FROM products WHERE is_current = 1) p ON s.product_id = p.product_id
GROUP BY ALL
"""

PROMO_MART_BACKFILL_SQL = f"""
SELECT d.calculation_date, d.etl_version, promo_id, category_id, region, loyalty_level, total_sales_quantity,
       total_revenue, group_sales_quantity, group_revenue
FROM ({PROMO_MART_ROWS_SQL})
CROSS JOIN (VALUES (DATE '2025-01-14', 1), (DATE '2025-01-15', 2), (DATE '2025-01-16', 2), (DATE '2025-01-17', 2))
  AS d(calculation_date, etl_version)
"""


def _breakdown(prefix: str, column: str) -> str:
    return f"""{prefix} AS (
  SELECT promo_id, {column}, CAST(q AS BIGINT) AS {prefix}_quantity, {cents_sql('rc')} AS {prefix}_revenue,
         CAST({ratio_sql('q', 'tq')} AS DECIMAL(6,4)) AS {prefix}_ratio
  FROM (SELECT promo_id, {column}, SUM(quantity) AS q, SUM(revenue_cents) AS rc,
               SUM(SUM(quantity)) OVER (PARTITION BY promo_id) AS tq
        FROM ext WHERE promo_id IS NOT NULL GROUP BY promo_id, {column}))"""


PROMO_GRID_BREAKDOWNS_SQL = star_ctes() + ",\n" + ",\n".join(
    _breakdown(*x) for x in [("category", "category_id"), ("region", "region"), ("loyalty", "loyalty_level")]) + """
SELECT p.promo_id, c.category_id, r.region, l.loyalty_level, c.category_quantity, c.category_revenue, c.category_ratio,
       r.region_quantity, r.region_revenue, r.region_ratio, l.loyalty_quantity, l.loyalty_revenue, l.loyalty_ratio
FROM promo p LEFT JOIN category c ON p.promo_id = c.promo_id LEFT JOIN region r ON p.promo_id = r.promo_id
LEFT JOIN loyalty l ON p.promo_id = l.promo_id
"""


def _version_at(table: str, key: str, columns: str, order: str) -> str:
    def bound(c: str, missing: str) -> str:
        return (f"CASE WHEN {c} IS NULL THEN DATE '{missing}' WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
                f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")

    return f"""{table}_at AS (
  SELECT d.{key}, d.sale_date, {columns} FROM (SELECT DISTINCT {key}, sale_date FROM s) d JOIN {table} v ON v.{key} = d.{key}
   AND d.sale_date BETWEEN {bound('effective_from', '1900-01-01')} AND {bound('effective_to', '9999-12-31')}
  QUALIFY row_number() OVER (PARTITION BY d.{key}, d.sale_date ORDER BY version_number DESC, {order}) = 1)"""


SALES_VERSIONS_AT_SALE_DATE_SQL = f"""
WITH s AS (SELECT *, DATE '1970-01-01' + CAST(sale_time // 86400 AS INTEGER) AS sale_date FROM retail_sales),
{_version_at('products', 'product_id', 'version_number, category_id, TRY_CAST(price AS DECIMAL(10,2)) AS price',
             'category_id NULLS LAST, TRY_CAST(price AS DECIMAL(10,2)) NULLS LAST')},
{_version_at('stores', 'store_id', 'region', 'region NULLS LAST')},
{_version_at('shoppers', 'customer_id', 'loyalty_level', 'loyalty_level NULLS LAST')}
SELECT sale_id, sale_date, product_id, store_id, customer_id, promo_id, quantity, version_number AS product_version,
       category_id, price, region, loyalty_level, CAST(price * quantity AS DECIMAL(15,2)) AS list_revenue
FROM s LEFT JOIN products_at USING (product_id, sale_date) LEFT JOIN stores_at USING (store_id, sale_date)
LEFT JOIN shoppers_at USING (customer_id, sale_date)
"""
