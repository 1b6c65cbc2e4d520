"""Reference SQL (DuckDB dialect) for the daily shopper mart."""

SHOPPER_MART_SQL = """
WITH item AS (SELECT product_id, category_id, try_cast(price AS DECIMAL(10, 2)) AS price FROM products WHERE is_current = 1
              QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY version_number DESC, category_id NULLS LAST, try_cast(price AS DECIMAL(10, 2)) NULLS LAST) = 1),
offer AS (SELECT promo_id, try_cast(discount_percent AS DECIMAL(5, 2)) AS pct FROM promotions WHERE is_current = 1
          QUALIFY row_number() OVER (PARTITION BY promo_id ORDER BY version_number DESC, promo_name NULLS LAST, try_cast(discount_percent AS DECIMAL(5, 2)) NULLS LAST) = 1),
sold AS (SELECT r.customer_id, CAST(to_timestamp(sale_time) AT TIME ZONE 'UTC' AS DATE) AS d, quantity, category_id, offer.promo_id IS NOT NULL AS promoted,
                CAST(price * quantity AS DECIMAL(14, 2)) * CAST(100 - CASE WHEN offer.promo_id IS NULL THEN 0 ELSE pct END AS DECIMAL(6, 2)) AS parts
         FROM retail_sales r LEFT JOIN item USING (product_id) LEFT JOIN offer ON offer.promo_id = r.promo_id
         WHERE r.customer_id IS NOT NULL AND CAST(to_timestamp(sale_time) AT TIME ZONE 'UTC' AS DATE) <= DATE '2025-01-15'),
-- parts has four places and is a hundred times the revenue: in whole units, a cent is 10,000 of them.
cents AS (SELECT *, CAST(parts * 10000 AS HUGEINT) AS units FROM sold),
total AS (SELECT customer_id, count(*) AS n, sum(quantity) AS q, sum(quantity) FILTER (WHERE promoted) AS pq,
                 sum(sign(units) * ((abs(units) + 5000) // 10000)) AS revenue_cents, min(d) AS d0, max(d) AS d1 FROM cents GROUP BY customer_id),
top AS (SELECT customer_id, category_id FROM (SELECT customer_id, category_id, coalesce(sum(quantity), 0) AS q FROM sold WHERE category_id IS NOT NULL GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY q DESC, category_id) = 1)
SELECT DATE '2025-01-15' AS calculation_date, s.customer_id, coalesce(n, 0) AS sales_rows, CAST(coalesce(q, 0) AS BIGINT) AS quantity,
       CAST(coalesce(pq, 0) AS BIGINT) AS promo_quantity, CAST(CAST(coalesce(revenue_cents, 0) AS DECIMAL(25, 0)) * 0.01 AS DECIMAL(25, 2)) AS revenue,
       d0 AS first_sale_date, d1 AS last_sale_date, DATE '2025-01-15' - d1 AS days_since_last_sale, category_id AS top_category_id
FROM (SELECT DISTINCT customer_id FROM shoppers WHERE is_current = 1) s LEFT JOIN total USING (customer_id) LEFT JOIN top USING (customer_id)
"""
