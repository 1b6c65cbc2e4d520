"""Reference SQL (DuckDB dialect) for the reviews of promotions."""

from __future__ import annotations

_DAY = "CAST(to_timestamp(sale_time) AT TIME ZONE 'UTC' AS DATE)"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


PROMO_UPLIFT_SQL = f"""
WITH best AS (SELECT promo_id, {_date('start_date')} AS s, {_date('end_date')} AS e FROM promotions WHERE is_current = 1
              QUALIFY row_number() OVER (PARTITION BY promo_id ORDER BY version_number DESC NULLS LAST, promo_name NULLS LAST, s NULLS LAST, e NULLS LAST) = 1),
p AS (SELECT *, s - CAST(e - s + 1 AS INTEGER) AS b FROM best WHERE s <= e),
sales AS (SELECT *, {_DAY} AS d FROM retail_sales WHERE product_id IS NOT NULL),
items AS (SELECT DISTINCT p.promo_id, product_id FROM p JOIN sales USING (promo_id) WHERE d BETWEEN s AND e),
sold AS (SELECT p.promo_id, sum(quantity) FILTER (WHERE d >= s) AS q, sum(quantity) FILTER (WHERE d < s) AS q0
         FROM p JOIN items USING (promo_id) JOIN sales ON sales.product_id = items.product_id AND d BETWEEN b AND e GROUP BY p.promo_id)
SELECT promo_id, s AS start_date, e AS end_date, (SELECT count(*) FROM items WHERE items.promo_id = p.promo_id) AS products,
       CAST(coalesce(q, 0) AS BIGINT) AS promo_quantity, CAST(coalesce(q0, 0) AS BIGINT) AS baseline_quantity,
       CASE WHEN q0 <> 0 THEN CAST(sign(coalesce(q, 0)) * sign(q0) * ((abs(coalesce(q, 0)) * 20000 + abs(q0)) // (2 * abs(q0))) AS DECIMAL(29, 4)) / 10000 END
           ::DECIMAL(25, 4) AS uplift_ratio
FROM p LEFT JOIN sold USING (promo_id)
"""

PROMO_MART_RECONCILIATION_SQL = """
WITH current_rows AS (
  SELECT 'product' AS kind, product_id AS id, count(*) AS n FROM products WHERE is_current = 1 GROUP BY ALL
  UNION ALL SELECT 'store', store_id, count(*) FROM stores WHERE is_current = 1 GROUP BY ALL
  UNION ALL SELECT 'shopper', customer_id, count(*) FROM shoppers WHERE is_current = 1 GROUP BY ALL),
judged AS (
  SELECT quantity, CASE WHEN promo_id IS NULL THEN 'no_promotion'
                        WHEN promo_id NOT IN (SELECT promo_id FROM promotions) THEN 'unknown_promotion'
                        WHEN promo_id NOT IN (SELECT promo_id FROM promotions WHERE is_current = 1) THEN 'no_current_promotion'
                        ELSE 'in_mart' END AS outcome,
         coalesce(p.n, 1) * coalesce(s.n, 1) * coalesce(c.n, 1) AS combinations
  FROM retail_sales r LEFT JOIN current_rows p ON p.kind = 'product' AND p.id = r.product_id
  LEFT JOIN current_rows s ON s.kind = 'store' AND s.id = r.store_id LEFT JOIN current_rows c ON c.kind = 'shopper' AND c.id = r.customer_id),
parts AS (SELECT outcome, 1 AS times, quantity FROM judged
          UNION ALL SELECT 'counted_again', combinations - 1, quantity FROM judged WHERE outcome = 'in_mart')
SELECT outcome, CAST(coalesce(sum(times), 0) AS BIGINT) AS sales_rows, CAST(coalesce(sum(quantity * times), 0) AS BIGINT) AS quantity
FROM (VALUES ('no_promotion'), ('unknown_promotion'), ('no_current_promotion'), ('in_mart'), ('counted_again')) AS o(outcome)
LEFT JOIN parts USING (outcome) GROUP BY outcome
"""
