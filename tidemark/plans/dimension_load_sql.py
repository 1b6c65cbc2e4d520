"""Reference SQL (DuckDB dialect) for the load and the repair of the dimension tables."""

from __future__ import annotations

_NAMES = {"products": ("product_id", "product_name"), "categories": ("category_id", "category_name"),
          "departments": ("department_id", "department_name"), "promotions": ("promo_id", "promo_name"),
          "stores": ("store_id", "store_name"), "shoppers": ("customer_id", "customer_name")}


def _date(column: str, missing: str) -> str:
    return (f"CASE WHEN {column} IS NULL THEN DATE '{missing}' WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({column}, '%Y-%m-%d') AS DATE) END AS {column}")


DIMENSION_TABLES_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS dimension, {key} AS key_id, substring({name}, 1, 128) AS name, {_date('effective_from', '1900-01-01')}, "
    f"{_date('effective_to', '9999-12-31')}, is_current, version_number FROM {table}" for table, (key, name) in _NAMES.items())


def _repaired(table: str, key: str, name: str) -> str:
    day = lambda c: f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    return f"""
SELECT '{table}' AS dimension, key_id, version_number, name, s AS effective_from, u AS effective_to, CAST(u = DATE '9999-12-31' AS INTEGER) AS is_current
FROM (SELECT *, coalesce(CAST(lead(s) OVER (PARTITION BY key_id ORDER BY s) - INTERVAL 1 DAY AS DATE), e) AS u
      FROM (SELECT *, CASE WHEN t >= s THEN t ELSE DATE '9999-12-31' END AS e
            FROM (SELECT {key} AS key_id, version_number, {name} AS name, {day('effective_to')} AS t,
                         CASE WHEN effective_from IS NULL THEN DATE '1900-01-01' ELSE {day('effective_from')} END AS s FROM {table})
            WHERE s IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key_id, s ORDER BY version_number DESC, e DESC, name) = 1))"""


DIMENSION_REPAIR_SQL = " UNION ALL ".join(_repaired(table, key, name) for table, (key, name) in _NAMES.items())
