"""Reference SQL (DuckDB dialect) for the people analytics, over a view named ``people``."""

from __future__ import annotations

from tidemark.plans.people import COUNTRY_REGIONS, SALARY_BANDS


def _trimmed(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def lenient_bigint_sql(c: str) -> str:
    t = _trimmed(c)
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
            f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38,10))) AS BIGINT) END)")


def lenient_date_sql(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)")


TYPED_PEOPLE = f"""(SELECT person_id, name, phone, email, country, country_code, job, company,
  {lenient_bigint_sql('salary')} AS salary, {lenient_date_sql('birthdate')} AS birthdate,
  {lenient_date_sql('registration_date')} AS registration_date FROM people)"""

_REGIONS = "(VALUES " + ", ".join("('{}', '{}')".format(c.replace("'", "''"), r) for c, r in COUNTRY_REGIONS) + \
    ") AS regions(country, region)"
_BANDS = "(VALUES " + ", ".join(f"({lo}, {hi}, '{lvl}')" for lo, hi, lvl in SALARY_BANDS) + \
    ") AS bands(min_salary, max_salary, level)"

PEOPLE_TYPED_SQL = f"SELECT * FROM {TYPED_PEOPLE}"
PEOPLE_HIGH_SALARY_SQL = f"SELECT name, salary, phone, country FROM {TYPED_PEOPLE} WHERE salary > 10000"
PEOPLE_REGISTERED_AFTER_SQL = \
    f"SELECT name, salary, phone, country FROM {TYPED_PEOPLE} WHERE registration_date > DATE '2024-06-01'"
PEOPLE_COUNTRY_LOW_SALARY_SQL = \
    f"SELECT name, salary, phone, country FROM {TYPED_PEOPLE} WHERE country = 'Korea' AND salary < 5000"
PEOPLE_COUNTRY_PHONE_PREFIX_SQL = \
    f"SELECT name, salary, phone, country FROM {TYPED_PEOPLE} WHERE country = 'Korea' AND starts_with(phone, '001')"
PEOPLE_COUNTRY_CODE_PREFIX_SQL = \
    f"SELECT name, salary, phone, country FROM {TYPED_PEOPLE} WHERE starts_with(country_code, 'H')"
PEOPLE_AVG_SALARY_BY_COUNTRY_SQL = \
    f"SELECT avg(salary) AS avg_salary, country FROM {TYPED_PEOPLE} GROUP BY country"
PEOPLE_BIRTHDATE_RANGE_BY_JOB_SQL = \
    f"SELECT min(birthdate) AS min_birthdate, max(birthdate) AS max_birthdate, job FROM {TYPED_PEOPLE} GROUP BY job"
PEOPLE_COUNT_BY_COMPANY_SQL = "SELECT COUNT(*) AS count_empl, company FROM people GROUP BY company"
PEOPLE_COUNT_BY_COUNTRY_SQL = \
    "SELECT country, COUNT(*) AS total_rows FROM people GROUP BY country ORDER BY country DESC NULLS LAST"
PEOPLE_SALARY_MIN_MAX_SQL = f"SELECT max(salary) AS max_salary, min(salary) AS min_salary FROM {TYPED_PEOPLE}"
PEOPLE_AVG_SALARY_IN_REGION_SQL = f"""
SELECT p.country, avg(p.salary) AS avg_asia_salary
FROM {TYPED_PEOPLE} p JOIN {_REGIONS} ON p.country = regions.country
WHERE regions.region = 'Asia' GROUP BY p.country
"""
PEOPLE_COUNTRY_WITH_SALARY_SQL = f"""
SELECT salary, job, company, name AS first_name, email, registration_date AS reg_date
FROM {TYPED_PEOPLE} WHERE country = 'Korea' AND salary IS NOT NULL
"""
PEOPLE_DISTINCT_SALARIES_SQL = \
    f"SELECT raw_salary, {lenient_bigint_sql('raw_salary')} AS salary FROM (SELECT DISTINCT salary AS raw_salary FROM people)"
SALARY_BAND_JOIN_SQL = f"""
SELECT p.person_id, p.salary, bands.min_salary::BIGINT AS min_salary, bands.max_salary::BIGINT AS max_salary, bands.level
FROM {TYPED_PEOPLE} p LEFT JOIN {_BANDS} ON p.salary BETWEEN bands.min_salary AND bands.max_salary
"""
SALARY_BAND_COUNTS_SQL = f"SELECT level, COUNT(*) AS joined_rows FROM ({SALARY_BAND_JOIN_SQL}) GROUP BY level"
PEOPLE_SALARY_RANGE_EXPORT_SQL = f"""
SELECT p.person_id, p.name, p.country, p.salary, regions.region,
       CASE WHEN p.salary < 5000 THEN 'low' WHEN p.salary <= 10000 THEN 'medium'
            WHEN p.salary IS NOT NULL THEN 'high' END AS salary_range
FROM {TYPED_PEOPLE} p LEFT JOIN {_REGIONS} ON p.country = regions.country
"""
_SELECTION = f"""(SELECT registration_date AS reg_date FROM {TYPED_PEOPLE}
                  WHERE country = 'Korea' AND salary IS NOT NULL)"""
PEOPLE_LAYOUTS_READBACK_SQL = f"""
SELECT layout, (SELECT COUNT(*) FROM {_SELECTION}) AS total_rows,
       (SELECT COUNT(*) FROM {_SELECTION} WHERE reg_date BETWEEN DATE '2023-05-01' AND DATE '2023-05-31') AS rows_in_month
FROM (VALUES ('default'), ('one_file'), ('by_reg_date'), ('by_reg_date_repartitioned'),
             ('by_reg_date_coalesced')) AS l(layout)
"""
