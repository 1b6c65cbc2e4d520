"""Reference SQL (DuckDB dialect) for the lab screening queries, over views named after the
raw tables (``lab_results``, ``lab_tests``, ``people``)."""

from __future__ import annotations

from tidemark.plans.screening import HIGH, LOW, NEGATIVE, NORMAL


def local_number_sql(c: str) -> str:
    t = f"regexp_replace(replace(replace({c}, chr(160), ''), ',', '.'), '^\\s+|\\s+$', '', 'g')"
    v = f"TRY_CAST({t} AS FLOAT)"
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
            f"AND isfinite({v}) THEN {v} END)")


# Stated here as well as in the queries, so that a wrong spelling in either shows.
_MAPPING = """(VALUES
  ('Положительный', 'Положительный'), ('Отрицательный', 'Отрицательный'),
  ('Положительно', 'Положительный'), ('Отрицательно', 'Отрицательный'),
  ('Положит.', 'Положительный'), ('Отриц.', 'Отрицательный'),
  ('Пол', 'Положительный'), ('Отр', 'Отрицательный'),
  ('+', 'Положительный'), ('-', 'Отрицательный')) AS m(raw_value, clean_value)"""

LAB_TEST_RANGES_SQL = f"""
SELECT id, name, is_simple, {local_number_sql('min_value')} AS min_value, {local_number_sql('max_value')} AS max_value
FROM lab_tests
"""

LAB_LABEL_NORMALIZATION_SQL = f"""
SELECT r.an_value, m.clean_value, r.occurrences
FROM (SELECT an_value, COUNT(*) AS occurrences FROM lab_results GROUP BY an_value) r
LEFT JOIN {_MAPPING} ON r.an_value = m.raw_value
"""

_FULL_REPORT_CTE = f"""
WITH pat AS (SELECT DISTINCT * FROM people),
t AS ({LAB_TEST_RANGES_SQL}),
r AS (SELECT *, {local_number_sql('an_value')} AS v FROM lab_results WHERE sheet = 'hard'),
rep AS (
  SELECT p.person_id AS patient_id, p.phone AS patient_phone, p.name AS patient_name,
         t.id AS analysis_id, t.name AS analysis_name,
         CASE WHEN t.is_simple = 'N' THEN
                CASE WHEN r.v IS NULL THEN NULL
                     WHEN t.max_value IS NOT NULL AND r.v > t.max_value THEN '{HIGH}'
                     WHEN t.min_value IS NOT NULL AND r.v < t.min_value THEN '{LOW}'
                     ELSE '{NORMAL}' END
              WHEN t.is_simple = 'Y' THEN m.clean_value END AS conclusion
  FROM r JOIN pat p ON r.med_id = p.person_id
  JOIN t ON r.an_id = t.id
  LEFT JOIN {_MAPPING} ON r.an_value = m.raw_value),
full_report AS (
  SELECT *, CASE WHEN conclusion IN ('{NORMAL}', '{NEGATIVE}') THEN TRUE WHEN conclusion IS NULL THEN NULL
                 ELSE FALSE END AS is_normal FROM rep)
"""

LAB_FULL_REPORT_SQL = _FULL_REPORT_CTE + "SELECT * FROM full_report"

LAB_ABNORMAL_COUNTS_SQL = _FULL_REPORT_CTE + """
SELECT patient_id, analysis_id, conclusion, is_normal,
       CAST(COUNT(*) FILTER (WHERE is_normal = FALSE) OVER (PARTITION BY patient_id) AS BIGINT) AS not_normal_count
FROM full_report
"""

LAB_SCREENING_SQL = _FULL_REPORT_CTE + """,
counted AS (SELECT *, COUNT(*) FILTER (WHERE is_normal = FALSE) OVER (PARTITION BY patient_id) AS n FROM full_report)
SELECT patient_phone, patient_name, analysis_name, conclusion FROM counted WHERE n >= 2 AND is_normal = FALSE
"""

# Blank cells do not tell an empty text from a missing one.
LAB_REPORT_WORKBOOK_SQL = f"""
SELECT NULLIF(patient_phone, '') AS patient_phone, NULLIF(patient_name, '') AS patient_name,
       NULLIF(analysis_name, '') AS analysis_name, conclusion
FROM ({LAB_SCREENING_SQL})
"""

LAB_VALUE_PARSE_FAILURES_SQL = f"""
SELECT workbook, sheet, row_no, med_id, an_id, an_value FROM lab_results
WHERE sheet = 'hard' AND an_id IN (SELECT id FROM lab_tests WHERE is_simple = 'N')
  AND an_value IS NOT NULL AND {local_number_sql('an_value')} IS NULL
"""

REPORT_EXPORT_BY_GROUP_SQL = f"""
SELECT COALESCE(substring(patient_phone, 1, 4), '') AS group_value, CAST(COUNT(*) AS BIGINT) AS file_rows,
       CAST(4 AS INTEGER) AS columns_written
FROM ({LAB_SCREENING_SQL}) GROUP BY ALL
"""

LAB_ABNORMAL_RATE_BY_TEST_SQL = _FULL_REPORT_CTE + """
SELECT analysis_id, analysis_name, CAST(COUNT(*) AS BIGINT) AS results, CAST(COUNT(is_normal) AS BIGINT) AS classified,
       CAST(COUNT(*) FILTER (WHERE is_normal = FALSE) AS BIGINT) AS abnormal,
       CAST(CASE WHEN COUNT(is_normal) = 0 THEN NULL
                 ELSE (2 * COUNT(*) FILTER (WHERE is_normal = FALSE) * 10000 + COUNT(is_normal)) // (2 * COUNT(is_normal))
            END * 0.0001 AS DECIMAL(6,4)) AS abnormal_share
FROM full_report GROUP BY ALL
"""

LAB_PATIENT_SUMMARY_SQL = _FULL_REPORT_CTE + """
SELECT patient_id, patient_phone, patient_name, COUNT(*) AS results, COUNT(*) FILTER (WHERE NOT is_normal) AS abnormal_results,
       COUNT(DISTINCT analysis_id) FILTER (WHERE NOT is_normal) AS abnormal_tests
FROM full_report GROUP BY ALL
"""

_SPELLED_POSITIVE = "('Положительный', 'Положительно', 'Положит.', 'Пол', '+')"

LAB_CALL_LIST_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM lab_results WHERE sheet = 'hard'), t AS ({LAB_TEST_RANGES_SQL}),
abnormal AS (SELECT med_id, workbook, count(*) AS n FROM r JOIN t ON r.an_id = t.id
             WHERE (is_simple = 'N' AND ({local_number_sql('an_value')} > max_value OR {local_number_sql('an_value')} < min_value))
                OR (is_simple = 'Y' AND an_value IN {_SPELLED_POSITIVE}) GROUP BY ALL),
counted AS (SELECT med_id, workbook, sum(n) OVER (PARTITION BY med_id ORDER BY workbook) AS total FROM abnormal)
SELECT person_id AS patient_id, phone AS patient_phone, p.name AS patient_name, workbook, CAST(total AS BIGINT) AS abnormal_results
FROM (SELECT * FROM counted WHERE total >= 2 QUALIFY row_number() OVER (PARTITION BY med_id ORDER BY workbook) = 1)
JOIN (SELECT DISTINCT * FROM people) p ON med_id = person_id
"""
