"""Reference SQL (DuckDB dialect) for the history queries that have a closed form, over a
view named ``source_extracts``. Whole seconds are rounded half up, as in the jobs."""

from __future__ import annotations

_ROUND = "CAST(to_timestamp(floor((epoch_us(update_dt) + 500000) / 1000000)) AT TIME ZONE 'UTC' AS TIMESTAMP)"

SCD2_CAPTURE_INCREMENT_SQL = f"""
SELECT DISTINCT id, val, {_ROUND} AS update_dt, TIMESTAMP '2024-02-05 06:00:00' AS processed_dt
FROM source_extracts
WHERE extract_at = TIMESTAMP '2024-02-05 06:00:00' AND {_ROUND} > TIMESTAMP '2024-02-01 06:00:00'
"""

SCD2_DETECT_DELETES_SQL = """
SELECT DISTINCT id, TIMESTAMP '2024-02-05 06:00:00' AS deleted_at FROM source_extracts
WHERE extract_at = TIMESTAMP '2024-02-04 06:00:00' AND id IS NOT NULL
  AND id NOT IN (SELECT id FROM source_extracts WHERE extract_at = TIMESTAMP '2024-02-05 06:00:00' AND id IS NOT NULL)
"""

SCD2_HISTORY_FROM_CHANGE_LOG_SQL = f"""
WITH log AS (SELECT DISTINCT id, val, {_ROUND} AS ts FROM source_extracts WHERE id IS NOT NULL AND update_dt IS NOT NULL),
one AS (SELECT id, val, ts FROM (SELECT *, row_number() OVER (PARTITION BY id, ts ORDER BY val DESC NULLS LAST) AS rn
                                 FROM log) WHERE rn = 1),
marked AS (SELECT *, row_number() OVER w AS rn, lag(val) OVER w AS prev FROM one WINDOW w AS (PARTITION BY id ORDER BY ts)),
kept AS (SELECT id, val, ts FROM marked WHERE rn = 1 OR prev IS DISTINCT FROM val)
SELECT id, val, ts AS effective_from,
       COALESCE(lead(ts) OVER (PARTITION BY id ORDER BY ts) - INTERVAL 1 SECOND, TIMESTAMP '9999-12-31 23:59:59') AS effective_to,
       'N' AS deleted_flg
FROM kept
"""

LATEST_ROW_PER_KEY_SQL = f"""
WITH d AS (SELECT DISTINCT id, val, update_dt FROM source_extracts WHERE id IS NOT NULL AND update_dt IS NOT NULL)
SELECT id, val, update_dt FROM d WHERE update_dt = (SELECT max(update_dt) FROM d d2 WHERE d2.id = d.id)
"""

SOURCE_KEY_CONSTRAINTS_SQL = """
SELECT extract_at, COUNT(*) AS rows, COUNT(*) FILTER (WHERE id IS NULL) AS null_id,
  (SELECT COUNT(*) FROM (SELECT id FROM source_extracts s2 WHERE s2.extract_at = s.extract_at AND id IS NOT NULL
                         GROUP BY id HAVING COUNT(*) > 1)) AS duplicate_keys,
  COUNT(*) FILTER (WHERE length(val) > 50) AS long_val, COUNT(*) FILTER (WHERE update_dt IS NULL) AS null_update_dt
FROM source_extracts s GROUP BY extract_at
"""

# The mark after each run is the running maximum of captured change times; a run captures
# the distinct rows newer than the mark left by the runs before it.
SCD2_LOAD_STATE_SQL = f"""
WITH rows AS (SELECT DISTINCT extract_at, id, val, {_ROUND} AS ts FROM source_extracts WHERE id IS NOT NULL),
per_run AS (SELECT extract_at, max(ts) AS mx FROM rows GROUP BY extract_at),
marks AS (SELECT extract_at,
                 greatest(COALESCE(max(mx) OVER (ORDER BY extract_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                   TIMESTAMP '1900-01-01'), TIMESTAMP '1900-01-01') AS mark_before,
                 greatest(COALESCE(max(mx) OVER (ORDER BY extract_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                                   TIMESTAMP '1900-01-01'), TIMESTAMP '1900-01-01') AS mark_after
          FROM per_run)
SELECT 'source_extracts' AS table_name, m.extract_at AS run_at,
       CAST(COUNT(r.ts) AS BIGINT) AS captured_rows, m.mark_after AS max_update_dt
FROM marks m LEFT JOIN rows r ON r.extract_at = m.extract_at AND r.ts > m.mark_before
GROUP BY m.extract_at, m.mark_after
"""

# Over a view ``history`` and the extracts: every version on every day that it covers the start or end of.
STATUS_MOVEMENTS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(CAST(extract_at AS DATE)), max(CAST(extract_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
              FROM source_extracts),
live AS (SELECT * FROM history WHERE deleted_flg = 'N'),
ends AS (SELECT day, id, val, TRUE AS a, FALSE AS b FROM days JOIN live ON day BETWEEN effective_from AND effective_to
         UNION ALL SELECT day, id, val, FALSE, TRUE FROM days JOIN live ON day + INTERVAL 1 DAY BETWEEN effective_from AND effective_to),
held AS (SELECT day, id, val, bool_or(a) AS a, bool_or(b) AS b FROM ends GROUP BY day, id, val)
SELECT day, val AS status, count(*) FILTER (WHERE a) AS keys_at_start, count(*) FILTER (WHERE b AND NOT a) AS keys_entered,
       count(*) FILTER (WHERE a AND NOT b) AS keys_left, count(*) FILTER (WHERE b) AS keys_at_end
FROM held GROUP BY day, val
"""
