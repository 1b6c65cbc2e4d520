"""Reference SQL (DuckDB dialect) for the message queries, over a view ``sale_messages``.
The stream queries are checked against their batch equivalents: in complete mode every
message still counts, so the final result equals the query run over the whole log."""

from __future__ import annotations

_DECODED = """
(SELECT topic, "partition", "offset", broker_time, key, value, CASE WHEN ok THEN j ELSE '{}' END AS v, ok
 FROM (SELECT *, json_type(j) = 'OBJECT' AS ok
       FROM (SELECT topic, "partition", "offset", "timestamp" AS broker_time, key, value,
                    CASE WHEN json_valid(decode(value)) THEN decode(value) ELSE 'null' END AS j
             FROM sale_messages WHERE topic = 'sales')))
"""

_FIELDS = """
  CASE WHEN ok AND json_type(v, '$.product') = 'VARCHAR' THEN json_extract_string(v, '$.product') END AS product_name,
  CASE WHEN ok AND json_type(v, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(v, '$.amount') AS DOUBLE) END AS amount,
  CASE WHEN ok AND json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT')
       THEN to_timestamp(CAST(json_extract(v, '$.timestamp') AS BIGINT)) END AS event_time
"""

SALE_MESSAGE_DECODE_SQL = f"SELECT \"partition\", \"offset\", broker_time, {_FIELDS} FROM {_DECODED}"

_EVENTS = f"(SELECT {_FIELDS} FROM {_DECODED})"

# Messages with equal keys and values are one event; without a key each is its own.
SALE_EVENTS_TABLE_SQL = f"""
SELECT message_key, product_name, amount, event_time, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM (SELECT key AS message_key, {_FIELDS} FROM {_DECODED}
      QUALIFY key IS NULL OR row_number() OVER (PARTITION BY key, value ORDER BY "partition", "offset") = 1)
WHERE product_name IS NOT NULL AND event_time IS NOT NULL
"""


def _window(col: str, size: int) -> str:
    start = f"to_timestamp(floor(epoch({col}) / {size}) * {size})"
    return f"{start} AS window_start, {start} + INTERVAL {size} SECOND AS window_end"


WINDOWED_REVENUE_BATCH_SQL = f"""
SELECT product_name, {_window('event_time', 10)}, sum(amount) AS total_revenue, COUNT(*) AS messages
FROM {_EVENTS} WHERE product_name IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
"""

WINDOWED_REVENUE_STREAM_SQL = f"""
SELECT {_window('event_time', 10)}, sum(amount) AS total_revenue
FROM {_EVENTS} WHERE product_name = 'Snack Box 30' AND event_time IS NOT NULL
GROUP BY ALL
"""

WINDOWED_COUNT_STREAM_SQL = f"""
SELECT {_window('"timestamp"', 5)},
       COUNT(*) FILTER (WHERE regexp_matches(t, '^[+-]?[0-9]+$') AND TRY_CAST(t AS INTEGER) IS NOT NULL) AS valid_count
FROM (SELECT "timestamp", regexp_replace(decode(value), '^\\s+|\\s+$', '', 'g') AS t
      FROM sale_messages WHERE topic = 'numbers')
GROUP BY ALL
"""

SALE_LATENESS_SQL = f"""
WITH arrived AS (SELECT amount, epoch(event_time) - coalesce(max(epoch(event_time)) OVER (
                          ORDER BY broker_time, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), epoch(event_time)) AS ahead
                 FROM (SELECT broker_time, "partition", "offset", {_FIELDS} FROM {_DECODED}) WHERE event_time IS NOT NULL)
SELECT delay_seconds, count(ahead) AS late_messages, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS late_amount
FROM (VALUES (10), (30), (60), (300), (900), (3600)) AS d(delay_seconds) LEFT JOIN arrived ON -ahead > delay_seconds GROUP BY delay_seconds
"""
