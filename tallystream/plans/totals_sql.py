"""DuckDB statements of the output-topic jobs, used to test the Spark jobs."""

from tallystream.plans.orders_sql import ORDER_TOTALS_BATCH_SQL, java_double_text

_INTEGRAL = "('UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')"
_NUMBER = "('UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE')"

DECODED_TOTALS_CTE = f"""
WITH src AS (
  SELECT msg_partition, msg_offset, timezone('UTC', msg_ts) AS msg_ts, value,
    CASE WHEN value IS NULL THEN NULL
         WHEN json_valid(value) THEN value
         ELSE list_filter(
                [substr(value, 1, i) FOR i IN range(1, length(value) + 1) IF substr(value, i, 1) = '}}'],
                lambda s: json_valid(s))[1] END AS doc
  FROM total_messages
),
obj AS (
  SELECT *, COALESCE(doc IS NOT NULL AND json_type(doc) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(doc, '"(?:[^"\\\\]|\\\\.)*"', '""', 'g'), '(^|[^A-Za-z0-9_])(NaN|-?Infinity)([^A-Za-z0-9_]|$)'), FALSE) AS is_obj
  FROM src
),
fields AS (
  SELECT o.msg_partition, o.msg_offset, e.key AS k, arg_max(e.value, e.id) AS v, arg_max(e.type, e.id) AS t
  FROM (SELECT msg_partition, msg_offset, doc FROM obj WHERE is_obj) o, json_each(o.doc) e
  WHERE e.key IN ('country', 'windowStart', 'windowEnd', 'totalAmount') GROUP BY ALL
),
piv AS (
  SELECT msg_partition, msg_offset,
    max(v) FILTER (WHERE k = 'country') AS c_v, max(t) FILTER (WHERE k = 'country') AS c_t,
    max(v) FILTER (WHERE k = 'windowStart') AS s_v, max(t) FILTER (WHERE k = 'windowStart') AS s_t,
    max(v) FILTER (WHERE k = 'windowEnd') AS e_v, max(t) FILTER (WHERE k = 'windowEnd') AS e_t,
    max(v) FILTER (WHERE k = 'totalAmount') AS a_v, max(t) FILTER (WHERE k = 'totalAmount') AS a_t
  FROM fields GROUP BY ALL
),
checked AS (
  SELECT o.*, p.*, COALESCE(o.is_obj AND p.c_t = 'VARCHAR' AND p.s_t IN {_INTEGRAL} AND p.e_t IN {_INTEGRAL}
      AND p.a_t IN {_NUMBER}, FALSE) AS ok
  FROM obj o LEFT JOIN piv p USING (msg_partition, msg_offset)
),
decoded AS (
  SELECT msg_partition, msg_offset, msg_ts, value, doc,
    CASE WHEN ok THEN c_v->>'$' END AS country,
    CASE WHEN ok THEN CAST(s_v AS BIGINT) END AS windowStart,
    CASE WHEN ok THEN CAST(e_v AS BIGINT) END AS windowEnd,
    CASE WHEN ok THEN CAST(a_v AS DOUBLE) END AS totalAmount,
    NOT ok AS malformed
  FROM checked
),
latest AS (
  SELECT country, windowStart,
    arg_max(windowEnd, (msg_ts, msg_partition, msg_offset)) AS windowEnd,
    arg_max(totalAmount, (msg_ts, msg_partition, msg_offset)) AS totalAmount,
    max(msg_ts) AS emitted_at, count(*) AS emissions
  FROM decoded WHERE NOT malformed GROUP BY country, windowStart
)
"""

DECODE_TOTALS_SQL = DECODED_TOTALS_CTE + """
SELECT msg_partition, msg_offset, country, windowStart, windowEnd, totalAmount, malformed FROM decoded
"""

LATEST_TOTALS_UPSERT_SQL = DECODED_TOTALS_CTE + """
SELECT country, windowStart, windowEnd, totalAmount, emitted_at, emissions FROM latest
"""

TOTALS_UPSERT_STREAM_SQL = DECODED_TOTALS_CTE + """
SELECT country, windowStart, windowEnd, totalAmount, emitted_at FROM latest
"""

DUPLICATE_TOTAL_EMISSIONS_SQL = DECODED_TOTALS_CTE + """
SELECT country, windowStart, count(*) AS emissions, count(DISTINCT totalAmount) AS distinct_totals,
  min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM decoded WHERE NOT malformed GROUP BY country, windowStart HAVING count(*) >= 2
"""

TOTALS_JSON_ROUNDTRIP_SQL = DECODED_TOTALS_CTE + """
SELECT msg_partition, msg_offset,
  '{"country":' || to_json(country) || ',"windowStart":' || windowStart || ',"windowEnd":' || windowEnd
    || ',"totalAmount":' || """ + java_double_text("totalAmount") + """ || '}' AS value,
  len(list_distinct(json_keys(doc))) = 4 AS same
FROM decoded WHERE NOT malformed
"""

TOTALS_RECONCILIATION_SQL = (
    "WITH computed AS ("
    + ORDER_TOTALS_BATCH_SQL
    + "), emitted AS ("
    + DECODED_TOTALS_CTE
    + """ SELECT country, windowStart, totalAmount FROM latest)
SELECT COALESCE(c.country, e.country) AS country, COALESCE(c.windowStart, e.windowStart) AS windowStart,
  c.totalAmount AS computed, e.totalAmount AS emitted,
  CASE WHEN c.country IS NOT NULL AND e.country IS NOT NULL THEN c.totalAmount - e.totalAmount END AS diff,
  CASE WHEN c.country IS NULL THEN 'missing_computed' WHEN e.country IS NULL THEN 'missing_emitted'
       WHEN abs(c.totalAmount - e.totalAmount) <= 0.005 THEN 'match' ELSE 'differs' END AS status
FROM computed c FULL OUTER JOIN emitted e ON c.country = e.country AND c.windowStart = e.windowStart
"""
)
