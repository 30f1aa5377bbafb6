"""DuckDB statements of the order-topic jobs, used to test the Spark jobs.

Each constant is one SELECT over the tables registered as views under their
own names.  They restate the decoding, stamping and lateness rules in plain
SQL, row by row, without any of the distributed machinery.
"""

_NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$"
_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
_ZULU = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"


def _instant_ms(up: str, zoned: str) -> str:
    """Epoch ms of upper-cased ISO text, or NULL."""
    return f"""(CASE WHEN regexp_matches({up}, '{zoned}')
        AND (right({up}, 1) = 'Z' OR (CAST(substr(right({up}, 6), 2, 2) AS INT) * 60
             + CAST(right({up}, 2) AS INT) <= 18 * 60 AND CAST(right({up}, 2) AS INT) < 60))
      THEN epoch_ms(try_strptime(substr({up}, 1, 19), '%Y-%m-%dT%H:%M:%S'))
        + CAST(rpad(substr(regexp_extract({up}, '^.{{19}}\\.(\\d+)', 1), 1, 3), 3, '0') AS BIGINT)
        - CASE WHEN right({up}, 1) = 'Z' THEN 0
               ELSE (CASE WHEN substr(right({up}, 6), 1, 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(substr(right({up}, 6), 2, 2) AS BIGINT) * 3600000
                       + CAST(right({up}, 2) AS BIGINT) * 60000) END
      END)"""


def java_double_text(x: str) -> str:
    """SQL text of a double as Spark's JSON writer prints it.

    Plain decimals from 0.001 up to but excluding 10^7, otherwise one digit,
    a point, the remaining digits and ``E<exponent>``; NaN and the infinities as
    quoted strings.
    """
    a = f"CAST(abs({x}) AS VARCHAR)"
    ip = f"split_part({a}, '.', 1)"
    fp = f"split_part({a}, '.', 2)"
    digits = f"""(CASE WHEN contains({a}, 'e') THEN replace(split_part({a}, 'e', 1), '.', '')
                   WHEN {ip} <> '0' THEN rtrim({ip} || {fp}, '0')
                   ELSE ltrim(rtrim({fp}, '0'), '0') END)"""
    exponent = f"""(CASE WHEN contains({a}, 'e') THEN CAST(split_part({a}, 'e', 2) AS INT)
                     WHEN {ip} <> '0' THEN length({ip}) - 1
                     ELSE -(length({fp}) - length(ltrim({fp}, '0')) + 1) END)"""
    sci = f"""(substr({digits}, 1, 1) || '.' || COALESCE(NULLIF(substr({digits}, 2), ''), '0') || 'E' || CAST({exponent} AS VARCHAR))"""
    return f"""(CASE WHEN isnan({x}) THEN '"NaN"'
      WHEN isinf({x}) AND {x} > 0 THEN '"Infinity"' WHEN isinf({x}) THEN '"-Infinity"'
      WHEN {x} = 0 THEN (CASE WHEN signbit({x}) THEN '-0.0' ELSE '0.0' END)
      WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN CAST({x} AS VARCHAR)
      ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END) || {sci} END)"""


def _text(v: str, t: str) -> str:
    return f"(CASE WHEN {t} = 'VARCHAR' THEN {v}->>'$' WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL ELSE CAST({v} AS VARCHAR) END)"


TOPIC_MESSAGES = "SELECT msg_partition, msg_offset, timezone('UTC', msg_ts) AS msg_ts, value FROM order_messages"
TOPIC_RUN_NOW = "SELECT date_trunc('millisecond', timezone('UTC', max(msg_ts))) AS run_now FROM order_messages"


def stamped_orders_cte(now_sql: str, messages_sql: str = TOPIC_MESSAGES, run_sql: str = TOPIC_RUN_NOW,
                       prefix: str = "WITH") -> str:
    """CTEs ending in ``flagged``: one row per message, decoded, stamped and judged.

    ``messages_sql`` yields (msg_partition, msg_offset, msg_ts, value) with msg_ts
    in UTC; arrival order is msg_ts, msg_partition, msg_offset.
    """
    return f"""
{prefix} run AS (
  {run_sql}
),
msgs AS (
  {messages_sql}
),
src AS (
  SELECT msg_partition, msg_offset, msg_ts, value,
    CASE WHEN value IS NULL THEN NULL
         WHEN json_valid(value) THEN value
         ELSE list_filter(
                [substr(value, 1, i) FOR i IN range(1, length(value) + 1) IF substr(value, i, 1) = '}}'],
                lambda s: json_valid(s))[1] END AS doc
  FROM msgs
),
obj AS (
  SELECT *, COALESCE(doc IS NOT NULL AND json_type(doc) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(doc, '"(?:[^"\\\\]|\\\\.)*"', '""', 'g'), '(^|[^A-Za-z0-9_])(NaN|-?Infinity)([^A-Za-z0-9_]|$)'), FALSE) AS is_obj
  FROM src
),
fields AS (
  SELECT o.msg_partition, o.msg_offset, e.key AS k, arg_max(e.value, e.id) AS v, arg_max(e.type, e.id) AS t
  FROM (SELECT msg_partition, msg_offset, doc FROM obj WHERE is_obj) o, json_each(o.doc) e
  WHERE e.key IN ('order_id', 'timestamp', 'country', 'amount')
  GROUP BY ALL
),
piv AS (
  SELECT msg_partition, msg_offset,
    max(v) FILTER (WHERE k = 'order_id') AS id_v, max(t) FILTER (WHERE k = 'order_id') AS id_t,
    max(v) FILTER (WHERE k = 'timestamp') AS ts_v, max(t) FILTER (WHERE k = 'timestamp') AS ts_t,
    max(v) FILTER (WHERE k = 'country') AS c_v, max(t) FILTER (WHERE k = 'country') AS c_t,
    max(v) FILTER (WHERE k = 'amount') AS a_v, max(t) FILTER (WHERE k = 'amount') AS a_t
  FROM fields GROUP BY ALL
),
typed AS (
  SELECT o.msg_partition, o.msg_offset, o.msg_ts, o.value, o.is_obj,
    {_text('p.id_v', 'p.id_t')} AS raw_order_id,
    {_text('p.ts_v', 'p.ts_t')} AS raw_timestamp,
    {_text('p.c_v', 'p.c_t')} AS raw_country,
    CASE WHEN NOT o.is_obj THEN NULL
         WHEN p.a_t IS NULL OR p.a_t = 'NULL' THEN 'defaulted'
         WHEN p.a_t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') THEN 'number'
         WHEN p.a_t = 'VARCHAR' AND (p.a_v->>'$') = '' THEN 'defaulted'
         WHEN p.a_t = 'VARCHAR' AND regexp_matches(p.a_v->>'$', '{_NUMERIC_TEXT}') THEN 'numeric_text'
         ELSE 'rejected' END AS amount_kind,
    p.a_v, p.id_t, p.ts_t, p.c_t
  FROM obj o LEFT JOIN piv p USING (msg_partition, msg_offset)
),
judged_kind AS (
  SELECT *,
    CASE amount_kind WHEN 'number' THEN CAST(a_v AS DOUBLE)
                     WHEN 'numeric_text' THEN CAST(a_v->>'$' AS DOUBLE)
                     WHEN 'defaulted' THEN 0.0 END AS raw_amount,
    (NOT is_obj OR COALESCE(id_t IN ('OBJECT', 'ARRAY'), FALSE) OR COALESCE(ts_t IN ('OBJECT', 'ARRAY'), FALSE)
      OR COALESCE(c_t IN ('OBJECT', 'ARRAY'), FALSE) OR amount_kind = 'rejected') AS malformed,
    {now_sql} AS now_ts
  FROM typed
),
decoded AS (
  SELECT msg_partition, msg_offset, msg_ts, value, is_obj, raw_country, amount_kind, raw_amount, malformed, now_ts,
    CASE WHEN malformed THEN 'ERROR' ELSE raw_order_id END AS order_id,
    CASE WHEN malformed THEN strftime(now_ts, '%Y-%m-%dT%H:%M:%S.%gZ') ELSE raw_timestamp END AS timestamp,
    CASE WHEN malformed THEN 'UNKNOWN' ELSE COALESCE(raw_country, 'UNKNOWN') END AS country,
    CASE WHEN malformed THEN 0.0 ELSE raw_amount END AS amount
  FROM judged_kind
),
parsed AS (
  SELECT *, {_instant_ms('upper(timestamp)', _ZONED)} AS parsed_ms,
            {_instant_ms('upper(timestamp)', _ZULU)} AS parsed_z_ms
  FROM decoded
),
stamped AS (
  SELECT *, COALESCE(parsed_ms, epoch_ms(now_ts)) AS event_ms, parsed_ms IS NULL AS fallback,
    COALESCE(parsed_ms, epoch_ms(now_ts)) // 60000 * 60000 AS windowStart,
    COALESCE(parsed_ms, epoch_ms(now_ts)) // 60000 * 60000 + 60000 AS windowEnd
  FROM parsed
),
judged AS (
  SELECT *, max(event_ms) OVER (ORDER BY msg_ts, msg_partition, msg_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before,
            max(event_ms) OVER (ORDER BY msg_ts, msg_partition, msg_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_seen
  FROM stamped
),
flagged AS (
  SELECT *, COALESCE(windowEnd + 5000 <= max_before, FALSE) AS late,
    (SELECT max(event_ms) FROM stamped) AS overall_max
  FROM judged
)
"""


STAMPED_ORDERS_CTE = stamped_orders_cte("(SELECT run_now FROM run)")
BACKFILL_ORDERS_CTE = stamped_orders_cte("date_trunc('millisecond', msg_ts)")

DECODE_ORDERS_SQL = STAMPED_ORDERS_CTE + """
SELECT msg_partition, msg_offset, order_id, timestamp, country, amount, malformed FROM decoded
"""

ORDER_EVENT_TIME_SQL = STAMPED_ORDERS_CTE + """
SELECT msg_partition, msg_offset, event_ms, make_timestamp(event_ms * 1000) AS event_time, fallback FROM stamped
"""

EVENT_TIME_Z_ONLY_SQL = STAMPED_ORDERS_CTE + """
SELECT msg_partition, msg_offset, COALESCE(parsed_z_ms, epoch_ms(now_ts)) AS event_ms, parsed_z_ms IS NULL AS fallback
FROM stamped
"""

COUNTRY_MINUTE_TOTALS_SQL = STAMPED_ORDERS_CTE + """
SELECT country, windowStart, windowStart + 60000 AS windowEnd, sum(amount) AS totalAmount
FROM stamped GROUP BY country, windowStart
"""

COUNTRY_HOUR_TOTALS_SQL = STAMPED_ORDERS_CTE + """
SELECT country, event_ms // 3600000 * 3600000 AS windowStart, event_ms // 3600000 * 3600000 + 3600000 AS windowEnd,
       sum(amount) AS totalAmount
FROM stamped GROUP BY ALL
"""

CLOSED_WINDOW_TOTALS_SQL = STAMPED_ORDERS_CTE + """
SELECT country, windowStart, windowStart + 60000 AS windowEnd, sum(amount) AS totalAmount
FROM stamped GROUP BY country, windowStart
HAVING windowStart + 65000 <= (SELECT max(event_ms) FROM stamped)
"""

ON_TIME_WINDOW_TOTALS_SQL = STAMPED_ORDERS_CTE + """
SELECT country, windowStart, windowStart + 60000 AS windowEnd, sum(amount) AS totalAmount
FROM flagged WHERE NOT late GROUP BY country, windowStart
"""

_EMITTED = """
SELECT country, windowStart, windowStart + 60000 AS windowEnd, sum(amount) AS totalAmount
FROM flagged WHERE NOT late GROUP BY country, windowStart
HAVING windowStart + 65000 <= (SELECT max(event_ms) FROM stamped)
"""

_WITH_VALUE = """
SELECT *, '{"country":' || to_json(country) || ',"windowStart":' || windowStart || ',"windowEnd":' || windowEnd
          || ',"totalAmount":' || """ + java_double_text("totalAmount") + """ || '}' AS value
FROM emitted
"""

ORDER_TOTALS_BATCH_SQL = STAMPED_ORDERS_CTE + ", emitted AS (" + _EMITTED + ")" + _WITH_VALUE
BACKFILL_WINDOW_TOTALS_SQL = BACKFILL_ORDERS_CTE + ", emitted AS (" + _EMITTED + ")" + _WITH_VALUE

OPEN_WINDOWS_AT_END_SQL = STAMPED_ORDERS_CTE + """
SELECT country, windowStart, windowStart + 60000 AS windowEnd, sum(amount) AS pendingAmount
FROM flagged WHERE NOT late GROUP BY country, windowStart
HAVING windowStart + 65000 > (SELECT max(event_ms) FROM stamped)
"""

WINDOW_FIRST_ORDER_SQL = STAMPED_ORDERS_CTE + """
SELECT country, windowStart,
  arg_min(order_id, (msg_ts, msg_partition, msg_offset)) AS first_order_id,
  arg_min(timestamp, (msg_ts, msg_partition, msg_offset)) AS first_timestamp,
  sum(amount) AS totalAmount
FROM flagged WHERE NOT late GROUP BY country, windowStart
HAVING windowStart + 65000 <= (SELECT max(event_ms) FROM stamped)
"""

WATERMARK_TRACE_SQL = STAMPED_ORDERS_CTE + """
SELECT msg_partition, msg_offset, event_ms, max_before, max_seen, max_seen - 5000 AS watermark_ms, late FROM flagged
"""

LATE_ORDERS_SQL = STAMPED_ORDERS_CTE + """
SELECT msg_partition, msg_offset, country, amount, event_ms, windowStart, max_before FROM flagged WHERE late
"""

LATE_TOTALS_BY_WINDOW_SQL = STAMPED_ORDERS_CTE + """
SELECT country, windowStart, count(*) AS lateOrders, sum(amount) AS lateAmount FROM flagged WHERE late GROUP BY ALL
"""

WATERMARK_JUMPS_SQL = STAMPED_ORDERS_CTE + """
SELECT msg_partition, msg_offset, max_seen - max_before AS jump_ms, malformed, fallback
FROM flagged WHERE max_before IS NOT NULL AND max_seen - max_before > 60000
"""

WINDOW_EMIT_TIMES_SQL = STAMPED_ORDERS_CTE + ", emitted AS (" + _EMITTED + """)
SELECT e.country, e.windowStart,
  arg_min(f.msg_partition, (f.msg_ts, f.msg_partition, f.msg_offset)) AS closed_by_partition,
  arg_min(f.msg_offset, (f.msg_ts, f.msg_partition, f.msg_offset)) AS closed_by_offset,
  min(f.msg_ts) AS closed_at,
  epoch_us(min(f.msg_ts)) // 1000 - e.windowEnd AS emit_delay_ms
FROM emitted e JOIN flagged f ON f.max_seen >= e.windowEnd + 5000
  AND (f.max_before IS NULL OR f.max_before < e.windowEnd + 5000)
GROUP BY e.country, e.windowStart, e.windowEnd
"""

LATENESS_BY_DELAY_SQL = STAMPED_ORDERS_CTE + """,
delays AS (SELECT unnest([0, 1, 2, 5, 10, 30, 60, 300]) AS delay_s),
per_row AS (
  SELECT d.delay_s, f.country, f.windowStart, f.windowEnd, f.amount, f.overall_max,
         COALESCE(f.windowEnd + d.delay_s * 1000 <= f.max_before, FALSE) AS late_d
  FROM flagged f, delays d
),
late AS (
  SELECT delay_s, count(*) FILTER (WHERE late_d) AS lateOrders,
         sum(CASE WHEN late_d THEN amount END) AS lateAmount
  FROM per_row GROUP BY delay_s
),
per_window AS (
  SELECT delay_s, country, windowStart, any_value(windowEnd) AS windowEnd, any_value(overall_max) AS overall_max,
         count(*) FILTER (WHERE NOT late_d) AS n_kept
  FROM per_row GROUP BY ALL
),
closed AS (
  SELECT delay_s, count(*) FILTER (WHERE n_kept > 0 AND windowEnd + delay_s * 1000 <= overall_max) AS closedWindows
  FROM per_window GROUP BY delay_s
)
SELECT delay_s, CAST(lateOrders AS BIGINT) AS lateOrders, COALESCE(lateAmount, 0.0) AS lateAmount, closedWindows
FROM late JOIN closed USING (delay_s)
"""

ARRIVAL_MINUTE_TOTALS_SQL = STAMPED_ORDERS_CTE + """
SELECT country, epoch_us(msg_ts) // 60000000 * 60000 AS windowStart, epoch_us(msg_ts) // 60000000 * 60000 + 60000 AS windowEnd,
       sum(amount) AS totalAmount
FROM decoded GROUP BY ALL
"""

DEDUPLICATED_MINUTE_TOTALS_SQL = STAMPED_ORDERS_CTE + """,
firsts AS (
  SELECT * FROM stamped
  QUALIFY value IS NULL OR row_number() OVER (PARTITION BY value ORDER BY msg_ts, msg_partition, msg_offset) = 1
)
SELECT country, windowStart, windowStart + 60000 AS windowEnd, sum(amount) AS totalAmount FROM firsts GROUP BY ALL
"""

MALFORMED_QUARANTINE_SQL = STAMPED_ORDERS_CTE + """
SELECT msg_partition, msg_offset, msg_ts, value FROM decoded WHERE malformed
"""

INGEST_QUALITY_PER_MINUTE_SQL = STAMPED_ORDERS_CTE + """,
copies AS (
  SELECT msg_partition, msg_offset,
    value IS NOT NULL AND row_number() OVER (PARTITION BY value ORDER BY msg_ts, msg_partition, msg_offset) > 1 AS is_copy
  FROM stamped
)
SELECT date_trunc('minute', f.msg_ts) AS arrival_minute, count(*) AS messages,
  count(*) FILTER (WHERE f.malformed) AS malformed,
  count(*) FILTER (WHERE NOT f.malformed AND f.fallback) AS fallbacks,
  count(*) FILTER (WHERE f.late) AS late,
  count(*) FILTER (WHERE c.is_copy) AS copies
FROM flagged f JOIN copies c USING (msg_partition, msg_offset)
GROUP BY ALL
"""

TIMESTAMP_SHAPE_COUNTS_SQL = STAMPED_ORDERS_CTE + """
SELECT CASE WHEN timestamp IS NULL THEN 'missing'
            WHEN regexp_matches(upper(timestamp), '""" + _ZULU + """') THEN 'zulu'
            WHEN regexp_matches(upper(timestamp), '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?[+-]\\d{2}:\\d{2}$') THEN 'offset'
            WHEN regexp_matches(upper(timestamp), '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?$') THEN 'no_zone'
            ELSE 'other' END AS shape,
  count(*) AS messages, count(*) FILTER (WHERE parsed_ms IS NOT NULL) AS parsed,
  count(*) FILTER (WHERE parsed_z_ms IS NOT NULL) AS parsed_z_only
FROM stamped WHERE NOT malformed GROUP BY ALL
"""

AMOUNT_SHAPE_COUNTS_SQL = STAMPED_ORDERS_CTE + """
SELECT amount_kind AS kind, count(*) AS messages, sum(raw_amount) AS amount FROM decoded WHERE is_obj GROUP BY ALL
"""

REPEATED_ORDER_MESSAGES_SQL = """
SELECT value, count(*) AS copies, timezone('UTC', min(msg_ts)) AS first_ts, timezone('UTC', max(msg_ts)) AS last_ts
FROM order_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

TOPIC_OFFSET_AUDIT_SQL = """
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
  max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing,
  timezone('UTC', min(msg_ts)) AS first_ts, timezone('UTC', max(msg_ts)) AS last_ts,
  count(*) FILTER (WHERE value IS NULL) AS null_values
FROM order_messages GROUP BY msg_partition
"""

CONFLICTING_ORDER_IDS_SQL = STAMPED_ORDERS_CTE + """
SELECT order_id, count(*) AS messages, count(DISTINCT (timestamp, country, amount)) AS variants,
  min(amount) AS amount_min, max(amount) AS amount_max
FROM decoded WHERE NOT malformed AND order_id IS NOT NULL GROUP BY order_id
HAVING count(DISTINCT (timestamp, country, amount)) >= 2
"""

UNKNOWN_GROUP_BREAKDOWN_SQL = STAMPED_ORDERS_CTE + """
SELECT windowStart, count(*) FILTER (WHERE malformed) AS sentinels,
  count(*) FILTER (WHERE NOT malformed AND raw_country IS NULL) AS no_country,
  count(*) FILTER (WHERE NOT malformed AND raw_country = 'UNKNOWN') AS named,
  sum(amount) AS amount
FROM stamped WHERE country = 'UNKNOWN' GROUP BY windowStart
"""

NORMALIZED_ORDER_JSON_SQL = STAMPED_ORDERS_CTE + """
SELECT msg_partition, msg_offset,
  '{"order_id":' || COALESCE(to_json(order_id), 'null') || ',"timestamp":' || COALESCE(to_json(timestamp), 'null')
  || ',"country":' || to_json(country) || ',"amount":' || """ + java_double_text("amount") + """ || '}' AS value
FROM decoded WHERE NOT malformed
"""
