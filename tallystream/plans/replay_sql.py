"""DuckDB statements of the replay jobs, used to test the Spark jobs."""

from tallystream.plans.orders_sql import _EMITTED, _WITH_VALUE, stamped_orders_cte

_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def _instant_us(up: str) -> str:
    return f"""(CASE WHEN regexp_matches({up}, '{_ZONED}')
        AND (right({up}, 1) = 'Z' OR (CAST(substr(right({up}, 6), 2, 2) AS INT) * 60
             + CAST(right({up}, 2) AS INT) <= 18 * 60 AND CAST(right({up}, 2) AS INT) < 60))
      THEN epoch_us(try_strptime(substr({up}, 1, 19), '%Y-%m-%dT%H:%M:%S'))
        + CAST(rpad(substr(regexp_extract({up}, '^.{{19}}\\.(\\d+)', 1), 1, 6), 6, '0') AS BIGINT)
        - CASE WHEN right({up}, 1) = 'Z' THEN 0
               ELSE (CASE WHEN substr(right({up}, 6), 1, 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(substr(right({up}, 6), 2, 2) AS BIGINT) * 3600000000
                       + CAST(right({up}, 2) AS BIGINT) * 60000000) END
      END)"""


LINES_CTE = f"""
WITH raw AS (
  SELECT file_path, line_no, line,
    NOT COALESCE(regexp_matches(line, '\\S'), FALSE) AS blank,
    regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS trimmed
  FROM order_lines
),
docs AS (
  SELECT *, CASE WHEN NOT blank AND json_valid(trimmed)
        AND NOT regexp_matches(regexp_replace(trimmed, '"(?:[^"\\\\]|\\\\.)*"', '""', 'g'),
                               '(^|[^A-Za-z0-9_])(NaN|-?Infinity)([^A-Za-z0-9_]|$)')
      THEN trimmed END AS doc
  FROM raw
),
objs AS (
  SELECT *, COALESCE(doc IS NOT NULL AND json_type(doc) = 'OBJECT', FALSE) AS ok FROM docs
),
ts AS (
  SELECT o.file_path, o.line_no, arg_max(e.value, e.id) AS ts_v, arg_max(e.type, e.id) AS ts_t
  FROM (SELECT file_path, line_no, doc FROM objs WHERE ok) o, json_each(o.doc) e
  WHERE e.key = 'timestamp' GROUP BY ALL
),
timed AS (
  SELECT o.*, t.ts_t,
    CASE WHEN t.ts_t = 'VARCHAR' THEN {_instant_us("upper(t.ts_v->>'$')")} END AS src_us
  FROM objs o LEFT JOIN ts t USING (file_path, line_no)
),
classified AS (
  SELECT *,
    CASE WHEN blank THEN NULL WHEN NOT ok THEN 'not_object'
         WHEN ts_t IS NULL OR ts_t = 'NULL' THEN 'no_timestamp'
         WHEN src_us IS NULL THEN 'bad_timestamp' END AS reason
  FROM timed
),
good AS (
  SELECT * FROM classified WHERE NOT blank AND reason IS NULL
),
files AS (
  SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank_lines,
    count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines,
    count(*) FILTER (WHERE NOT blank AND reason IS NULL) AS orders,
    min(src_us) FILTER (WHERE NOT blank AND reason IS NULL) AS t_min_us,
    max(src_us) FILTER (WHERE NOT blank AND reason IS NULL) AS t_max_us
  FROM classified GROUP BY file_path
),
status AS (
  SELECT *, CASE WHEN bad_lines > 0 THEN 'bad' WHEN orders = 0 THEN 'empty' ELSE 'ok' END AS status FROM files
),
anchor AS (
  SELECT epoch_us(date_trunc('minute', make_timestamp(max(src_us) // 1000 * 1000)) + INTERVAL 1 MINUTE) AS t0_us,
         make_timestamp(max(src_us) // 1000 * 1000) AS replay_now
  FROM good
),
sched AS (
  SELECT g.file_path, g.line_no, g.doc, g.src_us, s.t_min_us,
    max(g.src_us) OVER (PARTITION BY g.file_path ORDER BY g.line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen_us,
    max(g.src_us) OVER (PARTITION BY g.file_path ORDER BY g.line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_us,
    (SELECT t0_us FROM anchor) AS t0_us
  FROM good g JOIN status s USING (file_path) WHERE s.status = 'ok'
)
"""

REPLAY_FILE_CHECK_SQL = LINES_CTE + """
SELECT file_path, lines, blank_lines, bad_lines, orders, status FROM status
"""

REPLAY_LINE_CHECK_SQL = LINES_CTE + """
SELECT file_path, line_no, reason, line FROM classified WHERE reason IS NOT NULL
"""

REPLAY_TIME_BOUNDS_SQL = LINES_CTE + """
SELECT file_path, make_timestamp(min(src_us)) AS t_min, make_timestamp(max(src_us)) AS t_max,
  make_timestamp(arg_min(src_us, line_no)) AS first_time,
  count(*) FILTER (WHERE src_us < before_us) AS out_of_order,
  (max(src_us) - min(src_us)) // 1000000 AS span_s
FROM sched GROUP BY file_path
"""

REPLAY_SCHEDULE_SQL = LINES_CTE + """
SELECT file_path, line_no, make_timestamp(src_us) AS source_time,
  make_timestamp(t0_us + src_us - t_min_us) AS rebased, make_timestamp(t0_us + seen_us - t_min_us) AS send_time,
  seen_us - src_us AS held_us
FROM sched
"""

REPLAY_SEND_RATE_SQL = LINES_CTE + """
SELECT date_trunc('minute', make_timestamp(t0_us + seen_us - t_min_us)) AS send_minute, count(*) AS orders,
  count(DISTINCT file_path) AS files
FROM sched GROUP BY ALL
"""

JSONL_ORDER_SCAN_SQL = LINES_CTE + """,
fields AS (
  SELECT o.file_path, o.line_no, map_from_entries(list((k, v))) AS fields
  FROM (
    SELECT o.file_path, o.line_no, e.key AS k, arg_max(e.value, e.id) AS v
    FROM (SELECT file_path, line_no, doc FROM classified WHERE ok) o, json_each(o.doc) e GROUP BY ALL
  ) o GROUP BY ALL
)
SELECT c.file_path, c.line_no, c.ok, f.fields
FROM classified c LEFT JOIN fields f USING (file_path, line_no) WHERE NOT c.blank
"""

_REPLAYED_MESSAGES = """SELECT file_path AS msg_partition, line_no AS msg_offset,
    make_timestamp(t0_us + seen_us - t_min_us) AS msg_ts,
    json_merge_patch(doc, json_object('timestamp',
      strftime(make_timestamp(t0_us + seen_us - t_min_us), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00')) AS value
  FROM sched"""

REPLAY_THEN_TOTALS_SQL = (
    LINES_CTE
    + stamped_orders_cte(
        "(SELECT run_now FROM run)",
        messages_sql=_REPLAYED_MESSAGES,
        run_sql="SELECT replay_now AS run_now FROM anchor",
        prefix=",",
    )
    + ", emitted AS ("
    + _EMITTED
    + ")"
    + _WITH_VALUE
)
