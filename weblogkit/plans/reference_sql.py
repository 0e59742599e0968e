"""DuckDB statements that state what the table jobs return, for testing them.

Each statement runs over views named after the landing tables (``access_lines``,
``log_files``, ``request_records``, ``session_store``, ``client_labels``). They are
written the direct, single-machine way -- one window per client, exact counts -- and
share no code with the Spark jobs, so agreement is evidence for both. Jobs whose result
is approximate or random by design (sketch estimates, samples, models) have none.
"""

from __future__ import annotations

from ..operators.parse import PARSED_REQUESTS_SQL
from ..operators.sessionize import SESSIONS_SQL_TEMPLATE

_ELIGIBLE = r"""position('/' IN file_path) = 0 AND NOT starts_with(file_path, '_')
    AND NOT starts_with(file_path, '.') AND regexp_matches(lower(file_path), '\.(log|csv|txt|data)$')"""

_PATTERN = r"""'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+)'"""

_LINES = rf"""lines AS (
  SELECT file_path, line_no, regexp_replace(any_value(value), '^\x{{FEFF}}|\r$', '', 'g') AS value
  FROM access_lines WHERE {_ELIGIBLE} GROUP BY file_path, line_no
)"""

_RAW_LINES = """raw_lines AS (
  SELECT file_path, line_no, any_value(value) AS value FROM access_lines GROUP BY file_path, line_no
)"""

_MATCHED = rf"""matched AS (
  SELECT file_path, line_no, value,
         regexp_extract(value, {_PATTERN},
           ['ip', 'ident', 'usr', 't', 'method', 'endpoint', 'protocol', 'status', 'bytes']) AS m
  FROM lines WHERE regexp_matches(value, {_PATTERN})
)"""

_REQUESTS = f"keyed AS ({PARSED_REQUESTS_SQL}),\nrequests AS (SELECT * FROM keyed)"


def _sessions_cte(source: str = "requests", timeout_s: int = 1800) -> str:
    body = SESSIONS_SQL_TEMPLATE.format(timeout_s=timeout_s).strip()
    body = body.removeprefix("WITH ").replace("FROM requests", f"FROM {source}", 1)
    head, _, select = body.rpartition("\n)\nSELECT")
    return f"{head}\n),\nsessions AS (SELECT{select})"


_TAGS = """tags AS (
  SELECT ip, "timestamp",
         lag("timestamp") OVER (PARTITION BY ip ORDER BY "timestamp" ASC NULLS FIRST) AS prev_time
  FROM requests
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_SESSIONS = _sessions_cte()

_REC_DEDUP = r"""recs AS (
  SELECT min(seq) AS seq, arg_min(received_at, seq) AS received_at, ip, "timestamp", method, endpoint,
         protocol, status, bytes, user_agent, count(*) AS copies
  FROM request_records
  GROUP BY ip, "timestamp", method, endpoint, protocol, status, bytes, user_agent
), rec_requests AS (
  SELECT lower(regexp_replace(ip, '^\s+|\s+$', '', 'g')) AS ip, timezone('UTC', "timestamp") AS "timestamp",
         method, endpoint, protocol, status, bytes
  FROM recs
)"""

SQL: dict[str, str] = {}

SQL["log_file_select"] = f"SELECT DISTINCT file_path FROM access_lines WHERE {_ELIGIBLE}"
SQL["log_line_scan"] = _with(_LINES) + "SELECT file_path, line_no, value FROM lines"
SQL["log_union"] = _with(_LINES) + "SELECT value FROM lines"
SQL["log_scan_tolerant"] = _with(_LINES) + """SELECT file_path, line_no, value FROM lines
WHERE file_path NOT IN (SELECT file_path FROM lines WHERE contains(value, chr(65533)))"""
SQL["clf_filter"] = _with(_LINES) + f"SELECT file_path, line_no, value FROM lines WHERE regexp_matches(value, {_PATTERN})"
SQL["clf_extract"] = _with(_LINES, _MATCHED) + """SELECT file_path, line_no, m.ip AS ip, m.t AS time_text,
  m.method AS method, m.endpoint AS endpoint, m.protocol AS protocol, m.status AS status_text,
  m.bytes AS bytes_text FROM matched"""
SQL["clf_numeric_cast"] = _with(_LINES, _MATCHED) + """SELECT file_path, line_no, CAST(m.status AS INTEGER) AS status,
  TRY_CAST(m.bytes AS BIGINT) AS bytes FROM matched"""
SQL["strip_brackets"] = _with(_LINES, _MATCHED) + """SELECT file_path, line_no,
  replace(replace(m.t, '[', ''), ']', '') AS time_text FROM matched"""
SQL["clf_timestamp"] = _with(_REQUESTS) + """SELECT file_path, line_no, time_text, "timestamp" FROM requests"""
SQL["parse_rejects"] = _with(_LINES) + f"SELECT file_path, line_no, value FROM lines WHERE NOT regexp_matches(value, {_PATTERN})"
SQL["parse_quality_by_file"] = _with(_LINES, _REQUESTS) + """SELECT l.file_path, count(*) AS lines,
  count(r.line_no) AS parsed, count(*) - count(r.line_no) AS rejected,
  count_if(r.line_no IS NOT NULL AND r."timestamp" IS NULL) AS null_timestamps,
  count_if(r.line_no IS NOT NULL AND r.bytes IS NULL) AS null_bytes
FROM lines l LEFT JOIN requests r ON l.file_path = r.file_path AND l.line_no = r.line_no
GROUP BY l.file_path"""
SQL["log_file_stats"] = _with(_LINES) + """SELECT l.file_path AS file_name, f.byte_size, l.line_count
FROM (SELECT file_path, count(*) AS line_count FROM lines GROUP BY file_path) l
LEFT JOIN log_files f ON f.file_path = l.file_path"""
SQL["file_manifest_reconcile"] = _with(_RAW_LINES) + f"""SELECT coalesce(l.file_path, f.file_path) AS file_path,
  f.file_path IS NOT NULL AS listed,
  ({_ELIGIBLE.replace("file_path", "coalesce(l.file_path, f.file_path)")}) AS eligible,
  coalesce(l.line_count, 0) AS line_count, f.byte_size, coalesce(l.line_bytes, 0) AS line_bytes
FROM (SELECT file_path, count(*) AS line_count, CAST(sum(strlen(value) + 1) AS BIGINT) AS line_bytes
      FROM raw_lines GROUP BY file_path) l
FULL OUTER JOIN log_files f ON f.file_path = l.file_path"""
SQL["repeated_line_report"] = _with(_RAW_LINES) + """SELECT value, count(*) AS occurrences,
  count(DISTINCT file_path) AS files FROM raw_lines GROUP BY value HAVING count(*) >= 2"""
SQL["server_traffic"] = _with(_LINES, _REQUESTS) + """SELECT f.server, count(DISTINCT l.file_path) AS files,
  count(*) AS lines, count(r.line_no) AS parsed, count(*) - count(r.line_no) AS rejected
FROM lines l LEFT JOIN requests r ON l.file_path = r.file_path AND l.line_no = r.line_no
LEFT JOIN log_files f ON f.file_path = l.file_path
GROUP BY f.server"""
SQL["input_status"] = _with(_LINES, _REQUESTS) + """SELECT CASE WHEN n = 0 THEN 'no_lines'
  WHEN p = 0 THEN 'bad_format' ELSE 'ok' END AS status, n AS lines, p AS parsed
FROM (SELECT (SELECT count(*) FROM lines) AS n, (SELECT count(*) FROM requests) AS p)"""
SQL["run_summary"] = _with(_LINES, _REQUESTS, _SESSIONS) + """SELECT (SELECT count(*) FROM lines) AS lines_read,
  (SELECT count(*) FROM requests) AS requests_parsed, (SELECT count(*) FROM sessions) AS sessions"""

SQL["parse_access_log"] = _with(_REQUESTS) + """SELECT ip, "timestamp", method, endpoint, protocol, status, bytes
FROM requests"""
SQL["prev_request_time"] = _with(_REQUESTS, _TAGS) + 'SELECT ip, "timestamp", prev_time FROM tags'
SQL["gap_minutes"] = _with(_REQUESTS, _TAGS) + """SELECT ip, "timestamp",
  (floor(epoch("timestamp")) - floor(epoch(prev_time))) / 60.0 AS gap_minutes FROM tags"""
SQL["session_boundary"] = _with(_REQUESTS, _TAGS) + """SELECT ip, "timestamp",
  CASE WHEN floor(epoch("timestamp")) - floor(epoch(prev_time)) <= 1800 THEN 0 ELSE 1 END AS new_session
FROM tags"""
SQL["session_number"] = _with(_REQUESTS, _SESSIONS) + 'SELECT ip, "timestamp", session_id FROM tagged'
SQL["event_struct"] = _with(_REQUESTS) + """SELECT ip, {'timestamp': "timestamp", 'method': method,
  'endpoint': endpoint, 'status': status} AS event FROM requests"""
SQL["hourly_traffic"] = _with(_REQUESTS) + """SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS requests,
  count(DISTINCT ip) AS distinct_clients, sum(bytes) AS bytes
FROM requests WHERE "timestamp" IS NOT NULL GROUP BY 1"""
SQL["status_daily"] = _with(_REQUESTS) + """SELECT CAST("timestamp" AS DATE) AS day, status, count(*) AS requests,
  sum(bytes) AS bytes FROM requests GROUP BY 1, 2"""
SQL["error_rate_by_endpoint"] = _with(_REQUESTS) + """SELECT endpoint, count(*) AS requests,
  count_if(status BETWEEN 500 AND 599) AS errors,
  count_if(status BETWEEN 500 AND 599) / count(*) AS error_rate FROM requests GROUP BY endpoint"""
SQL["error_spikes_hourly"] = _with(_REQUESTS) + """SELECT h.hour, h.requests, h.errors, h.errors / h.requests AS error_rate,
  b.errors / b.requests AS baseline_rate,
  CASE WHEN b.requests IS NULL THEN NULL ELSE h.errors >= 5 AND h.errors / h.requests > 3.0 * (b.errors / b.requests) END AS spike
FROM (SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS requests,
             count_if(status BETWEEN 500 AND 599) AS errors
      FROM requests WHERE "timestamp" IS NOT NULL GROUP BY 1) h
LEFT JOIN LATERAL (
  SELECT sum(requests) AS requests, sum(errors) AS errors
  FROM (SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS requests,
               count_if(status BETWEEN 500 AND 599) AS errors
        FROM requests WHERE "timestamp" IS NOT NULL GROUP BY 1) p
  WHERE p.hour >= h.hour - INTERVAL 24 HOUR AND p.hour < h.hour
) b ON true"""
SQL["client_status_profile"] = _with(_REQUESTS) + """SELECT ip, count(*) AS requests,
  count_if(status BETWEEN 200 AND 299) AS s2xx, count_if(status BETWEEN 300 AND 399) AS s3xx,
  count_if(status BETWEEN 400 AND 499) AS s4xx, count_if(status BETWEEN 500 AND 599) AS s5xx,
  count_if(NOT status BETWEEN 200 AND 599) AS other FROM requests GROUP BY ip"""
SQL["endpoint_bandwidth"] = _with(_REQUESTS) + """SELECT endpoint, count(*) AS requests, count(bytes) AS sized_requests,
  sum(bytes) AS total_bytes, avg(bytes) AS mean_bytes, max(bytes) AS max_bytes,
  sum(bytes) / (SELECT sum(bytes) FROM requests) AS bytes_share
FROM requests GROUP BY endpoint"""
_NETWORKS = r"""addr AS (SELECT *, lower(trim(ip)) AS a, string_split(lower(trim(ip)), '::') AS halves
  FROM requests WHERE ip IS NOT NULL
), parts AS (
  SELECT *, CASE WHEN halves[1] = '' THEN []::VARCHAR[] ELSE string_split(halves[1], ':') END AS head,
         CASE WHEN len(halves) = 2 AND halves[2] <> '' THEN string_split(halves[2], ':') ELSE []::VARCHAR[] END AS tail
  FROM addr
), expanded AS (
  SELECT *, 8 - len(head) - len(tail) AS missing,
         CASE WHEN len(halves) = 2
              THEN list_concat(list_concat(head, list_transform(range(greatest(8 - len(head) - len(tail), 0)), lambda x: '0')), tail)
              ELSE head END AS groups
  FROM parts
), kinds AS (
  SELECT *, CASE
    WHEN a LIKE '%:%' THEN CASE WHEN len(halves) <= 2 AND (len(halves) = 1 OR missing >= 1) AND len(groups) = 8
                                     AND list_bool_and(list_transform(groups, lambda g: regexp_full_match(g, '[0-9a-f]{1,4}')))
                                THEN 'ipv6' ELSE 'other' END
    WHEN regexp_full_match(a, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
         AND list_bool_and(list_transform(string_split(a, '.'), lambda o: CAST(o AS INTEGER) <= 255)) THEN 'ipv4'
    WHEN regexp_full_match(a, '([a-z0-9_-]+\.)+[0-9_-]*[a-z][a-z0-9_-]*') THEN 'host'
    ELSE 'other' END AS kind
  FROM expanded
), networks AS (
  SELECT *, CASE kind
    WHEN 'ipv4' THEN regexp_replace(a, '\.[0-9]+$', '') || '.0/24'
    WHEN 'ipv6' THEN array_to_string(list_transform(groups[1:4], lambda g: lpad(g, 4, '0')), ':') || '::/64'
    WHEN 'host' THEN regexp_replace(a, '^[^.]+\.', '')
    ELSE a END AS network
  FROM kinds
)"""
# Requests per client network: IPv4 /24, IPv6 /64, parent domain of a host name, or the address itself.
SQL["client_network_traffic"] = _with(_REQUESTS, _NETWORKS) + """SELECT kind, network, sum(n) AS requests,
  count(*) AS clients, sum(e4) AS errors_4xx, sum(e5) AS errors_5xx, sum(b) AS total_bytes,
  min(first_ts) AS first_seen, max(last_ts) AS last_seen
FROM (SELECT kind, network, ip, count(*) AS n, count_if(status BETWEEN 400 AND 499) AS e4,
             count_if(status BETWEEN 500 AND 599) AS e5, sum(bytes) AS b,
             min("timestamp") AS first_ts, max("timestamp") AS last_ts
      FROM networks GROUP BY kind, network, ip)
GROUP BY kind, network"""
SQL["client_peak_rate"] = _with(_REQUESTS) + """SELECT ip, total AS requests, minutes AS active_minutes, minute AS peak_minute,
  n AS peak_requests, total / minutes AS mean_per_active_minute
FROM (SELECT ip, minute, n, sum(n) OVER (PARTITION BY ip) AS total, count(*) OVER (PARTITION BY ip) AS minutes,
             row_number() OVER (PARTITION BY ip ORDER BY n DESC, minute) AS pick
      FROM (SELECT ip, date_trunc('minute', "timestamp") AS minute, count(*) AS n
            FROM requests WHERE "timestamp" IS NOT NULL GROUP BY 1, 2))
WHERE pick = 1"""
SQL["top_clients"] = _with(_REQUESTS) + """SELECT ip, requests, rank FROM (
  SELECT ip, count(*) AS requests, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM requests GROUP BY ip) WHERE rank <= 20"""
SQL["top_endpoints"] = _with(_REQUESTS) + """SELECT endpoint, requests, distinct_clients, rank FROM (
  SELECT endpoint, count(*) AS requests, count(DISTINCT ip) AS distinct_clients,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM requests GROUP BY endpoint) WHERE rank <= 50"""
SQL["new_vs_returning_daily"] = _with(_REQUESTS) + """SELECT day, count(*) AS active_clients,
  count_if(day = first_day) AS new_clients, count(*) - count_if(day = first_day) AS returning_clients
FROM (SELECT DISTINCT ip, CAST("timestamp" AS DATE) AS day,
             min(CAST("timestamp" AS DATE)) OVER (PARTITION BY ip) AS first_day
      FROM requests WHERE "timestamp" IS NOT NULL)
GROUP BY day"""
SQL["rolling_active_clients"] = _with(_REQUESTS) + """SELECT d.day,
  count(DISTINCT c.ip) FILTER (WHERE c.day = d.day) AS active_1d,
  count(DISTINCT c.ip) FILTER (WHERE c.day > d.day - 7) AS active_7d,
  count(DISTINCT c.ip) AS active_28d,
  count(DISTINCT c.ip) FILTER (WHERE c.day = d.day) / count(DISTINCT c.ip) AS stickiness
FROM (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM requests WHERE "timestamp" IS NOT NULL) d
JOIN (SELECT DISTINCT ip, CAST("timestamp" AS DATE) AS day FROM requests WHERE "timestamp" IS NOT NULL) c
  ON c.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day"""
SQL["weekly_retention"] = _with(_REQUESTS) + """SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS week_offset,
  count(*) AS clients
FROM (SELECT DISTINCT ip, CAST(date_trunc('week', "timestamp") AS DATE) AS week,
             min(CAST(date_trunc('week', "timestamp") AS DATE)) OVER (PARTITION BY ip) AS cohort_week
      FROM requests WHERE "timestamp" IS NOT NULL)
GROUP BY 1, 2"""
SQL["labelled_bot_traffic_daily"] = _with(_REQUESTS) + """SELECT CAST(r."timestamp" AS DATE) AS day,
  count(*) AS requests, count_if(l.is_bot) AS bot_requests, count_if(NOT l.is_bot) AS human_requests,
  count_if(l.ip IS NULL) AS unlabelled_requests
FROM requests r LEFT JOIN client_labels l ON l.ip = r.ip GROUP BY 1"""
SQL["approx_top_endpoints"] = _with(_REQUESTS) + """SELECT endpoint, count(*) AS requests_approx
FROM requests GROUP BY endpoint HAVING count(*) >= 0.01 * (SELECT count(*) FROM requests)"""
SQL["session_gap_histogram"] = _with(_REQUESTS) + """SELECT CAST(least(floor(gap_s / 60), 240) AS BIGINT) AS gap_minute,
  count(*) AS gaps
FROM (SELECT floor(epoch("timestamp")) - floor(epoch(lag("timestamp") OVER (PARTITION BY ip ORDER BY "timestamp"))) AS gap_s
      FROM requests WHERE "timestamp" IS NOT NULL)
WHERE gap_s IS NOT NULL GROUP BY 1"""
SQL["sessionize_timeout_sweep"] = _with(_REQUESTS, _TAGS) + """SELECT t.timeout_minutes,
  (SELECT count(DISTINCT ip) FROM tags WHERE "timestamp" IS NULL)
  + count_if(g."timestamp" IS NOT NULL AND (g.prev_time IS NULL
             OR floor(epoch(g."timestamp")) - floor(epoch(g.prev_time)) > t.timeout_minutes * 60)) AS sessions,
  count(*) / ((SELECT count(DISTINCT ip) FROM tags WHERE "timestamp" IS NULL)
  + count_if(g."timestamp" IS NOT NULL AND (g.prev_time IS NULL
             OR floor(epoch(g."timestamp")) - floor(epoch(g.prev_time)) > t.timeout_minutes * 60))) AS mean_events
FROM (VALUES (0), (1), (5), (10), (15), (30), (60), (120), (240)) t(timeout_minutes), tags g
GROUP BY t.timeout_minutes"""
SQL["client_activity"] = _with(_REQUESTS, _SESSIONS) + """SELECT r.ip, r.requests, s.sessions, r.first_seen,
  r.last_seen, r.total_bytes, r.distinct_endpoints
FROM (SELECT ip, count(*) AS requests, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
             sum(bytes) AS total_bytes, count(DISTINCT endpoint) AS distinct_endpoints
      FROM requests GROUP BY ip) r
JOIN (SELECT ip, count(*) AS sessions FROM sessions GROUP BY ip) s ON s.ip = r.ip"""

SQL["sessionize"] = _with(_REQUESTS, _SESSIONS) + "SELECT * FROM sessions"
SQL["session_keys"] = _with(_REQUESTS, _SESSIONS) + "SELECT ip, session_id FROM sessions"
SQL["session_bounds"] = _with(_REQUESTS, _SESSIONS) + "SELECT ip, session_id, session_start, session_end FROM sessions"
SQL["session_event_count"] = _with(_REQUESTS, _SESSIONS) + "SELECT ip, session_id, events_count FROM sessions"
SQL["session_events"] = _with(_REQUESTS, _SESSIONS) + "SELECT ip, session_id, events FROM sessions"
SQL["session_preview"] = _with(_REQUESTS, _SESSIONS) + "SELECT * FROM sessions ORDER BY ip, session_id LIMIT 5"
SQL["session_length_histogram"] = _with(_REQUESTS, _SESSIONS) + """SELECT CASE WHEN events_count < 10 THEN events_count
  ELSE CAST(pow(10, length(CAST(events_count AS VARCHAR)) - 1) AS BIGINT) END AS bucket,
  count(*) AS sessions, sum(events_count) AS requests FROM sessions GROUP BY 1"""
SQL["session_stats_daily"] = _with(_REQUESTS, _SESSIONS) + """SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions,
  avg(epoch(session_end) - epoch(session_start)) AS mean_duration_s,
  max(epoch(session_end) - epoch(session_start)) AS max_duration_s,
  count_if(events_count = 1) AS bounces, count_if(events_count = 1) / count(*) AS bounce_rate
FROM sessions WHERE session_start IS NOT NULL GROUP BY 1"""
SQL["entry_exit_pages"] = _with(_REQUESTS, _SESSIONS) + """SELECT ip, session_id, events[1].endpoint AS entry_endpoint,
  events[len(events)].endpoint AS exit_endpoint FROM sessions"""
SQL["entry_page_counts"] = _with(_REQUESTS, _SESSIONS) + """SELECT events[1].endpoint AS entry_endpoint, count(*) AS sessions,
  count_if(events_count = 1) AS bounces FROM sessions GROUP BY 1"""
SQL["page_transitions"] = _with(_REQUESTS, _SESSIONS) + """SELECT from_endpoint, to_endpoint, count(*) AS transitions,
  count(DISTINCT (ip, session_id)) AS sessions
FROM (SELECT ip, session_id, events[i].endpoint AS from_endpoint, events[i + 1].endpoint AS to_endpoint
      FROM (SELECT ip, session_id, events, unnest(range(1, CAST(len(events) AS BIGINT))) AS i FROM sessions))
GROUP BY 1, 2"""
SQL["path_triples"] = _with(_REQUESTS, _SESSIONS) + """SELECT step1, step2, step3, count(*) AS occurrences,
  count(DISTINCT (ip, session_id)) AS sessions, count(DISTINCT ip) AS clients
FROM (SELECT ip, session_id, events[i].endpoint AS step1, events[i + 1].endpoint AS step2,
             events[i + 2].endpoint AS step3
      FROM (SELECT ip, session_id, events, unnest(range(1, CAST(len(events) - 1 AS BIGINT))) AS i FROM sessions))
GROUP BY 1, 2, 3"""
SQL["client_daily_rollup"] = _with(_REQUESTS, _SESSIONS) + """SELECT r.ip, r.day, r.requests,
  coalesce(s.started, 0) AS sessions_started, r.total_bytes, r.distinct_endpoints,
  r.s2xx, r.s3xx, r.s4xx, r.s5xx, r.other, r.first_seen, r.last_seen
FROM (SELECT ip, CAST("timestamp" AS DATE) AS day, count(*) AS requests, sum(bytes) AS total_bytes,
             count(DISTINCT endpoint) AS distinct_endpoints,
             count_if(status BETWEEN 200 AND 299) AS s2xx, count_if(status BETWEEN 300 AND 399) AS s3xx,
             count_if(status BETWEEN 400 AND 499) AS s4xx, count_if(status BETWEEN 500 AND 599) AS s5xx,
             count_if(NOT status BETWEEN 200 AND 599) AS other,
             min("timestamp") AS first_seen, max("timestamp") AS last_seen
      FROM requests WHERE "timestamp" IS NOT NULL GROUP BY 1, 2) r
LEFT JOIN (SELECT ip, CAST(session_start AS DATE) AS day, count(*) AS started
           FROM sessions WHERE session_start IS NOT NULL GROUP BY 1, 2) s USING (ip, day)"""
SQL["site_search_terms"] = _with(_REQUESTS, _SESSIONS) + """SELECT term, count(*) AS searches, count(DISTINCT ip) AS clients,
  count(DISTINCT (ip, session_id)) AS sessions, max(page) AS deepest_page, count_if(page > 1) AS later_page_searches,
  count_if(next_ep = '/products' OR starts_with(next_ep, '/products/') OR starts_with(next_ep, '/products?'))
    AS followed_by_product
FROM (SELECT ip, session_id, next_ep,
             CASE WHEN q = '' OR regexp_matches(q, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN NULL
                  ELSE nullif(lower(trim(url_decode(replace(q, '+', ' ')))), '') END AS term,
             CASE WHEN pg = '' THEN 1 ELSE TRY_CAST(pg AS INTEGER) END AS page
      FROM (SELECT ip, session_id, events[i].endpoint AS ep, events[i + 1].endpoint AS next_ep,
                   regexp_extract(events[i].endpoint, '[?&]q=([^&#]*)', 1) AS q,
                   regexp_extract(events[i].endpoint, '[?&]page=([0-9]+)', 1) AS pg
            FROM (SELECT ip, session_id, events, unnest(range(1, CAST(len(events) + 1 AS BIGINT))) AS i FROM sessions))
      WHERE split_part(ep, '?', 1) = '/search')
GROUP BY term"""
SQL["active_sessions_hourly"] = _with(_REQUESTS, _SESSIONS) + """SELECT h.hour,
  (SELECT count(*) FROM sessions s WHERE s.session_start < h.hour + INTERVAL 1 HOUR AND s.session_end >= h.hour) AS active,
  (SELECT count(*) FROM sessions s WHERE date_trunc('hour', s.session_start) = h.hour) AS started
FROM (SELECT unnest(generate_series(date_trunc('hour', min(session_start)), date_trunc('hour', max(session_end)),
                                    INTERVAL 1 HOUR)) AS hour FROM sessions) h"""

SQL["dedup_request_records"] = _with(_REC_DEDUP) + """SELECT seq, timezone('UTC', received_at) AS received_at, ip,
  timezone('UTC', "timestamp") AS "timestamp", method, endpoint, protocol, status, bytes, user_agent, copies FROM recs"""
SQL["late_request_records"] = """SELECT seq, ip, timezone('UTC', "timestamp") AS "timestamp",
  timezone('UTC', received_at) AS received_at,
  (epoch_us(received_at) - epoch_us("timestamp")) / 1e6 AS lateness_s
FROM request_records WHERE "timestamp" IS NOT NULL AND (epoch_us(received_at) - epoch_us("timestamp")) / 1e6 > 600"""
SQL["sessionize_records"] = _with(_REC_DEDUP, _sessions_cte("rec_requests")) + "SELECT * FROM sessions"
SQL["sessionize_combined_sources"] = _with(
    _REQUESTS,
    _REC_DEDUP,
    r"""both_sources AS (
  SELECT lower(regexp_replace(ip, '^\s+|\s+$', '', 'g')) AS ip, "timestamp", method, endpoint, status FROM requests
  UNION ALL SELECT ip, "timestamp", method, endpoint, status FROM rec_requests
)""",
    _sessions_cte("both_sources"),
) + "SELECT * FROM sessions"

SQL["analyze_logs"] = SQL["sessionize"]
SQL["sink_parquet"] = SQL["sessionize"]
SQL["sink_json"] = SQL["sessionize"]
SQL["sink_summary_text"] = _with(_REQUESTS, _SESSIONS) + """SELECT ip, session_id,
  strftime(session_start, '%Y-%m-%d %H:%M:%S') || '.' || CAST(floor((epoch_us(session_start) % 1000000) / 100000) AS INTEGER) AS session_start,
  strftime(session_end, '%Y-%m-%d %H:%M:%S') || '.' || CAST(floor((epoch_us(session_end) % 1000000) / 100000) AS INTEGER) AS session_end,
  events_count FROM sessions"""

_STORE = r"""store AS (
  SELECT ip, session_id, any_value(session_start) AS session_start, any_value(session_end) AS session_end,
         any_value(events_count) AS events_count, any_value(events) AS events
  FROM session_store GROUP BY ip, session_id
), touched AS (SELECT DISTINCT ip FROM requests),
old_events AS (
  SELECT ip, timezone('UTC', e."timestamp") AS "timestamp", e.method AS method, e.endpoint AS endpoint, e.status AS status
  FROM (SELECT ip, unnest(events) AS e FROM store WHERE ip IN (SELECT ip FROM touched))
), all_requests AS (
  SELECT ip, "timestamp", method, endpoint, status FROM requests
  UNION ALL SELECT * FROM old_events
)"""
SQL["session_store_upsert"] = _with(_REQUESTS, _STORE, _sessions_cte("all_requests")) + """SELECT * FROM sessions
UNION ALL
SELECT ip, session_id, timezone('UTC', session_start), timezone('UTC', session_end), events_count,
       list_transform(events, lambda e: {'timestamp': timezone('UTC', e."timestamp"), 'method': e.method,
                                    'endpoint': e.endpoint, 'status': e.status})
FROM store WHERE ip NOT IN (SELECT ip FROM touched)"""
SQL["incremental_landing_ingest"] = _with(
    _REQUESTS,
    "listed AS (SELECT * FROM requests WHERE file_path IN (SELECT file_path FROM log_files))",
    _sessions_cte("listed"),
) + "SELECT * FROM sessions"

SQL["exit_page_counts"] = _with(_REQUESTS, _SESSIONS) + """SELECT events[len(events)].endpoint AS exit_endpoint,
  count(*) AS sessions, count_if(events_count = 1) AS bounces FROM sessions GROUP BY 1"""

_COMBINED = r"""combined AS (
  SELECT file_path, line_no, m.ip AS ip, m.endpoint AS endpoint, CAST(m.status AS INT) AS status,
         CASE WHEN regexp_matches(value, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"')
              THEN regexp_extract(value, '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"',
                                  ['g1', 'g2', 'g3', 'g4', 'g5', 'g6', 'g7', 'g8', 'g9', 'ref', 'agent']) END AS tail
  FROM matched
)"""

_URL = r"""'^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)'"""


def _family(agent: str) -> str:
    return rf"""CASE WHEN {agent} IS NULL OR trim({agent}) IN ('', '-') THEN 'unknown'
       WHEN regexp_matches(lower({agent}), 'bot|spider|crawl|slurp') THEN 'crawler'
       WHEN regexp_matches(lower({agent}), 'probe|monitor|health|uptime|pingdom') THEN 'probe'
       WHEN regexp_matches(lower({agent}), '^(curl|wget|python-|okhttp|go-http-client|java/|libwww|apache-httpclient|axios|node-fetch)') THEN 'script'
       WHEN regexp_matches(lower({agent}), '^mozilla/') THEN 'browser'
       ELSE 'other' END"""


SQL["referrer_traffic"] = _with(_LINES, _MATCHED, _COMBINED) + rf"""SELECT
  CASE WHEN tail.ref IN ('', '-') THEN 'none' WHEN regexp_matches(tail.ref, {_URL}) THEN 'url' ELSE 'other' END AS referrer_kind,
  CASE WHEN regexp_matches(tail.ref, {_URL}) THEN lower(regexp_extract(tail.ref, {_URL}, 1)) END AS referrer_host,
  CASE WHEN regexp_matches(tail.ref, {_URL}) THEN regexp_extract(tail.ref, {_URL}, 2) END AS referrer_path,
  count(*) AS requests, count(DISTINCT ip) AS clients
FROM combined WHERE tail IS NOT NULL GROUP BY 1, 2, 3"""
SQL["not_found_links"] = _with(_LINES, _MATCHED, _COMBINED) + rf"""SELECT endpoint,
  CASE WHEN tail IS NULL THEN 'unknown' WHEN tail.ref IN ('', '-') THEN 'none'
       WHEN regexp_matches(tail.ref, {_URL}) THEN 'url' ELSE 'other' END AS referrer_kind,
  CASE WHEN regexp_matches(tail.ref, {_URL}) THEN lower(regexp_extract(tail.ref, {_URL}, 1)) END AS referrer_host,
  CASE WHEN regexp_matches(tail.ref, {_URL}) THEN regexp_extract(tail.ref, {_URL}, 2) END AS referrer_path,
  count(*) AS requests, count(DISTINCT ip) AS clients
FROM combined WHERE status = 404 GROUP BY 1, 2, 3, 4"""
SQL["agent_families"] = _with(_LINES, _MATCHED, _COMBINED, _REC_DEDUP) + f"""SELECT source, family,
  count(*) AS requests, count(DISTINCT ip) AS clients
FROM (SELECT 'logs' AS source, {_family('tail.agent')} AS family, ip FROM combined
      UNION ALL
      SELECT 'feed', {_family('user_agent')}, lower(regexp_replace(ip, '^\\s+|\\s+$', '', 'g')) FROM recs)
GROUP BY 1, 2"""
SQL["session_funnel"] = _with(
    _REQUESTS,
    _SESSIONS,
    """steps(step, path) AS (VALUES (1, '/products'), (2, '/cart'), (3, '/checkout'))""",
    """hits AS (
  SELECT t.ip, t.session_id, t."timestamp" AS ts, s.step
  FROM tagged t JOIN steps s
    ON t.endpoint = s.path OR starts_with(t.endpoint, s.path || '/') OR starts_with(t.endpoint, s.path || '?')
  WHERE t."timestamp" IS NOT NULL
)""",
    "r1 AS (SELECT ip, session_id, min(ts) AS ts FROM hits WHERE step = 1 GROUP BY ip, session_id)",
    """r2 AS (SELECT h.ip, h.session_id, min(h.ts) AS ts FROM hits h JOIN r1 USING (ip, session_id)
  WHERE h.step = 2 AND h.ts >= r1.ts GROUP BY h.ip, h.session_id)""",
    """r3 AS (SELECT h.ip, h.session_id, min(h.ts) AS ts FROM hits h JOIN r2 USING (ip, session_id)
  WHERE h.step = 3 AND h.ts >= r2.ts GROUP BY h.ip, h.session_id)""",
    """n AS (SELECT (SELECT count(*) FROM sessions) AS total, (SELECT count(*) FROM r1) AS n1,
                (SELECT count(*) FROM r2) AS n2, (SELECT count(*) FROM r3) AS n3)""",
) + """SELECT s.step, s.path AS step_path,
  CASE s.step WHEN 1 THEN n1 WHEN 2 THEN n2 ELSE n3 END AS sessions,
  CASE s.step WHEN 1 THEN n1 WHEN 2 THEN n2 ELSE n3 END / nullif(total, 0) AS share_of_sessions,
  CASE s.step WHEN 1 THEN n1 / nullif(total, 0) WHEN 2 THEN n2 / nullif(n1, 0) ELSE n3 / nullif(n2, 0) END AS step_conversion
FROM steps s, n"""

SQL["campaign_attribution"] = _with(
    _REQUESTS,
    """found AS (
  SELECT row_number() OVER () AS id, ip, "timestamp" AS ts,
         status < 400 AND split_part(endpoint, '?', 1) = '/checkout' AS checkout,
         list_filter(CASE WHEN contains(endpoint, '?') THEN string_split(substr(endpoint, instr(endpoint, '?') + 1), '&') ELSE [] END,
                     lambda p: starts_with(p, 'utm_source=') AND length(p) > 11)[1][12:] AS campaign
  FROM requests WHERE "timestamp" IS NOT NULL
)""",
    """credited AS (
  SELECT c.id, arg_min(t.campaign, {'ago': epoch_us(c.ts) - epoch_us(t.ts), 'campaign': t.campaign}) AS campaign
  FROM found c LEFT JOIN found t
    ON t.ip = c.ip AND t.campaign IS NOT NULL AND t.ts <= c.ts AND t.ts >= c.ts - INTERVAL 7 DAY
  WHERE c.checkout GROUP BY c.id
)""",
) + """SELECT campaign, CAST(sum(touch) AS BIGINT) AS touches, CAST(sum(1 - touch) AS BIGINT) AS checkouts
FROM (SELECT campaign, 1 AS touch FROM found WHERE campaign IS NOT NULL UNION ALL SELECT campaign, 0 FROM credited)
GROUP BY campaign"""
SQL["session_id_map"] = _with(
    _REQUESTS,
    """early_requests AS (SELECT r.* FROM requests r JOIN log_files f USING (file_path)
  WHERE timezone('UTC', f.landed_at) < TIMESTAMP '2024-03-15')""",
    _SESSIONS,
    f"old_run AS (SELECT * FROM ({SESSIONS_SQL_TEMPLATE.format(timeout_s=1800).replace('FROM requests', 'FROM early_requests', 1)}))",
    """mapped AS (
  SELECT o.ip, o.session_id AS old_id, n.session_id AS new_id, o.events_count AS old_n, n.events_count AS new_n
  FROM old_run o JOIN sessions n
    ON n.ip = o.ip AND (o.session_start BETWEEN n.session_start AND n.session_end
                        OR o.session_start IS NULL AND n.session_start IS NULL)
)""",
) + """SELECT ip, old_id, new_id,
  CASE WHEN count(*) OVER (PARTITION BY ip, new_id) > 1 THEN 'merged' WHEN old_n = new_n THEN 'same' ELSE 'grown' END AS change
FROM mapped"""
SQL["endpoint_latency"] = _with(_REC_DEDUP) + """SELECT split_part(endpoint, '?', 1) AS path, count(*) AS requests,
  count(total_ms) AS timed, quantile_disc(total_ms, 0.5) AS p50_ms, quantile_disc(total_ms, 0.95) AS p95_ms,
  quantile_disc(total_ms, 0.99) AS p99_ms, coalesce(sum(upstream_ms), 0) / 1000 AS server_s
FROM recs LEFT JOIN request_timings USING (seq) GROUP BY 1"""
SQL["client_latency"] = _with(_REC_DEDUP) + r"""SELECT lower(regexp_replace(ip, '^\s+|\s+$', '', 'g')) AS ip, count(*) AS timed,
  quantile_disc(total_ms, 0.95) AS p95_ms, quantile_disc(coalesce(upstream_ms, 0), 0.95) AS server_p95_ms,
  quantile_disc(total_ms - coalesce(upstream_ms, 0), 0.95) AS delivery_p95_ms
FROM recs JOIN request_timings USING (seq) WHERE total_ms IS NOT NULL GROUP BY 1"""

_TAIL = r"""'^\S+ \S+ \S+ \[[\w:/]+\s[+\-]\d{4}\] "\S+ \S+ \S+" \d{3} (?:\d+|-) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"'"""
SQL["request_archive_load"] = (
    "WITH kept AS ("
    + PARSED_REQUESTS_SQL.replace(r"(\d{3}) (\d+)'", r"(\d{3}) (\d+|-)'").replace(
        "SELECT file_path, line_no, m.t AS time_text,", "SELECT file_path, line_no, value, m.ident AS ident, m.usr AS usr,"
    )
    + rf""")
SELECT file_path, line_no, CAST("timestamp" AS DATE) AS day, ip, nullif(ident, '-') AS ident, nullif(usr, '-') AS "user",
       "timestamp", method, endpoint, protocol, status, bytes,
       CASE WHEN regexp_matches(value, {_TAIL}) THEN nullif(regexp_extract(value, {_TAIL}, 1), '-') END AS referrer,
       CASE WHEN regexp_matches(value, {_TAIL}) THEN nullif(regexp_extract(value, {_TAIL}, 2), '-') END AS user_agent
FROM kept"""
)
SQL["day_completeness"] = _with(
    _REQUESTS,
    """landed AS (
  SELECT CAST(r."timestamp" AS DATE) AS day, timezone('UTC', f.landed_at) AS landed_at
  FROM requests r LEFT JOIN log_files f USING (file_path) WHERE r."timestamp" IS NOT NULL
)""",
    """ranked AS (
  SELECT *, count(landed_at) OVER (PARTITION BY day ORDER BY landed_at NULLS FIRST) AS upto, count(*) OVER (PARTITION BY day) AS total
  FROM landed
)""",
) + """SELECT day, count(*) AS requests,
  count(*) FILTER (landed_at <= day + INTERVAL 25 HOUR) AS by_1h, count(*) FILTER (landed_at <= day + INTERVAL 30 HOUR) AS by_6h,
  count(*) FILTER (landed_at <= day + INTERVAL 48 HOUR) AS by_24h, count(*) - count(landed_at) AS unlisted,
  min(landed_at) FILTER (upto * 100 >= total * 99) AS ready_at, max(landed_at) AS last_landed_at
FROM ranked GROUP BY day"""

SQL["server_concurrency_hourly"] = _with(
    _REC_DEDUP,
    """spans AS (
  SELECT epoch_us("timestamp") AS a, epoch_us("timestamp") + upstream_ms * 1000 AS b
  FROM recs JOIN request_timings USING (seq) WHERE upstream_ms > 0 AND "timestamp" IS NOT NULL
)""",
    """pieces AS (
  SELECT h, greatest(a, h) AS a, least(b, h + 3600000000) AS b
  FROM (SELECT a, b, unnest(range(a - a % 3600000000, b, 3600000000)) AS h FROM spans)
)""",
    """running AS (
  SELECT h, t, sum(change) OVER (PARTITION BY h ORDER BY t) AS n
  FROM (SELECT h, a AS t, 1 AS change FROM pieces UNION ALL SELECT h, b, -1 FROM pieces)
)""",
    "tops AS (SELECT h, max(n) AS peak FROM running GROUP BY h)",
    "busy AS (SELECT h, sum(b - a) / 1e6 AS busy_s FROM pieces GROUP BY h)",
) + """SELECT make_timestamp(h) AS hour, CAST(peak AS BIGINT) AS peak,
  make_timestamp((SELECT min(t) FROM running r WHERE r.h = tops.h AND r.n = tops.peak)) AS peak_at, busy_s
FROM tops JOIN busy USING (h)"""
SQL["server_silences"] = (
    "WITH archived AS (" + SQL["request_archive_load"] + """), timed AS (
  SELECT f.server, a."timestamp" AS t FROM archived a JOIN log_files f USING (file_path)
  WHERE a."timestamp" IS NOT NULL AND f.server IS NOT NULL
), gaps AS (
  SELECT server, t AS a, lead(t) OVER (PARTITION BY server ORDER BY t) AS b FROM (SELECT DISTINCT server, t FROM timed)
)
SELECT g.server, g.a AS silent_from, g.b AS silent_until, count(*) AS others
FROM gaps g JOIN timed o ON o.server <> g.server AND o.t > g.a AND (g.b IS NULL OR o.t < g.b)
WHERE coalesce(g.b, (SELECT max(t) FROM timed)) - g.a >= INTERVAL 10 MINUTE
GROUP BY ALL HAVING count(*) >= 50"""
)
