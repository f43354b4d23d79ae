"""Reference SQL (DuckDB) for the jobs in :mod:`orderlens.plans.tables` and the loaders."""

from orderlens.plans.sql_common import with_base

ARRIVAL = "struct_pack(batch_seq := batch_seq, page_number := page_number, pos := pos) AS arrival"

LOG_SELECT = f"""id, created_at, user_id, new_resp_user_id, old_resp_user_id, order_id, old_status_id,
  old_status_name, new_status_id, new_status_name, cart_total, duration, new_category_ids,
  old_category_ids, performer_id, performer_kind, {ARRIVAL}"""

FLATTEN_CHANGES_SQL = with_base(f"""
SELECT id, created_at, action, entity, performer_kind, performer_id, user_id, order_id, old_status_id,
  old_status_name, new_status_id, new_status_name, cart_total, duration, new_resp_user_id,
  old_resp_user_id, new_category_ids, old_category_ids, {ARRIVAL}
FROM flat
""")

QUARANTINE_BAD_ROWS_SQL = with_base("""
SELECT id AS record_id, batch_seq, page_number, pos, bad_field, raw_value
FROM flat WHERE action = 'UPDATE' AND entity = 'Order' AND bad_field IS NOT NULL
""")

STATUS_CHANGE_STORE_SQL = with_base(f"SELECT {LOG_SELECT} FROM store")

CREDIT_RESPONSIBLE_SQL = with_base(f"SELECT {LOG_SELECT} FROM credited")

CHRONOLOGICAL_CHANGES_SQL = with_base("""
SELECT row_number() OVER (ORDER BY created_at NULLS FIRST, id) AS seq, id, created_at, performer_kind,
  performer_id, order_id, old_status_id, new_status_id
FROM store
""")

SCAN_USERS_SQL = with_base("""
SELECT batch_seq, page_number, pos, fetched_at, id, first_name, last_name, role_name, banned FROM scanned
""")

FAILED_USER_PAGES_SQL = with_base("""
SELECT fetch_id, batch_seq, page_number, http_status, reason,
  CASE WHEN reason = 'errors' THEN json_extract_string(body, '$.errors[0].message') END AS message
FROM user_failures WHERE reason IS NOT NULL
""")

REFRESH_USERS_SQL = with_base(f"SELECT id, first_name, last_name, role_name, {ARRIVAL} FROM users")

CAPPED_USER_ROSTER_SQL = with_base(f"""
WITH capped AS (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY batch_seq DESC, page_number DESC, pos DESC) AS rn
  FROM (SELECT *, CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS uid
        FROM scanned WHERE NOT banned AND page_number <= 1)
  WHERE uid IS NOT NULL
)
SELECT uid AS id, first_name, last_name, role_name, {ARRIVAL} FROM capped WHERE rn = 1
""")

USERS_LISTED_TWICE_SQL = with_base("""
SELECT batch_seq, id, count(*) AS copies, list_sort(list_distinct(list(page_number))) AS pages
FROM scanned GROUP BY batch_seq, id HAVING count(*) >= 2
""")

LOG_FAILURES_CTE = """
log_failures AS (
  SELECT *,
    CASE
      WHEN http_status <> 200 THEN 'http_error'
      WHEN body IS NULL THEN NULL
      WHEN NOT json_valid(body) THEN 'not_json'
      WHEN json_exists(body, '$.errors') THEN 'errors'
      WHEN coalesce(json_type(body, '$.data.logsFetcher'), 'NULL') = 'NULL' THEN 'no_fetcher'
    END AS reason
  FROM log_pages
)"""

FAILED_LOG_PAGES_SQL = with_base(f"""
WITH {LOG_FAILURES_CTE.strip()}
SELECT fetch_id, batch_seq, page_number, request, http_status, reason,
  CASE WHEN reason = 'errors' THEN json_extract_string(body, '$.errors[0].message') END AS message
FROM log_failures WHERE reason IS NOT NULL
""")

RUNS_CTE = """
runs AS (
  SELECT batch_seq, any_value(feed) AS feed, min(window_start) AS window_start, max(window_end) AS window_end,
    coalesce(max(page_info.pagesCount) FILTER (WHERE request = 'count'), max(page_info.pagesCount)) AS pages_count
  FROM log_pages GROUP BY batch_seq
)"""

PAGE_COVERAGE_SQL = with_base(f"""
WITH {RUNS_CTE.strip()},
expected AS (
  SELECT batch_seq, feed, window_start, CAST(unnest(range(1, pages_count + 1)) AS INTEGER) AS page_number
  FROM runs WHERE pages_count >= 1
),
outcome AS (
  SELECT batch_seq, page_number,
    bool_or(http_status = 200 AND page_info IS NOT NULL AND body IS NULL) AS delivered,
    bool_or(http_status = 200 AND page_info IS NOT NULL) AS has_info
  FROM log_pages WHERE request = 'page' GROUP BY batch_seq, page_number
)
SELECT e.batch_seq, e.feed, e.window_start, e.page_number,
  CASE WHEN o.batch_seq IS NULL THEN 'not_fetched' WHEN o.has_info THEN 'empty_log' ELSE 'failed' END AS reason
FROM expected e LEFT JOIN outcome o USING (batch_seq, page_number)
WHERE NOT coalesce(o.delivered, false)
""")

USER_HISTORY_SQL = with_base("""
WITH s AS (
  SELECT *, CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS uid FROM scanned
),
runs AS (SELECT batch_seq, min(fetched_at) AS run_start FROM s GROUP BY batch_seq),
per_run AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY uid, batch_seq ORDER BY page_number DESC, pos DESC) AS rn
    FROM s WHERE uid IS NOT NULL
  ) WHERE rn = 1
),
marked AS (
  SELECT p.*, r.run_start,
    row_number() OVER w AS k,
    lag(first_name) OVER w AS pf, lag(last_name) OVER w AS pl, lag(role_name) OVER w AS pr, lag(banned) OVER w AS pb
  FROM per_run p JOIN runs r USING (batch_seq)
  WINDOW w AS (PARTITION BY uid ORDER BY batch_seq)
),
versions AS (
  SELECT * FROM marked
  WHERE k = 1 OR pf IS DISTINCT FROM first_name OR pl IS DISTINCT FROM last_name
     OR pr IS DISTINCT FROM role_name OR pb IS DISTINCT FROM banned
)
SELECT uid AS id, CAST(row_number() OVER v AS INTEGER) AS version, first_name, last_name, role_name, banned,
  run_start AS valid_from, lead(run_start) OVER v AS valid_to, lead(run_start) OVER v IS NULL AS is_current
FROM versions WINDOW v AS (PARTITION BY uid ORDER BY batch_seq)
""")
