"""Reference SQL (DuckDB) for the queries in :mod:`orderlens.plans.order_lifecycle`."""

from orderlens.plans.sql_common import half_up, whole_long, with_base

APPROVED = "(old_status_id = 4 AND new_status_id = 3)"
TAKEN = "(old_status_id IN (10, 18, 27, 30) AND new_status_id IS NOT NULL AND new_status_id NOT IN (10, 18, 27, 30))"
ORDERED = "PARTITION BY order_id ORDER BY created_at, id"

RESPONSIBLE_HANDOFFS_SQL = with_base(f"""
WITH r AS (
  SELECT order_id, id, created_at, {whole_long("new_resp_user_id")} AS resp FROM store WHERE order_id IS NOT NULL
),
p AS (
  SELECT *, last_value(resp IGNORE NULLS) OVER ({ORDERED} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS from_user
  FROM r
)
SELECT order_id, id, created_at AS changed_at, from_user, resp AS to_user
FROM p WHERE resp IS NOT NULL AND from_user IS NOT NULL AND resp <> from_user
""")

TAKEN_WITHOUT_RESPONSIBLE_SQL = with_base(f"""
SELECT order_id, count(*) FILTER (WHERE {TAKEN}) AS taken_rows, count(*) AS rows,
  min(created_at) FILTER (WHERE {TAKEN}) AS first_taken_at
FROM store WHERE order_id IS NOT NULL GROUP BY order_id
HAVING count(*) FILTER (WHERE {TAKEN}) > 0 AND count({whole_long("new_resp_user_id")}) = 0
""")

STATUS_TRANSITION_MATRIX_SQL = with_base("""
WITH p AS (
  SELECT old_status_id, new_status_id, count(*) AS changes, count(DISTINCT order_id) AS orders
  FROM store GROUP BY ALL
)
SELECT *, changes / sum(changes) OVER (PARTITION BY old_status_id) AS share FROM p
""")

ORDER_CURRENT_STATUS_SQL = with_base(f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, id DESC) AS rn,
    count(*) OVER (PARTITION BY order_id) AS changes, min(created_at) OVER (PARTITION BY order_id) AS first_change_at
  FROM store WHERE order_id IS NOT NULL
)
SELECT order_id, new_status_id AS status_id, new_status_name AS status_name, created_at AS last_change_at,
  {whole_long("new_resp_user_id")} AS responsible_user_id, changes, first_change_at
FROM r WHERE rn = 1
""")

ORDER_STATUS_PATHS_SQL = with_base(f"""
SELECT order_id, first(old_status_id ORDER BY created_at, id) AS start_status,
  list(new_status_id ORDER BY created_at, id) AS path, count(*) AS changes,
  min(created_at) AS first_at, max(created_at) AS last_at
FROM store WHERE order_id IS NOT NULL GROUP BY order_id
""")

TIME_IN_STATUS_SQL = with_base(f"""
WITH r AS (
  SELECT order_id, new_status_id, created_at, lead(created_at) OVER ({ORDERED}) AS nxt
  FROM store WHERE order_id IS NOT NULL
)
SELECT new_status_id AS status_id, count(*) AS stays, count(DISTINCT order_id) AS orders,
  avg(epoch(nxt - created_at) / 3600) AS mean_hours, max(epoch(nxt - created_at) / 3600) AS max_hours
FROM r WHERE nxt IS NOT NULL AND new_status_id IS NOT NULL GROUP BY new_status_id
""")

ORDER_FUNNEL_SQL = with_base(f"""
WITH o AS (
  SELECT order_id,
    bool_or(coalesce(old_status_id IN (10, 18, 27, 30) OR new_status_id IN (10, 18, 27, 30), false)) AS s1,
    bool_or(coalesce({TAKEN}, false)) AS s2, bool_or(coalesce(new_status_id = 4, false)) AS s3,
    bool_or(coalesce({APPROVED}, false)) AS s4, bool_or(coalesce(new_status_id = 11, false)) AS s5,
    bool_or(coalesce(new_status_id = 6, false)) AS s6, bool_or(coalesce(new_status_id = 7, false)) AS s7,
    bool_or(coalesce(new_status_id = 13, false)) AS s8, bool_or(coalesce(new_status_id = 32, false)) AS s9
  FROM store WHERE order_id IS NOT NULL GROUP BY order_id
),
stages(stage_no, stage) AS (VALUES (1, 'queued'), (2, 'taken'), (3, 'in_progress'), (4, 'approved'),
  (5, 'shipped'), (6, 'paid'), (7, 'returned'), (8, 'refused'), (9, 'spam'))
SELECT stage_no, stage, (SELECT count(*) FROM o WHERE CASE stage_no WHEN 1 THEN s1 WHEN 2 THEN s2 WHEN 3 THEN s3
  WHEN 4 THEN s4 WHEN 5 THEN s5 WHEN 6 THEN s6 WHEN 7 THEN s7 WHEN 8 THEN s8 ELSE s9 END) AS orders
FROM stages
""")

_TAKES = f"""
starts AS (SELECT order_id, min(created_at) AS started_at FROM flat WHERE entity = 'Order' AND order_id IS NOT NULL GROUP BY order_id),
takes AS (
  SELECT order_id, created_at AS taken_at, user_id AS taken_by FROM (
    SELECT *, row_number() OVER ({ORDERED}) AS rn FROM credited WHERE order_id IS NOT NULL AND {TAKEN}
  ) WHERE rn = 1
)"""

FIRST_RESPONSE_TIME_SQL = with_base(f"""
WITH {_TAKES.strip()}
SELECT t.order_id, s.started_at, t.taken_at, CAST(floor(epoch(t.taken_at - s.started_at) / 60) AS BIGINT) AS wait_minutes,
  t.taken_by
FROM takes t LEFT JOIN starts s USING (order_id)
""")

APPROVAL_CYCLE_TIME_SQL = with_base(f"""
WITH {_TAKES.strip()},
firsts AS (
  SELECT t.order_id, t.taken_by, min(c.created_at) - t.taken_at AS cycle
  FROM takes t JOIN credited c ON c.order_id = t.order_id AND c.old_status_id = 4 AND c.new_status_id = 3
    AND c.created_at >= t.taken_at
  GROUP BY t.order_id, t.taken_by, t.taken_at
)
SELECT taken_by, count(*) AS orders, median(epoch(cycle) / 3600) AS median_hours, max(epoch(cycle) / 3600) AS max_hours
FROM firsts GROUP BY taken_by
""")

BUYOUT_COHORTS_SQL = with_base(f"""
WITH o AS (
  SELECT order_id, min(created_at) FILTER (WHERE {APPROVED}) AS first_approval,
    bool_or(coalesce(new_status_id = 6, false)) AS paid, bool_or(coalesce(new_status_id = 7, false)) AS returned
  FROM store WHERE order_id IS NOT NULL GROUP BY order_id
),
c AS (
  SELECT CAST(date_trunc('week', first_approval) AS DATE) AS week_start, count(*) AS approved_orders,
    count(*) FILTER (WHERE paid) AS paid_orders, count(*) FILTER (WHERE returned) AS returned_orders
  FROM o WHERE first_approval IS NOT NULL GROUP BY ALL
)
SELECT *, {half_up("100 * paid_orders", "approved_orders")} AS buyout_pct FROM c
""")

REOPENED_ORDERS_SQL = with_base(f"""
WITH r AS (
  SELECT *, max(CASE WHEN {TAKEN} THEN 1 ELSE 0 END) OVER ({ORDERED} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS taken_before
  FROM store WHERE order_id IS NOT NULL
)
SELECT order_id, count(*) AS reopens, min(created_at) AS first_reopen_at
FROM r WHERE new_status_id IN (10, 18, 27, 30) AND taken_before = 1 GROUP BY order_id
""")

CATEGORY_MIX_SQL = with_base(f"""
WITH i AS (SELECT order_id, unnest(new_category_ids) AS category_id FROM store WHERE {APPROVED}),
c AS (SELECT category_id, count(*) AS items, count(DISTINCT order_id) AS orders FROM i GROUP BY category_id)
SELECT *, items / sum(items) OVER () AS share FROM c
""")

APPROX_TOP_CATEGORIES_SQL = with_base("""
WITH i AS (SELECT unnest(new_category_ids) AS category_id FROM store)
SELECT category_id, count(*) AS items_estimate FROM i WHERE category_id IS NOT NULL
GROUP BY category_id ORDER BY items_estimate DESC, category_id LIMIT 10
""")

QUEUE_BACKLOG_DAILY_SQL = with_base("""
WITH o AS (SELECT order_id, id, created_at, new_status_id FROM store WHERE order_id IS NOT NULL AND created_at IS NOT NULL),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(created_at AS DATE)), max(CAST(created_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM o
),
state AS (
  SELECT day, new_status_id AS status FROM (
    SELECT d.day, o.new_status_id,
      row_number() OVER (PARTITION BY d.day, o.order_id ORDER BY o.created_at DESC, o.id DESC) AS rn
    FROM days d JOIN o ON o.created_at < d.day + INTERVAL 1 DAY
  ) WHERE rn = 1
)
SELECT day, count(*) FILTER (WHERE status IN (10, 18, 27, 30)) AS queued_orders,
  count(*) FILTER (WHERE status = 4) AS in_progress_orders
FROM state GROUP BY day
""")

FIRST_RESPONSE_SLA_DAILY_SQL = with_base(f"""
WITH {_TAKES.strip()},
t AS (
  SELECT CAST(t.taken_at AS DATE) AS day, t.taken_by,
    epoch(t.taken_at - s.started_at) AS wait_seconds
  FROM takes t LEFT JOIN starts s USING (order_id)
),
d AS (SELECT day, taken_by, count(*) AS orders_taken, count(*) FILTER (WHERE wait_seconds <= 900) AS taken_in_time FROM t GROUP BY ALL)
SELECT *, {half_up("100 * taken_in_time", "orders_taken")} AS in_time_pct FROM d
""")
