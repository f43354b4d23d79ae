"""Reference SQL (DuckDB) for the reports in :mod:`orderlens.plans.operator_reports`."""

from orderlens.plans.sql_common import half_up, kpi_finish, kpi_select, with_base

APPROVED = "(old_status_id = 4 AND new_status_id = 3)"
TAKEN = "(old_status_id IN (10, 18, 27, 30) AND new_status_id IS NOT NULL AND new_status_id NOT IN (10, 18, 27, 30))"

OPERATOR_KPIS_SQL = with_base(f"""
WITH t AS ({kpi_select("user_id")} FROM credited GROUP BY user_id)
SELECT u.role_name, t.user_id, u.first_name, u.last_name, {kpi_finish()}
FROM t LEFT JOIN users u ON u.id = t.user_id
""")

DAILY_OPERATOR_KPIS_SQL = with_base(f"""
WITH t AS ({kpi_select("CAST(created_at AS DATE) AS day, user_id")} FROM credited GROUP BY ALL)
SELECT t.day, u.role_name, t.user_id, u.first_name, u.last_name, {kpi_finish()}
FROM t LEFT JOIN users u ON u.id = t.user_id
""")

WEEKLY_DEPARTMENT_KPIS_SQL = with_base(f"""
WITH j AS (
  SELECT c.*, u.role_name, CAST(date_trunc('week', c.created_at) AS DATE) AS week_start
  FROM credited c LEFT JOIN users u ON u.id = c.user_id
),
t AS ({kpi_select("week_start, role_name, count(DISTINCT user_id) AS operators")} FROM j GROUP BY week_start, role_name)
SELECT week_start, role_name, operators, orders_taken, approved,
  {half_up("100 * approved", "orders_taken")} AS approval_pct, rejected, trash, cross_sells,
  CAST(approved_minor AS DOUBLE) / 100 AS approved_sum,
  CASE WHEN approved = 0 THEN 0.0 WHEN approved_minor IS NULL THEN NULL
       ELSE CAST((2 * CAST(round(approved_minor * 100) AS HUGEINT) + 100 * approved) // (200 * approved) AS DOUBLE) / 100
  END AS avg_check,
  {half_up("100 * bought", "buyout_base")} AS buyout_pct,
  CAST(floor(talk_seconds / 60) AS BIGINT) AS talk_minutes
FROM t
""")

KPI_SUBTOTALS_SQL = with_base(f"""
WITH j AS (
  SELECT c.*, u.role_name, CAST(date_trunc('week', c.created_at) AS DATE) AS week_start
  FROM credited c LEFT JOIN users u ON u.id = c.user_id
),
every AS (
  {kpi_select("'operator' AS level, week_start, role_name, user_id")} FROM j GROUP BY week_start, role_name, user_id
  UNION ALL {kpi_select("'department', week_start, role_name, NULL")} FROM j GROUP BY week_start, role_name
  UNION ALL {kpi_select("'week', week_start, NULL, NULL")} FROM j GROUP BY week_start
  UNION ALL {kpi_select("'all', NULL, NULL, NULL")} FROM j HAVING count(*) > 0
),
metrics AS (SELECT level, week_start, role_name, user_id, {kpi_finish()} FROM every)
SELECT level, week_start, role_name, user_id, orders_taken, approved, approval_pct, rejected, trash, cross_sells,
  approved_sum, avg_check, buyout_pct, talk_minutes
FROM metrics
""")

TOP_OPERATORS_BY_DEPARTMENT_SQL = with_base(f"""
WITH t AS ({kpi_select("user_id")} FROM credited WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (
  SELECT u.role_name, t.user_id, u.first_name, u.last_name, t.approved, t.orders_taken,
    {half_up("100 * t.approved", "t.orders_taken")} AS approval_pct
  FROM t LEFT JOIN users u ON u.id = t.user_id
),
k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY role_name ORDER BY approved DESC, orders_taken DESC, user_id) AS INTEGER) AS rank
  FROM r
)
SELECT role_name, rank, user_id, first_name, last_name, approved, orders_taken, approval_pct FROM k WHERE rank <= 10
""")

ROLLING_7DAY_APPROVAL_SQL = with_base(f"""
WITH d AS (
  SELECT user_id, CAST(created_at AS DATE) AS day,
    count(*) FILTER (WHERE {TAKEN}) AS taken, count(*) FILTER (WHERE {APPROVED}) AS approved
  FROM credited WHERE user_id IS NOT NULL GROUP BY ALL
),
w AS (
  SELECT a.user_id, a.day, sum(b.taken) AS taken_7d, sum(b.approved) AS approved_7d
  FROM d a JOIN d b ON a.user_id = b.user_id AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
  GROUP BY a.user_id, a.day
)
SELECT user_id, day, taken_7d, approved_7d, {half_up("100 * approved_7d", "taken_7d")} AS approval_pct_7d FROM w
""")

REVENUE_BY_DAY_SQL = with_base(f"""
WITH d AS (
  SELECT CAST(created_at AS DATE) AS day, count(*) AS approvals, coalesce(sum(cart_total), 0) AS minor
  FROM store WHERE {APPROVED} GROUP BY ALL
)
SELECT day, approvals, CAST(minor AS DOUBLE) / 100 AS approved_sum,
  CAST((2 * CAST(round(minor * 100) AS HUGEINT) + 100 * approvals) // (200 * approvals) AS DOUBLE) / 100 AS avg_check
FROM d
""")

WEEKLY_RANK_CHANGES_SQL = with_base(f"""
WITH w AS (
  SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, user_id,
    count(*) FILTER (WHERE {TAKEN}) AS orders_taken
  FROM credited WHERE user_id IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY week_start ORDER BY orders_taken DESC) AS INTEGER) AS rank FROM w)
SELECT a.week_start, a.user_id, a.orders_taken, a.rank, b.rank AS prev_rank, b.rank - a.rank AS rank_change
FROM r a LEFT JOIN r b ON b.user_id = a.user_id AND b.week_start = a.week_start - INTERVAL 7 DAY
""")

TALK_TIME_PERCENTILES_SQL = with_base("""
SELECT user_id, count(*) AS calls,
  CAST(quantile_disc(duration, 0.5) AS BIGINT) AS p50,
  CAST(quantile_disc(duration, 0.9) AS BIGINT) AS p90,
  max(duration) AS max_seconds
FROM credited WHERE user_id IS NOT NULL AND duration IS NOT NULL GROUP BY user_id
""")

DISTINCT_ORDERS_PER_OPERATOR_SQL = with_base(f"""
SELECT user_id, count(DISTINCT order_id) AS orders,
  count(DISTINCT order_id) FILTER (WHERE {APPROVED}) AS approved_orders, count(*) AS changes
FROM credited GROUP BY user_id
""")

OPERATOR_SHIFT_SPAN_SQL = with_base("""
SELECT performer_id, CAST(created_at AS DATE) AS day, min(created_at) AS first_at, max(created_at) AS last_at,
  count(*) AS changes, CAST(floor(epoch(max(created_at) - min(created_at)) / 60) AS BIGINT) AS span_minutes
FROM store WHERE performer_kind = 'User' AND performer_id IS NOT NULL GROUP BY ALL
""")

OPERATOR_SESSIONS_SQL = with_base("""
WITH s AS (
  SELECT performer_id, created_at, duration,
    CASE WHEN lag(created_at) OVER w IS NULL OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE
         THEN 1 ELSE 0 END AS starts
  FROM store WHERE performer_kind = 'User' AND performer_id IS NOT NULL AND created_at IS NOT NULL
  WINDOW w AS (PARTITION BY performer_id ORDER BY created_at)
),
g AS (SELECT *, sum(starts) OVER (PARTITION BY performer_id ORDER BY created_at, starts DESC ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT performer_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS changes,
  sum(duration) AS talk_seconds
FROM g GROUP BY performer_id, sid
""")

TALK_TIME_ANOMALIES_SQL = with_base("""
WITH d AS (
  SELECT performer_id, CAST(created_at AS DATE) AS day, sum(duration) AS talk_seconds
  FROM store WHERE performer_kind = 'User' AND performer_id IS NOT NULL AND duration IS NOT NULL GROUP BY ALL
),
s AS (SELECT *, avg(talk_seconds) OVER (PARTITION BY performer_id) AS mean,
             stddev_pop(talk_seconds) OVER (PARTITION BY performer_id) AS sd FROM d)
SELECT performer_id, day, talk_seconds, mean, sd, (talk_seconds - mean) / sd AS z
FROM s WHERE sd > 0 AND abs(talk_seconds - mean) >= 3 * sd
""")

REASSIGNMENT_AUDIT_SQL = with_base(f"""
SELECT performer_kind, performer_id, user_id, count(*) AS rows, count(*) FILTER (WHERE {APPROVED}) AS approvals
FROM credited WHERE user_id IS DISTINCT FROM performer_id GROUP BY ALL
""")

TRIGGER_ACTIVITY_SQL = with_base("""
SELECT performer_id, old_status_id, new_status_id, count(*) AS rows, count(DISTINCT order_id) AS orders
FROM store WHERE performer_kind = 'OrderTriggerInterface' GROUP BY ALL
""")

CART_VALUE_CHANGES_SQL = with_base("""
WITH d AS (SELECT user_id, cart_total - old_cart_total AS delta FROM credited)
SELECT user_id, count(*) FILTER (WHERE delta > 0) AS changes_up, count(*) FILTER (WHERE delta < 0) AS changes_down,
  CAST(coalesce(sum(delta) FILTER (WHERE delta > 0), 0) AS DOUBLE) / 100 AS added,
  CAST(coalesce(sum(delta) FILTER (WHERE delta < 0), 0) AS DOUBLE) / 100 AS removed
FROM d GROUP BY user_id
""")

CROSS_SELL_ADDITIONS_SQL = with_base(f"""
WITH a AS (
  SELECT user_id, count(*) AS approvals,
    count(*) FILTER (WHERE coalesce(list_contains(new_category_ids, '8'), false)
                       AND NOT coalesce(list_contains(old_category_ids, '8'), false)) AS with_added_cross
  FROM credited WHERE {APPROVED} GROUP BY user_id
)
SELECT user_id, approvals, with_added_cross, {half_up("100 * with_added_cross", "approvals")} AS added_pct FROM a
""")

HOURLY_LOAD_HEATMAP_SQL = with_base(f"""
SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS changes,
  count(*) FILTER (WHERE {APPROVED}) AS approvals,
  count(DISTINCT performer_id) FILTER (WHERE performer_kind = 'User') AS operators
FROM store WHERE created_at IS NOT NULL GROUP BY ALL
""")

NAMELESS_CREDIT_SQL = with_base("""
SELECT user_id, count(*) AS rows, count(*) FILTER (WHERE performer_kind = 'OrderTriggerInterface') AS trigger_rows,
  min(created_at) AS first_at, max(created_at) AS last_at
FROM credited WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users) GROUP BY user_id
""")

TRIGGER_ID_COLLISIONS_SQL = with_base("""
SELECT c.performer_id AS trigger_id, count(*) AS trigger_rows,
  count(*) FILTER (WHERE c.user_id = c.performer_id) AS still_credited, any_value(u.first_name) AS first_name,
  any_value(u.last_name) AS last_name
FROM credited c JOIN users u ON u.id = c.performer_id
WHERE c.performer_kind = 'OrderTriggerInterface' GROUP BY c.performer_id
""")

BANNED_USERS_WITH_CREDIT_SQL = with_base("""
WITH s AS (
  SELECT *, CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS uid FROM scanned
),
latest AS (
  SELECT uid, banned FROM (
    SELECT uid, banned, row_number() OVER (PARTITION BY uid ORDER BY batch_seq DESC, page_number DESC, pos DESC) AS rn
    FROM s WHERE uid IS NOT NULL
  ) WHERE rn = 1
),
per_run AS (
  SELECT uid, batch_seq, bool_and(banned) AS all_banned, min(fetched_at) AS first_fetch
  FROM s WHERE uid IS NOT NULL GROUP BY uid, batch_seq
),
since AS (
  SELECT uid, arg_min(first_fetch, batch_seq) AS banned_since FROM per_run p
  WHERE NOT EXISTS (SELECT 1 FROM per_run q WHERE q.uid = p.uid AND q.batch_seq >= p.batch_seq AND NOT q.all_banned)
  GROUP BY uid
),
credit AS (SELECT user_id, count(*) AS credited_rows FROM credited WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT l.uid AS user_id, since.banned_since, credit.credited_rows, l.uid IN (SELECT id FROM users) AS in_dimension
FROM latest l LEFT JOIN since USING (uid) JOIN credit ON credit.user_id = l.uid
WHERE l.banned
""")

HANDOFF_COMPONENTS_SQL = with_base("""
WITH RECURSIVE people AS (
  SELECT DISTINCT performer_id AS m FROM store WHERE performer_kind = 'User' AND performer_id IS NOT NULL
),
links AS (
  SELECT DISTINCT a.performer_id AS x, b.performer_id AS y
  FROM store a JOIN store b ON a.order_id = b.order_id
  WHERE a.performer_kind = 'User' AND b.performer_kind = 'User' AND a.order_id IS NOT NULL
    AND a.performer_id IS NOT NULL AND b.performer_id IS NOT NULL
),
reach(m, c) AS (
  SELECT m, m FROM people
  UNION
  SELECT reach.m, links.y FROM reach JOIN links ON links.x = reach.c
)
SELECT m AS performer_id, min(c) AS component_id, count(DISTINCT c) AS component_size FROM reach GROUP BY m
""")
