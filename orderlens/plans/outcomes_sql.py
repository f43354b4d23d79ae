"""Reference SQL (DuckDB) for the queries in :mod:`orderlens.plans.outcomes`, the raw log scan and the table export."""

from orderlens.plans.order_lifecycle_sql import APPROVED, ORDERED, TAKEN
from orderlens.plans.sql_common import kpi_finish, kpi_select, whole_int, whole_long, with_base
from orderlens.plans.tables_sql import USER_HISTORY_SQL

_SNAPSHOT = (
    '{"id":"VARCHAR","status":{"id":"VARCHAR","name":"VARCHAR"},"cart":{"total":"DECIMAL(18,2)","items":'
    '[{"sku":{"item":{"category":{"id":"VARCHAR"}}}}]},"data":{"userFields":[{"value":{"id":"VARCHAR"}}]}}'
)
_ANSWER = (
    '{"data":{"logsFetcher":{"log":[{"id":"VARCHAR","createdAt":"VARCHAR","action":"VARCHAR","entity":"VARCHAR",'
    f'"duration":"BIGINT","performer":{{"id":"VARCHAR"}},"old":{_SNAPSHOT},"new":{_SNAPSHOT}}}]}}}}}}'
)

SCAN_CHANGE_LOG_SQL = f"""
WITH usable AS (
  SELECT * FROM log_answers
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND NOT json_exists(body, '$.errors')
    AND coalesce(json_type(body, '$.data.logsFetcher'), 'NULL') <> 'NULL'
),
lists AS (SELECT *, from_json(body, '{_ANSWER}').data.logsFetcher.log AS log FROM usable),
records AS (SELECT *, log[p + 1] AS r FROM (SELECT *, unnest(range(coalesce(len(log), 0))) AS p FROM lists))
SELECT fetch_id, batch_seq, page_number, CAST(p AS INTEGER) AS pos, r.id AS id, TRY_CAST(r.createdAt AS TIMESTAMP) AS created_at,
  r.action AS action, r.entity AS entity, feed AS performer_kind, {whole_long("r.performer.id")} AS performer_id,
  {whole_long("r.old.id")} AS order_id, {whole_int("r.old.status.id")} AS old_status_id, r.old.status.name AS old_status_name,
  {whole_int("r.new.status.id")} AS new_status_id, r.new.status.name AS new_status_name, r.new.cart.total AS cart_total,
  r.duration AS duration,
  list_filter(r.new.data.userFields, lambda f: f.value IS NOT NULL)[1].value.id AS new_resp_user_id,
  list_filter(r.old.data.userFields, lambda f: f.value IS NOT NULL)[1].value.id AS old_resp_user_id,
  list_transform(r.new.cart.items, lambda i: i.sku.item.category.id) AS new_category_ids,
  list_transform(r.old.cart.items, lambda i: i.sku.item.category.id) AS old_category_ids
FROM records
"""

_IDS = "CASE WHEN {0} IS NOT NULL THEN ',' || coalesce(array_to_string(list_filter({0}, lambda c: c IS NOT NULL), ','), '') || ',' END"

LOGS_TABLE_EXPORT_SQL = with_base(f"""
SELECT id, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS "createdAt", user_id, new_resp_user_id, old_resp_user_id, order_id,
  old_status_id, old_status_name, new_status_id, new_status_name, CAST(cart_total AS DOUBLE) AS cart_total, duration,
  {_IDS.format("new_category_ids")} AS new_category_id, {_IDS.format("old_category_ids")} AS old_category_id
FROM credited
""")

# max_by skips nulls, so a missing role gets a mark of its own while versions are compared.
OPERATOR_KPIS_AS_OF_SQL = with_base(f"""
WITH history AS ({USER_HISTORY_SQL}),
dated AS (
  SELECT c.*, (
    SELECT max_by(lower(regexp_replace(coalesce(role_name, '\\0'), '^\\s+|\\s+$', '', 'g')), version) FROM history h
    WHERE h.id = c.user_id AND (version = 1 OR valid_from <= c.created_at)
  ) AS found
  FROM credited c
),
t AS ({kpi_select("nullif(found, chr(92) || '0') AS department, user_id")} FROM dated GROUP BY ALL)
SELECT department, user_id, {kpi_finish()} FROM t
""")

# The figures after every run, each recomputed from the copies that were current then.
KPI_DELTA_TABLE_SQL = with_base(f"""
WITH copies AS (
  SELECT *, lead(batch_seq) OVER (PARTITION BY id ORDER BY batch_seq) AS until FROM (
    SELECT * REPLACE (coalesce({whole_long("new_resp_user_id")}, performer_id) AS user_id),
      row_number() OVER (PARTITION BY id, batch_seq ORDER BY page_number DESC, pos DESC) AS rn
    FROM flat WHERE action = 'UPDATE' AND entity = 'Order' AND bad_field IS NULL AND old_status_id IS DISTINCT FROM new_status_id
  ) WHERE rn = 1
),
runs AS (SELECT DISTINCT batch_seq AS run FROM change_records),
after_runs AS (
  SELECT *, lag(figures) OVER w AS before, lag(run) OVER w AS run_before FROM (
    SELECT run, day, user_id, row(changes, orders_taken, approved, rejected, trash, cross_sells, approved_minor, talk_seconds) AS figures,
      changes, orders_taken, approved, rejected, trash, cross_sells, CAST(approved_minor AS DOUBLE) / 100 AS approved_sum, talk_seconds
    FROM ({kpi_select("run, CAST(created_at AS DATE) AS day, user_id, count(*) AS changes")}
          FROM copies JOIN runs ON run >= batch_seq AND (until IS NULL OR run < until) GROUP BY run, day, user_id)
  ) WINDOW w AS (PARTITION BY day, user_id ORDER BY run)
),
numbered AS (SELECT run, row_number() OVER (ORDER BY run) AS k FROM runs),
changed AS (
  SELECT a.*, a.run_before IS NULL OR p.k <> n.k - 1 OR a.figures IS DISTINCT FROM a.before AS is_new
  FROM after_runs a JOIN numbered n ON n.run = a.run LEFT JOIN numbered p ON p.run = a.run_before
)
SELECT day, user_id, arg_max(changes, run), arg_max(orders_taken, run), arg_max(approved, run), arg_max(rejected, run), arg_max(trash, run),
  arg_max(cross_sells, run), arg_max(coalesce(approved_sum, 'nan'), run), arg_max(talk_seconds, run) FILTER (WHERE run = (SELECT max(run) FROM runs)),
  max(run) FILTER (WHERE is_new) AS last_batch
FROM changed GROUP BY day, user_id HAVING max(run) = (SELECT max(run) FROM runs)
""")

_FIRST_TAKES = f"""
takes AS (
  SELECT order_id, created_at AS taken_at, id AS take_id, user_id AS taken_by, old_status_id AS taken_from FROM (
    SELECT *, row_number() OVER ({ORDERED}) AS rn FROM credited WHERE order_id IS NOT NULL AND {TAKEN}
  ) WHERE rn = 1
)"""

APPROVAL_SURVIVAL_CURVE_SQL = with_base(f"""
WITH {_FIRST_TAKES.strip()},
ends AS (
  SELECT t.order_id, min(row(c.created_at, c.id, {APPROVED})) AS ended
  FROM takes t JOIN credited c ON c.order_id = t.order_id AND (c.created_at, c.id) >= (t.taken_at, t.take_id)
    AND ({APPROVED} OR c.new_status_id IN (13, 32))
  GROUP BY t.order_id
),
watched AS (
  SELECT ended IS NOT NULL AS is_over, ended[3] AS approved,
    CAST(floor(epoch(coalesce(ended[1], (SELECT max(created_at) FROM store)) - taken_at) / 3600) AS BIGINT) AS hours
  FROM takes LEFT JOIN ends USING (order_id)
),
h AS (
  SELECT hours, (SELECT count(*) FROM watched w WHERE w.hours >= x.hours) AS at_risk,
    count(*) FILTER (WHERE approved) AS approved, count(*) FILTER (WHERE NOT approved) AS lost
  FROM watched x WHERE is_over GROUP BY hours
),
s AS (SELECT *, product(1 - (approved + lost) / at_risk) OVER (ORDER BY hours) AS open_share FROM h)
SELECT hours, at_risk, approved, lost, open_share, sum(won) OVER (ORDER BY hours) AS approved_share
FROM (SELECT *, approved / at_risk * coalesce(lag(open_share) OVER (ORDER BY hours), 1) AS won FROM s)
""")

APPROVALS_VS_EXPECTED_SQL = with_base(f"""
WITH {_FIRST_TAKES.strip()},
o AS (
  SELECT *, date_trunc('week', taken_at) AS week, EXISTS (
    SELECT 1 FROM credited c WHERE c.order_id = t.order_id AND {APPROVED} AND c.created_at >= t.taken_at) AS approved
  FROM takes t
),
e AS (SELECT *, avg(approved::INT) OVER (PARTITION BY taken_from, week) AS chance FROM o)
SELECT taken_by, count(*) AS orders, count(*) FILTER (WHERE approved) AS approved_orders, sum(chance) AS expected_approved,
  count(*) FILTER (WHERE approved) / nullif(sum(chance), 0) AS ratio
FROM e GROUP BY taken_by
""")

ORDER_HISTORY_GAPS_SQL = with_base(f"""
WITH n AS (
  SELECT *, lead(id) OVER w AS next_id, lead(created_at) OVER w AS next_at, lead(old_status_id) OVER w AS found
  FROM store WHERE order_id IS NOT NULL WINDOW w AS ({ORDERED})
)
SELECT order_id, id AS last_id, next_id, created_at AS gap_start, next_at AS gap_end, new_status_id AS left_status, found AS found_status
FROM n WHERE new_status_id <> found
""")
