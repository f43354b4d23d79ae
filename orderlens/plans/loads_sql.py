"""Reference SQL (DuckDB) for the loader jobs in :mod:`orderlens.plans.loads`, default window."""

from orderlens.plans.sql_common import kpi_finish, kpi_select, whole_long, with_base
from orderlens.plans.tables_sql import LOG_SELECT

START, END = "TIMESTAMP '2024-09-12 00:00:00'", "TIMESTAMP '2024-09-13 00:00:00'"


def _window(feeds: str) -> str:
    return f"""
win AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_seq DESC, page_number DESC, pos DESC) AS rn
    FROM flat
    WHERE action = 'UPDATE' AND entity = 'Order' AND bad_field IS NULL
      AND old_status_id IS DISTINCT FROM new_status_id
      AND performer_kind IN ({feeds}) AND created_at BETWEEN {START} AND {END}
  ) WHERE rn = 1
)"""


def _report(source: str) -> str:
    return f"""
t AS ({kpi_select("user_id")} FROM {source} GROUP BY user_id)
SELECT u.role_name, t.user_id, u.first_name, u.last_name, {kpi_finish()}
FROM t LEFT JOIN users u ON u.id = t.user_id"""


LOAD_USER_CHANGES_SQL = with_base(f"WITH {_window(repr('User')).strip()} SELECT {LOG_SELECT} FROM win")

_BOTH = _window("'User', 'OrderTriggerInterface'").strip()
_TRIGGER_CREDIT = f"""
loaded AS (
  SELECT * REPLACE (
    CASE WHEN created_at >= {START} AND created_at < {END} AND {whole_long("new_resp_user_id")} IS NOT NULL
         THEN {whole_long("new_resp_user_id")} ELSE user_id END AS user_id)
  FROM win
)"""

LOAD_TRIGGER_CHANGES_SQL = with_base(f"WITH {_BOTH}, {_TRIGGER_CREDIT.strip()} SELECT {LOG_SELECT} FROM loaded")

INCREMENTAL_REPORT_SQL = with_base(f"WITH {_BOTH}, {_TRIGGER_CREDIT.strip()}, {_report('loaded').strip()}")

REBUILD_REPORT_SQL = with_base(
    f"""WITH {_window(repr('User')).strip()},
wc AS (SELECT * REPLACE (COALESCE({whole_long("new_resp_user_id")}, performer_id) AS user_id) FROM win),
{_report('wc').strip()}"""
)

REPLAY_LOAD_HISTORY_SQL = with_base(f"""
WITH runs AS (
  SELECT batch_seq, any_value(feed) AS feed, min(window_start) AS window_start, max(window_end) AS window_end
  FROM log_pages GROUP BY batch_seq
),
admitted AS (
  SELECT f.* FROM flat f JOIN runs r USING (batch_seq)
  WHERE f.performer_kind = r.feed AND f.action = 'UPDATE' AND f.entity = 'Order' AND f.bad_field IS NULL
    AND f.old_status_id IS DISTINCT FROM f.new_status_id
    AND f.created_at BETWEEN CAST(r.window_start AS TIMESTAMP) AND CAST(r.window_end AS TIMESTAMP)
),
win AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_seq DESC, page_number DESC, pos DESC) AS rn FROM admitted
  ) WHERE rn = 1
),
final AS (
  SELECT * REPLACE (
    CASE WHEN {whole_long("new_resp_user_id")} IS NOT NULL AND EXISTS (
      SELECT 1 FROM runs t WHERE t.feed = 'OrderTriggerInterface' AND t.batch_seq >= win.batch_seq
        AND win.created_at >= CAST(t.window_start AS TIMESTAMP) AND win.created_at < CAST(t.window_end AS TIMESTAMP))
    THEN {whole_long("new_resp_user_id")} ELSE user_id END AS user_id)
  FROM win
)
SELECT {LOG_SELECT} FROM final
""")
