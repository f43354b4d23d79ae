"""Reference SQL (DuckDB) for the continuous loads: their final tables once the stream is read."""

from orderlens.plans.sql_common import with_base
from orderlens.plans.tables_sql import LOG_SELECT

STREAM_USER_CHANGES_SQL = with_base(f"SELECT {LOG_SELECT} FROM store WHERE performer_kind = 'User'")

STREAM_TRIGGER_CHANGES_SQL = with_base(
    f"SELECT {LOG_SELECT} FROM credited WHERE performer_kind = 'OrderTriggerInterface'"
)

HOURLY_KPI_STREAM_SQL = with_base("""
SELECT date_trunc('hour', created_at) AS hour_start, performer_kind, count(*) AS changes,
  count(*) FILTER (WHERE old_status_id IN (10, 18, 27, 30) AND new_status_id IS NOT NULL
                     AND new_status_id NOT IN (10, 18, 27, 30)) AS taken,
  count(*) FILTER (WHERE old_status_id = 4 AND new_status_id = 3) AS approved
FROM store GROUP BY ALL
""")
