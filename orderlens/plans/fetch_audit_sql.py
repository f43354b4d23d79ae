"""Reference SQL (DuckDB) for the audits in :mod:`orderlens.plans.fetch_audit`."""

from orderlens.plans.sql_common import with_base
from orderlens.plans.tables_sql import LOG_FAILURES_CTE, RUNS_CTE

DELIVERING = "request = 'page' AND http_status = 200 AND page_info IS NOT NULL AND body IS NULL"

STATUS_NAME_VARIANTS_SQL = with_base("""
WITH s AS (
  SELECT batch_seq, old.status.id AS sid, old.status.name AS sname FROM change_records
  UNION ALL
  SELECT batch_seq, new.status.id, new.status.name FROM change_records
)
SELECT sid AS status_id, sname AS status_name, count(*) AS occurrences, min(batch_seq) AS first_batch,
  max(batch_seq) AS last_batch
FROM s WHERE sid IS NOT NULL GROUP BY ALL
""")

DUPLICATE_ROWS_AUDIT_SQL = with_base("""
SELECT batch_seq, page_number, count(*) AS rows, count(DISTINCT pos) AS positions,
  count(*) - count(DISTINCT pos) AS extra_copies
FROM change_records GROUP BY batch_seq, page_number HAVING count(*) > count(DISTINCT pos)
""")

FETCH_HEALTH_DAILY_SQL = with_base(f"""
WITH {LOG_FAILURES_CTE.strip()}
SELECT CAST(fetched_at AS DATE) AS day, feed, count(*) AS requests,
  count(*) FILTER (WHERE reason = 'http_error') AS http_error, count(*) FILTER (WHERE reason = 'not_json') AS not_json,
  count(*) FILTER (WHERE reason = 'errors') AS errors, count(*) FILTER (WHERE reason = 'no_fetcher') AS no_fetcher,
  count(*) FILTER (WHERE http_status = 200 AND page_info IS NOT NULL AND body IS NOT NULL AND reason IS NULL) AS empty_logs
FROM log_failures GROUP BY ALL
""")

BATCH_LOAD_SUMMARY_SQL = with_base(f"""
WITH {RUNS_CTE.strip()},
delivered AS (SELECT batch_seq, count(DISTINCT page_number) AS pages_delivered FROM log_pages WHERE {DELIVERING} GROUP BY 1),
rc AS (
  SELECT batch_seq, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
    count(*) FILTER (WHERE action = 'UPDATE' AND entity = 'Order') AS order_updates,
    count(*) FILTER (WHERE action = 'UPDATE' AND entity = 'Order' AND bad_field IS NOT NULL) AS set_aside,
    count(*) FILTER (WHERE action = 'UPDATE' AND entity = 'Order' AND bad_field IS NULL
                       AND old_status_id IS DISTINCT FROM new_status_id) AS status_changes
  FROM flat GROUP BY 1
)
SELECT r.batch_seq, r.feed, r.window_start, r.window_end, CAST(coalesce(r.pages_count, 0) AS INTEGER) AS pages_expected,
  coalesce(d.pages_delivered, 0) AS pages_delivered, coalesce(rc.rows, 0) AS rows,
  coalesce(rc.distinct_ids, 0) AS distinct_ids, coalesce(rc.order_updates, 0) AS order_updates,
  coalesce(rc.set_aside, 0) AS set_aside, coalesce(rc.status_changes, 0) AS status_changes
FROM runs r LEFT JOIN delivered d USING (batch_seq) LEFT JOIN rc USING (batch_seq)
""")

RESTARTED_RUNS_SQL = with_base(f"""
WITH {RUNS_CTE.strip()},
req AS (
  SELECT batch_seq, max(page_number) AS max_page, count(DISTINCT page_number) AS pages_requested
  FROM log_pages WHERE request = 'page' GROUP BY 1
),
nx AS (
  SELECT r.*, lead(batch_seq) OVER (PARTITION BY feed, window_start, window_end ORDER BY batch_seq) AS restart_batch
  FROM runs r
),
stopped AS (
  SELECT nx.*, coalesce(req.pages_requested, 0) AS pages_requested FROM nx LEFT JOIN req USING (batch_seq)
  WHERE pages_count > 0 AND (req.max_page IS NULL OR req.max_page < pages_count)
),
ids AS (SELECT DISTINCT batch_seq, record_id FROM change_records)
SELECT s.batch_seq, s.restart_batch, CAST(s.pages_count AS INTEGER) AS pages_count, s.pages_requested,
  (SELECT count(*) FROM ids a JOIN ids b ON a.record_id = b.record_id
   WHERE a.batch_seq = s.batch_seq AND b.batch_seq = s.restart_batch) AS replayed_ids
FROM stopped s
""")

LATE_ARRIVALS_SQL = with_base(f"""
WITH firsts AS (
  SELECT * FROM (
    SELECT record_id, batch_seq, page_number, TRY_CAST(created_at AS TIMESTAMP) AS created_at,
      row_number() OVER (PARTITION BY record_id ORDER BY batch_seq, page_number, pos) AS rn
    FROM change_records
  ) WHERE rn = 1
),
fetches AS (SELECT batch_seq, page_number, min(fetched_at) AS fetched_at FROM log_pages WHERE {DELIVERING} GROUP BY ALL),
j AS (
  SELECT f.record_id, f.created_at, f.batch_seq AS first_batch, CAST(x.fetched_at AS TIMESTAMP) AS first_fetched_at,
    epoch(CAST(x.fetched_at AS TIMESTAMP) - (CAST(f.created_at AS DATE) + INTERVAL 1 DAY)) / 3600 AS hours_late
  FROM firsts f JOIN fetches x USING (batch_seq, page_number)
)
SELECT * FROM j WHERE hours_late > 3
""")

WINDOW_BOUNDARY_RECORDS_SQL = with_base(f"""
WITH {RUNS_CTE.strip()},
m AS (
  SELECT c.record_id, TRY_CAST(c.created_at AS TIMESTAMP) AS created_at, c.batch_seq, r.window_start, r.window_end
  FROM change_records c JOIN runs r USING (batch_seq)
  WHERE TRY_CAST(c.created_at AS TIMESTAMP) = date_trunc('day', TRY_CAST(c.created_at AS TIMESTAMP))
)
SELECT record_id, min(created_at) AS created_at, count(DISTINCT (window_start, window_end)) AS windows,
  list_sort(list_distinct(list(batch_seq))) AS batches
FROM m GROUP BY record_id HAVING count(DISTINCT (window_start, window_end)) >= 2
""")

OUT_OF_WINDOW_RECORDS_SQL = with_base(f"""
WITH {RUNS_CTE.strip()},
j AS (
  SELECT c.record_id, c.batch_seq, c.page_number, c.pos, TRY_CAST(c.created_at AS TIMESTAMP) AS created_at,
    r.window_start, r.window_end
  FROM change_records c JOIN runs r USING (batch_seq)
)
SELECT *, CAST(CASE WHEN created_at < CAST(window_start AS TIMESTAMP)
                    THEN epoch(CAST(window_start AS TIMESTAMP) - created_at)
                    ELSE epoch(created_at - CAST(window_end AS TIMESTAMP)) END AS BIGINT) AS seconds_outside
FROM j WHERE created_at < CAST(window_start AS TIMESTAMP) OR created_at > CAST(window_end AS TIMESTAMP)
""")


def _changed(col: str) -> str:
    """True when the copies disagree on ``col``: several distinct values, or values and nulls."""
    return f"(count(DISTINCT {col}) + CASE WHEN count({col}) < count(*) AND count({col}) > 0 THEN 1 ELSE 0 END > 1)"


_FIELDS = ["action", "created_at", "duration", "entity", "new", "old", "performer", "performer_kind"]

REPLAY_CONFLICTS_SQL = with_base(
    "WITH d AS (SELECT DISTINCT ON (record_id, batch_seq, page_number, pos) * FROM change_records)\n"
    "SELECT record_id, count(*) AS copies, min(batch_seq) AS first_batch, max(batch_seq) AS last_batch,\n"
    "  list_filter([" + ", ".join(f"CASE WHEN {_changed(c)} THEN '{c}' END" for c in _FIELDS) + "],\n"
    "    lambda x: x IS NOT NULL) AS changed_fields\n"
    "FROM d GROUP BY record_id HAVING count(*) >= 2"
)

DELIVERY_LAG_DAILY_SQL = with_base(f"""
WITH firsts AS (
  SELECT * FROM (
    SELECT record_id, batch_seq, page_number, performer_kind, TRY_CAST(created_at AS TIMESTAMP) AS created_at,
      row_number() OVER (PARTITION BY record_id ORDER BY batch_seq, page_number, pos) AS rn
    FROM change_records
  ) WHERE rn = 1
),
fetches AS (SELECT batch_seq, page_number, min(fetched_at) AS fetched_at FROM log_pages WHERE {DELIVERING} GROUP BY ALL),
lags AS (
  SELECT f.performer_kind AS feed, CAST(f.created_at AS DATE) AS day,
    CAST(floor(epoch(CAST(x.fetched_at AS TIMESTAMP) - f.created_at) / 60) AS BIGINT) AS lag
  FROM firsts f JOIN fetches x USING (batch_seq, page_number) WHERE f.created_at IS NOT NULL
)
SELECT feed, day, count(*) AS records, CAST(quantile_disc(lag, 0.5) AS BIGINT) AS p50_minutes,
  CAST(quantile_disc(lag, 0.9) AS BIGINT) AS p90_minutes, max(lag) AS max_minutes
FROM lags GROUP BY feed, day
""")
