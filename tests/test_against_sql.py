"""Each query against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from orderlens.plans import (
    fetch_audit,
    fetch_audit_sql,
    loads,
    loads_sql,
    operator_reports,
    operator_reports_sql,
    order_lifecycle,
    order_lifecycle_sql,
    outcomes,
    outcomes_sql,
    publication,
    tables,
    tables_sql,
)
from orderlens.streaming import loads as streaming
from orderlens.streaming import loads_sql as streaming_sql
from orderlens.streaming import sessions as stream_sessions
from tests.conftest import assert_same, data_dir, duck, duck_rows, spark_rows

CASES = {
    "flatten_changes": (tables.flatten_changes, tables_sql.FLATTEN_CHANGES_SQL),
    "quarantine_bad_rows": (tables.quarantine_bad_rows, tables_sql.QUARANTINE_BAD_ROWS_SQL),
    "status_change_store": (tables.status_change_store, tables_sql.STATUS_CHANGE_STORE_SQL),
    "credit_responsible": (tables.credit_responsible, tables_sql.CREDIT_RESPONSIBLE_SQL),
    "chronological_changes": (tables.chronological_changes, tables_sql.CHRONOLOGICAL_CHANGES_SQL),
    "scan_users": (tables.scan_users, tables_sql.SCAN_USERS_SQL),
    "failed_user_pages": (tables.failed_user_pages, tables_sql.FAILED_USER_PAGES_SQL),
    "refresh_users": (loads.refresh_users, tables_sql.REFRESH_USERS_SQL),
    "capped_user_roster": (tables.capped_user_roster, tables_sql.CAPPED_USER_ROSTER_SQL),
    "users_listed_twice": (tables.users_listed_twice, tables_sql.USERS_LISTED_TWICE_SQL),
    "failed_log_pages": (tables.failed_log_pages, tables_sql.FAILED_LOG_PAGES_SQL),
    "page_coverage": (tables.page_coverage, tables_sql.PAGE_COVERAGE_SQL),
    "load_user_changes": (loads.load_user_changes, loads_sql.LOAD_USER_CHANGES_SQL),
    "load_trigger_changes": (loads.load_trigger_changes, loads_sql.LOAD_TRIGGER_CHANGES_SQL),
    "incremental_report": (loads.incremental_report, loads_sql.INCREMENTAL_REPORT_SQL),
    "rebuild_report": (loads.rebuild_report, loads_sql.REBUILD_REPORT_SQL),
    "operator_kpis": (operator_reports.operator_kpis, operator_reports_sql.OPERATOR_KPIS_SQL),
    "daily_operator_kpis": (operator_reports.daily_operator_kpis, operator_reports_sql.DAILY_OPERATOR_KPIS_SQL),
    "weekly_department_kpis": (
        operator_reports.weekly_department_kpis,
        operator_reports_sql.WEEKLY_DEPARTMENT_KPIS_SQL,
    ),
    "kpi_subtotals": (operator_reports.kpi_subtotals, operator_reports_sql.KPI_SUBTOTALS_SQL),
    "top_operators_by_department": (
        operator_reports.top_operators_by_department,
        operator_reports_sql.TOP_OPERATORS_BY_DEPARTMENT_SQL,
    ),
    "rolling_7day_approval": (operator_reports.rolling_7day_approval, operator_reports_sql.ROLLING_7DAY_APPROVAL_SQL),
    "revenue_by_day": (operator_reports.revenue_by_day, operator_reports_sql.REVENUE_BY_DAY_SQL),
    "weekly_rank_changes": (operator_reports.weekly_rank_changes, operator_reports_sql.WEEKLY_RANK_CHANGES_SQL),
    "talk_time_percentiles": (operator_reports.talk_time_percentiles, operator_reports_sql.TALK_TIME_PERCENTILES_SQL),
    "distinct_orders_per_operator": (
        operator_reports.distinct_orders_per_operator,
        operator_reports_sql.DISTINCT_ORDERS_PER_OPERATOR_SQL,
    ),
    "operator_shift_span": (operator_reports.operator_shift_span, operator_reports_sql.OPERATOR_SHIFT_SPAN_SQL),
    "operator_sessions": (operator_reports.operator_sessions, operator_reports_sql.OPERATOR_SESSIONS_SQL),
    "operator_sessions_as_stream": (stream_sessions.operator_sessions, operator_reports_sql.OPERATOR_SESSIONS_SQL),
    "talk_time_anomalies": (operator_reports.talk_time_anomalies, operator_reports_sql.TALK_TIME_ANOMALIES_SQL),
    "reassignment_audit": (operator_reports.reassignment_audit, operator_reports_sql.REASSIGNMENT_AUDIT_SQL),
    "trigger_activity": (operator_reports.trigger_activity, operator_reports_sql.TRIGGER_ACTIVITY_SQL),
    "cart_value_changes": (operator_reports.cart_value_changes, operator_reports_sql.CART_VALUE_CHANGES_SQL),
    "cross_sell_additions": (operator_reports.cross_sell_additions, operator_reports_sql.CROSS_SELL_ADDITIONS_SQL),
    "hourly_load_heatmap": (operator_reports.hourly_load_heatmap, operator_reports_sql.HOURLY_LOAD_HEATMAP_SQL),
    "nameless_credit": (operator_reports.nameless_credit, operator_reports_sql.NAMELESS_CREDIT_SQL),
    "trigger_id_collisions": (operator_reports.trigger_id_collisions, operator_reports_sql.TRIGGER_ID_COLLISIONS_SQL),
    "responsible_handoffs": (order_lifecycle.responsible_handoffs, order_lifecycle_sql.RESPONSIBLE_HANDOFFS_SQL),
    "taken_without_responsible": (
        order_lifecycle.taken_without_responsible,
        order_lifecycle_sql.TAKEN_WITHOUT_RESPONSIBLE_SQL,
    ),
    "status_transition_matrix": (
        order_lifecycle.status_transition_matrix,
        order_lifecycle_sql.STATUS_TRANSITION_MATRIX_SQL,
    ),
    "order_current_status": (order_lifecycle.order_current_status, order_lifecycle_sql.ORDER_CURRENT_STATUS_SQL),
    "order_status_paths": (order_lifecycle.order_status_paths, order_lifecycle_sql.ORDER_STATUS_PATHS_SQL),
    "time_in_status": (order_lifecycle.time_in_status, order_lifecycle_sql.TIME_IN_STATUS_SQL),
    "order_funnel": (order_lifecycle.order_funnel, order_lifecycle_sql.ORDER_FUNNEL_SQL),
    "first_response_time": (order_lifecycle.first_response_time, order_lifecycle_sql.FIRST_RESPONSE_TIME_SQL),
    "approval_cycle_time": (order_lifecycle.approval_cycle_time, order_lifecycle_sql.APPROVAL_CYCLE_TIME_SQL),
    "buyout_cohorts": (order_lifecycle.buyout_cohorts, order_lifecycle_sql.BUYOUT_COHORTS_SQL),
    "reopened_orders": (order_lifecycle.reopened_orders, order_lifecycle_sql.REOPENED_ORDERS_SQL),
    "category_mix": (order_lifecycle.category_mix, order_lifecycle_sql.CATEGORY_MIX_SQL),
    "approx_top_categories": (order_lifecycle.approx_top_categories, order_lifecycle_sql.APPROX_TOP_CATEGORIES_SQL),
    "queue_backlog_daily": (order_lifecycle.queue_backlog_daily, order_lifecycle_sql.QUEUE_BACKLOG_DAILY_SQL),
    "first_response_sla_daily": (
        order_lifecycle.first_response_sla_daily,
        order_lifecycle_sql.FIRST_RESPONSE_SLA_DAILY_SQL,
    ),
    "status_name_variants": (fetch_audit.status_name_variants, fetch_audit_sql.STATUS_NAME_VARIANTS_SQL),
    "duplicate_rows_audit": (fetch_audit.duplicate_rows_audit, fetch_audit_sql.DUPLICATE_ROWS_AUDIT_SQL),
    "fetch_health_daily": (fetch_audit.fetch_health_daily, fetch_audit_sql.FETCH_HEALTH_DAILY_SQL),
    "batch_load_summary": (fetch_audit.batch_load_summary, fetch_audit_sql.BATCH_LOAD_SUMMARY_SQL),
    "restarted_runs": (fetch_audit.restarted_runs, fetch_audit_sql.RESTARTED_RUNS_SQL),
    "late_arrivals": (fetch_audit.late_arrivals, fetch_audit_sql.LATE_ARRIVALS_SQL),
    "window_boundary_records": (fetch_audit.window_boundary_records, fetch_audit_sql.WINDOW_BOUNDARY_RECORDS_SQL),
    "out_of_window_records": (fetch_audit.out_of_window_records, fetch_audit_sql.OUT_OF_WINDOW_RECORDS_SQL),
    "delivery_lag_daily": (fetch_audit.delivery_lag_daily, fetch_audit_sql.DELIVERY_LAG_DAILY_SQL),
    "replay_conflicts": (fetch_audit.replay_conflicts, fetch_audit_sql.REPLAY_CONFLICTS_SQL),
    "replay_load_history": (loads.replay_load_history, loads_sql.REPLAY_LOAD_HISTORY_SQL),
    "user_history": (tables.user_history, tables_sql.USER_HISTORY_SQL),
    "banned_users_with_credit": (
        operator_reports.banned_users_with_credit,
        operator_reports_sql.BANNED_USERS_WITH_CREDIT_SQL,
    ),
    "handoff_components": (operator_reports.handoff_components, operator_reports_sql.HANDOFF_COMPONENTS_SQL),
    "stream_user_changes": (streaming.stream_user_changes, streaming_sql.STREAM_USER_CHANGES_SQL),
    "stream_trigger_changes": (streaming.stream_trigger_changes, streaming_sql.STREAM_TRIGGER_CHANGES_SQL),
    "scan_change_log": (tables.scan_change_log, outcomes_sql.SCAN_CHANGE_LOG_SQL),
    "logs_table_export": (publication.logs_table_export, outcomes_sql.LOGS_TABLE_EXPORT_SQL),
    "operator_kpis_as_of": (outcomes.operator_kpis_as_of, outcomes_sql.OPERATOR_KPIS_AS_OF_SQL),
    "kpi_delta_table": (outcomes.kpi_delta_table, outcomes_sql.KPI_DELTA_TABLE_SQL),
    "approval_survival_curve": (outcomes.approval_survival_curve, outcomes_sql.APPROVAL_SURVIVAL_CURVE_SQL),
    "approvals_vs_expected": (outcomes.approvals_vs_expected, outcomes_sql.APPROVALS_VS_EXPECTED_SQL),
    "order_history_gaps": (outcomes.order_history_gaps, outcomes_sql.ORDER_HISTORY_GAPS_SQL),
    "hourly_kpi_stream": (streaming.hourly_kpi_stream, streaming_sql.HOURLY_KPI_STREAM_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    job, sql = CASES[name]
    expected = duck_rows(duck(path), sql)
    actual = spark_rows(job(spark, path))
    assert_same(actual, expected)
