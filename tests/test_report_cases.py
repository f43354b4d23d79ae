"""Reports on small made-up inputs whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from orderlens.plans.models import daily_volume_forecast
from orderlens.plans.operator_reports import banned_users_with_credit
from orderlens.plans.order_lifecycle import first_response_sla_daily, queue_backlog_daily
from tests.builders import change_records, record, user, user_page, user_pages, write_folder


def test_a_take_after_exactly_fifteen_minutes_is_in_time(spark):
    records = [
        record("A", "2024-03-01 09:00:00", 1, 27, 10, order=1, pos=0),
        record("B", "2024-03-01 09:15:00", 1, 10, 4, order=1, pos=1),
        record("C", "2024-03-01 09:00:00", 1, 27, 10, order=2, pos=2),
        record("D", "2024-03-01 09:15:01", 1, 10, 4, order=2, pos=3),
    ]
    got = first_response_sla_daily(spark, write_folder(change_records(spark, records))).first()
    assert (got.taken_by, got.orders_taken, got.taken_in_time, float(got.in_time_pct)) == (1, 2, 1, 50.0)


def test_backlog_lists_days_without_open_orders(spark):
    records = [
        record("A", "2024-03-01 09:00:00", 1, 5, 10, order=1, pos=0),
        record("B", "2024-03-02 09:00:00", 1, 10, 4, order=1, pos=1),
        record("C", "2024-03-03 09:00:00", 1, 4, 3, order=1, pos=2),
        record("D", "2024-03-05 09:00:00", 1, 5, 10, order=2, pos=3),
    ]
    got = queue_backlog_daily(spark, write_folder(change_records(spark, records))).orderBy("day").collect()
    assert [(r.day.day, r.queued_orders, r.in_progress_orders) for r in got] == [
        (1, 1, 0), (2, 0, 1), (3, 0, 0), (4, 0, 0), (5, 1, 0)
    ]


def test_a_user_banned_within_one_refresh_is_listed(spark):
    pages = [
        user_page(1, 1, 1, [user(1, "Ann", "Lee", "sales", banned=False)]),
        user_page(2, 1, 2, [user(1, "Ann", "Lee", "sales", banned=True)]),
    ]
    records = [record("A", "2024-03-01 09:00:00", 1, 10, 4)]
    folder = write_folder(change_records(spark, records), user_pages(spark, pages))
    assert [(r.user_id, r.banned_since, r.credited_rows) for r in banned_users_with_credit(spark, folder).collect()] == [
        (1, None, 1)
    ]


def test_users_without_a_department_have_a_forecast(spark):
    records = [record("A", "2024-03-04 09:00:00", 5, 10, 4, pos=0), record("B", "2024-03-04 10:00:00", 5, 4, 3, pos=1)]
    pages = [user_page(1, 1, 1, [user(1, "Ann", "Lee", "sales")])]
    folder = write_folder(change_records(spark, records), user_pages(spark, pages))
    got = {r.day: r for r in daily_volume_forecast(spark, folder).collect()}
    assert len(got) == 14 and {r.role_name for r in got.values()} == {None}
    mondays = {dt.date(2024, 3, 11), dt.date(2024, 3, 18)}
    assert {d: (r.expected_changes, r.expected_approvals) for d, r in got.items()} == {
        d: (2.0, 1.0) if d in mondays else (0.0, 0.0) for d in got
    }
