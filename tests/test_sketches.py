"""Different orders in ranges of days, estimated from stored daily sketches, against exact counts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from orderlens.operators.sketches import keep_sketches, orders_in_ranges, sketch_table
from orderlens.plans import operator_reports
from orderlens.plans.inputs import Inputs
from orderlens.sources.store import TableStore
from tests.conftest import data_dir

LOGS = "created_at timestamp_ntz, user_id long, order_id long, old_status_id int, new_status_id int"
FIRST = dt.datetime(2024, 3, 1, 12)


def change(day: int, user: int | None, order: int | None, approved: bool = False):
    return (FIRST + dt.timedelta(days=day), user, order, 4 if approved else 10, 3 if approved else 4)


def exact(rows, first: int, last: int) -> dict:
    """user -> (different orders, different approved orders) from day ``first`` to day ``last``."""
    orders: dict = {}
    for when, user, order, old, new in rows:
        if when is not None and order is not None and first <= (when - FIRST).days <= last:
            worked, approved = orders.setdefault(user, (set(), set()))
            worked.add(order)
            if (old, new) == (4, 3):
                approved.add(order)
    return {user: (len(w), len(a)) for user, (w, a) in orders.items()}


def ranges(spark, *spans):
    days = [((FIRST + dt.timedelta(days=a)).date(), (FIRST + dt.timedelta(days=b)).date()) for a, b in spans]
    return spark.createDataFrame(days, "first_day date, last_day date")


def close(got, expected: dict) -> bool:
    found = {r.user_id: (r.orders, r.approved_orders) for r in got}
    return found.keys() == expected.keys() and all(
        abs(g - e) <= 0.03 * e for user in expected for g, e in zip(found[user], expected[user])
    )


def test_ranges_and_reloaded_days(spark, tmp_path):
    draw = random.Random(1)
    # Orders that return on many days, for one busy operator, one quiet one and none.
    rows = [change(draw.randrange(20), draw.choice([1, 1, 1, 2, None]), draw.randrange(30_000), draw.random() < 0.3) for _ in range(60_000)]
    rows += [change(3, 3, None), (None, 3, 5, 10, 4), *[change(4, 2, 7)] * 50]
    table = sketch_table(TableStore(spark, str(tmp_path)))
    sketches = keep_sketches(table, spark.createDataFrame(rows, LOGS))
    spans = [(0, 19), (3, 3), (5, 11), (15, 40)]
    got = orders_in_ranges(sketches, ranges(spark, *spans, (5, 11), (9, 2))).collect()
    for first, last in spans:
        assert close([r for r in got if r.first_day.day == 1 + first and r.last_day == (FIRST + dt.timedelta(days=last)).date()], exact(rows, first, last))
    assert {(r.first_day.day - 1) for r in got} == {a for a, _ in spans}

    # A load that touches one day leaves the files of the others alone.
    before = table.folders()
    rows += [change(6, 4, order) for order in range(500)]
    sketches = keep_sketches(table, spark.createDataFrame(rows, LOGS), {"2024-03-07"})
    assert {day for day, folder in table.folders().items() if folder != before.get(day)} == {"2024-03-07"}
    assert close(orders_in_ranges(sketches, ranges(spark, (5, 11))).collect(), exact(rows, 5, 11))


def test_no_changes(spark, tmp_path):
    sketches = keep_sketches(sketch_table(TableStore(spark, str(tmp_path))), spark.createDataFrame([], LOGS))
    assert orders_in_ranges(sketches, ranges(spark, (0, 5))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_log(spark, folder):
    path = data_dir(folder)
    got = operator_reports.distinct_orders_any_range(spark, path).collect()
    assert got
    logs = [(r.created_at, r.user_id, r.order_id, r.old_status_id, r.new_status_id)
            for r in Inputs(spark, path).credited().select("created_at", "user_id", "order_id", "old_status_id", "new_status_id").collect()]
    at_noon = [(when and dt.datetime.combine(when, FIRST.time()), *rest) for when, *rest in logs]
    for first, last in {(r.first_day, r.last_day) for r in got}:
        expected = exact(at_noon, (first - FIRST.date()).days, (last - FIRST.date()).days)
        assert close([r for r in got if (r.first_day, r.last_day) == (first, last)], expected)
