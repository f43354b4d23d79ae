"""The hand-computed fixture: a two-day window of changes with every report quirk."""

from __future__ import annotations

import pytest

from orderlens.config import KpiConfig
from orderlens.plans import loads
from orderlens.schemas import REPORT_COLUMNS
from orderlens.sources.store import TableStore
from tests.builders import change_records, record, user, user_page, user_pages, write_folder

START, END = "2024-03-01", "2024-03-02"


def fixture_records():
    """Made-up changes: C rows are the user feed (batch 1), T rows the trigger feed (batch 2)."""
    return [
        record("C01", "2024-03-01 00:00:00", 1, 10, 4, "10000", 50, ["1"], ["1"], pos=0),
        record("C02", "2024-03-01 09:00:00", 1, 4, 3, "12000", 45, ["1"], ["1", "8"], pos=1),
        record("C03", "2024-03-01 09:10:00", 2, 4, 3, "5001", 30, ["8"], ["18"], resp=1, pos=2),
        record("C04", "2024-03-01 09:20:00", 1, 3, 3, "999", 600, ["8"], ["8"], pos=3),
        record("C05", "2024-03-01 09:30:00", 2, 10, 27, "2000", 59, ["18"], ["80"], pos=4),
        record("C06", "2024-03-01 10:00:00", 2, 27, 13, "2000", None, [], [], pos=5),
        record("C07", "2024-03-01 11:00:00", 2, 3, 11, "3000", 0, ["2"], ["2"], page=3, pos=0),
        record("C08", "2024-03-01 12:00:00", 2, 11, 6, "3000", 0, ["2"], ["2"], page=3, pos=1),
        record("C09", "2024-03-01 13:00:00", 3, 30, 13, "1500", 90, ["2"], ["2"], page=3, pos=2),
        record("C09", "2024-03-01 13:00:00", 3, 30, 32, "1500", None, ["2"], ["2"], page=4, pos=0),
        record("C10", "2024-03-02 00:00:00", 1, 18, 13, "4000", 60, ["2"], ["2"], resp=2, page=4, pos=1),
        record("C11", "2024-03-02 00:00:01", 1, 10, 13, "4000", 60, ["2"], ["2"], page=4, pos=2),
        record("T01", "2024-03-01 14:00:00", 900, 3, 11, "7000", None, ["2"], ["2"], resp=2,
               kind="OrderTriggerInterface", batch=2, pos=0),
        record("T02", "2024-03-01 15:00:00", 1, 10, 32, "1000", None, ["2"], ["2"],
               kind="OrderTriggerInterface", batch=2, pos=1),
    ]


def fixture_users():
    """Made-up directory: four users, user 3 banned."""
    return [
        user_page(1, 1, 1, [
            user(1, "Ada", "Reed", "Sales", False),
            user(2, "Bo", "Lane", "Sales"),
            user(3, "Cy", "Moss", "Support", True),
            user(4, "Di", "Park", "Support", False),
        ])
    ]


@pytest.fixture(scope="module")
def folder(spark):
    return write_folder(change_records(spark, fixture_records()), user_pages(spark, fixture_users()))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rebuild_report(spark, folder):
    report = loads.rebuild_report(spark, folder, START, END)
    assert report.columns == REPORT_COLUMNS
    assert rows(report) == [
        ("Sales", 2, "Bo", "Lane", 2, 0, 0.0, 2, 0, 0, 0.0, 0.0, 100.0, 1),
        ("Sales", 1, "Ada", "Reed", 1, 2, 200.0, 0, 0, 2, 85.01, 170.01, 0.0, 2),
        (None, 3, None, None, 1, 0, 0.0, 0, 1, 0, 0.0, 0.0, 0.0, None),
    ]


def test_single_row_average_check(spark, folder):
    cfg = KpiConfig(avg_check_mode="single_row")
    report = {r.user_id: r.avg_check for r in loads.rebuild_report(spark, folder, START, END, cfg=cfg).collect()}
    assert report[1] == 50.0


def test_incremental_report(spark, folder):
    report = loads.incremental_report(spark, folder, START, END)
    assert rows(report) == [
        ("Sales", 1, "Ada", "Reed", 3, 2, 66.67, 1, 1, 2, 85.01, 170.01, 0.0, 3),
        ("Sales", 2, "Bo", "Lane", 1, 0, 0.0, 1, 0, 0, 0.0, 0.0, 50.0, 0),
        (None, 3, None, None, 1, 0, 0.0, 0, 1, 0, 0.0, 0.0, 0.0, None),
    ]


def test_user_load_after_trigger_load_undoes_credit(spark, folder):
    store = TableStore.for_session(spark).workspace("golden-reload")
    loads.load_user_changes(spark, folder, START, END, store)
    credited = {r.id: r.user_id for r in loads.load_trigger_changes(spark, folder, START, END, store).collect()}
    assert credited["C03"] == 1
    reloaded = {r.id: r.user_id for r in loads.load_user_changes(spark, folder, START, END, store).collect()}
    assert reloaded["C03"] == 2
    assert reloaded["T01"] == 2 and reloaded["T02"] == 1


def test_loads_are_idempotent(spark, folder):
    store = TableStore.for_session(spark).workspace("golden-twice")
    once = sorted(rows(loads.load_user_changes(spark, folder, START, END, store)))
    twice = sorted(rows(loads.load_user_changes(spark, folder, START, END, store)))
    assert once == twice
    assert len(once) == 9


def test_empty_window_gives_empty_report(spark, folder):
    report = loads.rebuild_report(spark, folder, "2023-01-01", "2023-01-02")
    assert report.columns == REPORT_COLUMNS
    assert report.count() == 0
