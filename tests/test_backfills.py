"""Backfills, day-wise storage and published reports on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import glob

from orderlens.plans.backfills import backfill_plan, load_window_backfill
from orderlens.plans.order_lifecycle import cross_sell_affinities
from orderlens.plans.publication import operator_day_report_export, report_restatements
from orderlens.schemas import REPORT_LABELS
from tests.builders import change_records, log_page, log_pages, record, user, user_page, user_pages, write_folder

TRIGGERS = "OrderTriggerInterface"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_backfill_rewrites_only_changed_days(spark):
    records = [
        record("A", "2024-03-01 09:00:00", 1, 10, 4, duration=5, batch=1),
        record("B", "2024-03-02 09:00:00", 2, 10, 4, duration=5, batch=2),
        record("B", "2024-03-02 09:00:00", 2, 10, 4, duration=9, batch=9),
        record("C", "2024-03-03 09:00:00", 2, 10, 4, batch=3),
        # Found again with another creation day.
        record("D", "2024-03-05 09:00:00", 2, 10, 4, batch=4),
        record("D", "2024-03-03 10:00:00", 2, 10, 4, batch=9, pos=1),
        record("T", "2024-03-03 00:00:00", 7, 3, 11, resp=5, kind=TRIGGERS, batch=5),
        record("U", "2024-03-02 07:00:00", 7, 3, 11, resp=5, kind=TRIGGERS, batch=5, pos=1),
        record("E", "2024-03-06 09:00:00", 2, 10, 4, batch=6),
    ]
    starts = {1: 1, 2: 2, 3: 3, 4: 5, 5: 2, 6: 6}
    pages = [log_page(b, b, "User", f"2024-03-0{d}", f"2024-03-0{d + 1}", 1) for b, d in starts.items()]
    pages.append(log_page(9, 9, "User", "2024-03-01", "2024-03-08", 1))
    folder = write_folder(change_records(spark, records), pages=log_pages(spark, pages))

    got = {r.id: r for r in load_window_backfill(spark, folder, "User", "2024-03-01", "2024-03-03").collect()}
    assert {i: r.rewritten for i, r in got.items()} == {
        "A": False, "B": True, "C": True, "D": True, "T": True, "U": True, "E": False
    }
    assert got["B"].duration == 9 and got["D"].created_at == dt.datetime(2024, 3, 3, 10)


def test_days_that_no_complete_run_covers(spark):
    def run(batch, feed, start, end, pages, delivered, fetched):
        found = [log_page(batch * 10, batch, feed, start, end, 1, request="count", count=pages)]
        found += [log_page(batch * 10 + p, batch, feed, start, end, p, count=pages) for p in delivered]
        return [{**row, "fetched_at": dt.datetime.fromisoformat(fetched)} for row in found]

    ledger = [
        *run(1, "User", "2024-03-01", "2024-03-02", 2, [1, 2], "2024-03-02 00:00:00"),
        *run(2, "User", "2024-03-02", "2024-03-03", 3, [1], "2024-03-03 01:00:00"),
        *run(3, "User", "2024-03-02", "2024-03-03", 3, [3], "2024-03-03 02:00:00"),
        # Begun while its last day was not over.
        *run(4, "User", "2024-03-03", "2024-03-05", 1, [1], "2024-03-04 12:00:00"),
        *run(5, TRIGGERS, "2024-03-01", "2024-03-05", 0, [], "2024-03-05 01:00:00"),
    ]
    got = backfill_plan(spark, write_folder(pages=log_pages(spark, ledger))).collect()
    assert sorted(map(tuple, got)) == [
        ("User", day("2024-03-02"), 2, 3, 2),
        ("User", day("2024-03-04"), 0, None, None),
    ]


def test_daily_report_files_keep_text_and_order(spark, tmp_path):
    records = [record(f"{u}-{n}", f"2024-03-0{d} 09:00:00", u, 10, 4, order=n, pos=n)
               for d, u, n in [(1, 3, 1), (1, 3, 2), (1, 2, 3), (1, 1, 4), (1, 9, 5), (2, 1, 6)]]
    records.append(record("big", "2024-03-02 10:00:00", 1, 4, 3, total="1234567890.50", pos=7))
    people = [user(1, ' "Ann", a\\b ', "", "Sales\r\nNorth"), user(2, "É\n", None, ""), user(3, "x", "#y", " z")]
    folder = write_folder(change_records(spark, records), user_pages(spark, [user_page(1, 1, 1, people)]))
    path = str(tmp_path / "csv")
    got = {(r.day, r.line): r for r in operator_day_report_export(spark, folder, path).collect()}
    assert [got[day("2024-03-01"), n].user_id for n in (1, 2, 3, 4)] == [3, 1, 2, 9]
    ann, second, unknown = (got[day("2024-03-01"), n] for n in (2, 3, 4))
    assert (ann.first_name, ann.last_name, ann.role_name) == (' "Ann", a\\b ', "", "Sales\r\nNorth")
    assert (second.first_name, second.last_name, second.role_name) == ("É\n", None, "")
    assert (unknown.first_name, unknown.role_name) == (None, None)
    assert got[day("2024-03-02"), 1].approved_sum == 12345678.905
    for name in ("2024-03-01", "2024-03-02"):
        (file,) = glob.glob(f"{path}/day={name}/*.csv")
        content = open(file, encoding="utf-8", newline="").read()
        assert content.startswith(",".join(REPORT_LABELS) + "\n")
        assert name != "2024-03-02" or "12345678.905," in content


def test_restated_days(spark):
    records = [
        record("A", "2024-03-01 09:00:00", 1, 10, 4, duration=60, batch=1),
        # Corrected after publication.
        record("B", "2024-03-01 09:00:00", 2, 10, 4, duration=60, batch=1, pos=1),
        record("B", "2024-03-01 09:00:00", 2, 10, 4, duration=180, batch=2),
        # Delivered late, credited to somebody without earlier figures.
        record("C", "2024-03-01 09:00:00", 1, 4, 3, total="500", resp=5, batch=2, pos=1),
        # Moved to another day after both days' publication.
        record("D", "2024-03-01 10:00:00", 4, 10, 4, batch=1, pos=2),
        record("D", "2024-03-02 10:00:00", 4, 10, 4, batch=3),
        # Never delivered by a usable answer.
        record("E", "2024-03-01 09:00:00", 6, 10, 4, batch=8),
    ]
    times = {1: "2024-03-02 03:00:00", 2: "2024-03-02 03:00:01", 3: "2024-03-09 00:00:00"}
    pages = [{**log_page(b, b, "User", "2024-03-01", "2024-03-02", 1, count=1), "fetched_at": dt.datetime.fromisoformat(t)}
             for b, t in times.items()]
    folder = write_folder(change_records(spark, records * 2), pages=log_pages(spark, pages))
    got = {(r.day.day, r.user_id): tuple(r)[2:] for r in report_restatements(spark, folder).collect()}
    assert got == {
        (1, 2): (1, 1, 0, 0, 0.0, 0.0, 1, 3),
        (1, 4): (1, None, 0, None, 0.0, None, None, None),
        (2, 4): (None, 1, None, 0, None, 0.0, None, None),
        (1, 5): (None, 0, None, 1, None, 5.0, None, None),
        (1, 6): (None, 1, None, 0, None, 0.0, None, None),
    }


def test_categories_bought_together(spark):
    carts = [["8", "8", "1"], ["1", "8", None], ["1"], ["18", "8"], [None], [], None]
    records = [record(str(i), "2024-03-01 09:00:00", 1, 4, 3, new_cats=c, pos=i) for i, c in enumerate(carts)]
    records.append(record("other", "2024-03-01 09:00:00", 1, 10, 4, new_cats=["1", "18"], pos=99))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in cross_sell_affinities(spark, write_folder(change_records(spark, records))).collect()}
    assert got == {
        ("1", "8"): (3, 2, 2 / 3, (2 / 3) / (3 / 4)),
        ("8", "1"): (3, 2, 2 / 3, (2 / 3) / (3 / 4)),
        ("18", "8"): (1, 1, 1.0, 1 / (3 / 4)),
        ("8", "18"): (3, 1, 1 / 3, (1 / 3) / (1 / 4)),
    }
