"""Edge cases of the scalar functions, the keyed upsert, quarantine, pages and users."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.functions import (
    category_ids,
    delimited_ids,
    has_category,
    ratio_half_up,
    responsible_user,
    whole_long,
    whole_minutes,
)
from orderlens.operators.change_store import status_change_store
from orderlens.operators.upsert import upsert
from orderlens.operators.users import build_users, refresh_users
from orderlens.schemas import USERS
from orderlens.sources.answers import is_json
from orderlens.sources.change_log import quarantine_bad_rows
from orderlens.sources.directory import failed_user_pages, scan_users
from orderlens.sources.log_pages import failed_log_pages, page_coverage
from orderlens.sources.store import TableStore
from tests.builders import change_records, log_page, log_pages, record, user, user_page, user_pages


def test_whole_numbers(spark):
    df = spark.createDataFrame([(t,) for t in ["12", "+7", "-3", " 4", "1.5", "", "x7", "99999999999999999999", None]], "t string")
    got = [r[0] for r in df.select(whole_long(F.col("t"))).collect()]
    assert got == [12, 7, -3, None, None, None, None, None, None]


def test_responsible_user_skips_fields_without_value(spark):
    fields = [{}, {"value": None}, {"value": {"id": "5"}}, {"value": {"id": "6"}}]
    df = spark.createDataFrame([(fields,), ([],), (None,)], "f array<struct<value:struct<id:string>>>")
    assert [r[0] for r in df.select(responsible_user(F.col("f"))).collect()] == ["5", None, None]


def test_category_lists(spark):
    def items(cats):
        return [{"sku": {"item": {"category": {"id": c}}}} for c in cats]

    schema = "i array<struct<sku:struct<item:struct<category:struct<id:string>>>>>"
    df = spark.createDataFrame([([],), (items(["8", "8", "1"]),), (items(["18", "80"]),), (None,)], schema)
    out = df.select(category_ids(F.col("i")).alias("c")).select(
        delimited_ids(F.col("c")).alias("d"), has_category(F.col("c"), "8").alias("h")
    ).collect()
    assert [tuple(r) for r in out] == [(",,", False), (",8,8,1,", True), (",18,80,", False), (None, False)]


def test_half_up_rounding_and_minutes(spark):
    df = spark.createDataFrame([(1, 3, 119), (2, 3, -1), (1, 0, 0), (17001, 200, None)], "n long, d long, s long")
    out = df.select(
        ratio_half_up(F.col("n"), F.col("d"), 100).alias("pct"),
        ratio_half_up(F.col("n"), F.col("d")).alias("r"),
        whole_minutes(F.col("s")).alias("m"),
    ).collect()
    assert [tuple(r) for r in out] == [(33.33, 0.33, 1), (66.67, 0.67, -1), (0.0, 0.0, 0), (8500.5, 85.01, None)]


def test_ratios_lose_no_digit(spark):
    cases = [("1", 20001, 0.0), ("25003", 50001, 50.0), ("33336", 100003, 33.33), ("1", 800, 0.13), ("-1", 800, -0.13),
             ("10.01", 3, 333.67), (None, 5, None), ("7", None, None)]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n string, d long").withColumn("n", F.col("n").cast("decimal(20,2)"))
    assert [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 100)).collect()] == [c[2] for c in cases]


def test_only_a_single_json_value_is_json(spark):
    cases = {'{"a": 1}': True, '{"a": 1}<html>': False, '{"a": 1} {"a": 2}': False, '{"a": 1}, {"a": 2}': False,
             '{"a": 1, "a": 2}': True, "": False, '{"a": 1': False, "<html>": False}
    df = spark.createDataFrame([(body,) for body in cases], "body string")
    assert [r[0] for r in df.select(is_json(F.col("body"))).collect()] == list(cases.values())


def test_status_filter_and_last_arrival(spark):
    rows = [
        record("A", "2024-03-01 10:00:00", 1, None, 3, pos=0),
        record("B", "2024-03-01 10:00:00", 1, None, None, pos=1),
        record("C", "2024-03-01 10:00:00", 1, 4, 3, "100", pos=2),
        # A later copy without a status change must not replace the stored row.
        record("C", "2024-03-01 10:00:00", 1, 3, 3, "200", batch=2, pos=0),
        # A later copy with a change replaces it, nulls included.
        record("A", "2024-03-01 10:00:00", 2, 10, 3, None, batch=3, pos=0),
        record("X", "2024-03-01 10:00:00", "x7", 4, 3, pos=3),
    ]
    store = {r.id: r for r in status_change_store(change_records(spark, rows)).collect()}
    assert set(store) == {"A", "C"}
    assert store["A"].performer_id == 2 and store["A"].cart_total is None
    assert store["C"].cart_total == Decimal("100.00")


def test_quarantine_names_first_bad_field(spark):
    rows = [
        record("X", "2024-03-01 10:00:00", "x7", 4, 3),
        record("Y", "2024-03-01 10:00:00", 1, "4a", "b"),
        record("Z", "2024-03-01 10:00:00", "", 4, 3, action="CREATE"),
        record("W", "2024-03-01 10:00:00", 1, 4, 3, order="12345678901234567890"),
    ]
    out = {r.record_id: (r.bad_field, r.raw_value) for r in quarantine_bad_rows(change_records(spark, rows)).collect()}
    assert out == {"X": ("performer_id", "x7"), "Y": ("old_status_id", "4a"), "W": ("order_id", "12345678901234567890")}


def test_upsert_ties_go_to_incoming_and_replay_is_stable(spark):
    schema = "id string, v int, arrival struct<batch_seq:bigint,page_number:int,pos:int>"
    current = spark.createDataFrame([("a", 1, (1, 1, 0)), ("b", 1, (5, 1, 0))], schema)
    batch = spark.createDataFrame([("a", 2, (1, 1, 0)), ("b", 2, (4, 1, 0)), ("c", 2, (4, 1, 1))], schema)
    store = TableStore.for_session(spark).workspace("upsert-test")
    merged = store.replace("t", upsert(current, batch))
    got = sorted((r.id, r.v) for r in merged.collect())
    assert got == [("a", 2), ("b", 1), ("c", 2)]
    again = sorted((r.id, r.v) for r in upsert(merged, batch).collect())
    assert again == got


def test_page_coverage_reasons(spark):
    pages = [
        log_page(1, 1, "User", "2024-03-01", "2024-03-02", 1, "count", count=3),
        log_page(2, 1, "User", "2024-03-01", "2024-03-02", 1, count=3),
        log_page(3, 1, "User", "2024-03-01", "2024-03-02", 3, count=3),
        log_page(4, 2, "User", "2024-03-02", "2024-03-03", 1, "count", count=0),
        log_page(5, 3, "User", "2024-03-03", "2024-03-04", 1, "count", count=3),
        log_page(6, 3, "User", "2024-03-03", "2024-03-04", 1, count=3, body='{"data":{"logsFetcher":{"log":null}}}'),
        log_page(7, 3, "User", "2024-03-03", "2024-03-04", 2, status=502, body="<html>bad gateway</html>"),
    ]
    out = sorted((r.batch_seq, r.page_number, r.reason) for r in page_coverage(log_pages(spark, pages)).collect())
    assert out == [(1, 2, "not_fetched"), (3, 1, "empty_log"), (3, 2, "failed"), (3, 3, "not_fetched")]


def test_failed_pages(spark):
    # Made-up failed answers: a proxy error page, an error payload, a missing fetcher.
    users = [
        user_page(1, 1, 1, None, status=502, body="<html>502</html>"),
        user_page(2, 1, 2, None, status=200, body="not json"),
        user_page(3, 1, 3, None, status=200, body='{"errors":[{"message":"boom"}],"data":null}'),
        user_page(4, 1, 4, None, status=200, body='{"data":{"usersFetcher":null}}'),
        user_page(5, 1, 5, None, status=504, body=None),
        user_page(6, 1, 6, None, status=200, body=None),
        user_page(7, 1, 7, [user(1, "A", "B", "Sales")]),
    ]
    out = sorted((r.fetch_id, r.reason, r.message) for r in failed_user_pages(user_pages(spark, users)).collect())
    assert out == [
        (1, "http_error", None), (2, "not_json", None), (3, "errors", "boom"), (4, "no_fetcher", None),
        (5, "http_error", None), (6, "no_body", None),
    ]
    logs = [
        log_page(1, 1, "User", "2024-03-01", "2024-03-02", 1, body=None, count=1),
        log_page(2, 1, "User", "2024-03-01", "2024-03-02", 2, body='{"errors":[{"message":"x"}]}'),
        log_page(3, 1, "User", "2024-03-01", "2024-03-02", 3, body='{"data":{"logsFetcher":{"log":null}}}', count=1),
        log_page(4, 1, "User", "2024-03-01", "2024-03-02", 4, body='{"data":{}}'),
    ]
    out = sorted((r.fetch_id, r.reason) for r in failed_log_pages(log_pages(spark, logs)).collect())
    assert out == [(2, "errors"), (4, "no_fetcher")]


def test_users_keep_last_unbanned_row_and_missing_users(spark):
    pages = [
        user_page(1, 1, 1, [user(1, "Ada", "Reed", "Sales"), user(2, "Bo", "Lane", " sales ")]),
        user_page(2, 2, 1, [user(1, "Ada", "Reed", "Support", True), user("x", "No", "Id", "Sales")]),
    ]
    scanned = scan_users(user_pages(spark, pages))
    assert scanned.count() == 4
    dim = {r.id: (r.first_name, r.role_name) for r in build_users(scanned).collect()}
    assert dim == {1: ("Ada", "Sales"), 2: ("Bo", " sales ")}
    store = TableStore.for_session(spark).workspace("users-test")
    empty = spark.createDataFrame([], USERS)
    step = store.replace("users", refresh_users(empty, scan_users(user_pages(spark, pages[:1]))))
    step = refresh_users(step, scan_users(user_pages(spark, pages[1:])))
    assert {r.id: r.role_name for r in step.collect()} == {1: "Sales", 2: " sales "}
