"""Which texts count as whole numbers and which answers as JSON."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.functions.ids import is_unusable_number, whole_long
from orderlens.sources.answers import is_json
from orderlens.sources.change_log import quarantine_bad_rows
from orderlens.sources.directory import failed_user_pages, scan_users
from tests.builders import change_records, record, user_page, user_pages

# Texts made up for the test, with whether each is one JSON value.
ANSWERS = {
    '{"a": 1}': True,
    ' {"a": [1, {"b": null}]}\n': True,
    '{"a": 1, "a": 2}': True,
    "null": True,
    '{"a": 1}] trailing': False,
    '{"a": 1}} trailing': False,
    '{"a": 1} trailing': False,
    '{"a": 1}, {"b": 2}': False,
    '1, "value": 2': False,
    "{'a': 1}": False,
    '{"a": NaN}': False,
    '{"a": 1,}': False,
    "": False,
}


def test_only_one_whole_json_value_counts(spark):
    rows = spark.createDataFrame(list(ANSWERS.items()), "body string, expected boolean")
    assert {r.body: r.found for r in rows.select("body", is_json(F.col("body")).alias("found")).collect()} == ANSWERS


@pytest.mark.parametrize("text", ["12\n", "12\r\n", "12\r", " 12", "1.5", "", "9" * 30])
def test_texts_that_are_not_whole_numbers(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(whole_long(F.col("t")), is_unusable_number(F.col("t"))).first()
    assert tuple(row) == (None, True)


def test_an_id_with_a_line_break_is_set_aside(spark):
    rows = [record("a", "2024-03-01 10:00:00", "12\n", 10, 4), record("b", "2024-03-01 10:00:00", "12", 10, 4, pos=1)]
    found = quarantine_bad_rows(change_records(spark, rows)).collect()
    assert [(r.record_id, r.bad_field, r.raw_value) for r in found] == [("a", "performer_id", "12\n")]


def test_cut_or_loosely_written_pages_give_no_users(spark):
    good = '{"data":{"usersFetcher":{"users":[{"id":"7"}]}}}'
    bodies = [good, good + "] <html>cut</html>", good.replace('"', "'"), "{'error': 'busy'}"]
    pages = user_pages(spark, [user_page(i, 1, i, None, body=b) for i, b in enumerate(bodies)])
    assert [r.page_number for r in scan_users(pages).collect()] == [0]
    assert {(r.fetch_id, r.reason) for r in failed_user_pages(pages).collect()} == {(i, "not_json") for i in (1, 2, 3)}
