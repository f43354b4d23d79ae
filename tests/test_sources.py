"""Raw page scans and the report export, checked by exact round trips."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from orderlens.plans import loads
from orderlens.schemas import REPORT_LABELS
from orderlens.sources.change_log import scan_log_pages, to_log_pages
from orderlens.sources.export import export_report
from tests.conftest import data_dir, spark_rows
from tests.test_golden import fixture_records, fixture_users
from tests.builders import change_records, user_pages, write_folder


def test_log_pages_round_trip(spark):
    records = spark.read.parquet(os.path.join(data_dir("odd"), "change_records.parquet"))
    unique = records.dropDuplicates(["batch_seq", "page_number", "pos"])
    back = scan_log_pages(to_log_pages(unique))
    cols = unique.columns
    assert spark_rows(back.select(*cols)) == spark_rows(unique.select(*cols))


def test_page_without_log_gives_no_rows(spark):
    pages = spark.createDataFrame(
        [(1, 1, "User", '{"data":{"logsFetcher":{"log":null}}}'), (1, 2, "User", '{"data":{"logsFetcher":{}}}'),
         (1, 3, "User", "<html>not json</html>")],
        "batch_seq long, page_number int, performer_kind string, body string",
    )
    assert scan_log_pages(pages).count() == 0


def test_export_keeps_order_and_labels(spark):
    folder = write_folder(change_records(spark, fixture_records()), user_pages(spark, fixture_users()))
    report = loads.rebuild_report(spark, folder, "2024-03-01", "2024-03-02")
    out = export_report(report, os.path.join(tempfile.mkdtemp(prefix="orderlens-export-"), "report"))
    back = spark.read.option("header", True).csv(out)
    assert back.columns == REPORT_LABELS
    assert [r[1] for r in back.collect()] == ["2", "1", "3"]
    assert back.filter(F.col(REPORT_LABELS[1]) == "1").first()[10] == "85.01"
