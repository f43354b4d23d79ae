"""Exports for other tools: the report under its display labels, and the change table in its first layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.nested import delimited_ids
from orderlens.schemas import REPORT_COLUMNS, REPORT_LABELS


def export_report(report: DataFrame, path: str, labels: list[str] | None = None) -> str:
    """Write the report as CSV with a header of display labels; returns ``path``.

    The report is small (one row per operator), so it is written as a single file that a
    spreadsheet can open; the order of the rows is kept.
    """
    labels = labels or REPORT_LABELS
    report.select(*REPORT_COLUMNS).toDF(*labels).coalesce(1).write.mode("errorifexists").option(
        "header", True
    ).csv(path)
    return path


def logs_table(logs: DataFrame) -> DataFrame:
    """The change table with the 14 columns that reports and scripts on the first version of it expect.

    Times are text, cart totals are in minor units, and the categories of a cart are one text such as ``,1,8,``.
    """
    return logs.select(
        "id",
        F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("createdAt"),
        "user_id",
        "new_resp_user_id",
        "old_resp_user_id",
        "order_id",
        "old_status_id",
        "old_status_name",
        "new_status_id",
        "new_status_name",
        F.col("cart_total").cast("double").alias("cart_total"),
        "duration",
        delimited_ids(F.col("new_category_ids")).alias("new_category_id"),
        delimited_ids(F.col("old_category_ids")).alias("old_category_id"),
    )
