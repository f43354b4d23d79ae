"""The keyed table of order status changes and the feed loads that maintain it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.time import day_start, to_date_value
from orderlens.operators.credit import credit_responsible_in_window
from orderlens.operators.upsert import latest_per_key, upsert
from orderlens.schemas import LOG_COLUMNS
from orderlens.sources.change_log import flatten_changes, order_updates, status_changes, well_typed


def in_closed_window_raw(records: DataFrame, start, end) -> DataFrame:
    """Keep records created from ``start 00:00:00`` to ``end 00:00:00``, both included.

    A coarse test on the raw text comes first: it is a superset of the window for the log's
    fixed ``YYYY-MM-DD HH:MM:SS`` form and Parquet can push it into the scan; the exact test on
    the parsed timestamp follows.
    """
    lo, hi = to_date_value(start), to_date_value(end)
    after = (hi + dt.timedelta(days=1)).isoformat()
    coarse = (F.col("created_at") >= F.lit(lo.isoformat())) & (F.col("created_at") < F.lit(after))
    ts = F.col("created_at").try_cast("timestamp_ntz")
    return records.filter(coarse).filter(ts.between(day_start(lo), day_start(hi)))


def feed(records: DataFrame, performer_kind: str) -> DataFrame:
    """Records of one feed: ``User`` (people) or ``OrderTriggerInterface`` (automation)."""
    return records.filter(F.col("performer_kind") == performer_kind)


def status_change_rows(records: DataFrame, extra: dict | None = None) -> DataFrame:
    """Typed order status changes, one row per delivery, before any deduplication.

    Order updates with an unusable id or status are left out; so are deliveries whose old and
    new status are equal, which therefore never displace a stored row.
    """
    flat = flatten_changes(well_typed(order_updates(records)), extra)
    return status_changes(flat).select(*LOG_COLUMNS, *(extra or {}).keys())


def status_change_store(records: DataFrame, extra: dict | None = None) -> DataFrame:
    """One current row per log id for all order status changes: the last arrival wins.

    ``user_id`` is the performer. Identical repeated deliveries give one row.
    """
    return latest_per_key(status_change_rows(records, extra), "id")
