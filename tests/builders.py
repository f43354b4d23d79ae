"""Small hand-made inputs for tests: change records, user pages and log pages.

Every row here is made up for the tests; names, ids and amounts are invented.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import CHANGE_RECORDS_DDL, LOG_PAGES_DDL, USER_PAGES_DDL


def snapshot(order_id, status, total=None, cats=None, resp=None, fields=None):
    """An order snapshot; ``cats`` None means a null cart item list, ``[]`` an empty one."""
    items = None if cats is None else [{"sku": {"item": {"category": {"id": c}}}} for c in cats]
    if fields is None:
        fields = [] if resp is None else [{"value": {"id": str(resp)}}]
    return {
        "id": None if order_id is None else str(order_id),
        "status": None if status is None else {"id": str(status), "name": f"status {status}"},
        "cart": {"total": None if total is None else Decimal(total), "items": items},
        "data": {"userFields": fields},
    }


def record(
    rid, created, performer, old_status, new_status, total=None, duration=None, old_cats=(), new_cats=(),
    resp=None, kind="User", batch=1, page=1, pos=0, order=100, action="UPDATE", entity="Order",
):
    return {
        "record_id": rid,
        "created_at": created,
        "action": action,
        "entity": entity,
        "performer_kind": kind,
        "performer": None if performer is None else {"id": str(performer)},
        "old": snapshot(order, old_status, total, list(old_cats) if old_cats is not None else None),
        "new": snapshot(order, new_status, total, list(new_cats) if new_cats is not None else None, resp),
        "duration": duration,
        "batch_seq": batch,
        "page_number": page,
        "pos": pos,
    }


def change_records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, CHANGE_RECORDS_DDL)


def user_page(fetch_id, batch, page, users, status=200, body=None, fetched=None):
    if body is None and users is not None:
        body = json.dumps({"data": {"usersFetcher": {"users": users}}}, ensure_ascii=False)
    return {
        "fetch_id": fetch_id,
        "batch_seq": batch,
        "page_number": page,
        "fetched_at": fetched or dt.datetime(2024, 3, 3, 1, 0, 0) + dt.timedelta(minutes=fetch_id),
        "http_status": status,
        "body": body,
    }


def user(uid, first, last, role, banned=None):
    u = {"id": str(uid), "name": {"firstName": first, "lastName": last}, "role": {"name": role}}
    if banned is not None:
        u["banned"] = banned
    return u


def user_pages(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, USER_PAGES_DDL)


def log_page(fetch_id, batch, feed, start, end, page, request="page", status=200, count=None, body=None):
    info = None if count is None else {"itemsCount": count * 100, "pageSize": 100, "pageNumber": page, "pagesCount": count}
    return {
        "fetch_id": fetch_id,
        "batch_seq": batch,
        "feed": feed,
        "window_start": dt.date.fromisoformat(start),
        "window_end": dt.date.fromisoformat(end),
        "page_number": page,
        "request": request,
        "fetched_at": dt.datetime.fromisoformat(end) + dt.timedelta(hours=1, minutes=fetch_id),
        "http_status": status,
        "page_info": info,
        "body": body,
    }


def log_pages(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, LOG_PAGES_DDL)


def write_folder(records: DataFrame | None = None, users: DataFrame | None = None, pages: DataFrame | None = None) -> str:
    """Write the given tables as ``<name>.parquet`` into a fresh folder and return it."""
    folder = tempfile.mkdtemp(prefix="orderlens-input-")
    for name, df in (("change_records", records), ("user_pages", users), ("log_pages", pages)):
        if df is not None:
            df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
