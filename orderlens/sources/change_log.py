"""The delivered change records: reading, flattening to typed rows and setting aside bad rows.

A change record says who changed an order and when, with the order's snapshot before (``old``)
and after (``new``). Flattening is a single projection over nested paths; it needs no shuffle and
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.ids import is_unusable_number, whole_int, whole_long
from orderlens.functions.nested import category_ids, responsible_user
from orderlens.functions.time import parse_wall_clock
from orderlens.schemas import SNAPSHOT_DDL
from orderlens.sources.log_pages import with_failure

# Raw text of the four fields that must be whole numbers, in the order they are checked.
TYPED_ID_FIELDS = [
    ("performer_id", "performer.id", "bigint"),
    ("order_id", "old.id", "bigint"),
    ("old_status_id", "old.status.id", "int"),
    ("new_status_id", "new.status.id", "int"),
]

FLAT_COLUMNS = [
    "id",
    "created_at",
    "action",
    "entity",
    "performer_kind",
    "performer_id",
    "user_id",
    "order_id",
    "old_status_id",
    "old_status_name",
    "new_status_id",
    "new_status_name",
    "cart_total",
    "duration",
    "new_resp_user_id",
    "old_resp_user_id",
    "new_category_ids",
    "old_category_ids",
    "arrival",
]


def read_change_records(spark: SparkSession, path: str) -> DataFrame:
    """The change records stored as Parquet at ``path`` (a file or a folder of files)."""
    return spark.read.parquet(path)


def arrival(prefix: str = "") -> Column:
    """Where a record arrived: (load run, page, position on the page). Later is larger."""
    return F.struct(
        F.col(f"{prefix}batch_seq").cast("bigint").alias("batch_seq"),
        F.col(f"{prefix}page_number").cast("int").alias("page_number"),
        F.col(f"{prefix}pos").cast("int").alias("pos"),
    )


def flatten_changes(records: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One typed row per delivered record; repeated deliveries stay.

    Numbers that arrive as text become null when the text is not a whole number. A null anywhere
    on a nested path gives null. The arrival position is kept so that "last write wins" is well
    defined however the rows are partitioned. ``extra`` adds named columns computed from the
    raw record.
    """
    extra_cols = [c.alias(name) for name, c in (extra or {}).items()]
    performer_id = whole_long(F.col("performer.id"))
    return records.select(
        F.col("record_id").alias("id"),
        parse_wall_clock(F.col("created_at")).alias("created_at"),
        "action",
        "entity",
        "performer_kind",
        performer_id.alias("performer_id"),
        performer_id.alias("user_id"),
        whole_long(F.col("old.id")).alias("order_id"),
        whole_int(F.col("old.status.id")).alias("old_status_id"),
        F.col("old.status.name").alias("old_status_name"),
        whole_int(F.col("new.status.id")).alias("new_status_id"),
        F.col("new.status.name").alias("new_status_name"),
        F.col("new.cart.total").cast("decimal(18,2)").alias("cart_total"),
        F.col("duration").cast("bigint").alias("duration"),
        responsible_user(F.col("new.data.userFields")).alias("new_resp_user_id"),
        responsible_user(F.col("old.data.userFields")).alias("old_resp_user_id"),
        category_ids(F.col("new.cart.items")).alias("new_category_ids"),
        category_ids(F.col("old.cart.items")).alias("old_category_ids"),
        arrival().alias("arrival"),
        *extra_cols,
    )


def order_updates(records: DataFrame) -> DataFrame:
    """Records that update an order (action UPDATE on entity Order)."""
    return records.filter((F.col("action") == "UPDATE") & (F.col("entity") == "Order"))


def bad_field(prefix: str = "") -> Column:
    """Name of the first id or status field that is present but not a whole number; else null."""
    expr = F.lit(None).cast("string")
    for name, path, type_name in reversed(TYPED_ID_FIELDS):
        expr = F.when(is_unusable_number(F.col(prefix + path), type_name), F.lit(name)).otherwise(expr)
    return expr


def bad_value() -> Column:
    """Raw text of the field named by :func:`bad_field`."""
    expr = F.lit(None).cast("string")
    for _name, path, type_name in reversed(TYPED_ID_FIELDS):
        expr = F.when(is_unusable_number(F.col(path), type_name), F.col(path)).otherwise(expr)
    return expr


def well_typed(records: DataFrame) -> DataFrame:
    """Records whose ids and statuses are whole numbers or null."""
    cond = F.lit(True)
    for _name, path, type_name in TYPED_ID_FIELDS:
        cond = cond & ~is_unusable_number(F.col(path), type_name)
    return records.filter(cond)


def quarantine_bad_rows(records: DataFrame) -> DataFrame:
    """Order updates set aside because an id or a status is not a number, one row per record."""
    return (
        order_updates(records)
        .select(
            "record_id",
            F.col("batch_seq").cast("bigint").alias("batch_seq"),
            F.col("page_number").cast("int").alias("page_number"),
            F.col("pos").cast("int").alias("pos"),
            bad_field().alias("bad_field"),
            bad_value().alias("raw_value"),
        )
        .filter(F.col("bad_field").isNotNull())
    )


def status_changes(flat: DataFrame) -> DataFrame:
    """Rows whose old and new status differ; null differs from a number, two nulls are equal."""
    return flat.filter(~F.col("old_status_id").eqNullSafe(F.col("new_status_id")))


LOG_PAGE_BODY_DDL = (
    "data struct<logsFetcher: struct<log: array<struct<id: string, createdAt: string, action: string, "
    "entity: string, duration: bigint, performer: struct<id: string>, "
    "old: {snap}, new: {snap}>>, pageInfo: struct<itemsCount: bigint, pageSize: int, pageNumber: int, "
    "pagesCount: int>>>"
)


def parse_log_page(body: Column) -> Column:
    """A raw log page answer (JSON text) decoded into nested values; null when it is not JSON."""
    return F.from_json(body, LOG_PAGE_BODY_DDL.format(snap=SNAPSHOT_DDL))


def scan_log_pages(pages: DataFrame, *kept: str) -> DataFrame:
    """Change records from saved raw log pages, one row per record, in the stored layout.

    ``pages`` holds one answer per row: ``batch_seq``, ``page_number``, ``performer_kind`` and
    the answer text in ``body``. A page whose ``log`` is missing or null gives no rows; ``pos``
    is the position on the page. ``kept`` names further columns of ``pages`` to keep. The parse and the
    unnesting run inside each task.
    """
    parsed = pages.select(
        *kept, "batch_seq", "page_number", "performer_kind", parse_log_page(F.col("body")).alias("b")
    )
    return parsed.select(
        *kept, "batch_seq", "page_number", "performer_kind", F.posexplode("b.data.logsFetcher.log").alias("pos", "r")
    ).select(
        *kept,
        F.col("r.id").alias("record_id"),
        F.col("r.createdAt").alias("created_at"),
        F.col("r.action").alias("action"),
        F.col("r.entity").alias("entity"),
        "performer_kind",
        F.col("r.performer").alias("performer"),
        F.col("r.old").alias("old"),
        F.col("r.new").alias("new"),
        F.col("r.duration").alias("duration"),
        F.col("batch_seq").cast("bigint").alias("batch_seq"),
        F.col("page_number").cast("int").alias("page_number"),
        F.col("pos").cast("int").alias("pos"),
    )


def scan_log_answers(answers: DataFrame) -> DataFrame:
    """One typed row per change record on the usable ones of the saved raw answers, repeats kept.

    ``answers`` holds a request per row: ``fetch_id``, ``batch_seq``, ``page_number``, ``feed``, ``http_status`` and
    ``body``. A record's place is its ``fetch_id`` and ``pos``, from 0.
    """
    usable = with_failure(answers).filter(F.col("reason").isNull() & F.col("body").isNotNull())
    place = {name: F.col(name) for name in ("fetch_id", "batch_seq", "page_number", "pos")}
    flat = flatten_changes(scan_log_pages(usable.withColumnRenamed("feed", "performer_kind"), "fetch_id"), place)
    return flat.select(*place, *(name for name in FLAT_COLUMNS if name not in ("user_id", "arrival")))


def to_log_pages(records: DataFrame) -> DataFrame:
    """The inverse of :func:`scan_log_pages`: records packed back into one JSON answer per page."""
    item = F.struct(
        F.col("record_id").alias("id"),
        F.col("created_at").alias("createdAt"),
        "action",
        "entity",
        "duration",
        "performer",
        "old",
        "new",
    )
    grouped = records.groupBy("batch_seq", "page_number", "performer_kind").agg(
        F.sort_array(F.collect_list(F.struct(F.col("pos"), item.alias("r")))).alias("_items")
    )
    body = F.to_json(
        F.struct(F.struct(F.struct(F.transform("_items", lambda x: x["r"]).alias("log")).alias("logsFetcher")).alias("data"))
    )
    return grouped.select("batch_seq", "page_number", "performer_kind", body.alias("body"))
