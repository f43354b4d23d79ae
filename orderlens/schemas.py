"""Schemas of the stored tables and of the JSON answers the loaders receive."""

from __future__ import annotations

from pyspark.sql import types as T

ARRIVAL = T.StructType(
    [
        T.StructField("batch_seq", T.LongType()),
        T.StructField("page_number", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

# One row per log id: the keyed table of order status changes.
LOGS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("new_resp_user_id", T.StringType()),
        T.StructField("old_resp_user_id", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("old_status_id", T.IntegerType()),
        T.StructField("old_status_name", T.StringType()),
        T.StructField("new_status_id", T.IntegerType()),
        T.StructField("new_status_name", T.StringType()),
        T.StructField("cart_total", T.DecimalType(18, 2)),
        T.StructField("duration", T.LongType()),
        T.StructField("new_category_ids", T.ArrayType(T.StringType())),
        T.StructField("old_category_ids", T.ArrayType(T.StringType())),
        T.StructField("performer_id", T.LongType()),
        T.StructField("performer_kind", T.StringType()),
        T.StructField("arrival", ARRIVAL),
    ]
)

LOG_COLUMNS = [f.name for f in LOGS.fields]

# The user dimension, one row per user id.
USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("role_name", T.StringType()),
        T.StructField("arrival", ARRIVAL),
    ]
)

USER_COLUMNS = [f.name for f in USERS.fields]

# The per-operator report, in display order.
REPORT = T.StructType(
    [
        T.StructField("role_name", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("orders_taken", T.LongType()),
        T.StructField("approved", T.LongType()),
        T.StructField("approval_pct", T.DoubleType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("trash", T.LongType()),
        T.StructField("cross_sells", T.LongType()),
        T.StructField("avg_check", T.DoubleType()),
        T.StructField("approved_sum", T.DoubleType()),
        T.StructField("buyout_pct", T.DoubleType()),
        T.StructField("talk_minutes", T.LongType()),
    ]
)

REPORT_COLUMNS = [f.name for f in REPORT.fields]

# Display labels of the report columns, as the desk's managers read them (Russian originals):
# department, operator id, first name, last name, total taken, approved, approval %, refused,
# trash, cross-sells, average check, total for the period, buyout %, talk time.
REPORT_LABELS = [
    "Отдел",
    "ID Оператора",
    "Имя",
    "Фамилия",
    "Всего принято",
    "Апрув",
    "Апрув %",
    "Отказ",
    "Треш",
    "Кроссы",
    "Ср.чек",
    "Сумма за период",
    "Выкуп %",
    "Время в разговоре",
]

# Body of a user directory answer.
USER_PAGE_BODY = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField(
                        "usersFetcher",
                        T.StructType(
                            [
                                T.StructField(
                                    "users",
                                    T.ArrayType(
                                        T.StructType(
                                            [
                                                T.StructField("id", T.StringType()),
                                                T.StructField(
                                                    "name",
                                                    T.StructType(
                                                        [
                                                            T.StructField("firstName", T.StringType()),
                                                            T.StructField("lastName", T.StringType()),
                                                        ]
                                                    ),
                                                ),
                                                T.StructField(
                                                    "role",
                                                    T.StructType([T.StructField("name", T.StringType())]),
                                                ),
                                                T.StructField("banned", T.BooleanType()),
                                            ]
                                        )
                                    ),
                                )
                            ]
                        ),
                    )
                ]
            ),
        )
    ]
)

# One order snapshot as delivered (DDL): id, status, cart with items, user fields.
SNAPSHOT_DDL = (
    "struct<id:string,status:struct<id:string,name:string>,"
    "cart:struct<total:decimal(18,2),items:array<struct<sku:struct<item:struct<category:struct<id:string>>>>>>,"
    "data:struct<userFields:array<struct<value:struct<id:string>>>>>"
)

# The delivered change records as stored (DDL): one row per record on a log page, ids as text.
CHANGE_RECORDS_DDL = (
    "record_id string, created_at string, action string, entity string, performer_kind string, "
    f"performer struct<id:string>, old {SNAPSHOT_DDL}, new {SNAPSHOT_DDL}, duration bigint, "
    "batch_seq bigint, page_number int, pos int"
)

# The ledger of directory requests with their raw answers (DDL).
USER_PAGES_DDL = (
    "fetch_id bigint, batch_seq bigint, page_number int, fetched_at timestamp_ntz, http_status int, body string"
)

# The ledger of log page requests (DDL).
LOG_PAGES_DDL = (
    "fetch_id bigint, batch_seq bigint, feed string, window_start date, window_end date, page_number int, "
    "request string, fetched_at timestamp_ntz, http_status int, "
    "page_info struct<itemsCount:bigint,pageSize:int,pageNumber:int,pagesCount:int>, body string"
)
