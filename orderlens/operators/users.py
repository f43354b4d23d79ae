"""The user dimension and its history, built from scanned directory rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.ids import whole_long
from orderlens.operators.upsert import latest_per_key, upsert
from orderlens.schemas import USER_COLUMNS
from orderlens.sources.change_log import arrival


def user_rows(scanned: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Active users with a numeric id, typed as the dimension stores them.

    Banned users are dropped before the latest row is chosen, so a user banned later keeps
    their last unbanned row. ``max_pages`` keeps only the leading pages of every refresh.
    """
    rows = scanned.filter(~F.col("banned"))
    if max_pages is not None:
        rows = rows.filter(F.col("page_number") <= max_pages)
    return rows.select(
        whole_long(F.col("id")).alias("id"), "first_name", "last_name", "role_name", arrival().alias("arrival")
    ).filter(F.col("id").isNotNull())


def refresh_users(current: DataFrame, scanned: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Upsert the directory rows into the dimension: per id the greatest arrival wins.

    Users missing from later refreshes keep their last row.
    """
    return upsert(current.select(*USER_COLUMNS), user_rows(scanned, max_pages), "id")


def build_users(scanned: DataFrame, max_pages: int | None = None) -> DataFrame:
    """The dimension from all refreshes at once."""
    return latest_per_key(user_rows(scanned, max_pages), "id").select(*USER_COLUMNS)


def user_history(scanned: DataFrame) -> DataFrame:
    """Versions of each user's (names, role, banned) across refresh runs, with validity ranges.

    Per run, a user's state is its last row in that run. A new version starts at the first run
    whose state differs from the previous one (nulls equal); runs that miss the user change
    nothing. Per-user work is a window over one row per run, so it stays small however many
    rows a run delivers.
    """
    typed = scanned.withColumn("uid", whole_long(F.col("id"))).filter(F.col("uid").isNotNull())
    run_start = scanned.groupBy("batch_seq").agg(F.min("fetched_at").alias("run_started"))
    per_run = latest_per_key(
        typed, ["uid", "batch_seq"], [F.col("page_number").desc(), F.col("pos").desc()]
    ).join(run_start, "batch_seq")
    fields = ["first_name", "last_name", "role_name", "banned"]
    by_run = Window.partitionBy("uid").orderBy("batch_seq")
    same = F.lit(True)
    for name in fields:
        same = same & F.lag(name).over(by_run).eqNullSafe(F.col(name))
    first = F.row_number().over(by_run) == 1
    changes = per_run.withColumn("starts", first | ~same).filter("starts")
    by_version = Window.partitionBy("uid").orderBy("batch_seq")
    return changes.select(
        F.col("uid").alias("id"),
        F.row_number().over(by_version).cast("int").alias("version"),
        "first_name",
        "last_name",
        "role_name",
        "banned",
        F.col("run_started").cast("timestamp_ntz").alias("valid_from"),
        F.lead(F.col("run_started").cast("timestamp_ntz")).over(by_version).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
