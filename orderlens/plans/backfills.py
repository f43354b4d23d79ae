"""Backfills after an outage: which days still lack log pages, and loading a range of days again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import USER_FEED
from orderlens.functions.time import to_date_value
from orderlens.operators.change_store import status_change_store
from orderlens.operators.day_loads import change_table, load_window
from orderlens.plans.inputs import Inputs
from orderlens.sources.log_pages import page_coverage, runs
from orderlens.sources.store import TableStore


def backfill_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days of each feed that no complete run covers, with the covering run that lacks the fewest pages.

    A run covers the days of its window that were over when it began. Runs whose page count is unknown
    do not count, and one run's pages do not complete another's.
    """
    pages = Inputs(spark, sf_dir).log_pages
    lacking = page_coverage(pages).groupBy("batch_seq").agg(F.count(F.lit(1)).alias("lacking"))
    covering = (
        runs(pages).filter("pages_count IS NOT NULL AND window_end > window_start").join(lacking, "batch_seq", "left")
        .withColumn("day", F.explode(F.sequence("window_start", F.date_sub("window_end", 1))))
        .filter(F.col("started_at").cast("timestamp_ntz") >= F.date_add("day", 1).cast("timestamp_ntz"))
        .groupBy("feed", "day")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.min(F.struct(F.coalesce("lacking", F.lit(0)).alias("pages"), (-F.col("batch_seq")).alias("run"))).alias("best"),
        )
    )
    first, last = pages.agg(F.min("window_start"), F.date_sub(F.max("window_end"), 1)).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    calendar = pages.select("feed").distinct().withColumn("day", F.explode(F.when(last >= first, F.sequence(first, last))))
    return (
        calendar.join(covering, ["feed", "day"], "left")
        .filter(F.col("best").isNull() | (F.col("best.pages") > 0))
        .select(
            "feed",
            "day",
            F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
            (-F.col("best.run")).alias("best_run"),
            F.col("best.pages").cast("bigint").alias("missing_pages"),
        )
    )


def daily_run_records(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Change records that the daily runs delivered, without those of longer backfills."""
    daily = pages.filter(F.date_diff("window_end", "window_start") == 1).select("batch_seq").distinct()
    return records.join(daily, "batch_seq", "left_semi")


def load_window_backfill(
    spark: SparkSession,
    sf_dir: str,
    performer_kind: str = USER_FEED,
    first_day="2024-09-12",
    last_day="2024-09-18",
    store: TableStore | None = None,
) -> DataFrame:
    """Load a range of past days of one feed again; ``rewritten`` marks the rows of days that changed.

    The result equals the daily loads of these days in order. Without a given store, the job starts
    from the table that the daily runs alone would have built.
    """
    inputs = Inputs(spark, sf_dir)
    if store is None:
        store = TableStore.for_session(spark).workspace("load_window_backfill")
        change_table(store).write(status_change_store(daily_run_records(inputs.change_records, inputs.log_pages)))
    table = change_table(store)
    end = to_date_value(last_day) + dt.timedelta(days=1)
    days = load_window(table, inputs.change_records, performer_kind, first_day, end).days
    return table.read().withColumn("rewritten", table.day().isin(sorted(days)))


def retire_table_versions(
    spark: SparkSession, sf_dir: str, first_day="2024-09-12", last_day="2024-09-18", keep: int = 1, store: TableStore | None = None
) -> DataFrame:
    """Load a range of days one by one and keep only the newest versions of the table; lists all versions.

    Each load adds a version. Retired ones can no longer be read, and files that only they used are deleted.
    Only versions written by the given store object are retired.
    """
    store = store if store is not None else TableStore.for_session(spark).workspace("retire_table_versions")
    table = change_table(store)
    records = Inputs(spark, sf_dir).change_records
    day, last = to_date_value(first_day), to_date_value(last_day)
    loads = []
    while day <= last:
        load_window(table, records, USER_FEED, day, day + dt.timedelta(days=1))
        loads.append((len(loads) + 1, day, table.read().count(), table.versions()[-1]))
        day += dt.timedelta(days=1)
    for scratch in ("logs_changes", "logs_incoming"):
        store.retire(scratch, keep=0)
    table.retire(keep)
    left = set(table.versions())
    rows = [(number, day, count, version in left) for number, day, count, version in loads]
    return spark.createDataFrame(rows, "version int, day date, rows bigint, kept boolean")
