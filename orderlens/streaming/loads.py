"""Continuous feed loads: change records read as a stream and upserted into the keyed table.

Each micro-batch is merged into the stored table with the same "last arrival wins" upsert the
batch loaders use, and only the days whose rows change are written anew. The stream's checkpoint
records which input files were consumed. Re-running a micro-batch after a failure re-applies the
same rows, and the upsert is idempotent, so a restart neither loses nor doubles a row; a row
that arrives later with a smaller arrival than the stored one never replaces it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import TRIGGER_FEED, USER_FEED
from orderlens.operators.change_store import feed, status_change_rows
from orderlens.operators.credit import credit_responsible
from orderlens.operators.day_loads import ChangeFeed, Merged, both_sides, change_table, days_of, merge_days
from orderlens.operators.kpis import is_approved, is_taken
from orderlens.schemas import CHANGE_RECORDS_DDL
from orderlens.sources.day_table import DayTable
from orderlens.sources.store import TableStore, hadoop_fs, shuffles_for

# Versions of a table that a stream leaves for readers that have begun; it deletes older ones that it wrote.
VERSIONS_KEPT = 3

BOARD_DDL = "hour_start timestamp_ntz, performer_kind string, changes bigint, taken bigint, approved bigint"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob.

    The file source lists a folder for new files; a bare file path is turned into a one-file
    pattern (its last character in brackets), which matches exactly that file.
    """
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def change_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Change records arriving as Parquet files under ``source`` (oldest files first)."""
    reader = spark.readStream.schema(CHANGE_RECORDS_DDL)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, source))


def run_until_caught_up(stream: DataFrame, handle, checkpoint: str) -> None:
    """Run ``handle`` on every micro-batch of what is available now, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def merge_batch(table: DayTable, rows: DataFrame, revise: Callable[[DataFrame], DataFrame] = lambda logs: logs) -> Merged:
    """Upsert the rows of a micro-batch. They are stored first, because the upsert reads them in several branches, most
    of which need only their ids."""
    incoming = f"{table.name}_incoming"
    merged = merge_days(table, table.store.replace(incoming, rows, table.schema), revise)
    table.store.retire(incoming, keep=0)
    return merged


def stream_feed(
    spark: SparkSession,
    source: str,
    store: TableStore,
    performer_kind: str,
    credit: bool,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert one feed's status changes from every file under ``source`` into ``store``'s table."""
    table = change_table(store)

    def handle(batch: DataFrame, _epoch: int) -> None:
        merge_batch(table, status_change_rows(feed(batch, performer_kind)), credit_responsible if credit else lambda logs: logs)
        store.retire(f"{table.name}_changes")
        table.retire(keep=VERSIONS_KEPT)

    run_until_caught_up(change_stream(spark, source, files_per_batch), handle, f"{store.root}/_checkpoints/{performer_kind}")
    return table.read()


def stream_user_changes(spark: SparkSession, sf_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the user feed continuously: every arrival is upserted, with no date window."""
    store = store if store is not None else TableStore.for_session(spark).workspace("stream_user_changes")
    return stream_feed(spark, f"{sf_dir.rstrip('/')}/change_records.parquet", store, USER_FEED, credit=False)


def stream_trigger_changes(spark: SparkSession, sf_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the trigger feed continuously and keep its rows credited to their responsible users."""
    store = store if store is not None else TableStore.for_session(spark).workspace("stream_trigger_changes")
    return stream_feed(spark, f"{sf_dir.rstrip('/')}/change_records.parquet", store, TRIGGER_FEED, credit=True)


def _hour(col: str = "created_at"):
    return F.date_trunc("hour", F.col(col)).cast("timestamp_ntz")


def board_rows(logs: DataFrame) -> DataFrame:
    """Hourly counts per feed of stored status changes, orders taken and approvals."""
    return logs.groupBy(_hour().alias("hour_start"), "performer_kind").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(is_taken()).alias("taken"),
        F.count_if(is_approved()).alias("approved"),
    )


def stream_hourly_board(
    spark: SparkSession, source: str, store: TableStore, files_per_batch: int | None = None
) -> DataFrame:
    """Keep an hourly board of both feeds current as records arrive.

    Each micro-batch upserts the keyed table, then recomputes only the hours it touched: the
    hours of the changed rows and of the stored rows they replace. Late rows and replays land in
    the hour of their ``created_at``, and each id counts once, with its last arrival's values.
    The board is stored by day, and only the days of these hours are read and written.
    """
    table = change_table(store)
    board = DayTable(store, "board", spark.createDataFrame([], BOARD_DDL).schema, "hour_start", "performer_kind")
    feed_of_changes = ChangeFeed(table, "board")

    def handle(batch: DataFrame, _epoch: int) -> None:
        merged = merge_batch(table, status_change_rows(batch))
        hours = both_sides(feed_of_changes.pending(), _hour().alias("hour"))
        days = days_of(hours, "hour")
        if days:
            with shuffles_for(spark, merged.changes.count()):
                fresh = board_rows(table.read(days).join(hours, _hour().eqNullSafe(F.col("hour")), "left_semi"))
                kept = board.read(days).join(hours, F.col("hour_start").eqNullSafe(F.col("hour")), "left_anti")
                board.write(kept.unionByName(fresh), days)
        feed_of_changes.done()
        table.retire(keep=VERSIONS_KEPT)
        board.retire(keep=VERSIONS_KEPT)

    run_until_caught_up(change_stream(spark, source, files_per_batch), handle, f"{store.root}/_checkpoints/board")
    return board.read()


def hourly_kpi_stream(spark: SparkSession, sf_dir: str, store: TableStore | None = None) -> DataFrame:
    """A live hourly board of status changes, approvals and orders taken per feed."""
    store = store if store is not None else TableStore.for_session(spark).workspace("hourly_kpi_stream")
    return stream_hourly_board(spark, f"{sf_dir.rstrip('/')}/change_records.parquet", store)
