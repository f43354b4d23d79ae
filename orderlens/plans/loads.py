"""The loader jobs: full rebuild with report, incremental feed loads, user refresh, replay.

Each job reads the delivered tables, writes its results as new versions in a
:class:`~orderlens.sources.store.TableStore` and returns a frame over what it wrote, so a lost
executor or a retried job never leaves a half-written table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, TRIGGER_FEED, USER_FEED, KpiConfig
from orderlens.functions.ids import whole_long
from orderlens.operators.change_store import feed, in_closed_window_raw, status_change_rows
from orderlens.operators.credit import credit_responsible
from orderlens.operators.day_loads import change_table, load_window
from orderlens.operators.kpis import leaderboard, operator_kpis
from orderlens.operators.upsert import latest_per_key
from orderlens.operators.users import refresh_users as refresh_user_batch
from orderlens.plans.inputs import Inputs
from orderlens.schemas import LOG_COLUMNS, USERS
from orderlens.sources.directory import failed_user_pages, scan_users
from orderlens.sources.log_pages import runs
from orderlens.sources.store import TableStore

# The window the desk's daily jobs load by default: one day, both midnights included.
DEFAULT_START = "2024-09-12"
DEFAULT_END = "2024-09-13"


def _store(spark: SparkSession, name: str, store: TableStore | None) -> TableStore:
    return store if store is not None else TableStore.for_session(spark).workspace(name)


def refresh_users_job(spark: SparkSession, user_pages: DataFrame, store: TableStore) -> DataFrame:
    """Refresh the stored user dimension; failed pages are reported and change nothing."""
    store.write("failed_user_pages", failed_user_pages(user_pages))
    # An absent table reads as empty; the write below then creates it.
    current = store.read("users", USERS)
    return store.replace("users", refresh_user_batch(current, scan_users(user_pages)), USERS)


def rebuild_report(
    spark: SparkSession,
    sf_dir: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    store: TableStore | None = None,
    cfg: KpiConfig = DEFAULT,
) -> DataFrame:
    """Full rebuild of the user-feed change table for a window, then the per-operator report.

    The stored change table is replaced by the window's user-feed status changes (last arrival
    per id), every row is credited to its responsible user, the user dimension is refreshed, and
    the report is ordered by orders taken (desc), then user id. Trigger rows never enter.
    """
    inputs = Inputs(spark, sf_dir)
    store = _store(spark, "rebuild_report", store)
    window = in_closed_window_raw(feed(inputs.change_records, USER_FEED), start, end)
    logs = credit_responsible(latest_per_key(status_change_rows(window), "id"))
    stored = change_table(store).write(logs)
    users = refresh_users_job(spark, inputs.user_pages, store)
    return leaderboard(operator_kpis(stored, users, cfg))


def load_user_changes(
    spark: SparkSession, sf_dir: str, start=DEFAULT_START, end=DEFAULT_END, store: TableStore | None = None
) -> DataFrame:
    """Load the user feed for a window into the keyed change table, without crediting."""
    table = change_table(_store(spark, "load_user_changes", store))
    load_window(table, Inputs(spark, sf_dir).change_records, USER_FEED, start, end)
    return table.read()


def load_trigger_changes(
    spark: SparkSession, sf_dir: str, start=DEFAULT_START, end=DEFAULT_END, store: TableStore | None = None
) -> DataFrame:
    """Load the trigger feed for a window, then credit stored rows in ``[start, end)``.

    Without a given store the job starts from the user-feed load of the same window.
    """
    if store is None:
        store = _store(spark, "load_trigger_changes", None)
        load_user_changes(spark, sf_dir, start, end, store)
    table = change_table(store)
    load_window(table, Inputs(spark, sf_dir).change_records, TRIGGER_FEED, start, end)
    return table.read()


def refresh_users(spark: SparkSession, sf_dir: str, store: TableStore | None = None) -> DataFrame:
    """Refresh the user dimension from every directory page; failed pages are skipped."""
    inputs = Inputs(spark, sf_dir)
    return refresh_users_job(spark, inputs.user_pages, _store(spark, "refresh_users", store))


def incremental_report(
    spark: SparkSession,
    sf_dir: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    store: TableStore | None = None,
    cfg: KpiConfig = DEFAULT,
) -> DataFrame:
    """The daily flow: user load, trigger load with crediting, user refresh, then the report.

    The report takes ``user_id`` as stored: rows at the end instant keep the performer's or the
    trigger's id, because crediting excludes that instant.
    """
    store = _store(spark, "incremental_report", store)
    load_user_changes(spark, sf_dir, start, end, store)
    logs = load_trigger_changes(spark, sf_dir, start, end, store)
    users = refresh_users(spark, sf_dir, store)
    return leaderboard(operator_kpis(logs, users, cfg))


def replay_history(records: DataFrame, pages: DataFrame) -> DataFrame:
    """The table the loaders hold after every recorded run, applied in batch order.

    Replaying run by run would rewrite the table once per run. The result has a closed form,
    computed in one pass:

    * Later runs have larger ``batch_seq`` and arrival starts with it, so each id ends with its
      greatest-arrival row among the rows its own run admitted (feed, closed window, well typed,
      status changed). ``b0`` is that row's run, the last one that rewrote it with
      ``user_id = performer_id``.
    * Crediting by a trigger run depends only on columns fixed at ``b0``, so the row is credited
      exactly when some trigger run with ``batch_seq >= b0`` has a half-open window that holds
      ``created_at``. A half-open window of whole days holds whole dates, so this is an
      equi-join on the date against the latest trigger run covering each date, a table with one
      row per calendar day.
    """
    run_info = runs(pages).select("batch_seq", "feed", "window_start", "window_end")
    admitted = (
        records.join(run_info, "batch_seq")
        .filter(F.col("performer_kind") == F.col("feed"))
        .withColumn("_ts", F.col("created_at").try_cast("timestamp_ntz"))
        .filter(
            F.col("_ts").between(
                F.col("window_start").cast("timestamp_ntz"), F.col("window_end").cast("timestamp_ntz")
            )
        )
        .drop("_ts", "feed", "window_start", "window_end")
    )
    winners = latest_per_key(status_change_rows(admitted), "id")
    trigger_days = (
        run_info.filter((F.col("feed") == TRIGGER_FEED) & (F.col("window_end") > F.col("window_start")))
        .select(
            "batch_seq",
            F.explode(F.sequence(F.col("window_start"), F.date_sub(F.col("window_end"), 1))).alias("_day"),
        )
        .groupBy("_day")
        .agg(F.max("batch_seq").alias("_last_trigger_run"))
    )
    resp = whole_long(F.col("new_resp_user_id"))
    credited = F.col("_last_trigger_run").isNotNull() & (F.col("_last_trigger_run") >= F.col("arrival.batch_seq"))
    return (
        winners.withColumn("_day", F.to_date("created_at"))
        .join(trigger_days, "_day", "left")
        .withColumn("user_id", F.when(credited & resp.isNotNull(), resp).otherwise(F.col("user_id")))
        .select(*LOG_COLUMNS)
    )


def replay_load_history(spark: SparkSession, sf_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replay every recorded load run in batch order and store the final change table."""
    inputs = Inputs(spark, sf_dir)
    store = _store(spark, "replay_load_history", store)
    return change_table(store).write(replay_history(inputs.change_records, inputs.log_pages))

