"""Jobs that expose the base tables: flat records, set-aside rows, the keyed store, credit,
the user directory and the fetch ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.day_loads import change_table
from orderlens.operators.sequences import number_in_time_order
from orderlens.operators.users import build_users, user_history as build_user_history
from orderlens.plans.inputs import Inputs
from orderlens.sources import change_log, directory, log_pages
from orderlens.sources.store import TableStore


def flatten_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every delivered change record as one flat typed row that keeps its arrival."""
    return change_log.flatten_changes(Inputs(spark, sf_dir).change_records)


def scan_change_log(spark: SparkSession, sf_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every change record in the saved raw log answers; unusable answers are stored with their reason."""
    store = store if store is not None else TableStore.for_session(spark).workspace("scan_change_log")
    answers = Inputs(spark, sf_dir).log_answers
    store.write("failed_log_answers", log_pages.failed_log_pages(answers.withColumn("request", F.lit("page"))))
    return change_log.scan_log_answers(answers)


def quarantine_bad_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order updates set aside because an id or status is not a number."""
    return change_log.quarantine_bad_rows(Inputs(spark, sf_dir).change_records)


def status_change_store(spark: SparkSession, sf_dir: str, store: TableStore | None = None) -> DataFrame:
    """One current row per log id for all order status changes, written as a new table version."""
    store = store if store is not None else TableStore.for_session(spark).workspace("status_change_store")
    return change_table(store).write(Inputs(spark, sf_dir).store())


def credit_responsible(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The keyed store with each change credited to its responsible user, else its performer."""
    return Inputs(spark, sf_dir).credited()


def chronological_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored status changes in time order (then id as text), numbered from 1."""
    ordered = Inputs(spark, sf_dir).store().select(
        "id", "created_at", "performer_kind", "performer_id", "order_id", "old_status_id", "new_status_id"
    )
    return number_in_time_order(ordered, "created_at", "id", "seq")


def scan_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every user record on a usable directory page, as delivered, with its arrival."""
    return Inputs(spark, sf_dir).scanned_users()


def failed_user_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Directory answers that cannot be used, and why."""
    return directory.failed_user_pages(Inputs(spark, sf_dir).user_pages)


def capped_user_roster(spark: SparkSession, sf_dir: str, max_pages: int = 1) -> DataFrame:
    """The user dimension from only the first page of each refresh; later pages are ignored."""
    return build_users(Inputs(spark, sf_dir).scanned_users(), max_pages=max_pages)


def user_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each user's versions of names, role and ban state across refreshes."""
    return build_user_history(Inputs(spark, sf_dir).scanned_users())


def users_listed_twice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users that one refresh delivered more than once, with the pages they appeared on."""
    return (
        Inputs(spark, sf_dir)
        .scanned_users()
        .groupBy("batch_seq", "id")
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_set("page_number")).alias("pages"))
        .filter(F.col("copies") >= 2)
    )


def failed_log_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log page answers that cannot be used, and why."""
    return log_pages.failed_log_pages(Inputs(spark, sf_dir).log_pages)


def page_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages of each load run that never delivered records."""
    return log_pages.page_coverage(Inputs(spark, sf_dir).log_pages)
