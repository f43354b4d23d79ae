"""What became of orders and rates: survival, fair comparisons, lasting shifts, common paths and holes in the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT
from orderlens.functions.time import week_start
from orderlens.operators.figures import keep_figures
from orderlens.operators.kpis import is_approved, kpi_ratios, kpi_totals, moves_into
from orderlens.operators.patterns import frequent_subsequences
from orderlens.operators.sequences import next_value
from orderlens.operators.shifts import rate_periods
from orderlens.plans.inputs import Inputs
from orderlens.plans.order_lifecycle import first_takes, order_status_paths
from orderlens.plans.tables import user_history
from orderlens.schemas import REPORT_COLUMNS
from orderlens.sources.store import TableStore


def operator_kpis_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten metrics by the department each operator belonged to when the change was made.

    A change belongs to the latest version of its operator that had begun by then, or to the first one. Departments
    that differ in case or outer white space are one.
    """
    later = Window.partitionBy("id").orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    versions = user_history(spark, sf_dir).select(
        F.col("id").alias("who"),
        F.lower(F.regexp_replace("role_name", r"(?U)^\s+|\s+$", "")).alias("department"),
        (F.col("version") == 1).alias("is_first"),
        F.when(F.col("version") > 1, F.col("valid_from")).alias("begins"),
        F.min("valid_from").over(later).alias("ends"),
    )
    then = F.coalesce(
        (F.col("is_first") | (F.col("created_at") >= F.col("begins"))) & (F.col("ends").isNull() | (F.col("created_at") < F.col("ends"))),
        F.col("is_first"),
    )
    dated = Inputs(spark, sf_dir).credited().join(versions, (F.col("user_id") == F.col("who")) & then, "left")
    metrics = [name for name in REPORT_COLUMNS if name not in ("role_name", "user_id", "first_name", "last_name")]
    return kpi_ratios(kpi_totals(dated, ["department", "user_id"])).select("department", "user_id", *metrics)


def kpi_delta_table(spark: SparkSession, sf_dir: str, store: TableStore | None = None) -> DataFrame:
    """Daily operator figures kept current run by run, with the last run that changed each row."""
    store = store if store is not None else TableStore.for_session(spark).workspace("kpi_delta_table")
    return keep_figures(spark, Inputs(spark, sf_dir).change_records, store)


def approval_survival_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shares of orders still open and approved by hours since they were taken; open orders count as long as they
    were watched."""
    logs = Inputs(spark, sf_dir).credited_once()
    takes = first_takes(logs)
    lost = moves_into(DEFAULT.rejected_status) | moves_into(DEFAULT.trash_status)
    ends = logs.filter(is_approved() | lost).select("order_id", F.struct("created_at", "id", is_approved().alias("approved")).alias("end"))
    first_end = (
        ends.join(takes, "order_id")
        .filter(F.struct("end.created_at", "end.id") >= F.struct("taken_at", "take_id"))
        .groupBy("order_id").agg(F.min("end").alias("end"))
    )
    newest = logs.agg(F.max("created_at").cast("string")).first()[0]
    until = F.coalesce("end.created_at", F.lit(newest).cast("timestamp_ntz"))
    watched = takes.join(first_end, "order_id", "left").withColumn("hours", F.timestamp_diff("HOUR", F.col("taken_at"), until))
    # One row per number of hours, so the windows below stay small however many orders there are.
    by_hours = watched.groupBy("hours").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("end.approved").alias("approved"), F.count_if(~F.col("end.approved")).alias("lost"))
    onward = Window.orderBy("hours").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    ended = by_hours.withColumn("at_risk", F.sum("orders").over(onward)).filter(F.col("approved") + F.col("lost") > 0)
    shares = ended.withColumn("open_share", F.product(1 - (F.col("approved") + F.col("lost")) / F.col("at_risk")).over(so_far))
    open_before = F.lag("open_share", 1, 1.0).over(Window.orderBy("hours"))
    won = shares.withColumn("won", F.col("approved") / F.col("at_risk") * open_before)
    return won.select("hours", "at_risk", "approved", "lost", "open_share", F.sum("won").over(so_far).alias("approved_share"))


def approvals_vs_expected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approvals of each operator against the usual share among orders taken from the same queue status that week."""
    logs = Inputs(spark, sf_dir).credited_once()
    takes = first_takes(logs)
    approvals = logs.filter(is_approved()).select("order_id", "created_at")
    approved = approvals.join(takes, "order_id").filter(F.col("created_at") >= F.col("taken_at")).select("order_id").distinct()
    orders = takes.join(approved.withColumn("approved", F.lit(1)), "order_id", "left").select(
        "taken_by", "taken_from", week_start(F.col("taken_at")).alias("week"), F.coalesce("approved", F.lit(0)).alias("approved"))
    # Counted by operator first, so the window over all operators is small.
    alike = Window.partitionBy("taken_from", "week")
    counts = orders.groupBy("taken_by", "taken_from", "week").agg(F.count(F.lit(1)).alias("orders"), F.sum("approved").alias("approved_orders"))
    chance = F.sum("approved_orders").over(alike) / F.sum("orders").over(alike)
    return counts.withColumn("expected", F.col("orders") * chance).groupBy("taken_by").agg(
        F.sum("orders").alias("orders"),
        F.sum("approved_orders").alias("approved_orders"),
        F.sum("expected").alias("expected_approved"),
    ).withColumn("ratio", F.when(F.col("expected_approved") != 0, F.col("approved_orders") / F.col("expected_approved")))


def approval_rate_shifts(spark: SparkSession, sf_dir: str, least_gain: float = 10.0) -> DataFrame:
    """Periods between which an operator's share of approvals among moves out of "in progress" shifted for good."""
    moves = Inputs(spark, sf_dir).credited().filter(
        F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
        & (F.col("old_status_id") == DEFAULT.approval_from) & F.col("new_status_id").isNotNull())
    daily = moves.groupBy("user_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("trials"), F.count_if(is_approved()).alias("hits"))
    return rate_periods(daily, "user_id", least_gain).select(
        "user_id", "first_day", "last_day", F.col("trials").alias("moves"), F.col("hits").alias("approved"),
        (F.col("hits") / F.col("trials")).alias("approval_share"))


def frequent_status_paths(spark: SparkSession, sf_dir: str, least_percent: int = 5) -> DataFrame:
    """Status sequences that at least ``least_percent`` of all orders went through, and how many of these were paid."""
    items = F.array_compact(F.concat(F.array("start_status"), "path"))
    like = order_status_paths(spark, sf_dir).groupBy(items.alias("items")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "marked", F.when(F.array_contains("items", DEFAULT.paid_status), F.col("n")).otherwise(0))
    like = like.checkpoint()
    total = like.agg(F.sum("n")).first()[0] or 0
    least = max(1, -(-total * least_percent // 100))
    return frequent_subsequences(like, least).select(
        "pattern", F.col("n").alias("orders"), (F.col("n") / F.lit(total)).alias("share"),
        F.col("marked").cast("bigint").alias("paid_orders"), (F.col("marked") / F.col("n")).alias("paid_share"))


def order_history_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places where an order's next change starts from another status than its last change left."""
    rows = Inputs(spark, sf_dir).store_once.filter(F.col("order_id").isNotNull())
    follower = F.struct("id", "created_at", "old_status_id")
    pairs = next_value(rows.withColumn("itself", follower), "order_id", ["created_at", "id"], "itself", "next")
    return pairs.filter(F.col("new_status_id") != F.col("next.old_status_id")).select(
        "order_id",
        F.col("id").alias("last_id"),
        F.col("next.id").alias("next_id"),
        F.col("created_at").alias("gap_start"),
        F.col("next.created_at").alias("gap_end"),
        F.col("new_status_id").alias("left_status"),
        F.col("next.old_status_id").alias("found_status"),
    )
