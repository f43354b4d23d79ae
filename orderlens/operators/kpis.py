"""The ten operator metrics, computed in one aggregation.

Every metric counts status changes (rows), not distinct orders, and a null status matches no
test. The grouping aggregates partially on the map side, so a hot operator costs one partial
row per task before the shuffle. Ratios are derived from the totals afterwards, and the user
dimension is joined after aggregating (one row per user id on both sides), which keeps the join
small; adaptive execution broadcasts the smaller side when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, KpiConfig
from orderlens.functions.nested import has_category
from orderlens.functions.numbers import ratio_half_up, to_major_units, whole_minutes
from orderlens.schemas import REPORT_COLUMNS


def is_taken(cfg: KpiConfig = DEFAULT) -> Column:
    """A move from the waiting queue to a known status outside it."""
    q = list(cfg.queue_statuses)
    old, new = F.col("old_status_id"), F.col("new_status_id")
    return F.coalesce(old.isin(q) & new.isNotNull() & ~new.isin(q), F.lit(False))


def is_approved(cfg: KpiConfig = DEFAULT) -> Column:
    """The one move that counts as an approval (4 -> 3 by default)."""
    return F.coalesce(
        (F.col("old_status_id") == cfg.approval_from) & (F.col("new_status_id") == cfg.approval_to), F.lit(False)
    )


def moves_into(status: int) -> Column:
    return F.coalesce(F.col("new_status_id") == status, F.lit(False))


def is_cross_sell(cfg: KpiConfig = DEFAULT) -> Column:
    return has_category(F.col("new_category_ids"), cfg.cross_category) | has_category(
        F.col("old_category_ids"), cfg.cross_category
    )


def kpi_totals(logs: DataFrame, group_cols: list, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Additive totals per group; :func:`kpi_ratios` turns them into the report's metrics."""
    approved = is_approved(cfg)
    return logs.groupBy(*group_cols).agg(
        F.count_if(is_taken(cfg)).alias("orders_taken"),
        F.count_if(approved).alias("approved"),
        F.count_if(moves_into(cfg.rejected_status)).alias("rejected"),
        F.count_if(moves_into(cfg.trash_status)).alias("trash"),
        F.count_if(is_cross_sell(cfg)).alias("cross_sells"),
        # Non-approvals add 0, so the sum is null only when every row is an approval without a total.
        F.sum(F.when(approved, F.col("cart_total")).otherwise(F.lit(0).cast("decimal(18,2)"))).alias(
            "approved_minor"
        ),
        F.count_if(moves_into(cfg.bought_status)).alias("bought"),
        F.count_if(moves_into(cfg.buyout_base_status)).alias("buyout_base"),
        F.sum("duration").alias("talk_seconds"),
        *(
            [F.min_by("cart_total", F.struct("created_at", "id")).alias("first_total")]
            if cfg.avg_check_mode == "single_row"
            else []
        ),
    )


def kpi_ratios(totals: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Rates and money from the totals: exact quotients rounded half up, 0 for a zero divisor."""
    return (
        totals.withColumn("approval_pct", ratio_half_up(F.col("approved"), F.col("orders_taken"), 100))
        .withColumn("approved_sum", to_major_units(F.col("approved_minor"), cfg.minor_units))
        .withColumn(
            "avg_check",
            ratio_half_up(
                F.col("first_total" if cfg.avg_check_mode == "single_row" else "approved_minor"),
                F.col("approved") * F.lit(cfg.minor_units),
            ),
        )
        .withColumn("buyout_pct", ratio_half_up(F.col("bought"), F.col("buyout_base"), 100))
        .withColumn("talk_minutes", whole_minutes(F.col("talk_seconds")))
    )


def attach_users(df: DataFrame, users: DataFrame, on: str = "user_id") -> DataFrame:
    """Left join to the user dimension; unknown ids keep their row with null names and role."""
    dim = users.select(
        F.col("id").alias("_uid"), F.col("first_name"), F.col("last_name"), F.col("role_name")
    )
    return df.join(dim, df[on] == dim["_uid"], "left").drop("_uid")


def operator_kpis(logs: DataFrame, users: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """The per-operator report: one row per ``user_id`` (null is one group), 14 columns."""
    totals = kpi_ratios(kpi_totals(logs, ["user_id"], cfg), cfg)
    return attach_users(totals, users).select(*REPORT_COLUMNS)


def leaderboard(report: DataFrame) -> DataFrame:
    """Most orders taken first; ties by ascending user id."""
    return report.orderBy(F.col("orders_taken").desc(), F.col("user_id").asc_nulls_first())
