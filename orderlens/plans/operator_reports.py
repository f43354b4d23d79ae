"""Operator performance reports over the keyed change table.

All reports start from the credited store (one row per log id). Aggregations are partially
aggregated per task before the shuffle, so the hot operator (a tenth or more of all rows) costs
one partial row per task. Per-operator windows run on pre-aggregated rows (one per operator
and day or week), never on raw changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, TRIGGER_FEED, USER_FEED
from orderlens.functions.ids import whole_long
from orderlens.functions.nested import has_category
from orderlens.functions.numbers import ratio_half_up, to_major_units
from orderlens.functions.time import week_start
from orderlens.operators import quantiles as q
from orderlens.operators.graph import linked_members
from orderlens.operators.kpis import attach_users, is_approved, is_taken, kpi_ratios, kpi_totals
from orderlens.operators.kpis import operator_kpis as kpi_report
from orderlens.operators.change_store import status_change_store
from orderlens.operators.credit import credit_responsible
from orderlens.operators.sessions import sessions
from orderlens.operators.sketches import keep_sketches, orders_in_ranges, sketch_table
from orderlens.plans.inputs import Inputs
from orderlens.schemas import REPORT_COLUMNS
from orderlens.sources.store import TableStore


ADDITIVE = ["orders_taken", "approved", "rejected", "trash", "cross_sells", "approved_minor", "bought", "buyout_base", "talk_seconds"]


def _metrics_of_sums() -> list:
    """The ten metrics in report order, after totals were summed once more."""
    counts = {"orders_taken", "approved", "rejected", "trash", "cross_sells"}
    order = ["orders_taken", "approved", "approval_pct", "rejected", "trash", "cross_sells", "approved_sum", "avg_check",
             "buyout_pct", "talk_minutes"]
    return [F.col(c).cast("bigint").alias(c) if c in counts else F.col(c) for c in order]


def operator_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten metrics per credited operator over all stored changes, with names and department."""
    inputs = Inputs(spark, sf_dir)
    return kpi_report(inputs.credited(), inputs.users())


def daily_operator_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The operator metrics per calendar day of the change."""
    inputs = Inputs(spark, sf_dir)
    logs = inputs.credited().withColumn("day", F.to_date("created_at"))
    report = attach_users(kpi_ratios(kpi_totals(logs, ["day", "user_id"])), inputs.users())
    return report.select("day", *REPORT_COLUMNS)


def weekly_department_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Department totals per week, rates recomputed from the totals.

    Totals are first taken per (week, user), joined to the users there (one row per pair), then
    rolled up to (week, role); the sums are additive, so the result equals aggregating the raw
    rows by role.
    """
    inputs = Inputs(spark, sf_dir)
    logs = inputs.credited().withColumn("week_start", week_start(F.col("created_at")))
    per_user = attach_users(kpi_totals(logs, ["week_start", "user_id"]), inputs.users())
    rolled = per_user.groupBy("week_start", "role_name").agg(
        F.count("user_id").alias("operators"), *[F.sum(c).alias(c) for c in ADDITIVE]
    )
    return kpi_ratios(rolled).select("week_start", "role_name", "operators", *_metrics_of_sums())


def kpi_subtotals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The metrics of every operator and week with subtotals per department, per week and overall.

    ``level`` says what a row sums up: 'operator', 'department', 'week' or 'all'. It tells a subtotal
    from the row of changes without an operator, a department or a time, where the same columns are null.
    All levels come from one aggregation of the changes, to one row per week and operator.
    """
    inputs = Inputs(spark, sf_dir)
    logs = inputs.credited().withColumn("week_start", week_start(F.col("created_at")))
    per_user = attach_users(kpi_totals(logs, ["week_start", "user_id"]), inputs.users())
    level = F.element_at(
        F.create_map(*(F.lit(x) for x in (0, "operator", 1, "department", 3, "week", 7, "all"))), F.grouping_id().cast("int")
    )
    rolled = per_user.rollup("week_start", "role_name", "user_id").agg(level.alias("level"), *[F.sum(c).alias(c) for c in ADDITIVE])
    return kpi_ratios(rolled).select("level", "week_start", "role_name", "user_id", *_metrics_of_sums())


def top_operators_by_department(spark: SparkSession, sf_dir: str, top: int = 10) -> DataFrame:
    """The best operators of each department by approvals (then orders taken, then id)."""
    report = operator_kpis(spark, sf_dir).filter(F.col("user_id").isNotNull())
    w = Window.partitionBy("role_name").orderBy(
        F.col("approved").desc(), F.col("orders_taken").desc(), F.col("user_id").asc()
    )
    return (
        report.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("role_name", "rank", "user_id", "first_name", "last_name", "approved", "orders_taken", "approval_pct")
    )


def rolling_7day_approval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each operator's approval rate over the trailing seven days, for every day they worked."""
    logs = Inputs(spark, sf_dir).credited().filter(F.col("user_id").isNotNull())
    daily = logs.groupBy("user_id", F.to_date("created_at").alias("day")).agg(
        F.count_if(is_taken()).alias("taken"), F.count_if(is_approved()).alias("approved")
    )
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("user_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "user_id",
        "day",
        F.sum("taken").over(w).cast("bigint").alias("taken_7d"),
        F.sum("approved").over(w).cast("bigint").alias("approved_7d"),
    ).withColumn("approval_pct_7d", ratio_half_up(F.col("approved_7d"), F.col("taken_7d"), 100))


def revenue_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approved revenue per day with the number of approvals and the average check."""
    approvals = Inputs(spark, sf_dir).store().filter(is_approved())
    daily = approvals.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("approvals"),
        F.coalesce(F.sum("cart_total"), F.lit(0).cast("decimal(28,2)")).alias("_minor"),
    )
    return daily.select(
        "day",
        "approvals",
        to_major_units(F.col("_minor")).alias("approved_sum"),
        ratio_half_up(F.col("_minor"), F.col("approvals") * 100).alias("avg_check"),
    )


def weekly_rank_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each operator's weekly rank by orders taken and how it moved against the week before."""
    logs = Inputs(spark, sf_dir).credited().filter(F.col("user_id").isNotNull())
    weekly = logs.groupBy(week_start(F.col("created_at")).alias("week_start"), "user_id").agg(
        F.count_if(is_taken()).alias("orders_taken")
    )
    ranked = weekly.withColumn(
        "rank", F.rank().over(Window.partitionBy("week_start").orderBy(F.col("orders_taken").desc())).cast("int")
    )
    prev = ranked.select(
        F.date_add("week_start", 7).alias("week_start"), "user_id", F.col("rank").alias("prev_rank")
    )
    return ranked.join(prev, ["week_start", "user_id"], "left").select(
        "week_start",
        "user_id",
        "orders_taken",
        "rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"),
    )


def _calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (
        Inputs(spark, sf_dir)
        .credited()
        .filter(F.col("user_id").isNotNull() & F.col("duration").isNotNull())
        .select("user_id", "duration")
    )


def talk_time_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact median and 90th percentile of call length per operator."""
    counts = q.with_running_counts(q.value_counts(_calls(spark, sf_dir), ["user_id"], "duration"), ["user_id"], "duration")
    return counts.groupBy("user_id").agg(
        F.first("_n").cast("bigint").alias("calls"),
        q.value_at_rank("duration", q.lower_quantile_rank(1, 2)).alias("p50"),
        q.value_at_rank("duration", q.lower_quantile_rank(9, 10)).alias("p90"),
        F.max("duration").alias("max_seconds"),
    )


def approx_talk_time_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 90th percentile per operator (rank error about 1/accuracy).

    The sketch per operator holds on the order of ``accuracy`` entries whatever the number of
    calls, so memory grows with the number of operators, not with the log; 1,000 keeps the rank
    error near 0.001, well inside 0.01.
    """
    calls = _calls(spark, sf_dir)
    pct = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return calls.groupBy("user_id").agg(F.count(F.lit(1)).alias("calls"), pct.alias("_p")).select(
        "user_id", "calls", F.col("_p")[0].cast("bigint").alias("p50"), F.col("_p")[1].cast("bigint").alias("p90")
    )


def distinct_orders_per_operator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Different orders each operator worked on and approved, beside the count of changes.

    Rows are first reduced to (user, order) pairs, so distinct counting never needs a set of
    a hot operator's orders in one task.
    """
    logs = Inputs(spark, sf_dir).credited()
    pairs = logs.groupBy("user_id", "order_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(is_approved().cast("int")).alias("_appr")
    )
    has_order = F.col("order_id").isNotNull()
    return pairs.groupBy("user_id").agg(
        F.count_if(has_order).alias("orders"),
        F.count_if(has_order & (F.col("_appr") == 1)).alias("approved_orders"),
        F.sum("_rows").cast("bigint").alias("changes"),
    )


def approx_distinct_orders_per_operator(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders per operator with HyperLogLog++ (relative error about ``rsd``)."""
    logs = Inputs(spark, sf_dir).credited()
    return logs.groupBy("user_id").agg(
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("orders_estimate"),
        F.count(F.lit(1)).alias("changes"),
    )


def distinct_orders_any_range(
    spark: SparkSession, sf_dir: str, ranges: DataFrame | None = None, store: TableStore | None = None
) -> DataFrame:
    """About how many different orders each operator worked on and approved in any ranges of days.

    ``ranges`` holds (first_day, last_day); without it, every calendar month and the whole log are
    answered. The changes are read once, to store a sketch for each day and operator; ranges are
    answered from these alone.
    """
    store = store if store is not None else TableStore.for_session(spark).workspace("order_sketches")
    sketches = keep_sketches(sketch_table(store), Inputs(spark, sf_dir).credited())
    if ranges is None:
        months = sketches.select(F.trunc("work_day", "month").alias("first_day"), F.last_day("work_day").alias("last_day")).distinct()
        ranges = months.unionByName(sketches.agg(F.min("work_day").alias("first_day"), F.max("work_day").alias("last_day")))
    return orders_in_ranges(sketches, ranges)


def _user_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    store = Inputs(spark, sf_dir).store()
    return store.filter((F.col("performer_kind") == USER_FEED) & F.col("performer_id").isNotNull())


def operator_shift_span(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per operator and day: first and last change, number of changes, minutes between."""
    rows = _user_rows(spark, sf_dir)
    return rows.groupBy("performer_id", F.to_date("created_at").alias("day")).agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"), F.count(F.lit(1)).alias("changes")
    ).withColumn("span_minutes", F.timestamp_diff("MINUTE", F.col("first_at"), F.col("last_at")))


def operator_sessions(spark: SparkSession, sf_dir: str, idle_minutes: int = 30) -> DataFrame:
    """Work sessions of each operator: bursts of changes separated by more than ``idle_minutes``."""
    rows = _user_rows(spark, sf_dir).filter(F.col("created_at").isNotNull())
    out = sessions(rows, "performer_id", "created_at", idle_minutes * 60, sum_col="duration")
    return out.select(
        "performer_id",
        F.col("session_start").cast("timestamp_ntz").alias("session_start"),
        F.col("session_end").cast("timestamp_ntz").alias("session_end"),
        "changes",
        F.col("duration").alias("talk_seconds"),
    )


def talk_time_anomalies(spark: SparkSession, sf_dir: str, threshold: float = 3.0) -> DataFrame:
    """Operator days whose total talk time is at least ``threshold`` deviations from the usual day."""
    rows = _user_rows(spark, sf_dir).filter(F.col("duration").isNotNull())
    daily = rows.groupBy("performer_id", F.to_date("created_at").alias("day")).agg(
        F.sum("duration").alias("talk_seconds")
    )
    w = Window.partitionBy("performer_id")
    stats = daily.withColumn("mean", F.avg("talk_seconds").over(w)).withColumn(
        "sd", F.stddev_pop("talk_seconds").over(w)
    )
    return stats.filter(
        (F.col("sd") > 0) & (F.abs(F.col("talk_seconds") - F.col("mean")) >= F.lit(threshold) * F.col("sd"))
    ).select("performer_id", "day", "talk_seconds", "mean", "sd", ((F.col("talk_seconds") - F.col("mean")) / F.col("sd")).alias("z"))


def reassignment_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Who did the work versus who got the credit, per pair, where the two differ."""
    logs = Inputs(spark, sf_dir).credited().filter(~F.col("user_id").eqNullSafe(F.col("performer_id")))
    return logs.groupBy("performer_kind", "performer_id", "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_approved()).alias("approvals")
    )


def trigger_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which status moves each automation trigger performs and how often."""
    rows = Inputs(spark, sf_dir).store().filter(F.col("performer_kind") == TRIGGER_FEED)
    return rows.groupBy("performer_id", "old_status_id", "new_status_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("order_id").alias("orders")
    )


def cart_value_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cart value added or removed during status changes, per credited operator.

    The old cart's total rides along with the winning delivery when the store is built, so no
    join back to the raw records is needed.
    """
    records = Inputs(spark, sf_dir).change_records
    store = status_change_store(records, {"old_cart_total": F.col("old.cart.total").cast("decimal(18,2)")})
    logs = credit_responsible(store).withColumn("_delta", F.col("cart_total") - F.col("old_cart_total"))
    zero = F.lit(0).cast("decimal(28,2)")
    totals = logs.groupBy("user_id").agg(
        F.count_if(F.col("_delta") > 0).alias("changes_up"),
        F.count_if(F.col("_delta") < 0).alias("changes_down"),
        F.coalesce(F.sum(F.when(F.col("_delta") > 0, F.col("_delta"))), zero).alias("_up"),
        F.coalesce(F.sum(F.when(F.col("_delta") < 0, F.col("_delta"))), zero).alias("_down"),
    )
    return totals.select(
        "user_id",
        "changes_up",
        "changes_down",
        to_major_units(F.col("_up")).alias("added"),
        to_major_units(F.col("_down")).alias("removed"),
    )


def cross_sell_additions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often an approval adds a cross-sell product that the old cart did not hold."""
    cat = DEFAULT.cross_category
    rows = Inputs(spark, sf_dir).credited().filter(is_approved())
    added = has_category(F.col("new_category_ids"), cat) & ~has_category(F.col("old_category_ids"), cat)
    return (
        rows.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("approvals"), F.count_if(added).alias("with_added_cross"))
        .withColumn("added_pct", ratio_half_up(F.col("with_added_cross"), F.col("approvals"), 100))
    )


def hourly_load_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Changes, approvals and active operators by weekday (1 = Monday) and hour."""
    store = Inputs(spark, sf_dir).store().filter(F.col("created_at").isNotNull())
    person = F.when(F.col("performer_kind") == USER_FEED, F.col("performer_id"))
    return store.groupBy(
        (F.weekday("created_at") + 1).cast("int").alias("weekday"), F.hour("created_at").cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(is_approved()).alias("approvals"),
        F.countDistinct(person).alias("operators"),
    )


def handoff_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of operators linked by working the same orders (connected components)."""
    rows = _user_rows(spark, sf_dir).select("performer_id", "order_id")
    return linked_members(rows, "performer_id", "order_id")


def _users_with_ids(inputs: Inputs) -> DataFrame:
    return inputs.users().select("id", "first_name", "last_name")


def nameless_credit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credited ids missing from the user dimension; the report shows them without a name."""
    inputs = Inputs(spark, sf_dir)
    logs = inputs.credited().filter(F.col("user_id").isNotNull())
    per_user = logs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("performer_kind") == TRIGGER_FEED).alias("trigger_rows"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    known = inputs.users().select(F.col("id").alias("user_id"))
    return per_user.join(known, "user_id", "left_anti")


def trigger_id_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Automation triggers whose id equals a person's id in the user dimension."""
    inputs = Inputs(spark, sf_dir)
    rows = inputs.credited().filter(F.col("performer_kind") == TRIGGER_FEED)
    per_trigger = rows.groupBy(F.col("performer_id").alias("trigger_id")).agg(
        F.count(F.lit(1)).alias("trigger_rows"),
        F.count_if(F.col("user_id") == F.col("performer_id")).alias("still_credited"),
    )
    users = _users_with_ids(inputs).withColumnRenamed("id", "trigger_id")
    return per_trigger.join(users, "trigger_id").select(
        "trigger_id", "trigger_rows", "still_credited", "first_name", "last_name"
    )


def banned_users_with_credit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users banned in the directory who still get credit for stored changes.

    A user is banned when their latest directory row says so; ``banned_since`` is the earliest
    fetch time of their rows in the first run from which every one of their rows is banned.
    """
    inputs = Inputs(spark, sf_dir)
    scanned = inputs.scanned_users().withColumn("uid", whole_long(F.col("id"))).filter(F.col("uid").isNotNull())
    latest = scanned.groupBy("uid").agg(
        F.max_by("banned", F.struct("batch_seq", "page_number", "pos")).alias("is_banned")
    )
    per_run = scanned.groupBy("uid", "batch_seq").agg(
        F.min(F.col("banned").cast("int")).alias("all_banned"), F.min("fetched_at").alias("first_fetch")
    )
    last_unbanned = per_run.groupBy("uid").agg(
        F.max(F.when(F.col("all_banned") == 0, F.col("batch_seq"))).alias("_last_ok")
    )
    since = (
        per_run.join(last_unbanned, "uid")
        .filter(F.col("_last_ok").isNull() | (F.col("batch_seq") > F.col("_last_ok")))
        .groupBy("uid")
        .agg(F.min_by("first_fetch", F.col("batch_seq")).alias("banned_since"))
    )
    credited = inputs.credited().filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("credited_rows")
    )
    dim = inputs.users().select(F.col("id").alias("user_id"), F.lit(True).alias("in_dimension"))
    banned = latest.filter("is_banned").join(since, "uid", "left").withColumnRenamed("uid", "user_id")
    return (
        banned.join(credited, "user_id")
        .join(dim, "user_id", "left")
        .select(
            "user_id",
            F.col("banned_since").cast("timestamp_ntz").alias("banned_since"),
            "credited_rows",
            F.coalesce("in_dimension", F.lit(False)).alias("in_dimension"),
        )
    )

