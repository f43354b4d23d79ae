"""How orders move through the desk's statuses: paths, stays, funnel, cohorts and outlooks.

Per-order sequence facts (previous responsible user, next change, an earlier take) come from
:mod:`orderlens.operators.sequences`, which partitions by (order, hour) and carries facts
between hours, so even an order with a huge history is split across tasks. Everything that
crosses orders is a partially aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT
from orderlens.functions.ids import whole_long
from orderlens.functions.numbers import floor_div, ratio_half_up
from orderlens.functions.time import week_start
from orderlens.operators import quantiles as q
from orderlens.operators.kpis import is_approved, is_taken, moves_into
from orderlens.operators.markov import status_absorption as solve_status_absorption
from orderlens.operators.sequences import any_before, next_value, previous_non_null
from orderlens.plans.inputs import Inputs
from orderlens.sources.store import TableStore
from orderlens.sources.change_log import flatten_changes


def _orders(spark: SparkSession, sf_dir: str, once: bool = False) -> DataFrame:
    """Store rows with an order id; ``once`` checkpoints the store for jobs with several branches."""
    inputs = Inputs(spark, sf_dir)
    logs = inputs.store_once if once else inputs.store()
    return logs.filter(F.col("order_id").isNotNull())


def _seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def _hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3.6e9)


def responsible_handoffs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every change of an order's responsible user: from whom, to whom and when."""
    rows = _orders(spark, sf_dir, once=True).withColumn("resp", whole_long(F.col("new_resp_user_id")))
    with_prev = previous_non_null(rows, "order_id", ["created_at", "id"], "resp", "from_user")
    return with_prev.filter(
        F.col("resp").isNotNull() & F.col("from_user").isNotNull() & (F.col("resp") != F.col("from_user"))
    ).select("order_id", "id", F.col("created_at").alias("changed_at"), "from_user", F.col("resp").alias("to_user"))


def taken_without_responsible(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders an operator took that never named a responsible user."""
    rows = _orders(spark, sf_dir)
    per_order = rows.groupBy("order_id").agg(
        F.count_if(is_taken()).alias("taken_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(whole_long(F.col("new_resp_user_id")).isNotNull()).alias("_named"),
        F.min(F.when(is_taken(), F.col("created_at"))).alias("first_taken_at"),
    )
    return per_order.filter((F.col("taken_rows") > 0) & (F.col("_named") == 0)).select(
        "order_id", "taken_rows", "rows", "first_taken_at"
    )


def status_transition_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each status moves to each other status, and the share of moves out of it."""
    store = Inputs(spark, sf_dir).store()
    pairs = store.groupBy("old_status_id", "new_status_id").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("order_id").alias("orders")
    )
    out_of = Window.partitionBy("old_status_id")
    return pairs.withColumn("share", F.col("changes") / F.sum("changes").over(out_of))


def _current(rows: DataFrame) -> DataFrame:
    last = F.max(
        F.struct(
            F.col("created_at"),
            F.col("id"),
            F.col("new_status_id"),
            F.col("new_status_name"),
            whole_long(F.col("new_resp_user_id")).alias("resp"),
        )
    )
    return rows.groupBy("order_id").agg(
        last.alias("_last"), F.count(F.lit(1)).alias("changes"), F.min("created_at").alias("first_change_at")
    ).select(
        "order_id",
        F.col("_last.new_status_id").alias("status_id"),
        F.col("_last.new_status_name").alias("status_name"),
        F.col("_last.created_at").alias("last_change_at"),
        F.col("_last.resp").alias("responsible_user_id"),
        "changes",
        "first_change_at",
    )


def order_current_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest known status of every order, who holds it and when it last changed."""
    return _current(_orders(spark, sf_dir))


def order_status_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sequence of statuses each order went through."""
    rows = _orders(spark, sf_dir)
    steps = F.sort_array(F.collect_list(F.struct("created_at", "id", "old_status_id", "new_status_id")))
    per_order = rows.groupBy("order_id").agg(steps.alias("_steps"))
    return per_order.select(
        "order_id",
        F.col("_steps")[0]["old_status_id"].alias("start_status"),
        F.transform("_steps", lambda s: s["new_status_id"]).alias("path"),
        F.size("_steps").cast("bigint").alias("changes"),
        F.col("_steps")[0]["created_at"].alias("first_at"),
        F.element_at("_steps", -1)["created_at"].alias("last_at"),
    )


def time_in_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long orders stay in each status before their next change."""
    rows = next_value(_orders(spark, sf_dir, once=True), "order_id", ["created_at", "id"], "created_at", "_next")
    stays = rows.filter(F.col("_next").isNotNull() & F.col("new_status_id").isNotNull()).withColumn(
        "_h", _hours_between(F.col("created_at"), F.col("_next"))
    )
    return stays.groupBy(F.col("new_status_id").alias("status_id")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.countDistinct("order_id").alias("orders"),
        F.avg("_h").alias("mean_hours"),
        F.max("_h").alias("max_hours"),
    )


FUNNEL_STAGES = [
    (1, "queued"),
    (2, "taken"),
    (3, "in_progress"),
    (4, "approved"),
    (5, "shipped"),
    (6, "paid"),
    (7, "returned"),
    (8, "refused"),
    (9, "spam"),
]


def order_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many orders reached each stage of the sales funnel; all nine stages always appear."""
    cfg = DEFAULT
    queue = list(cfg.queue_statuses)
    tests = [
        F.col("old_status_id").isin(queue) | F.col("new_status_id").isin(queue),
        is_taken(),
        moves_into(cfg.in_progress_status),
        is_approved(),
        moves_into(cfg.shipped_status),
        moves_into(cfg.paid_status),
        moves_into(cfg.returned_status),
        moves_into(cfg.rejected_status),
        moves_into(cfg.trash_status),
    ]
    per_order = _orders(spark, sf_dir).groupBy("order_id").agg(
        *[F.max(F.coalesce(t, F.lit(False)).cast("int")).alias(f"_s{i}") for i, t in enumerate(tests, 1)]
    )
    totals = per_order.agg(*[F.coalesce(F.sum(f"_s{i}"), F.lit(0)).cast("bigint").alias(f"_s{i}") for i in range(1, 10)])
    stages = F.array(
        *[
            F.struct(F.lit(no).alias("stage_no"), F.lit(name).alias("stage"), F.col(f"_s{no}").alias("orders"))
            for no, name in FUNNEL_STAGES
        ]
    )
    return totals.select(F.inline(stages)).select(F.col("stage_no").cast("int"), "stage", "orders")


def first_takes(credited: DataFrame) -> DataFrame:
    """Each order's first orders-taken change: when, its id, by whom and from which status."""
    taken = credited.filter(F.col("order_id").isNotNull() & is_taken())
    first = F.min(F.struct("created_at", "id", "user_id", "old_status_id")).alias("_t")
    return taken.groupBy("order_id").agg(first).select(
        "order_id",
        F.col("_t.created_at").alias("taken_at"),
        F.col("_t.id").alias("take_id"),
        F.col("_t.user_id").alias("taken_by"),
        F.col("_t.old_status_id").alias("taken_from"),
    )


def _takes(inputs: Inputs, credited: DataFrame) -> DataFrame:
    """Per order: when it first appeared (any order record) and its first orders-taken change."""
    flat = flatten_changes(inputs.change_records.filter(F.col("entity") == "Order"))
    starts = flat.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("created_at").alias("started_at"))
    return first_takes(credited).join(starts, "order_id", "left")


def first_response_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long each order waited from its first recorded change until an operator took it."""
    inputs = Inputs(spark, sf_dir)
    takes = _takes(inputs, inputs.credited())
    return takes.select(
        "order_id",
        "started_at",
        "taken_at",
        floor_div(_seconds_between(F.col("started_at"), F.col("taken_at")), 60).alias("wait_minutes"),
        "taken_by",
    )


def approval_cycle_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per operator, the exact median time from taking an order to approving it."""
    inputs = Inputs(spark, sf_dir)
    credited = inputs.credited_once()
    takes = _takes(inputs, credited).select("order_id", "taken_at", "taken_by")
    approvals = credited.filter(F.col("order_id").isNotNull() & is_approved()).select("order_id", "created_at", "id")
    first_approval = (
        approvals.join(takes, "order_id")
        .filter(F.col("created_at") >= F.col("taken_at"))
        .groupBy("order_id", "taken_at", "taken_by")
        .agg(F.min(F.struct("created_at", "id")).alias("_a"))
        .select("taken_by", F.timestamp_diff("MICROSECOND", F.col("taken_at"), F.col("_a.created_at")).alias("_us"))
    )
    counts = q.with_running_counts(q.value_counts(first_approval, ["taken_by"], "_us"), ["taken_by"], "_us")
    return counts.groupBy("taken_by").agg(
        F.first("_n").cast("bigint").alias("orders"),
        (q.exact_median("_us") / F.lit(3.6e9)).alias("median_hours"),
        (F.max("_us") / F.lit(3.6e9)).alias("max_hours"),
    )


def buyout_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Of the orders approved each week, how many were later paid for or returned."""
    cfg = DEFAULT
    per_order = _orders(spark, sf_dir).groupBy("order_id").agg(
        F.min(F.when(is_approved(), F.col("created_at"))).alias("_first_approval"),
        F.max(moves_into(cfg.paid_status).cast("int")).alias("_paid"),
        F.max(moves_into(cfg.returned_status).cast("int")).alias("_returned"),
    )
    cohorts = per_order.filter(F.col("_first_approval").isNotNull()).groupBy(
        week_start(F.col("_first_approval")).alias("week_start")
    ).agg(
        F.count(F.lit(1)).alias("approved_orders"),
        F.sum("_paid").cast("bigint").alias("paid_orders"),
        F.sum("_returned").cast("bigint").alias("returned_orders"),
    )
    return cohorts.withColumn("buyout_pct", ratio_half_up(F.col("paid_orders"), F.col("approved_orders"), 100))


def reopened_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders that went back to the waiting queue after an operator had taken them."""
    queue = list(DEFAULT.queue_statuses)
    rows = any_before(_orders(spark, sf_dir, once=True), "order_id", ["created_at", "id"], is_taken(), "_taken_before")
    reopen = rows.filter(F.col("new_status_id").isin(queue) & F.col("_taken_before"))
    return reopen.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reopens"), F.min("created_at").alias("first_reopen_at")
    )


def category_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Product categories in approved carts, by item count and by orders."""
    items = (
        Inputs(spark, sf_dir)
        .store()
        .filter(is_approved())
        .select("order_id", F.explode("new_category_ids").alias("category_id"))
    )
    per_cat = items.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("order_id").alias("orders")
    )
    return per_cat.withColumn("share", F.col("items") / F.sum("items").over(Window.partitionBy()))


def cross_sell_affinities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which product categories share approved carts, with the share and lift of each ordered pair.

    Carts with the same set of categories are counted first, so pairs are formed once per different set.
    """
    categories = F.array_sort(F.array_distinct(F.array_compact("new_category_ids")))
    sets = (
        Inputs(spark, sf_dir).store().filter(is_approved()).select(categories.alias("categories"))
        .filter(F.size("categories") > 0).groupBy("categories").agg(F.count(F.lit(1)).alias("n"))
    )
    sets = TableStore.for_session(spark).workspace("scratch").replace("carts", sets)
    all_carts = F.lit(sets.agg(F.sum("n")).first()[0]).cast("bigint")
    carts = sets.select(F.explode("categories").alias("category_id"), "n").groupBy("category_id").agg(F.sum("n").alias("carts"))
    partners = carts.select(F.col("category_id").alias("with_category_id"), F.col("carts").alias("with_carts"))
    pairs = (
        sets.select("n", "categories", F.posexplode("categories").alias("place", "first"))
        .select("n", "first", F.explode(F.expr("slice(categories, place + 2, size(categories))")).alias("second"))
        .groupBy("first", "second").agg(F.sum("n").alias("carts_together"))
        .select("carts_together", F.explode(F.array(F.array("first", "second"), F.array("second", "first"))).alias("pair"))
        .select(F.get("pair", F.lit(0)).alias("category_id"), F.get("pair", F.lit(1)).alias("with_category_id"), "carts_together")
    )
    return (
        pairs.join(carts, "category_id").join(partners, "with_category_id")
        .withColumn("share", F.col("carts_together") / F.col("carts"))
        .withColumn("lift", F.col("share") / (F.col("with_carts") / all_carts))
        .select("category_id", "with_category_id", "carts", "carts_together", "share", "lift")
    )


def approx_top_categories(spark: SparkSession, sf_dir: str, top: int = 10) -> DataFrame:
    """The most frequent product categories in carts over the whole log.

    Counting is exact: a partially aggregated count per category ships one row per category
    and task, which is already as cheap as a sketch, so there is no error to budget for.
    """
    items = (
        Inputs(spark, sf_dir)
        .store()
        .select(F.explode("new_category_ids").alias("category_id"))
        .filter(F.col("category_id").isNotNull())
    )
    return (
        items.groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("items_estimate"))
        .orderBy(F.col("items_estimate").desc(), F.col("category_id").asc())
        .limit(top)
    )


def status_absorption(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each open status, the chance that an order in it ends paid, returned, refused or spam."""
    return solve_status_absorption(Inputs(spark, sf_dir).store())


def expected_buyouts_open_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected number of each responsible user's open orders that end paid."""
    store = Inputs(spark, sf_dir).store_once
    current = _current(store.filter(F.col("order_id").isNotNull()))
    open_orders = current.filter(~F.col("status_id").isin(list(DEFAULT.end_statuses)))
    paid = solve_status_absorption(store).filter(F.col("end_status_id") == DEFAULT.paid_status)
    return (
        open_orders.join(paid, "status_id")
        .groupBy("responsible_user_id")
        .agg(F.count(F.lit(1)).alias("open_orders"), F.sum("probability").alias("expected_paid"))
    )


def queue_backlog_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders waiting in the queue, and orders in progress, at the end of every day.

    An order's status at the end of a day is the new status of its last change before the next
    midnight. A change adds an order to its status on its own day and takes it off on the day of the
    order's next change, so the backlog is a running sum of these steps over every day of the log,
    days without any open order included. The sum runs over one row per calendar day.
    """
    cfg = DEFAULT
    rows = next_value(_orders(spark, sf_dir, once=True), "order_id", ["created_at", "id"], "created_at", "_next")
    rows = rows.filter(F.col("created_at").isNotNull())
    queued = F.col("new_status_id").isin(list(cfg.queue_statuses)).cast("int")
    working = (F.col("new_status_id") == cfg.in_progress_status).cast("int")
    steps = F.explode(F.array(
        F.struct(F.to_date("created_at").alias("day"), F.lit(1).alias("step")),
        F.struct(F.to_date("_next").alias("day"), F.lit(-1).alias("step")),
    ))
    daily = rows.select(queued.alias("queued"), working.alias("working"), steps.alias("at")).groupBy("at.day").agg(
        F.sum(F.col("queued") * F.col("at.step")).alias("queued"),
        F.sum(F.col("working") * F.col("at.step")).alias("working"),
    ).filter(F.col("day").isNotNull())
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter(F.col("first").isNotNull())
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(daily, "day", "left").select(
        "day",
        F.coalesce(F.sum("queued").over(so_far), F.lit(0)).alias("queued_orders"),
        F.coalesce(F.sum("working").over(so_far), F.lit(0)).alias("in_progress_orders"),
    )


def first_response_sla_daily(spark: SparkSession, sf_dir: str, within_minutes: int = 15) -> DataFrame:
    """Per operator and day, orders taken and the share taken within ``within_minutes`` of arrival."""
    takes = first_response_time(spark, sf_dir)
    fast = F.timestamp_diff("SECOND", F.col("started_at"), F.col("taken_at")) <= 60 * within_minutes
    per_day = takes.groupBy(F.to_date("taken_at").alias("day"), "taken_by").agg(
        F.count(F.lit(1)).alias("orders_taken"), F.count_if(fast).alias("taken_in_time")
    )
    return per_day.withColumn("in_time_pct", ratio_half_up(F.col("taken_in_time"), F.col("orders_taken"), 100))
