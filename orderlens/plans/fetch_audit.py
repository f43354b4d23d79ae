"""Audits of the load runs: what each run asked for, what it delivered, and what went wrong.

The ledger (log_pages) has one row per request and grows with the number of runs; the change
records grow with the data. Joins between them are keyed by ``batch_seq`` (and page), and the
per-run tables are small enough for adaptive execution to broadcast them after measuring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.ids import whole_int
from orderlens.functions.numbers import floor_div
from orderlens.operators import quantiles as q
from orderlens.plans.inputs import Inputs
from orderlens.sources.change_log import bad_field
from orderlens.sources.log_pages import delivering_fetches, is_delivering, runs, with_failure


def batch_load_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One line per load run: pages expected and delivered, rows received, kept and set aside."""
    inputs = Inputs(spark, sf_dir)
    run_info = runs(inputs.log_pages)
    delivered = (
        inputs.log_pages.filter(is_delivering())
        .groupBy("batch_seq")
        .agg(F.countDistinct("page_number").alias("pages_delivered"))
    )
    records = inputs.change_records
    is_update = (F.col("action") == "UPDATE") & (F.col("entity") == "Order")
    status_differs = ~whole_int(F.col("old.status.id")).eqNullSafe(whole_int(F.col("new.status.id")))
    row_counts = records.withColumn("_bad", is_update & bad_field().isNotNull()).groupBy("batch_seq").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("record_id").alias("distinct_ids"),
        F.count_if(is_update).alias("order_updates"),
        F.count_if("_bad").alias("set_aside"),
        F.count_if(is_update & ~F.col("_bad") & status_differs).alias("status_changes"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        run_info.join(delivered, "batch_seq", "left")
        .join(row_counts, "batch_seq", "left")
        .select(
            "batch_seq",
            "feed",
            "window_start",
            "window_end",
            F.coalesce(F.col("pages_count"), F.lit(0)).cast("int").alias("pages_expected"),
            F.coalesce("pages_delivered", zero).alias("pages_delivered"),
            F.coalesce("rows", zero).alias("rows"),
            F.coalesce("distinct_ids", zero).alias("distinct_ids"),
            F.coalesce("order_updates", zero).alias("order_updates"),
            F.coalesce("set_aside", zero).alias("set_aside"),
            F.coalesce("status_changes", zero).alias("status_changes"),
        )
    )


def restarted_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs that stopped before their last page, paired with the next run of the same window."""
    inputs = Inputs(spark, sf_dir)
    run_info = runs(inputs.log_pages)
    same_window = Window.partitionBy("feed", "window_start", "window_end").orderBy("batch_seq")
    with_next = run_info.withColumn("restart_batch", F.lead("batch_seq").over(same_window))
    stopped = with_next.filter(
        (F.col("pages_count") > 0)
        & (F.col("max_page_requested").isNull() | (F.col("max_page_requested") < F.col("pages_count")))
    )
    concerned = stopped.select(F.explode(F.array("batch_seq", "restart_batch")).alias("batch_seq")).distinct()
    ids = inputs.change_records.select("batch_seq", "record_id").join(concerned, "batch_seq", "left_semi").distinct()
    replayed = (
        stopped.select("batch_seq", "restart_batch")
        .join(ids, "batch_seq")
        .join(
            ids.withColumnRenamed("batch_seq", "restart_batch"),
            ["restart_batch", "record_id"],
        )
        .groupBy("batch_seq")
        .agg(F.count(F.lit(1)).alias("replayed_ids"))
    )
    return stopped.join(replayed, "batch_seq", "left").select(
        "batch_seq",
        "restart_batch",
        F.col("pages_count").cast("int").alias("pages_count"),
        F.col("pages_requested").cast("bigint").alias("pages_requested"),
        F.coalesce("replayed_ids", F.lit(0).cast("bigint")).alias("replayed_ids"),
    )


def fetch_health_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily health of the log fetches per feed: requests, failures by kind, empty pages."""
    pages = with_failure(Inputs(spark, sf_dir).log_pages)
    reason = F.col("reason")
    empty = (F.col("http_status") == 200) & F.col("page_info").isNotNull() & F.col("body").isNotNull() & reason.isNull()
    return pages.groupBy(F.to_date("fetched_at").alias("day"), "feed").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(reason == "http_error").alias("http_error"),
        F.count_if(reason == "not_json").alias("not_json"),
        F.count_if(reason == "errors").alias("errors"),
        F.count_if(reason == "no_fetcher").alias("no_fetcher"),
        F.count_if(empty).alias("empty_logs"),
    )


def duplicate_rows_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages whose records were stored more than once in the same run."""
    records = Inputs(spark, sf_dir).change_records
    per_pos = records.groupBy("batch_seq", "page_number", "pos").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_pos.groupBy("batch_seq", "page_number")
        .agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("positions"),
            F.max("_copies").alias("_most"),
        )
        .filter(F.col("_most") >= 2)
        .select(
            "batch_seq",
            "page_number",
            F.col("rows").cast("bigint").alias("rows"),
            "positions",
            (F.col("rows") - F.col("positions")).cast("bigint").alias("extra_copies"),
        )
    )


REPLAY_FIELDS = ["action", "created_at", "duration", "entity", "new", "old", "performer", "performer_kind"]


def replay_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log ids delivered in several runs, and which fields differ between the copies.

    Each field's full (nested) value is hashed in the scan, so only narrow rows are shuffled. Copies
    are reduced to distinct arrivals, and an id's values differ if their least and greatest hash do.
    """
    records = Inputs(spark, sf_dir).change_records
    hashed = records.select(
        "record_id",
        "batch_seq",
        "page_number",
        "pos",
        *[F.xxhash64(F.to_json(F.struct(F.col(c).alias("v")))).alias(c) for c in REPLAY_FIELDS],
    ).dropDuplicates(["record_id", "batch_seq", "page_number", "pos"])
    agg = hashed.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("batch_seq").alias("first_batch"),
        F.max("batch_seq").alias("last_batch"),
        *[(F.min(c) != F.max(c)).alias(f"_d_{c}") for c in REPLAY_FIELDS],
    )
    changed = F.filter(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in REPLAY_FIELDS]), lambda x: x.isNotNull()
    )
    return agg.filter(F.col("copies") >= 2).select(
        "record_id", "copies", "first_batch", "last_batch", changed.alias("changed_fields")
    )


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records first delivered more than three hours after their day ended."""
    inputs = Inputs(spark, sf_dir)
    first = (
        inputs.change_records.groupBy("record_id")
        .agg(F.min(F.struct("batch_seq", "page_number", "pos", "created_at")).alias("f"))
        .select("record_id", "f.*")
    )
    fetches = delivering_fetches(inputs.log_pages)
    created = F.col("created_at").try_cast("timestamp_ntz")
    midnight_after = F.date_add(F.to_date(created), 1).cast("timestamp_ntz")
    hours = F.timestamp_diff("MICROSECOND", midnight_after, F.col("fetched_at").cast("timestamp_ntz")) / F.lit(3.6e9)
    return (
        first.join(fetches, ["batch_seq", "page_number"])
        .select(
            "record_id",
            created.alias("created_at"),
            F.col("batch_seq").alias("first_batch"),
            F.col("fetched_at").cast("timestamp_ntz").alias("first_fetched_at"),
            hours.alias("hours_late"),
        )
        .filter(F.col("hours_late") > 3)
    )


def window_boundary_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records stamped exactly at midnight that arrived in runs of two or more windows."""
    inputs = Inputs(spark, sf_dir)
    run_info = runs(inputs.log_pages).select("batch_seq", "window_start", "window_end")
    created = F.col("created_at").try_cast("timestamp_ntz")
    midnight = inputs.change_records.filter(created == F.date_trunc("day", created))
    return (
        midnight.select("record_id", "batch_seq", created.alias("created_at"))
        .join(run_info, "batch_seq")
        .groupBy("record_id")
        .agg(
            F.min("created_at").alias("created_at"),
            F.count_distinct(F.struct("window_start", "window_end")).alias("windows"),
            F.sort_array(F.collect_set("batch_seq")).alias("batches"),
        )
        .filter(F.col("windows") >= 2)
    )


def out_of_window_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered rows created outside the window their run asked for."""
    inputs = Inputs(spark, sf_dir)
    run_info = runs(inputs.log_pages).select("batch_seq", "window_start", "window_end")
    created = F.col("created_at").try_cast("timestamp_ntz")
    lo = F.col("window_start").cast("timestamp_ntz")
    hi = F.col("window_end").cast("timestamp_ntz")
    return (
        inputs.change_records.select("record_id", "batch_seq", "page_number", "pos", created.alias("created_at"))
        .join(run_info, "batch_seq")
        .filter((F.col("created_at") < lo) | (F.col("created_at") > hi))
        .select(
            "record_id",
            "batch_seq",
            "page_number",
            "pos",
            "created_at",
            "window_start",
            "window_end",
            F.when(F.col("created_at") < lo, F.timestamp_diff("SECOND", F.col("created_at"), lo))
            .otherwise(F.timestamp_diff("SECOND", hi, F.col("created_at")))
            .cast("bigint")
            .alias("seconds_outside"),
        )
    )


def status_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every spelling under which each status id was delivered."""
    records = Inputs(spark, sf_dir).change_records
    snapshots = records.select(
        "batch_seq",
        F.explode(F.array(F.col("old.status"), F.col("new.status"))).alias("s"),
    ).filter(F.col("s.id").isNotNull())
    return snapshots.groupBy(F.col("s.id").alias("status_id"), F.col("s.name").alias("status_name")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("batch_seq").alias("first_batch"),
        F.max("batch_seq").alias("last_batch"),
    )



def delivery_lag_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long records took to arrive, per feed and day of creation.

    A record's lag is the time from its ``created_at`` to the fetch that first delivered it
    (its smallest arrival), in whole minutes. Per feed and creation date: records, the lower
    median and 90th percentile of the lag (the smallest lag with at least that share of records
    at or below it) and the largest lag. Percentiles are exact and come from counts per
    (feed, day, minute), so a busy day is never sorted in one task.
    """
    inputs = Inputs(spark, sf_dir)
    first = (
        inputs.change_records.groupBy("record_id")
        .agg(F.min(F.struct("batch_seq", "page_number", "pos", "created_at", "performer_kind")).alias("f"))
        .select("record_id", "f.*")
    )
    created = F.col("created_at").try_cast("timestamp_ntz")
    lags = first.join(delivering_fetches(inputs.log_pages), ["batch_seq", "page_number"]).select(
        F.col("performer_kind").alias("feed"),
        F.to_date(created).alias("day"),
        floor_div(F.timestamp_diff("SECOND", created, F.col("fetched_at").cast("timestamp_ntz")), 60).alias("lag"),
    ).filter(F.col("day").isNotNull())
    counts = q.with_running_counts(q.value_counts(lags, ["feed", "day"], "lag"), ["feed", "day"], "lag")
    return counts.groupBy("feed", "day").agg(
        F.first("_n").cast("bigint").alias("records"),
        q.value_at_rank("lag", q.lower_quantile_rank(1, 2)).alias("p50_minutes"),
        q.value_at_rank("lag", q.lower_quantile_rank(9, 10)).alias("p90_minutes"),
        F.max("lag").alias("max_minutes"),
    )
