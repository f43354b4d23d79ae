"""The ledger of log page requests: runs, their windows, page counts and failed answers.

A load run (``batch_seq``) asks for one feed and one window of dates. It first requests page 1
to learn the page count, then pages 1 to the count. The ledger grows with the number of runs
(days x feeds x restarts), not with the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.answers import failure_message, failure_reason

FETCHER = "logsFetcher"


def read_log_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def with_failure(pages: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when usable) and ``message``. A 200 answer without a body was unpacked."""
    reason = failure_reason(F.col("http_status"), F.col("body"), FETCHER, None)
    return pages.withColumn("reason", reason).withColumn("message", failure_message(F.col("reason"), F.col("body")))


def failed_log_pages(pages: DataFrame) -> DataFrame:
    """Log page answers that cannot be used, with the kind of failure."""
    return (
        with_failure(pages)
        .filter(F.col("reason").isNotNull())
        .select("fetch_id", "batch_seq", "page_number", "request", "http_status", "reason", "message")
    )


def is_delivering() -> Column:
    """A page request whose records were unpacked into the change records."""
    return (
        (F.col("request") == "page")
        & (F.col("http_status") == 200)
        & F.col("page_info").isNotNull()
        & F.col("body").isNull()
    )


def is_empty_log() -> Column:
    """A 200 answer with paging counters and a body: the page had ``log: null``."""
    return (F.col("http_status") == 200) & F.col("page_info").isNotNull() & F.col("body").isNotNull()


def runs(pages: DataFrame) -> DataFrame:
    """One row per load run: feed, window and page count (null when unknown).

    The count is that of the run's count request, else the largest count any answer reported.
    """
    count_of_count = F.max(F.when(F.col("request") == "count", F.col("page_info.pagesCount")))
    return pages.groupBy("batch_seq").agg(
        F.first("feed", ignorenulls=True).alias("feed"),
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        F.coalesce(count_of_count, F.max("page_info.pagesCount")).alias("pages_count"),
        F.max(F.when(F.col("request") == "page", F.col("page_number"))).alias("max_page_requested"),
        F.countDistinct(F.when(F.col("request") == "page", F.col("page_number"))).alias("pages_requested"),
        F.min("fetched_at").alias("started_at"),
    )


def page_coverage(pages: DataFrame) -> DataFrame:
    """Pages between 1 and a run's page count that never delivered records, with the reason.

    Each run's expected pages come from ``sequence(1, count)``, guarded for counts of 0, and
    the per-page outcome is aggregated from the ledger; both sides are keyed by (run, page).
    """
    expected = (
        runs(pages)
        .filter(F.col("pages_count") >= 1)
        .select(
            "batch_seq",
            "feed",
            "window_start",
            F.explode(F.sequence(F.lit(1), F.col("pages_count"))).alias("page_number"),
        )
    )
    outcome = (
        pages.filter(F.col("request") == "page")
        .groupBy("batch_seq", "page_number")
        .agg(
            F.max(is_delivering().cast("int")).alias("delivered"),
            F.max(is_empty_log().cast("int")).alias("empty_log"),
        )
    )
    return (
        expected.join(outcome, ["batch_seq", "page_number"], "left")
        .filter(F.coalesce(F.col("delivered"), F.lit(0)) == 0)
        .select(
            "batch_seq",
            "feed",
            "window_start",
            F.col("page_number").cast("int").alias("page_number"),
            F.when(F.col("delivered").isNull(), "not_fetched")
            .when(F.col("empty_log") == 1, "empty_log")
            .otherwise("failed")
            .alias("reason"),
        )
    )


def delivering_fetches(pages: DataFrame) -> DataFrame:
    """Per (run, page) the earliest answer that delivered records."""
    return (
        pages.filter(is_delivering())
        .groupBy("batch_seq", "page_number")
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
