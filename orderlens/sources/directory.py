"""The user directory: raw answer pages, their failures, and the flat user rows they carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import USER_PAGE_BODY
from orderlens.sources.answers import failure_message, failure_reason

FETCHER = "usersFetcher"


def read_user_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def with_failure(pages: DataFrame) -> DataFrame:
    reason = failure_reason(F.col("http_status"), F.col("body"), FETCHER, "no_body")
    return pages.withColumn("reason", reason).withColumn("message", failure_message(F.col("reason"), F.col("body")))


def failed_user_pages(pages: DataFrame) -> DataFrame:
    """Directory answers that cannot be used, with the kind of failure and the first error message."""
    return (
        with_failure(pages)
        .filter(F.col("reason").isNotNull())
        .select("fetch_id", "batch_seq", "page_number", "http_status", "reason", "message")
    )


def usable_user_pages(pages: DataFrame) -> DataFrame:
    return with_failure(pages).filter(F.col("reason").isNull()).drop("reason", "message")


def scan_users(pages: DataFrame) -> DataFrame:
    """One row per delivered user on a usable page, repeats kept, text exactly as delivered.

    ``pos`` is the position in the page's list, from 0; an absent or null ``banned`` is false.
    """
    parsed = usable_user_pages(pages).select(
        "batch_seq",
        "page_number",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        F.from_json("body", USER_PAGE_BODY).alias("b"),
    )
    return parsed.select(
        "batch_seq", "page_number", "fetched_at", F.posexplode("b.data.usersFetcher.users").alias("pos", "u")
    ).select(
        F.col("batch_seq").cast("bigint").alias("batch_seq"),
        F.col("page_number").cast("int").alias("page_number"),
        F.col("pos").cast("int").alias("pos"),
        "fetched_at",
        F.col("u.id").alias("id"),
        F.col("u.name.firstName").alias("first_name"),
        F.col("u.name.lastName").alias("last_name"),
        F.col("u.role.name").alias("role_name"),
        F.coalesce(F.col("u.banned"), F.lit(False)).alias("banned"),
    )
