"""Where the jobs read their inputs: a folder holding one Parquet table per name."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.change_store import status_change_store
from orderlens.operators.credit import credit_responsible
from orderlens.operators.users import build_users
from orderlens.sources.directory import scan_users
from orderlens.schemas import LOGS
from orderlens.sources.store import TableStore


@dataclass
class Inputs:
    """The tables a loader receives, read from ``<base>/<name>.parquet``."""

    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base.rstrip('/')}/{name}.parquet")

    @cached_property
    def change_records(self) -> DataFrame:
        return self.table("change_records")

    @cached_property
    def log_pages(self) -> DataFrame:
        return self.table("log_pages")

    @cached_property
    def log_answers(self) -> DataFrame:
        return self.table("log_answers")

    @cached_property
    def user_pages(self) -> DataFrame:
        return self.table("user_pages")

    # Derived views used by many reports. They are plans, not materialized copies.

    def store(self) -> DataFrame:
        """All order status changes of both feeds, one current row per log id."""
        return status_change_store(self.change_records)

    def credited(self) -> DataFrame:
        """The store with every row credited to its responsible user."""
        return credit_responsible(self.store())

    @cached_property
    def store_once(self) -> DataFrame:
        """The store computed once and written, for jobs that read it in several branches.

        Without it each branch would scan the change records and shuffle them by id again.
        It is written as a Parquet table version under ``spark.checkpoint.dir`` (compressed and
        columnar, so each branch reads only the columns it needs) and read back.
        """
        scratch = TableStore.for_session(self.spark).workspace("scratch")
        return scratch.replace("store", self.store(), LOGS)

    def credited_once(self) -> DataFrame:
        return credit_responsible(self.store_once)

    def scanned_users(self) -> DataFrame:
        return scan_users(self.user_pages)

    def users(self) -> DataFrame:
        """The user dimension from every directory refresh."""
        return build_users(self.scanned_users())
