"""Crediting: who gets the credit for a stored status change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.ids import whole_long
from orderlens.functions.time import day_start


def responsible_id() -> Column:
    """The responsible user named after the change, when that text is a whole number."""
    return whole_long(F.col("new_resp_user_id"))


def credit_responsible(logs: DataFrame) -> DataFrame:
    """Credit every row to its responsible user when one is named, else to its performer.

    Depends only on columns the credit does not change, so it is idempotent and independent of
    the order in which the rows were loaded.
    """
    return logs.withColumn("user_id", F.coalesce(responsible_id(), F.col("performer_id")))


def credit_responsible_in_window(logs: DataFrame, start, end) -> DataFrame:
    """Credit rows with ``start 00:00 <= created_at < end 00:00`` (end excluded); others keep user_id."""
    in_range = (F.col("created_at") >= day_start(start)) & (F.col("created_at") < day_start(end))
    rid = responsible_id()
    return logs.withColumn("user_id", F.when(in_range & rid.isNotNull(), rid).otherwise(F.col("user_id")))
