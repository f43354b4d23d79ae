"""Daily sketches of the different orders each operator worked on, which merge into any range of days.

Counts of different orders do not add up over days, because one order can be worked on for weeks. Their
sketches do: the union of the days' sketches is the sketch of the range. A sketch takes at most about 16 KB
whatever the number of orders, so questions about years read no change records at all.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, KpiConfig
from orderlens.operators.kpis import is_approved
from orderlens.sources.day_table import DayTable
from orderlens.sources.store import TableStore

SKETCHES_DDL = "work_day date, user_id bigint, worked binary, approved binary"
# 2 ** 14 registers: estimates of merged sketches err by 0.8 % (one standard deviation).
REGISTER_BITS = 14


def sketch_table(store: TableStore) -> DayTable:
    return DayTable(store, "order_sketches", store.spark.createDataFrame([], SKETCHES_DDL).schema, "work_day", "user_id")


def daily_sketches(logs: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """One row for each day and operator (null is one) with orders; changes without a time or an order do not count."""
    dated = logs.filter(F.col("created_at").isNotNull() & F.col("order_id").isNotNull())
    return dated.groupBy(F.to_date("created_at").alias("work_day"), "user_id").agg(
        F.hll_sketch_agg("order_id", REGISTER_BITS).alias("worked"),
        F.hll_sketch_agg(F.when(is_approved(cfg), F.col("order_id")), REGISTER_BITS).alias("approved"),
    )


def keep_sketches(table: DayTable, logs: DataFrame, days: Collection[str] | None = None) -> DataFrame:
    """Sketch ``logs`` anew and return all stored sketches.

    With ``days`` (as text), such as those that a load changed, only they are read and replaced.
    """
    if days is not None:
        logs = logs.filter(F.to_date("created_at").cast("string").isin(list(days)))
    return table.write(daily_sketches(logs), days)


def orders_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """(first_day, last_day, user_id, orders, approved_orders), estimated for each of ``ranges`` (first_day, last_day).

    Both ends belong to a range; one that ends before it begins is empty and has no rows.
    """
    days = ranges.filter("first_day <= last_day").distinct().withColumn("work_day", F.explode(F.sequence("first_day", "last_day")))
    return sketches.join(days, "work_day").groupBy("first_day", "last_day", "user_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("worked")).alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("approved")).alias("approved_orders"),
    )
