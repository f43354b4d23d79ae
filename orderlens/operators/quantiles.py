"""Exact order statistics per group without collecting a group's values in one place.

Values are first counted per (group, value) with a partially aggregated ``groupBy``; a hot group
then holds one row per distinct value, not one per input row. A running sum over those counts
locates the value at any rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, group: list[str], value: str) -> DataFrame:
    return df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_cnt"))


def with_running_counts(counts: DataFrame, group: list[str], value: str) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*group)
    return counts.withColumn("_cum", F.sum("_cnt").over(w)).withColumn("_n", F.sum("_cnt").over(total))


def value_at_rank(value: str, rank: Column) -> Column:
    """Aggregate expression: the value whose running-count interval holds ``rank`` (1-based)."""
    hit = ((F.col("_cum") - F.col("_cnt")) < rank) & (rank <= F.col("_cum"))
    return F.max(F.when(hit, F.col(value)))


def lower_quantile_rank(fraction_num: int, fraction_den: int) -> Column:
    """Smallest rank r with r >= fraction * n, i.e. the smallest value with at least that share <= it."""
    n = F.col("_n")
    return F.greatest(F.lit(1), ((n * fraction_num + (fraction_den - 1)) / F.lit(fraction_den)).cast("long"))


def exact_median(value: str) -> Column:
    """Aggregate expression: the median, the mean of the two middle values for an even count."""
    n = F.col("_n")
    lo = ((n + 1) / F.lit(2)).cast("long")
    hi = (n / F.lit(2)).cast("long") + 1
    return (value_at_rank(value, lo) + value_at_rank(value, hi)) / F.lit(2.0)
