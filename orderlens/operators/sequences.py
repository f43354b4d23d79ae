"""Per-key sequence facts (previous value, next value, "anything earlier?") without one window
per key.

A window partitioned by the key sends all rows of a key to one task, so a key holding a large
share of the data stalls the job. These helpers partition by (key, hour bucket) instead, and
carry what earlier or later buckets contribute through a table with one row per (key, bucket),
whose windows hold at most one row per hour of the key's history. The results equal those of
the plain per-key window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "hour"


def _bucket(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn("_bucket", F.date_trunc(BUCKET, F.col(ts)))


def _order(order_cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order_cols]


def _buckets_in_order(key: str) -> Window:
    return Window.partitionBy(key).orderBy(F.col("_bucket").asc_nulls_first())


def _join_carry(rows: DataFrame, carry: DataFrame, key: str) -> DataFrame:
    cond = (rows[key] == carry["_ck"]) & rows["_bucket"].eqNullSafe(carry["_cb"])
    return rows.join(carry, cond, "left").drop("_ck", "_cb")


def previous_non_null(df: DataFrame, key: str, order_cols: list[str], value: str, out: str) -> DataFrame:
    """``out`` = the last non-null ``value`` among the key's earlier rows (by ``order_cols``)."""
    ts = order_cols[0]
    rows = _bucket(df, ts)
    earlier = Window.partitionBy(key, "_bucket").orderBy(*_order(order_cols)).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local", F.last(value, ignorenulls=True).over(earlier))
    last_in_bucket = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order_cols)))
    per_bucket = rows.groupBy(key, "_bucket").agg(last_in_bucket.alias("_last"))
    carry = per_bucket.select(
        F.col(key).alias("_ck"),
        F.col("_bucket").alias("_cb"),
        F.last("_last", ignorenulls=True)
        .over(_buckets_in_order(key).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    return _join_carry(rows, carry, key).withColumn(out, F.coalesce("_local", "_carry")).drop(
        "_local", "_carry", "_bucket"
    )


def next_value(df: DataFrame, key: str, order_cols: list[str], value: str, out: str) -> DataFrame:
    """``out`` = ``value`` of the key's next row (by ``order_cols``); null for the last row."""
    ts = order_cols[0]
    rows = _bucket(df, ts)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*_order(order_cols))
    rows = rows.withColumn("_local", F.lead(value).over(in_bucket)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(in_bucket).isNull()
    )
    first_in_bucket = F.min_by(F.col(value), F.struct(*order_cols))
    per_bucket = rows.groupBy(key, "_bucket").agg(first_in_bucket.alias("_first"))
    carry = per_bucket.select(
        F.col(key).alias("_ck"),
        F.col("_bucket").alias("_cb"),
        F.lead("_first").over(_buckets_in_order(key)).alias("_carry"),
        F.lead(F.lit(1)).over(_buckets_in_order(key)).isNotNull().alias("_has_next"),
    )
    joined = _join_carry(rows, carry, key)
    result = F.when(~F.col("_is_last"), F.col("_local")).when(F.col("_has_next"), F.col("_carry"))
    return joined.withColumn(out, result).drop("_local", "_is_last", "_carry", "_has_next", "_bucket")


def any_before(df: DataFrame, key: str, order_cols: list[str], cond: Column, out: str) -> DataFrame:
    """``out`` = whether any earlier row of the key (by ``order_cols``) satisfies ``cond``."""
    ts = order_cols[0]
    rows = _bucket(df, ts).withColumn("_hit", F.coalesce(cond, F.lit(False)).cast("int"))
    earlier = Window.partitionBy(key, "_bucket").orderBy(*_order(order_cols)).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local", F.max("_hit").over(earlier))
    per_bucket = rows.groupBy(key, "_bucket").agg(F.max("_hit").alias("_any"))
    carry = per_bucket.select(
        F.col(key).alias("_ck"),
        F.col("_bucket").alias("_cb"),
        F.max("_any").over(_buckets_in_order(key).rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    joined = _join_carry(rows, carry, key)
    hit = F.greatest(F.coalesce("_local", F.lit(0)), F.coalesce("_carry", F.lit(0))) == 1
    return joined.withColumn(out, hit).drop("_hit", "_local", "_carry", "_bucket")


def number_in_time_order(df: DataFrame, ts: str, tie: str, name: str) -> DataFrame:
    """Number rows 1..n by (ts, tie) without funnelling the table through one task.

    Rows are numbered inside hourly buckets (a window partitioned by the bucket), and each
    bucket is offset by the number of rows in all earlier buckets, taken from a table with one
    row per hour. The result is sorted by the number.
    """
    bucketed = df.withColumn("_bucket", F.date_trunc("hour", F.col(ts)))
    order = [F.col(ts).asc_nulls_first(), F.col(tie).asc_nulls_first()]
    offsets = (
        bucketed.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_bucket", "_offset")
    )
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    numbered = bucketed.withColumn("_local", local).join(offsets, bucketed["_bucket"].eqNullSafe(offsets["_bucket"]))
    return numbered.select((F.col("_offset") + F.col("_local")).cast("bigint").alias(name), *df.columns).orderBy(name)
