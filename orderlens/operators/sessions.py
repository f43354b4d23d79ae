"""Gap-based sessions per key, computed without sorting a key's whole history in one task.

A session is a maximal run of events in which each event follows the previous one by at most
``gap``. The usual plan (``lag`` over a window partitioned by the key) sends every event of a
key to one task, so a key holding a third of the data stalls the job. Here:

1. events are reduced to distinct (key, timestamp) with their counts and sums: a key then has
   at most one row per distinct second;
2. the previous timestamp is found with a window partitioned by (key, hour bucket), which holds
   at most 3,600 rows at second resolution; the first event of a bucket takes the last
   timestamp of the key's previous non-empty bucket, from a table with one row per bucket;
3. an event starts a session when its gap exceeds ``gap``; every event is assigned the latest
   session start at or before it, again per bucket plus a carry from earlier buckets;
4. sessions are aggregated with a partially aggregated ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.store import ensure_checkpoint_dir

BUCKET = "hour"


def sessions(
    events: DataFrame, key: str, ts: str, gap_seconds: int, sum_col: str | None = None
) -> DataFrame:
    """One row per session: key, session_start, session_end, changes and the sum of ``sum_col``."""
    agg = [F.count(F.lit(1)).alias("_cnt")]
    if sum_col is not None:
        agg.append(F.sum(sum_col).alias("_sum"))
    ensure_checkpoint_dir(events.sparkSession)
    # The distinct points feed several branches below; checkpoint them once instead of
    # recomputing the events for each branch.
    points = events.groupBy(key, ts).agg(*agg).withColumn("_bucket", F.date_trunc(BUCKET, F.col(ts))).checkpoint()

    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    points = points.withColumn("_prev", F.lag(ts).over(in_bucket))

    buckets = points.groupBy(key, "_bucket").agg(F.max(ts).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    carry = buckets.withColumn("_carry", F.lag("_last").over(by_bucket)).select(key, "_bucket", "_carry")
    points = points.join(carry, [key, "_bucket"]).withColumn("_prev", F.coalesce("_prev", "_carry"))

    gap = F.timestamp_diff("SECOND", F.col("_prev"), F.col(ts))
    points = points.withColumn("_starts", F.col("_prev").isNull() | (gap > gap_seconds))
    points = points.withColumn(
        "_start_here",
        F.max(F.when(F.col("_starts"), F.col(ts))).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)),
    )
    bucket_starts = points.groupBy(key, "_bucket").agg(F.max(F.when(F.col("_starts"), F.col(ts))).alias("_b_start"))
    carried = bucket_starts.withColumn(
        "_start_carry", F.max("_b_start").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    ).select(key, "_bucket", "_start_carry")
    points = points.join(carried, [key, "_bucket"]).withColumn(
        "session_start", F.coalesce("_start_here", "_start_carry")
    )

    out = [F.max(ts).alias("session_end"), F.sum("_cnt").cast("bigint").alias("changes")]
    if sum_col is not None:
        out.append(F.sum("_sum").alias(sum_col))
    return points.groupBy(key, "session_start").agg(*out)
