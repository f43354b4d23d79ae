"""Keyed "last arrival wins" upserts, expressed as Spark plans.

The latest row per key is a ``row_number() = 1`` filter over a window partitioned by key. Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle, so repeated copies of one key
collapse on the map side and a hot key does not ship all its copies to one task.

An incremental upsert touches only the keys present in the incoming batch: stored rows whose key
is absent pass through a left-anti join unchanged, and only the (small) set of colliding keys is
resolved by arrival. With adaptive execution on, the join against the batch's keys becomes a
broadcast hash join when the batch is small, so the stored table is not shuffled at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PRIORITY = "_incoming"


def latest_per_key(df: DataFrame, key: str | list[str] = "id", order: list[Column] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``arrival`` (or the given order, descending)."""
    keys = [key] if isinstance(key, str) else list(key)
    order = order if order is not None else [F.col("arrival").desc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def upsert(current: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Merge ``incoming`` into ``current`` by key; the greater arrival wins, ties go to ``incoming``.

    ``current`` must hold one row per key. The winning row supplies every column, nulls
    included. Applying the same batch twice gives the same table. ``current`` is meant to be a
    stored table version: chaining several in-memory upserts without writing in between makes
    Spark union differently partitioned children, so store each result (see ``TableStore``).
    """
    columns = current.columns
    batch = latest_per_key(incoming.select(*columns), key)
    batch_keys = batch.select(key).distinct()
    untouched = current.join(batch_keys, key, "left_anti")
    touched = current.join(batch_keys, key, "left_semi")
    contenders = touched.withColumn(_PRIORITY, F.lit(0)).unionByName(batch.withColumn(_PRIORITY, F.lit(1)))
    resolved = latest_per_key(contenders, key, [F.col("arrival").desc(), F.col(_PRIORITY).desc()]).drop(_PRIORITY)
    return untouched.unionByName(resolved)
