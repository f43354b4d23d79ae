"""Connected components of large graphs of integer ids.

Every step is a partially aggregated ``groupBy`` or a join, and every round is a reliable checkpoint in
``spark.checkpoint.dir``, so that long chains neither grow the plan nor lose work with an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.store import ensure_checkpoint_dir


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest vertex in its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _smallest_neighbour(both).select("u", F.least("u", "low").alias("low"))
    return both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = _smallest_neighbour(down)
    moved = down.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(low.select("u", F.col("low").alias("v"))).filter("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(u, component) for every vertex that is not its component's smallest one.

    ``edges`` holds integer columns u and v; direction and repeats do not matter, self-links are
    ignored. Alternates two star operations until the edges stop changing; they then form one star
    around the smallest vertex of each component. The number of rounds grows with the logarithm of
    the longest chain. Vertices missing from the result are their own component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("u", "v").filter("u != v").checkpoint()
    seen = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select("u", F.col("v").alias("component"))
        seen = state


def linked_members(rows: DataFrame, member: str, item: str) -> DataFrame:
    """(member, component_id, component_size): members linked through shared items.

    ``component_id`` is the smallest member of a component. A member whose items are all null is alone;
    rows without a member are ignored. Each item links its members to the smallest of them, which joins
    them as surely as linking every pair would, with one edge for each member.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    touched = (
        rows.select(F.col(member).alias("u"), F.col(item).alias("item")).filter(F.col("u").isNotNull()).distinct().checkpoint()
    )
    smallest = touched.groupBy("item").agg(F.min("u").alias("v"))
    found = connected_components(touched.join(smallest, "item").select("u", "v").distinct())
    labels = touched.select("u").distinct().join(found, "u", "left").select("u", F.coalesce("component", "u").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select(F.col("u").alias(member), "component_id", "component_size")
