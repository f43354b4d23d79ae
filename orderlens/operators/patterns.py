"""Frequent subsequences: patterns that many sequences contain in order, with or without other items between.

Patterns grow item by item. Each sequence that contains a pattern is kept with the place where its first occurrence ends;
any item after that place extends the pattern. Extensions that are too rare are dropped, since no longer pattern can be
more frequent. Equal sequences are counted once, with their number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.store import ensure_checkpoint_dir


def frequent_subsequences(sequences: DataFrame, least: int) -> DataFrame:
    """(pattern, n, marked) for every pattern of two or more items that at least ``least`` sequences contain.

    ``sequences`` has an array ``items``, the number ``n`` of sequences like it and ``marked``, how many of them to
    count apart.
    """
    ensure_checkpoint_dir(sequences.sparkSession)
    no_items = F.array().cast(sequences.schema["items"].dataType)
    found = []
    open_patterns = sequences.select("items", "n", "marked", no_items.alias("pattern"), F.lit(0).alias("end"))
    while True:
        rest = F.slice("items", F.col("end") + 1, F.size("items"))
        following = F.transform(F.array_distinct("rest"), lambda item: F.struct(
            item.alias("item"), (F.col("end") + F.array_position("rest", item)).cast("int").alias("end")))
        extended = (
            open_patterns.withColumn("rest", rest)
            .withColumn("next", F.explode(following))
            .select("items", "n", "marked", F.concat("pattern", F.array("next.item")).alias("pattern"), F.col("next.end").alias("end"))
            .checkpoint()
        )
        frequent = extended.groupBy("pattern").agg(F.sum("n").alias("n"), F.sum("marked").alias("marked")).filter(F.col("n") >= least).checkpoint()
        if frequent.isEmpty():
            break
        found.append(frequent)
        open_patterns = extended.join(frequent.select("pattern"), "pattern", "left_semi")
    if not found:
        return frequent
    return reduce(DataFrame.unionByName, found).filter(F.size("pattern") >= 2)
