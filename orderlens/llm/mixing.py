"""Mixing sources to target weights: whole copies of documents chosen by pivotal rounding."""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.corpus import read_table, words, written


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_copies: int) -> DataFrame:
    """(source, source_size, target): the words that each source gives to the mix.

    Sources in code point order, null last, weigh ``weights`` in turn and divide ``share`` times all
    words. A target stops at ``max_copies`` times its source's size, and the excess goes to the others
    by weight. In order of size for weight, a source reaches its limit exactly if an even division of
    what the sources before it leave would exceed it. The windows run over one row per source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("place")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    left = F.col("mix") - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    full = F.col("full")
    free_words = F.max("mix").over(every) - F.sum(F.when(full, F.col("limit")).otherwise(0)).over(every)
    free_weight = F.sum(F.when(full, 0).otherwise(F.col("weight"))).over(every)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(named) - 1)
        .withColumn("weight", turn)
        .withColumn("limit", F.col("source_size") * max_copies)
        .withColumn("mix", F.sum("source_size").over(every) * share)
        .withColumn("full", left * F.col("weight") >= F.col("limit") * weight_left)
        .withColumn("target", F.when(full, F.col("limit").cast("double")).otherwise(free_words * F.col("weight") / free_weight))
        .select("source", "source_size", "target")
    )


def settle(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round chances of a further copy to 0 or 1, all but one at most, keeping the expected words.

    Two open documents exchange expected words until the chance of one is 0 or 1. Which way they move is
    drawn so that each document's expected chance stays as it was.
    """
    chances = chances.copy()
    still_open = -1
    for i in range(len(chances)):
        if not 0 < chances[i] < 1:
            continue
        if still_open < 0:
            still_open = i
            continue
        j = still_open
        up = min((1 - chances[i]) * sizes[i], chances[j] * sizes[j])
        down = min(chances[i] * sizes[i], (1 - chances[j]) * sizes[j])
        moved = up if draws[i] * (up + down) < down else -down
        chances[i] += moved / sizes[i]
        chances[j] -= moved / sizes[j]
        for k in (i, j):
            if min(chances[k], 1 - chances[k]) * sizes[k] < 1e-6:
                chances[k] = round(chances[k])
        still_open = i if 0 < chances[i] < 1 else j if 0 < chances[j] < 1 else -1
    return chances


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    max_copies: int = 2,
    group_rows: int = 10_000,
    fan_in: int = 1_000,
    seed: int = 17,
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every document.

    A document's expected copies are its source's target over its source's size. The whole part is
    given; the fractions are rounded by pairs within groups of about ``group_rows`` documents of one
    source, which leaves one open document a group, and open documents meet again in groups of
    ``fan_in`` until a source has one left, which is rounded to the nearest. So the words taken from a
    source differ from its target by at most half of one document. Draws depend on the doc_id and
    ``seed`` alone, and reruns agree. Null and blank texts have size 0 and are never taken. Columns other
    than doc_id, source and text are ignored; an empty table gives an empty result.
    """

    @F.pandas_udf("long")
    def word_count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(words(t)) for t in texts], dtype="int64")

    sized = written(docs.select("doc_id", "source", word_count("text").alias("size")), "document_sizes")
    targets = source_targets(sized, weights, share, max_copies)
    groups = max(1, ceil(sized.count() / group_rows))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("expected", F.when(F.col("size") > 0, expected).otherwise(0.0))
        .withColumn("copies", F.floor("expected").cast("long"))
        .withColumn("chance", F.col("expected") - F.col("copies")).drop("expected")
        .withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(groups)))
    )
    schema = rows.schema

    def round_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        # A different stream for each level: the level's first document and its number of rows seed it.
        draws = np.random.default_rng([seed, len(group), int(group["doc_id"].iloc[0]) & 0xFFFFFFFF]).random(len(group))
        chances = settle(group["size"].to_numpy(float), group["chance"].to_numpy(float), draws)
        return group.assign(chance=chances)

    settled = None
    while True:
        rows = written(rows.groupBy("source", "group").applyInPandas(round_group, schema), "rounded_copies")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done = rows if groups == 1 else rows.filter(~is_open)
        settled = done if settled is None else settled.unionByName(done)
        if groups == 1:
            break
        groups = ceil(groups / fan_in)
        rows = rows.filter(is_open).withColumn("group", F.pmod("group", F.lit(groups)))
    copies = F.col("copies") + F.round("chance").cast("long")
    return settled.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes from every document."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
