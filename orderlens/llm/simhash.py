"""Near-duplicate documents by SimHash fingerprints, found through shared fingerprint blocks."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import read_table, words, written
from orderlens.operators.graph import connected_components

HASH_SEED = 42
BITS = 64
# Shingles hashed at a time, so that one very long text needs no more memory than this many.
SHINGLE_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text: a bit is set when over half of its shingle hashes have it.

    Shingles are ``shingle_words`` consecutive words joined by a space, repeats included; a shorter
    text is one shingle, and a text without words gives 0.
    """
    found = words(text)
    if not found:
        return 0
    n = max(1, len(found) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, SHINGLE_BLOCK):
        block = found[start:min(start + SHINGLE_BLOCK, n) + shingle_words - 1]
        shingles = zip(*(block[i:] for i in range(shingle_words))) if len(found) >= shingle_words else [found]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint): the fingerprint is the signed reading of its 64 bits."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select("doc_id", signed("text").alias("fingerprint"))


def close_fingerprints(distinct: DataFrame, max_distance: int, shared_blocks: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints that differ in at most ``max_distance`` bits.

    The 64 bits are cut into ``max_distance + shared_blocks`` blocks. Differing bits spoil at most
    ``max_distance`` of them, so a close pair agrees on some choice of ``shared_blocks`` whole blocks
    and meets in the join on that choice; no pair is missed. With three shared blocks of ten or
    eleven bits, unrelated fingerprints share a join key about once in four billion.
    """
    count = max_distance + shared_blocks
    edges = [BITS * i // count for i in range(count + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:])]
    chosen = [reduce(int.__or__, pick) for pick in combinations(masks, shared_blocks)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in chosen]
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)))
    keyed = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.choice", "key.bits")
    left = keyed.withColumnRenamed("fingerprint", "a")
    right = keyed.withColumnRenamed("fingerprint", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return left.join(right, ["choice", "bits"]).filter(close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id, links) for every document.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest doc_id reachable over links, and ``links`` counts the other
    fingerprints linked to this document's. Equal fingerprints are merged before the search, so a
    group of copies enters it once. Null, empty and blank texts share the fingerprint 0 and are
    linked like any others. Columns other than doc_id and text are ignored; an empty table gives an
    empty result.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    pairs = written(close_fingerprints(distinct, max_distance), "close_fingerprints")
    ends = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = ends.groupBy(F.col("a").alias("fingerprint")).agg(F.count(F.lit(1)).alias("links"))
    first = distinct.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("u"))
    other = distinct.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("v"))
    component = connected_components(pairs.join(first, "a").join(other, "b"))
    classes = (
        distinct.join(component, distinct["first_id"] == component["u"], "left")
        .join(links, "fingerprint", "left")
        .select("fingerprint", F.coalesce("component", "first_id").alias("component_id"),
                F.coalesce("links", F.lit(0)).alias("links"))
    )
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id", "links")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
