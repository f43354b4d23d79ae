"""Exact duplicate documents through an extendible-hash index on shared files.

Every step is a DataFrame operation. Texts are hashed to 64 bits; the leading bits name a directory
cell. While a bucket holds more than ``capacity`` different hashes, the directory doubles and the
bucket splits on the next bit. Each task owns a range of buckets. The texts of one hash form a chain
there, and comparing their bytes tells copies from texts that merely share the hash. Documents then
look their text up in the bucket that the directory names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.corpus import read_table, text_or_empty, written

HASH_BITS = 64
# Copies of one text are combined and looked up in this many parts, so none of them is a hot key.
SLICES = 32


def hash_directory(hashes: DataFrame, capacity: int, max_depth: int) -> DataFrame:
    """(cell, bucket): the bucket that owns each cell of ``max_depth`` leading hash bits.

    A bucket is named by its first cell, so buckets are ranges of the hash. Doubling the directory
    from depth d to d + 1 splits exactly the prefixes of d bits that hold more than ``capacity``
    hashes; a cell's local depth is therefore the number of its overfull prefixes. At most
    ``2 ** max_depth`` rows whatever the input; buckets at the full depth may exceed ``capacity``.
    """
    cells = hashes.groupBy("cell").agg(F.countDistinct("hash").alias("entries"))
    prefixes = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth - 1)))).withColumn(
        "prefix", F.expr(f"shiftright(cell, {max_depth} - depth)")
    )
    overfull = prefixes.groupBy("depth", "prefix").agg((F.sum("entries") > capacity).cast("int").alias("split"))
    depths = prefixes.join(overfull, ["depth", "prefix"]).groupBy("cell").agg(F.sum("split").cast("int").alias("depth"))
    below = f"({max_depth} - depth)"
    return depths.select("cell", F.expr(f"shiftleft(shiftright(cell, {below}), {below})").alias("bucket"))


def exact_duplicates(
    docs: DataFrame, capacity: int = 20_000, max_depth: int = 14, hash_text: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every document, dropped ones included.

    Documents with identical texts form a group, a null text counting as empty, and the one with the
    largest doc_id is kept. ``hash_text`` gives the 64-bit hash of a text; a poor one makes chains
    longer but changes no result. Copies are combined before the shuffle, and a text reaches its owner
    in at most ``SLICES`` rows however many copies it has. Columns other than doc_id and text are
    ignored; an empty table gives an empty result.
    """
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    texts = (
        docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"), text_or_empty().alias("text"))
        .withColumn("hash", hash_text(F.col("text")))
        .withColumn("cell", F.shiftrightunsigned("hash", HASH_BITS - max_depth).cast("int"))
    )
    keys = written(texts.select("doc_id", "slice", "hash", "cell", digest), "text_keys")
    directory = F.broadcast(written(hash_directory(keys, capacity, max_depth), "hash_directory"))
    combined = texts.join(directory, "cell").groupBy("bucket", "hash", "text", "slice").agg(
        F.max("doc_id").alias("newest"), F.count(F.lit(1)).alias("copies")
    )
    same_text = Window.partitionBy("bucket", "hash", "text")
    entries = combined.repartitionByRange("bucket", "hash").select(
        "bucket",
        "hash",
        "slice",
        digest,
        F.max("newest").over(same_text).alias("keep_id"),
        F.sum("copies").over(same_text).alias("group_size"),
    )
    index = written(entries, "text_index")
    return keys.join(directory, "cell").join(index, ["bucket", "hash", "digest", "slice"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))
