"""Quality filtering by importance resampling with hashed n-gram models.

Two bags of hashed n-grams are fitted: one on texts that are known to be good, one on the whole corpus.
A document's importance weight is the ratio of its probabilities under the two, and documents are drawn
by these weights without replacement: adding Gumbel noise to the log weights and keeping the largest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import read_table, written

# Letters, digits and non-ASCII characters form one kind of token, runs of other visible ones the other.
_TOKENS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")


def ngram_buckets(text: str | None, buckets: int) -> np.ndarray:
    """Hashed tokens and pairs of neighbouring tokens; bucket 0 is kept for a token that repeats at once."""
    tokens = np.fromiter(map(crc32, _TOKENS.findall((text or "").encode("utf-8"))), dtype=np.int64)
    pairs = 1 + (tokens[:-1] * 31 + tokens[1:] * 17 + 7) % (buckets - 1)
    pairs[tokens[:-1] == tokens[1:]] = 0
    return np.concatenate([1 + tokens % (buckets - 1), pairs])


def ngram_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts: ``buckets`` numbers, whatever the size of the table."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(ngram_buckets(text, buckets), minlength=buckets)
        seen = np.nonzero(total)[0]
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    sums = docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets)
    for row in sums.collect():
        counts[row.bucket] = row.n
    return counts


def largest(scores: DataFrame, column: str, count: int, bins: int = 1024) -> float:
    """The ``count``-th largest value of a column, found by counting values in ever finer bins."""
    low, high = scores.agg(F.min(column), F.max(column)).first()
    while high > low:
        width = (high - low) / bins
        if low + width == low:
            break
        inside = scores.filter(F.col(column).between(low, high))
        place = F.least(F.lit(bins - 1), F.floor((F.col(column) - low) / width)).alias("place")
        above = scores.filter(F.col(column) > high).count()
        found = inside.groupBy(place).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("a"), F.max(column).alias("b"))
        for row in sorted(found.collect(), key=lambda r: -r.place):
            above += row.n
            if above >= count:
                low, high = row.a, row.b
                break
    return low


def resample(docs: DataFrame, good: DataFrame, good_share: float, buckets: int = 10_000, seed: int = 11) -> DataFrame:
    """(doc_id, log_weight, sampled) for every document.

    ``good`` holds texts of the wanted kind and ``good_share`` their expected share in the corpus. The
    number of documents drawn is the expected number of good ones: the sum of each document's chance,
    its weight times ``good_share`` and at most 1. The noise depends on doc_id and ``seed`` alone, so
    reruns agree. Null and blank texts have weight 1, like any text that tells nothing. Columns other than
    doc_id and text are ignored; an empty table gives an empty result.
    """
    wanted, corpus = (ngram_counts(d, buckets) + 1 for d in (good, docs))
    ratio = np.log(wanted / wanted.sum()) - np.log(corpus / corpus.sum())

    @F.pandas_udf("double")
    def log_weight(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratio[ngram_buckets(t, buckets)].sum()) for t in texts], dtype="float64")

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scores = written(
        docs.select("doc_id", log_weight("text").alias("log_weight"))
        .withColumn("drawn", F.col("log_weight") - F.log(-F.log(uniform))),
        "importance_weights",
    )
    chance = F.least(F.lit(1.0), F.exp(F.least(F.lit(0.0), F.col("log_weight") + float(np.log(good_share)))))
    expected = scores.agg(F.sum(chance)).first()[0]
    if expected is None:
        return scores.select("doc_id", "log_weight", F.lit(False).alias("sampled"))
    threshold = largest(scores, "drawn", max(1, round(expected)))
    return scores.select("doc_id", "log_weight", (F.col("drawn") >= threshold).alias("sampled"))


def resample_by_labels(docs: DataFrame, texts: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """``resample`` with the labelled documents of quality 1 as the good texts.

    ``texts`` holds the labelled documents. At most ``max_labelled`` labels are used, chosen by a hash of
    the doc_id; this bound keeps the join with the texts a broadcast of a few hundred kilobytes. Without any
    good text there is nothing to compare with: every document then has weight 1 and is drawn.
    """
    sample = (
        labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    )
    good_share = sample.agg(F.avg("quality")).first()[0]
    good = texts.select("doc_id", "text").join(F.broadcast(sample.filter("quality = 1")), "doc_id")
    if not good_share or good.isEmpty():
        return docs.select("doc_id", F.lit(0.0).alias("log_weight"), F.lit(True).alias("sampled"))
    return resample(docs, good, good_share)


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weights of all documents and which of them are drawn."""
    documents = read_table(spark, folder, "documents")
    return resample_by_labels(documents, documents, read_table(spark, folder, "labels"))
