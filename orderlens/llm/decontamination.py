"""Documents that contain passages of benchmark items, by a prefix-filtered containment join."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import read_table

# ASCII digits and letters (lower-cased) and all other UTF-8 bytes above 0x7F are parts of words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters A-Z in lower case and non-ASCII characters, as UTF-8."""
    return (text or "").encode("utf-8").translate(_WORD_BYTES).split()


def item_windows(items: Iterable[tuple[str, str | None]], size: int) -> dict[tuple[bytes, ...], set[str]]:
    """Each window of ``size`` consecutive words with the items that have it; a shorter item is one window."""
    windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item, text in items:
        found = plain_words(text)
        for i in range(max(1, len(found) - size + 1) if found else 0):
            windows[tuple(found[i:i + size])].add(item)
    return windows


def rarest_word_index(windows: dict[tuple[bytes, ...], set[str]], frequency: dict[bytes, int]) -> dict:
    """Windows by their rarest word: word to [(position of the word in the window, window, items)].

    A document that contains a window contains all its words, so the one rarest in the corpus is the
    only prefix token the join needs.
    """
    index = defaultdict(list)
    for window, items in windows.items():
        at = min(range(len(window)), key=lambda i: (frequency.get(window[i], 0), window[i]))
        index[window[at]].append((at, list(window), sorted(items)))
    return dict(index)


def occurrences(found: list[bytes], index: dict) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged (start, end) word ranges of the windows that occur in a document, and their items."""
    ranges, items = [], set()
    for at, word in enumerate(found):
        if word not in index:
            continue
        for offset, window, owners in index[word]:
            start, end = at - offset, at - offset + len(window)
            if start >= 0 and end <= len(found) and found[start:end] == window:
                ranges.append((start, end))
                items.update(owners)
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged, items


def _corpus_frequency(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often the benchmark's words occur in the documents; as many rows as the vocabulary at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(w for w in plain_words(text) if w in vocabulary)
        yield pd.DataFrame({"word": list(total.keys()), "n": list(total.values())})

    counted = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in counted.collect()}


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """(doc_id, n_words, ranges, item_ids) for every document.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole of a shorter item.
    ``ranges`` lists the document's words covered by occurring windows as (start, end) positions, and
    ``item_ids`` the items these windows belong to. Every task holds the index of one benchmark block
    of about ``block_bytes`` of text; a larger benchmark takes several passes over the documents. Null
    and blank texts have no words and match nothing; an item without words or id is ignored. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / block_bytes))

    def search(block: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        windows = item_windows(((r.item, r.text) for r in rows), window_words)
        frequency = _corpus_frequency(docs, {w for window in windows for w in window})
        shared = spark.sparkContext.broadcast(rarest_word_index(windows, frequency))

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = shared.value
            for batch in batches:
                rows = []
                for doc, text in zip(batch["doc_id"], batch["text"]):
                    found = plain_words(text)
                    ranges, owners = occurrences(found, index)
                    rows.append((doc, len(found), [{"start": a, "end": b} for a, b in ranges], sorted(owners)))
                yield pd.DataFrame(rows, columns=["doc_id", "n_words", "ranges", "item_ids"])

        return docs.mapInPandas(
            find, "doc_id long, n_words long, ranges array<struct<start: long, end: long>>, item_ids array<string>"
        )

    found = search(0)
    for block in range(1, blocks):
        found = found.unionByName(search(block))
    if blocks == 1:
        return found
    return found.groupBy("doc_id", "n_words").agg(
        F.flatten(F.collect_list("ranges")).alias("ranges"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    )


def covered(ranges: str) -> Column:
    """Positions covered by an array of (start, end) ranges, overlaps counted once."""
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(ranges), zero,
        lambda seen, r: F.struct(
            F.greatest(seen["end"], r["end"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], seen["end"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        covered("ranges").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("ranges") > 0).alias("contaminated"),
    )
