"""Periodic runs: stretches of words that repeat themselves two or more times in a row.

Every run ends in a square, two copies of its period side by side, and the word after the second copy breaks the
repetition. The suffixes that start at both copies therefore share exactly one period of words. In a suffix array they
lie in the same interval of that common length, but in different children of it. So for each interval the suffixes of
its smaller child are taken, and the inverse suffix array tells whether the suffix one common length before or after is
in the other child. Each square found is then moved left as far as the repetition reaches, which gives the run.

The arrays of many documents are built and searched together. Words outside any repeated window are left out first;
in ordinary texts that is nearly all of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that a task searches together; one longer document is searched alone.
GROUP_WORDS = 300_000
# Suffixes looked up at once.
LOOKUPS = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _groups_begin(*keys: np.ndarray) -> np.ndarray:
    """True at the first element and wherever any key differs from the element before."""
    begins = np.ones(len(keys[0]), dtype=bool)
    begins[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return begins


def repeated_stretches(codes: np.ndarray, texts: np.ndarray, window: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in stretches that can hold a run, and the number of each one's stretch.

    Each ``window`` of words in a run occurs in it again. Words in no such window are dropped, which splits the texts
    into stretches; this goes on within the stretches until nothing more is dropped. Windows are compared by hashes:
    equal hashes of different windows keep a few words too many, never too few.
    """
    places, parts = np.arange(len(codes)), texts
    while len(places) >= window:
        ends = len(places) - window + 1
        hashes = parts[:ends].astype(np.uint64) * MIX
        for i in range(window):
            hashes = (hashes ^ codes[places[i:i + ends]].astype(np.uint64)) * MIX
            hashes ^= hashes >> np.uint64(29)
        whole = np.flatnonzero(parts[:ends] == parts[window - 1:])
        buckets = hashes[whole] >> np.uint64(42)
        whole = whole[np.bincount(buckets.astype(np.int64), minlength=1)[buckets.astype(np.int64)] > 1]
        _, which, times = np.unique(hashes[whole], return_inverse=True, return_counts=True)
        again = whole[times[which] > 1]
        steps = np.zeros(len(places) + 1, dtype=np.int64)
        np.add.at(steps, again, 1)
        np.add.at(steps, again + window, -1)
        kept = np.cumsum(steps[:-1]) > 0
        numbers = np.cumsum(_groups_begin(parts, kept))
        kept &= np.bincount(numbers)[numbers] >= shortest
        if kept.all():
            return places, parts
        places, parts = places[kept], numbers[kept]
    return places[:0], parts[:0]


class SuffixArray:
    """The sorted suffixes of several sequences, with what neighbours in that order have in common.

    ``ranks[w]`` orders the windows of 2**w words at each position; a window ends with its sequence. Equal ranks mean
    equal windows of the same sequence.
    """

    def __init__(self, codes: np.ndarray, parts: np.ndarray):
        n = self.size = len(codes)
        rank = np.unique(parts.astype(np.int64) * (int(codes.max()) + 1) + codes, return_inverse=True)[1]
        self.ranks = []
        width = 1
        while True:
            self.ranks.append(np.append(rank, -1))
            if rank.max() == n - 1:
                break
            follows = np.zeros(n, dtype=np.int64)
            if width < n:
                follows[:-width] = np.where(parts[width:] == parts[:-width], rank[width:] + 1, 0)
            rank = np.unique(rank * (n + 1) + follows, return_inverse=True)[1]
            width *= 2
        self.order = np.empty(n, dtype=np.int64)
        self.order[rank] = np.arange(n)
        self.common = np.zeros(n, dtype=np.int64)
        self.common[1:] = self.shared(self.order[:-1], self.order[1:])

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``a`` and ``b`` have in common."""
        length = np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            rank = self.ranks[level]
            same = rank[np.minimum(a + length, self.size)] == rank[np.minimum(b + length, self.size)]
            length += same.astype(np.int64) << level
        return length

    def shared_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words right before ``a`` and ``b`` are the same; ``a`` < ``b``."""
        length = np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, back = self.ranks[level], length + (1 << level)
            same = (a >= back) & (rank[np.maximum(a - back, 0)] == rank[np.maximum(b - back, 0)])
            length += same.astype(np.int64) << level
        return length

    def splits(self) -> tuple[np.ndarray, np.ndarray]:
        """For each place k in the order, the interval around it whose suffixes share ``common[k]`` words or more.

        It is split at k, its first place with that number: suffixes before k and from k on share just so many.
        """
        common = self.common.tolist()
        first, last = [0] * self.size, [self.size] * self.size
        higher: list[int] = []
        for k, length in enumerate(common):
            while higher and common[higher[-1]] > length:
                last[higher.pop()] = k
            first[k] = higher[-1] if higher else 0
            higher.append(k)
        return np.array(first), np.array(last)


def last_squares(array: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """(position, period) of every square that the next word does not go on repeating."""
    first, last = array.splits()
    at = np.flatnonzero(array.common > 0)
    first, last, depth = first[at], last[at], array.common[at]
    left_smaller = at - first <= last - at
    begin, size = np.where(left_smaller, first, at), np.where(left_smaller, at - first, last - at)
    other_from, other_to = np.where(left_smaller, at, first), np.where(left_smaller, last, at)
    place = array.ranks[-1]
    found = []
    total = np.cumsum(size)
    edges = np.searchsorted(total, np.arange(LOOKUPS, (total[-1] if len(total) else 0) + LOOKUPS, LOOKUPS), side="right")
    done = 0
    for edge in np.unique(np.append(edges, len(at))):
        sizes = size[done:edge]
        if len(sizes):
            node = np.repeat(np.arange(done, edge), sizes)
            within = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            suffix, period = array.order[begin[node] + within], depth[node]
            for copy, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
                there = place[np.where((copy >= 0) & (copy < array.size), copy, array.size)]
                hit = (there >= other_from[node]) & (there < other_to[node])
                found.append((start[hit], period[hit]))
        done = edge
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def find_runs(codes: np.ndarray, texts: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs of at least ``shortest`` words, ordered by start and period.

    ``codes`` number the words of several texts, one after another; ``texts`` says which text each belongs to.
    """
    places, parts = repeated_stretches(codes, texts, (shortest + 1) // 2, shortest)
    if not len(places):
        return places, places, places
    array = SuffixArray(codes[places], parts)
    square, period = last_squares(array)
    start = square - array.shared_before(square, square + period)
    length = square + 2 * period - start
    enough = length >= shortest
    start, length, period = start[enough], length[enough], period[enough]
    # Multiples of a period repeat over the same stretch.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = _groups_begin(start, length) if len(start) else np.zeros(0, dtype=bool)
    start, length, period = places[start[smallest]], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _search(docs: list, texts: list[list[bytes]], shortest: int) -> pa.RecordBatch:
    """The runs and collapsed text of each document of a group."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    begins = np.cumsum(sizes) - sizes
    number = defaultdict(count().__next__)
    codes = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), dtype=np.int64, count=int(sizes.sum()))
    start, length, period = find_runs(codes, np.repeat(np.arange(len(texts)), sizes), shortest)
    steps = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    kept = np.cumsum(steps[:-1]) == 0
    owner = np.searchsorted(begins, start, side="right") - 1
    collapsed = list(texts)
    for i in np.unique(owner):
        collapsed[i] = [texts[i][j] for j in np.flatnonzero(kept[begins[i]:begins[i] + sizes[i]])]
    runs = pa.StructArray.from_arrays([pa.array(start - begins[owner]), pa.array(length), pa.array(period)], fields=list(RUNS.value_type))
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int32)
    return pa.record_batch(
        [pa.array(docs, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), runs),
         pa.array([b" ".join(words).decode("utf-8") for words in collapsed], pa.string())],
        schema=pa.schema([("doc_id", pa.int64()), ("runs", RUNS), ("collapsed", pa.string())]),
    )


def periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """(doc_id, runs, collapsed) for every document.

    A run is a stretch of at least ``min_words`` words and two periods that repeats its first ``period`` words and that
    no neighbouring word continues; words are separated by spaces and \\x09-\\x0D. ``runs`` lists (start, length,
    period) by start and period, with word numbers from 0. ``collapsed`` holds the words, one space apart, that no run
    repeats. Null, empty and blank texts have no words, hence no runs and an empty collapsed text. Repeated rows give
    repeated rows, other columns are ignored, and an empty table gives an empty result. Nothing is shuffled.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, words = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc)
                texts.append((text.as_py() or "").encode("utf-8").split())
                words += len(texts[-1])
                if words >= GROUP_WORDS:
                    yield _search(ids, texts, min_words)
                    ids, texts, words = [], [], 0
        if ids:
            yield _search(ids, texts, min_words)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one with the smaller period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("below"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        periodic_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            F.col("longest.start").alias("start"),
            (-F.col("longest.below")).alias("length"),
            F.col("longest.period").alias("period"),
            F.expr("-1000 * longest.below div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
