"""Grouping spelling variants: words of a corpus that differ from a more frequent one by a single character.

Words are compared through grams of variable length. A gram starts at every character and is as short as possible; only
while it is frequent among the words does it take in the next character, up to a limit. The frequent grams form a
dictionary whose size is bounded whatever the number of words.

One edit affects only the grams that reach over its place, and each word has a bound on their number. Two words that
are one edit apart share all other grams. So for each place where a word can be edited, its lists of the rarest
unaffected grams are merged: words that are on all of these lists get a common key. The bound tells how many grams must
be looked at for that. Words with a common key are then compared character by character.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import written

SHORTEST_GRAM = 2
# Lists merged for each place of an edit.
MERGED_LISTS = 5
# A gram is frequent if more than one in so many grams equals it; so there are fewer frequent grams of each length.
MAX_FREQUENT_GRAMS = 100_000
LEAST_FREQUENT = 16
WORD_END = "\n"
# Different words or grams that a task counts before it hands them on.
MAX_COUNTED = 400_000


def count_parts(rows: DataFrame, column: str, parts: Callable[[str], list]) -> DataFrame:
    """(part, n) with the total count of every part that ``parts`` finds in the texts of ``column``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counted.update(parts(text.as_py()))
                if len(counted) > MAX_COUNTED:
                    yield _counts(counted)
                    counted.clear()
        yield _counts(counted)

    partial = rows.select(F.col(column).cast("string")).filter(F.col(column).isNotNull())
    return partial.mapInArrow(count, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))


def _counts(counted: Counter) -> pa.RecordBatch:
    parts = [p.decode("latin-1") if isinstance(p, bytes) else p for p in counted]
    return pa.record_batch([pa.array(parts, pa.string()), pa.array(counted.values(), pa.int64())], names=["part", "n"])


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n): maximal runs of A-Z, a-z and \\u00C0-\\u00FF with A-Z in lower case, long and frequent enough."""
    # All these characters have a byte of their own in Latin-1, where lower() changes A-Z only.
    run = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_length)
    found = count_parts(docs, "text", lambda text: run.findall(text.encode("latin-1", "replace").lower()))
    return found.filter(F.col("n") >= min_count).withColumnRenamed("part", "word")


class VariableGrams:
    """Decomposes words into grams; ``frequent`` holds the counts of the frequent grams."""

    def __init__(self, frequent: dict[str, int], longest: int):
        self.frequent, self.longest = frequent, longest

    def decompose(self, word: str) -> list[tuple[int, str, int, int]]:
        """(count, gram, start, end) of each gram, the rarest first. The end of the word counts as a character."""
        text, found = word + WORD_END, []
        for start in range(len(text) - SHORTEST_GRAM + 1):
            end = start + SHORTEST_GRAM
            while text[start:end] in self.frequent and end - start < self.longest and end < len(text):
                end += 1
            found.append((self.frequent.get(text[start:end], 0), text[start:end], start, end))
        return sorted(found)

    def keys(self, word: str) -> set[int]:
        """One key for each set of lists that an edit somewhere in the word leaves to be merged."""
        grams = self.decompose(word)
        reach = [0] * (len(word) + 2)
        for _, _, start, end in grams:
            reach[start] += 1
            reach[end] -= 1
        affected = covering = 0
        for step in reach:
            covering += step
            affected = max(affected, covering)
        rarest = grams[:MERGED_LISTS + affected]
        merged = set()
        for at in range(len(word) + 1):
            # A character replaced or deleted at this place, and one inserted before it.
            merged.add("".join([g for _, g, start, end in rarest if not start <= at < end][:MERGED_LISTS]))
            merged.add("".join([g for _, g, start, end in rarest if not start < at < end][:MERGED_LISTS]))
        return {xxhash.xxh64_intdigest(lists) - (1 << 63) for lists in merged}


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """The grams up to ``longest`` characters that are frequent among all words, with their counts."""
    total = words.agg(F.sum(F.length("word"))).first()[0] or 0
    least = max(LEAST_FREQUENT, total // MAX_FREQUENT_GRAMS)

    def grams(word: str) -> list[str]:
        text = word + WORD_END
        return [text[i:i + n] for n in range(SHORTEST_GRAM, longest + 1) for i in range(len(text) - n + 1)]

    return {r.part: r.n for r in count_parts(words, "word", grams).filter(F.col("n") > least).collect()}


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """(word, n, near, near_n): each pair of words that one inserted, deleted or replaced character turns into one
    another, in both directions. ``words`` has distinct words of at least ``min_length`` characters and their counts."""
    # Short enough for some grams to lie beside any edit in the shortest words.
    longest = max(SHORTEST_GRAM, (min_length - 1) // 2)
    dictionary = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest))

    def merge_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = VariableGrams(dictionary.value, longest)
        for batch in batches:
            keys = [list(grams.keys(word)) for word in batch.column("word").to_pylist()]
            yield pa.record_batch([batch.column("word"), batch.column("n"), pa.array(keys, pa.list_(pa.int64()))], names=["word", "n", "keys"])

    merged = written(words.select("word", "n").mapInArrow(merge_lists, "word string, n long, keys array<long>"), "merged_lists")
    keyed = merged.select(F.explode("keys").alias("key"), "word", "n")
    other = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_edit = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    pairs = keyed.join(other, "key").filter((F.col("word") < F.col("near")) & one_edit).select("word", "n", "near", "near_n").distinct()
    turned = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), turned)))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of (word, form): where following the forms ends.

    Each step doubles the distance followed. Forms lead to ever more frequent words, so this ends after a few steps.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = written(roots.join(onward, "root", "left"), "roots")
        if step.filter(F.col("further").isNotNull()).isEmpty():
            return roots
        roots = step.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least ``min_length`` characters and ``min_count`` uses.

    ``n`` counts its uses and ``n_near`` the words one edit away. Its ``form`` is the most frequent of these, the first
    in code-point order of equals, if it is at least ``ratio`` times as frequent, else null; ``root`` is where following
    the forms ends. ``min_length`` is 5 or more. Null and empty texts have no words, repeated rows count again, other
    columns are ignored, and an empty table gives an empty result.
    """
    words = written(word_counts(docs, min_length, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("below"), "near"))
    nearest = near_words(words, min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    grouped = words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.below") >= ratio * F.col("n"), F.col("best")).alias("best"),
    )
    grouped = written(grouped.select("word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.below")).alias("form_n")), "forms")
    roots = follow_forms(grouped.filter(F.col("form").isNotNull()))
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
