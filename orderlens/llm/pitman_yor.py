"""Text probabilities from a hierarchical Pitman-Yor language model.

Every previous word is a context with a restaurant of its own, in which the next word is drawn. All context
restaurants share one parent, whose own parent gives each word the same chance. Seating is sampled by Gibbs
sweeps: each sweep seats the customers of every (context, word) pair anew, given the tables of the sweep before
in the whole corpus, and tables send customers to the parent. Predictive probabilities are averaged over sweeps.

The work is divided twice. Pairs are dealt out by a hash of both words, so that no part gets all pairs of a
frequent word; a part holds the corpus count of its pairs and samples their seating. Words are dealt out by hash
ranges; the home of a word adds up its tables from all parts, as a context and as a next word, seats it in the
parent, and tells the sums to the parts that hold pairs of it. Parts and homes exchange packed arrays through
shuffles; nothing is gathered in one place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import fold, hash_range_edges, pack_numbers, read_table, unpack_numbers, words

BATCH_TOKENS = 1_500_000
# No word contains a line break, so this token stands for the end of a text alone.
END = b"\n"
SWEEPS, BURN_IN = 5, 2
# Discount and strength of the context restaurants and of their parent.
DISCOUNT, STRENGTH = 0.8, 5.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.7, 100.0
# Probabilities travel as whole steps of their base-10 logarithm, so each is off by 0.00013 of it at most.
STEPS = 4096

# What parts and homes send each other: (number of the receiver, (kind, sender, contents...)).
Message = tuple[int, tuple]


def _squeezed(data: bytes) -> tuple[int, bytes]:
    return len(data), pa.compress(data, codec="zstd", asbytes=True)


def _unsqueezed(squeezed: tuple[int, bytes]) -> bytes:
    return pa.decompress(squeezed[1], decompressed_size=squeezed[0], codec="zstd", asbytes=True)


def _pack(numbers: np.ndarray) -> tuple[int, bytes]:
    return _squeezed(pack_numbers(numbers))


def _unpack(packed: tuple[int, bytes]) -> np.ndarray:
    return unpack_numbers(_unsqueezed(packed)).astype(np.int64)


def _gaps(numbers: np.ndarray) -> tuple[int, bytes]:
    """Rising numbers as the steps between them, which compress well."""
    return _pack(np.diff(numbers, prepend=numbers.dtype.type(0)))


def _from_gaps(packed: tuple[int, bytes]) -> np.ndarray:
    return np.cumsum(unpack_numbers(_unsqueezed(packed)), dtype=np.uint64)


def pair_parts(contexts: np.ndarray, following: np.ndarray, parts: int) -> np.ndarray:
    """The part that holds each pair of hashed words."""
    mixed = (contexts * np.uint64(0x9E3779B97F4A7C15) ^ following) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _batch_messages(batch: tuple[int, int], docs: list[tuple[int, bool, np.ndarray]], parts: int) -> Iterator[Message]:
    """One batch's texts to the part that will score them, and its different pairs to the parts that hold them."""
    home = (batch[0] + batch[1]) % parts
    tokens = np.concatenate([t for *_, t in docs])
    lengths = np.array([len(t) for *_, t in docs])
    held_out = np.array([h for _, h, _ in docs])
    vocabulary, word = np.unique(tokens, return_inverse=True)
    # Every text closes with the end token, which is also the context of the next text's first word.
    pairs, code = np.unique(np.roll(word, 1) * len(vocabulary) + word, return_inverse=True)
    context, following = np.divmod(pairs, len(vocabulary))
    part = pair_parts(vocabulary[context], vocabulary[following], parts)
    order = np.argsort(part, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    learned = np.bincount(code, weights=np.repeat(~held_out, lengths), minlength=len(pairs))[order]
    # The order of a text's tokens no longer matters; sorted, they are stored as steps from a rising start.
    by_text = np.repeat(np.arange(len(docs)) * len(pairs), lengths)
    ids = np.array([d for d, *_ in docs], dtype=np.int64).tobytes()
    yield home, ("texts", batch, ids, held_out.tobytes(), _pack(lengths), _gaps(np.sort(by_text + place[code])))
    context, following = context[order], following[order]
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for to, (i, j) in enumerate(zip(cuts, cuts[1:])):
        if i < j:
            used, both = np.unique(np.concatenate([context[i:j], following[i:j]]), return_inverse=True)
            keys = both[: j - i] * len(used) + both[j - i :]
            yield int(to), ("pairs", batch, home, _gaps(vocabulary[used]), _gaps(keys), _pack(learned[i:j]))


def pack_documents(parts: int, split: int, docs: Iterable[Row]) -> Iterator[Message]:
    """Messages of batches of about ``BATCH_TOKENS`` tokens; a text's tokens are its lower-cased words and one end."""
    kept, size, number = [], 0, 0
    for doc, held, text in docs:
        found = np.fromiter(map(xxhash.xxh64_intdigest, chain(words(text), [END])), dtype=np.uint64)
        kept.append((doc, bool(held), found))
        size += len(found)
        if size >= BATCH_TOKENS:
            yield from _batch_messages((split, number), kept, parts)
            kept, size, number = [], 0, number + 1
    if kept:
        yield from _batch_messages((split, number), kept, parts)


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables at which the customers of each word sit, seated in turn.

    ``pull`` is the weight of a new table for the word. The first customer opens one. Later customers
    decide one by one at first, then in blocks of a sixteenth of those seated, so that a word with a
    billion customers takes a few hundred steps.
    """
    order = np.argsort(-customers, kind="stable")
    left, weight = customers[order], pull[order]
    tables = (left > 0).astype(np.float64)
    seated = 1
    while (n := int(np.searchsorted(-left, -seated))) > 0:
        block = max(1, seated // 16)
        chance = weight[:n] / (weight[:n] + np.maximum(seated - discount * tables[:n], 1e-9))
        tables[:n] += rng.binomial(np.minimum(left[:n] - seated, block).astype(np.int64), chance)
        seated += block
    result = np.empty_like(tables)
    result[order] = tables
    return result


class HeldPairs:
    """The corpus counts of the pairs in one part, and the words they consist of."""

    def __init__(self, part: int, asked: list[tuple]):
        self.part, self.asked = part, sorted(asked, key=lambda a: a[0])
        local = [_from_gaps(a[2]) for a in self.asked]
        self.words, place = np.unique(np.concatenate(local), return_inverse=True)
        starts = np.cumsum([0, *map(len, local)])
        keys = []
        for (*_, pairs, _), start, own in zip(self.asked, starts, local):
            context, following = np.divmod(_from_gaps(pairs).astype(np.int64), len(own))
            keys.append(place[start + context] * len(self.words) + place[start + following])
        pairs, self.pair_place = np.unique(np.concatenate(keys), return_inverse=True)
        self.pair_ends = np.cumsum(list(map(len, keys)))[:-1]
        self.context, self.word = np.divmod(pairs, len(self.words))
        counts = np.concatenate([_unpack(a[4]) for a in self.asked])
        self.customers = np.bincount(self.pair_place, weights=counts, minlength=len(pairs)).astype(np.int64)

    def to_homes(self, kind: str, parts: int, tables: np.ndarray, *more: float) -> Iterator[Message]:
        """Each word's tables in this part, as a context and as a next word, to its home."""
        opened, above = (np.bincount(x, weights=tables, minlength=len(self.words)) for x in (self.context, self.word))
        cuts = [0, *np.searchsorted(self.words, hash_range_edges(parts)), len(self.words)]
        for home, (a, b) in enumerate(zip(cuts, cuts[1:])):
            yield home, (kind, self.part, _pack(opened[a:b]), _pack(above[a:b]), *more)

    def introduce(self, parts: int) -> Iterator[Message]:
        """The words themselves and their learned counts; a word is followed as often as it occurs."""
        seated = np.bincount(self.context, weights=self.customers, minlength=len(self.words))
        cuts = [0, *np.searchsorted(self.words, hash_range_edges(parts)), len(self.words)]
        for home, (a, b) in enumerate(zip(cuts, cuts[1:])):
            yield home, ("words", self.part, _gaps(self.words[a:b]), _pack(seated[a:b]))

    def seated(self, sweep: int, before: CorpusTables) -> np.ndarray:
        """Tables of each pair. The draws depend on their arguments alone and come out the same when repeated."""
        pull = (STRENGTH + DISCOUNT * before.opened)[self.context] * before.parent[self.word]
        return seat(self.customers, pull, DISCOUNT, np.random.default_rng([sweep, self.part]))


class CorpusTables:
    """What all homes together tell a part after a sweep: corpus sums for each of the part's words."""

    def __init__(self, told: list[tuple], different: int):
        told = sorted(told, key=lambda t: t[0])
        self.opened, above, above_tables = (np.concatenate([_unpack(t[i]) for t in told]) for i in (1, 2, 3))
        above_seated, above_opened = (sum(t[i] for t in told) for i in (4, 5))
        self.new = (PARENT_STRENGTH + PARENT_DISCOUNT * above_opened) / (different + 1)
        self.parent = (above - PARENT_DISCOUNT * above_tables + self.new) / (PARENT_STRENGTH + above_seated)


def _by_receiver(messages: Iterable[Message]) -> Iterator[tuple[int, dict[str, list[tuple]]]]:
    found: dict[int, dict[str, list[tuple]]] = defaultdict(lambda: defaultdict(list))
    for to, (kind, *contents) in messages:
        found[to][kind].append(tuple(contents))
    yield from found.items()


def _start(parts: int, messages: Iterable[Message]) -> Iterator[Message]:
    """Parts introduce their words to the homes; each learned pair begins with one table."""
    for part, got in _by_receiver(messages):
        if got["pairs"]:
            held = HeldPairs(part, got["pairs"])
            yield from held.introduce(parts)
            yield from held.to_homes("tables 0", parts, held.customers > 0)


def _add_up(sweep: int, messages: Iterable[Message]) -> Iterator[Message]:
    """A home adds up the tables of its words, seats the words in the parent and answers every part."""
    for home, got in _by_receiver(messages):
        asked, tables = sorted(got["words"]), sorted(got[f"tables {sweep}"])
        local = [_from_gaps(a[1]) for a in asked]
        own, place = np.unique(np.concatenate(local), return_inverse=True)

        def total(packed: list[tuple[int, bytes]]) -> np.ndarray:
            numbers = np.concatenate([_unpack(p) for p in packed])
            return np.bincount(place, weights=numbers, minlength=len(own)).astype(np.int64)

        opened, above = total([t[1] for t in tables]), total([t[2] for t in tables])
        if sweep:
            pull = np.full(len(own), tables[0][3])
            above_tables = seat(above, pull, PARENT_DISCOUNT, np.random.default_rng([sweep, home, 1])).astype(np.int64)
        else:
            above_tables = (above > 0).astype(np.int64)
            counts = total([a[2] for a in asked])
            sums = int(counts.sum()), int((counts > 0).sum())
        for (part, *_), at in zip(asked, np.split(place, np.cumsum(list(map(len, local)))[:-1])):
            yield part, (f"sweep {sweep}", home, _pack(opened[at]), _pack(above[at]), _pack(above_tables[at]),
                         int(above.sum()), int(above_tables.sum()))
            if not sweep:
                yield part, ("counts", home, _pack(counts[at]), *sums)


def _sweep(sweep: int, parts: int, messages: Iterable[Message]) -> Iterator[Message]:
    """Parts seat the customers of their pairs, given the whole corpus's tables of the sweep before."""
    for part, got in _by_receiver(messages):
        if got["pairs"]:
            held = HeldPairs(part, got["pairs"])
            before = CorpusTables(got[f"sweep {sweep - 1}"], sum(c[3] for c in got["counts"]))
            yield from held.to_homes(f"tables {sweep}", parts, held.seated(sweep, before), before.new)


def _answer(messages: Iterable[Message]) -> Iterator[Message]:
    """For each pair of each batch its probability and the learned count of its context."""
    for part, got in _by_receiver(messages):
        if not got["pairs"]:
            continue
        held = HeldPairs(part, got["pairs"])
        counts = np.concatenate([_unpack(c[1]) for c in sorted(got["counts"])])
        learned, different = (sum(c[i] for c in got["counts"]) for i in (2, 3))
        chances = np.zeros(len(held.customers))
        before = CorpusTables(got[f"sweep {BURN_IN}"], different)
        for sweep in range(BURN_IN + 1, SWEEPS + 1):
            tables, now = held.seated(sweep, before), CorpusTables(got[f"sweep {sweep}"], different)
            back_off = (STRENGTH + DISCOUNT * now.opened)[held.context] * now.parent[held.word]
            chances += (held.customers - DISCOUNT * tables + back_off) / (STRENGTH + counts)[held.context]
            before = now
        steps = np.rint(-STEPS * np.log10(np.clip(chances / (SWEEPS - BURN_IN), None, 1))).astype(np.int64)
        for (batch, home, *_), at in zip(held.asked, np.split(held.pair_place, held.pair_ends)):
            yield home, ("answers", batch, part, _pack(steps[at]), _pack(counts[held.context[at]]),
                         learned, different)


def _score(messages: Iterable[Message]) -> Iterator[tuple]:
    for _, got in _by_receiver(messages):
        answers = defaultdict(list)
        for batch, *answer in got["answers"]:
            answers[batch].append(answer)
        for batch, ids, held_out, lengths, codes in got["texts"]:
            told = sorted(answers.pop(batch))
            learned, different = told[0][3:]
            chances = np.concatenate([_unpack(t[1]) for t in told]) / -STEPS
            counts = np.concatenate([_unpack(t[2]) for t in told])
            lengths = _unpack(lengths)
            starts = np.cumsum([0, *lengths[:-1]])
            codes = _from_gaps(codes).astype(np.int64) - np.repeat(np.arange(len(lengths)) * len(counts), lengths)
            # Every token of a text, its end included, is the context of one of the text's pairs.
            count = counts[codes]
            yield from zip(
                np.frombuffer(ids, dtype=np.int64).tolist(),
                np.frombuffer(held_out, dtype=bool).tolist(),
                lengths.tolist(),
                np.add.reduceat((count > 0).astype(np.int64), starts).tolist(),
                [learned] * len(lengths),
                np.add.reduceat(np.log10((count + 1) / (learned + different + 1)), starts).tolist(),
                np.add.reduceat(chances[codes], starts).tolist(),
            )


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every document.

    The model learns from documents where ``held_out`` is false. ``score`` is the base-10 logarithm of the
    text's probability; all words never learned from share one chance. ``base_score`` is that of single
    words with one added to every count. ``n_known`` counts the tokens that were learned from. A null or
    blank text is its end alone. Columns other than doc_id and text are ignored, and an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    if docs.isEmpty():
        return spark.createDataFrame([], schema)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One function object for all shuffles: Spark then knows that their results lie together.
    receiver = int

    def sent(messages: RDD, step: Callable) -> RDD:
        return messages.mapPartitions(step).partitionBy(parts, receiver)

    rows = docs.select("doc_id", held_out.alias("held_out"), "text").rdd
    packed = rows.mapPartitionsWithIndex(partial(pack_documents, parts)).partitionBy(parts, receiver)
    introduced = sent(packed, partial(_start, parts))
    told = [sent(introduced, partial(_add_up, 0))]
    for sweep in range(1, SWEEPS + 1):
        heard = packed.union(told[0]) if sweep == 1 else packed.union(told[0]).union(told[-1])
        tables = sent(heard, partial(_sweep, sweep, parts))
        told.append(sent(introduced.union(tables), partial(_add_up, sweep)))
    heard = packed
    for answers in [told[0], *told[BURN_IN:]]:
        heard = heard.union(answers)
    scores = packed.union(sent(heard, _answer)).mapPartitions(_score)
    return spark.createDataFrame(scores, schema, verifySchema=False)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out from learning."""
    return score_texts(read_table(spark, folder, "documents"), fold("doc_id", 7) == 2)
