"""Token counts by a finite-state transducer compiled from a byte-pair vocabulary.

Counting needs no token ids, only how many tokens each character adds. A deterministic transducer
reads characters, and every transition carries that number, so counting is one table step per
character. States are compiled from the vocabulary when a text first needs them.

Two facts about merging by priority make this exact. A sequence of tokens is the library's own result
if and only if every adjacent pair of them encodes to itself; so each prefix of a text has one possible
last token. And where no vocabulary entry contains two adjacent characters next to each other, no merge
crosses between them, so the state after such a boundary does not depend on what came before it. A chunk
of a text can therefore be read without knowing the state in which it starts: its state map keeps the
characters before its first boundary and after its last one, and the tokens counted between them.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import read_table, text_or_empty

SPACE = "▁"
# Bounds on what a worker keeps: compiled states, and pairs and words that it has seen.
MAX_STATES = 120_000
MAX_REMEMBERED = 400_000
LONGEST_KEPT_RUN = 32
NEVER = float("inf")


class State(dict):
    """A transducer state: next character to (next state, tokens added)."""

    __slots__ = ("machine", "open", "char")

    def __init__(self, machine: Transducer, open_tokens: tuple, char: str):
        super().__init__()
        self.machine, self.open, self.char = machine, open_tokens, char

    def __missing__(self, char: str) -> tuple[State, int]:
        step = self[char] = self.machine.compile_step(self, char)
        return step


class Transducer:
    """Counts the tokens that a sentencepiece byte-pair model gives, without special tokens."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ordinary = (i for i in range(model.get_piece_size())
                    if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in ordinary}
        # For each beginning of a longer piece, the best rank among the pieces that start with it.
        self.beginnings: dict[str, float] = {}
        for piece, rank in self.rank.items():
            for n in range(len(piece)):
                self.beginnings[piece[:n]] = min(rank, self.beginnings.get(piece[:n], NEVER))
        self.inside = {piece[i:i + 2] for piece in self.rank for i in range(len(piece) - 1)}
        # Runs that start at a boundary whatever precedes them: words with the spaces before them.
        words_apart = not any(b == SPACE != a for a, b in self.inside)
        self.runs = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if words_apart else "(?s).+")
        self.known_edges: dict[str, tuple[tuple, tuple]] = {}
        self.valid_pairs: dict[tuple, bool | tuple | None] = {}
        self.run_tokens: dict[str, int] = {}
        self.restart()

    def restart(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = self.state((("", (), 0),), "")

    def trim(self) -> None:
        """Forget what was compiled or remembered once it exceeds its bound; it is rebuilt when needed."""
        if len(self.states) > MAX_STATES:
            self.restart()
        for remembered in (self.known_edges, self.valid_pairs, self.run_tokens):
            if len(remembered) > MAX_REMEMBERED:
                remembered.clear()

    def state(self, open_tokens: tuple, char: str) -> State:
        key = (open_tokens, char)
        if key not in self.states:
            self.states[key] = State(self, open_tokens, char)
        return self.states[key]

    def edges(self, token: str) -> tuple[tuple, tuple]:
        """The symbols at the token's left and right edge while it is merged: (symbol, from rank, until rank).

        Merging follows the library's rule: join the best-ranked adjacent pair, the leftmost of equals.
        Of the right edge only symbols that can begin a longer piece are listed, so tokens that what
        follows cannot tell apart have equal right edges.
        """
        if token not in self.known_edges:
            parts, now = list(token), -NEVER
            left, right = [[parts[0], now]], [[parts[-1], now]]
            while len(parts) > 1:
                rank, at = min((self.rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                now = max(now, rank)
                if at == 0:
                    left.append([parts[0] + parts[1], now])
                if at == len(parts) - 2:
                    right.append([parts[-2] + parts[-1], now])
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            spans = [tuple((symbol, start, end) for (symbol, start), (_, end) in zip(edge, [*edge[1:], ("", NEVER)]))
                     for edge in (left, right)]
            self.known_edges[token] = spans[0], tuple(s for s in spans[1] if s[0] in self.beginnings)
        return self.known_edges[token]

    def stays_apart(self, before: tuple, token: str) -> bool:
        """Whether ``token`` can follow a token with the right edge ``before``.

        It cannot if symbols that meet at their border join before either grows inside its own token.
        """
        key = (before, token)
        if key not in self.valid_pairs:
            self.valid_pairs[key] = not any(
                self.rank.get(a + b, NEVER) < a_end and self.rank[a + b] <= b_end and max(a_from, b_from) < min(a_end, b_end)
                for a, a_from, a_end in before for b, b_from, b_end in self.edges(token)[0]
            )
        return self.valid_pairs[key]

    def ahead(self, before: tuple, part: str) -> tuple | None:
        """What of the right edge ``before`` still matters to tokens that start with ``part``.

        A symbol matters if some piece joins it to the beginning of such a token. The result is None if
        no such token can follow, because its first character joins the token before it ahead of its
        earliest merge to the right. Both rules keep the number of states small.
        """
        if part not in self.beginnings:
            return None
        key = (before, part, None)
        if key not in self.valid_pairs:
            shorter = range(1, len(part) + 1)
            earliest = min([self.beginnings[part], *(self.rank.get(part[:n], NEVER) for n in shorter[1:])])
            joins = any(max(self.rank.get(a + part[0], NEVER), start) < min(end, earliest) for a, start, end in before)
            self.valid_pairs[key] = None if joins else tuple(
                s for s in before if s[0] + part in self.beginnings or any(s[0] + part[:n] in self.rank for n in shorter)
            )
        return self.valid_pairs[key]

    def compile_step(self, state: State, char: str) -> tuple[State, int]:
        """The state after ``char`` and the tokens it adds, which may be negative when tokens join.

        A state lists the tokens that may be in progress: the characters read of each, the right edge of the token before
        it, and the tokens counted before it less those counted so far.
        """
        if state.char + char not in self.inside:
            state = self.start
        read = [(part + char, before, count) for part, before, count in state.open]
        last, count = next(
            (token, count) for token, before, count in read
            if (token in self.rank or token == char) and self.stays_apart(before, token)
        )
        added = count + (1 if last in self.rank else len(char.encode("utf-8")))
        in_progress = tuple(
            (part, matters, count - added) for part, before, count in read
            if (matters := self.ahead(before, part)) is not None
        )
        return self.state((*in_progress, ("", self.edges(last)[1], 0)), char), added

    def count(self, text: str) -> int:
        """Tokens of a text that starts at a boundary. Runs seen before are read as one step."""
        total, known = 0, self.run_tokens
        for run in self.runs.findall(text):
            tokens = known.get(run)
            if tokens is None:
                self.trim()
                state, tokens = self.start, 0
                for char in run:
                    state, added = state[char]
                    tokens += added
                if len(run) <= LONGEST_KEPT_RUN:
                    known[run] = tokens
            total += tokens
        return total

    def boundary(self, text: str, positions: range) -> int | None:
        """The first of ``positions`` that no token spans."""
        return next((i for i in positions if text[i - 1:i + 1] not in self.inside), None)


class StateMap(NamedTuple):
    """What a chunk does to whatever state it starts in.

    The characters of ``head`` continue the chunk before it. With a boundary in the chunk, ``tokens`` are
    counted between its first and last one, and ``tail`` is continued by the next chunk; without one,
    ``tail`` is None.
    """

    head: str
    tokens: int
    tail: str | None


def state_map(machine: Transducer, chunk: str) -> StateMap:
    first = machine.boundary(chunk, range(1, len(chunk)))
    if first is None:
        return StateMap(chunk, 0, None)
    last = machine.boundary(chunk, range(len(chunk) - 1, 0, -1))
    return StateMap(chunk[:first], machine.count(chunk[first:last]), chunk[last:])


def compose(machine: Transducer, left: StateMap, right: StateMap) -> StateMap:
    """The state map of two neighbouring chunks. It is associative, so neighbours join in any order."""
    seam = state_map(machine, (left.head if left.tail is None else left.tail) + right.head)
    head, tokens, tail = seam
    if left.tail is not None:
        tokens += left.tokens + (machine.count(head) if tail is not None else 0)
        head, tail = left.head, head if tail is None else tail
    if right.tail is not None:
        if left.tail is None and seam.tail is None:
            return StateMap(head, right.tokens, right.tail)
        return StateMap(head, tokens + machine.count(tail) + right.tokens, right.tail)
    return StateMap(head, tokens, tail)


def total_tokens(machine: Transducer, maps: list[StateMap]) -> int:
    """Tokens of a whole text: its chunks' maps joined pairwise, level by level."""
    while len(maps) > 1:
        joined = [compose(machine, a, b) for a, b in zip(maps[::2], maps[1::2])]
        maps = joined + maps[2 * len(joined):]
    head, tokens, tail = maps[0]
    return machine.count(head) + tokens + machine.count(tail or "")


@lru_cache(maxsize=2)
def transducer(model_file: str) -> Transducer:
    """One transducer for each worker and model; its table stays between batches."""
    return Transducer(model_file)


def count_tokens(docs: DataFrame, model_file: str, max_tokens: int = 4096, chunk_chars: int = 1 << 16) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every document.

    ``n_tokens`` equals the library's count for the sentencepiece byte-pair model at ``model_file``
    without begin or end tokens; the model must keep texts as they are but for a leading space. The
    file is sent to the executors. Texts are cut into chunks of ``chunk_chars`` characters whose state
    maps are computed apart and then joined, so memory does not grow with a text. Null texts count as
    empty and have no tokens. Other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    @F.pandas_udf("head string, tokens long, tail string")
    def map_chunk(chunks: pd.Series) -> pd.DataFrame:
        machine = transducer(SparkFiles.get(name))
        return pd.DataFrame([state_map(machine, c) for c in chunks], columns=StateMap._fields)

    @F.pandas_udf("long")
    def join_maps(texts: pd.Series) -> pd.Series:
        machine = transducer(SparkFiles.get(name))
        return pd.Series([total_tokens(machine, [StateMap(m["head"], m["tokens"], m["tail"]) for m in maps])
                          for maps in texts])

    text = text_or_empty()
    spaced = F.when(text == "", "").otherwise(F.concat(F.lit(SPACE), F.translate(text, " ", SPACE)))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("spaced")), F.lit(chunk_chars))
    chunks = (
        docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), spaced.alias("spaced"))
        .select("doc_id", "n_bytes", F.explode(F.transform(starts, lambda at: F.struct(
            at.alias("at"), F.substring("spaced", at, F.lit(chunk_chars)).alias("chunk")))).alias("part"))
        .select("doc_id", "n_bytes", "part.at", map_chunk("part.chunk").alias("map"))
    )
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "map"))), lambda part: part["map"])
    return (
        chunks.groupBy("doc_id", "n_bytes").agg(in_order.alias("maps"))
        .select("doc_id", "n_bytes", join_maps("maps").alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > max_tokens)
    )


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents for the 32,000-piece vocabulary in ``tokenizer_dir``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
