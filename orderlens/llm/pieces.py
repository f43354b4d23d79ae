"""Encoding texts into the ids of a sentencepiece byte-pair model, and decoding ids back into text.

The tokens of a text's beginnings differ only at their ends: each beginning has exactly one last token, and
what precedes that token is the encoding of a shorter beginning. So one table with the last token of every
beginning holds the whole encoding. An automaton finds the pieces that end at each character; the one that can
stand beside the token before it is the entry. The ids are then read backwards from the end of the text.

Two tokens can stand side by side if merging the characters of both never joins a symbol of one with a symbol
of the other. Each token's own merges are worked out once, so this takes only a few look-ups.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.corpus import read_table

SPACE = "▁"
NEVER = float("inf")
# Bounds on what a worker keeps: encoded words, and pairs of tokens that it has compared.
MAX_REMEMBERED = 400_000
LONGEST_KEPT_RUN = 32
# Ids after which a task hands on what it has encoded.
BATCH_IDS = 1 << 20


class Runs(dict):
    """The ids of each run of characters, encoded when first seen."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, run: str) -> tuple[int, ...]:
        ids = self.codec.encode_run(run)
        if len(run) <= LONGEST_KEPT_RUN:
            self[run] = ids
        return ids


class PieceCodec:
    """Encodes and decodes like the library, for a model that splits unknown characters into bytes.

    The model must leave texts as they are, but for a space in front.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        kinds = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
        special = {i for i, _ in kinds if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.ids = {piece: i for i, piece in kinds if i not in special}
        self.rank = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(piece[1:-1], 16): i for i, piece in kinds if model.is_byte(i)}
        self.end = model.eos_id()
        # What each id stands for; begin, end and the like stand for nothing.
        self.spelled = [b""] * len(kinds)
        for piece, i in self.ids.items():
            self.spelled[i] = piece.replace(SPACE, " ").encode("utf-8")
        for value, i in self.byte_ids.items():
            self.spelled[i] = bytes([value])
        self.led_by_space = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        # Tokens are numbered: pieces by their ids, then characters that are no pieces, as they turn up.
        self.tokens = [piece for _, piece in kinds]
        self.merges: dict[str, tuple[list, list]] = {}
        self.beside: dict[tuple[int, int], bool] = {}
        self.endings = ahocorasick.Automaton()
        self.numbers: dict[str, int] = {}
        for piece, i in self.ids.items():
            if self.own_merges(piece)[0][-1][0] == piece:
                self.endings.add_word(piece, (len(piece), i))
        for char in {c for piece in self.ids for c in piece}.difference(self.ids):
            self.endings.add_word(char, (1, self.number(char)))
        self.endings.make_automaton()
        # Where no piece goes on after a space or holds a line break, lines and words are encoded on their own, each
        # word with the spaces before it.
        apart = not any(a != SPACE == b or "\n" in (a, b) for piece in self.ids for a, b in zip(piece, piece[1:]))
        self.runs = re.compile(rf"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+" if apart else "(?s).+")
        self.known = Runs(self)

    def number(self, char: str) -> int:
        """The number of a character that is no piece; its bytes are encoded instead."""
        if char not in self.numbers:
            self.numbers[char] = len(self.tokens)
            self.tokens.append(char)
        return self.numbers[char]

    def own_merges(self, token: str) -> tuple[list, list]:
        """How merging goes on inside a token: (first symbol, rank of the next merge) and (last symbol, the same)
        after each merge. The best-ranked pair merges first, the leftmost of equals."""
        if token not in self.merges:
            symbols, first, last = list(token), [], []
            while True:
                rank, at = min(((self.rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))),
                               default=(NEVER, 0))
                first.append((symbols[0], rank))
                last.append((symbols[-1], rank))
                if rank == NEVER:
                    break
                symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            self.merges[token] = first, last
        return self.merges[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the text of both tokens is encoded as just these two."""
        before, after = self.own_merges(self.tokens[left])[1], self.own_merges(self.tokens[right])[0]
        i = j = 0
        while True:
            (a, next_left), (b, next_right) = before[i], after[j]
            across = self.rank.get(a + b, NEVER)
            if across < next_left and across <= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def encode_run(self, run: str) -> tuple[int, ...]:
        """The ids of a run of characters that no piece leaves."""
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        beside = self.beside
        if len(beside) > MAX_REMEMBERED:
            beside.clear()
        # The last token of each beginning; where no piece ends, it is the character itself.
        last: list[int | None] = [None] * (len(run) + 1)
        sizes = [1] * (len(run) + 1)
        for at, (size, token) in self.endings.iter(run):
            end = at + 1
            if last[end] is not None:
                continue
            start = end - size
            if start:
                left = last[start]
                if left is None:
                    left = last[start] = self.number(run[start - 1])
                fits = beside.get((left, token))
                if fits is None:
                    fits = beside[left, token] = self.compatible(left, token)
                if not fits:
                    continue
            last[end], sizes[end] = token, size
        found, end = [], len(run)
        while end:
            token = last[end]
            if token is not None and token < len(self.spelled):
                found.append(token)
            else:
                found.extend(self.byte_ids[b] for b in reversed(run[end - 1].encode("utf-8")))
            end -= sizes[end]
        return tuple(reversed(found))

    def encode(self, text: str) -> Iterator[int]:
        """The ids of a text with the end id."""
        spaced = SPACE + text.replace(" ", SPACE) if text else ""
        yield from chain.from_iterable(map(self.known.__getitem__, self.runs.findall(spaced)))
        yield self.end

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, without the space put in front of it."""
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")
        first = next((i for i in ids if self.spelled[i]), None)
        return text[1:] if first in self.led_by_space else text


@lru_cache(maxsize=2)
def piece_codec(model_file: str) -> PieceCodec:
    """One codec for each worker and model; what it has learned stays between batches."""
    return PieceCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids array<int>, decoded string): each text's ids with an end id, and the text they decode to.

    Both equal what the sentencepiece library gives for the byte-pair model at ``model_file``, which is sent to
    the executors. Null and empty texts have the end id alone and decode to an empty text. Repeated rows give
    repeated rows, other columns are ignored, and an empty table gives an empty result. Each document is
    encoded on its own, so nothing is shuffled.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(SparkFiles.get(name))
        for batch in batches:
            docs_seen, ids, ends, decoded = [], [], [0], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = list(codec.encode(text.as_py() or ""))
                docs_seen.append(doc)
                ids.append(np.array(own, dtype=np.int32))
                ends.append(ends[-1] + len(own))
                decoded.append(codec.decode(own))
                if ends[-1] > BATCH_IDS:
                    yield _encoded(schema, docs_seen, ids, ends, decoded)
                    docs_seen, ids, ends, decoded = [], [], [0], []
            if docs_seen:
                yield _encoded(schema, docs_seen, ids, ends, decoded)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string")


def _encoded(schema: pa.Schema, docs: list, ids: list, ends: list, decoded: list) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
    return pa.record_batch([pa.array(docs, pa.int64()), lists, pa.array(decoded, pa.string())], schema=schema)


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of all documents' ids and decoded texts, for the 32,000-piece vocabulary in ``tokenizer_dir``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_documents(read_table(spark, folder, "documents"), os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
