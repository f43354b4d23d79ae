"""What the corpus operators share: reading a table, words, folds, and tables written on the way."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.store import TableStore


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def fold(column: str, folds: int) -> Column:
    """A stable fold number: crc32 of the id written as text, modulo ``folds``."""
    return (F.crc32(F.col(column).cast("string").cast("binary")) % folds).cast("int")


def hash_range_edges(parts: int) -> np.ndarray:
    """Where ``parts`` equal ranges of unsigned 64-bit hashes begin, but for the first."""
    return np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)


def pack_numbers(values: np.ndarray) -> bytes:
    """Whole numbers from 0 up in as many bytes each as the largest needs; the first byte says how many.

    The numbers' last bytes come first, then the next ones and so on: their mostly empty first bytes then
    lie together and vanish when a shuffle or a file compresses them.
    """
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack_numbers(packed: bytes) -> np.ndarray:
    narrow = np.frombuffer(packed, dtype=np.uint8, offset=1).reshape(packed[0], -1)
    wide = np.zeros((narrow.shape[1], 8), dtype=np.uint8)
    wide[:, :packed[0]] = narrow.T
    return wide.view("<u8")[:, 0]


def words(text: str | None) -> list[bytes]:
    """Runs of characters other than space and \\x09-\\x0D, with A-Z lower-cased, as UTF-8.

    ``bytes`` methods touch ASCII only, so other letters and other kinds of space stay as they are.
    """
    return (text or "").encode("utf-8").lower().split()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    return TableStore.for_session(df.sparkSession).workspace("corpus").replace(name, df)
