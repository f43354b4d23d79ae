"""Ids arrive as text. These turn text into numbers only when it is a whole number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign, ASCII digits, nothing else (no blanks, no decimal point).
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def _whole(text: Column, type_name: str) -> Column:
    # Spark's own cast trims blanks and accepts "1.5", so gate it with the pattern; try_cast
    # still returns null on overflow.
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(type_name))


def whole_long(text: Column) -> Column:
    """The text as a 64-bit integer, or null when it is not a whole number in range."""
    return _whole(text, "bigint")


def whole_int(text: Column) -> Column:
    """The text as a 32-bit integer, or null when it is not a whole number in range."""
    return _whole(text, "int")


def is_unusable_number(text: Column, type_name: str = "bigint") -> Column:
    """True when the text is present but is not a whole number of the given type."""
    return text.isNotNull() & _whole(text, type_name).isNull()
