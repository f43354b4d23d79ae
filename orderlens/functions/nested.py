"""Expressions over the nested order snapshots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def responsible_user(user_fields: Column) -> Column:
    """Id named by the first user field that carries a value; null when none does.

    A field whose ``value`` is missing or null is skipped; a null list gives null.
    """
    return F.get(F.array_compact(user_fields["value"]), 0)["id"]


def category_ids(items: Column) -> Column:
    """Category id of every cart item, in item order, repeats and nulls kept.

    Field access on an array of structs yields the array of that field (null for a null item),
    a code-generated expression, unlike a per-element lambda.
    """
    return items["sku"]["item"]["category"]["id"]


def delimited_ids(ids: Column) -> Column:
    """The comma-wrapped text form of a category list: ``,1,8,``; an empty list gives ``,,``."""
    return F.concat(F.lit(","), F.array_join(ids, ","), F.lit(","))


def has_category(ids: Column, category: str) -> Column:
    """Whole-id membership: ``18`` and ``80`` do not match ``8``. Null lists contain nothing."""
    return F.coalesce(F.array_contains(ids, F.lit(category)), F.lit(False))
