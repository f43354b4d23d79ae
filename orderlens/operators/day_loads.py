"""Loads into the keyed change table that rewrite only the days whose rows change."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import TRIGGER_FEED
from orderlens.functions.time import to_date_value
from orderlens.operators.change_store import feed, in_closed_window_raw, status_change_rows
from orderlens.operators.credit import credit_responsible_in_window
from orderlens.operators.upsert import upsert
from orderlens.schemas import LOGS
from orderlens.sources.day_table import DayTable, day_name
from orderlens.sources.store import TableStore, shuffles_for


def change_table(store: TableStore) -> DayTable:
    """The keyed table of status changes in ``store``."""
    return DayTable(store, "logs", LOGS)


def days_of(rows: DataFrame, moment: str) -> set[str]:
    """The names of the days on which the timestamps in ``moment`` lie."""
    return {row.day for row in rows.select(day_name(F.col(moment)).alias("day")).distinct().collect()}


class Merged(NamedTuple):
    """What a load changed: the days written anew, and each changed row as it was (``old``, null for a new row)
    and is (``new``)."""

    days: set[str]
    changes: DataFrame


def older_days(table: DayTable, batch: DataFrame) -> set[str]:
    """The days that hold older versions of the batch's rows, and perhaps other days of the batch.

    Stored spans of ids rule out most days. Only of days outside the batch's own that remain, ids are read.
    """
    incoming = table.spans(batch)
    candidates = table.days_that_may_hold(incoming.values())
    elsewhere = candidates - incoming.keys()
    if elsewhere:
        ids = table.read(elsewhere).select("id", table.moment)
        elsewhere = days_of(ids.join(batch.select("id").distinct(), "id", "left_semi"), table.moment)
    return (candidates & incoming.keys()) | elsewhere


def merge_days(
    table: DayTable,
    batch: DataFrame,
    revise: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    revised_days: Collection[str] = (),
) -> Merged:
    """Upsert ``batch`` by id and apply ``revise`` to the rows of ``revised_days`` and of the batch.

    Each call adds one version of the table, in which only the days whose rows changed are written anew. The
    changes are stored before the table is, for tables derived from it (see :class:`ChangeFeed`). ``batch`` is read
    several times and should be stored or cached.
    """
    before = table.read(older_days(table, batch) | set(revised_days))
    with shuffles_for(table.store.spark, before.count() + batch.count()):
        row = F.struct(*table.schema.names)
        old = before.select("id", row.alias("old"))
        now = revise(upsert(before, batch)).select("id", row.alias("new"))
        changed = now.join(old, "id", "left").filter(~F.col("old").eqNullSafe(F.col("new"))).select("id", "old", "new")
        changes = table.store.replace(f"{table.name}_changes", changed)
        days = {row.day for row in both_sides(changes, table.day().alias("day")).collect()}
        unchanged = table.read(days).join(changes.select("id"), "id", "left_anti")
        table.write(unchanged.unionByName(changes.select("new.*")), days)
    return Merged(days, changes)


@dataclass
class ChangeFeed:
    """The changes of ``table`` that a table derived from it does not show yet.

    A stop between a load and the update of the derived table leaves changes behind, which the next update finds
    here. So the update must lead to the same result when it sees a change twice.
    """

    table: DayTable
    derived: str

    def _versions(self) -> list[str]:
        store = self.table.store
        last = store.read_note(store.latest_path(f"{self.derived}_seen")) or ""
        return [v for v in store.versions(f"{self.table.name}_changes") if v.rsplit("/", 1)[-1] > last]

    def pending(self) -> DataFrame | None:
        versions = self._versions()
        return self.table.store.spark.read.parquet(*versions) if versions else None

    def done(self) -> None:
        """Mark all changes so far as shown, and delete those that this process stored."""
        store, versions = self.table.store, self._versions()
        if versions:
            store.write_note(f"{self.derived}_seen", versions[-1].rsplit("/", 1)[-1])
            store.retire(f"{self.derived}_seen")
            store.retire(f"{self.table.name}_changes")


def both_sides(changes: DataFrame, *columns: Column) -> DataFrame:
    """The given expressions over the rows of ``changes`` as they were and as they are, without repeats."""
    versions = changes.select(F.explode(F.array_compact(F.array("old", "new"))).alias("row")).select("row.*")
    return versions.select(*columns).distinct()


def load_window(table: DayTable, records: DataFrame, performer_kind: str, start, end) -> Merged:
    """Load one feed's changes from ``start 00:00:00`` to ``end 00:00:00``, both included.

    Loaded rows get their performer as ``user_id``. After a trigger load all rows of the window, its end
    excluded, are credited to their responsible users.
    """
    rows = status_change_rows(in_closed_window_raw(feed(records, performer_kind), start, end))
    batch = table.store.replace(f"{table.name}_incoming", rows)
    if performer_kind != TRIGGER_FEED:
        return merge_days(table, batch)
    first, last = to_date_value(start), to_date_value(end)
    window = [(first + dt.timedelta(days=n)).isoformat() for n in range((last - first).days)]
    return merge_days(table, batch, lambda logs: credit_responsible_in_window(logs, start, end), window)
