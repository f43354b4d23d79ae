"""A stored table in which every day has its own folder, so a load rewrites only the days it changes.

New files go to a new folder each time. A small manifest, written last, names the current folder of
every day; until it is complete, readers see the table as it was. Each manifest is one version of the
table. One writer per table is assumed.

The manifest also holds the first and last key of each day. Keys that grow with time, like log ids, then
tell which few days can hold a given row, without a look at the others.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.store import TableStore, hadoop_fs, plain_path

UNDATED = "undated"


class Span(NamedTuple):
    """The first and last key of some rows as (length, text), which orders numbers by size; None without keys."""

    first: tuple[int, str] | None
    last: tuple[int, str] | None

    def meets(self, other: Span) -> bool:
        return None not in (self.first, other.first) and self.first <= other.last and other.first <= self.last


# The span of a day whose keys are not known: any key may be there.
EVERYTHING = Span((0, ""), (1 << 31, ""))


def day_name(moment: Column) -> Column:
    """The day of a timestamp as text; rows without one share a day of their own."""
    return F.coalesce(F.to_date(moment).cast("string"), F.lit(UNDATED))


@dataclass
class DayTable:
    """Rows of ``schema``, stored by the day of ``moment``. What reaches the driver is one row per day."""

    store: TableStore
    name: str
    schema: T.StructType
    moment: str = "created_at"
    key: str = "id"
    # Manifests read so far; a written version never changes.
    seen: dict[str, dict[str, tuple[str, Span]]] = field(default_factory=dict, repr=False, compare=False)

    def day(self) -> Column:
        return day_name(F.col(self.moment))

    def manifest(self, version: str | None = None) -> dict[str, tuple[str, Span]]:
        """The folder and the span of keys of each day, in the newest version or the given one."""
        path = version or self.store.latest_path(f"{self.name}_days")
        if path is None:
            return {}
        if path not in self.seen:
            days = json.loads(self.store.read_note(path))
            self.seen[path] = {day: (folder, _span(first, last)) for day, (folder, first, last) in days.items()}
        return self.seen[path]

    def folders(self) -> dict[str, str]:
        """The current folder of each day."""
        return {day: folder for day, (folder, _) in self.manifest().items()}

    def versions(self) -> list[str]:
        """The table's versions that can be read, oldest first."""
        return self.store.versions(f"{self.name}_days")

    def read(self, days: Collection[str] | None = None, version: str | None = None) -> DataFrame:
        """The rows of the given days, or of all."""
        folders = [f for d, (f, _) in sorted(self.manifest(version).items()) if days is None or d in days]
        if not folders:
            # The limit tells the optimizer that there are no rows, so it leaves out the steps for them.
            return self.store.spark.createDataFrame([], self.schema).limit(0)
        return self.store.spark.read.schema(self.schema).parquet(*folders)

    def spans(self, rows: DataFrame) -> dict[str, Span]:
        """The days of ``rows`` with the span of keys on each."""
        key = F.col(self.key).cast("string")
        sized = F.when(key.isNotNull(), F.struct(F.length(key).alias("size"), key.alias("key")))
        by_day = rows.groupBy(self.day().alias("day")).agg(F.min(sized).alias("first"), F.max(sized).alias("last"))
        return {row.day: _span(row.first, row.last) for row in by_day.collect()}

    def days_that_may_hold(self, spans: Iterable[Span]) -> set[str]:
        """Stored days with keys in any of ``spans``; no other day holds one of these keys."""
        wanted = list(spans)
        return {day for day, (_, span) in self.manifest().items() if any(span.meets(w) for w in wanted)}

    def write(self, rows: DataFrame, days: Collection[str] | None = None) -> DataFrame:
        """Replace the given days, or all, by ``rows``, and return the whole table. Without days, only a version
        like the last one is added."""
        found, spans = {}, {}
        if days is None or days:
            by_day = rows.select(*self.schema.names, self.day().alias("day")).hint("rebalance", F.col("day"))
            path = self.store.write(f"{self.name}_files", by_day, ["day"])
            fs, folder = hadoop_fs(self.store.spark, path)
            folders = [status.getPath() for status in fs.listStatus(folder) if status.isDirectory()]
            found = {entry.getName().removeprefix("day="): entry.toString() for entry in folders}
            if found:
                spans = self.spans(self.store.spark.read.schema(self.schema).parquet(path))
        self.publish(found, self.folders() if days is None else days, spans)
        return self.read()

    def publish(self, folders: dict[str, str], days: Collection[str], spans: dict[str, Span] | None = None) -> None:
        """Add a version in which ``days`` consist of the given folders alone; a day without a folder is gone."""
        self.publish_all([(folders, days)], spans)

    def publish_all(self, steps: Iterable[tuple[dict[str, str], Collection[str]]], spans: dict[str, Span] | None = None) -> None:
        """Add a version for each (folders, days), as :meth:`publish` does, each based on the one before."""
        current = self.manifest()
        for folders, days in steps:
            current = {day: entry for day, entry in current.items() if day not in days}
            current |= {day: (folder, (spans or {}).get(day, EVERYTHING)) for day, folder in folders.items()}
            entries = {day: (folder, *span) for day, (folder, span) in sorted(current.items())}
            self.store.write_note(f"{self.name}_days", json.dumps(entries, ensure_ascii=False))

    def retire(self, keep: int = 1) -> None:
        """Retire all but the newest ``keep`` versions that this store object wrote, and delete the files that no
        remaining version needs. ``keep`` is 1 or more. Remaining versions read as before."""
        if keep < 1:
            raise ValueError("at least one version stays")
        self.store.retire(f"{self.name}_days", keep)
        needed = {plain_path(folder) for version in self.versions() for folder, _ in self.manifest(version).values()}
        for path in filter(self.store.wrote, self.store.versions(f"{self.name}_files")):
            fs, files = hadoop_fs(self.store.spark, path)
            parts = [s.getPath().toString() for s in fs.listStatus(files) if s.isDirectory()]
            unused = [part for part in parts if not any(folder.startswith(plain_path(part)) for folder in needed)]
            for folder in [path] if len(unused) == len(parts) else unused:
                self.store.delete(folder)


def _span(first, last) -> Span:
    return Span(first and tuple(first), last and tuple(last))
