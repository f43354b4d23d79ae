"""Operator work sessions kept current from a stream of change records, and the sessions that are over.

Each micro-batch upserts the operators' status changes into the keyed table (last arrival wins). A change can only
alter sessions within one idle time of it, so just the days around the changed rows are read and their sessions
computed anew, with the skew-safe batch operator. A row that arrives weeks late, a corrected copy and a session that
spans a restart all give what a batch run over the same rows gives. Sessions are stored by the day on which they start.

A session is over once records more than the idle time younger than its last change have arrived: then no record in
order can extend it. It is emitted once, to a table that only grows. A record that arrives late after all can still
change a session that was emitted; the new version is then emitted as a correction of the old one, or, if the session
became part of another, the old one is emitted as withdrawn.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import USER_FEED
from orderlens.operators.change_store import feed, status_change_rows
from orderlens.operators.day_loads import ChangeFeed, both_sides, change_table, days_of
from orderlens.operators.sessions import sessions
from orderlens.sources.day_table import UNDATED, DayTable
from orderlens.sources.store import TableStore, shuffles_for
from orderlens.streaming.loads import VERSIONS_KEPT, change_stream, merge_batch, run_until_caught_up

SESSIONS_DDL = (
    "performer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, changes bigint, talk_seconds bigint"
)
# A session as emitted; kind is "closed", "corrected" or "withdrawn". Its emission number grows with time.
CLOSED_DDL = f"{SESSIONS_DDL}, kind string, emission bigint"
SESSION_KEY = ["performer_id", "session_start"]
FIGURES = ["session_end", "changes", "talk_seconds"]


def _sessions_of(rows: DataFrame, idle_seconds: int) -> DataFrame:
    out = sessions(rows, "performer_id", "created_at", idle_seconds, sum_col="duration")
    return out.select(
        "performer_id",
        F.col("session_start").cast("timestamp_ntz").alias("session_start"),
        F.col("session_end").cast("timestamp_ntz").alias("session_end"),
        "changes",
        F.col("duration").alias("talk_seconds"),
    )


def _days(start: Column, end: Column) -> Column:
    """A row for each day from ``start`` to ``end``."""
    return F.explode(F.sequence(F.to_date(start), F.to_date(end)))


class SessionTables:
    """The stored sessions (all as known so far) and the emitted ones, kept in step with the keyed change table."""

    def __init__(self, spark: SparkSession, store: TableStore, idle_minutes: int):
        self.spark, self.store, self.idle = spark, store, dt.timedelta(minutes=idle_minutes)
        self.changes = change_table(store)
        self.feed = ChangeFeed(self.changes, "sessions")
        # The spans of session ends tell which days hold sessions that reach into a later time.
        self.sessions = DayTable(store, "sessions", spark.createDataFrame([], SESSIONS_DDL).schema, "session_start", "session_end")
        self.emitted = DayTable(store, "closed_sessions", spark.createDataFrame([], CLOSED_DDL).schema, "session_start", "session_end")

    def days_reaching(self, moments: set[str]) -> set[str]:
        """Start days of stored sessions that may come within the idle time of any of these days."""
        found = set()
        for day in moments - {UNDATED}:
            start = dt.datetime.fromisoformat(day) - self.idle
            end = dt.datetime.fromisoformat(day) + dt.timedelta(days=1) + self.idle
            found |= {d for d, (_, span) in self.sessions.manifest().items()
                      if d <= end.date().isoformat() and span.last and span.last[1] >= str(start)}
        return found

    def refresh(self) -> set[str]:
        """Compute the sessions around changed rows anew; returns the start days of sessions that changed."""
        pending = self.feed.pending()
        own = (F.col("performer_kind") == USER_FEED) & F.col("performer_id").isNotNull() & F.col("created_at").isNotNull()
        moments = both_sides(pending, F.when(own, F.col("performer_id")).alias("performer_id"), "created_at").dropna()
        points = self.store.replace("session_moments", moments)
        near = self.days_reaching(days_of(points, "created_at"))
        idle = F.make_dt_interval(secs=F.lit(self.idle.total_seconds()))
        # Times are compared within one operator's day, so a busy operator's history is never matched with itself.
        around = points.select(
            F.col("performer_id").alias("who"), F.col("created_at").alias("moment"),
            _days(F.col("created_at") - idle, F.col("created_at") + idle).alias("date"))
        by_day = self.sessions.read(near).withColumn("day", _days(F.col("session_start"), F.col("session_end")))
        close = F.col("moment").between(F.col("session_start") - idle, F.col("session_end") + idle)
        affected = by_day.join(around, (F.col("performer_id") == F.col("who")) & (F.col("day") == F.col("date")) & close, "left_semi")
        affected = self.store.replace("affected_sessions", affected.drop("day").distinct())
        # All rows of the affected sessions, and the changed rows outside them; no other row is within the idle time.
        ranges = affected.select(
            F.col("performer_id").alias("who"), F.col("session_start").alias("begin"), F.col("session_end").alias("end"),
            _days(F.col("session_start"), F.col("session_end")).alias("date"))
        row_days = {r.day.isoformat() for r in ranges.select(F.col("date").alias("day")).union(
            points.select(F.to_date("created_at"))).distinct().collect()}
        stored = self.changes.read(row_days).filter(own)
        inside = (F.col("performer_id") == F.col("who")) & (F.to_date("created_at") == F.col("date")) & F.col("created_at").between(F.col("begin"), F.col("end"))
        changed = stored.join(points, ["performer_id", "created_at"], "left_semi").join(ranges, inside, "left_anti")
        rows = stored.join(ranges, inside, "left_semi").unionByName(changed)
        fresh = self.store.replace("fresh_sessions", _sessions_of(rows, int(self.idle.total_seconds())))
        days = days_of(affected.unionByName(fresh), "session_start")
        if days:
            kept = self.sessions.read(days).join(affected, SESSION_KEY, "left_anti")
            self.sessions.write(kept.unionByName(fresh), days)
        return days

    def emit(self, days: set[str], newest: str) -> None:
        """Emit the sessions that are over now, and what changed in those emitted before.

        Compares the stored sessions with the last emissions, so doing it again emits nothing.
        """
        over = str(dt.datetime.fromisoformat(newest) - self.idle)
        before = self.store.read_note(self.store.latest_path("closed_until")) or ""
        days = days | {d for d, (_, span) in self.sessions.manifest().items() if span.last and span.last[1] >= before}
        history = self.emitted.read(days)
        last = history.groupBy(*SESSION_KEY).agg(F.max_by(F.struct("kind", *FIGURES), "emission").alias("last")).filter("last.kind != 'withdrawn'")
        closed = self.sessions.read(days).filter(F.col("session_end") < F.lit(over).cast("timestamp_ntz"))
        compared = closed.select(*SESSION_KEY, F.struct(*FIGURES).alias("now")).join(last, SESSION_KEY, "full")
        # A late record may open an emitted session again; it is corrected once it is over for the second time.
        reopened = self.sessions.read(days).select(*SESSION_KEY, F.lit(True).alias("goes_on"))
        known = F.struct(*(F.col(f"last.{name}") for name in FIGURES))
        kind = (
            F.when(F.col("last").isNull(), "closed")
            .when(F.col("now").isNull() & F.col("goes_on").isNull(), "withdrawn")
            .when(F.col("now").isNotNull() & ~F.col("now").eqNullSafe(known), "corrected")
        )
        number = len(self.emitted.versions()) and max(int(v.rsplit("v=", 1)[1].split("-")[0]) for v in self.emitted.versions())
        news = compared.join(reopened, SESSION_KEY, "left").withColumn("kind", kind).filter(F.col("kind").isNotNull())
        shown = F.coalesce("now", known)
        news = self.store.replace("emission", news.select(
            *SESSION_KEY, *(shown[name].alias(name) for name in FIGURES), "kind", F.lit(number + 1).cast("long").alias("emission")))
        changed = days_of(news, "session_start")
        if changed:
            self.emitted.write(self.emitted.read(changed).unionByName(news), changed)
        self.store.write_note("closed_until", over)

    def tidy(self) -> None:
        """Mark the changes as shown and delete what later steps of this process no longer need."""
        self.feed.done()
        for table in (self.changes, self.sessions, self.emitted):
            if table.versions():
                table.retire(keep=VERSIONS_KEPT)
        for name in ("session_moments", "affected_sessions", "fresh_sessions", "emission", "closed_until"):
            self.store.retire(name)


def stream_sessions(
    spark: SparkSession, source: str, store: TableStore, idle_minutes: int = 30, files_per_batch: int | None = None
) -> DataFrame:
    """Run the session stream over every new file under ``source`` and return all sessions so far.

    :func:`closed_sessions` reads what was emitted.
    """
    tables = SessionTables(spark, store, idle_minutes)

    def handle(batch: DataFrame, _epoch: int) -> None:
        newest = batch.select(F.max(F.col("created_at").try_cast("timestamp_ntz")).cast("string")).first()[0]
        seen = store.read_note(store.latest_path("newest_record")) or ""
        newest = max(seen, newest or "")
        merged = merge_batch(tables.changes, status_change_rows(feed(batch, USER_FEED)))
        with shuffles_for(spark, merged.changes.count()):
            days = tables.refresh()
            if newest:
                tables.emit(days, newest)
        if newest:
            store.write_note("newest_record", newest)
        tables.tidy()

    run_until_caught_up(change_stream(spark, source, files_per_batch), handle, f"{store.root}/_checkpoints/sessions")
    return tables.sessions.read()


def closed_sessions(spark: SparkSession, store: TableStore) -> DataFrame:
    """Every session that a stream into ``store`` has emitted: once when it was over, and again as "corrected" or
    "withdrawn" if a late record changed it afterwards."""
    return SessionTables(spark, store, 0).emitted.read()


def operator_sessions(spark: SparkSession, sf_dir: str, store: TableStore | None = None) -> DataFrame:
    """Work sessions of each operator, read as a stream."""
    store = store if store is not None else TableStore.for_session(spark).workspace("operator_sessions")
    return stream_sessions(spark, f"{sf_dir.rstrip('/')}/change_records.parquet", store)
