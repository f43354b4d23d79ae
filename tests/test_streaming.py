"""Continuous loads: resuming after a stop gives the batch result, with nothing lost or doubled."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from orderlens.operators.change_store import status_change_rows, status_change_store
from orderlens.operators.credit import credit_responsible
from orderlens.operators.day_loads import change_table, merge_days
from orderlens.sources import store as store_module
from orderlens.sources.store import TableStore
from orderlens.streaming import loads as streaming
from tests.builders import change_records, record


def made_up_batches():
    """Three made-up load runs; run 3 redelivers A with an older arrival that must not win."""
    return {
        1: [
            record("A", "2024-03-01 09:00:00", 1, 10, 4, "100", 10, batch=5, pos=0),
            record("B", "2024-03-01 09:05:00", 2, 4, 3, "200", 20, batch=5, pos=1),
            record("T", "2024-03-01 09:06:00", 7, 3, 11, "200", None, resp=2, kind="OrderTriggerInterface", batch=5, pos=2),
        ],
        2: [
            record("B", "2024-03-01 09:05:00", 2, 4, 3, "250", 25, batch=6, pos=0),
            record("C", "2024-03-01 10:00:00", 3, 27, 13, None, None, batch=6, pos=1),
            record("C", "2024-03-01 10:00:00", 3, 27, 13, None, None, batch=6, pos=1),
        ],
        3: [
            record("A", "2024-03-01 09:00:00", 9, 10, 32, "999", 99, batch=4, pos=0),
            record("D", "2024-03-01 11:00:00", 4, 10, 18, "50", 5, batch=7, pos=0),
            record("T", "2024-03-01 09:06:00", 7, 3, 11, "200", None, resp="x", kind="OrderTriggerInterface", batch=7, pos=1),
        ],
    }


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_resumes_after_stop(spark):
    batches = made_up_batches()
    source = tempfile.mkdtemp(prefix="orderlens-stream-src-")
    store = TableStore.for_session(spark).workspace("stream-resume")

    def land(n):
        change_records(spark, batches[n]).coalesce(1).write.parquet(os.path.join(source, f"run={n}"))

    land(1)
    land(2)
    first = streaming.stream_feed(spark, source + "/*", store, "User", credit=False, files_per_batch=1)
    assert {r.id for r in first.collect()} == {"A", "B", "C"}
    land(3)
    final = streaming.stream_feed(spark, source + "/*", store, "User", credit=False, files_per_batch=1)
    everything = change_records(spark, [r for n in sorted(batches) for r in batches[n]])
    expected = status_change_store(everything).filter("performer_kind = 'User'")
    assert rows(final) == rows(expected)
    a = {r.id: r for r in final.collect()}["A"]
    assert a.performer_id == 1 and a.arrival.batch_seq == 5

    trig_store = TableStore.for_session(spark).workspace("stream-trigger")
    triggers = streaming.stream_feed(spark, source + "/*", trig_store, "OrderTriggerInterface", credit=True, files_per_batch=1)
    expected = credit_responsible(status_change_store(everything).filter("performer_kind = 'OrderTriggerInterface'"))
    assert rows(triggers) == rows(expected)
    assert {r.id: r.user_id for r in triggers.collect()} == {"T": 7}


def test_hourly_board_matches_batch(spark):
    batches = made_up_batches()
    source = tempfile.mkdtemp(prefix="orderlens-board-src-")
    for n in sorted(batches):
        change_records(spark, batches[n]).coalesce(1).write.parquet(os.path.join(source, f"run={n}"))
    store = TableStore.for_session(spark).workspace("board")
    board = streaming.stream_hourly_board(spark, source + "/*", store, files_per_batch=1)
    everything = change_records(spark, [r for n in sorted(batches) for r in batches[n]])
    assert rows(board) == rows(streaming.board_rows(status_change_store(everything)))


def test_an_upsert_has_more_tasks_when_it_has_more_rows(spark, monkeypatch):
    table = change_table(TableStore.for_session(spark).workspace("many-tasks"))
    records = [record(f"{n:03}", f"2024-03-01 09:{n % 60:02}:00", 1, 10, 4, pos=n) for n in range(200)]
    monkeypatch.setattr(store_module, "ROWS_PER_TASK", 10)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        changes = merge_days(table, status_change_rows(change_records(spark, records))).changes
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert changes.count() == 200 and len(changes.inputFiles()) > 10


def stored_batches(monkeypatch):
    """For each upsert of a stream from now on: whether its rows were read from stored files, and not kept in memory."""
    seen = []

    def merge(table, batch, *revise):
        seen.append(not batch.storageLevel.useMemory and all(f"{table.name}_incoming" in f for f in batch.inputFiles()))
        return merge_days(table, batch, *revise)

    monkeypatch.setattr(streaming, "merge_days", merge)
    return seen


def landed(spark, n):
    source = tempfile.mkdtemp(prefix="orderlens-stored-src-")
    change_records(spark, made_up_batches()[n]).coalesce(1).write.parquet(os.path.join(source, f"run={n}"))
    return source + "/*"


def test_the_board_stores_records_before_it_upserts_them(spark, monkeypatch):
    store, seen = TableStore.for_session(spark).workspace("stored-board"), stored_batches(monkeypatch)
    assert streaming.stream_hourly_board(spark, landed(spark, 1), store).count() == 2
    assert seen == [True] and not store.versions("logs_incoming")


def test_work_for_sessions_is_stored_before_it_is_upserted(spark, monkeypatch):
    from orderlens.streaming.sessions import stream_sessions

    store, seen = TableStore.for_session(spark).workspace("stored-sessions"), stored_batches(monkeypatch)
    assert stream_sessions(spark, landed(spark, 1), store).count() == 2
    assert seen == [True] and not store.versions("logs_incoming")


def test_a_feed_is_stored_before_it_is_upserted(spark, monkeypatch):
    store, seen = TableStore.for_session(spark).workspace("stored-feed"), stored_batches(monkeypatch)
    assert streaming.stream_feed(spark, landed(spark, 1), store, "User", credit=False).count() == 2
    assert seen == [True] and not store.versions("logs_incoming")


def test_sessions_stream_equals_the_batch_sessions_after_every_start(spark):
    from orderlens.operators.sessions import sessions
    from orderlens.streaming.sessions import closed_sessions, stream_sessions

    # Made-up work of two operators. Later runs bring a session that goes on, a row three weeks late that
    # joins two sessions, a corrected duration, and a change that turns out to be another operator's.
    runs = [
        [record("A0", "2024-03-01 09:00:00", 1, 10, 4, duration=5, batch=1, pos=0),
         record("B0", "2024-03-01 10:00:00", 2, 10, 4, duration=None, batch=1, pos=1)],
        [record("A1", "2024-03-01 09:10:00", 1, 10, 4, duration=1, batch=2, pos=0),
         record("A2", "2024-03-01 10:05:00", 1, 10, 4, duration=2, batch=2, pos=1)],
        [record("C0", "2024-03-22 08:00:00", 1, 4, 3, duration=3, batch=3, pos=0),
         record("A3", "2024-03-01 09:38:00", 1, 10, 4, duration=7, batch=3, pos=1),
         record("A0", "2024-03-01 09:00:00", 1, 10, 4, duration=50, batch=3, pos=2),
         record("B0", "2024-03-01 10:00:00", 1, 10, 4, duration=None, batch=3, pos=3)],
    ]
    source = tempfile.mkdtemp(prefix="orderlens-sessions-src-")
    store = TableStore.for_session(spark).workspace("sessions-stream")
    for n in range(len(runs)):
        change_records(spark, runs[n]).coalesce(1).write.parquet(os.path.join(source, f"run={n}"))
        got = stream_sessions(spark, source + "/*", store, files_per_batch=1)
        so_far = change_records(spark, [r for run in runs[:n + 1] for r in run])
        logs = status_change_store(so_far).filter("performer_kind = 'User'")
        assert rows(got) == rows(sessions(logs, "performer_id", "created_at", 1800, sum_col="duration"))
    assert [(r.performer_id, r.changes, r.talk_seconds) for r in got.orderBy("session_start").collect()] == [(1, 5, 60), (1, 1, 3)]

    def at(text):
        return dt.datetime.fromisoformat(f"2024-03-{text}:00")

    emitted = closed_sessions(spark, store).orderBy("emission", "session_start").collect()
    assert [(r.performer_id, r.session_start, r.session_end, r.changes, r.kind) for r in emitted] == [
        # Over once a record of 10:00 had arrived; late ones then prolonged it and joined it with the next one.
        (1, at("01 09:00"), at("01 09:00"), 1, "closed"),
        (1, at("01 09:00"), at("01 09:10"), 2, "corrected"),
        (1, at("01 09:00"), at("01 10:05"), 5, "corrected"),
    ]
    # Starting again without new files emits nothing.
    stream_sessions(spark, source + "/*", store, files_per_batch=1)
    assert closed_sessions(spark, store).count() == 3
