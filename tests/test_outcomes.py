"""Shifts, frequent paths, figures kept run by run, and retired versions, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from itertools import combinations

from pyspark.sql import functions as F

from orderlens.config import USER_FEED
from orderlens.operators.day_loads import change_table, load_window, merge_days
from orderlens.operators.change_store import status_change_rows
from orderlens.operators.figures import catch_up, effects_of_load, figures_table, keep_figures, shown_figures
from orderlens.operators.patterns import frequent_subsequences
from orderlens.operators.shifts import rate_periods
from orderlens.plans.backfills import retire_table_versions
from orderlens.sources.store import TableStore
from tests.builders import change_records, record, write_folder
from tests.conftest import spark_rows


def log_likelihood(days):
    n, k = sum(d[0] for d in days), sum(d[1] for d in days)
    return sum(x * math.log(x / n) for x in (k, n - k) if x)


def plain_periods(days, least_gain=10):
    gains = [2 * (log_likelihood(days[:i]) + log_likelihood(days[i:]) - log_likelihood(days)) for i in range(1, len(days))]
    if not gains or max(gains) < least_gain:
        return [days]
    cut = 1 + next(i for i, g in enumerate(gains) if g > max(gains) - 1e-9)
    return plain_periods(days[:cut]) + plain_periods(days[cut:])


def test_rate_shifts(spark):
    draw, rows, start = random.Random(2), [], dt.date(2024, 3, 1)
    levels = {1: [0.5], 2: [0.2, 0.8], 3: [0.9, 0.3, 0.9], 4: [1.0], 5: [0.0, 1.0]}
    for who, parts in levels.items():
        for part, rate in enumerate(parts):
            for day in range(20):
                if day % 7 != 6:
                    trials = draw.randint(1, 12)
                    rows.append((who, start + dt.timedelta(days=20 * part + day), trials, sum(draw.random() < rate for _ in range(trials))))
    rows.append((9, start, 1, 0))
    daily = spark.createDataFrame(rows, "user_id long, day date, trials long, hits long")
    got = {}
    for r in rate_periods(daily, "user_id").orderBy("first_day").collect():
        got.setdefault(r.user_id, []).append((r.first_day, r.last_day, r.trials, r.hits))
    for who in {r[0] for r in rows}:
        days = [(n, k, day) for w, day, n, k in rows if w == who]
        assert got[who] == [(p[0][2], p[-1][2], sum(d[0] for d in p), sum(d[1] for d in p)) for p in plain_periods(days)]
    # The planted shifts are found on their days, and steady operators have one period.
    assert [len(got[w]) for w in (1, 2, 3, 4, 5, 9)] == [1, 2, 3, 1, 2, 1] and got[2][1][0] == start + dt.timedelta(days=20)


def test_frequent_subsequences(spark):
    draw = random.Random(5)
    sequences = [tuple(draw.choice([10, 4, 4, 3, 6]) for _ in range(draw.randint(0, 7))) for _ in range(200)]
    rows = [(list(s), 1, int(6 in s)) for s in sequences]
    got = {tuple(r.pattern): (r.n, r.marked) for r in frequent_subsequences(spark.createDataFrame(rows, "items array<int>, n long, marked long"), 20).collect()}
    counts: dict = {}
    for s in sequences:
        for pattern in {c for size in range(2, len(s) + 1) for c in combinations(s, size)}:
            n, marked = counts.get(pattern, (0, 0))
            counts[pattern] = n + 1, marked + (6 in s)
    assert got == {p: c for p, c in counts.items() if c[0] >= 20} and any(len(p) >= 3 for p in got)


RUNS = {
    1: [record("A", "2024-03-01 09:00:00", 1, 10, 4, duration=5, batch=1), record("B", "2024-03-01 10:00:00", 1, 4, 3, "700", batch=1, pos=1)],
    # A newer copy that leaves the figures as they are, and a new day.
    2: [record("A", "2024-03-01 09:00:00", 1, 10, 4, duration=5, new_cats=["1"], batch=2), record("C", "2024-03-02 09:00:00", 2, 4, 13, batch=2, pos=1)],
    # B turns out to be another user's; C moves to another day, so its old day is empty.
    3: [record("B", "2024-03-01 10:00:00", 1, 4, 3, "900", resp=3, batch=3), record("C", "2024-03-04 09:00:00", 2, 4, 13, batch=3, pos=1)],
}


def test_figures_are_the_same_run_by_run_and_all_at_once(spark):
    everything = change_records(spark, [r for run in RUNS.values() for r in run])
    at_once = TableStore.for_session(spark).workspace("figures_at_once")
    expected = {(r.day.day, r.user_id): (r.changes, r.approved_sum, r.talk_seconds, r.last_batch) for r in keep_figures(spark, everything, at_once).collect()}
    assert expected == {(1, 1): (1, 0.0, 5, 3), (1, 3): (1, 9.0, None, 3), (4, 2): (1, 0.0, None, 3)}

    store = TableStore.for_session(spark).workspace("figures_by_run")
    logs, figures, folders = change_table(store), figures_table(store), []
    for batch, rows in RUNS.items():
        catch_up(figures, effects_of_load(merge_days(logs, status_change_rows(change_records(spark, rows))).changes, batch))
        folders.append(figures.folders())
    assert {(r.day.day, r.user_id): tuple(r)[2:3] + tuple(r)[8:] for r in shown_figures(figures).collect()} == expected
    # The second run changed no figure of the first day, so that day's files stayed.
    assert folders[1]["2024-03-01"] == folders[0]["2024-03-01"] and folders[2].keys() == {"2024-03-01", "2024-03-04"}
    assert len(figures_table(at_once).versions()) == len(figures.versions()) == 3


def test_figures_of_a_day_share_one_file_per_run(spark):
    rows = [record(f"{run}{who:02}", f"2024-03-0{run} 09:00:00", who, 10, 4, batch=run, pos=who) for run in (1, 2) for who in range(40)]
    store = TableStore.for_session(spark).workspace("figures_files")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert keep_figures(spark, change_records(spark, rows), store).count() == len(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folders = [f.removeprefix("file:") for f in figures_table(store).folders().values()]
    assert [sum(name.endswith(".parquet") for name in os.listdir(f)) for f in folders] == [1, 1]


def test_retired_versions_are_gone_and_the_rest_reads_as_before(spark):
    rows = [record(f"{100 + d}", f"2024-03-0{d} 09:00:00", 1, 10, 4, batch=d) for d in (1, 2, 3, 5)]
    folder = write_folder(change_records(spark, rows))
    store = TableStore.for_session(spark).workspace("retire")
    got = retire_table_versions(spark, folder, "2024-03-01", "2024-03-04", 2, store).collect()
    assert [tuple(r) for r in got] == [(n, dt.date(2024, 3, n), min(n, 3), n > 2) for n in range(1, 5)]
    table = change_table(store)
    newest = spark_rows(table.read())
    assert len(newest) == 3 and len(table.versions()) == 2
    table.retire(1)
    assert spark_rows(table.read()) == newest and len(table.versions()) == 1
    # Another store object did not write these files and leaves them alone.
    change_table(TableStore(spark, store.root)).retire(1)
    assert spark_rows(table.read()) == newest


def test_a_load_reads_only_days_that_can_hold_its_ids(spark):
    store = TableStore.for_session(spark).workspace("spans")
    table = change_table(store)
    rows = [record(f"{100 * d + n}", f"2024-03-0{d} 0{n}:00:00", 1, 10, 4, batch=1, pos=n) for d in range(1, 8) for n in range(3)]
    records = change_records(spark, rows)
    load_window(table, records, USER_FEED, "2024-03-01", "2024-03-08")
    asked = []
    read = table.read
    table.read = lambda days=None, version=None: asked.append(days) or read(days, version)
    late = record("301", "2024-03-05 01:30:00", 2, 10, 4, batch=2)
    merged = merge_days(table, status_change_rows(change_records(spark, [late])))
    assert merged.days == {"2024-03-03", "2024-03-05"}
    assert None not in asked[:-1] and set().union(*asked[:-1]) == {"2024-03-03", "2024-03-05"}
    assert {r.id: r.created_at.day for r in read().filter(F.col("id") == "301").collect()} == {"301": 5}
    assert read().count() == len(rows) and all(os.path.isdir(f.removeprefix("file:")) for f in table.folders().values())
