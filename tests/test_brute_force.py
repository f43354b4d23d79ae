"""Queries without reference SQL, checked against plain-Python versions of their definitions."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from orderlens.plans import loads, operator_reports, order_lifecycle, tables
from orderlens.plans.sql_common import with_base
from tests.conftest import data_dir, duck

FOLDERS = ["sf0.01", "odd"]


def _whole(text):
    if text is None or not isinstance(text, str):
        return None
    body = text[1:] if text[:1] in "+-" else text
    if not body or not body.isascii() or not body.isdigit():
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def flat_rows(path):
    return duck(path).execute(with_base("SELECT * FROM flat")).fetchdf()


def store_rows(path):
    return duck(path).execute(with_base("SELECT * FROM store")).fetchdf()


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_matches_run_by_run_loading(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    flat = flat_rows(path)
    flat = flat[
        (flat.action == "UPDATE") & (flat.entity == "Order") & flat.bad_field.isna()
        & ~((flat.old_status_id == flat.new_status_id).fillna(False).astype(bool)
            | (flat.old_status_id.isna() & flat.new_status_id.isna()))
    ]
    runs = con.execute(
        "SELECT batch_seq, any_value(feed) AS feed, min(window_start) AS ws, max(window_end) AS we "
        "FROM log_pages GROUP BY 1 ORDER BY 1"
    ).fetchall()
    table = {}
    for batch, feed, ws, we in runs:
        lo, hi = pd.Timestamp(ws), pd.Timestamp(we)
        rows = flat[(flat.batch_seq == batch) & (flat.performer_kind == feed)]
        rows = rows[(rows.created_at >= lo) & (rows.created_at <= hi)]
        rows = rows.sort_values(["page_number", "pos"]).drop_duplicates("id", keep="last")
        for r in rows.itertuples(index=False):
            arrival = (r.batch_seq, r.page_number, r.pos)
            old = table.get(r.id)
            if old is None or arrival >= old["arrival"]:
                table[r.id] = {"arrival": arrival, "created_at": r.created_at, "resp": r.new_resp_user_id,
                               "user_id": None if pd.isna(r.performer_id) else int(r.performer_id)}
        if feed == "OrderTriggerInterface":
            for row in table.values():
                resp = _whole(row["resp"])
                if resp is not None and lo <= row["created_at"] < hi:
                    row["user_id"] = resp
    expected = sorted((k, v["user_id"], v["arrival"]) for k, v in table.items())
    got = loads.replay_load_history(spark, path).collect()
    actual = sorted((r.id, r.user_id, tuple(r.arrival)) for r in got)
    assert actual == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_handoff_components_match_union_find(spark, folder):
    path = data_dir(folder)
    store = store_rows(path)
    people = store[(store.performer_kind == "User") & store.performer_id.notna()]
    parent = {int(p): int(p) for p in people.performer_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, group in people[people.order_id.notna()].groupby("order_id"):
        members = [int(p) for p in group.performer_id.unique()]
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for p in parent:
        comps[find(p)].append(p)
    expected = sorted((p, min(ms), len(ms)) for ms in comps.values() for p in ms)
    got = operator_reports.handoff_components(spark, path).collect()
    assert sorted(tuple(r) for r in got) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_absorption_matches_iteration(spark, folder):
    path = data_dir(folder)
    store = store_rows(path)
    moves = store[store.old_status_id.notna() & store.new_status_id.notna()]
    counts = moves.groupby(["old_status_id", "new_status_id"]).size()
    ends = [6, 7, 13, 32]
    leaving = set(int(a) for a, _ in counts.index)
    statuses = set(int(s) for s in pd.concat([store.old_status_id, store.new_status_id]).dropna())
    transient = sorted(s for s in statuses if s not in ends and s in leaving)
    prob = {e: {s: 0.0 for s in statuses} for e in ends}
    for e in ends:
        prob[e][e] = 1.0
    totals = counts.groupby(level=0).sum()
    for _ in range(20000):
        delta = 0.0
        for s in transient:
            for e in ends:
                value = sum(n / totals[s] * prob[e][int(b)] for (a, b), n in counts.items() if int(a) == s)
                delta = max(delta, abs(value - prob[e][s]))
                prob[e][s] = value
        if delta < 1e-13:
            break
    got = {(r.status_id, r.end_status_id): r.probability for r in order_lifecycle.status_absorption(spark, path).collect()}
    assert set(got) == {(s, e) for s in transient for e in ends}
    for (s, e), p in got.items():
        assert abs(p - prob[e][s]) < 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_history_versions(spark, folder):
    path = data_dir(folder)
    scanned = duck(path).execute(with_base("SELECT * FROM scanned")).fetchdf()
    scanned["uid"] = [_whole(x) for x in scanned.id]
    scanned = scanned[scanned.uid.notna()]
    run_start = scanned.groupby("batch_seq").fetched_at.min()
    expected = []
    for uid, rows in scanned.groupby("uid"):
        state, versions = None, []
        for batch, run in rows.sort_values(["batch_seq", "page_number", "pos"]).groupby("batch_seq"):
            last = run.iloc[-1]
            values = tuple(None if pd.isna(v) else v for v in (last.first_name, last.last_name, last.role_name, bool(last.banned)))
            if values != state:
                versions.append((values, run_start[batch]))
                state = values
        for i, (values, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            expected.append((int(uid), i + 1, *values, pd.Timestamp(start).to_pydatetime(),
                             None if end is None else pd.Timestamp(end).to_pydatetime(), end is None))
    got = sorted(tuple(r) for r in tables.user_history(spark, path).collect())
    assert got == sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_banned_users_with_credit(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    scanned = con.execute(with_base("SELECT * FROM scanned")).fetchdf()
    scanned["uid"] = [_whole(x) for x in scanned.id]
    scanned = scanned[scanned.uid.notna()]
    credited = con.execute(with_base("SELECT user_id, count(*) AS n FROM credited GROUP BY 1")).fetchall()
    credit = {int(u): n for u, n in credited if u is not None}
    dim = {r[0] for r in con.execute(with_base("SELECT id FROM users")).fetchall()}
    expected = []
    for uid, rows in scanned.groupby("uid"):
        rows = rows.sort_values(["batch_seq", "page_number", "pos"])
        if not rows.iloc[-1].banned or int(uid) not in credit:
            continue
        per_run = rows.groupby("batch_seq").agg(all_banned=("banned", "all"), first=("fetched_at", "min"))
        ok = per_run[~per_run.all_banned]
        since = per_run[per_run.index > (ok.index.max() if len(ok) else -math.inf)]["first"].iloc[0]
        expected.append((int(uid), pd.Timestamp(since).to_pydatetime(), credit[int(uid)], int(uid) in dim))
    got = sorted(tuple(r) for r in operator_reports.banned_users_with_credit(spark, path).collect())
    assert got == sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_conflicts(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    rows = con.execute(
        "SELECT record_id, batch_seq, page_number, pos, created_at, action, entity, performer_kind, "
        "performer, old, new, duration FROM change_records"
    ).fetchall()
    by_id = defaultdict(dict)
    for r in rows:
        by_id[r[0]][(r[1], r[2], r[3])] = r[4:]
    names = ["created_at", "action", "entity", "performer_kind", "performer", "old", "new", "duration"]
    expected = []
    for rid, copies in by_id.items():
        if len(copies) < 2:
            continue
        values = list(copies.values())
        changed = sorted(n for i, n in enumerate(names) if any(v[i] != values[0][i] for v in values))
        batches = [a[0] for a in copies]
        expected.append((rid, len(copies), min(batches), max(batches), changed))
    got = sorted((r.record_id, r.copies, r.first_batch, r.last_batch, list(r.changed_fields))
                 for r in tables_fetch(spark, path))
    assert got == sorted(expected)


def tables_fetch(spark, path):
    from orderlens.plans import fetch_audit

    return fetch_audit.replay_conflicts(spark, path).collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_answers_within_bounds(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    exact = dict(con.execute(with_base("SELECT user_id, count(DISTINCT order_id) FROM credited GROUP BY 1")).fetchall())
    est = {r.user_id: r.orders_estimate for r in operator_reports.approx_distinct_orders_per_operator(spark, path).collect()}
    assert set(est) == set(exact)
    errors = []
    for k, v in exact.items():
        bound = 3 if v <= 100 else 0.1 * v
        assert abs(est[k] - v) <= bound
        errors.append(abs(est[k] - v) / v if v else 0.0)
    assert np.mean(errors) <= 0.03

    calls = con.execute(with_base(
        "SELECT user_id, list(duration ORDER BY duration) FROM credited "
        "WHERE user_id IS NOT NULL AND duration IS NOT NULL GROUP BY 1")).fetchall()
    approx = {r.user_id: r for r in operator_reports.approx_talk_time_quantiles(spark, path).collect()}
    for uid, values in calls:
        row = approx[uid]
        assert row.calls == len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate must be one of the values"
            lo, hi = (min(ranks) - 1) / len(values), max(ranks) / len(values)
            assert lo - 0.01 <= q <= hi + 0.01


@pytest.mark.parametrize("folder", FOLDERS)
def test_expected_buyouts(spark, folder):
    path = data_dir(folder)
    absorb = {(r.status_id, r.end_status_id): r.probability for r in order_lifecycle.status_absorption(spark, path).collect()}
    current = order_lifecycle.order_current_status(spark, path).collect()
    expected = defaultdict(lambda: [0, 0.0])
    for r in current:
        if r.status_id in (6, 7, 13, 32) or (r.status_id, 6) not in absorb:
            continue
        expected[r.responsible_user_id][0] += 1
        expected[r.responsible_user_id][1] += absorb[(r.status_id, 6)]
    got = {r.responsible_user_id: (r.open_orders, r.expected_paid) for r in order_lifecycle.expected_buyouts_open_orders(spark, path).collect()}
    assert set(got) == set(expected)
    for k, (n, p) in got.items():
        assert n == expected[k][0] and abs(p - expected[k][1]) < 1e-9
