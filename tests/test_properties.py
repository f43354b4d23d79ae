"""Skew-safe operators agree with their plain definitions on random data with a hot key."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.operators import quantiles as q
from orderlens.operators.sequences import any_before, next_value, number_in_time_order, previous_non_null
from orderlens.operators.sessions import sessions

SEEDS = [1, 2, 3]


def random_rows(seed: int, n: int = 600) -> pd.DataFrame:
    """Made-up events: key 0 holds most rows; times spread over three days with repeats."""
    rng = np.random.default_rng(seed)
    base = dt.datetime(2024, 3, 1)
    keys = rng.choice([0, 1, 2, 3], size=n, p=[0.7, 0.1, 0.1, 0.1])
    secs = rng.integers(0, 3 * 86400, size=n) // rng.choice([1, 60, 900], size=n)
    value = rng.integers(0, 50, size=n).astype(float)
    value[rng.random(n) < 0.3] = np.nan
    return pd.DataFrame(
        {
            "k": keys.astype("int64"),
            "ts": [base + dt.timedelta(seconds=int(s)) for s in secs],
            "id": [f"r{i:05d}" for i in range(n)],
            "v": pd.array([None if math.isnan(x) else int(x) for x in value], dtype="Int64"),
            "flag": rng.random(n) < 0.2,
        }
    )


def to_spark(spark, pdf):
    rows = [
        (int(r.k), pd.Timestamp(r.ts).to_pydatetime(), r.id, None if pd.isna(r.v) else int(r.v), bool(r.flag))
        for r in pdf.itertuples(index=False)
    ]
    return spark.createDataFrame(rows, "k long, ts timestamp_ntz, id string, v long, flag boolean")


@pytest.mark.parametrize("seed", SEEDS)
def test_sequence_helpers_match_per_key_windows(spark, seed):
    pdf = random_rows(seed).sort_values(["k", "ts", "id"]).reset_index(drop=True)
    df = to_spark(spark, pdf)
    prev = {r.id: r.p for r in previous_non_null(df, "k", ["ts", "id"], "v", "p").collect()}
    nxt = {r.id: r.n for r in next_value(df, "k", ["ts", "id"], "ts", "n").collect()}
    before = {r.id: r.b for r in any_before(df, "k", ["ts", "id"], F.col("flag"), "b").collect()}
    for _, group in pdf.groupby("k"):
        last, seen = None, False
        ids, times = list(group.id), list(group.ts)
        for i, row in enumerate(group.itertuples(index=False)):
            assert prev[row.id] == last
            assert nxt[row.id] == (times[i + 1] if i + 1 < len(ids) else None)
            assert before[row.id] == seen
            if not pd.isna(row.v):
                last = int(row.v)
            seen = seen or bool(row.flag)


@pytest.mark.parametrize("seed", SEEDS)
def test_sessions_match_gap_rule(spark, seed):
    pdf = random_rows(seed)
    got = sorted(
        (r.k, r.session_start, r.session_end, r.changes, r.v)
        for r in sessions(to_spark(spark, pdf), "k", "ts", 1800, sum_col="v").collect()
    )
    expected = []
    for k, group in pdf.sort_values(["k", "ts"]).groupby("k"):
        current = None
        for row in group.itertuples(index=False):
            if current is None or (row.ts - current["end"]).total_seconds() > 1800:
                if current:
                    expected.append(current)
                current = {"k": k, "start": row.ts, "end": row.ts, "n": 0, "sum": None}
            current["end"] = row.ts
            current["n"] += 1
            if not pd.isna(row.v):
                current["sum"] = (current["sum"] or 0) + int(row.v)
        expected.append(current)
    expected = sorted((int(e["k"]), e["start"], e["end"], e["n"], e["sum"]) for e in expected)
    assert got == expected


@pytest.mark.parametrize("seed", SEEDS)
def test_exact_quantiles_match_numpy(spark, seed):
    pdf = random_rows(seed).dropna(subset=["v"])
    df = to_spark(spark, pdf)
    counts = q.with_running_counts(q.value_counts(df, ["k"], "v"), ["k"], "v")
    got = {
        r.k: r
        for r in counts.groupBy("k")
        .agg(
            q.value_at_rank("v", q.lower_quantile_rank(1, 2)).alias("p50"),
            q.value_at_rank("v", q.lower_quantile_rank(9, 10)).alias("p90"),
            q.exact_median("v").alias("med"),
        )
        .collect()
    }
    for k, group in pdf.groupby("k"):
        values = np.sort(group.v.astype(int).to_numpy())
        n = len(values)
        assert got[k].p50 == values[math.ceil(0.5 * n) - 1]
        assert got[k].p90 == values[math.ceil(0.9 * n) - 1]
        assert got[k].med == pytest.approx(float(np.median(values)))


@pytest.mark.parametrize("seed", SEEDS)
def test_time_order_numbering(spark, seed):
    pdf = random_rows(seed)
    got = number_in_time_order(to_spark(spark, pdf), "ts", "id", "seq").collect()
    expected = pdf.sort_values(["ts", "id"]).id.tolist()
    assert [r.id for r in got] == expected
    assert [r.seq for r in got] == list(range(1, len(expected) + 1))
