"""Absorption probabilities of the order-status Markov chain.

Transition counts are aggregated on the cluster; the result has at most one row per pair of
status ids, a bounded vocabulary (the CRM's statuses), not something that grows with the log.
That small matrix is solved in one pandas task: for transient states, x = (I - Q)^-1 R, where Q
holds transient-to-transient and R transient-to-end probabilities. States that cannot reach any
end get probability 0, which keeps the system non-singular.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.config import DEFAULT, KpiConfig

ABSORPTION = T.StructType(
    [
        T.StructField("status_id", T.IntegerType()),
        T.StructField("end_status_id", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
    ]
)


def transition_counts(logs: DataFrame) -> DataFrame:
    """Rows per (old, new) status, a missing side as null."""
    return logs.groupBy(F.col("old_status_id").alias("a"), F.col("new_status_id").alias("b")).agg(
        F.count(F.lit(1)).alias("n")
    )


def solve_absorption(pairs: pd.DataFrame, ends: tuple[int, ...]) -> pd.DataFrame:
    """Absorption probabilities from a table of transition counts (a, b, n); null marks an unknown side."""
    states = sorted(int(s) for s in set(pairs["a"].dropna()).union(pairs["b"].dropna()))
    moves = pairs.dropna(subset=["a", "b"]).astype("int64")
    leaving = set(moves["a"])
    transient = [s for s in states if s not in ends and s in leaving]
    if not transient:
        return pd.DataFrame({"status_id": [], "end_status_id": [], "probability": []})
    idx = {s: i for i, s in enumerate(transient)}
    totals = moves.groupby("a")["n"].sum()
    q = np.zeros((len(transient), len(transient)))
    r = np.zeros((len(transient), len(ends)))
    for a, b, n in moves[["a", "b", "n"]].itertuples(index=False):
        if a not in idx:
            continue
        p = n / totals[a]
        if b in idx:
            q[idx[a], idx[b]] += p
        elif b in ends:
            r[idx[a], ends.index(b)] += p
    # Transient states from which no end is reachable are absorbed nowhere.
    reach = r.sum(axis=1) > 0
    changed = True
    while changed:
        nxt = reach | ((q > 0) & reach[None, :]).any(axis=1)
        changed = bool((nxt != reach).any())
        reach = nxt
    x = np.zeros_like(r)
    live = np.flatnonzero(reach)
    if live.size:
        sub_q = q[np.ix_(live, live)]
        x[live] = np.linalg.solve(np.eye(live.size) - sub_q, r[live])
    rows = [
        (s, e, float(min(max(x[idx[s], j], 0.0), 1.0))) for s in transient for j, e in enumerate(ends)
    ]
    return pd.DataFrame(rows, columns=["status_id", "end_status_id", "probability"])


def status_absorption(logs: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """For every open status and each end status, the chance that an order ends there."""
    ends = tuple(cfg.end_statuses)
    table = transition_counts(logs).withColumn("_all", F.lit(0))

    # Ship the solver's code with the task, so Python workers need not import this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = solve_absorption(pdf, ends)
        return out.astype({"status_id": "int32", "end_status_id": "int32", "probability": "float64"})

    return table.groupBy("_all").applyInPandas(solve, ABSORPTION)
