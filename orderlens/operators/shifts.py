"""Lasting shifts of a daily rate, found by cutting each key's days where the two sides differ most."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _fit(hits: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """The log-likelihood of ``hits`` in ``trials`` at their own rate."""
    missed = trials - hits
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(hits > 0, hits * np.log(hits / trials), 0.0) + np.where(missed > 0, missed * np.log(missed / trials), 0.0)


def cut_points(hits: np.ndarray, trials: np.ndarray, least_gain: float) -> list[int]:
    """Where new periods begin, the first at 0. Each day has trials."""
    begins, waiting = [0], [(0, len(trials))]
    total_hits, total_trials = np.append(0, np.cumsum(hits)), np.append(0, np.cumsum(trials))
    while waiting:
        first, end = waiting.pop()
        at = np.arange(first + 1, end)
        if not len(at):
            continue
        before = _fit(total_hits[at] - total_hits[first], total_trials[at] - total_trials[first])
        after = _fit(total_hits[end] - total_hits[at], total_trials[end] - total_trials[at])
        whole = _fit(total_hits[end] - total_hits[first], total_trials[end] - total_trials[first])
        gains = 2 * (before + after - whole)
        # Gains that differ only by rounding are equal, and the earliest day wins.
        best = int(np.argmax(gains >= gains.max() - 1e-9))
        if gains[best] >= least_gain:
            cut = int(at[best])
            begins.append(cut)
            waiting += [(first, cut), (cut, end)]
    return sorted(begins)


def rate_periods(daily: DataFrame, key: str, least_gain: float = 10.0) -> DataFrame:
    """(key, first_day, last_day, trials, hits): periods between which the rate of hits shifted.

    ``daily`` has one row per key and day with ``trials`` of 1 or more and ``hits``. A period is cut before the day
    that improves a binomial fit most, if twice the gain in log-likelihood is ``least_gain`` or more. A task holds one
    key's days at a time, so its memory depends on the length of the calendar only.
    """

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        begins = cut_points(days["hits"].to_numpy(), days["trials"].to_numpy(), least_gain)
        period = np.searchsorted(begins, np.arange(len(days)), side="right")
        return days.groupby(period).agg(**{
            key: (key, "first"), "first_day": ("day", "first"), "last_day": ("day", "last"), "trials": ("trials", "sum"), "hits": ("hits", "sum"),
        })

    return daily.select(key, "day", "trials", "hits").groupBy(key).applyInPandas(
        split, f"{key} {daily.schema[key].dataType.simpleString()}, first_day date, last_day date, trials bigint, hits bigint")
