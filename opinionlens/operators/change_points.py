"""Optimal cuts of a series of days into periods of steady opinion.

A cut costs the squared distances of all scores from their period's mean, and a penalty
for every period: twice the variance of all scores times the logarithm of the number of
days. Spark reduces each series to sums per day first. What one task then holds grows with
the calendar, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs this close are equal. Then fewer periods win, then earlier starts.
EQUAL_COSTS = 1e-6
#: Scores have four decimals, so sums of scores in ten-thousandths are exact.
SCALE = 10_000
PERIODS = "period int, from_day date, to_day date, tweets long, mean_compound double, change double"


def best_starts(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> list[int]:
    """First days (from 0) of the periods of the best cut, given each day's number of scores,
    their sum and the sum of their squares."""
    days = len(counts)
    n, s, q = (np.concatenate([[0.0], np.cumsum(x, dtype=np.float64)]) for x in (counts, sums, squares))
    penalty = 2 * (q[-1] / n[-1] - (s[-1] / n[-1]) ** 2) * np.log(days)

    def costs(first: int) -> np.ndarray:
        """Cost of the period from ``first`` to before each later day."""
        ends = slice(first + 1, days + 1)
        return (q[ends] - q[first]) - (s[ends] - s[first]) ** 2 / (n[ends] - n[first]) + penalty

    lowest = np.zeros(days + 1)  # of the days from each one on, with any number of periods
    for first in range(days - 1, -1, -1):
        lowest[first] = (costs(first) + lowest[first + 1 :]).min()
    limit = lowest[0] + EQUAL_COSTS

    rest = [np.append(np.full(days, np.inf), 0.0)]  # the same, with exactly 0, 1, 2, ... periods
    while rest[-1][0] > limit:
        rest.append(np.array([*((costs(first) + rest[-1][first + 1 :]).min() for first in range(days)), np.inf]))
    starts, spent = [0], 0.0
    for after in reversed(rest[1:-1]):
        first = starts[-1]
        ahead = costs(first)
        step = int(np.argmax(spent + ahead + after[first + 1 :] <= limit))
        spent += ahead[step]
        starts.append(first + 1 + step)
    return starts


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    starts = best_starts(*(days[c].to_numpy() / scale for c, scale in (("tweets", 1), ("sums", SCALE), ("squares", SCALE**2))))
    ends = [*starts[1:], len(days)]
    tweets = [int(days.tweets[a:b].sum()) for a, b in zip(starts, ends)]
    means = [int(days.sums[a:b].sum()) / SCALE / n for a, b, n in zip(starts, ends, tweets)]
    return pd.DataFrame({
        "period": range(1, len(starts) + 1), "from_day": days.day[starts].to_list(), "to_day": [days.day[b - 1] for b in ends],
        "tweets": tweets, "mean_compound": means, "change": [None, *np.diff(means)]})


def change_points(scores: DataFrame, by: Sequence[str] = ("keyword",)) -> DataFrame:
    """Periods of every series of ``scores`` (the columns ``by``, day and compound_score), one
    row each. Rows without a day or score are left out."""
    units = F.round(F.col("compound_score") * SCALE).cast("long")
    daily = scores.where("day IS NOT NULL AND compound_score IS NOT NULL").groupBy(*by, "day").agg(
        F.count("*").alias("tweets"), F.sum(units).alias("sums"), F.sum(units * units).alias("squares"))

    def cut(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        periods = _periods(days)
        for i, (name, value) in enumerate(zip(by, key)):
            periods.insert(i, name, value)
        return periods

    keys = ", ".join(f"`{c}` {daily.schema[c].dataType.simpleString()}" for c in by)
    return daily.groupBy(*by).applyInPandas(cut, f"{keys}, {PERIODS}")
