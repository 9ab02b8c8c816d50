"""Days on which a daily series moves to a new lasting level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.schemas import STUDY_PERIOD

SHORTEST = 7
"""A level lasts so many rows at least."""


def level_starts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the runs of constant level begin that ``values`` are cut into.

    The cut has the smallest total of squared deviations from the runs' means and
    a price for each run, which grows with the series' day-to-day noise; ties go to
    fewer runs, then to earlier cuts. The best cut of the first i values extends the
    best cut of some fewer ones, so each is found once, from left to right.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    x = values - values[0]  # a constant added to the series changes nothing
    price = 2 * np.log(n) * np.mean(np.diff(x) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    same = 1e-12 * squares[-1]
    best, starts = np.full(n + 1, np.inf), [[] for _ in range(n + 1)]
    best[0] = 0.0
    for i in range(shortest, n + 1):
        j = np.arange(i - shortest + 1)
        total = best[j] + squares[i] - squares[j] - (sums[i] - sums[j]) ** 2 / (i - j) + price
        if np.isfinite(total).any():
            best[i] = total.min()
            starts[i] = min(([*starts[k], k] for k in np.flatnonzero(total <= best[i] + same).tolist()),
                            key=lambda cut: (len(cut), cut))
    return starts[n]


def level_shifts(series_rows: DataFrame, period: tuple[dt.date, dt.date] = STUDY_PERIOD) -> DataFrame:
    """The lasting levels of each series (dimension, variable) of daily rows.

    One row per run of days at one level, with the ``change`` against the level
    before. Rows without a value and days outside ``period`` are left out. A series
    has a row a day, so one task holds any of them whole.
    """
    def runs(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("timestamp").reset_index(drop=True)
        starts = level_starts(rows["value"].to_numpy(float))
        parts = [rows.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(rows)])]
        levels = pd.Series([p["value"].mean() for p in parts])
        return pd.DataFrame({
            "dimension": rows["dimension"].iloc[0], "variable": rows["variable"].iloc[0],
            "first_day": [p["timestamp"].iloc[0] for p in parts], "last_day": [p["timestamp"].iloc[-1] for p in parts],
            "rows": [len(p) for p in parts], "level": levels,
            "change": [None, *levels.diff().iloc[1:]]})

    days = series_rows.where(F.col("value").isNotNull() & F.col("timestamp").between(*map(F.lit, period)))
    return days.select("timestamp", "dimension", "variable", "value").groupBy("dimension", "variable").applyInPandas(
        runs, "dimension string, variable string, first_day date, last_day date, rows bigint, level double, change double")
