"""Users of any period against exact counts, and planted shifts of level."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from helpers import duck
from usagelens.operators.shifts import level_shifts, level_starts
from usagelens.plans import jobs
from usagelens.plans.reach_summaries import ReachSummaries, all_periods


def test_estimates_stay_close_to_exact_counts(spark, small_dir):
    rows = {tuple(r)[:4]: r.approx_users for r in jobs.active_users_any_period(spark, small_dir).collect()}
    exact = duck(small_dir).execute("""
        WITH used AS (
            SELECT DISTINCT CAST(timezone('Europe/Paris', timestamp) AS DATE) AS day, c.category, user_id
            FROM (SELECT timestamp, user_id, application FROM activity_batch1
                  UNION ALL SELECT timestamp, user_id, application FROM activity_batch2) a
            LEFT JOIN app_categories c USING (application) WHERE user_id IS NOT NULL),
        days AS (SELECT CAST(unnest(range(DATE '2025-10-01', DATE '2025-12-01', INTERVAL 1 DAY)) AS DATE) AS d)
        SELECT f.d, l.d, category, grouping(category) = 1, count(DISTINCT user_id)
        FROM days f JOIN days l ON f.d <= l.d JOIN used ON day BETWEEN f.d AND l.d
        GROUP BY GROUPING SETS ((f.d, l.d, category), (f.d, l.d))""").fetchall()
    assert set(rows) == {tuple(r[:4]) for r in exact}
    errors = np.array([abs(rows[tuple(r[:4])] / r[4] - 1) for r in exact])
    assert errors.max() <= 0.15 and (errors <= 0.05).mean() >= 0.95
    assert min(rows.values()) >= 1


def test_summaries_of_repeated_deliveries_and_of_none(spark, scratch):
    noon = dt.datetime(2025, 1, 1, 12)
    activity = spark.createDataFrame([(u, noon + dt.timedelta(days=u % 3), "chess") for u in range(30)] + [(None, noon, "chess")],
                                     "user_id int, timestamp timestamp, application string")
    lookup = spark.createDataFrame([("chess", "play"), ("chess", "play")], "application string, category string")
    periods = all_periods(spark, (noon.date(), dt.date(2025, 1, 5)))
    summaries = ReachSummaries(spark, f"{scratch}/sums")
    assert summaries.users_of(periods).count() == 0
    for part in (activity.where("user_id < 20"), activity, activity):
        summaries.add(part, lookup)
    rows = {tuple(r)[:4]: r.approx_users for r in summaries.users_of(periods).collect()}
    day = lambda n: dt.date(2025, 1, n)
    assert rows[(day(1), day(1), "play", False)] == 10 and rows[(day(1), day(5), None, True)] == 30
    assert rows[(day(2), day(4), "play", False)] == 20 and (day(4), day(5), None, True) not in rows


def cheapest_cut(x: np.ndarray, shortest: int) -> list[int]:
    """All ways to cut ``x``, one by one."""
    price = np.log(len(x)) * np.mean(np.diff(x) ** 2)
    cuts = [[0, *c] for k in range(len(x) // shortest) for c in combinations(range(1, len(x)), k)]
    cuts = [c for c in cuts if all(b - a >= shortest for a, b in zip(c, [*c[1:], len(x)]))]
    cost = lambda c: sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + price for a, b in zip(c, [*c[1:], len(x)]))
    return min(cuts, key=lambda c: (round(cost(c), 9), len(c), c))


def test_cuts_are_the_cheapest_ones():
    rnd = np.random.default_rng(4)
    for n in (3, 5, 6, 7, 11, 14):
        for _ in range(30):
            x = rnd.integers(0, 3, n) + np.repeat(rnd.integers(0, 9, n), 4)[:n] * rnd.integers(0, 2)
            want = cheapest_cut(x.astype(float), 3) if n >= 6 else [0]
            assert level_starts(x.astype(float), 3) == want == level_starts(x + 1000.0, 3)
    assert level_starts(np.full(40, 0.1)) == [0]


def test_planted_shifts_are_found(spark):
    first = dt.date(2025, 10, 1)
    noise = np.random.default_rng(1).normal(0, 1, 61)
    shifted = noise + 20 * (np.arange(61) >= 30)
    single = noise + 30 * (np.arange(61) == 30)  # one odd day is no new level
    rows = [(first + dt.timedelta(days=i), "age", name, float(v)) for name, x in (("up", shifted), ("odd", single)) for i, v in enumerate(x)]
    rows += [(first, "age", None, 5.0), (first, "age", "none", None), (dt.date(2024, 1, 1), "age", "up", 1e6)]
    found = level_shifts(spark.createDataFrame(rows[::-1], "timestamp date, dimension string, variable string, value double")).collect()
    got = {(r.variable, r.first_day): r for r in found}
    assert set(got) == {("up", first), ("up", first + dt.timedelta(days=30)), ("odd", first), (None, first)}
    second = got[("up", first + dt.timedelta(days=30))]
    assert second.change == pytest.approx(20, abs=1) and second.rows == 31 and got[("up", first)].change is None


def test_levels_of_all_segments_cover_their_days(spark, small_dir):
    rows = jobs.segment_level_shifts(spark, small_dir).collect()
    assert {r.dimension for r in rows} == {"age", "gender", "category"}
    assert all(r.rows >= 7 for r in rows if r.change is not None)
