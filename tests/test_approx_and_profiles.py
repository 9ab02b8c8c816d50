"""Approximate aggregates against exact ones, and the usage-profile models."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from usagelens.operators.profiles import gender_predictions, held_out_accuracy, usage_clusters
from usagelens.plans import jobs
from usagelens.schemas import ACTIVITY_SCHEMA, CATEGORIES_SCHEMA


def test_approx_distinct_users_within_bounds(spark, odd_dir):
    exact = jobs.daily_active_users(spark, odd_dir)
    approx = jobs.approx_daily_active_users(spark, odd_dir)
    rows = exact.join(approx, exact["day"].eqNullSafe(approx["day"])
                      & exact["application"].eqNullSafe(approx["application"])).collect()
    assert len(rows) == exact.count() == approx.count()
    errors = [abs(r.approx_users - r.users) / r.users for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert min(r.approx_users for r in rows) >= 1


def test_approx_quantiles_are_values_of_the_group_near_the_exact_rank(spark, small_dir):
    from usagelens.operators.prepare import enriched_days
    from usagelens.sources.tables import read_categories
    enriched = enriched_days(jobs.union_shards(spark, small_dir), read_categories(spark, small_dir))
    groups = {}
    for r in enriched.where(F.col("mean_time_spent").isNotNull()).select(
            "timestamp", "category", "mean_time_spent").collect():
        groups.setdefault((r.timestamp, r.category), []).append(r.mean_time_spent)
    got = jobs.approx_time_spent_quantiles(spark, small_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.day, r.category)])
        n = len(values)
        assert r.p50 <= r.p90 <= r.p99
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "estimate is not a value of its group"
            tolerance = max(1, 0.01 * n)
            assert min(abs(k - target) for k in ranks) <= tolerance


def test_heavy_hitters_cover_every_large_share(spark, odd_dir):
    from usagelens.operators.activity import with_day
    got = {(r.day, r.application): r.approx_rows
           for r in jobs.approx_top_applications(spark, odd_dir).collect()}
    activity = with_day(jobs.union_shards(spark, odd_dir).where(
        F.col("timestamp").isNotNull() & F.col("application").isNotNull()))
    exact = activity.groupBy("day", "application").count().collect()
    totals = {}
    for r in exact:
        totals[r.day] = totals.get(r.day, 0) + r["count"]
    assert exact
    for r in exact:
        n, c = totals[r.day], r["count"]
        if c >= 0.05 * n:
            assert abs(got[(r.day, r.application)] - c) <= 0.01 * n
        if c < 0.04 * n:
            assert (r.day, r.application) not in got


def _planted(spark, users=400, seed=3):
    """Made-up usage with a planted signal: 'M' users favour App1, 'F' users App2."""
    rnd = random.Random(seed)
    import datetime as dt
    t = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    rows = []
    for u in range(users):
        g = "M" if u % 2 else "F"
        favourite, other = ("App1", "App2") if g == "M" else ("App2", "App1")
        for _ in range(20):
            app = favourite if rnd.random() < 0.8 else other
            rows.append((t, u, f"30-{g}", app, rnd.randint(10, 600), 1, 1, 0))
        rows.append((t, u, f"30-{g}", "App3", rnd.randint(10, 600), 1, 1, 0))
    activity = spark.createDataFrame(rows, ACTIVITY_SCHEMA)
    lookup = spark.createDataFrame([("App1", "games"), ("App2", "Games"), ("App3", "news")],
                                   CATEGORIES_SCHEMA)
    return activity, lookup


def test_gender_model_beats_the_majority_on_held_out_users(spark):
    activity, lookup = _planted(spark)
    acc = held_out_accuracy(gender_predictions(activity, lookup)).first()
    assert acc["users"] > 30
    assert acc["accuracy"] >= 0.9 > acc["majority_rate"]


def test_usage_clusters_separate_distinct_profiles(spark):
    activity, lookup = _planted(spark)
    clusters = usage_clusters(activity, lookup, k=2).collect()
    assert len(clusters) == 400
    by_cluster = {}
    for r in clusters:
        by_cluster.setdefault(r.cluster, []).append(r.user_id % 2)
    purity = sum(max(sum(v), len(v) - sum(v)) for v in by_cluster.values()) / 400
    assert purity >= 0.9
