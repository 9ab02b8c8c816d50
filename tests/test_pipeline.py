"""The trend job's steps on hand-made rows, and the whole job end to end."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from usagelens.operators.prepare import hourly_means, join_categories
from usagelens.operators.series import global_moving_average, global_order, lag_index
from usagelens.plans.trends import usage_trends
from usagelens.schemas import ACTIVITY_SCHEMA, CATEGORIES_SCHEMA, RESULT_COLUMNS

UTC = dt.timezone.utc


def test_hourly_means_skip_nulls_and_keep_null_keys(spark):
    # Made-up activity: one hour of a podcast player, reported three times.
    rows = [("2025-11-03 07:00:00", "F", 61, "Podcasts", 900, 4, None, 0),
            ("2025-11-03 07:00:00", "F", 61, "Podcasts", 300, 1, None, 0),
            ("2025-11-03 07:00:00", "F", 61, "Podcasts", None, 7, None, 3),
            ("2025-11-03 07:00:00", None, 61, "Podcasts", 12, 2, 8, 2)]
    df = spark.createDataFrame(rows, "timestamp string, gender string, age bigint, "
                               "application string, time_spent bigint, times_opened bigint, "
                               "notifications_received bigint, "
                               "times_opened_after_notification bigint")
    got = {r.gender: tuple(r[4:]) for r in hourly_means(df).collect()}
    assert got == {"F": (600.0, 4.0, None, 1.0), None: (12.0, 2.0, 8.0, 2.0)}


def test_left_join_keeps_misses_and_multiplies_repeated_keys(spark):
    # Made-up applications and categories; "maps" differs from "Maps".
    hourly = spark.createDataFrame([("Maps", 5), ("maps", 6), (None, 7)],
                                   "application string, time_spent bigint")
    lookup = spark.createDataFrame([("Maps", "travel"), ("Chess", "games")], CATEGORIES_SCHEMA)
    got = {(r.time_spent, r.category) for r in join_categories(hourly, lookup).collect()}
    assert got == {(5, "travel"), (6, None), (7, None)}
    doubled = lookup.union(spark.createDataFrame([("Maps", "tools")], CATEGORIES_SCHEMA))
    got = sorted((r.time_spent, r.category or "") for r in join_categories(hourly, doubled).collect())
    assert got == [(5, "tools"), (5, "travel"), (6, ""), (7, "")]
    plan = join_categories(hourly, lookup, broadcast=True)._jdf.queryExecution().executedPlan()
    assert "BroadcastHashJoin" in plan.toString()


def test_lag_without_tie_columns(spark):
    # Made-up series; the days of the second one have a gap.
    rows = [("2025-11-03", "gender", "F", 8.5), ("2025-11-04", "gender", "F", 2.0),
            ("2025-11-01", "age", "44", 7.0), ("2025-11-09", "age", "44", 9.0),
            ("2025-11-30", "age", "44", 1.0)]
    df = spark.createDataFrame(rows, "timestamp string, criterion string, variable string, "
                               "value double")
    got = {(r.variable, r.timestamp[-2:]): r["index"] for r in lag_index(df).collect()}
    assert got == {("F", "03"): None, ("F", "04"): 8.5,
                   ("44", "01"): None, ("44", "09"): 7.0, ("44", "30"): 9.0}


def test_moving_average_frame_and_nulls(spark):
    index = [None, 35.0, None, None, None, None, None, 60.0]
    df = spark.createDataFrame([(dt.date(2021, 1, 1 + i), "c", f"v{i}", 1.0, x)
                                for i, x in enumerate(index)],
                               "timestamp date, criterion string, variable string, "
                               "value double, index double")
    got = [r.moving_avg for r in global_moving_average(df).orderBy("timestamp").collect()]
    assert got == [None, 35.0, 35.0, 35.0, 35.0, 35.0, None, 60.0]


@pytest.mark.parametrize("block_rows", [5, 7, 64])
def test_distributed_moving_average_equals_one_window(spark, block_rows):
    rnd = random.Random(block_rows)
    rows = []
    for i in range(600):
        day = dt.date(2021, 1, 1) + dt.timedelta(days=rnd.randrange(20))
        crit = rnd.choice(["age", "gender", None])
        var = rnd.choice(["a", "b", "c", None])
        rows.append((day if rnd.random() > 0.02 else None, crit, var, i % 3, i,
                     None if rnd.random() < 0.2 else rnd.random()))
    df = spark.createDataFrame(rows, "timestamp date, criterion string, variable string, "
                               "_dim int, _age int, index double").repartition(7)
    order = global_order(df)
    want = df.withColumn("want", F.avg("index").over(Window.orderBy(*order).rowsBetween(-4, 0)))
    got = global_moving_average(df, block_rows=block_rows)
    joined = got.join(want, ["_age"]).select("moving_avg", "want").collect()
    assert len(joined) == 600
    for r in joined:
        assert (r.moving_avg is None and r.want is None) or abs(r.moving_avg - r.want) < 1e-9


def _worked_example(spark):
    """Made-up activity of four users over two days, with a two-row lookup."""
    def ts(d, h):
        return dt.datetime(2021, 1, d, h, tzinfo=UTC)
    first = [(ts(1, 10), 1, "20-M", "App1", 10, 0, 0, 0),
             (ts(1, 10), 2, "20-H", "App1", 30, 0, 0, 0),
             (ts(1, 11), 1, "20-m", "App1", 50, 0, 0, 0),
             (ts(1, 11), 3, "24-f", "App2", 60, 0, 0, 0)]
    second = [(ts(1, 23), 1, "20-M", "App1", 70, 0, 0, 0),
              (ts(2, 9), 4, "36-F", "App3", 90, 0, 0, 0)]
    activity = spark.createDataFrame(first + second, ACTIVITY_SCHEMA)
    lookup = spark.createDataFrame([("App1", "Category1"), ("App2", "Category2")],
                                   CATEGORIES_SCHEMA)
    return activity, lookup


D1, D2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
# (day, criterion, variable, value, index, global moving_avg, per-series moving_avg)
WORKED = [
    (D1, "age", "15-25 ans", 35.0, None, None, None),
    (D1, "age", "15-25 ans", 60.0, 35.0, 35.0, 35.0),
    (D1, "category", "Category1", 35.0, None, 35.0, None),
    (D1, "category", "Category2", 60.0, None, 35.0, None),
    (D1, "gender", "F", 60.0, None, 35.0, None),
    (D1, "gender", "M", 35.0, None, 35.0, None),
    (D2, None, None, 90.0, None, None, None),
    (D2, "age", "15-25 ans", 70.0, 60.0, 60.0, 47.5),
    (D2, "age", "35-45 ans", 90.0, None, 60.0, None),
    (D2, "category", "Category1", 70.0, 35.0, 47.5, 35.0),
    (D2, "gender", "F", 90.0, 60.0, 51.666667, 60.0),
    (D2, "gender", "M", 70.0, 35.0, 47.5, 35.0),
]


def _rounded(rows):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows]


def _key(r):
    return tuple("" if v is None else str(v) for v in r)


@pytest.mark.parametrize("smoothing,col", [("global", 5), ("series", 6)])
def test_worked_example_end_to_end(spark, smoothing, col):
    activity, lookup = _worked_example(spark)
    out = usage_trends(activity, lookup, smoothing=smoothing)
    assert out.columns == list(RESULT_COLUMNS)
    got = sorted(_rounded([tuple(r) for r in out.collect()]), key=_key)
    want = sorted(_rounded([r[:5] + (r[col],) for r in WORKED]), key=_key)
    assert got == want


def test_duplicate_lookup_key_reweights_every_dimension(spark):
    activity, lookup = _worked_example(spark)
    doubled = lookup.union(spark.createDataFrame([("App2", "Category2")], CATEGORIES_SCHEMA))
    out = usage_trends(activity, doubled).where(
        (F.col("timestamp") == D1) & (F.col("criterion") == "gender") & (F.col("variable") == "F"))
    assert out.count() == 1
    base = usage_trends(activity, lookup).where("criterion = 'age'").count()
    assert usage_trends(activity, doubled).where("criterion = 'age'").count() == base


def test_empty_input_gives_full_schema(spark):
    activity = spark.createDataFrame([], ACTIVITY_SCHEMA)
    lookup = spark.createDataFrame([], CATEGORIES_SCHEMA)
    out = usage_trends(activity, lookup)
    assert out.columns == list(RESULT_COLUMNS)
    assert out.count() == 0


def test_same_rows_under_other_session_zone_partitioning_and_ansi(spark, small_dir):
    from usagelens.plans import jobs
    base = sorted(_rounded([tuple(r) for r in jobs.moving_average(spark, small_dir).collect()]),
                  key=_key)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        other = jobs.moving_average(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.ansi.enabled")
    assert sorted(_rounded([tuple(r) for r in other]), key=_key) == base


def test_trend_plan_stays_on_the_jvm_and_spreads_the_window(spark, small_dir):
    from usagelens.plans import jobs
    plan = jobs.moving_average(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "hashpartitioning(_blk" in plan
    trend_plan = jobs.combine_comparisons(spark, small_dir)._jdf.queryExecution()
    text = trend_plan.executedPlan().toString()
    assert "Expand" in text and "BroadcastHashJoin" in text
    # Each delivery is scanned once, reading only the columns the job uses.
    assert text.count("activity_batch1.parquet") == 1
    assert text.count("activity_batch2.parquet") == 1
    assert "received_at" not in text and "times_opened" not in text


def test_ascending_preview_and_latest_rows(spark, small_dir):
    from usagelens.operators.reports import latest_rows, sorted_ascending
    from usagelens.plans import jobs
    result = jobs.moving_average(spark, small_dir)
    preview = sorted_ascending(result.withColumnRenamed("variable", "gender")).collect()
    keys = [(r.timestamp is not None, r.timestamp, r.gender is not None, r.gender or "")
            for r in preview]
    assert keys == sorted(keys)
    ordered = jobs._trends(spark, small_dir, keep_order_columns=True)
    latest = latest_rows(ordered, 20).collect()
    assert len(latest) == 20
    last_day = max(r.timestamp for r in result.collect() if r.timestamp is not None)
    assert all(r.timestamp == last_day for r in latest[:1])


def test_exponential_smoothing_matches_the_recursion(spark, small_dir):
    from usagelens.plans import jobs
    rows = jobs.exponential_smoothing(spark, small_dir, alpha=0.3).collect()
    series = {}
    for r in rows:
        series.setdefault((r.dimension, r.variable), []).append(r)
    assert len(rows) == jobs.lag_index_calendar(spark, small_dir).count()
    for items in series.values():
        level = None
        for r in sorted(items, key=lambda x: x.timestamp):
            if r.value is not None:
                level = r.value if level is None else 0.3 * r.value + 0.7 * level
            assert (level is None and r.smoothed is None) or abs(r.smoothed - level) < 1e-9


def test_null_segments_share_one_series_in_dimension_order(spark):
    # One row with no age, no gender and no category, on two days.
    def row(d, t):
        return (dt.datetime(2021, 1, d, 10, tzinfo=UTC), 1, "x", "Unknown", t, 0, 0, 0)
    activity = spark.createDataFrame([row(1, 10), row(2, 20)], ACTIVITY_SCHEMA)
    lookup = spark.createDataFrame([("App1", "Category1")], CATEGORIES_SCHEMA)
    out = usage_trends(activity, lookup, keep_order_columns=True).orderBy(
        "timestamp", "_dim").collect()
    assert [(r.criterion, r.variable, r["_dim"]) for r in out] == [(None, None, d) for d in
                                                                  (0, 1, 2, 0, 1, 2)]
    assert [r["index"] for r in out] == [None, 10.0, 10.0, 10.0, 20.0, 20.0]


def test_same_result_whatever_the_input_order(spark, small_dir):
    from usagelens.sources.tables import read_activity, read_categories
    lookup = read_categories(spark, small_dir)
    a = read_activity(spark, small_dir, "activity_batch1")
    b = read_activity(spark, small_dir, "activity_batch2")
    forward = usage_trends(a.union(b), lookup).collect()
    shuffled = usage_trends(b.union(a).orderBy(F.rand(5)).repartition(5), lookup).collect()
    def key(r):
        return tuple((v is None, str(v)) for v in r[:3]) + (r[3] is None, r[3] or 0.0)
    fa, sa = sorted(forward, key=key), sorted(shuffled, key=key)
    assert len(fa) == len(sa)
    for x, y in zip(fa, sa):
        assert x[:3] == y[:3]
        for p, q in zip(x[3:], y[3:]):
            assert (p is None and q is None) or abs(p - q) <= 1e-9 * max(1.0, abs(p))
