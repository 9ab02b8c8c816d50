"""How often jobs go through their rows, and how often they shuffle them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from usagelens.operators import activity, inactivity, profiles
from usagelens.plans import merge
from usagelens.schemas import ACTIVITY_SCHEMA, DELIVERED_ACTIVITY_SCHEMA


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def _counted(df):
    """``df``, and a count of its rows that goes up whenever they are computed."""
    passed = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(len(batch))
            yield batch
    return df.mapInPandas(count, df.schema), passed


def _delivered(spark, hours, time_spent=5):
    start = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(hours=h), 1, "30-M", "Mail", time_spent, 1, 1, 0, start + dt.timedelta(days=9))
            for h in hours]
    return spark.createDataFrame(rows, DELIVERED_ACTIVITY_SCHEMA)


def test_latest_versions_take_one_shuffle(spark):
    rows = _delivered(spark, [0, 0, 1]).withColumn("_priority", F.lit(0))
    latest = activity.latest_versions(rows)
    assert _shuffles(latest) == 1
    assert latest.count() == 2


def test_changes_take_one_shuffle(spark, scratch):
    table = f"{scratch}/table"
    merge.store_table(_delivered(spark, [0, 1]), table)
    merge.merge_into(spark, table, _delivered(spark, [1, 2], time_spent=6), "second")
    changes = merge.changes(spark, table, 1, 2)
    assert _shuffles(changes) == 1
    assert sorted((r.timestamp.hour, r.change, r.replaced) for r in changes.collect()) == [
        (1, "added", True), (1, "removed", True), (2, "added", False)]


def test_streaks_take_one_shuffle(spark):
    streaks = activity.activity_streaks(_delivered(spark, [0, 1, 1, 3]))
    assert _shuffles(streaks) == 1
    assert sorted((r.streak_start.hour, r.streak_end.hour, r.hours, r.rows) for r in streaks.collect()) == [
        (0, 1, 2, 3), (3, 3, 1, 1)]


def test_histories_are_computed_once_for_learning(spark):
    columns = ["user_id", "inactive", *inactivity.FEATURES]
    users = spark.createDataFrame([(i, i % 3 == 0, *[float(i % 7)] * len(inactivity.FEATURES)) for i in range(60)],
                                  columns)
    histories, passed = _counted(users)
    assert inactivity.inactivity_risk(histories).count() == 60
    assert passed.value == 60


def test_activity_is_not_read_again_in_each_step_of_learning(spark):
    hour = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    rows = [(hour, i, f"30-{'MF'[i % 2]}", "Mail", i, 1, 1, 0) for i in range(60)]
    usage, passed = _counted(spark.createDataFrame(rows, ACTIVITY_SCHEMA))
    categories = spark.createDataFrame([("Mail", "work")], "application string, category string")
    assert profiles.gender_predictions(usage, categories).count() == 60
    # Once each for time by category, for totals and for gender codes.
    assert passed.value <= 3 * 60
