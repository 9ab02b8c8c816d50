"""Publishing results, merging deliveries, incremental and restarted runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from helpers import assert_same, bag
from usagelens.operators.activity import first_versions, upsert
from usagelens.plans import incremental, jobs, merge, trends
from usagelens.schemas import DELIVERED_ACTIVITY_SCHEMA, RESULT_SCHEMA
from usagelens.sources import storage, versions
from usagelens.sources.tables import read_activity, read_categories

UTC = dt.timezone.utc


def test_publish_refuses_a_complete_target_and_overwrites_on_request(spark, scratch):
    target = f"{scratch}/result"
    storage.publish(spark.range(3), target)
    with pytest.raises(storage.OutputExistsError):
        storage.publish(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3
    storage.publish(spark.range(5), target, mode="overwrite")
    assert spark.read.parquet(target).count() == 5


def test_publish_replaces_an_unfinished_output_only_on_request(spark, scratch):
    target = f"{scratch}/result"
    os.makedirs(target)
    with open(f"{target}/part-00000-left-over.parquet", "wb") as f:
        f.write(b"not a finished file")
    with pytest.raises(storage.OutputExistsError):
        storage.publish(spark.range(4), target)
    storage.publish(spark.range(4), target, mode="overwrite")
    assert storage.is_complete(spark, target)
    assert spark.read.parquet(target).count() == 4


def test_rerunning_the_trend_job_after_a_stop(spark, small_dir, scratch):
    target = f"{scratch}/trends"
    os.makedirs(f"{target}/result-stopped")
    with open(f"{target}/result-stopped/part-00000.parquet", "wb") as f:
        f.write(b"partial")
    stored = jobs.run_usage_trends(spark, small_dir, target)
    first = bag(stored.collect())
    again = bag(jobs.run_usage_trends(spark, small_dir, target, mode="overwrite").collect())
    assert_same(first, again)
    assert bag(stored.collect()) == first  # who reads the earlier result still can
    with pytest.raises(storage.OutputExistsError):
        jobs.run_usage_trends(spark, small_dir, target)
    assert bag(trends.current_trends(spark, target).collect()) == again
    assert sum(first.values()) == jobs.combine_comparisons(spark, small_dir).count()


def test_a_run_that_stops_leaves_the_stored_result(spark, scratch, monkeypatch):
    result = spark.createDataFrame([(dt.date(2025, 10, 1), "gender", "F", 1.0, None, None)], RESULT_SCHEMA)
    trends.replace_trends(result, scratch)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(versions, "commit", stop)
        trends.replace_trends(result.union(result), scratch, mode="overwrite")
    assert trends.current_trends(spark, scratch).count() == 1
    assert trends.replace_trends(result.union(result), scratch, mode="overwrite").count() == 2


def _delivered(spark, rows):
    return spark.createDataFrame(rows, DELIVERED_ACTIVITY_SCHEMA)


def test_upsert_keeps_latest_version_and_second_delivery_on_ties(spark):
    # Made-up deliveries of one hour for three users.
    t, r1, r2 = (dt.datetime(2025, 10, 1, h, tzinfo=UTC) for h in (0, 1, 5))
    stored = _delivered(spark, [(t, 1, "30-M", "A", 10, 1, 1, 1, r1),
                                (t, 1, "30-M", "A", 10, 1, 1, 1, r1),
                                (t, 2, "30-M", "A", 10, 1, 1, 1, r1),
                                (None, 3, "30-M", "A", 10, 1, 1, 1, r1),
                                (None, 3, "30-M", "A", 10, 1, 1, 1, r1)])
    incoming = _delivered(spark, [(t, 1, "30-M", "A", 99, 1, 1, 1, r2),
                                  (t, 2, "30-M", "A", 20, 1, 1, 1, r1)])
    merged = upsert(stored, incoming)
    got = {(r.user_id, r.time_spent) for r in merged.collect()}
    assert got == {(1, 99), (2, 20), (3, 10)}
    assert merged.count() == 3
    assert bag(upsert(merged, incoming).collect()) == bag(merged.collect())


def test_merging_a_delivery_twice_changes_nothing(spark, small_dir, scratch):
    table = f"{scratch}/activity"
    merge.store_table(read_activity(spark, small_dir, "activity_batch1", delivered=True), table)
    second = read_activity(spark, small_dir, "activity_batch2", delivered=True)
    assert merge.merge_into(spark, table, second, "b2")
    once = bag(merge.read_table(spark, table).collect())
    assert not merge.merge_into(spark, table, second, "b2")
    assert bag(merge.read_table(spark, table).collect()) == once


def test_null_key_rows_are_stored_once_across_deliveries(spark, scratch):
    # Made-up rows without a user.
    t, r = (dt.datetime(2025, 10, 1, h, tzinfo=UTC) for h in (0, 1))
    rows = _delivered(spark, [(t, None, "30-M", "A", 10, 1, 1, 1, r),
                              (None, 3, "30-M", "A", 10, 1, 1, 1, r)])
    table = f"{scratch}/activity"
    merge.store_table(rows, table)
    assert merge.merge_into(spark, table, rows, "again")
    assert merge.merge_into(spark, table, rows, "and again")
    assert bag(merge.read_table(spark, table).collect()) == bag(rows.collect())


def test_a_stopped_run_changes_nothing_and_can_be_repeated(spark, small_dir, scratch, monkeypatch):
    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    categories = read_categories(spark, small_dir)
    first, second = (read_activity(spark, small_dir, t, delivered=True)
                     for t in ("activity_batch1", "activity_batch2"))
    table, state = f"{scratch}/activity", incremental.TrendState(spark, f"{scratch}/state")
    merge.store_table(first, table)
    state.apply(first, categories, "a")
    rows, result = bag(merge.read_table(spark, table).collect()), bag(state.result().collect())
    for step in ("write_days", "commit"):
        with monkeypatch.context() as patched:
            patched.setattr(versions, step, stop)
            with pytest.raises(Stopped):
                merge.merge_into(spark, table, second, "b")
            with pytest.raises(Stopped):
                state.apply(second, categories, "b")
        assert bag(merge.read_table(spark, table).collect()) == rows
        assert bag(state.result().collect()) == result
    assert merge.merge_into(spark, table, second, "b")
    assert state.apply(second, categories, "b")
    assert_same(bag(merge.read_table(spark, table).collect()), bag(upsert(first, second).collect()))
    assert_same(bag(state.result().collect()), bag(jobs.moving_average(spark, small_dir).collect()))


def test_a_merge_reads_only_the_days_it_touches(spark, scratch, monkeypatch):
    # Made-up rows of three days.
    at = lambda day, hour: dt.datetime(2025, 10, day, hour, tzinfo=UTC)
    table = f"{scratch}/activity"
    merge.store_table(_delivered(spark, [(at(d, 1), d, "30-M", "A", 10, 1, 1, 1, at(d, 2))
                                         for d in (1, 2, 3)]), table)
    read = []
    original = versions.read_days
    monkeypatch.setattr(versions, "read_days", lambda s, folders, days=None: (
        read.append(days), original(s, folders, days))[1])
    merge.merge_into(spark, table, _delivered(
        spark, [(at(2, 1), 2, "30-M", "A", 99, 1, 1, 1, at(2, 5))]), "late")
    assert read == [["_day=2025-10-02"]]
    assert {(r.user_id, r.time_spent) for r in merge.read_table(spark, table).collect()} == {
        (1, 10), (2, 99), (3, 10)}


def test_first_versions_keep_least_receipt(spark):
    # Made-up redeliveries of one key.
    t, r1, r2 = (dt.datetime(2025, 10, 1, h, tzinfo=UTC) for h in (0, 1, 5))
    rows = _delivered(spark, [(t, 1, "30-M", "A", 10, 1, 1, 1, r2),
                              (t, 1, "30-M", "A", 11, 1, 1, 1, r1),
                              (t, 1, "30-M", "A", 12, 1, 1, 1, r1)])
    assert {r.time_spent for r in first_versions(rows).collect()} == {11, 12}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_result_equals_the_full_job(spark, data_root, folder, scratch):
    small_dir = f"{data_root}/{folder}"
    categories = read_categories(spark, small_dir)
    b1 = read_activity(spark, small_dir, "activity_batch1")
    b2 = read_activity(spark, small_dir, "activity_batch2")
    state = incremental.TrendState(spark, f"{scratch}/state")
    # Split the rows differently from the deliveries: the result must not care.
    part_a = b1.union(b2).where("user_id % 2 = 0 OR user_id IS NULL")
    part_b = b1.union(b2).where("user_id % 2 = 1")
    assert state.apply(part_a, categories, "a")
    assert state.apply(part_b, categories, "b")
    assert not state.apply(part_b, categories, "b")
    want = bag(jobs.moving_average(spark, small_dir).collect())
    assert_same(bag(state.result().collect()), want)
    assert state.applied() == ["a", "b"]


def test_quarantine_splits_every_row_once(spark, small_dir, scratch):
    from usagelens.operators import quality
    from usagelens.sources.tables import read_deliveries
    rows = read_deliveries(spark, small_dir).drop("table_name")
    quality.store_validated(quality.with_validation(rows), f"{scratch}/q")
    clean = quality.clean_table(spark, f"{scratch}/q")
    bad = quality.quarantine_table(spark, f"{scratch}/q")
    assert clean.count() + bad.count() == rows.count()
    assert bad.where("reason IS NULL").count() == 0
    assert clean.columns == rows.columns
