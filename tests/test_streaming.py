"""Streaming jobs over activity arriving in increments, with a restart.

The small tables are re-packed into arrival files by receipt time; each job
runs on the first files, stops, and resumes from its checkpoints on the rest.
Its final output must equal the batch job over the on-time rows.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same, bag
from usagelens.operators.activity import first_versions
from usagelens.operators.prepare import clean_activity, hourly_means
from usagelens.plans import jobs, trends as batch_trends
from usagelens.schemas import RESULT_COLUMNS
from usagelens.schemas import ACTIVITY_COLUMNS
from usagelens.sources import csv_lines
from usagelens.sources.tables import read_categories, read_csv_lines, read_deliveries
from usagelens.streaming import ingest, merge, trends
from usagelens.streaming.sources import (
    ARRIVING_ACTIVITY_SCHEMA,
    activity_stream,
    csv_lines_stream,
    on_time,
)

PARTS = 4


def combine_comparisons_of(activity, categories):
    result = batch_trends.usage_trends(activity, categories)
    return result.select(*RESULT_COLUMNS[:4])


def _stage(rows, landing, parts, order_col):
    ranked = rows.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(order_col)))
    for i in parts:
        ranked.where(F.col("_part") == i + 1).drop("_part").coalesce(1).write.parquet(
            f"{landing}/arrival-{i:02d}")


def _run_twice(rows, order_col, scratch, run):
    landing = f"{scratch}/landing"
    _stage(rows, landing, range(0, 2), order_col)
    run(f"{landing}/*/*.parquet", f"{scratch}/state")
    _stage(rows, landing, range(2, PARTS), order_col)
    run(f"{landing}/*/*.parquet", f"{scratch}/state")
    return f"{scratch}/state"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streaming_trends_equal_batch_over_on_time_rows(spark, data_root, folder, scratch):
    small_dir = f"{data_root}/{folder}"
    rows = read_deliveries(spark, small_dir)
    categories = read_categories(spark, small_dir)
    holder = {}

    def run(landing, state):
        job = trends.StreamingTrends(spark, state, categories)
        job.run(activity_stream(spark, landing))
        holder["job"] = job
    _run_twice(rows, "received_at", scratch, run)
    job = holder["job"]
    on = rows.where(on_time()).select(*ACTIVITY_COLUMNS)
    assert_same(bag(job.hourly().collect()), bag(hourly_means(clean_activity(on)).collect()))
    want = batch_trends.usage_trends(on, categories)
    assert_same(bag(job.result().collect()), bag(want.collect()))
    assert job.late_rows().count() == rows.where(~on_time()).count()


def test_streaming_ingest_equals_batch_ingest(spark, small_dir, scratch):
    lines = read_csv_lines(spark, small_dir)
    state = _run_twice(lines, F.xxhash64("line_id"), scratch,
                       lambda landing, st: ingest.run_ingest(csv_lines_stream(spark, landing), st))
    assert bag(ingest.ingested(spark, state).collect()) == bag(
        csv_lines.parse_strict(lines).collect())
    assert ingest.quarantine(spark, state).count() == csv_lines.quarantined(lines).count()


def test_streaming_dedup_and_upsert(spark, small_dir, scratch):
    rows = read_deliveries(spark, small_dir)
    dedup_state = _run_twice(rows, "received_at", f"{scratch}/d",
                             lambda landing, st: merge.run_first_versions(
                                 activity_stream(spark, landing), st))
    got = merge.first_versions(spark, dedup_state)
    assert got.count() == got.distinct().count()
    assert bag(got.collect()) == bag(first_versions(rows).collect())

    table = f"{scratch}/u/table"
    _run_twice(rows, "received_at", f"{scratch}/u",
               lambda landing, st: merge.run_upsert(activity_stream(spark, landing), table, st))
    want = jobs.activity_upsert(spark, small_dir)
    assert bag(merge.read_upserted(spark, table).collect()) == bag(want.collect())


def test_streaming_hourly_active_users(spark, small_dir, scratch):
    rows = read_deliveries(spark, small_dir)
    state = _run_twice(rows, "received_at", scratch,
                       lambda landing, st: trends.run_hourly_active_users(
                           spark, activity_stream(spark, landing), st))
    got = trends.hourly_active_users(spark, state)
    on = rows.where(on_time() & F.col("user_id").isNotNull())
    hour = F.timestamp_micros(F.unix_micros("timestamp")
                              - F.pmod(F.unix_micros("timestamp"), F.lit(3_600_000_000)))
    want = on.groupBy(hour.alias("window_start"), "application").agg(
        F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows"))
    assert bag(got.collect()) == bag(want.collect())
    closed = trends.hourly_active_users(spark, state, closed_only=True)
    closed_rows = closed.collect()
    assert closed_rows
    # Each closed hour is emitted once, with its final counts.
    keys = [(r.window_start, r.application) for r in closed_rows]
    assert len(keys) == len(set(keys))
    final = {(r.window_start, r.application): (r.users, r.rows) for r in got.collect()}
    assert all(final[(r.window_start, r.application)] == (r.users, r.rows) for r in closed_rows)


def _delivered(hour, user, received, application="Mail"):
    start = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    return (start + dt.timedelta(hours=hour), user, "30-M", application, 5, 1, 1, 0,
            start + dt.timedelta(hours=received), "activity_batch1")


def _arrivals(spark, scratch, increments, run):
    """Run on each increment in turn, every one in several files."""
    for i, rows in enumerate(increments):
        spark.createDataFrame(rows, ARRIVING_ACTIVITY_SCHEMA).repartition(3).write.parquet(
            f"{scratch}/landing/arrival-{i}")
        run(activity_stream(spark, f"{scratch}/landing/*/*.parquet", None), f"{scratch}/state")


def test_first_versions_need_no_memory_of_all_rows(spark, scratch):
    first, again = _delivered(0, 1, 1), _delivered(0, 1, 30)
    no_user, other_day = _delivered(0, None, 1), _delivered(48, 1, 49)
    _arrivals(spark, scratch, [[first, first, no_user], [first, again, no_user, other_day], [other_day]],
              merge.run_first_versions)
    got = merge.first_versions(spark, f"{scratch}/state")
    want = spark.createDataFrame([first, no_user, other_day], ARRIVING_ACTIVITY_SCHEMA).drop("table_name")
    assert bag(got.collect()) == bag(want.collect())
    assert not os.path.exists(f"{scratch}/state/checkpoints/rows/state")


def test_any_received_row_closes_an_hour(spark, scratch):
    # The last row is late and has no user, but its receipt shows how far arrivals have come.
    _arrivals(spark, scratch, [[_delivered(0, 1, 1), _delivered(0, 2, 1)], [_delivered(0, 1, 2)],
                               [_delivered(0, None, 26)]],
              lambda arriving, state: trends.run_hourly_active_users(spark, arriving, state))
    for closed_only in (False, True):
        got = trends.hourly_active_users(spark, f"{scratch}/state", closed_only).collect()
        assert [(r.application, r.users, r.rows) for r in got] == [("Mail", 2, 3)]
    assert not os.path.exists(f"{scratch}/state/checkpoints/users/state")


def test_streaming_dedup_with_a_redelivery_horizon(spark, small_dir, scratch):
    rows = read_deliveries(spark, small_dir)
    state = _run_twice(rows, "received_at", scratch,
                       lambda landing, st: merge.run_first_versions(
                           activity_stream(spark, landing), st, redelivery_horizon="30 days"))
    got = merge.first_versions(spark, state)
    assert bag(got.collect()) == bag(first_versions(rows).collect())


def test_compacting_the_hourly_log_keeps_the_result_and_later_runs(spark, small_dir, scratch):
    rows = read_deliveries(spark, small_dir)
    categories = read_categories(spark, small_dir)
    landing = f"{scratch}/landing"
    state = f"{scratch}/state"
    _stage(rows, landing, range(0, 2), "received_at")
    job = trends.StreamingTrends(spark, state, categories)
    job.run(activity_stream(spark, f"{landing}/*/*.parquet"))
    before = bag(job.hourly().collect())
    from usagelens.streaming import changelog
    assert len(changelog.committed_batches(spark, job.path("hourly_changes"))) >= 2
    job.compact()
    assert len(changelog.committed_batches(spark, job.path("hourly_changes"))) == 1
    assert bag(job.hourly().collect()) == before
    _stage(rows, landing, range(2, PARTS), "received_at")
    job.run(activity_stream(spark, f"{landing}/*/*.parquet"))
    on = rows.where(on_time()).select(*ACTIVITY_COLUMNS)
    assert_same(bag(job.hourly().collect()), bag(hourly_means(clean_activity(on)).collect()))
    assert_same(bag(job.result().collect()),
                bag(batch_trends.usage_trends(on, categories).collect()))


def test_streaming_trends_with_compaction_while_running(spark, small_dir, scratch):
    rows = read_deliveries(spark, small_dir)
    categories = read_categories(spark, small_dir)
    holder = {}

    def run(landing, state):
        job = trends.StreamingTrends(spark, state, categories, compact_every=2)
        job.run(activity_stream(spark, landing))
        holder["job"] = job
    _run_twice(rows, "received_at", scratch, run)
    job = holder["job"]
    from usagelens.streaming import changelog
    assert len(changelog.committed_batches(spark, job.path("hourly_changes"))) <= 2
    assert len(changelog.committed_batches(spark, job.path("comparison_changes"))) <= 2
    on = rows.where(on_time()).select(*ACTIVITY_COLUMNS)
    assert_same(bag(job.comparisons().collect()),
                bag(combine_comparisons_of(on, categories).collect()))
    assert_same(bag(job.result().collect()),
                bag(batch_trends.usage_trends(on, categories).collect()))


def test_dedup_logs_compacted_between_runs(spark, small_dir, scratch):
    rows = read_deliveries(spark, small_dir)
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    _stage(rows, landing, range(0, 2), "received_at")
    merge.run_first_versions(activity_stream(spark, f"{landing}/*/*.parquet"), state)
    merge.compact_first_versions(spark, state)
    from usagelens.streaming import changelog
    assert len(changelog.committed_batches(spark, f"{state}/rows")) == 1
    _stage(rows, landing, range(2, PARTS), "received_at")
    merge.run_first_versions(activity_stream(spark, f"{landing}/*/*.parquet"), state)
    assert bag(merge.first_versions(spark, state).collect()) == bag(
        first_versions(rows).collect())
