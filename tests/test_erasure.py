"""Erasing users: nothing of theirs stays, wherever a first attempt stopped."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from helpers import assert_same, spark_rows
from usagelens.plans.erasure import StoredActivity
from usagelens.plans.trends import usage_trends
from usagelens.schemas import ACTIVITY_COLUMNS, DELIVERED_ACTIVITY_SCHEMA, DELIVERED_COLUMNS
from usagelens.sources import storage, versions

GONE = [3, 7, 99]


@pytest.fixture
def activity(spark):
    """Made-up rows of ten users over nine days, with repeats and missing values."""
    rows = spark.range(400).selectExpr(
        "timestamp_seconds(1761000000 + (id * 7919 % 9) * 86400 + id % 5 * 3600) AS timestamp",
        "CAST(CASE WHEN id % 23 = 0 THEN NULL WHEN id % 9 = 4 THEN 7 ELSE id % 10 END AS int) AS user_id",
        "concat(20 + id % 3, '-', if(id % 2 = 0, 'F', 'H')) AS age_gender",
        "element_at(array('chess', 'radio', NULL), CAST(id % 3 + 1 AS int)) AS application",
        "CAST(id % 50 AS int) AS time_spent", "1 AS times_opened", "CAST(NULL AS int) AS notifications_received",
        "0 AS times_opened_after_notification", "timestamp_seconds(1762000000) AS received_at")
    late = spark.createDataFrame([(None, 3, "22-F", "chess", 5, 1, 1, 1, None)], DELIVERED_ACTIVITY_SCHEMA)
    return {"first": rows.where("id % 3 > 0").union(late), "second": rows.where("id % 3 = 0")}


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame([("chess", "play"), ("radio", "sound")], "application string, category string")


def remaining(activity, lookup):
    rest = [rows.where(f"user_id IS NULL OR user_id NOT IN {tuple(GONE)}").select(*ACTIVITY_COLUMNS)
            for rows in activity.values()]
    return usage_trends(rest[0].union(rest[1]), lookup)


def kept_on_disk(root):
    """Erased users' rows in any file below ``root``, named by a commit or not."""
    files = [pq.ParquetFile(f) for f in Path(root).rglob("*.parquet")]
    users = [u for f in files if "user_id" in f.schema_arrow.names for u in f.read(["user_id"])["user_id"].to_pylist()]
    return len([u for u in users if u in GONE])


STEPS = [(versions, "write_days", 1), (versions, "commit", 0), (storage, "remove", 1)]


def test_an_erasure_that_stops_is_completed_by_running_it_again(spark, scratch, monkeypatch, activity, lookup):
    stored = StoredActivity(spark, f"{scratch}/store")
    stored.store(activity, lookup)
    before, after = spark_rows(stored.result()), spark_rows(remaining(activity, lookup))
    request = spark.createDataFrame([(u,) for u in [*GONE, 3, None]], "user_id int")
    for module, name, calls in STEPS:
        real, left = getattr(module, name), iter(range(calls))

        def stops(*args):
            if next(left, None) is None:
                raise RuntimeError("stopped")
            return real(*args)

        with monkeypatch.context() as patch:
            patch.setattr(module, name, stops)
            with pytest.raises(RuntimeError, match="stopped"):
                stored.erase(request)
        assert_same(spark_rows(stored.result()), after if name == "remove" else before)
        assert kept_on_disk(stored.root) > 0
    assert stored.erase(request) == []
    assert kept_on_disk(stored.root) == 0
    assert_same(spark_rows(stored.result()), after)
    for name, rows in activity.items():
        rest = rows.where(f"user_id IS NULL OR user_id NOT IN {tuple(GONE)}").select(*DELIVERED_COLUMNS)
        assert_same(spark_rows(stored.table(name).select(*DELIVERED_COLUMNS)), spark_rows(rest))


def test_erasing_in_two_requests_or_none(spark, scratch, activity, lookup):
    stored = StoredActivity(spark, f"{scratch}/store")
    stored.store(activity, lookup)
    whole = spark_rows(stored.result())
    number = versions.latest(spark, stored.root)[0]
    for nobody in ([], [(12345,)], [(None,)]):
        stored.erase(spark.createDataFrame(nobody, "user_id int"))
        assert versions.latest(spark, stored.root)[0] == number
    assert_same(spark_rows(stored.result()), whole)
    stored.erase(spark.createDataFrame([(3,), (99,)], "user_id int"))
    stored.erase(spark.createDataFrame([(7,)], "user_id int"))
    assert_same(spark_rows(stored.result()), spark_rows(remaining(activity, lookup)))


def test_folders_of_another_process_are_reported_and_stay(spark, scratch, monkeypatch, activity, lookup):
    stored = StoredActivity(spark, f"{scratch}/store")
    stored.store(activity, lookup)
    monkeypatch.setattr(versions, "_made", set())
    left = stored.erase(spark.createDataFrame([(u,) for u in GONE], "user_id int"))
    assert left and all(storage.exists(spark, path) for path in left)
    current = versions._named(versions.latest(spark, stored.root)[1])
    assert not current & set(left)


def test_everyone_can_be_erased(spark, scratch, activity, lookup):
    stored = StoredActivity(spark, f"{scratch}/store")
    stored.store({"first": activity["first"].where("user_id IS NOT NULL")}, lookup)
    stored.erase(stored.users_below(200))
    stored.erase(spark.range(100).selectExpr("CAST(id AS int) AS user_id"))
    assert stored.table("first").count() == 0
    assert stored.result().count() == 0
