"""Local days and hours do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from usagelens.functions.timezones import local_hour, week_start
from usagelens.operators.prepare import with_local_day

UTC = dt.timezone.utc

# (UTC instant, Paris day) across midnight and both clock changes.
PARIS_DAYS = [
    (dt.datetime(2021, 1, 1, 22, 59, 59), dt.date(2021, 1, 1)),
    (dt.datetime(2021, 1, 1, 23, 0, 0), dt.date(2021, 1, 2)),
    (dt.datetime(2021, 7, 1, 21, 59, 59), dt.date(2021, 7, 1)),
    (dt.datetime(2021, 7, 1, 22, 0, 0), dt.date(2021, 7, 2)),
    (dt.datetime(2021, 3, 27, 22, 30), dt.date(2021, 3, 27)),
    (dt.datetime(2021, 3, 28, 22, 30), dt.date(2021, 3, 29)),
    (dt.datetime(2021, 10, 30, 22, 30), dt.date(2021, 10, 31)),
    (dt.datetime(2021, 10, 31, 22, 30), dt.date(2021, 10, 31)),
    (dt.datetime(2025, 10, 25, 21, 59, 59), dt.date(2025, 10, 25)),
    (dt.datetime(2025, 10, 25, 22, 0), dt.date(2025, 10, 26)),
    (dt.datetime(2025, 10, 26, 22, 59), dt.date(2025, 10, 26)),
    (dt.datetime(2025, 10, 26, 23, 0), dt.date(2025, 10, 27)),
    (dt.datetime(1970, 1, 1, 0, 0), dt.date(1970, 1, 1)),
]


def _instants(spark):
    rows = [(t.replace(tzinfo=UTC), d) for t, d in PARIS_DAYS] + [(None, None)]
    return spark.createDataFrame(rows, "timestamp timestamp, expected date")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo", "Europe/Paris"])
def test_paris_day_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = with_local_day(_instants(spark), out_col="day").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in rows:
        assert r.day == r.expected


def test_day_of_strings_and_zone_less_times(spark):
    df = spark.createDataFrame([("2021-01-01 00:00:00",), ("2021-02-01 00:00:00",),
                                ("2021-03-01 00:00:00",)], "timestamp string")
    days = [r.timestamp for r in with_local_day(df).collect()]
    assert days == [dt.date(2021, 1, 1), dt.date(2021, 2, 1), dt.date(2021, 3, 1)]
    ntz = df.select(F.col("timestamp").cast("timestamp_ntz").alias("timestamp"))
    assert [r.timestamp for r in with_local_day(ntz).collect()] == days


def test_new_york_days_follow_their_own_clock_change(spark):
    rows = [(dt.datetime(2025, 11, 2, 3, 59, tzinfo=UTC),), (dt.datetime(2025, 11, 2, 4, 0, tzinfo=UTC),),
            (dt.datetime(2025, 11, 3, 4, 59, tzinfo=UTC),), (dt.datetime(2025, 11, 3, 5, 0, tzinfo=UTC),)]
    df = spark.createDataFrame(rows, "timestamp timestamp")
    days = [r.timestamp for r in with_local_day(df, "America/New_York").collect()]
    assert days == [dt.date(2025, 11, 1), dt.date(2025, 11, 2), dt.date(2025, 11, 2),
                    dt.date(2025, 11, 3)]


def test_local_hour_and_week_start(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 10, 26, 0, 30, tzinfo=UTC),),
                                (dt.datetime(2025, 10, 26, 1, 30, tzinfo=UTC),)],
                               "timestamp timestamp")
    hours = [r.h for r in df.select(local_hour(F.col("timestamp")).alias("h")).collect()]
    assert hours == [2, 2]
    days = spark.createDataFrame([(dt.date(2025, 10, d),) for d in (19, 20, 21, 26, 27)], "d date")
    starts = [r.w for r in days.select(week_start(F.col("d")).alias("w")).collect()]
    assert starts == [dt.date(2025, 10, 13), dt.date(2025, 10, 20), dt.date(2025, 10, 20),
                      dt.date(2025, 10, 20), dt.date(2025, 10, 27)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_utc_date_ignores_session_zone(spark, zone):
    from usagelens.functions.timezones import utc_date
    rows = [(dt.datetime(2025, 10, 1, 0, 0, tzinfo=UTC), dt.date(2025, 10, 1)),
            (dt.datetime(2025, 10, 1, 23, 59, 59, tzinfo=UTC), dt.date(2025, 10, 1)),
            (dt.datetime(1969, 12, 31, 23, 0, tzinfo=UTC), dt.date(1969, 12, 31))]
    df = spark.createDataFrame(rows, "timestamp timestamp, expected date")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = df.select(utc_date(F.col("timestamp")).alias("d"), "expected").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert all(r.d == r.expected for r in got)
