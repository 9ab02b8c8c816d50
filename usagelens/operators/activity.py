"""Operators over raw activity rows: de-duplication, merging redeliveries,
per-user and per-application usage.

Hot keys are expected (one application carries a large share of the rows,
user activity is long-tailed), so work by application or user is done with
aggregations that combine map-side before shuffling. Only the versions of one
reported (hour, user, application) are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions.timezones import PARIS, local_date, utc_hour_start
from usagelens.operators.prepare import join_categories
from usagelens.schemas import DELIVERED_COLUMNS

MERGE_KEY = ("timestamp", "user_id", "application")


def _key_present():
    return (F.col("timestamp").isNotNull() & F.col("user_id").isNotNull()
            & F.col("application").isNotNull())


def gathered_by_key(rows: DataFrame) -> DataFrame:
    """All rows with the same merge key in one partition, hours in order over the partitions.

    What follows by key, or by whole row, needs no further shuffle if it also
    groups by ``_apart``, and a write by day makes few files. ``_apart`` is NULL
    except in rows without a whole key: there it keeps different rows apart.
    """
    apart = F.when(~_key_present(), F.xxhash64(*DELIVERED_COLUMNS))
    return rows.withColumn("_apart", apart).repartitionByRange(*MERGE_KEY, "_apart")


def dedup_rows(delivered: DataFrame, columns=DELIVERED_COLUMNS) -> DataFrame:
    """Each distinct row once (NULL equal to NULL, strings compared exactly)."""
    return delivered.select(*columns).distinct()


def latest_versions(rows: DataFrame, priority_col: str = "_priority",
                    columns=DELIVERED_COLUMNS) -> DataFrame:
    """Per merge key without NULLs: the distinct rows with the greatest
    ``received_at`` and, among those, the greatest ``priority_col``. Rows with
    a NULL key column are kept once each, whatever their priority.

    Rows are shuffled once, by :func:`gathered_by_key`.
    """
    values = [c for c in columns if c != priority_col]
    of_key = Window.partitionBy(*MERGE_KEY, "_apart")
    version = F.struct("received_at", priority_col)
    latest = gathered_by_key(rows).withColumn("_latest", F.max(version).over(of_key))
    return (latest.where(~_key_present() | version.eqNullSafe(F.col("_latest")))
            .groupBy(*values, "_apart").agg(F.max(priority_col).alias(priority_col)).select(*columns))


def upsert(stored: DataFrame, incoming: DataFrame, columns=DELIVERED_COLUMNS) -> DataFrame:
    """Merge ``incoming`` into ``stored``: per (timestamp, user_id, application)
    the latest received rows, ``incoming`` winning ties, each distinct row once.

    Merging the same ``incoming`` twice gives the same rows as merging it once.
    """
    both = (stored.select(*columns).withColumn("_priority", F.lit(0))
            .unionByName(incoming.select(*columns).withColumn("_priority", F.lit(1))))
    return latest_versions(both, "_priority", columns)


def first_versions(rows: DataFrame, columns=DELIVERED_COLUMNS) -> DataFrame:
    """Per merge key without NULLs, the distinct rows with the least
    ``received_at``; NULL-key rows once each."""
    keyed = rows.where(_key_present())
    loose = rows.where(~_key_present()).select(*columns).distinct()
    first = keyed.groupBy(*MERGE_KEY).agg(F.min("received_at").alias("_first"))
    kept = (keyed.join(first, list(MERGE_KEY))
            .where(F.col("received_at") == F.col("_first"))
            .select(*columns).distinct())
    return kept.unionByName(loose)


def first_not_passed(rows: DataFrame) -> DataFrame:
    """The :func:`first_versions` of ``rows`` without those that equal a row marked
    as ``_passed``: what remains to be passed on."""
    of_key = Window.partitionBy(*MERGE_KEY, "_apart")
    first = gathered_by_key(rows).withColumn("_first", F.min("received_at").over(of_key))
    return (first.where(~_key_present() | (F.col("received_at") == F.col("_first")))
            .groupBy(*DELIVERED_COLUMNS, "_apart").agg(F.max("_passed").alias("_passed"))
            .where(~F.col("_passed")).select(*DELIVERED_COLUMNS))


def cross_batch_redeliveries(deliveries: DataFrame, first: str = "activity_batch1",
                             second: str = "activity_batch2") -> DataFrame:
    """Keys delivered in both batches: row counts per batch, distinct
    ``time_spent`` values and the first and last receipt."""
    keyed = deliveries.where(_key_present())
    per_key = keyed.groupBy(*MERGE_KEY).agg(
        F.count(F.when(F.col("table_name") == first, 1)).alias("rows_batch1"),
        F.count(F.when(F.col("table_name") == second, 1)).alias("rows_batch2"),
        F.countDistinct("time_spent").alias("time_spent_values"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return per_key.where((F.col("rows_batch1") > 0) & (F.col("rows_batch2") > 0))


def with_day(activity: DataFrame, zone: str = PARIS) -> DataFrame:
    return activity.withColumn("day", local_date(F.col("timestamp"), zone))


def daily_active_users(activity: DataFrame, zone: str = PARIS) -> DataFrame:
    """Exact distinct users and rows per local day and application."""
    rows = with_day(activity.where(F.col("timestamp").isNotNull()
                                   & F.col("user_id").isNotNull()), zone)
    return rows.groupBy("day", "application").agg(
        F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows"))


def top_applications(activity: DataFrame, k: int = 5, zone: str = PARIS) -> DataFrame:
    """The ``k`` applications with the most time spent per local day.

    Sums are aggregated first (one row per day and application), so the
    ranking window only ever sees the applications of one day.
    """
    rows = with_day(activity.where(F.col("timestamp").isNotNull()
                                   & F.col("application").isNotNull()
                                   & F.col("time_spent").isNotNull()), zone)
    totals = rows.groupBy("day", "application").agg(
        F.sum("time_spent").cast("long").alias("total_time_spent"))
    w = Window.partitionBy("day").orderBy(F.col("total_time_spent").desc(),
                                          F.col("application").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "day", "rank", "application", "total_time_spent")


def notification_open_rate(activity: DataFrame, zone: str = PARIS) -> DataFrame:
    rows = with_day(activity.where(F.col("timestamp").isNotNull()
                                   & F.col("notifications_received").isNotNull()
                                   & F.col("times_opened_after_notification").isNotNull()),
                    zone)
    sums = rows.groupBy("day", "application").agg(
        F.sum("notifications_received").cast("long").alias("notifications"),
        F.sum("times_opened_after_notification").cast("long").alias("opens_after"))
    rate = F.when(F.col("notifications") != 0,
                  F.col("opens_after") / F.col("notifications"))
    return sums.withColumn("open_rate", rate)


def user_daily_usage(activity: DataFrame, zone: str = PARIS) -> DataFrame:
    rows = with_day(activity.where(F.col("timestamp").isNotNull()
                                   & F.col("user_id").isNotNull()), zone)
    return rows.groupBy("user_id", "day").agg(
        F.sum("time_spent").cast("long").alias("total_time_spent"),
        F.countDistinct("application").alias("applications"),
        F.count(F.lit(1)).alias("rows"))


def activity_streaks(activity: DataFrame) -> DataFrame:
    """Runs of consecutive UTC hours with activity, per user.

    Rows are shuffled once, by user, and sorted by hour. Counting them per hour
    before that would hold nearly all rows of a task in memory, since few share
    both user and hour.
    """
    hour_number = F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000))
    hours = (activity.where(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
             .select("user_id", hour_number.alias("_hour")))
    w = Window.partitionBy("user_id").orderBy("_hour")
    islands = hours.withColumn("_island", F.col("_hour") - F.dense_rank().over(w))
    first, last = F.min("_hour"), F.max("_hour")
    return islands.groupBy("user_id", "_island").agg(
        F.timestamp_seconds(first * 3600).alias("streak_start"), F.timestamp_seconds(last * 3600).alias("streak_end"),
        (last - first + 1).alias("hours"), F.count(F.lit(1)).alias("rows")).drop("_island")


def category_time_share(activity: DataFrame, categories: DataFrame,
                        zone: str = PARIS) -> DataFrame:
    """Share of each local day's time spent that falls to each category.

    Categories are attached as in the trend job (exact application match, a
    repeated lookup key counting its rows once per listing, NULL for no
    match), so the shares of one day always sum to 1. Sums combine map-side;
    the day totals come from a window over the aggregated rows, which hold
    one row per day and category.
    """
    rows = with_day(activity.where(F.col("timestamp").isNotNull()
                                   & F.col("time_spent").isNotNull()), zone)
    joined = join_categories(rows.select("application", "day", "time_spent"), categories)
    sums = joined.groupBy("day", "category").agg(
        F.sum("time_spent").cast("long").alias("time_spent"))
    day_total = F.sum("time_spent").over(Window.partitionBy("day"))
    share = F.when(day_total != 0, F.col("time_spent") / day_total)
    return sums.select("day", "category", "time_spent", share.alias("share"))
