"""Small stored summaries from which users of any range of days are counted.

A summary is a sketch of the distinct users of one category on one local day, of
a few kilobytes whatever their number. Sketches of several days can be united,
and uniting the same users twice changes nothing. So a delivery is added to the
stored summaries of its days, and a period is answered without the activity.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.timezones import PARIS, local_date
from usagelens.sources import storage, versions

PRECISION = 13
"""Sketches have 2**13 registers: a standard error of about 1.2 %."""


def daily_summaries(activity: DataFrame, categories: DataFrame, zone: str = PARIS) -> DataFrame:
    """``day``, ``category`` and ``users``, a sketch. Rows without user or timestamp are left out."""
    used = activity.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        local_date(F.col("timestamp"), zone).alias("day"), "application", "user_id")
    lookup = categories.select("application", "category").distinct()
    return used.join(lookup, "application", "left").groupBy("day", "category").agg(
        F.hll_sketch_agg("user_id", PRECISION).alias("users"))


class ReachSummaries:
    """The stored summaries below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, activity: DataFrame, categories: DataFrame) -> None:
        """Add a delivery. Days that it doesn't touch are neither read nor written;
        one that was added before changes nothing."""
        number, content = versions.latest(self.spark, self.root)
        folders = content.get("days", {})
        new = daily_summaries(activity, categories).withColumn(versions.DAY, F.col("day")).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            stored = versions.read_days(self.spark, folders, versions.days_of(new))
            rows = new.drop(versions.DAY)
            if stored is not None:
                rows = rows.unionByName(stored).groupBy("day", "category").agg(F.hll_union_agg("users").alias("users"))
            folders = folders | versions.write_days(
                versions.gathered(rows.withColumn(versions.DAY, F.col("day"))), self.root, "users")
        finally:
            new.unpersist()
        versions.commit(self.spark, self.root, number + 1, {"days": folders})

    def users_of(self, periods: DataFrame) -> DataFrame:
        """Users of each category, and of all, in ``periods`` (first_day, last_day,
        both included, distinct); periods without activity have no rows.

        Summaries of 1, 2, 4, ... days are made for each first day. Two of them cover
        any period, overlapping where it isn't a power of two, so a long period costs
        no more than a short one.
        """
        days = versions.read_days(self.spark, versions.latest(self.spark, self.root)[1].get("days", {}))
        if days is None:
            days = self.spark.createDataFrame([], "day date, category string, users binary")
        united = F.hll_union_agg("users").alias("users")
        every = days.groupBy("day").agg(united).select("day", F.lit(None).cast("string").alias("category"), "users",
                                                       F.lit(True).alias("all_categories"))
        spans = days.withColumn("all_categories", F.lit(False)).unionByName(every)
        span = F.floor(F.log2(F.datediff("last_day", "first_day") + 1)).cast("int")
        periods = periods.select("first_day", "last_day", span.alias("span"))
        longest = periods.agg(F.max("span")).first()[0] or 0
        folder = storage.work_path(self.spark, "reach-spans")
        for level in range(longest + 1):
            spans.write.parquet(f"{folder}/span={level}")
            spans = self.spark.read.parquet(f"{folder}/span={level}")
            earlier = spans.withColumn("day", F.date_sub("day", 1 << level))
            spans = spans.unionByName(earlier).groupBy("day", "category", "all_categories").agg(united)
        second = F.date_sub(F.col("last_day"), F.pow(F.lit(2), "span").cast("int") - 1)
        halves = periods.select("*", F.explode(F.array_distinct(F.array("first_day", second))).alias("day"))
        return (halves.join(self.spark.read.parquet(folder), ["span", "day"])
                .groupBy("first_day", "last_day", "category", "all_categories")
                .agg(F.greatest(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(1)).cast("long").alias("approx_users")))


def all_periods(spark: SparkSession, period: tuple[dt.date, dt.date]) -> DataFrame:
    """Every first and last day within ``period``."""
    days = spark.range(1).select(F.explode(F.sequence(*map(F.lit, period))).alias("first_day"))
    return days.select("first_day", F.explode(F.sequence("first_day", F.lit(period[1]))).alias("last_day"))
