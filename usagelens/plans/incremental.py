"""Keeping a stored trend result up to date as new activity batches arrive.

Raw rows are read once, when their batch is applied. Kept between batches are:

``hourly``
    Additive partial aggregates per (timestamp, gender, age, application), in a
    folder for each local day: the sum and the count of each measure. Adding a
    batch's partials gives exact hourly means (sum / count equals the mean over
    all raw rows) without rereading earlier batches.
``comparisons``
    The daily comparison rows with their ordering columns.
``result``
    Index and moving average over all comparison rows, which are few: days
    times segments.

A batch reads and replaces the hourly state and the comparisons of its own days
alone. State, result and the ids of the applied batches change together, in one
step (see :mod:`usagelens.sources.versions`); a run that stops earlier changes
nothing, and a batch that was applied is skipped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.timezones import PARIS, day_column
from usagelens.operators.prepare import HOURLY_KEYS, clean_activity, join_categories
from usagelens.operators.segments import compare_segments
from usagelens.plans.trends import read_trends, trends_from_comparisons
from usagelens.schemas import MEAN_COLUMNS, MEASURES
from usagelens.sources import versions


def _sum(m: str) -> str:
    return f"sum_{m}"


def _count(m: str) -> str:
    return f"count_{m}"


def hourly_partials(activity: DataFrame) -> DataFrame:
    """Sum and count of each measure per hourly key, for one batch of raw rows."""
    aggs = []
    for m in MEASURES:
        aggs += [F.sum(F.col(m).cast("long")).alias(_sum(m)), F.count(m).alias(_count(m))]
    return clean_activity(activity).groupBy(*HOURLY_KEYS).agg(*aggs)


def merge_partials(*parts: DataFrame) -> DataFrame:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    aggs = []
    for m in MEASURES:
        aggs += [F.sum(_sum(m)).alias(_sum(m)), F.sum(_count(m)).alias(_count(m))]
    return out.groupBy(*HOURLY_KEYS).agg(*aggs)


def means_from_partials(partials: DataFrame) -> DataFrame:
    """Hourly means from partial sums; NULL when a measure had no value."""
    means = [F.when(F.col(_count(m)) > 0,
                    F.col(_sum(m)).cast("double") / F.col(_count(m))).alias(MEAN_COLUMNS[m])
             for m in MEASURES]
    return partials.select(*HOURLY_KEYS, *means)


class TrendState:
    """The folder of an incrementally maintained trend result."""

    def __init__(self, spark: SparkSession, state_dir: str, zone: str = PARIS):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.zone = zone

    def applied(self) -> list[str]:
        return versions.latest(self.spark, self.state_dir)[1].get("batches", [])

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df.withColumn(versions.DAY, day_column(df, "timestamp", self.zone))

    def _write(self, df: DataFrame, name: str) -> str:
        path = versions.new_folder(self.state_dir, name)
        df.write.parquet(path)
        return path

    def apply(self, activity: DataFrame, categories: DataFrame, batch_id: str) -> bool:
        """Fold one batch of raw activity into the state and the result.
        Returns False when ``batch_id`` was already applied."""
        number, old = versions.latest(self.spark, self.state_dir)
        if batch_id in old.get("batches", []):
            return False
        new = self._with_day(hourly_partials(activity)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = versions.days_of(new)
            earlier = versions.read_days(self.spark, old.get("hourly", {}), days)
            merged = new.drop(versions.DAY) if earlier is None else merge_partials(
                earlier, new.drop(versions.DAY))
            written = versions.write_days(versions.gathered(self._with_day(merged)), self.state_dir, "hourly")
        finally:
            new.unpersist()
        comparisons = None
        if old:
            comparisons = (self.spark.read.parquet(old["comparisons"])
                           .withColumn(versions.DAY, F.col("timestamp"))
                           .where(versions.outside(days)).drop(versions.DAY))
        hourly = versions.read_days(self.spark, written)
        if hourly is None and comparisons is None:
            hourly = merged
        if hourly is not None:
            enriched = join_categories(means_from_partials(hourly), categories)
            fresh = compare_segments(enriched.withColumn(
                "timestamp", day_column(enriched, "timestamp", self.zone)))
            comparisons = fresh if comparisons is None else comparisons.unionByName(fresh)
        path = self._write(comparisons, "comparisons")
        result = trends_from_comparisons(self.spark.read.parquet(path))
        versions.commit(self.spark, self.state_dir, number + 1, {
            "hourly": old.get("hourly", {}) | written, "comparisons": path,
            "result": self._write(result, "result"), "batches": old.get("batches", []) + [batch_id]})
        return True

    def result(self) -> DataFrame:
        """The result after the newest applied batch."""
        return read_trends(self.spark, versions.latest(self.spark, self.state_dir)[1]["result"])
