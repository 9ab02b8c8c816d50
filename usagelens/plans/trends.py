"""The trend job: hourly activity in, daily segment series out.

    deliveries -> append -> clean -> hourly means -> + category -> local day
      -> one grouping-sets aggregation (age | gender | category)
      -> index (previous value in the series) -> moving average -> Parquet

Two levels of means are intentional: a day's value is the unweighted mean of
hourly means, not a mean over raw rows. Ages are banded after grouping by
exact age (``age_grain="exact"``), so a band has one row per exact age and
day; ``age_grain="band"`` groups by band instead. The moving average runs
over the whole table (``smoothing="global"``) or per series
(``smoothing="series"``).

Physical plan: one scan per delivery, one shuffle for the hourly means, a
join with the lookup (broadcast if its bytes allow), one shuffle for all three
comparisons, one for the per-series index and a range-partitioned pass for
the global average. Nothing is cached: each input is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.timezones import PARIS
from usagelens.operators.prepare import enriched_days
from usagelens.operators.segments import compare_segments
from usagelens.operators.series import lag_index, moving_average
from usagelens.schemas import RESULT_COLUMNS
from usagelens.sources import csv, csv_lines, storage, versions


def trend_comparisons(activity: DataFrame, categories: DataFrame, zone: str = PARIS,
                      age_grain: str = "exact", broadcast: bool = False) -> DataFrame:
    """Comparison rows with their ordering columns ``_dim`` and ``_age``."""
    return compare_segments(enriched_days(activity, categories, zone, broadcast),
                            age_grain=age_grain)


def trends_from_comparisons(comparisons: DataFrame, smoothing: str = "global",
                            keep_order_columns: bool = False) -> DataFrame:
    """Index and moving average over comparison rows (with ``_dim``/``_age`` if known)."""
    out = moving_average(lag_index(comparisons), smoothing=smoothing)
    if keep_order_columns:
        return out
    return out.select(*RESULT_COLUMNS)


def usage_trends(activity: DataFrame, categories: DataFrame, zone: str = PARIS,
                 age_grain: str = "exact", smoothing: str = "global",
                 broadcast: bool = False,
                 keep_order_columns: bool = False) -> DataFrame:
    """The trend result: ``timestamp, criterion, variable, value, index, moving_avg``."""
    comparisons = trend_comparisons(activity, categories, zone, age_grain, broadcast)
    return trends_from_comparisons(comparisons, smoothing, keep_order_columns)


def store_trends(result: DataFrame, target: str, mode: str = "errorifexists") -> str:
    """Store the result as one unpartitioned Parquet dataset, atomically.

    Fails without writing when ``target`` exists, unless ``mode="overwrite"``.
    """
    return storage.publish(result.select(*RESULT_COLUMNS), target, mode)


def replace_trends(result: DataFrame, root: str, mode: str = "errorifexists") -> DataFrame:
    """Store the result as the newest version below ``root`` and read it back.

    One small file makes a finished version the current one, so readers always
    find a complete result, and what a stopped run left is passed over. A
    complete result is only replaced with ``mode="overwrite"``.
    """
    spark = result.sparkSession
    number = current_version(spark, root, mode)
    folder = versions.new_folder(root, "result")
    store_trends(result, folder)
    versions.commit(spark, root, number + 1, {"result": folder})
    return current_trends(spark, root)


def current_version(spark: SparkSession, root: str, mode: str = "overwrite") -> int:
    """Number of the newest version below ``root``, 0 if there is none. Raises
    OutputExistsError if there is one that ``mode`` doesn't allow to replace."""
    number, _ = versions.latest(spark, root)
    if number and mode != "overwrite":
        raise storage.OutputExistsError(root)
    return number


def current_trends(spark: SparkSession, root: str) -> DataFrame:
    """The newest result that ``replace_trends`` stored."""
    return read_trends(spark, versions.latest(spark, root)[1]["result"])


def usage_trends_from_csv(spark: SparkSession, activity_paths: str | list[str],
                          categories_path: str, target: str,
                          mode: str = "errorifexists") -> DataFrame:
    """The whole job on CSV files: activity exports and the category lookup in,
    the stored result out. An existing ``target`` is refused before anything is
    computed, unless ``mode="overwrite"``."""
    if mode != "overwrite" and storage.exists(spark, target):
        raise storage.OutputExistsError(target)
    activity = csv_lines.parse_export_lines(csv.read_export_lines(spark, activity_paths))
    categories = csv.read_round_trip_categories(spark, categories_path)
    store_trends(usage_trends(activity, categories), target, mode)
    return read_trends(spark, target)


def read_trends(spark, path: str) -> DataFrame:
    """Read a stored result from every Parquet file under ``path``.

    Recursive lookup disables partition discovery, so folder names never
    become columns.
    """
    return (spark.read.option("recursiveFileLookup", "true").parquet(path)
            .select(*[F.col(c) for c in RESULT_COLUMNS]))
