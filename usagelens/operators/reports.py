"""Report tables over a stored trend result: the data behind its charts.

All are small aggregations or filters that Spark pushes down to the Parquet
scan of the stored result; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.schemas import RESULT_COLUMNS

ORDER_COLUMNS = ("timestamp", "criterion", "variable", "_dim", "_age")


def filter_criterion(result: DataFrame, criterion: str = "age") -> DataFrame:
    """Rows of one comparison dimension (exact, case-sensitive match)."""
    return result.where(F.col("criterion") == F.lit(criterion))


def age_band_counts(result: DataFrame, criterion: str = "age") -> DataFrame:
    """Rows per band among the age rows: (day, exact age) pairs, not users."""
    return (filter_criterion(result, criterion).where(F.col("variable").isNotNull())
            .groupBy("variable").agg(F.count("variable").alias("count")))


def series_trend(result: DataFrame, criterion: str = "gender", variable: str = "M") -> DataFrame:
    """``timestamp, index, moving_avg`` of one series."""
    return (result.where((F.col("criterion") == F.lit(criterion))
                         & (F.col("variable") == F.lit(variable)))
            .select("timestamp", "index", "moving_avg"))


def latest_rows(result: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows that come last in the table's total order.

    A top-k (each task keeps its own ``n`` best, then one merge), not a full
    sort. The total order is day, criterion, variable (NULL first), then
    dimension and exact age when the ordering columns are present.
    """
    names = [c for c in ORDER_COLUMNS if c in result.columns]
    kept = result.orderBy(*[F.col(c).desc_nulls_last() for c in names]).limit(n)
    return kept.select(*[c for c in RESULT_COLUMNS if c in kept.columns])


def sorted_ascending(result: DataFrame, keys=("timestamp", "gender")) -> DataFrame:
    """The job's ascending preview order."""
    return result.orderBy(*keys)


def usage_report(result: DataFrame, criterion: str = "age", trend_criterion: str = "gender",
                 trend_variable: str = "M") -> DataFrame:
    """Both charts as one table: ``chart, label, n, day, index, moving_avg``.

    ``age_counts`` rows count result rows per band; ``trend`` rows are one
    series' index and moving average by day.
    """
    counts = age_band_counts(result, criterion).select(
        F.lit("age_counts").alias("chart"), F.col("variable").alias("label"),
        F.col("count").cast("long").alias("n"), F.lit(None).cast("date").alias("day"),
        F.lit(None).cast("double").alias("index"),
        F.lit(None).cast("double").alias("moving_avg"))
    trend = series_trend(result, trend_criterion, trend_variable).select(
        F.lit("trend").alias("chart"), F.lit(trend_variable).alias("label"),
        F.lit(None).cast("long").alias("n"), F.col("timestamp").alias("day"),
        "index", "moving_avg")
    return counts.unionByName(trend)
