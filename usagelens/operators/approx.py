"""Approximate aggregates for dashboards.

All are mergeable sketches evaluated by Spark's aggregation framework
(partial on the map side, merged after the shuffle), so their memory per
group is fixed whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.activity import with_day
from usagelens.functions.timezones import PARIS

# HyperLogLog++ relative standard deviation for distinct users.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(activity: DataFrame, rsd: float = DISTINCT_RSD,
                              zone: str = PARIS) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per local day and application."""
    rows = with_day(activity.where(F.col("timestamp").isNotNull()
                                   & F.col("user_id").isNotNull()), zone)
    return rows.groupBy("day", "application").agg(
        F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1))
        .cast("long").alias("approx_users"))


def approx_quantiles(joined_days: DataFrame, value_col: str = "mean_time_spent",
                     quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                     names: Sequence[str] = ("p50", "p90", "p99"),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Greenwald-Khanna quantile estimates of ``value_col`` per day and category.

    Each estimate is a value present in the group, so the estimates are
    ordered like their quantiles.
    """
    rows = joined_days.where(F.col(value_col).isNotNull())
    est = rows.groupBy("timestamp", "category").agg(
        F.percentile_approx(value_col, list(quantiles), accuracy).alias("_q"))
    return est.select(F.col("timestamp").alias("day"), "category",
                      *[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)])


def heavy_hitters(activity: DataFrame, share: float = 0.05, zone: str = PARIS) -> DataFrame:
    """Applications holding at least ``share`` of a local day's rows, with their counts.

    Counting per (day, application) combines map-side, so each task ships
    at most one partial count per day and application: the counts are as
    cheap as a sketch here and exact. The day totals (one row per day) are
    joined back to apply the share threshold.
    """
    rows = with_day(activity.where(F.col("timestamp").isNotNull()
                                   & F.col("application").isNotNull()), zone)
    counts = rows.groupBy("day", "application").agg(F.count(F.lit(1)).alias("approx_rows"))
    totals = counts.groupBy("day").agg(F.sum("approx_rows").alias("_n"))
    return (counts.join(totals, "day")
            .where(F.col("approx_rows") >= F.lit(share) * F.col("_n"))
            .select("day", "application", "approx_rows"))
