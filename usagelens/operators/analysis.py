"""Further analyses on the enriched hourly rows and on the daily series.

Segment-level tables reuse the single grouping-sets aggregation of
:mod:`usagelens.operators.segments`; series-level tables are windows or
aggregations partitioned by series, whose size is bounded by the number of
days, not by the volume of activity.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions.demographics import age_band
from usagelens.functions.timezones import PARIS, local_hour, week_start
from usagelens.operators.segments import dimension_name, segment_groups
from usagelens.operators.series import (
    linear_trend_forecast,
    previous_day_value,
    series_zscores,
)
from usagelens.schemas import MEAN_COLUMNS

SERIES = ("dimension", "variable")


def daily_means_all_measures(enriched: DataFrame) -> DataFrame:
    """Per local day, dimension and segment (age band, gender, category): the
    mean of each of the four hourly means."""
    means = [F.avg(c).alias(c) for c in MEAN_COLUMNS.values()]
    g = segment_groups(enriched, means, age_grain="band")
    return g.select("timestamp", dimension_name(F.col("_dim")).alias("dimension"),
                    "variable", *MEAN_COLUMNS.values())


def weekly_segment_means(enriched: DataFrame) -> DataFrame:
    """Per Monday-to-Sunday week, dimension and segment: mean of the hourly
    mean time spent and the number of distinct days with rows."""
    rows = (enriched.where(F.col("timestamp").isNotNull())
            .withColumn("week_start", week_start(F.col("timestamp")))
            .withColumn("_day", F.col("timestamp")))
    g = segment_groups(rows, [F.avg("mean_time_spent").alias("value"),
                              F.countDistinct("_day").alias("days")],
                       age_grain="band", time_key="week_start")
    return g.select("week_start", dimension_name(F.col("_dim")).alias("dimension"),
                    "variable", "value", "days")


def hour_of_day_profile(joined: DataFrame, zone: str = PARIS) -> DataFrame:
    """Mean hourly time spent per local clock hour and category (raw UTC
    timestamps in, local hours out)."""
    rows = joined.where(F.col("timestamp").isNotNull()).withColumn(
        "local_hour", local_hour(F.col("timestamp"), zone))
    return rows.groupBy("local_hour", "category").agg(
        F.avg("mean_time_spent").alias("value"),
        F.count(F.lit(1)).alias("hourly_rows"))


def category_by_band(enriched: DataFrame) -> DataFrame:
    """Mean of hourly mean time spent per day, category and age band."""
    rows = enriched.withColumn("band", age_band("age"))
    return (rows.groupBy("timestamp", "category", "band")
            .agg(F.avg("mean_time_spent").alias("value"),
                 F.count(F.lit(1)).alias("hourly_rows"))
            .withColumnRenamed("timestamp", "day"))


def series_summary(result: DataFrame) -> DataFrame:
    """One row per (criterion, variable) series of a trend result."""
    return result.groupBy("criterion", "variable").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("timestamp").alias("days"),
        F.min("timestamp").alias("first_day"), F.max("timestamp").alias("last_day"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))


def day_over_day_change(result: DataFrame) -> DataFrame:
    """``change`` = value - index and ``index_100`` = 100 * value / index."""
    change = F.col("value") - F.col("index")
    base_100 = F.when(F.col("index") != 0, F.lit(100.0) * F.col("value") / F.col("index"))
    return result.withColumn("change", change).withColumn("index_100", base_100)


def band_grain_series(comparisons: DataFrame) -> DataFrame:
    """Band-grain comparison rows as ``timestamp, dimension, variable, value``
    (non-NULL days only)."""
    return (comparisons.where(F.col("timestamp").isNotNull())
            .select("timestamp", dimension_name(F.col("_dim")).alias("dimension"),
                    "variable", "value"))


def lag_calendar(series_rows: DataFrame) -> DataFrame:
    return previous_day_value(series_rows, SERIES).select(
        "timestamp", "dimension", "variable", "value", "prev_day_value")


def usage_anomalies(series_rows: DataFrame, threshold: float = 3.0) -> DataFrame:
    scored = series_zscores(series_rows.where(F.col("value").isNotNull()), SERIES)
    return scored.where(F.abs(F.col("z")) > threshold).select(
        "timestamp", "dimension", "variable", "value", "series_mean", "series_std", "z")


def _smooth(alpha: float):
    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp", kind="mergesort")
        out, level = [], None
        for v in pdf["value"]:
            if v is not None and not pd.isna(v):
                level = v if level is None else alpha * v + (1 - alpha) * level
            out.append(level)
        pdf["smoothed"] = pd.Series(out, index=pdf.index, dtype="float64")
        return pdf[["timestamp", "dimension", "variable", "value", "smoothed"]]
    return smooth


def exponential_smoothing(series_rows: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed value per series, in day order.

    The recursion runs in pandas per series; a series holds one row per day,
    so each group is bounded by the calendar whatever the data volume.
    """
    schema = ("timestamp date, dimension string, variable string, value double, "
              "smoothed double")
    return series_rows.groupBy(*SERIES).applyInPandas(_smooth(alpha), schema)


def forecast_segment_trend(series_rows: DataFrame, start: str = "2025-10-01",
                           end: str = "2025-11-30", horizon: int = 7,
                           min_rows: int = 7) -> DataFrame:
    return linear_trend_forecast(series_rows, start, end, horizon, min_rows, SERIES).select(
        "dimension", "variable", "timestamp", "forecast", "slope")
