"""How far a day's segment values can be trusted: margins of error, and how the
values move while late rows arrive.

Both compare a value with what it would be from a part of the activity rows. A
value is a mean of hourly means, so only hours in which a part has rows change.
The rows are therefore reduced once, to the sum and number of each hourly group
by part, and each part adds no more than its changes to the segments' sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.timezones import PARIS, local_date
from usagelens.operators.prepare import HOURLY_KEYS, clean_activity, join_categories, with_local_day
from usagelens.operators.segments import dimension_name, segment_groups
from usagelens.schemas import STUDY_PERIOD


def _hours_by_part(activity: DataFrame, part: Column) -> DataFrame:
    return (clean_activity(activity.withColumn("part", part)).groupBy(*HOURLY_KEYS, "part")
            .agg(F.coalesce(F.sum("time_spent"), F.lit(0)).alias("total"), F.count("time_spent").alias("n")))


def _segments_by_part(hours: DataFrame, categories: DataFrame, zone: str, sums: tuple[str, ...]) -> DataFrame:
    """``sums`` of the columns of ``hours`` for each day, segment and part."""
    days = with_local_day(join_categories(hours, categories), zone).where("timestamp IS NOT NULL")
    slots = days.withColumn("slot", F.struct("timestamp", "part"))
    found = segment_groups(slots, [F.sum(c).alias(c) for c in sums], "band", time_key="slot")
    return found.select("slot.timestamp", dimension_name(F.col("_dim")).alias("dimension"), "variable", "slot.part", *sums)


def margins_of_error(activity: DataFrame, categories: DataFrame, groups: int = 20, zone: str = PARIS) -> DataFrame:
    """Daily mean time spent of each age band, gender and category with its
    standard error and 95 % range.

    Rows of the same user aren't independent, so whole users are left out: a
    ``groups``-th of them at a time, by user_id. The spread of the values without
    them gives the error. It is NULL if a value doesn't exist without one of the
    groups. Rows without a user always stay.
    """
    users = F.coalesce(F.pmod("user_id", F.lit(groups)), F.lit(groups)).cast("int")
    hour = Window.partitionBy(*HOURLY_KEYS)
    hours = _hours_by_part(activity, users).withColumns({
        "all_total": F.sum("total").over(hour), "all_n": F.sum("n").over(hour),
        "first": F.min("part").over(hour) == F.col("part")}).where("all_n > 0")
    mean = F.col("all_total") / F.col("all_n")
    without = F.try_divide(F.col("all_total") - F.col("total"), F.col("all_n") - F.col("n"))
    left_out = F.col("part") < groups
    hours = hours.select(
        *HOURLY_KEYS, "part", F.when(F.col("first"), mean).otherwise(0.0).alias("total"),
        F.col("first").cast("int").alias("hours"),
        F.when(left_out, F.coalesce(without, F.lit(0.0)) - mean).otherwise(0.0).alias("change"),
        (left_out & (F.col("all_n") == F.col("n"))).cast("int").alias("gone"))
    series = _segments_by_part(hours, categories, zone, ("total", "hours", "change", "gone")).groupBy(
        "timestamp", "dimension", "variable").agg(
        F.sum("total").alias("total"), F.sum("hours").alias("hours"),
        F.collect_list(F.when(F.col("part") < groups, F.struct("part", "change", "gone"))).alias("parts"))
    value = F.col("total") / F.col("hours")
    moves = F.transform(F.array_sort("parts"), lambda p: F.try_divide(
        F.col("total") + p["change"], F.col("hours") - p["gone"]) - value)
    # Groups without rows in a segment don't move its value.
    centre = F.aggregate("moves", F.lit(0.0), lambda s, m: s + m) / groups
    squares = F.aggregate("moves", F.lit(0.0), lambda s, m: s + (m - F.col("centre")) * (m - F.col("centre")))
    still = (groups - F.size("moves")) * F.col("centre") * F.col("centre")
    error = F.round(F.sqrt((squares + still) * (groups - 1) / groups), 6)
    return (series.select("timestamp", "dimension", "variable", value.alias("value"), moves.alias("moves"))
            .withColumn("centre", centre).withColumn("std_error", error)
            .select("timestamp", "dimension", "variable", "value", "std_error",
                    (F.col("value") - 1.96 * F.col("std_error")).alias("low"),
                    (F.col("value") + 1.96 * F.col("std_error")).alias("high")))


def settling_values(deliveries: DataFrame, categories: DataFrame, days: int = 14,
                    period: tuple[dt.date, dt.date] = STUDY_PERIOD, zone: str = PARIS) -> DataFrame:
    """Each segment's daily value as it was known 0 to ``days`` local days later,
    beside its final value, from activity with ``received_at``.

    A value appears with the first row that gives it; it equals ``final_value``
    once all rows of the day have arrived.
    """
    day = local_date(F.col("timestamp"), zone)
    late = F.greatest(F.lit(0), F.least(F.lit(days + 1), F.datediff(local_date(F.col("received_at"), zone), day)))
    so_far = Window.partitionBy(*HOURLY_KEYS).orderBy("part")
    hours = _hours_by_part(deliveries.where(day.between(*map(F.lit, period))), late).withColumns({
        "total": F.sum("total").over(so_far), "n": F.sum("n").over(so_far)}).where("n > 0")
    mean = F.col("total") / F.col("n")
    hours = hours.select(*HOURLY_KEYS, "part", (mean - F.coalesce(F.lag(mean).over(so_far), F.lit(0.0))).alias("change"),
                         F.lag("n").over(so_far).isNull().cast("int").alias("hours"))
    series = _segments_by_part(hours, categories, zone, ("change", "hours")).groupBy(
        "timestamp", "dimension", "variable").agg(
        F.array_sort(F.collect_list(F.struct("part", "change", "hours"))).alias("parts"))

    def value(until: Column) -> Column:
        known = F.filter("parts", lambda p: p["part"] <= until)
        return F.try_divide(F.aggregate(known, F.lit(0.0), lambda s, p: s + p["change"]),
                            F.aggregate(known, F.lit(0).cast("long"), lambda s, p: s + p["hours"]))

    return (series.withColumn("days_after", F.explode(F.sequence(F.lit(0), F.lit(days))))
            .select("timestamp", "dimension", "variable", "days_after", value(F.col("days_after")).alias("value"),
                    value(F.lit(days + 1)).alias("final_value"))
            .where("value IS NOT NULL"))
