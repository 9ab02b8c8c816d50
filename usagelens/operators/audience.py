"""Questions about users: who they are, what they use, and whether they return.

Every user's rows are first reduced to a few short ones (a row per stated age,
per application used, or per eight weeks of activity), with map-side
aggregation, so that a very active user costs no more than others. Joins meet
those short rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.demographics import age_band
from usagelens.functions.timezones import PARIS, local_date
from usagelens.schemas import STUDY_PERIOD

BLOCK_DAYS = 56
"""Days of activity that one number holds as bits, besides the seven that follow."""


def user_demographics(cleaned: DataFrame) -> DataFrame:
    """One age, age band and gender for each user of ``cleaned`` activity.

    The age is the one on most of the user's rows (the lowest of equally frequent
    ones), the gender M or F, whichever more rows carry; NULL where none is stated
    or, for the gender, where both are equally frequent. Also ``stated_ages``, the
    number of different ages, and ``rows``. Rows without a user are left out.
    """
    stated = (cleaned.where(F.col("user_id").isNotNull()).groupBy("user_id", "age").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("gender") == "M", 1)).alias("m"),
        F.count(F.when(F.col("gender") == "F", 1)).alias("f")))
    # The greatest pair of count and negative age is the lowest most frequent age.
    most_frequent = F.max(F.when(F.col("age").isNotNull(), F.struct("rows", -F.col("age"))))
    users = stated.groupBy("user_id").agg(
        (-most_frequent["col2"]).alias("age"), F.sum("m").alias("m"), F.sum("f").alias("f"),
        F.count("age").alias("stated_ages"), F.sum("rows").alias("rows"))
    gender = F.when(F.col("m") > F.col("f"), "M").when(F.col("f") > F.col("m"), "F")
    return users.select("user_id", "age", age_band("age").alias("band"), gender.alias("gender"),
                        "stated_ages", "rows")


def audience_reach(activity: DataFrame, categories: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct users of each category within each age band and gender, with
    all subtotals; ``users`` has one row per user (see ``user_demographics``).

    Each user has one band and one gender, so users of different segments are
    different people: distinct users are counted once, per category and segment,
    and every subtotal over bands and genders is a sum of these few counts. Only
    "all categories" must not be such a sum; it counts the users themselves.

    A category of NULL stands for applications that the lookup doesn't list.
    ``all_categories``, ``all_bands`` and ``all_genders`` tell subtotals from NULL
    values. ``reach`` is the share of the segment's users who used the category.
    """
    used = activity.where(F.col("user_id").isNotNull()).select("user_id", "application").distinct()
    lookup = categories.select("application", "category").distinct()
    counts = (used.join(lookup, "application", "left").select("user_id", "category").distinct()
              .join(users.select("user_id", "band", "gender"), "user_id")
              .groupBy("category", "band", "gender").agg(F.count(F.lit(1)).alias("users"))
              .withColumn("all_categories", F.lit(False)))
    everyone = (users.groupBy("band", "gender").agg(F.count(F.lit(1)).alias("users"))
                .withColumns({"category": F.lit(None).cast("string"), "all_categories": F.lit(True)}))
    kept = [F.col("all_categories"), F.col("category")]
    band, gender = F.col("band"), F.col("gender")
    reach = counts.unionByName(everyone).groupingSets(
        [[*kept, band, gender], [*kept, band], [*kept, gender], kept], *kept, band, gender).agg(
        (F.grouping("band") == 1).alias("all_bands"), (F.grouping("gender") == 1).alias("all_genders"),
        F.sum("users").alias("users"))
    segment = Window.partitionBy("all_bands", "band", "all_genders", "gender")
    segment_users = F.max(F.when(F.col("all_categories"), F.col("users"))).over(segment)
    return reach.select("category", "band", "gender", "all_categories", "all_bands", "all_genders",
                        "users", segment_users.alias("segment_users"),
                        (F.col("users") / segment_users).alias("reach"))


def active_days(activity: DataFrame, period: tuple[dt.date, dt.date] = STUDY_PERIOD,
                zone: str = PARIS) -> DataFrame:
    """The local days of ``period`` on which each user was active, as bits.

    One row per user and block of ``BLOCK_DAYS`` days with activity: ``user_id``,
    ``block`` (from 0) and ``bits``, whose bit i stands for day i of the block. The
    bits after the block's last are the first seven days of the next block, so that
    "active again a week later" is a shift of ``bits``.
    """
    first, last = map(F.lit, period)
    day = local_date(F.col("timestamp"), zone)
    number = F.datediff(day, first)
    one = F.lit(1).cast("long")
    own = (activity.where(F.col("user_id").isNotNull() & day.between(first, last))
           .select("user_id", F.floor(number / BLOCK_DAYS).cast("int").alias("block"),
                   F.call_function("shiftleft", one, number % BLOCK_DAYS).alias("bits"))
           .groupBy("user_id", "block").agg(F.bit_or("bits").alias("bits")))
    start = F.col("bits").bitwiseAND(F.lit(127))
    ahead = own.where((F.col("block") > 0) & (start != 0)).select(
        "user_id", (F.col("block") - 1).alias("block"), F.shiftleft(start, BLOCK_DAYS).alias("bits"))
    return own.unionByName(ahead).groupBy("user_id", "block").agg(F.bit_or("bits").alias("bits"))


def returning_users(days: DataFrame, segments: tuple[str, ...] = (),
                    period: tuple[dt.date, dt.date] = STUDY_PERIOD) -> DataFrame:
    """Per day and segment: active users, and how many of them are active again
    the next day and on the seventh day after.

    ``days`` comes from ``active_days``, with the columns ``segments`` joined to it.
    A count whose later day falls after the period is NULL.
    """
    first, last = map(F.lit, period)
    active = lambda later: F.call_function(
        "shiftrightunsigned", F.col("bits"), F.col("i") + later).bitwiseAND(F.lit(1)) == 1
    day = F.date_add(first, F.col("block") * BLOCK_DAYS + F.col("i"))
    known = lambda later, count: F.when(F.date_add("day", later) <= last, count)
    return (days.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)))).where(active(0))
            .groupBy(day.alias("day"), *segments).agg(
                F.count(F.lit(1)).alias("active_users"),
                F.count(F.when(active(1), 1)).alias("next_day"),
                F.count(F.when(active(7), 1)).alias("day_7"))
            .select("day", *segments, "active_users", known(1, F.col("next_day")).alias("returned_next_day"),
                    known(7, F.col("day_7")).alias("returned_day_7")))
