"""Preparation steps of the trend job: append, clean, hourly means, enrich, day.

Plan shape: the deliveries are scanned once (only the columns a step needs
reach the scan), cleaning is a narrow projection, the hourly means are one
hash aggregation with map-side partial aggregation (a hot application or hour
collapses to one partial row per task before the shuffle), and the category
lookup joins by broadcast when its size in bytes allows, by a shuffle join
otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions.demographics import age_of, harmonise_gender, raw_gender_of
from usagelens.functions.timezones import PARIS, day_column
from usagelens.schemas import ACTIVITY_COLUMNS, MEAN_COLUMNS, MEASURES

HOURLY_KEYS = ("timestamp", "gender", "age", "application")


def union_shards(*deliveries: DataFrame) -> DataFrame:
    """Append deliveries by column position, keeping every row and repeat.

    Only the eight export columns are kept (``received_at`` is dropped).
    """
    out = None
    for d in deliveries:
        part = d.select([F.col(f"`{c}`") for c in d.columns[: len(ACTIVITY_COLUMNS)]])
        part = part.toDF(*ACTIVITY_COLUMNS)
        out = part if out is None else out.union(part)
    return out


def split_age_gender(df: DataFrame, source: str = "age_gender") -> DataFrame:
    """Replace ``age_gender`` by an int ``age`` and the raw ``gender`` code.

    Lenient in ANSI and legacy modes alike: ``'25.7-F'`` gives 25 and ``'F'``,
    ``'Male 25-34'`` gives NULL and ``'34'``, and no value makes it fail.
    """
    keep = [F.col(f"`{c}`") for c in df.columns if c != source]
    return df.select(*keep, age_of(source).alias("age"),
                     raw_gender_of(source).alias("gender"))


def clean_activity(df: DataFrame, recoding: Mapping[str, str] | None = None) -> DataFrame:
    """Split ``age_gender``, then harmonise gender codes ('m', 'H' -> 'M'; 'f' -> 'F')."""
    split = split_age_gender(df)
    cols = [harmonise_gender("gender", recoding).alias("gender") if c == "gender"
            else F.col(f"`{c}`") for c in split.columns]
    return split.select(cols)


def hourly_means(cleaned: DataFrame, keys: tuple[str, ...] = HOURLY_KEYS) -> DataFrame:
    """Mean of each measure per raw (timestamp, gender, age, application).

    NULL measures are skipped and NULL keys form groups of their own. The
    timestamp is the raw instant, not truncated to the hour or the day.
    """
    return cleaned.groupBy(*keys).agg(
        *[F.avg(m).alias(MEAN_COLUMNS[m]) for m in MEASURES])


def join_categories(hourly: DataFrame, categories: DataFrame,
                    broadcast: bool = False) -> DataFrame:
    """Left join the category lookup on the exact application string.

    Unmatched rows get a NULL category; an application listed twice yields
    two rows (the lookup is deliberately not de-duplicated). Spark broadcasts
    the lookup if its bytes are within ``spark.sql.autoBroadcastJoinThreshold``,
    and shuffles both sides otherwise, adaptive execution handling skew;
    ``broadcast`` forces the former.
    """
    lookup = categories.select("application", "category")
    right = F.broadcast(lookup) if broadcast else lookup
    joined = hourly.join(right, "application", "left")
    rest = [c for c in hourly.columns if c != "application"]
    return joined.select("application", *rest, "category")


def with_local_day(df: DataFrame, zone: str = PARIS, ts_col: str = "timestamp",
                   out_col: str = "timestamp") -> DataFrame:
    """Replace (or add) the calendar day of ``ts_col`` in ``zone``.

    The day depends only on the instant and the zone, never on the session
    time zone.
    """
    day = day_column(df, ts_col, zone)
    if out_col in df.columns:
        return df.select([day.alias(out_col) if c == out_col else F.col(f"`{c}`")
                          for c in df.columns])
    return df.withColumn(out_col, day)


def enriched_days(activity: DataFrame, categories: DataFrame, zone: str = PARIS,
                  broadcast: bool = False) -> DataFrame:
    """Hourly means with their category and local day: the input of every comparison."""
    hourly = hourly_means(clean_activity(activity))
    return with_local_day(join_categories(hourly, categories, broadcast), zone)
