"""Audits of the raw deliveries and the lookup: what is dirty, and how much.

Every audit is a grouped count over the raw rows (map-side partial
aggregation, one shuffle), and only its small result is joined or reshaped.
"""

from __future__ import annotations

import unicodedata
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions.demographics import (
    age_of,
    harmonise_gender,
    is_well_formed_age_gender,
    raw_gender_of,
)
from usagelens.functions.timezones import PARIS, local_date
from usagelens.operators.prepare import HOURLY_KEYS
from usagelens.schemas import DELIVERED_COLUMNS
from usagelens.sources import storage

# Measure rules: name -> condition under which a row breaks it. A rule is only
# checked when the values it involves are not NULL (NULL comparisons are NULL).
MEASURE_RULES = (
    ("time_spent_negative", "time_spent < 0"),
    ("time_spent_over_hour", "time_spent > 3600"),
    ("opened_negative",
     "times_opened < 0 OR notifications_received < 0 OR times_opened_after_notification < 0"),
    ("after_exceeds_opened", "times_opened_after_notification > times_opened"),
    ("after_exceeds_notifications",
     "times_opened_after_notification > notifications_received"),
)

HOUR_MICROS = 3_600_000_000


def _breaks(condition: str) -> Column:
    return F.coalesce(F.expr(condition), F.lit(False))


def duplicate_category_keys(categories: DataFrame) -> DataFrame:
    """Applications listed more than once: listings and distinct non-NULL categories."""
    return (categories.groupBy("application")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.countDistinct("category").alias("categories"))
            .where(F.col("listings") > 1))


def unmatched_applications(cleaned: DataFrame, categories: DataFrame) -> DataFrame:
    """Application values with no exact match in the lookup, with their
    activity-row and hourly-row counts (NULL never matches)."""
    hourly = cleaned.groupBy(*HOURLY_KEYS).agg(F.count(F.lit(1)).alias("n"))
    counts = hourly.groupBy("application").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("hourly_rows"))
    return counts.join(categories.select("application").distinct(), "application", "left_anti")


def gender_code_audit(activity: DataFrame) -> DataFrame:
    """Each raw gender code, what harmonisation makes of it, and its row count."""
    raw = activity.select(raw_gender_of("age_gender").alias("raw_gender"))
    counts = raw.groupBy("raw_gender").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_gender", harmonise_gender("raw_gender").alias("gender"), "rows")


def malformed_age_gender(activity: DataFrame) -> DataFrame:
    """``age_gender`` values not of the form ``<1-3 digits>-<M|F|H|m|f|h>``,
    with row counts and the age and gender cleaning derives from them."""
    bad = activity.where(~is_well_formed_age_gender("age_gender"))
    counts = bad.groupBy("age_gender").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("age_gender", "rows", age_of("age_gender").alias("age"),
                         harmonise_gender(raw_gender_of("age_gender")).alias("gender"))


def column_null_counts(delivery: DataFrame, table_name: str,
                       columns=DELIVERED_COLUMNS) -> DataFrame:
    """Per column of one delivery: row count and NULL count (one pass). The
    aggregate has no grouping key, so an empty delivery has its rows too."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns]
    return delivery.agg(*aggs).unpivot(["rows"], list(columns), "column_name", "nulls").select(
        F.lit(table_name).alias("table_name"), "column_name", "rows", F.col("nulls").cast("long").alias("nulls"))


def measure_rule_counts(delivery: DataFrame, table_name: str) -> DataFrame:
    """Rows breaking each measure rule in one delivery; every rule appears,
    even with a zero count, because the aggregate has no grouping key."""
    aggs = [F.count(F.when(_breaks(cond), 1)).alias(name) for name, cond in MEASURE_RULES]
    totals = delivery.agg(*aggs)
    return totals.unpivot([], [n for n, _ in MEASURE_RULES], "rule", "rows").select(
        F.lit(table_name).alias("table_name"), "rule", F.col("rows").cast("long"))


def late_arrivals(deliveries: DataFrame, max_delay_hours: float = 24.0,
                  zone: str = PARIS) -> DataFrame:
    """Per delivery and local day: rows, rows received more than
    ``max_delay_hours`` after their hour, and the largest delay in hours."""
    delay_h = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(HOUR_MICROS)
    rows = deliveries.where(F.col("timestamp").isNotNull()).select(
        "table_name", local_date(F.col("timestamp"), zone).alias("day"),
        delay_h.alias("delay"))
    return rows.groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > max_delay_hours, 1)).alias("late_rows"),
        F.max("delay").alias("max_delay_hours"))


@F.pandas_udf(T.StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """Surrounding blanks removed, Unicode composed form (NFC), lower case."""
    return names.map(lambda s: None if s is None
                     else unicodedata.normalize("NFC", s.strip()).lower())


def application_name_variants(activity: DataFrame) -> DataFrame:
    """Raw application spellings that share a canonical form with another one.

    The Python normalisation runs once per distinct spelling, after the
    counts are aggregated on the JVM side.
    """
    counts = (activity.where(F.col("application").isNotNull())
              .groupBy("application").agg(F.count(F.lit(1)).alias("rows")))
    named = counts.select("application", canonical_name("application").alias("canonical"),
                          "rows")
    shared = (named.groupBy("canonical").agg(F.count(F.lit(1)).alias("_spellings"))
              .where(F.col("_spellings") >= 2).select("canonical"))
    return named.join(shared, "canonical").select("application", "canonical", "rows")


def canonical_entries(categories: DataFrame) -> DataFrame:
    """The lookup's rows with the canonical forms of both columns."""
    return categories.select("application", "category", canonical_name("application").alias("canonical"),
                             canonical_name("category").alias("canonical_category"))


def repaired_lookup(activity: DataFrame, categories: DataFrame) -> DataFrame:
    """A lookup with one row, so one category at most, for each application
    name in ``activity``: ``application``, its ``canonical`` form, ``category``,
    ``status`` and the number of activity ``rows``.

    Names match lookup entries of the same canonical form. ``status`` is
    ``matched`` if these agree on one canonical category, ``conflict`` if they
    name several, ``uncategorised`` if they name none, ``unlisted`` if there are
    no entries. Categories are compared as a least and a greatest one, so nothing
    is gathered, however often the lookup repeats itself.
    """
    names = (activity.where(F.col("application").isNotNull())
             .groupBy("application").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("canonical", canonical_name("application")))
    entries = canonical_entries(categories).groupBy("canonical").agg(
        F.min("canonical_category").alias("least"), F.max("canonical_category").alias("greatest"),
        F.lit(True).alias("listed"))
    status = (F.when(F.col("listed").isNull(), "unlisted").when(F.col("least").isNull(), "uncategorised")
              .when(F.col("least") == F.col("greatest"), "matched").otherwise("conflict"))
    return names.join(entries, "canonical", "left").select(
        "application", "canonical", F.when(status == "matched", F.col("least")).alias("category"),
        status.alias("status"), "rows")


def conflicting_entries(categories: DataFrame) -> DataFrame:
    """Lookup rows, for review, whose canonical application has several categories."""
    entries = canonical_entries(categories)
    conflicts = entries.groupBy("canonical").agg(
        F.min("canonical_category").alias("least"), F.max("canonical_category").alias("greatest")
    ).where(F.col("least") != F.col("greatest")).select("canonical")
    return entries.join(conflicts, "canonical").select("canonical", "application", "category")


def validation_failure(well_formed_age_gender: Column | None = None) -> Column:
    """The first rule a delivered row fails, in order, or NULL when it is valid."""
    age_gender_ok = (is_well_formed_age_gender("age_gender")
                     if well_formed_age_gender is None else well_formed_age_gender)
    on_hour = F.pmod(F.unix_micros("timestamp"), F.lit(HOUR_MICROS)) == 0
    counts_ok = [F.col(c).isNull() | (F.col(c) >= 0)
                 for c in ("times_opened", "notifications_received",
                           "times_opened_after_notification")]
    checks = [
        ("timestamp_missing_or_off_hour", F.col("timestamp").isNotNull() & on_hour),
        ("user_id_missing", F.col("user_id").isNotNull()),
        ("age_gender_malformed", age_gender_ok),
        ("application_missing", F.col("application").isNotNull()),
        ("time_spent_out_of_range",
         F.col("time_spent").isNull() | F.col("time_spent").between(0, 3600)),
        ("count_negative", counts_ok[0] & counts_ok[1] & counts_ok[2]),
        ("after_exceeds_opened", ~_breaks(MEASURE_RULES[3][1])),
        ("after_exceeds_notifications", ~_breaks(MEASURE_RULES[4][1])),
    ]
    expr = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def with_validation(delivered: DataFrame) -> DataFrame:
    return delivered.withColumn("reason", validation_failure())


def store_validated(checked: DataFrame, target: str) -> str:
    """Write validated rows as one dataset partitioned by verdict:
    ``verdict=clean`` holds the rows for the trend job, ``verdict=quarantine``
    the others with the rule they failed.

    Each part is written by its own pass: one pass for both would sort all rows
    by verdict, in memory that grows with the files read."""
    spark = checked.sparkSession
    storage.check_target(spark, target)
    staging = f"{target}.staging-{uuid.uuid4().hex[:12]}"
    for verdict, rows in (("clean", F.col("reason").isNull()), ("quarantine", F.col("reason").isNotNull())):
        checked.where(rows).write.parquet(f"{staging}/verdict={verdict}")
    storage.rename(spark, staging, target)
    return target


def clean_table(spark, target: str) -> DataFrame:
    rows = spark.read.parquet(target).where(F.col("verdict") == "clean")
    return rows.drop("verdict", "reason")


def quarantine_table(spark, target: str) -> DataFrame:
    return spark.read.parquet(target).where(F.col("verdict") == "quarantine").drop("verdict")
