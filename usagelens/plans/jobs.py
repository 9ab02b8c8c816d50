"""Named jobs: one function per job, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the project's tables as Parquet datasets
(``activity_batch1``, ``activity_batch2``, ``app_categories``,
``activity_csv_lines``). Jobs that store results write them under the
session's shared checkpoint folder and return the stored rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.demographics import age_band as age_band_expr
from usagelens.functions.timezones import PARIS, day_column
from usagelens.operators import activity as activity_ops
from usagelens.operators import (
    affinity,
    analysis,
    approx,
    audience,
    drivers,
    inactivity,
    panel,
    prepare,
    profiles,
    quality,
    reliability,
    reports,
    segments,
    series,
    shifts,
)
from usagelens.plans import erasure, incremental, ingest, merge, reach_summaries, trends
from usagelens.schemas import RESULT_COLUMNS, STUDY_PERIOD
from usagelens.sources import csv as csv_io
from usagelens.sources import csv_lines, storage, versions
from usagelens.sources.tables import (
    BATCH_TABLES,
    read_activity,
    read_categories,
    read_csv_lines,
    read_deliveries,
    table_path,
)


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.union_shards(read_activity(spark, data_dir, "activity_batch1"),
                                read_activity(spark, data_dir, "activity_batch2"))


def _possible_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity without rows whose time spent no hour can have."""
    return _activity(spark, data_dir).where("time_spent IS NULL OR time_spent BETWEEN 0 AND 3600")


def _enriched(spark: SparkSession, data_dir: str, zone: str = PARIS) -> DataFrame:
    return prepare.enriched_days(_activity(spark, data_dir),
                                 read_categories(spark, data_dir), zone)


def _trends(spark: SparkSession, data_dir: str, keep_order_columns: bool = False,
            **options) -> DataFrame:
    return trends.usage_trends(_activity(spark, data_dir), read_categories(spark, data_dir),
                               keep_order_columns=keep_order_columns, **options)


# The trend job and its variants


def usage_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole trend job: computes the result, stores it as one unpartitioned
    Parquet dataset (refusing to overwrite) and returns the stored rows."""
    target = storage.work_path(spark, "usage_trends")
    trends.store_trends(_trends(spark, data_dir), target)
    return trends.read_trends(spark, target)


def usage_trends_series_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend job with the moving average taken within each series."""
    target = storage.work_path(spark, "usage_trends_series_smoothing")
    trends.store_trends(_trends(spark, data_dir, smoothing="series"), target)
    return trends.read_trends(spark, target)


def usage_trends_band_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend job with age comparisons grouped by band instead of exact age."""
    return _trends(spark, data_dir, age_grain="band")


def scan_parquet_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the trend result across nested subfolders, then reads it back recursively."""
    target = storage.work_path(spark, "scan_parquet_recursive")
    result = _trends(spark, data_dir, keep_order_columns=True)
    nested = result.withColumn("_nest", F.coalesce(F.col("_dim"), F.lit(9)))
    # Spread the rows over one subfolder per dimension to exercise the recursive read.
    (nested.select(*RESULT_COLUMNS, "_nest").write.partitionBy("_nest")
     .parquet(target))
    return trends.read_trends(spark, target)


def sink_parquet(spark: SparkSession, data_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Stores the trend result as one unpartitioned Parquet dataset (refused
    when the target holds one, unless ``mode="overwrite"``) and reads it back."""
    target = storage.work_path(spark, "sink_parquet")
    trends.store_trends(_trends(spark, data_dir), target, mode)
    return trends.read_trends(spark, target)


# Steps of the job


def union_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return _activity(spark, data_dir)


def split_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.split_age_gender(_activity(spark, data_dir))


def clean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.clean_activity(_activity(spark, data_dir))


def local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = _activity(spark, data_dir).select("timestamp").distinct()
    return ts.select("timestamp", day_column(ts, "timestamp", PARIS).alias("day"))


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    ages = prepare.clean_activity(_activity(spark, data_dir)).select("age").distinct()
    return ages.select("age", age_band_expr("age").alias("band"))


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.hourly_means(prepare.clean_activity(_activity(spark, data_dir)))


def join_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.join_categories(hourly_means(spark, data_dir),
                                   read_categories(spark, data_dir))


def compare_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.compare_by_age(_enriched(spark, data_dir))


def compare_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.compare_by_gender(_enriched(spark, data_dir))


def compare_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.compare_by_category(_enriched(spark, data_dir))


def compare_by_gender_in_zone(spark: SparkSession, data_dir: str,
                              zone: str = "America/New_York") -> DataFrame:
    """The gender comparison with days taken in another time zone."""
    return segments.compare_by_gender(_enriched(spark, data_dir, zone))


def combine_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.compare_segments(_enriched(spark, data_dir)).select(
        *segments.COMPARISON_COLUMNS)


def compare_all_dimensions_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three comparisons with each row's dimension and exact age."""
    return segments.with_dimension(segments.compare_segments(_enriched(spark, data_dir)))


def lag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    comparisons = segments.compare_segments(_enriched(spark, data_dir))
    return series.lag_index(comparisons).select(*RESULT_COLUMNS[:5])


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trends(spark, data_dir)


# Report


def usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report job: stores the trend result, then reads it back recursively
    as a separate job would and builds both chart tables from it."""
    target = storage.work_path(spark, "usage_report_input")
    trends.store_trends(_trends(spark, data_dir), target)
    return reports.usage_report(trends.read_trends(spark, target))


def age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.age_band_counts(combine_comparisons(spark, data_dir))


def filter_criterion(spark: SparkSession, data_dir: str, criterion: str = "age") -> DataFrame:
    return reports.filter_criterion(_trends(spark, data_dir), criterion)


def series_trend(spark: SparkSession, data_dir: str, criterion: str = "gender",
                 variable: str = "M") -> DataFrame:
    return reports.series_trend(_trends(spark, data_dir), criterion, variable)


def sorted_and_latest(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return reports.latest_rows(_trends(spark, data_dir, keep_order_columns=True), n)


# Lookup and delivery audits


def scan_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup by its fixed two-column schema, unchanged (repeats kept).

    Applications listed more than once, with their row counts, are written
    beside it as a report, since each extra listing multiplies joined rows.
    """
    lookup = read_categories(spark, data_dir)
    report = storage.work_path(spark, "scan_categories_repeated_keys")
    storage.publish(quality.duplicate_category_keys(lookup), report)
    return lookup


def duplicate_category_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_category_keys(read_categories(spark, data_dir))


def unmatched_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_applications(prepare.clean_activity(_activity(spark, data_dir)),
                                          read_categories(spark, data_dir))


def gender_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.gender_code_audit(_activity(spark, data_dir))


def malformed_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.malformed_age_gender(_activity(spark, data_dir))


def activity_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [quality.column_null_counts(read_activity(spark, data_dir, t, delivered=True), t)
             for t in BATCH_TABLES]
    return parts[0].unionByName(parts[1])


def measure_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [quality.measure_rule_counts(read_activity(spark, data_dir, t, delivered=True), t)
             for t in BATCH_TABLES]
    return parts[0].unionByName(parts[1])


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(read_deliveries(spark, data_dir))


def application_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.application_name_variants(_activity(spark, data_dir))


def quarantine_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits both deliveries into a clean table and a quarantine table (with
    the first failed rule) in one pass, and returns the stored clean rows."""
    target = storage.work_path(spark, "quarantine_activity")
    checked = quality.with_validation(read_deliveries(spark, data_dir).drop("table_name"))
    quality.store_validated(checked, target)
    return quality.clean_table(spark, target)


# Deliveries: de-duplication and merges


def dedup_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_ops.dedup_rows(read_deliveries(spark, data_dir))


def cross_batch_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_ops.cross_batch_redeliveries(read_deliveries(spark, data_dir))


def activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the first delivery as the activity table, merges the second into
    it in place (twice, the second merge leaving it unchanged) and returns it."""
    table = storage.work_path(spark, "activity_upsert")
    first = read_activity(spark, data_dir, "activity_batch1", delivered=True)
    second = read_activity(spark, data_dir, "activity_batch2", delivered=True)
    merge.store_table(first, table)
    merge.merge_into(spark, table, second, batch_id="activity_batch2")
    merge.merge_into(spark, table, second, batch_id="activity_batch2")
    return merge.read_table(spark, table)


# Usage by user and application


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_ops.daily_active_users(_activity(spark, data_dir))


def top_applications_daily(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return activity_ops.top_applications(_activity(spark, data_dir), k)


def notification_open_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_ops.notification_open_rate(_activity(spark, data_dir))


def user_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_ops.user_daily_usage(_activity(spark, data_dir))


def user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_ops.activity_streaks(_activity(spark, data_dir))


# Segment analyses


def daily_means_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.daily_means_all_measures(_enriched(spark, data_dir))


def weekly_segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.weekly_segment_means(_enriched(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.hour_of_day_profile(join_categories(spark, data_dir))


def category_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.category_by_band(_enriched(spark, data_dir))


# Series analyses


def _band_series(spark: SparkSession, data_dir: str) -> DataFrame:
    comparisons = segments.compare_segments(_enriched(spark, data_dir), age_grain="band")
    return analysis.band_grain_series(comparisons)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.series_summary(combine_comparisons(spark, data_dir))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.day_over_day_change(_trends(spark, data_dir))


def lag_index_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.lag_calendar(_band_series(spark, data_dir))


def usage_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    return analysis.usage_anomalies(_band_series(spark, data_dir), threshold)


def exponential_smoothing(spark: SparkSession, data_dir: str, alpha: float = 0.3) -> DataFrame:
    return analysis.exponential_smoothing(_band_series(spark, data_dir), alpha)


def forecast_segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.forecast_segment_trend(_band_series(spark, data_dir))


# CSV exports


def scan_activity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines read leniently: every data line kept, bad cells NULL."""
    return csv_lines.parse_lenient(read_csv_lines(spark, data_dir))


def ingest_activity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the export lines into a typed activity table, quarantining bad
    lines with a reason and recording line counts; returns the stored good rows."""
    target = storage.work_path(spark, "ingest_activity_csv")
    ingest.ingest_lines(read_csv_lines(spark, data_dir), target)
    return spark.read.parquet(f"{target}/activity")


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exports written back as CSV files and read with inferred types."""
    files = storage.work_path(spark, "scan_csv_inferred")
    ingest.write_export_files(read_csv_lines(spark, data_dir), files)
    return csv_io.read_csv_inferred(spark, files, recursiveFileLookup="true")


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the appended activity as CSV with a header and reads it back
    with the fixed schema."""
    target = storage.work_path(spark, "sink_csv")
    csv_io.write_activity_csv(_activity(spark, data_dir), target)
    return csv_io.read_round_trip_csv(spark, target)


# Incremental and restartable runs


def usage_trends_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the stored result from the first delivery, then brings it up to
    date with the second from the stored hourly state alone (applying the
    second twice to show it is only counted once)."""
    state = incremental.TrendState(spark, storage.work_path(spark, "usage_trends_incremental"))
    categories = read_categories(spark, data_dir)
    state.apply(read_activity(spark, data_dir, "activity_batch1"), categories, "activity_batch1")
    state.apply(read_activity(spark, data_dir, "activity_batch2"), categories, "activity_batch2")
    state.apply(read_activity(spark, data_dir, "activity_batch2"), categories, "activity_batch2")
    return state.result()


def run_usage_trends(spark: SparkSession, data_dir: str, target: str,
                     mode: str = "errorifexists") -> DataFrame:
    """The trend job as a rerunnable step. A complete result below ``target`` is
    refused before anything is computed, or replaced with ``mode="overwrite"``."""
    trends.current_version(spark, target, mode)
    return trends.replace_trends(_trends(spark, data_dir), target, mode)


# Approximate aggregates


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(_activity(spark, data_dir))


def approx_time_spent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_quantiles(_enriched(spark, data_dir))


def approx_top_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitters(_activity(spark, data_dir))


# Usage profiles


def user_usage_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Users grouped into ``k`` usage profiles by k-means on their category time shares."""
    return profiles.usage_clusters(_activity(spark, data_dir), read_categories(spark, data_dir), k)


def gender_from_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: harmonised gender, the code predicted from usage, and whether
    the user was held out of training."""
    return profiles.gender_predictions(_activity(spark, data_dir),
                                       read_categories(spark, data_dir))


# Further usage views


def category_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of time spent per application category."""
    return activity_ops.category_time_share(_activity(spark, data_dir),
                                            read_categories(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users of each day of the study period, and how many are active again
    the next day and a week later; NULL where that day is after the period."""
    return audience.returning_users(audience.active_days(_activity(spark, data_dir)))


# Users and their segments


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table: one age, age band and gender for each user."""
    return audience.user_demographics(clean_activity(spark, data_dir))


def audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and reach of each category by age band and gender, with subtotals."""
    return audience.audience_reach(_activity(spark, data_dir), read_categories(spark, data_dir),
                                   user_demographics(spark, data_dir))


def user_retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_retention`` within each age band and gender."""
    users = user_demographics(spark, data_dir).select("user_id", "band", "gender")
    days = audience.active_days(_activity(spark, data_dir))
    return audience.returning_users(days.join(users, "user_id"), ("band", "gender"))


def application_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications that the same people use on the same day."""
    return affinity.application_affinity(_activity(spark, data_dir))


def repair_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A lookup with one row per application name in use. Entries that contradict
    each other are written to a table of their own, for review."""
    lookup = read_categories(spark, data_dir)
    storage.publish(quality.conflicting_entries(lookup), storage.work_path(spark, "category_conflicts"))
    return quality.repaired_lookup(_activity(spark, data_dir), lookup)


def user_inactivity_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk that each user stays away in the last week of the study period.

    The share of held-out pairs that the risk orders rightly is written to a table
    of its own; it is NULL unless there are both inactive and active ones."""
    histories = inactivity.user_histories(read_deliveries(spark, data_dir))
    target = storage.work_path(spark, "user_inactivity_risk")
    storage.publish(inactivity.inactivity_risk(histories), target)
    risks = spark.read.parquet(target)
    held_out = risks.where("held_out")
    both = held_out.select("inactive").distinct().count() == 2
    share = inactivity.rightly_ordered_share(held_out) if both else None
    storage.publish(spark.createDataFrame([(share,)], "rightly_ordered_share double"), f"{target}-quality")
    return risks


# Changes


def activity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the second delivery into the stored first one changes."""
    table = storage.work_path(spark, "activity_changes")
    merge.store_table(read_activity(spark, data_dir, "activity_batch1", delivered=True), table)
    before, _ = versions.latest(spark, table)
    merge.merge_into(spark, table, read_activity(spark, data_dir, "activity_batch2", delivered=True), "activity_batch2")
    after, _ = versions.latest(spark, table)
    return merge.changes(spark, table, before, after)


def active_users_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate users of each category in all ranges of days of the study period,
    from stored daily summaries to which the deliveries are added in turn."""
    summaries = reach_summaries.ReachSummaries(spark, storage.work_path(spark, "active_users_any_period"))
    for table in BATCH_TABLES:
        summaries.add(read_activity(spark, data_dir, table), read_categories(spark, data_dir))
    return summaries.users_of(reach_summaries.all_periods(spark, STUDY_PERIOD))


def usage_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each category and age band adds to a week's change of mean time spent."""
    return drivers.change_drivers(_enriched(spark, data_dir))


def usage_trends_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily segment values with a margin of error that allows for users with many rows."""
    return reliability.margins_of_error(_possible_activity(spark, data_dir), read_categories(spark, data_dir))


def usage_trends_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's segment values move while late rows arrive."""
    return reliability.settling_values(read_deliveries(spark, data_dir), read_categories(spark, data_dir))


def panel_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights with which the members of the panel stand for the whole audience."""
    categories = read_categories(spark, data_dir)
    members = panel.user_traits(spark.read.parquet(table_path(data_dir, "panel_activity")), categories)
    return panel.panel_weights(members, panel.user_traits(_activity(spark, data_dir), categories))


def segment_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lasting levels of each segment's daily time spent, measured without
    rows whose time spent can't be right."""
    enriched = prepare.enriched_days(_possible_activity(spark, data_dir), read_categories(spark, data_dir))
    comparisons = segments.compare_segments(enriched, age_grain="band")
    return shifts.level_shifts(analysis.band_grain_series(comparisons))


# Erasure


def erase_users(spark: SparkSession, data_dir: str, users: DataFrame | None = None) -> DataFrame:
    """Stores both deliveries and the trend result, erases ``users`` (user_id; by
    default all who ever stated an age below 15) and returns the restated result."""
    stored = erasure.StoredActivity(spark, storage.work_path(spark, "erase_users"))
    stored.store({t: read_activity(spark, data_dir, t, delivered=True) for t in BATCH_TABLES},
                 read_categories(spark, data_dir))
    stored.erase(stored.users_below(15) if users is None else users)
    return stored.result()
