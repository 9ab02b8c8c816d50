"""Every job with a DuckDB SQL statement gives the same rows as DuckDB
running that statement over the same tables, on the small tables and on the
odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from helpers import assert_same, bag, duck, spark_rows
from usagelens.plans import jobs
from usagelens.plans import duckdb_sql as sql

CASES = [
    (jobs.usage_trends, sql.USAGE_TRENDS),
    (jobs.usage_trends_series_smoothing, sql.SERIES_SMOOTHED_TRENDS),
    (jobs.usage_trends_band_grain, sql.BAND_GRAIN_TRENDS),
    (jobs.usage_trends_incremental, sql.USAGE_TRENDS),
    (jobs.usage_report, sql.USAGE_REPORT),
    (jobs.union_shards, sql.UNION_SHARDS),
    (jobs.scan_parquet_recursive, sql.USAGE_TRENDS),
    (jobs.sink_parquet, sql.USAGE_TRENDS),
    (jobs.split_age_gender, sql.SPLIT_AGE_GENDER),
    (jobs.clean_activity, sql.CLEAN_ACTIVITY),
    (jobs.local_day, sql.LOCAL_DAY),
    (jobs.age_band, sql.AGE_BAND),
    (jobs.hourly_means, sql.HOURLY_MEANS),
    (jobs.join_categories, sql.JOIN_CATEGORIES),
    (jobs.compare_by_age, sql.COMPARE_BY_AGE),
    (jobs.compare_by_gender, sql.COMPARE_BY_GENDER),
    (jobs.compare_by_category, sql.COMPARE_BY_CATEGORY),
    (jobs.compare_by_gender_in_zone, sql.COMPARE_BY_GENDER_NEW_YORK),
    (jobs.combine_comparisons, sql.COMBINE_COMPARISONS),
    (jobs.compare_all_dimensions_grouping, sql.COMPARISONS_WITH_DIMENSION),
    (jobs.lag_index, sql.LAG_INDEX),
    (jobs.moving_average, sql.USAGE_TRENDS),
    (jobs.age_band_counts, sql.AGE_BAND_COUNTS),
    (jobs.filter_criterion, sql.AGE_ROWS),
    (jobs.series_trend, sql.GENDER_M_TREND),
    (jobs.sorted_and_latest, sql.LATEST_TWENTY),
    (jobs.scan_categories, sql.SCAN_CATEGORIES),
    (jobs.duplicate_category_keys, sql.DUPLICATE_CATEGORY_KEYS),
    (jobs.unmatched_applications, sql.UNMATCHED_APPLICATIONS),
    (jobs.gender_code_audit, sql.GENDER_CODE_AUDIT),
    (jobs.malformed_age_gender, sql.MALFORMED_AGE_GENDER),
    (jobs.activity_quality_report, sql.ACTIVITY_QUALITY_REPORT),
    (jobs.measure_rule_violations, sql.MEASURE_RULE_VIOLATIONS),
    (jobs.late_arrivals, sql.LATE_ARRIVALS),
    (jobs.application_name_variants, sql.APPLICATION_NAME_VARIANTS),
    (jobs.quarantine_activity, sql.QUARANTINE_CLEAN_ROWS),
    (jobs.dedup_activity, sql.DEDUP_ACTIVITY),
    (jobs.cross_batch_redeliveries, sql.CROSS_BATCH_REDELIVERIES),
    (jobs.activity_upsert, sql.ACTIVITY_UPSERT),
    (jobs.daily_active_users, sql.DAILY_ACTIVE_USERS),
    (jobs.top_applications_daily, sql.TOP_APPLICATIONS_DAILY),
    (jobs.notification_open_rate, sql.NOTIFICATION_OPEN_RATE),
    (jobs.user_daily_usage, sql.USER_DAILY_USAGE),
    (jobs.user_activity_streaks, sql.USER_ACTIVITY_STREAKS),
    (jobs.daily_means_all_measures, sql.DAILY_MEANS_ALL_MEASURES),
    (jobs.weekly_segment_means, sql.WEEKLY_SEGMENT_MEANS),
    (jobs.hour_of_day_profile, sql.HOUR_OF_DAY_PROFILE),
    (jobs.category_by_band, sql.CATEGORY_BY_BAND),
    (jobs.series_summary, sql.SERIES_SUMMARY),
    (jobs.day_over_day_change, sql.DAY_OVER_DAY_CHANGE),
    (jobs.lag_index_calendar, sql.LAG_INDEX_CALENDAR),
    (jobs.usage_anomalies, sql.USAGE_ANOMALIES),
    (jobs.forecast_segment_trend, sql.FORECAST_SEGMENT_TREND),
    (jobs.sink_csv, sql.UNION_SHARDS),
    (jobs.category_time_share, sql.CATEGORY_TIME_SHARE),
    (jobs.user_retention, sql.USER_RETENTION),
    (jobs.user_demographics, sql.USER_DEMOGRAPHICS),
    (jobs.audience_reach, sql.AUDIENCE_REACH),
    (jobs.activity_changes, sql.ACTIVITY_CHANGES),
    (jobs.erase_users, sql.TRENDS_WITHOUT_CHILDREN),
    (jobs.user_retention_by_segment, sql.USER_RETENTION_BY_SEGMENT),
    (jobs.application_affinity, sql.APPLICATION_AFFINITY),
    (jobs.repair_category_lookup, sql.REPAIRED_CATEGORY_LOOKUP),
    (jobs.usage_change_drivers, sql.USAGE_CHANGE_DRIVERS),
    (jobs.usage_trends_margins, sql.USAGE_TRENDS_MARGINS),
    (jobs.usage_trends_settling, sql.USAGE_TRENDS_SETTLING),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, data_root, folder, job, statement):
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(job(spark, data_dir))
    want = bag(duck(data_dir).execute(statement).fetchall())
    assert_same(got, want)
