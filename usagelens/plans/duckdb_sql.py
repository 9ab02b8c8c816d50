"""SQL statements, in DuckDB's dialect, stating what each job returns, over the project's tables
registered as views under their own names.

Each constant states what a job returns in plain SQL, independently of the
Spark plan, and the test suite compares the two. Building blocks are shared
as common table expressions.
"""

# Both deliveries appended, eight export columns.
ACTIVITY_CTE = """
activity AS (
    SELECT timestamp, user_id, age_gender, application, time_spent, times_opened,
           notifications_received, times_opened_after_notification
    FROM activity_batch1
    UNION ALL
    SELECT timestamp, user_id, age_gender, application, time_spent, times_opened,
           notifications_received, times_opened_after_notification
    FROM activity_batch2
)"""

# The first piece of age_gender as an age: its digits up to the '.', if it is a number.
AGE_SQL = """CASE WHEN regexp_full_match(string_split(age_gender, '-')[1],
                '\\s*\\+?([0-9]+|[0-9]+\\.[0-9]*|\\.[0-9]*)\\s*')
            THEN TRY_CAST('0' || regexp_extract(string_split(age_gender, '-')[1],
                '^[^0-9.]*([0-9]*)', 1) AS INTEGER) END"""

SPLIT_CTE = ACTIVITY_CTE + """,
split AS (
    SELECT timestamp, user_id, application, time_spent, times_opened,
           notifications_received, times_opened_after_notification,
           """ + AGE_SQL + """ AS age,
           string_split(age_gender, '-')[2] AS gender
    FROM activity
)"""

CLEANED_CTE = SPLIT_CTE + """,
cleaned AS (
    SELECT timestamp, user_id, application, time_spent, times_opened,
           notifications_received, times_opened_after_notification, age,
           CASE gender WHEN 'm' THEN 'M' WHEN 'H' THEN 'M' WHEN 'f' THEN 'F'
                ELSE gender END AS gender
    FROM split
)"""

HOURLY_CTE = CLEANED_CTE + """,
hourly AS (
    SELECT timestamp, gender, age, application,
           avg(time_spent) AS mean_time_spent,
           avg(times_opened) AS mean_times_opened,
           avg(notifications_received) AS mean_notifications_received,
           avg(times_opened_after_notification) AS mean_times_opened_after_notifications
    FROM cleaned
    GROUP BY timestamp, gender, age, application
)"""

ENRICHED_CTE = HOURLY_CTE + """,
joined AS (
    SELECT h.application, h.timestamp, h.gender, h.age, h.mean_time_spent,
           h.mean_times_opened, h.mean_notifications_received,
           h.mean_times_opened_after_notifications, c.category
    FROM hourly h LEFT JOIN app_categories c ON h.application = c.application
),
enriched AS (
    SELECT CAST(timezone('Europe/Paris', timestamp) AS DATE) AS day, *
    FROM joined
)"""

BAND_SQL = """CASE WHEN {a} <= 14 THEN 'moins de 15 ans' WHEN {a} <= 25 THEN '15-25 ans'
     WHEN {a} <= 35 THEN '26-35 ans' WHEN {a} <= 45 THEN '35-45 ans'
     WHEN {a} > 45 THEN 'plus de 45 ans' END"""

COMPARISONS_CTE = ENRICHED_CTE + """,
by_age AS (
    SELECT day AS timestamp, 0 AS dim, age AS exact_age,
           """ + BAND_SQL.format(a="age") + """ AS variable,
           avg(mean_time_spent) AS value
    FROM enriched GROUP BY day, age
),
by_gender AS (
    SELECT day AS timestamp, 1 AS dim, CAST(NULL AS INTEGER) AS exact_age,
           gender AS variable, avg(mean_time_spent) AS value
    FROM enriched GROUP BY day, gender
),
by_category AS (
    SELECT day AS timestamp, 2 AS dim, CAST(NULL AS INTEGER) AS exact_age,
           category AS variable, avg(mean_time_spent) AS value
    FROM enriched GROUP BY day, category
),
comparisons AS (
    SELECT timestamp, dim, exact_age,
           CASE WHEN variable IS NOT NULL THEN
                CASE dim WHEN 0 THEN 'age' WHEN 1 THEN 'gender' ELSE 'category' END
           END AS criterion,
           variable, value
    FROM (SELECT * FROM by_age UNION ALL SELECT * FROM by_gender
          UNION ALL SELECT * FROM by_category)
)"""

INDEXED_CTE = COMPARISONS_CTE + """,
indexed AS (
    SELECT *, lag(value) OVER (
        PARTITION BY criterion, variable
        ORDER BY timestamp NULLS FIRST, dim, exact_age NULLS FIRST) AS index
    FROM comparisons
)"""

TRENDS_CTE = INDEXED_CTE + """,
trends AS (
    SELECT *, avg(index) OVER (
        ORDER BY timestamp NULLS FIRST, criterion NULLS FIRST, variable NULLS FIRST,
                 dim, exact_age NULLS FIRST
        ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS moving_avg
    FROM indexed
)"""

USAGE_TRENDS = "WITH " + TRENDS_CTE + """
SELECT timestamp, criterion, variable, value, index, moving_avg FROM trends"""

SERIES_SMOOTHED_TRENDS = "WITH " + INDEXED_CTE + """
SELECT timestamp, criterion, variable, value, index,
       avg(index) OVER (
           PARTITION BY criterion, variable
           ORDER BY timestamp NULLS FIRST, dim, exact_age NULLS FIRST
           ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS moving_avg
FROM indexed"""

BAND_GRAIN_TRENDS = "WITH " + ENRICHED_CTE + """,
by_band AS (
    SELECT day AS timestamp, 0 AS dim, """ + BAND_SQL.format(a="age") + """ AS variable,
           avg(mean_time_spent) AS value
    FROM enriched GROUP BY day, 3
),
by_gender AS (
    SELECT day AS timestamp, 1 AS dim, gender AS variable, avg(mean_time_spent) AS value
    FROM enriched GROUP BY day, gender
),
by_category AS (
    SELECT day AS timestamp, 2 AS dim, category AS variable, avg(mean_time_spent) AS value
    FROM enriched GROUP BY day, category
),
comparisons AS (
    SELECT timestamp, dim,
           CASE WHEN variable IS NOT NULL THEN
                CASE dim WHEN 0 THEN 'age' WHEN 1 THEN 'gender' ELSE 'category' END
           END AS criterion,
           variable, value
    FROM (SELECT * FROM by_band UNION ALL SELECT * FROM by_gender
          UNION ALL SELECT * FROM by_category)
),
indexed AS (
    SELECT *, lag(value) OVER (PARTITION BY criterion, variable
                               ORDER BY timestamp NULLS FIRST, dim) AS index
    FROM comparisons
)
SELECT timestamp, criterion, variable, value, index,
       avg(index) OVER (
           ORDER BY timestamp NULLS FIRST, criterion NULLS FIRST, variable NULLS FIRST, dim
           ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS moving_avg
FROM indexed"""

UNION_SHARDS = "WITH " + ACTIVITY_CTE + "\nSELECT * FROM activity"

SPLIT_AGE_GENDER = "WITH " + SPLIT_CTE + "\nSELECT * FROM split"

CLEAN_ACTIVITY = "WITH " + CLEANED_CTE + "\nSELECT * FROM cleaned"

LOCAL_DAY = "WITH " + ACTIVITY_CTE + """
SELECT DISTINCT timestamp, CAST(timezone('Europe/Paris', timestamp) AS DATE) AS day
FROM activity"""

AGE_BAND = "WITH " + CLEANED_CTE + """
SELECT DISTINCT age, """ + BAND_SQL.format(a="age") + """ AS band FROM cleaned"""

HOURLY_MEANS = "WITH " + HOURLY_CTE + "\nSELECT * FROM hourly"

JOIN_CATEGORIES = "WITH " + ENRICHED_CTE + "\nSELECT * FROM joined"

COMPARE_BY_AGE = "WITH " + COMPARISONS_CTE + """
SELECT timestamp, criterion, variable, value FROM comparisons WHERE dim = 0"""

COMPARE_BY_GENDER = "WITH " + COMPARISONS_CTE + """
SELECT timestamp, criterion, variable, value FROM comparisons WHERE dim = 1"""

COMPARE_BY_CATEGORY = "WITH " + COMPARISONS_CTE + """
SELECT timestamp, criterion, variable, value FROM comparisons WHERE dim = 2"""

COMPARE_BY_GENDER_NEW_YORK = "WITH " + HOURLY_CTE + """,
joined AS (
    SELECT h.*, c.category
    FROM hourly h LEFT JOIN app_categories c ON h.application = c.application
)
SELECT CAST(timezone('America/New_York', timestamp) AS DATE) AS timestamp,
       CASE WHEN gender IS NOT NULL THEN 'gender' END AS criterion,
       gender AS variable, avg(mean_time_spent) AS value
FROM joined GROUP BY 1, gender"""

COMBINE_COMPARISONS = "WITH " + COMPARISONS_CTE + """
SELECT timestamp, criterion, variable, value FROM comparisons"""

COMPARISONS_WITH_DIMENSION = "WITH " + COMPARISONS_CTE + """
SELECT timestamp,
       CASE dim WHEN 0 THEN 'age' WHEN 1 THEN 'gender' ELSE 'category' END AS dimension,
       exact_age, criterion, variable, value
FROM comparisons"""

LAG_INDEX = "WITH " + INDEXED_CTE + """
SELECT timestamp, criterion, variable, value, index FROM indexed"""

AGE_BAND_COUNTS = "WITH " + TRENDS_CTE + """
SELECT variable, count(variable) AS count FROM trends
WHERE criterion = 'age' AND variable IS NOT NULL GROUP BY variable"""

AGE_ROWS = "WITH " + TRENDS_CTE + """
SELECT timestamp, criterion, variable, value, index, moving_avg FROM trends
WHERE criterion = 'age'"""

GENDER_M_TREND = "WITH " + TRENDS_CTE + """
SELECT timestamp, index, moving_avg FROM trends
WHERE criterion = 'gender' AND variable = 'M'"""

LATEST_TWENTY = "WITH " + TRENDS_CTE + """
SELECT timestamp, criterion, variable, value, index, moving_avg FROM trends
ORDER BY timestamp DESC NULLS LAST, criterion DESC NULLS LAST, variable DESC NULLS LAST,
         dim DESC, exact_age DESC NULLS LAST
LIMIT 20"""

USAGE_REPORT = "WITH " + TRENDS_CTE + """
SELECT 'age_counts' AS chart, variable AS label, count(*) AS n, CAST(NULL AS DATE) AS day,
       CAST(NULL AS DOUBLE) AS index, CAST(NULL AS DOUBLE) AS moving_avg
FROM trends WHERE criterion = 'age' AND variable IS NOT NULL GROUP BY variable
UNION ALL
SELECT 'trend', 'M', CAST(NULL AS BIGINT), timestamp, index, moving_avg
FROM trends WHERE criterion = 'gender' AND variable = 'M'"""

DELIVERED = """
delivered AS (
    SELECT 'activity_batch1' AS table_name, * FROM activity_batch1
    UNION ALL
    SELECT 'activity_batch2' AS table_name, * FROM activity_batch2
)"""

DELIVERED_COLUMN_NAMES = (
    "timestamp", "user_id", "age_gender", "application", "time_spent", "times_opened",
    "notifications_received", "times_opened_after_notification", "received_at",
)

WELL_FORMED = "coalesce(regexp_full_match(age_gender, '[0-9]{1,3}-[MFHmfh]'), false)"

SCAN_CATEGORIES = "SELECT application, category FROM app_categories"

DUPLICATE_CATEGORY_KEYS = """
SELECT application, count(*) AS listings, count(DISTINCT category) AS categories
FROM app_categories GROUP BY application HAVING count(*) > 1"""

UNMATCHED_APPLICATIONS = "WITH " + HOURLY_CTE + """,
row_counts AS (SELECT application, count(*) AS rows FROM activity GROUP BY application),
hourly_counts AS (SELECT application, count(*) AS hourly_rows FROM hourly GROUP BY application)
SELECT r.application, r.rows, coalesce(h.hourly_rows, 0) AS hourly_rows
FROM row_counts r LEFT JOIN hourly_counts h
     ON r.application IS NOT DISTINCT FROM h.application
WHERE r.application IS NULL
   OR r.application NOT IN (SELECT application FROM app_categories)"""

GENDER_CODE_AUDIT = "WITH " + SPLIT_CTE + """
SELECT gender AS raw_gender,
       CASE gender WHEN 'm' THEN 'M' WHEN 'H' THEN 'M' WHEN 'f' THEN 'F' ELSE gender END
           AS gender,
       count(*) AS rows
FROM split GROUP BY gender"""

MALFORMED_AGE_GENDER = "WITH " + ACTIVITY_CTE + """
SELECT age_gender, count(*) AS rows,
       """ + AGE_SQL + """ AS age,
       CASE string_split(age_gender, '-')[2] WHEN 'm' THEN 'M' WHEN 'H' THEN 'M'
            WHEN 'f' THEN 'F' ELSE string_split(age_gender, '-')[2] END AS gender
FROM activity WHERE NOT """ + WELL_FORMED + """
GROUP BY age_gender"""

ACTIVITY_QUALITY_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) - count({c}) AS nulls FROM {t}"
    for t in ("activity_batch1", "activity_batch2") for c in DELIVERED_COLUMN_NAMES)

RULE_CONDITIONS = (
    ("time_spent_negative", "time_spent < 0"),
    ("time_spent_over_hour", "time_spent > 3600"),
    ("opened_negative",
     "times_opened < 0 OR notifications_received < 0 OR times_opened_after_notification < 0"),
    ("after_exceeds_opened", "times_opened_after_notification > times_opened"),
    ("after_exceeds_notifications",
     "times_opened_after_notification > notifications_received"),
)

MEASURE_RULE_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule, "
    f"CAST(sum(CASE WHEN {cond} THEN 1 ELSE 0 END) AS BIGINT) AS rows FROM {t}"
    for t in ("activity_batch1", "activity_batch2") for r, cond in RULE_CONDITIONS)

LATE_ARRIVALS = "WITH " + DELIVERED + """
SELECT table_name, CAST(timezone('Europe/Paris', timestamp) AS DATE) AS day,
       count(*) AS rows, count(*) FILTER (WHERE delay > 24) AS late_rows,
       max(delay) AS max_delay_hours
FROM (SELECT table_name, timestamp,
             CAST(epoch_us(received_at) - epoch_us(timestamp) AS DOUBLE) / 3600000000.0
                 AS delay
      FROM delivered WHERE timestamp IS NOT NULL)
GROUP BY 1, 2"""

APPLICATION_NAME_VARIANTS = "WITH " + ACTIVITY_CTE + """,
spellings AS (
    SELECT application, lower(nfc_normalize(trim(application))) AS canonical,
           count(*) AS rows
    FROM activity WHERE application IS NOT NULL GROUP BY application
)
SELECT application, canonical, rows FROM spellings
WHERE canonical IN (SELECT canonical FROM spellings GROUP BY canonical
                    HAVING count(*) >= 2)"""

QUARANTINE_CLEAN_ROWS = "WITH " + DELIVERED + """
SELECT timestamp, user_id, age_gender, application, time_spent, times_opened,
       notifications_received, times_opened_after_notification, received_at
FROM delivered
WHERE timestamp IS NOT NULL AND epoch_us(timestamp) % 3600000000 = 0
  AND user_id IS NOT NULL AND """ + WELL_FORMED + """
  AND application IS NOT NULL
  AND (time_spent IS NULL OR time_spent BETWEEN 0 AND 3600)
  AND (times_opened IS NULL OR times_opened >= 0)
  AND (notifications_received IS NULL OR notifications_received >= 0)
  AND (times_opened_after_notification IS NULL OR times_opened_after_notification >= 0)
  AND NOT coalesce(times_opened_after_notification > times_opened, false)
  AND NOT coalesce(times_opened_after_notification > notifications_received, false)"""

DEDUP_ACTIVITY = "WITH " + DELIVERED + """
SELECT DISTINCT timestamp, user_id, age_gender, application, time_spent, times_opened,
       notifications_received, times_opened_after_notification, received_at
FROM delivered"""

CROSS_BATCH_REDELIVERIES = "WITH " + DELIVERED + """
SELECT timestamp, user_id, application,
       count(*) FILTER (WHERE table_name = 'activity_batch1') AS rows_batch1,
       count(*) FILTER (WHERE table_name = 'activity_batch2') AS rows_batch2,
       count(DISTINCT time_spent) AS time_spent_values,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM delivered
WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND application IS NOT NULL
GROUP BY timestamp, user_id, application
HAVING rows_batch1 > 0 AND rows_batch2 > 0"""

NINE = ", ".join(DELIVERED_COLUMN_NAMES)

ACTIVITY_UPSERT = "WITH " + DELIVERED + """,
ranked AS (SELECT CASE table_name WHEN 'activity_batch2' THEN 1 ELSE 0 END AS p, *
           FROM delivered),
keyed AS (SELECT * FROM ranked
          WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND application IS NOT NULL),
latest AS (SELECT timestamp, user_id, application, max(received_at) AS r
           FROM keyed GROUP BY 1, 2, 3),
at_latest AS (SELECT k.* FROM keyed k JOIN latest l USING (timestamp, user_id, application)
              WHERE k.received_at = l.r),
best_source AS (SELECT timestamp, user_id, application, max(p) AS mp
                FROM at_latest GROUP BY 1, 2, 3)
SELECT DISTINCT """ + ", ".join(f"a.{c}" for c in DELIVERED_COLUMN_NAMES) + """
FROM at_latest a JOIN best_source b USING (timestamp, user_id, application)
WHERE a.p = b.mp
UNION
SELECT DISTINCT """ + NINE + """ FROM ranked
WHERE timestamp IS NULL OR user_id IS NULL OR application IS NULL"""

DAILY_ACTIVE_USERS = "WITH " + ACTIVITY_CTE + """
SELECT CAST(timezone('Europe/Paris', timestamp) AS DATE) AS day, application,
       count(DISTINCT user_id) AS users, count(*) AS rows
FROM activity WHERE timestamp IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2"""

TOP_APPLICATIONS_DAILY = "WITH " + ACTIVITY_CTE + """,
totals AS (
    SELECT CAST(timezone('Europe/Paris', timestamp) AS DATE) AS day, application,
           CAST(sum(time_spent) AS BIGINT) AS total_time_spent
    FROM activity
    WHERE timestamp IS NOT NULL AND application IS NOT NULL AND time_spent IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY day
                                      ORDER BY total_time_spent DESC, application) AS INTEGER)
              AS rank
    FROM totals
)
SELECT day, rank, application, total_time_spent FROM ranked WHERE rank <= 5"""

NOTIFICATION_OPEN_RATE = "WITH " + ACTIVITY_CTE + """
SELECT day, application, notifications, opens_after,
       CASE WHEN notifications <> 0 THEN CAST(opens_after AS DOUBLE) / notifications END
           AS open_rate
FROM (
    SELECT CAST(timezone('Europe/Paris', timestamp) AS DATE) AS day, application,
           CAST(sum(notifications_received) AS BIGINT) AS notifications,
           CAST(sum(times_opened_after_notification) AS BIGINT) AS opens_after
    FROM activity
    WHERE timestamp IS NOT NULL AND notifications_received IS NOT NULL
      AND times_opened_after_notification IS NOT NULL
    GROUP BY 1, 2
)"""

USER_DAILY_USAGE = "WITH " + ACTIVITY_CTE + """
SELECT user_id, CAST(timezone('Europe/Paris', timestamp) AS DATE) AS day,
       CAST(sum(time_spent) AS BIGINT) AS total_time_spent,
       count(DISTINCT application) AS applications, count(*) AS rows
FROM activity WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2"""

USER_ACTIVITY_STREAKS = "WITH " + ACTIVITY_CTE + """,
hours AS (
    SELECT user_id, epoch_us(timestamp) // 3600000000 AS hn, count(*) AS rows
    FROM activity WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY 1, 2
),
islands AS (
    SELECT *, hn - row_number() OVER (PARTITION BY user_id ORDER BY hn) AS island FROM hours
)
SELECT user_id, to_timestamp(min(hn) * 3600) AS streak_start,
       to_timestamp(max(hn) * 3600) AS streak_end,
       count(*) AS hours, CAST(sum(rows) AS BIGINT) AS rows
FROM islands GROUP BY user_id, island"""

DAILY_MEANS_ALL_MEASURES = "WITH " + ENRICHED_CTE + """
SELECT day AS timestamp, dimension, variable,
       avg(mean_time_spent) AS mean_time_spent, avg(mean_times_opened) AS mean_times_opened,
       avg(mean_notifications_received) AS mean_notifications_received,
       avg(mean_times_opened_after_notifications) AS mean_times_opened_after_notifications
FROM (
    SELECT day, 'age' AS dimension, """ + BAND_SQL.format(a="age") + """ AS variable, *
           EXCLUDE (day) FROM enriched
    UNION ALL
    SELECT day, 'gender', gender, * EXCLUDE (day) FROM enriched
    UNION ALL
    SELECT day, 'category', category, * EXCLUDE (day) FROM enriched
)
GROUP BY 1, 2, 3"""

WEEKLY_SEGMENT_MEANS = "WITH " + ENRICHED_CTE + """
SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, dimension, variable,
       avg(mean_time_spent) AS value, count(DISTINCT day) AS days
FROM (
    SELECT day, 'age' AS dimension, """ + BAND_SQL.format(a="age") + """ AS variable,
           mean_time_spent FROM enriched
    UNION ALL
    SELECT day, 'gender', gender, mean_time_spent FROM enriched
    UNION ALL
    SELECT day, 'category', category, mean_time_spent FROM enriched
)
WHERE day IS NOT NULL
GROUP BY 1, 2, 3"""

HOUR_OF_DAY_PROFILE = "WITH " + ENRICHED_CTE + """
SELECT CAST(hour(timezone('Europe/Paris', timestamp)) AS INTEGER) AS local_hour, category,
       avg(mean_time_spent) AS value, count(*) AS hourly_rows
FROM joined WHERE timestamp IS NOT NULL GROUP BY 1, 2"""

CATEGORY_BY_BAND = "WITH " + ENRICHED_CTE + """
SELECT day, category, """ + BAND_SQL.format(a="age") + """ AS band,
       avg(mean_time_spent) AS value, count(*) AS hourly_rows
FROM enriched GROUP BY 1, 2, 3"""

SERIES_SUMMARY = "WITH " + TRENDS_CTE + """
SELECT criterion, variable, count(*) AS rows, count(DISTINCT timestamp) AS days,
       min(timestamp) AS first_day, max(timestamp) AS last_day,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM trends GROUP BY criterion, variable"""

DAY_OVER_DAY_CHANGE = "WITH " + TRENDS_CTE + """
SELECT timestamp, criterion, variable, value, index, moving_avg,
       value - index AS change,
       CASE WHEN index <> 0 THEN 100.0 * value / index END AS index_100
FROM trends"""

BAND_SERIES_CTE = ENRICHED_CTE + """,
band_series AS (
    SELECT day AS timestamp, dimension, variable, avg(mean_time_spent) AS value
    FROM (
        SELECT day, 'age' AS dimension, """ + BAND_SQL.format(a="age") + """ AS variable,
               mean_time_spent FROM enriched
        UNION ALL
        SELECT day, 'gender', gender, mean_time_spent FROM enriched
        UNION ALL
        SELECT day, 'category', category, mean_time_spent FROM enriched
    )
    WHERE day IS NOT NULL
    GROUP BY 1, 2, 3
)"""

LAG_INDEX_CALENDAR = "WITH " + BAND_SERIES_CTE + """
SELECT s.timestamp, s.dimension, s.variable, s.value, p.value AS prev_day_value
FROM band_series s LEFT JOIN band_series p
  ON p.dimension = s.dimension AND p.variable IS NOT DISTINCT FROM s.variable
 AND p.timestamp = s.timestamp - 1"""

USAGE_ANOMALIES = "WITH " + BAND_SERIES_CTE + """,
scored AS (
    SELECT *, avg(value) OVER w AS series_mean, stddev_pop(value) OVER w AS series_std
    FROM band_series WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY dimension, variable)
)
SELECT timestamp, dimension, variable, value, series_mean, series_std,
       (value - series_mean) / series_std AS z
FROM scored
WHERE series_std <> 0 AND abs((value - series_mean) / series_std) > 3"""

FORECAST_SEGMENT_TREND = "WITH " + BAND_SERIES_CTE + """,
fitted AS (
    SELECT dimension, variable,
           regr_slope(value, t) AS slope, regr_intercept(value, t) AS intercept,
           max(timestamp) AS last_day, count(*) AS n
    FROM (SELECT *, CAST(timestamp - DATE '2025-10-01' AS DOUBLE) AS t FROM band_series
          WHERE value IS NOT NULL
            AND timestamp BETWEEN DATE '2025-10-01' AND DATE '2025-11-30')
    GROUP BY dimension, variable
)
SELECT dimension, variable, CAST(last_day + CAST(k AS INTEGER) AS DATE) AS timestamp,
       intercept + slope * CAST((last_day + CAST(k AS INTEGER)) - DATE '2025-10-01' AS DOUBLE) AS forecast,
       slope
FROM fitted, range(1, 8) AS r(k)
WHERE n >= 7"""

# Both deliveries, keeping only rows received at most 25 hours after their timestamp.
ON_TIME_ACTIVITY_CTE = """
activity AS (
    SELECT timestamp, user_id, age_gender, application, time_spent, times_opened,
           notifications_received, times_opened_after_notification
    FROM (SELECT * FROM activity_batch1 UNION ALL SELECT * FROM activity_batch2)
    WHERE timestamp IS NOT NULL
      AND epoch_us(received_at) - epoch_us(timestamp) <= 25 * 3600000000
)"""


def _on_time(sql: str) -> str:
    return sql.replace(ACTIVITY_CTE, ON_TIME_ACTIVITY_CTE, 1)


ON_TIME_HOURLY_MEANS = _on_time(HOURLY_MEANS)
ON_TIME_COMPARISONS = _on_time(COMBINE_COMPARISONS)
ON_TIME_USAGE_TRENDS = _on_time(USAGE_TRENDS)

ON_TIME_HOURLY_ACTIVE_USERS = "WITH " + ON_TIME_ACTIVITY_CTE + """
SELECT to_timestamp((epoch_us(timestamp) // 3600000000) * 3600) AS window_start,
       application, count(DISTINCT user_id) AS users, count(*) AS rows
FROM activity WHERE user_id IS NOT NULL
GROUP BY 1, 2"""

FIRST_VERSIONS = "WITH " + DELIVERED + """,
keyed AS (SELECT * FROM delivered
          WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND application IS NOT NULL),
firsts AS (SELECT timestamp, user_id, application, min(received_at) AS r
           FROM keyed GROUP BY 1, 2, 3)
SELECT DISTINCT """ + ", ".join(f"k.{c}" for c in DELIVERED_COLUMN_NAMES) + """
FROM keyed k JOIN firsts f USING (timestamp, user_id, application)
WHERE k.received_at = f.r
UNION
SELECT DISTINCT """ + NINE + """ FROM delivered
WHERE timestamp IS NULL OR user_id IS NULL OR application IS NULL"""

CATEGORY_TIME_SHARE = "WITH " + ACTIVITY_CTE + """,
sums AS (
    SELECT CAST(timezone('Europe/Paris', a.timestamp) AS DATE) AS day, c.category,
           CAST(sum(a.time_spent) AS BIGINT) AS time_spent
    FROM activity a LEFT JOIN app_categories c ON a.application = c.application
    WHERE a.timestamp IS NOT NULL AND a.time_spent IS NOT NULL
    GROUP BY 1, 2
)
SELECT day, category, time_spent,
       CASE WHEN sum(time_spent) OVER (PARTITION BY day) <> 0
            THEN CAST(time_spent AS DOUBLE) / sum(time_spent) OVER (PARTITION BY day) END
           AS share
FROM sums"""

USERS_CTE = CLEANED_CTE + """,
ages AS (
    SELECT user_id, age, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, age) AS place
    FROM cleaned WHERE user_id IS NOT NULL AND age IS NOT NULL GROUP BY user_id, age
),
users AS (
    SELECT c.user_id, any_value(a.age) AS age, """ + BAND_SQL.format(a="any_value(a.age)") + """ AS band,
           CASE sign(count(*) FILTER (gender = 'M') - count(*) FILTER (gender = 'F'))
                WHEN 1 THEN 'M' WHEN -1 THEN 'F' END AS gender,
           count(DISTINCT c.age) AS stated_ages, count(*) AS rows
    FROM cleaned c LEFT JOIN ages a ON a.user_id = c.user_id AND a.place = 1
    WHERE c.user_id IS NOT NULL GROUP BY c.user_id
)"""

USER_DEMOGRAPHICS = "WITH " + USERS_CTE + """
SELECT user_id, age, band, gender, stated_ages, rows FROM users"""

AUDIENCE_REACH = "WITH " + USERS_CTE + """,
used AS (
    SELECT a.user_id, c.category, u.band, u.gender
    FROM activity a JOIN users u USING (user_id)
    LEFT JOIN app_categories c ON a.application = c.application
),
groups AS (
    SELECT category, band, gender, grouping(category) = 1 AS all_categories,
           grouping(band) = 1 AS all_bands, grouping(gender) = 1 AS all_genders,
           count(DISTINCT user_id) AS users
    FROM used GROUP BY CUBE (category, band, gender)
)
SELECT g.*, s.users AS segment_users, g.users / s.users AS reach
FROM groups g JOIN groups s ON s.all_categories
 AND s.all_bands = g.all_bands AND s.band IS NOT DISTINCT FROM g.band
 AND s.all_genders = g.all_genders AND s.gender IS NOT DISTINCT FROM g.gender"""

ACTIVE_CTE = USERS_CTE + """,
active AS (
    SELECT DISTINCT user_id, day
    FROM (SELECT user_id, CAST(timezone('Europe/Paris', timestamp) AS DATE) AS day FROM activity)
    WHERE user_id IS NOT NULL AND day BETWEEN DATE '2025-10-01' AND DATE '2025-11-30'
),
returns AS (
    SELECT a.user_id, a.day, n.user_id AS next_day, w.user_id AS day_7
    FROM active a
    LEFT JOIN active n ON n.user_id = a.user_id AND n.day = a.day + 1
    LEFT JOIN active w ON w.user_id = a.user_id AND w.day = a.day + 7
)"""

RETURNED = """count(*) AS active_users,
       CASE WHEN day < DATE '2025-11-30' THEN count(next_day) END AS returned_next_day,
       CASE WHEN day < DATE '2025-11-24' THEN count(day_7) END AS returned_day_7"""

USER_RETENTION = "WITH " + ACTIVE_CTE + """
SELECT day, """ + RETURNED + """ FROM returns GROUP BY day"""

USER_RETENTION_BY_SEGMENT = "WITH " + ACTIVE_CTE + """
SELECT day, band, gender, """ + RETURNED + """
FROM returns JOIN users USING (user_id) GROUP BY day, band, gender"""

APPLICATION_AFFINITY = "WITH " + ACTIVITY_CTE + """,
used AS (
    SELECT DISTINCT user_id, CAST(timezone('Europe/Paris', timestamp) AS DATE) AS day, application
    FROM activity
    WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND application IS NOT NULL
),
alone AS (SELECT application, count(*) AS baskets FROM used GROUP BY application),
pairs AS (
    SELECT a.application AS application_a, b.application AS application_b, count(*) AS baskets_both
    FROM used a JOIN used b ON a.user_id = b.user_id AND a.day = b.day AND a.application < b.application
    GROUP BY 1, 2
)
SELECT application_a, application_b, a.baskets AS baskets_a, b.baskets AS baskets_b, baskets_both,
       CAST(baskets_both AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT user_id, day FROM used))
           / (CAST(a.baskets AS DOUBLE) * b.baskets) AS lift
FROM pairs JOIN alone a ON a.application = application_a JOIN alone b ON b.application = application_b"""

REPAIRED_CATEGORY_LOOKUP = "WITH " + ACTIVITY_CTE + """,
entries AS (
    SELECT lower(nfc_normalize(trim(application))) AS canonical,
           count(DISTINCT lower(nfc_normalize(trim(category)))) AS categories,
           any_value(lower(nfc_normalize(trim(category)))) AS category
    FROM app_categories GROUP BY 1
),
names AS (
    SELECT application, lower(nfc_normalize(trim(application))) AS canonical, count(*) AS rows
    FROM activity WHERE application IS NOT NULL GROUP BY application
)
SELECT application, canonical, CASE WHEN categories = 1 THEN category END AS category,
       CASE WHEN categories IS NULL THEN 'unlisted' WHEN categories = 0 THEN 'uncategorised'
            WHEN categories = 1 THEN 'matched' ELSE 'conflict' END AS status, rows
FROM names LEFT JOIN entries USING (canonical)"""

# The trend result without users who ever stated an age below 15.
TRENDS_WITHOUT_CHILDREN = USAGE_TRENDS.replace(ACTIVITY_CTE, ACTIVITY_CTE.replace("activity AS", "everyone AS") + """,
activity AS (
    SELECT * FROM everyone
    WHERE user_id IS NULL OR user_id NOT IN (
        SELECT user_id FROM everyone WHERE user_id IS NOT NULL AND """ + AGE_SQL + """ < 15)
)""")

# What merging activity_batch2 changes in the stored activity_batch1.
ACTIVITY_CHANGES = """
WITH later AS (""" + ACTIVITY_UPSERT + """),
earlier AS (""" + ACTIVITY_UPSERT.replace("SELECT 'activity_batch2' AS table_name, * FROM activity_batch2",
                                          "SELECT 'activity_batch2' AS table_name, * FROM activity_batch2 WHERE false") + """)
SELECT r.*, 'added' AS change, EXISTS (
    SELECT 1 FROM earlier o WHERE o.timestamp = r.timestamp AND o.user_id = r.user_id AND o.application = r.application)
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier) r
UNION ALL
SELECT r.*, 'removed' AS change, EXISTS (
    SELECT 1 FROM later o WHERE o.timestamp = r.timestamp AND o.user_id = r.user_id AND o.application = r.application)
FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later) r"""

# Weekly segments, each beside the week before.
USAGE_CHANGE_DRIVERS = "WITH " + ENRICHED_CTE + """,
hours AS (
    SELECT CAST(date_trunc('week', day) AS DATE) AS week, category, """ + BAND_SQL.format(a="age") + """ AS band,
           mean_time_spent AS spent
    FROM enriched WHERE mean_time_spent BETWEEN 0 AND 3600
),
whole AS (SELECT * FROM hours WHERE week >= DATE '2025-10-01' AND week + 6 <= DATE '2025-11-30'),
weeks AS (SELECT week, avg(spent) AS mean, count(*) AS n FROM whole GROUP BY week),
segments AS (
    SELECT week, category, band, avg(spent) AS mean, count(*) / any_value(n) AS share
    FROM whole JOIN weeks w USING (week) GROUP BY week, category, band
),
pairs AS (
    SELECT coalesce(s.week, p.week + 7) AS week, coalesce(s.category, p.category) AS category,
           coalesce(s.band, p.band) AS band, coalesce(p.share, 0) AS share_before,
           coalesce(s.share, 0) AS share, p.mean AS mean_before, s.mean AS mean
    FROM segments s FULL JOIN segments p ON s.week = p.week + 7
     AND s.category IS NOT DISTINCT FROM p.category AND s.band IS NOT DISTINCT FROM p.band
)
SELECT CAST(p.week AS DATE), category, band, share_before, share, mean_before, p.mean,
       (share - share_before) * ((coalesce(p.mean, mean_before) + coalesce(mean_before, p.mean)) / 2
                                 - (w.mean + b.mean) / 2),
       (coalesce(p.mean, mean_before) - coalesce(mean_before, p.mean)) * (share + share_before) / 2
FROM pairs p JOIN weeks w ON w.week = p.week JOIN weeks b ON b.week = p.week - 7"""

# Daily band, gender and category values of rows that stand once for each "take".
TAKES_SQL = """,
hourly AS (
    SELECT take, timestamp, gender, age, application, avg(time_spent) AS spent
    FROM taken GROUP BY ALL
),
joined AS (
    SELECT take, CAST(timezone('Europe/Paris', timestamp) AS DATE) AS day, gender, category,
           """ + BAND_SQL.format(a="age") + """ AS band, spent
    FROM hourly LEFT JOIN app_categories USING (application)
),
found AS (
    SELECT take, day, dimension, variable, avg(spent) AS value
    FROM (SELECT take, day, 'age' AS dimension, band AS variable, spent FROM joined
          UNION ALL SELECT take, day, 'gender', gender, spent FROM joined
          UNION ALL SELECT take, day, 'category', category, spent FROM joined)
    WHERE day IS NOT NULL GROUP BY ALL HAVING value IS NOT NULL
)"""

# Take 20 has all users; each other one leaves a twentieth of them out.
USAGE_TRENDS_MARGINS = "WITH " + CLEANED_CTE + """,
taken AS (
    SELECT take, c.* FROM cleaned c, range(21) t(take)
    WHERE (time_spent IS NULL OR time_spent BETWEEN 0 AND 3600)
      AND (user_id IS NULL OR (user_id % 20 + 20) % 20 <> take)
)""" + TAKES_SQL + """,
errors AS (
    SELECT day, dimension, variable, max(value) FILTER (take = 20) AS value,
           CASE WHEN count(*) = 21 THEN round(sqrt(19 * var_pop(value) FILTER (take < 20)), 6) END AS std_error
    FROM found GROUP BY ALL
)
SELECT day, dimension, variable, value, std_error, value - 1.96 * std_error, value + 1.96 * std_error
FROM errors"""

# Take n has the rows received up to n days after their own; take 15 has all.
USAGE_TRENDS_SETTLING = """WITH cleaned AS (
    SELECT timestamp, received_at, application, time_spent, """ + AGE_SQL + """ AS age,
           CASE string_split(age_gender, '-')[2] WHEN 'm' THEN 'M' WHEN 'H' THEN 'M' WHEN 'f' THEN 'F'
                ELSE string_split(age_gender, '-')[2] END AS gender
    FROM (SELECT * FROM activity_batch1 UNION ALL SELECT * FROM activity_batch2)
),
taken AS (
    SELECT take, c.* FROM cleaned c, range(16) t(take)
    WHERE CAST(timezone('Europe/Paris', timestamp) AS DATE) BETWEEN DATE '2025-10-01' AND DATE '2025-11-30'
      AND (take = 15 OR CAST(timezone('Europe/Paris', received_at) AS DATE)
                        <= CAST(timezone('Europe/Paris', timestamp) AS DATE) + CAST(take AS INTEGER))
)""" + TAKES_SQL + """
SELECT f.day, f.dimension, f.variable, CAST(f.take AS INTEGER), f.value, l.value
FROM found f JOIN found l ON l.take = 15 AND f.day = l.day AND f.dimension = l.dimension
 AND f.variable IS NOT DISTINCT FROM l.variable
WHERE f.take < 15"""
