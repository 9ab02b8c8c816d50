"""Fixed schemas of the inputs and outputs.

Inputs are always read with these schemas (never inferred): inference costs a
full extra pass over the data and gives types that drift between deliveries.
"""

import datetime as dt

from pyspark.sql import types as T

MEASURES = (
    "time_spent",
    "times_opened",
    "notifications_received",
    "times_opened_after_notification",
)

# Hourly mean column produced for each measure; the last one is plural while its
# source column is singular, and both spellings are part of the stored format.
MEAN_COLUMNS = {
    "time_spent": "mean_time_spent",
    "times_opened": "mean_times_opened",
    "notifications_received": "mean_notifications_received",
    "times_opened_after_notification": "mean_times_opened_after_notifications",
}

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("age_gender", T.StringType()),
        T.StructField("application", T.StringType()),
        T.StructField("time_spent", T.IntegerType()),
        T.StructField("times_opened", T.IntegerType()),
        T.StructField("notifications_received", T.IntegerType()),
        T.StructField("times_opened_after_notification", T.IntegerType()),
    ]
)

# Activity as delivered by the collectors: the eight export columns plus the
# moment the collector received the row.
DELIVERED_ACTIVITY_SCHEMA = T.StructType(
    ACTIVITY_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())]
)

ACTIVITY_COLUMNS = tuple(f.name for f in ACTIVITY_SCHEMA.fields)
DELIVERED_COLUMNS = tuple(f.name for f in DELIVERED_ACTIVITY_SCHEMA.fields)

CATEGORIES_SCHEMA = T.StructType(
    [
        T.StructField("application", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.DateType()),
        T.StructField("criterion", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

RESULT_SCHEMA = T.StructType(
    COMPARISON_SCHEMA.fields
    + [
        T.StructField("index", T.DoubleType()),
        T.StructField("moving_avg", T.DoubleType()),
    ]
)

RESULT_COLUMNS = tuple(f.name for f in RESULT_SCHEMA.fields)

# Parsed CSV export line: the eight export columns keyed by the line they came from.
PARSED_LINE_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())] + ACTIVITY_SCHEMA.fields
)

# First and last local day that analyses of users cover by default.
STUDY_PERIOD = (dt.date(2025, 10, 1), dt.date(2025, 11, 30))
