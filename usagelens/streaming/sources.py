"""Streaming sources and the shared on-time rule.

Activity arrives as Parquet files dropped into a landing folder, one row per
delivered activity row with its nine columns and the ``table_name`` of the
delivery it belongs to. The file source records which files each micro-batch
read in its checkpoint, so a restarted query neither skips nor rereads files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.schemas import DELIVERED_ACTIVITY_SCHEMA

ARRIVING_ACTIVITY_SCHEMA = T.StructType(
    DELIVERED_ACTIVITY_SCHEMA.fields + [T.StructField("table_name", T.StringType())])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Allowed lateness: a row counts when it is received at most this long after
# its timestamp (the hour's end plus a day).
ALLOWED_LATENESS_HOURS = 25


def _stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def activity_stream(spark: SparkSession, landing_dir: str,
                    max_files_per_trigger: int | None = 1) -> DataFrame:
    return _stream(spark, landing_dir, ARRIVING_ACTIVITY_SCHEMA, max_files_per_trigger)


def csv_lines_stream(spark: SparkSession, landing_dir: str,
                     max_files_per_trigger: int | None = 1) -> DataFrame:
    return _stream(spark, landing_dir, CSV_LINES_SCHEMA, max_files_per_trigger)


def on_time(lateness_hours: float = ALLOWED_LATENESS_HOURS) -> Column:
    """A row is on time when it has a timestamp and arrived at most
    ``lateness_hours`` after it. The rule depends on the row alone, so the
    result never depends on how arrivals are grouped into micro-batches."""
    limit = F.lit(int(lateness_hours * 3_600_000_000))
    return (F.col("timestamp").isNotNull()
            & (F.unix_micros("received_at") - F.unix_micros("timestamp") <= limit))
