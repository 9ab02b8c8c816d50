"""Readers for the project's stored tables.

A data folder holds one Parquet dataset per table (``<folder>/<table>.parquet``).
Activity is bound to the fixed schema by column position, the way the CSV
exports are, so a delivery whose header says ``age_sexe`` instead of
``age_gender`` still lands in the right column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.schemas import (
    ACTIVITY_SCHEMA,
    CATEGORIES_SCHEMA,
    DELIVERED_ACTIVITY_SCHEMA,
)

BATCH_TABLES = ("activity_batch1", "activity_batch2")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind the first ``len(schema)`` columns of ``df`` to ``schema`` by position."""
    cols = df.columns
    if len(cols) < len(schema.fields):
        raise ValueError(f"expected at least {len(schema.fields)} columns, got {cols}")
    out = []
    for src, field in zip(cols, schema.fields):
        c = F.col(f"`{src}`")
        if df.schema[src].dataType != field.dataType:
            c = c.try_cast(field.dataType)
        out.append(c.alias(field.name))
    return df.select(out)


def read_activity(spark: SparkSession, data_dir: str, table: str,
                  delivered: bool = False) -> DataFrame:
    """One activity delivery: the eight export columns, plus ``received_at``
    when ``delivered``."""
    schema = DELIVERED_ACTIVITY_SCHEMA if delivered else ACTIVITY_SCHEMA
    return conform(spark.read.parquet(table_path(data_dir, table)), schema)


def read_categories(spark: SparkSession, data_dir: str,
                    table: str = "app_categories") -> DataFrame:
    return conform(spark.read.parquet(table_path(data_dir, table)), CATEGORIES_SCHEMA)


def read_csv_lines(spark: SparkSession, data_dir: str,
                   table: str = "activity_csv_lines") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select(
        "line_id", "file_name", "line_no", "line")


def read_deliveries(spark: SparkSession, data_dir: str,
                    tables: tuple[str, ...] = BATCH_TABLES) -> DataFrame:
    """All deliveries with their nine columns and a ``table_name`` column."""
    out = None
    for t in tables:
        df = read_activity(spark, data_dir, t, delivered=True).withColumn(
            "table_name", F.lit(t))
        out = df if out is None else out.unionByName(df)
    return out
