"""Running numpy and Python code over a DataFrame's Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from usagelens.sources.storage import work_path

ROWS_AT_ONCE = 250
"""Rows handed to a function at once; bounds the memory of its working arrays."""
BYTES_AT_ONCE = 8 << 20
"""A batch ends early once its rows have this many bytes; a longer text travels alone."""


def limit_arrow_batches(spark: SparkSession) -> None:
    """Let the session send Python ``ROWS_AT_ONCE`` rows at a time. Texts are
    long; the default of 10,000 rows takes hundreds of megabytes on both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_AT_ONCE)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict],
                schema: pa.Schema) -> DataFrame:
    """Replace the rows of ``df`` by what ``function`` makes of them.

    ``function`` gets slices of at most ``ROWS_AT_ONCE`` rows and returns a
    column for each field of ``schema``. NULLs and 64-bit integers arrive and
    leave unchanged.
    """
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield pa.RecordBatch.from_pydict(
                    function(batch.slice(start, ROWS_AT_ONCE)), schema=schema)

    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(run, from_arrow_schema(schema))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared work area and read it back,
    so that expensive rows are computed once and survive a lost executor."""
    spark: SparkSession = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
