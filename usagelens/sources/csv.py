"""CSV files: the activity exports, the category lookup and CSV output.

Files are read with the fixed schemas, columns bound by position and the
header line skipped whatever it says. The reader is lenient: a cell that does
not parse becomes NULL, short rows are padded with NULLs and extra cells are
dropped (``mode="PERMISSIVE"``); pass ``mode="DROPMALFORMED"`` or
``"FAILFAST"`` to be strict. Times are read and written as UTC.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.schemas import ACTIVITY_SCHEMA, CATEGORIES_SCHEMA
from usagelens.sources import storage

# Microsecond precision with an explicit offset, so a write/read round trip is exact.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_READ_OPTIONS = {
    "header": "true",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options that make a write exactly reversible: quotes doubled RFC-style,
# NULL written as an unquoted empty cell and '' as a quoted one, blanks kept.
ROUND_TRIP_OPTIONS = {
    "header": "true",
    "timeZone": "UTC",
    "timestampFormat": TIMESTAMP_FORMAT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_activity_csv(spark: SparkSession, paths: str | Sequence[str],
                      mode: str = "PERMISSIVE", **options) -> DataFrame:
    """Activity exports with the fixed eight-column schema. Several paths are
    read as one relation, which is how the two deliveries are appended."""
    return (spark.read.schema(ACTIVITY_SCHEMA)
            .options(**_READ_OPTIONS).option("mode", mode).options(**options)
            .csv(_paths(paths)))


def read_categories_csv(spark: SparkSession, paths: str | Sequence[str],
                        mode: str = "PERMISSIVE", **options) -> DataFrame:
    """The application-to-category lookup with its fixed two-column schema."""
    return (spark.read.schema(CATEGORIES_SCHEMA)
            .options(**_READ_OPTIONS).option("mode", mode).options(**options)
            .csv(_paths(paths)))


def read_export_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The lines of activity exports as they stand (``line``), for
    :mod:`usagelens.sources.csv_lines`, without the first line of each file, its
    header. Lines end with ``\\n`` alone. Large files are read in parallel.

    A task reads parts of files from front to back. The first row of a part that
    begins at a file's first byte is the header, also when it is empty.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(_paths(paths), lineSep="\n")

    def without_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            # ``file`` is NULL past a file's first part; a new name begins with the header.
            runs = pc.run_end_encode(batch.column("file"))
            keep = np.ones(batch.num_rows, bool)
            begin = 0
            for file, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                keep[begin] = file is None or file == last
                last, begin = file, end
            yield batch.select(["line"]).filter(pa.array(keep))

    first_part = F.when(F.col("_metadata.file_block_start") == 0, F.col("_metadata.file_path"))
    return lines.select(F.col("value").alias("line"), first_part.alias("file")).mapInArrow(
        without_headers, "line string")


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str],
                      **options) -> DataFrame:
    """CSV with column types inferred from the data (an extra pass over it).
    Kept for exploring unknown exports; jobs use the fixed schemas."""
    return (spark.read.options(**_READ_OPTIONS).option("inferSchema", "true")
            .options(**options).csv(_paths(paths)))


def write_activity_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as CSV with a header line, replacing what ``path`` holds
    (the previous files are moved aside, not deleted); reading them back with
    :func:`read_round_trip_csv` gives the same rows."""
    storage.publish(df, path, mode, fmt="csv", **ROUND_TRIP_OPTIONS)


# Marker the reader substitutes for an unquoted empty cell, so that NULL
# (written unquoted) and the empty string (written as "") read back apart.
NULL_MARKER = "\u0000null\u0000"


def read_round_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by :func:`write_activity_csv` back exactly."""
    options = {k: v for k, v in ROUND_TRIP_OPTIONS.items() if k != "header"}
    return read_activity_csv(spark, path, multiLine="true", nullValue=NULL_MARKER,
                             **options)


def read_round_trip_categories(spark: SparkSession, path: str) -> DataFrame:
    """The lookup from a file in which an unquoted empty cell is NULL and a
    quoted one the empty string."""
    options = {k: v for k, v in ROUND_TRIP_OPTIONS.items() if k != "header"}
    return read_categories_csv(spark, path, multiLine="true", nullValue=NULL_MARKER, **options)
