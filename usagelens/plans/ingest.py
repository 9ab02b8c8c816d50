"""Loading CSV export lines into the typed activity table.

Export files arrive as a table of raw lines (``line_id, file_name, line_no,
line``). Good lines go to ``<target>/activity`` (Parquet, ``line_id`` plus the
eight export columns), bad lines with their reason to
``<target>/quarantine``, and the line counts (read, good, bad, skipped) to
``<target>/counts``. Each output is published atomically.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.sources import csv_lines, storage


def ingest_lines(lines: DataFrame, target: str, mode: str = "errorifexists") -> str:
    """Parse every line once and write the three outputs from that parse.

    The checked lines are persisted (memory, then disk) for the three writes;
    a lost block is recomputed from the lines, which gives the same rows.
    """
    target = target.rstrip("/")
    checked = csv_lines.checked_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        storage.publish(csv_lines.good_rows(checked), f"{target}/activity", mode)
        storage.publish(csv_lines.bad_lines(checked), f"{target}/quarantine", mode)
        storage.publish(csv_lines.counts_of(checked), f"{target}/counts", mode)
    finally:
        checked.unpersist()
    return target


def write_export_files(lines: DataFrame, folder: str) -> None:
    """Write the lines back out as CSV files, one folder per export file,
    lines in order.

    Lines are grouped by file name; an export file holds a bounded number of
    lines (a header and up to a few thousand data lines), so each task writes
    whole files.
    """
    (lines.select("file_name", "line_no", F.regexp_replace("line", r"\r$", "").alias("line"))
     .repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select(F.col("file_name").alias("export"), "line")
     .write.partitionBy("export").text(folder))
