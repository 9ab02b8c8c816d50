"""Continuous loading of CSV export lines into the typed activity table.

Lines are parsed exactly as the batch ingest does. Good rows and quarantined
lines go to two Parquet file sinks; the file sink commits each micro-batch
in its own metadata log and the source records which files were read, so a
stopped job restarted from its checkpoints neither loses nor repeats lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.sources import csv_lines


def run_ingest(arriving_lines: DataFrame, state_dir: str) -> None:
    """Process every line that has arrived, then stop (``availableNow``)."""
    root = state_dir.rstrip("/")
    queries = []
    for name, rows in (("activity", csv_lines.parse_strict(arriving_lines)),
                       ("quarantine", csv_lines.quarantined(arriving_lines))):
        queries.append(rows.writeStream.format("parquet")
                       .option("path", f"{root}/{name}")
                       .option("checkpointLocation", f"{root}/checkpoints/{name}")
                       .trigger(availableNow=True).start())
    for q in queries:
        q.awaitTermination()


def ingested(spark: SparkSession, state_dir: str) -> DataFrame:
    """Good rows committed so far (the file sink's log hides uncommitted files)."""
    return spark.read.parquet(f"{state_dir.rstrip('/')}/activity")


def quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir.rstrip('/')}/quarantine")
