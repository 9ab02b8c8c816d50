"""Streaming de-duplication and merge of arriving activity.

:func:`run_first_versions` keeps, per (timestamp, user_id, application), the
rows received first, and each distinct row once. What was passed through is
stored by UTC day of the timestamp. Each micro-batch is compared with the stored
rows of its own days, so nothing has to be remembered elsewhere, and the memory
needed doesn't grow with the stream. A replayed batch rewrites nothing (see
:mod:`usagelens.streaming.changelog`).

:func:`run_upsert` merges each micro-batch into a stored activity table with
the same rule as the batch merge (latest receipt wins, the later delivery
wins ties); the micro-batch id is recorded so a replayed batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.timezones import utc_date
from usagelens.operators.activity import first_not_passed
from usagelens.plans import merge as stored_merge
from usagelens.schemas import DELIVERED_COLUMNS
from usagelens.streaming import changelog

def run_first_versions(arriving: DataFrame, state_dir: str,
                       redelivery_horizon: str | None = None) -> None:
    """Pass each key's first received rows through to ``<state_dir>/rows``.

    With ``redelivery_horizon`` (for example ``"10 days"``) a micro-batch is only
    compared with rows received at most that long before its own first one. That
    reads less, and is exact as long as no copy or other version of a row arrives
    later than the horizon after it.
    """
    rows_root = f"{state_dir.rstrip('/')}/rows"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if changelog.already_written(spark, rows_root, batch_id):
            return
        rows = batch.select(*DELIVERED_COLUMNS, F.lit(False).alias("_passed"))
        passed = changelog.read_all(spark, rows_root)
        if passed is not None:
            days = batch.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
                F.unix_micros(F.min("received_at")).alias("since")).collect()
            passed = passed.where(F.col("_utc_day").isin([d.day for d in days if d.day])
                                  | (F.col("_utc_day").isNull() & F.lit(any(d.day is None for d in days))))
            since = min((d.since for d in days if d.since is not None), default=None)
            if redelivery_horizon and since is not None:
                passed = passed.where(F.col("received_at") >= F.timestamp_micros(F.lit(since))
                                      - F.expr(f"INTERVAL {redelivery_horizon}"))
            rows = rows.unionByName(passed.select(*DELIVERED_COLUMNS, F.lit(True).alias("_passed")))
        new = first_not_passed(rows).withColumn("_utc_day", utc_date(F.col("timestamp")))
        changelog.write_batch(new, rows_root, batch_id, ["_utc_day"])

    (arriving.writeStream.foreachBatch(on_batch)
     .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoints/rows")
     .trigger(availableNow=True).start().awaitTermination())


def compact_first_versions(spark: SparkSession, state_dir: str) -> None:
    """Fold the rows passed so far into one batch (run between runs of the stream)."""
    changelog.compact_append(spark, f"{state_dir.rstrip('/')}/rows", ["_utc_day"])


def first_versions(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = changelog.read_all(spark, f"{state_dir.rstrip('/')}/rows")
    return rows.select(*DELIVERED_COLUMNS)


def run_upsert(arriving: DataFrame, table: str, state_dir: str) -> None:
    """Merge arriving rows into the stored ``table`` after each micro-batch.

    Only the day partitions a micro-batch touches are rewritten. The stored
    table keeps each row's delivery name (``table_name``) so that ties on
    receipt time are settled by delivery (the later name wins) in later
    micro-batches too.
    """
    root = state_dir.rstrip("/")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored_merge.merge_rows(spark, table, batch, "table_name", DELIVERED_COLUMNS,
                                f"batch-{batch_id}")

    (arriving.writeStream.foreachBatch(on_batch)
     .option("checkpointLocation", f"{root}/checkpoints/upsert")
     .trigger(availableNow=True).start().awaitTermination())


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    return stored_merge.read_table(spark, table)
