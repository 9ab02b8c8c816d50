"""Idempotent per-micro-batch output for ``foreachBatch`` sinks.

A micro-batch may run again after a failure (``foreachBatch`` is at least
once). Each batch therefore writes its rows to its own folder
``<root>/batch_id=<n>`` through the atomic publish: a batch whose folder is
already complete is skipped, an incomplete one is replaced. Readers resolve
the latest version of each key over all batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.sources import storage


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def already_written(spark: SparkSession, root: str, batch_id: int) -> bool:
    return storage.is_complete(spark, batch_path(root, batch_id))


def write_batch(rows: DataFrame, root: str, batch_id: int,
                partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows once; a replay of a committed batch is a no-op."""
    spark = rows.sparkSession
    if already_written(spark, root, batch_id):
        return
    target = batch_path(root, batch_id)
    run_staging = f"{target}.staging"
    if storage.exists(spark, run_staging):
        storage.rename(spark, run_staging, storage.work_path(spark, "abandoned-batch"))
    writer = rows.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(run_staging)
    if storage.exists(spark, target):
        storage.rename(spark, target, storage.work_path(spark, "incomplete-batch"))
    storage.rename(spark, run_staging, target)


def read_all(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """Every committed batch's rows with their ``batch_id``, or None when empty."""
    names = [n for n in storage.list_dir(spark, root)
             if n.startswith("batch_id=") and "." not in n]
    if not names:
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[f"{root.rstrip('/')}/{n}" for n in names])


def latest_by_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key (NULL equal to NULL), the row written by the latest batch.

    An aggregation (``max_by`` over the batch id), so a hot key is combined
    map-side rather than collected into one task.
    """
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    names = [n for n in storage.list_dir(spark, root)
             if n.startswith("batch_id=") and "." not in n]
    return sorted(int(n.split("=", 1)[1]) for n in names)


def latest_groups(changes: DataFrame, group: str) -> DataFrame:
    """For each value of ``group`` (NULL a value), the rows of the latest batch
    that wrote that group; the batch id column is dropped."""
    last = changes.groupBy(F.col(group).alias("_group")).agg(F.max("batch_id").alias("_last"))
    kept = changes.join(last, F.col(group).eqNullSafe(F.col("_group"))
                        & (F.col("batch_id") == F.col("_last")))
    return kept.select(*[c for c in changes.columns if c != "batch_id"])


def _fold(spark: SparkSession, root: str, folded_of, partition_by: Sequence[str]) -> int | None:
    ids = committed_batches(spark, root)
    if len(ids) < 2:
        return None
    last = ids[-1]
    root = root.rstrip("/")
    run_id = uuid.uuid4().hex[:12]
    folded = folded_of(read_all(spark, root))
    staging = f"{batch_path(root, last)}.compact-{run_id}"
    writer = folded.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    aside = f"{root}.compacted-{run_id}"
    storage.rename(spark, batch_path(root, last), f"{aside}/batch_id={last}")
    storage.rename(spark, staging, batch_path(root, last))
    for i in ids[:-1]:
        storage.rename(spark, batch_path(root, i), f"{aside}/batch_id={i}")
    return last


def compact_groups(spark: SparkSession, root: str, group: str,
                   partition_by: Sequence[str] = ()) -> int | None:
    """Fold a log read group by group (each group from its latest batch, as
    :func:`latest_groups` reads it) into its last batch, like :func:`compact`."""
    return _fold(spark, root, lambda changes: latest_groups(changes, group), partition_by)


def compact_append(spark: SparkSession, root: str,
                   partition_by: Sequence[str] = ()) -> int | None:
    """Fold an append-only log (every batch's rows all count) into its last batch."""
    return _fold(spark, root, lambda changes: changes.drop("batch_id"), partition_by)


def compact(spark: SparkSession, root: str, keys: Sequence[str],
            partition_by: Sequence[str] = ()) -> int | None:
    """Fold every committed batch of a latest-by-key log into its last batch.

    The folded folder keeps the last batch id and holds each key's latest
    row, so readers resolve the same rows from fewer files, and a replay of
    the last batch still finds it committed. The last batch's original folder
    is swapped out first, then the older ones are moved aside; a stop half
    way leaves older batches whose rows the folded batch already supersedes.
    Run it between runs of the stream, not while one is writing. Returns the
    folded batch id, or None when there was nothing to fold.
    """
    return _fold(spark, root, lambda changes: latest_by_key(changes, keys), partition_by)
