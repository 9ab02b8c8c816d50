"""A stored activity table that deliveries are merged into.

The table keeps the rows of each UTC day of ``timestamp`` in a folder of its
own, so every version of one (timestamp, user_id, application) key lies in one
place. A merge finds the days of its delivery, reads the stored rows of those
days alone, and writes their new content: the latest received version per key,
the incoming rows winning ties, distinct rows once. The new days and the
delivery's id become part of the table in one step (see
:mod:`usagelens.sources.versions`), so a merge that stops changes nothing, and a
delivery that was merged is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.functions.timezones import utc_date
from usagelens.operators.activity import MERGE_KEY, gathered_by_key, latest_versions
from usagelens.schemas import DELIVERED_ACTIVITY_SCHEMA, DELIVERED_COLUMNS
from usagelens.sources import storage, versions


def utc_day(ts: str = "timestamp") -> Column:
    """UTC calendar day of an instant, without the session time zone."""
    return utc_date(F.col(ts))


def read_table(spark: SparkSession, table: str, extra: Sequence[str] = ()) -> DataFrame:
    """The stored rows (nine columns, plus ``extra`` stored columns)."""
    _, content = versions.latest(spark, table)
    rows = versions.read_days(spark, content.get("days", {}))
    if rows is None:
        return spark.createDataFrame([], DELIVERED_ACTIVITY_SCHEMA)
    return rows.select(*DELIVERED_COLUMNS, *extra)


def applied_batches(spark: SparkSession, table: str) -> list[str]:
    return versions.latest(spark, table)[1].get("batches", [])


def merge_rows(spark: SparkSession, table: str, incoming: DataFrame, priority_col: str,
               columns: Sequence[str], batch_id: str | None = None,
               stored_priority: Column | None = None) -> bool:
    """Merge ``incoming`` (``columns`` plus ``priority_col``) into the days of
    ``table`` that it touches; greater ``priority_col`` wins receipt ties.
    False, and no change, if ``batch_id`` was merged before.

    ``stored_priority`` replaces the stored rows' priority when given (the
    batch merge uses it so that incoming rows beat every stored row)."""
    number, content = versions.latest(spark, table)
    folders, batches = content.get("days", {}), content.get("batches", [])
    if batch_id in batches:
        return False
    keep = list(dict.fromkeys([*columns, priority_col]))
    rows = incoming.select(*keep)
    if folders:
        days = versions.days_of(incoming.select(utc_day().alias(versions.DAY)))
        stored = versions.read_days(spark, folders, days)
        if stored is not None:
            stored = stored.select(*keep)
            if stored_priority is not None:
                stored = stored.withColumn(priority_col, stored_priority)
            rows = stored.unionByName(rows)
    # Files in this order are smaller, and so is what later merges shuffle.
    merged = latest_versions(rows, priority_col, keep).withColumn(versions.DAY, utc_day()).sortWithinPartitions(
        versions.DAY, "timestamp", "application", "user_id")
    folders = folders | versions.write_days(merged, table, "rows")
    versions.commit(spark, table, number + 1, {
        "days": folders, "batches": batches + [batch_id] * (batch_id is not None)})
    return True


def store_table(rows: DataFrame, table: str) -> None:
    """Create the table from a first delivery (merged into an empty table)."""
    spark = rows.sparkSession
    storage.check_target(spark, table)
    merge_rows(spark, table, rows.select(*DELIVERED_COLUMNS).withColumn("_priority", F.lit(0)),
               "_priority", DELIVERED_COLUMNS)


def merge_into(spark: SparkSession, table: str, incoming: DataFrame, batch_id: str) -> bool:
    """Merge ``incoming`` into the stored ``table``; False when ``batch_id``
    was already applied (the table is left unchanged). Incoming rows win ties
    on receipt time against stored rows."""
    return merge_rows(spark, table, incoming.select(*DELIVERED_COLUMNS).withColumn("_priority", F.lit(1)),
                      "_priority", DELIVERED_COLUMNS, batch_id, stored_priority=F.lit(0))


def changes(spark: SparkSession, table: str, earlier: int, later: int) -> DataFrame:
    """Rows that only one of two commits of ``table`` holds.

    ``change`` is ``added`` or ``removed``; ``replaced`` tells that the other commit
    has a row with the same (timestamp, user_id, application), none of them NULL.
    Only days whose folder differs are read: all others are equal.
    """
    old, new = (versions.content_of(spark, table, n)["days"] for n in (earlier, later))
    days = [day for day in old | new if old.get(day) != new.get(day)]
    sides = []
    for folders, after in ((old, False), (new, True)):
        rows = versions.read_days(spark, folders, days)
        if rows is None:
            rows = spark.createDataFrame([], DELIVERED_ACTIVITY_SCHEMA)
        sides.append(rows.select(*DELIVERED_COLUMNS, F.lit(after).alias("after")))
    rows = gathered_by_key(sides[0].unionByName(sides[1])).groupBy(*DELIVERED_COLUMNS, "_apart").agg(
        F.min("after").alias("_after"), F.max("after").alias("_ever_after"))
    keyed = F.concat(*[F.col(c).cast("string") for c in MERGE_KEY]).isNotNull()
    versions_of_key = Window.partitionBy(*MERGE_KEY, "_apart")
    added = F.col("_after")
    other = F.when(added, F.min("_after").over(versions_of_key) == F.lit(False)).otherwise(
        F.max("_ever_after").over(versions_of_key))
    return (rows.withColumn("replaced", keyed & other).where(F.col("_after") == F.col("_ever_after"))
            .select(*DELIVERED_COLUMNS, F.when(added, "added").otherwise("removed").alias("change"), "replaced"))
