"""The trend job over arriving activity.

One streaming query keeps the hourly means in Spark's state store (a
streaming ``avg`` aggregation in update mode, checkpointed, so a restart
continues exactly) and hands each micro-batch's updated groups to
``foreachBatch``, which

1. appends them to the hourly change log (one folder per batch, partitioned
   by local day),
2. recomputes the daily comparisons of the days those groups belong to, from
   the latest hourly rows of those days only, and appends them to the
   comparison change log, and
3. republishes the whole trend result (index and moving average over all
   comparison rows, days times segments) with an atomic swap, so readers never
   see a partly updated result.

A second query writes rows that arrive too late to a side table. Late rows
never reach the aggregation, so the final result equals the batch job over
the on-time rows, whatever the micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.timezones import PARIS, day_column, utc_date, utc_hour_start
from usagelens.operators.prepare import HOURLY_KEYS, clean_activity, hourly_means, join_categories
from usagelens.operators.segments import compare_segments
from usagelens.plans.trends import read_trends, store_trends, trends_from_comparisons
from usagelens.schemas import ACTIVITY_COLUMNS, DELIVERED_COLUMNS
from usagelens.streaming import changelog
from usagelens.streaming.sources import ALLOWED_LATENESS_HOURS, on_time

LEVELS = ("hourly", "comparisons", "trends")


class StreamingTrends:
    """Paths and steps of one continuously maintained trend job.

    ``state_dir`` holds the checkpoints, the change logs, the late-row table
    and the published result; rerunning :meth:`run` on the same ``state_dir``
    resumes where the previous run stopped. With ``compact_every`` the hourly
    change log is folded every that many micro-batches.
    """

    def __init__(self, spark: SparkSession, state_dir: str, categories: DataFrame,
                 zone: str = PARIS, lateness_hours: float = ALLOWED_LATENESS_HOURS,
                 level: str = "trends", compact_every: int | None = None):
        if level not in LEVELS:
            raise ValueError(f"level must be one of {LEVELS}")
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.categories = categories
        self.zone = zone
        self.lateness_hours = lateness_hours
        self.level = level
        self.compact_every = compact_every

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def run(self, arriving: DataFrame) -> None:
        """Process everything that has arrived, then stop (``availableNow``)."""
        rule = on_time(self.lateness_hours)
        late = (arriving.where(~rule).select(*DELIVERED_COLUMNS, "table_name")
                .writeStream.format("parquet")
                .option("path", self.path("late"))
                .option("checkpointLocation", self.path("checkpoints/late"))
                .trigger(availableNow=True).start())
        hourly = hourly_means(clean_activity(arriving.where(rule).select(*ACTIVITY_COLUMNS)))
        updates = (hourly.writeStream.outputMode("update")
                   .foreachBatch(self._on_batch)
                   .option("checkpointLocation", self.path("checkpoints/hourly"))
                   .trigger(availableNow=True).start())
        late.awaitTermination()
        updates.awaitTermination()

    def _on_batch(self, updated: DataFrame, batch_id: int) -> None:
        updated = updated.withColumn("day", day_column(updated, "timestamp", self.zone))
        updated.persist()
        try:
            changelog.write_batch(updated, self.path("hourly_changes"), batch_id, ["day"])
            if self.level in ("comparisons", "trends"):
                touched = updated.select("day").distinct()
                self._recompute_days(touched, batch_id)
            # Micro-batches run one at a time, so folding the logs here never
            # races a writer; a replayed batch still finds its folders committed.
            if self.compact_every and (batch_id + 1) % self.compact_every == 0:
                self.compact()
            if self.level == "trends":
                self._publish()
        finally:
            updated.unpersist()

    def _recompute_days(self, touched: DataFrame, batch_id: int) -> None:
        if changelog.already_written(self.spark, self.path("comparison_changes"), batch_id):
            return
        changes = changelog.read_all(self.spark, self.path("hourly_changes"))
        of_days = changes.join(touched, "day", "left_semi").drop("day")
        current = changelog.latest_by_key(of_days, HOURLY_KEYS)
        enriched = join_categories(current, self.categories)
        comparisons = compare_segments(
            enriched.withColumn("timestamp", day_column(enriched, "timestamp", self.zone)))
        changelog.write_batch(comparisons, self.path("comparison_changes"), batch_id)

    def _publish(self) -> None:
        store_trends(trends_from_comparisons(self.comparisons(keep_order_columns=True)),
                     self.path("result"), "overwrite")

    def compact(self) -> None:
        """Fold the hourly and comparison change logs into one batch each."""
        changelog.compact(self.spark, self.path("hourly_changes"), HOURLY_KEYS, ["day"])
        if changelog.committed_batches(self.spark, self.path("comparison_changes")):
            changelog.compact_groups(self.spark, self.path("comparison_changes"), "timestamp")

    def hourly(self) -> DataFrame:
        """Current hourly means over the on-time rows seen so far."""
        changes = changelog.read_all(self.spark, self.path("hourly_changes"))
        return changelog.latest_by_key(changes.drop("day"), HOURLY_KEYS)

    def comparisons(self, keep_order_columns: bool = False) -> DataFrame:
        """Current comparison rows: per day, the rows of the last batch that touched it."""
        changes = changelog.read_all(self.spark, self.path("comparison_changes"))
        current = changelog.latest_groups(changes, "timestamp").select(
            "timestamp", "criterion", "variable", "value", "_dim", "_age")
        return current if keep_order_columns else current.drop("_dim", "_age")

    def result(self) -> DataFrame:
        return read_trends(self.spark, self.path("result"))

    def late_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.path("late"))


def _closing_after(lateness_hours: float) -> Column:
    """When an hour can no longer change: its end plus the allowed lateness."""
    return F.timestamp_add("MICROSECOND", F.lit(int((lateness_hours + 1) * 3_600_000_000)),
                           F.col("window_start"))


def _users_per_hour(counts: DataFrame) -> DataFrame:
    per_user = counts.groupBy("window_start", "application", "user_id").agg(F.sum("rows").alias("rows"))
    return per_user.groupBy("window_start", "application").agg(
        F.count(F.lit(1)).alias("users"), F.sum("rows").cast("long").alias("rows"))


def run_hourly_active_users(spark: SparkSession, arriving: DataFrame, state_dir: str,
                            lateness_hours: float = ALLOWED_LATENESS_HOURS) -> None:
    """Distinct active users per UTC hour and application over arriving rows.

    Each micro-batch's row counts per (hour, application, user) go to a log
    partitioned by UTC day; counts of several batches add up. Arrivals come in
    receipt order, so once a row was received past an hour's end plus the allowed
    lateness, no on-time row can still change that hour: the batch then adds up
    the hour's counts and writes them, once, to the closed hours.
    """
    root = state_dir.rstrip("/")
    rule = on_time(lateness_hours)
    late = (arriving.where(~rule).select(*DELIVERED_COLUMNS, "table_name")
            .writeStream.format("parquet").option("path", f"{root}/late")
            .option("checkpointLocation", f"{root}/checkpoints/late")
            .trigger(availableNow=True).start())
    closes = _closing_after(lateness_hours)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        counts_root, progress_root = f"{root}/user_hours", f"{root}/progress"
        counts = (batch.where(rule & F.col("user_id").isNotNull())
                  .select(utc_hour_start(F.col("timestamp")).alias("window_start"), "application", "user_id")
                  .repartitionByRange("window_start", "application", "user_id")
                  .groupBy("window_start", "application", "user_id").agg(F.count(F.lit(1)).alias("rows")))
        changelog.write_batch(counts.withColumn("_day", utc_date(F.col("window_start"))),
                              counts_root, batch_id, ["_day"])
        changelog.write_batch(batch.agg(F.max("received_at").alias("seen_until")), progress_root, batch_id)
        marks = changelog.read_all(spark_, progress_root).agg(
            F.max(F.when(F.col("batch_id") < batch_id, F.col("seen_until"))).alias("before"),
            F.max(F.when(F.col("batch_id") <= batch_id, F.col("seen_until"))).alias("now"),
        ).first()
        if marks["now"] is None:
            return
        closing = closes <= F.lit(marks["now"])
        if marks["before"] is not None:
            closing = closing & (closes > F.lit(marks["before"]))
        counts = changelog.read_all(spark_, counts_root)
        changelog.write_batch(_users_per_hour(counts.where(closing)), f"{root}/closed_hours", batch_id)

    updates = (arriving.writeStream.foreachBatch(on_batch)
               .option("checkpointLocation", f"{root}/checkpoints/users")
               .trigger(availableNow=True).start())
    late.awaitTermination()
    updates.awaitTermination()


def hourly_active_users(spark: SparkSession, state_dir: str,
                        closed_only: bool = False) -> DataFrame:
    """Users and rows per (window_start, application).

    By default covering every on-time row seen so far, also those of hours that
    are still open; with ``closed_only``, the hours that can no longer change.
    """
    root = state_dir.rstrip("/")
    if closed_only:
        closed = changelog.read_all(spark, f"{root}/closed_hours")
        return closed.select("window_start", "application", "users", "rows")
    return _users_per_hour(changelog.read_all(spark, f"{root}/user_hours"))
