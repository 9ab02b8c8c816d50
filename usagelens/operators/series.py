"""Window operators over the long-format daily series.

A series is the set of rows with equal ``(criterion, variable)``, NULL equal
to NULL. Orders are total: within equal days, rows are ordered by dimension
(age, gender, category) and then exact age, using the ``_dim`` and ``_age``
columns the comparison step carries, so every result is deterministic.

The trend job's moving average runs over the *whole table* in day order, not
per series. A plain ``Window.orderBy`` would pull every row into one task;
:func:`global_moving_average` instead range-partitions and sorts the rows in
parallel, numbers them with per-partition offsets, cuts the numbered rows
into blocks and copies the last ``preceding`` rows of each block into the
next one, so every block's window sees its full frame. Work stays spread over
all tasks however the days and segments are skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.sources.storage import shared_dir

SERIES_KEYS = ("criterion", "variable")
MOVING_AVERAGE_PRECEDING = 4
BLOCK_ROWS = 1 << 20


def _present(df: DataFrame, *names: str) -> list[str]:
    return [n for n in names if n in df.columns]


def series_order(df: DataFrame) -> list[Column]:
    """Order inside a series: day (NULL first), dimension, exact age (NULL first)."""
    order = [F.col("timestamp").asc_nulls_first()]
    order += [F.col(c).asc_nulls_first() for c in _present(df, "_dim", "_age")]
    return order


def global_order(df: DataFrame) -> list[Column]:
    """Order over the whole table: day, criterion, variable (each NULL first,
    strings in code-point order), then dimension and exact age."""
    order = [F.col(c).asc_nulls_first() for c in ("timestamp", "criterion", "variable")]
    order += [F.col(c).asc_nulls_first() for c in _present(df, "_dim", "_age")]
    return order


def lag_index(df: DataFrame, value_col: str = "value", out_col: str = "index") -> DataFrame:
    """``index`` = the previous row's value in the same series, NULL on its first row.

    Missing days are not filled: the previous row may be several days back.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy(*series_order(df))
    return df.withColumn(out_col, F.lag(value_col).over(w))


def series_moving_average(df: DataFrame, value_col: str = "index",
                          out_col: str = "moving_avg",
                          preceding: int = MOVING_AVERAGE_PRECEDING) -> DataFrame:
    """Mean of the non-NULL ``value_col`` over the current and ``preceding``
    earlier rows of the same series."""
    w = (Window.partitionBy(*SERIES_KEYS).orderBy(*series_order(df))
         .rowsBetween(-preceding, 0))
    return df.withColumn(out_col, F.avg(value_col).over(w))


def global_positions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` plus ``_pos``: the 0-based rank of each row in ``order`` (a total order).

    Rows are range-partitioned and sorted in parallel; the sorted partitions
    are checkpointed to the shared checkpoint folder so the per-partition
    numbering is stable even if executors are lost, and each partition's
    offset comes from a prefix sum over the partition counts (one row per
    partition, so broadcasting it is bounded by the partition count).
    """
    shared_dir(df.sparkSession)
    # The range partitioner samples its input and the checkpoint then runs it,
    # so the input is kept (memory, then disk) to be computed only once; a lost
    # block is recomputed from the same deterministic plan.
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ordered = staged.repartitionByRange(*order).sortWithinPartitions(*order)
        tagged = ordered.select(
            "*", F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    finally:
        staged.unpersist()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # The low 33 bits of monotonically_increasing_id are the row's number in its partition.
    in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .select(*[F.col(f"`{c}`") for c in df.columns],
                    (F.col("_offset") + in_partition).alias("_pos")))


def global_moving_average(df: DataFrame, value_col: str = "index",
                          out_col: str = "moving_avg",
                          preceding: int = MOVING_AVERAGE_PRECEDING,
                          order: Sequence[Column] | None = None,
                          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Mean of the non-NULL ``value_col`` over the current and up to
    ``preceding`` earlier rows of the whole table in ``order``.

    NULL when the frame holds no non-NULL value; early rows use a shorter frame.
    """
    order = list(order) if order is not None else global_order(df)
    numbered = global_positions(df, order)
    block = max(int(block_rows), preceding + 1)
    pos = F.col("_pos")
    tail = F.pmod(pos, F.lit(block)) >= block - preceding
    copies = F.when(tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = numbered.select("*", F.explode(copies).alias("_copy")).withColumn(
        "_blk", F.floor(pos / block).cast("long") + F.col("_copy"))
    w = Window.partitionBy("_blk").orderBy("_pos").rowsBetween(-preceding, 0)
    return (spread.withColumn(out_col, F.avg(value_col).over(w))
            .where(F.col("_copy") == 0)
            .drop("_copy", "_blk", "_pos"))


def moving_average(df: DataFrame, value_col: str = "index", out_col: str = "moving_avg",
                   preceding: int = MOVING_AVERAGE_PRECEDING,
                   smoothing: str = "global") -> DataFrame:
    """The trend job's smoothing: over the whole table (``"global"``, the
    job's historical behaviour) or within each series (``"series"``)."""
    if smoothing == "global":
        return global_moving_average(df, value_col, out_col, preceding)
    if smoothing == "series":
        return series_moving_average(df, value_col, out_col, preceding)
    raise ValueError("smoothing must be 'global' or 'series'")


def previous_day_value(df: DataFrame, keys: Sequence[str] = ("dimension", "variable"),
                       value_col: str = "value", out_col: str = "prev_day_value") -> DataFrame:
    """Value of the same series on the previous calendar day, NULL when that
    day has no row (gaps are not bridged). Expects one row per series and day."""
    day_number = F.datediff(F.col("timestamp"), F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy(*keys).orderBy(day_number).rangeBetween(-1, -1))
    return df.withColumn(out_col, F.max(value_col).over(w))


def series_zscores(df: DataFrame, keys: Sequence[str] = ("dimension", "variable"),
                   value_col: str = "value") -> DataFrame:
    """Adds ``series_mean``, ``series_std`` (population) and ``z`` per series."""
    w = Window.partitionBy(*keys)
    out = (df.withColumn("series_mean", F.avg(value_col).over(w))
           .withColumn("series_std", F.stddev_pop(value_col).over(w)))
    z = F.when(F.col("series_std") != 0,
               (F.col(value_col) - F.col("series_mean")) / F.col("series_std"))
    return out.withColumn("z", z)


def linear_trend_forecast(df: DataFrame, start: str, end: str, horizon: int = 7,
                          min_rows: int = 7,
                          keys: Sequence[str] = ("dimension", "variable"),
                          value_col: str = "value") -> DataFrame:
    """Least-squares line ``value = a + b t`` per series (t = days since
    ``start``), fitted on rows within [start, end], and its forecast for the
    ``horizon`` days after the series' last fitted day."""
    start_d = F.lit(start).cast("date")
    t = F.datediff(F.col("timestamp"), start_d).cast("double")
    v = F.col(value_col)
    inside = (df.where(v.isNotNull() & (F.col("timestamp") >= start_d)
                       & (F.col("timestamp") <= F.lit(end).cast("date")))
              .select(*keys, "timestamp", t.alias("t"), v.alias("v")))
    sums = inside.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("v").alias("sv"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("v")).alias("stv"),
        F.max("timestamp").alias("last_day"))
    n, st, sv, stt, stv = (F.col(c) for c in ("n", "st", "sv", "stt", "stv"))
    slope = (n * stv - st * sv) / (n * stt - st * st)
    fitted = (sums.where(n >= min_rows)
              .withColumn("slope", F.when(n * stt - st * st != 0, slope))
              .withColumn("intercept", (sv - F.col("slope") * st) / n))
    ahead = fitted.select(*keys, "slope", "intercept", "last_day",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    day = F.date_add(F.col("last_day"), F.col("k"))
    forecast = F.col("intercept") + F.col("slope") * F.datediff(day, start_d)
    return ahead.select(*keys, day.alias("timestamp"), forecast.alias("forecast"), "slope")
