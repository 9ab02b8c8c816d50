"""Which applications go together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions.timezones import PARIS, local_date
from usagelens.sources.storage import work_path


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work area and read back: computed once."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def application_affinity(activity: DataFrame, zone: str = PARIS) -> DataFrame:
    """How much more often than by chance two applications share a basket, which
    is the set of applications that one user uses on one local day.

    One row per pair found together at least once, however rare, with the number
    of baskets that hold each and both; ``application_a`` comes first in code-point
    order. ``lift`` is 1 for applications that go together by chance. Rows without
    timestamp, user or application are left out.

    Names are replaced by numbers in their order, so the counting moves pairs of
    numbers, combined on the map side. Each application is also paired with
    itself, which counts its own baskets in the same pass.
    """
    rows = activity.where(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull()
                          & F.col("application").isNotNull())
    names = _written(rows.select("application").distinct().repartitionByRange("application")
                     .sortWithinPartitions("application")
                     .withColumn("number", F.monotonically_increasing_id()), "application-numbers")
    used = rows.select("user_id", local_date(F.col("timestamp"), zone).alias("day"), "application").distinct()
    baskets = (used.join(names, "application").groupBy("user_id", "day")
               .agg(F.array_sort(F.collect_list("number")).alias("basket")))
    pairs = (baskets.select("basket", F.posexplode("basket").alias("place", "a"))
             .select("place", "a", F.explode(F.slice("basket", F.col("place") + 1, F.size("basket"))).alias("b")))
    opens_basket = (F.col("place") == 0) & (F.col("a") == F.col("b"))
    counts = _written(pairs.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("baskets"), F.count(F.when(opens_basket, 1)).alias("opened")),
        "application-pairs")
    every_basket = counts.agg(F.coalesce(F.sum("opened"), F.lit(0))).first()[0]
    alone = counts.where(F.col("a") == F.col("b")).join(names, F.col("a") == F.col("number"))
    side = lambda s: alone.select(F.col("number").alias(s), F.col("application").alias(f"application_{s}"),
                                  F.col("baskets").alias(f"baskets_{s}"))
    both = F.col("baskets").cast("double")
    return (counts.where(F.col("a") != F.col("b")).join(side("a"), "a").join(side("b"), "b")
            .select("application_a", "application_b", "baskets_a", "baskets_b",
                    F.col("baskets").alias("baskets_both"),
                    (both * every_basket / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))
