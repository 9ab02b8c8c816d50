"""Dealing documents out to shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone. The shard
that a key has for n shards changes with n only when the key jumps to a new
shard, so appending a shard moves just the rows that belong into it. All steps
are Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_shards(key: Column, shards: int) -> Column:
    """The shard of a key among ``shards``, and among one more: a struct of
    ``shard`` and ``grown``.

    From shard b, the key jumps to shard ``(b + 1) / u`` with u uniform in
    (0, 1], drawn from the key and the number of the jump, until it passes the
    last one. Jumps go forward, so there are at most as many as shards.
    """
    uniform = lambda i: (F.shiftrightunsigned(F.xxhash64(key, i), 33) + 1) / float(1 << 31)
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))

    def jump(at: Column, i: Column) -> Column:
        return F.when(at["next"] >= shards, at).otherwise(F.struct(
            at["next"].alias("shard"), F.floor((at["next"] + 1) / uniform(i)).alias("next")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(shards)), start, jump, lambda at: F.struct(
        at["shard"].cast("int").alias("shard"),
        F.when(at["next"] == shards, F.lit(shards)).otherwise(at["shard"]).cast("int").alias("grown")))


def shard_documents(documents: DataFrame, shards: int = 40, rows_at_once: int = 100_000) -> DataFrame:
    """Deal ``documents`` (doc_id, text; other columns are ignored) out to ``shards``.

    Returns per row: ``doc_id``, ``size`` (UTF-8 bytes of the text, and 16),
    ``text_crc32`` (unsigned; 0 for a NULL or empty text), ``law`` (``key``: the
    shard follows from doc_id and the number of shards), ``shard``, ``slot`` (a
    number within the shard, from 0 without gaps) and ``grown_shard`` (the
    shard if there was one more). Rows with the same doc_id share a shard, so do
    those without.

    Slots are numbered in parts of about ``rows_at_once`` rows, so no task gets
    a whole shard; each part begins where the one before it ends.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        jump_shards(F.col("doc_id").cast("long"), shards).alias("to"))
    parts = documents.count() // (shards * rows_at_once) + 1
    rows = rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "to.shard",
                       F.col("to.grown").alias("grown_shard"),
                       F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(parts)).alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("place", place).join(begins, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "law", "shard",
                    (F.col("begin") + F.col("place") - 1).alias("slot"), "grown_shard"))
