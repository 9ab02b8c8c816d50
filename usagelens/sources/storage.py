"""Shared storage: where jobs put their outputs and how they publish them.

Work folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local disk. Outputs are written
to a fresh staging folder next to the target and then renamed into place, so a
reader sees either the old complete dataset or the new complete one, never a
mix, and a crash mid-write leaves only a staging folder behind.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


class OutputExistsError(FileExistsError):
    """The target already holds a complete dataset and overwrite was not requested."""


def shared_dir(spark: SparkSession) -> str:
    """Root folder for work files and checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext's
    checkpoint folder). Only a local-mode session without one gets a private
    folder, the way a test session would; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="usagelens-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
    )


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of one job."""
    return f"{shared_dir(spark)}/usagelens/{name}-{uuid.uuid4().hex[:12]}"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a dataset whose write committed."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _path(spark, src)
    _, d = _path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder and all that is in it. For folders that the caller made."""
    fs, p = _path(spark, path)
    if not fs.delete(p, True) and fs.exists(p):
        raise OSError(f"could not remove {path}")


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker/metadata file atomically (create then rename)."""
    fs, p = _path(spark, path)
    tmp_path = f"{path}.tmp-{uuid.uuid4().hex[:8]}"
    _, t = _path(spark, tmp_path)
    out = fs.create(t, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p):
        raise OutputExistsError(path)
    if not fs.rename(t, p):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def check_target(spark: SparkSession, target: str, mode: str = "errorifexists") -> None:
    """Raise OutputExistsError if ``target`` exists and ``mode`` isn't ``overwrite``."""
    if mode.lower() not in ("errorifexists", "error", "overwrite"):
        raise ValueError(f"unsupported mode {mode!r}")
    if mode.lower() != "overwrite" and exists(spark, target):
        raise OutputExistsError(f"{target} already exists")


def publish(df: DataFrame, target: str, mode: str = "errorifexists",
            fmt: str = "parquet", partition_by: list[str] | None = None, **options) -> str:
    """Write ``df`` as one dataset at ``target`` (unpartitioned unless
    ``partition_by`` names columns); readers never see a part of it.

    ``mode``: ``"errorifexists"`` (default) fails without writing when
    ``target`` exists, finished or not; ``"overwrite"`` replaces it. The
    replaced folder is kept beside the target as ``<target>.replaced-<id>``.
    Two renames replace a folder, so for a moment there is none; datasets that
    change while others read them belong in :mod:`usagelens.sources.versions`.
    """
    spark = df.sparkSession
    target = target.rstrip("/")
    check_target(spark, target, mode)
    run_id = uuid.uuid4().hex[:12]
    staging = f"{target}.staging-{run_id}"
    writer = df.write.format(fmt).options(**options).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    if exists(spark, target):
        rename(spark, target, f"{target}.replaced-{run_id}")
    rename(spark, staging, target)
    return target


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` read back from a new work folder, for a result that
    several later steps need and that is dear to compute."""
    spark = df.sparkSession
    return spark.read.parquet(publish(df, work_path(spark, name)))
