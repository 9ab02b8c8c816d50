"""Stored datasets that change as a whole, however a run ends.

New files always go to new folders. What belongs to the dataset is listed in a
small numbered commit file; creating the next one is the only step that
readers notice. A run that stops earlier leaves folders that no commit names,
and the dataset as it was. Two runs that commit the same number can't both
succeed.

Rows of one day lie in a folder of their own, so a run reads and replaces just
the days that it touches. A commit lists one folder for each day.

Folders that no newest commit names stay until ``remove_superseded``. It removes
what this process made, and reports what others made.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.sources import storage

DAY = "_day"
_COMMITS = "_commits"
_NO_DAY = f"{DAY}=__HIVE_DEFAULT_PARTITION__"
_made: set[str] = set()
"""Folders that this process named for itself."""


def latest(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number and content of the newest commit; 0 and nothing before the first."""
    names = [n for n in storage.list_dir(spark, f"{root}/{_COMMITS}") if n.endswith(".json")]
    if not names:
        return 0, {}
    return int(names[-1][:-5]), json.loads(storage.read_text(spark, f"{root}/{_COMMITS}/{names[-1]}"))


def content_of(spark: SparkSession, root: str, number: int) -> dict:
    """The content of an earlier commit, whose folders may have been removed since."""
    return json.loads(storage.read_text(spark, f"{root}/{_COMMITS}/{number:012d}.json"))


def commit(spark: SparkSession, root: str, number: int, content: dict) -> None:
    """Make ``content`` the newest commit; fails if ``number`` is taken."""
    storage.write_text(spark, f"{root}/{_COMMITS}/{number:012d}.json", json.dumps(content, sort_keys=True))


def new_folder(root: str, name: str) -> str:
    folder = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(folder)
    return folder


def _named(content: dict | list | str) -> set[str]:
    """All paths, and other strings, in the content of a commit."""
    if isinstance(content, str):
        return {content}
    return set().union(*map(_named, content.values() if isinstance(content, dict) else content))


def remove_superseded(spark: SparkSession, root: str) -> list[str]:
    """Remove the folders below ``root`` that the newest commit doesn't name, so
    that no earlier version and no unfinished write remains.

    Only folders that this process made are removed. Returns the others, which
    the owner of the storage has to remove. No other run may write to ``root``
    meanwhile, and earlier versions can't be read any more.
    """
    named, others = _named(latest(spark, root)[1]), []
    for name in storage.list_dir(spark, root):
        folder = f"{root}/{name}"
        if name == _COMMITS or folder in named:
            continue
        days = [f"{folder}/{n}" for n in storage.list_dir(spark, folder) if n.startswith(f"{DAY}=")]
        superseded = [day for day in days if day not in named]
        if len(superseded) == len(days):
            superseded = [folder]
        if folder in _made:
            for path in superseded:
                storage.remove(spark, path)
        else:
            others += superseded
    return others


def days_of(df: DataFrame) -> list[str]:
    """Folder names of the days in column ``_day`` (as many as the calendar has)."""
    days = [r[0] for r in df.select(DAY).distinct().collect()]
    return [_NO_DAY if d is None else f"{DAY}={d.isoformat()}" for d in days]


def gathered(df: DataFrame) -> DataFrame:
    """``df`` with each ``_day`` in few partitions. Adaptive execution splits a day
    that holds a large share of all rows."""
    return df.hint("rebalance", DAY)


def write_days(df: DataFrame, root: str, name: str) -> dict[str, str]:
    """Write ``df`` to a folder for each ``_day``; the folders by day.

    Each partition of ``df`` writes a file for every day that it has rows of, so
    rows that don't lie together by day should go through :func:`gathered` first."""
    folder = new_folder(root, name)
    df.write.partitionBy(DAY).parquet(folder)
    return {n: f"{folder}/{n}" for n in storage.list_dir(df.sparkSession, folder) if n.startswith(f"{DAY}=")}


def read_days(spark: SparkSession, folders: dict[str, str], days: list[str] | None = None) -> DataFrame | None:
    """Rows of all ``folders`` or of the given ``days`` alone, without ``_day``."""
    paths = [path for day, path in sorted(folders.items()) if days is None or day in days]
    return spark.read.parquet(*paths) if paths else None


def outside(days: list[str]):
    """Whether column ``_day`` is none of ``days``."""
    dates = [F.lit(d.partition("=")[2]).cast("date") for d in days if d != _NO_DAY]
    none = F.col(DAY).isNotNull() if _NO_DAY in days else F.lit(True)
    return none & ~F.coalesce(F.col(DAY).isin(*dates) if dates else F.lit(False), F.lit(False))
