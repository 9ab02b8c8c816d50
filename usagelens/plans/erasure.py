"""Stored activity and its trend result, from which users can be erased.

Below one folder lie the rows of each activity table (in a folder for each local
day), the lookup, the daily comparisons and the trend result. A commit file names
those that count (see :mod:`usagelens.sources.versions`).

An erasure finds the days on which the users have rows, writes these days anew
without them, and restates the comparisons of these days alone. One commit then
replaces tables and result together; last, the replaced folders are removed. A
run that stops before the commit has changed nothing, and one that stops after it
leaves only folders to be removed; running it again completes either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.demographics import age_of
from usagelens.functions.timezones import PARIS, day_column
from usagelens.operators.prepare import union_shards
from usagelens.plans.trends import read_trends, trend_comparisons, trends_from_comparisons
from usagelens.schemas import DELIVERED_ACTIVITY_SCHEMA, DELIVERED_COLUMNS
from usagelens.sources import storage, versions


class StoredActivity:
    """The stored tables and trend result below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, zone: str = PARIS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.zone = zone

    def _content(self) -> dict:
        return versions.latest(self.spark, self.root)[1]

    def _write(self, df: DataFrame, name: str) -> str:
        path = versions.new_folder(self.root, name)
        df.write.parquet(path)
        return path

    def _write_days(self, rows: DataFrame, name: str) -> dict[str, str]:
        return versions.write_days(versions.gathered(self._with_day(rows.select(*DELIVERED_COLUMNS))), self.root, name)

    def _with_day(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(versions.DAY, day_column(rows, "timestamp", self.zone))

    def _rows(self, folders: dict[str, str], days: list[str] | None = None) -> DataFrame:
        rows = versions.read_days(self.spark, folders, days)
        return self.spark.createDataFrame([], DELIVERED_ACTIVITY_SCHEMA) if rows is None else rows

    def _commit(self, tables: dict[str, dict[str, str]], lookup: str, days: list[str] | None = None) -> None:
        """Restate the comparisons of ``days`` (of all, if None) and the result, and
        make them and ``tables`` the content of the store."""
        number, old = versions.latest(self.spark, self.root)
        activity = union_shards(*[self._rows(folders, days) for folders in tables.values()])
        comparisons = trend_comparisons(activity, self.spark.read.parquet(lookup), self.zone)
        if days is not None:
            others = (self.spark.read.parquet(old["comparisons"]).withColumn(versions.DAY, F.col("timestamp"))
                      .where(versions.outside(days)).drop(versions.DAY))
            comparisons = others.unionByName(comparisons)
        path = self._write(comparisons, "comparisons")
        result = self._write(trends_from_comparisons(self.spark.read.parquet(path)), "result")
        versions.commit(self.spark, self.root, number + 1, {
            "tables": tables, "lookup": lookup, "comparisons": path, "result": result})

    def store(self, deliveries: dict[str, DataFrame], categories: DataFrame) -> None:
        """Store activity tables by name, with all their rows, and the trend result."""
        if self._content():
            raise storage.OutputExistsError(self.root)
        self._commit({name: self._write_days(rows, name)
                      for name, rows in deliveries.items()}, self._write(categories, "lookup"))

    def table(self, name: str) -> DataFrame:
        return self._rows(self._content()["tables"][name])

    def result(self) -> DataFrame:
        return read_trends(self.spark, self._content()["result"])

    def users_below(self, age: int) -> DataFrame:
        """Users with at least one row in any table that states a lower age."""
        rows = union_shards(*map(self.table, self._content()["tables"]))
        return rows.where(age_of("age_gender") < age).select("user_id")

    def erase(self, users: DataFrame) -> list[str]:
        """Remove all rows of ``users`` (user_id) from all tables, and what rests on
        them from the result. Rows without a user stay.

        Returns folders of earlier versions that another process made. These still
        hold the users' rows until the owner of the storage removes them; there are
        none if this process stored the tables.
        """
        content = self._content()
        request = self._write(users.select("user_id").where("user_id IS NOT NULL").distinct(), "request")
        listed = self.spark.read.parquet(request)
        tables, touched = {}, set()
        for name, folders in content["tables"].items():
            days = versions.days_of(self._with_day(self._rows(folders).join(listed, "user_id", "left_semi")))
            rest = {day: folder for day, folder in folders.items() if day not in days}
            if days:
                rest |= self._write_days(self._rows(folders, days).join(listed, "user_id", "left_anti"), name)
            tables[name] = rest
            touched.update(days)
        if touched:
            self._commit(tables, content["lookup"], sorted(touched))
        return versions.remove_superseded(self.spark, self.root)
