"""Why mean time spent changed: other levels, or another mix of segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.demographics import age_band
from usagelens.functions.timezones import week_start
from usagelens.schemas import STUDY_PERIOD

SEGMENT = ("category", "band")


def change_drivers(enriched: DataFrame, period: tuple[dt.date, dt.date] = STUDY_PERIOD) -> DataFrame:
    """Split each week's change of mean time spent by category and age band.

    ``level_effect`` is what a segment's own mean adds to the change, and
    ``share_effect`` what its share of the rows adds; the effects of a week sum
    to the change of the overall mean. ``enriched`` has hourly means with their
    local day in ``timestamp``; means that no hour can have are left out. Weeks
    lie wholly in ``period``, and so does the week before each.

    The hourly rows are aggregated once; the weeks meet as rows of segments.
    """
    monday = week_start(F.col("timestamp"))
    segments = (enriched.where(F.col("mean_time_spent").between(0, 3600))
                .where((monday >= F.lit(period[0])) & (F.date_add(monday, 6) <= F.lit(period[1])))
                .groupBy(monday.alias("week_start"), "category", age_band("age").alias("band"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("mean_time_spent").alias("total")))
    none, nothing = F.lit(0).cast("long"), F.lit(0.0)
    own = F.struct("week_start", "n", "total", none.alias("n_before"), nothing.alias("total_before"))
    following = F.struct(F.date_add("week_start", 7).alias("week_start"), none.alias("n"), nothing.alias("total"),
                         F.col("n").alias("n_before"), F.col("total").alias("total_before"))
    sums = ("n", "total", "n_before", "total_before")
    week = Window.partitionBy("week_start")
    rows = (segments.select(*SEGMENT, F.explode(F.array(own, following)).alias("week")).select(*SEGMENT, "week.*")
            .groupBy("week_start", *SEGMENT).agg(*[F.sum(c).alias(c) for c in sums])
            .withColumns({f"all_{c}": F.sum(c).over(week) for c in sums})
            .where("all_n > 0 AND all_n_before > 0"))
    mean, before = F.try_divide("total", "n"), F.try_divide("total_before", "n_before")
    rows = rows.select(
        "week_start", *SEGMENT, (F.col("n_before") / F.col("all_n_before")).alias("share_before"),
        (F.col("n") / F.col("all_n")).alias("share"), before.alias("mean_before"), mean.alias("mean"),
        ((F.col("all_total") / F.col("all_n") + F.col("all_total_before") / F.col("all_n_before")) / 2).alias("overall"))
    now, then = F.coalesce("mean", "mean_before"), F.coalesce("mean_before", "mean")
    return rows.select(
        "week_start", *SEGMENT, "share_before", "share", "mean_before", "mean",
        ((F.col("share") - F.col("share_before")) * ((now + then) / 2 - F.col("overall"))).alias("share_effect"),
        ((now - then) * (F.col("share") + F.col("share_before")) / 2).alias("level_effect"))
