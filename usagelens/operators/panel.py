"""Weights with which a panel stands for a whole audience."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.audience import user_demographics
from usagelens.operators.prepare import clean_activity, join_categories

TRAITS = ("band", "gender", "main_category")


def user_traits(activity: DataFrame, categories: DataFrame) -> DataFrame:
    """Age band, gender and the category with most time spent (the first by name
    of equal ones) of each user for whom all three are known."""
    used = (activity.where("user_id IS NOT NULL AND time_spent BETWEEN 0 AND 3600")
            .groupBy("user_id", "application").agg(F.sum("time_spent").alias("time_spent")))
    by_category = (join_categories(used, categories).where("category IS NOT NULL")
                   .groupBy("user_id", "category").agg(F.sum("time_spent").alias("time_spent")))
    most = by_category.groupBy("user_id").agg(F.max("time_spent").alias("most"))
    favourite = (by_category.join(most, "user_id").where("time_spent = most")
                 .groupBy("user_id").agg(F.min("category").alias("main_category")))
    users = user_demographics(clean_activity(activity)).where("band IS NOT NULL AND gender IS NOT NULL")
    return users.join(favourite, "user_id").select("user_id", *TRAITS)


def balance(counts: np.ndarray, rows: np.ndarray, columns: np.ndarray,
            tolerance: float = 1e-6, rounds: int = 100_000) -> np.ndarray:
    """Weights ``a[i] * b[j]`` with which ``counts`` add up to the totals ``rows``
    and ``columns``, by scaling both in turn. Raises ValueError if there are none."""
    def factors(totals, sums):
        return np.divide(totals, sums, out=np.zeros(len(totals)), where=sums > 0)

    b = np.ones(len(columns))
    for _ in range(rounds):
        a = factors(rows, counts @ b)
        b = factors(columns, a @ counts)
        weights = np.outer(a, b)
        found = counts * weights
        if (np.allclose(found.sum(1), rows, rtol=tolerance, atol=0)
                and np.allclose(found.sum(0), columns, rtol=tolerance, atol=0)):
            return weights
    raise ValueError("no weights make the panel match the audience")


def panel_weights(members: DataFrame, audience: DataFrame) -> DataFrame:
    """A weight for each of ``members`` so that they have as many people of each
    age band and gender, and of each main category, as the ``audience`` has.

    Both have a row per user, see ``user_traits``. People of the audience whose
    segment or category no member has can't be stood for and are left out. Only
    the counts of bands, genders and categories reach the driver; the lookup of
    categories bounds their number.
    """
    def table(people):
        found = people.groupBy(*TRAITS).count().collect()
        return {((r.band, r.gender), r.main_category): r["count"] for r in found}

    panel, everyone = table(members), table(audience)
    segments, favourites = sorted({s for s, _ in panel}), sorted({c for _, c in panel})
    grid = lambda cells: np.array([[float(cells.get((s, c), 0)) for c in favourites] for s in segments])
    target = grid(everyone)
    weights = balance(grid(panel), target.sum(1), target.sum(0)) if panel else target
    rows = [(*s, c, float(weights[i, j])) for i, s in enumerate(segments) for j, c in enumerate(favourites)]
    found = members.sparkSession.createDataFrame(rows, "band string, gender string, main_category string, weight double")
    return members.join(F.broadcast(found), list(TRAITS)).select(
        F.col("user_id").cast("long").alias("user_id"), *TRAITS, "weight")
