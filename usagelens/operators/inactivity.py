"""Which users will stop being active, learned from what was known earlier."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions.timezones import PARIS, local_date
from usagelens.schemas import STUDY_PERIOD
from usagelens.sources import storage

CUTOFF = dt.date(2025, 11, 24)
"""First of the days for which inactivity is predicted; they end with the study period."""

RECENT_DAYS = (7, 28)
"""Lengths of the spans before the cutoff whose active days are counted."""

FEATURES = ("log_rows", "days", "idle_days", *(f"days_{n}" for n in RECENT_DAYS))


def user_histories(activity: DataFrame, cutoff: dt.date = CUTOFF,
                   period: tuple[dt.date, dt.date] = STUDY_PERIOD, zone: str = PARIS) -> DataFrame:
    """What was known of each user when ``cutoff`` began, and what came after.

    A row of ``activity`` (with ``received_at``) is known if both its hour and its
    receipt are before the cutoff: rows that arrive later must not help a
    prediction that is made then. Users without a known row are left out.
    ``inactive`` tells that no row, whenever received, lies between the cutoff and
    the end of the period. Rows are counted per user and day first, so a user's
    history has as many rows as the period has days.
    """
    day = local_date(F.col("timestamp"), zone)
    known = (day < F.lit(cutoff)) & (local_date(F.col("received_at"), zone) < F.lit(cutoff))
    daily = (activity.where(F.col("user_id").isNotNull() & day.between(*map(F.lit, period)))
             .groupBy("user_id", day.alias("day")).agg(F.count(F.when(known, 1)).alias("known")))
    ago = F.when(F.col("known") > 0, F.datediff(F.lit(cutoff), "day"))
    return daily.groupBy("user_id").agg(
        F.log1p(F.sum("known")).alias("log_rows"), F.count(ago).cast("double").alias("days"),
        F.min(ago).cast("double").alias("idle_days"),
        *[F.count(F.when(ago <= n, 1)).cast("double").alias(f"days_{n}") for n in RECENT_DAYS],
        (F.max("day") < F.lit(cutoff)).alias("inactive")).where(F.col("days") > 0)


def inactivity_risk(histories: DataFrame) -> DataFrame:
    """The probability that each user is ``inactive`` after the cutoff.

    A logistic regression learns it from the users whose id isn't divisible by 5;
    the others are held out. Where those seen in learning are all alike, or
    there are none, every risk is the share of inactive ones, or 0. The histories
    are stored first, because each step of learning reads them again.
    """
    histories = storage.stored(histories, "user_histories")
    held_out = F.col("user_id") % 5 == 0
    seen = histories.where(~held_out).withColumn("label", F.col("inactive").cast("double"))
    share, least, greatest = seen.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if least == greatest:
        scored = histories.withColumn("risk", F.lit(share or 0.0))
    else:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(regParam=0.001, maxIter=50)]).fit(seen)
        scored = model.transform(histories).withColumn("risk", vector_to_array("probability")[1])
    return scored.select("user_id", "inactive", held_out.alias("held_out"), "risk")


def rightly_ordered_share(risks: DataFrame) -> float:
    """The share of pairs of an inactive and an active user in which the inactive
    one has the higher risk, equal risks counting half.

    It is the area under the ROC curve, which follows from one sort by risk."""
    return BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label", numBins=0).evaluate(
        risks.withColumn("label", F.col("inactive").cast("double")))
