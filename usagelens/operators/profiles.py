"""User usage profiles: per-user features, clustering and a gender model.

Features are built with one aggregation per (user, category) and a pivot on
the category list of the lookup (a dimension table), so each user becomes one row of category time shares. Model fitting uses Spark
ML, which trains over the partitioned feature table; nothing is collected
except the fitted model's coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.operators.prepare import clean_activity
from usagelens.sources import storage

UNCATEGORISED = "(none)"


def category_labels(categories: DataFrame) -> list[str]:
    """Distinct category labels of the lookup, plus the label for no category."""
    labels = sorted(r[0] for r in categories.select("category").distinct().collect()
                    if r[0] is not None)
    return labels + [UNCATEGORISED]


def user_category_features(activity: DataFrame, categories: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per user: time share per category, log of total time, rows.

    Raw rows are joined to the lookup (broadcast by Spark if its size allows), summed per
    (user, category) with map-side partial aggregation, then pivoted on the
    known labels, so no user's rows are ever gathered in one place.
    """
    labels = category_labels(categories)
    lookup = categories.select("application", "category")
    # Pivot on each label's position: labels such as 'games' and 'Games' are
    # distinct categories but would clash as case-insensitive column names.
    position = F.array_position(F.array(*[F.lit(lab) for lab in labels]),
                                F.coalesce("category", F.lit(UNCATEGORISED))).cast("int")
    rows = (activity.where(F.col("user_id").isNotNull())
            .join(lookup, "application", "left")
            .select("user_id", position.alias("category_pos"),
                    F.greatest(F.coalesce("time_spent", F.lit(0)), F.lit(0)).alias("t")))
    positions = list(range(1, len(labels) + 1))
    per_cat = rows.groupBy("user_id").pivot("category_pos", positions).agg(F.sum("t"))
    totals = rows.groupBy("user_id").agg(F.sum("t").alias("total_time_spent"),
                                         F.count(F.lit(1)).alias("rows"))
    names = [f"share_{i}" for i in range(len(labels))]
    total = F.col("total_time_spent")
    shares = [F.when(total > 0, F.coalesce(F.col(f"`{pos}`"), F.lit(0)) / total)
              .otherwise(F.lit(0.0)).alias(n) for pos, n in zip(positions, names)]
    features = per_cat.join(totals, "user_id").select(
        "user_id", "total_time_spent", "rows", *shares,
        F.log1p(total.cast("double")).alias("log_total"))
    return features, names + ["log_total"]


def usage_clusters(activity: DataFrame, categories: DataFrame, k: int = 4,
                   seed: int = 7, max_iter: int = 30) -> DataFrame:
    """K-means usage profiles: ``user_id, cluster, total_time_spent, rows,
    main_category`` (the category with the largest share)."""
    features, cols = user_category_features(activity, categories)
    labels = category_labels(categories)
    assembler = VectorAssembler(inputCols=cols, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                    predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    scored = model.transform(features)
    share_cols = [c for c in cols if c.startswith("share_")]
    best = F.greatest(*[F.col(c) for c in share_cols])
    main = F.coalesce(*[F.when(F.col(c) == best, F.lit(lab))
                        for c, lab in zip(share_cols, labels)])
    return scored.select("user_id", F.col("cluster").cast("int"), "total_time_spent", "rows",
                         main.alias("main_category"))


def user_gender_labels(activity: DataFrame) -> DataFrame:
    """Each user's most frequent harmonised code among 'M' and 'F' (ties to 'F')."""
    coded = (clean_activity(activity).where(F.col("user_id").isNotNull()
                                            & F.col("gender").isin("M", "F"))
             .groupBy("user_id", "gender").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("user_id").orderBy(F.col("n").desc(), F.col("gender").asc())
    return (coded.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("user_id", "gender"))


def is_held_out(user_id, test_share: float = 0.2):
    """Deterministic split on a hash of the user id."""
    return F.pmod(F.xxhash64(user_id), F.lit(1000)) < int(test_share * 1000)


def gender_predictions(activity: DataFrame, categories: DataFrame,
                       test_share: float = 0.2, reg: float = 0.01) -> DataFrame:
    """Logistic regression of gender on category time shares, trained on
    about ``1 - test_share`` of users and applied to all: ``user_id, gender,
    prediction, probability_m, held_out``.

    The users' features are stored first: each step of learning reads them again,
    and would otherwise go through the raw rows each time."""
    features, cols = user_category_features(activity, categories)
    labelled = (features.join(user_gender_labels(activity), "user_id")
                .withColumn("label", (F.col("gender") == "M").cast("double"))
                .withColumn("held_out", is_held_out(F.col("user_id"), test_share)))
    labelled = storage.stored(labelled, "labelled_users")
    assembler = VectorAssembler(inputCols=cols, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            maxIter=100)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(
        labelled.where(~F.col("held_out")))
    scored = model.transform(labelled)
    return scored.select(
        "user_id", "gender",
        F.when(F.col("prediction") == 1.0, F.lit("M")).otherwise(F.lit("F")).alias("prediction"),
        vector_to_array("probability")[1].alias("probability_m"), "held_out")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Accuracy on held-out users next to always answering the commonest code."""
    test = predictions.where(F.col("held_out"))
    return test.agg(
        F.avg((F.col("prediction") == F.col("gender")).cast("double")).alias("accuracy"),
        F.greatest(F.avg((F.col("gender") == "M").cast("double")),
                   F.avg((F.col("gender") == "F").cast("double"))).alias("majority_rate"),
        F.count(F.lit(1)).alias("users"))
