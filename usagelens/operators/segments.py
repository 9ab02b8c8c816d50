"""Daily segment comparisons: the mean of hourly means per day and segment.

The three comparisons (age, gender, category) are computed by one
grouping-sets aggregation rather than three aggregations and a union: the
enriched hourly rows are scanned once, expanded three ways inside the same
stage, partially aggregated map-side and shuffled once. ``grouping_id()``
tells the dimension of each output row, so a rolled-up column is never
mistaken for a real NULL segment (an unmatched category is NULL too).

Each output row carries two ordering columns used downstream and dropped at
the end: ``_dim`` (0 age, 1 gender, 2 category) and ``_age`` (the exact age
of an age row, else NULL).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.demographics import AGE_BAND_ABOVE, AGE_BANDS, age_band

DIMENSIONS = ("age", "gender", "category")
DIMENSION_ORDER = {name: i for i, name in enumerate(DIMENSIONS)}

COMPARISON_COLUMNS = ("timestamp", "criterion", "variable", "value")


def dimension_name(dim: Column) -> Column:
    return (F.when(dim == 0, F.lit("age")).when(dim == 1, F.lit("gender"))
            .when(dim == 2, F.lit("category")))


def segment_groups(enriched: DataFrame, aggregates: Sequence[Column],
                   age_grain: str = "exact", bands=AGE_BANDS,
                   above: str = AGE_BAND_ABOVE,
                   time_key: str = "timestamp") -> DataFrame:
    """Aggregate ``enriched`` per (time_key, segment) for the three dimensions at once.

    Returns ``time_key``, ``_dim``, ``_age`` (exact age for age groups when
    ``age_grain="exact"``), ``variable`` (band label, gender code or category)
    and the aggregate columns.
    """
    if age_grain not in ("exact", "band"):
        raise ValueError("age_grain must be 'exact' or 'band'")
    age_key = "age" if age_grain == "exact" else "_band"
    df = enriched
    if age_grain == "band":
        df = df.withColumn("_band", age_band("age", bands, above))
    grouped = df.groupingSets(
        [[time_key, age_key], [time_key, "gender"], [time_key, "category"]],
        time_key, age_key, "gender", "category",
    ).agg(*aggregates, F.grouping_id().alias("_gid"))
    # grouping_id bits follow (time_key, age, gender, category), 1 = rolled up.
    dim = (F.when(F.col("_gid") == 3, 0).when(F.col("_gid") == 5, 1)
           .when(F.col("_gid") == 6, 2))
    agg_names = [c for c in grouped.columns
                 if c not in (time_key, age_key, "gender", "category", "_gid")]
    if age_grain == "exact":
        age_label = age_band(F.col("age"), bands, above)
        exact_age = F.when(dim == 0, F.col("age"))
    else:
        age_label = F.col("_band")
        exact_age = F.lit(None).cast("int")
    variable = (F.when(dim == 0, age_label).when(dim == 1, F.col("gender"))
                .otherwise(F.col("category")))
    return grouped.select(time_key, dim.alias("_dim"), exact_age.alias("_age"),
                          variable.alias("variable"), *agg_names)


def compare_segments(enriched: DataFrame, value_col: str = "mean_time_spent",
                     age_grain: str = "exact", bands=AGE_BANDS,
                     above: str = AGE_BAND_ABOVE) -> DataFrame:
    """All three comparisons stacked: ``timestamp, criterion, variable, value``
    plus ``_dim`` and ``_age``.

    ``criterion`` is the dimension name, or NULL when the segment is NULL.
    """
    g = segment_groups(enriched, [F.avg(value_col).alias("value")], age_grain, bands, above)
    criterion = F.when(F.col("variable").isNotNull(), dimension_name(F.col("_dim")))
    return g.select("timestamp", criterion.alias("criterion"), "variable", "value",
                    "_dim", "_age")


def with_dimension(comparisons: DataFrame) -> DataFrame:
    """Comparisons with the readable ``dimension`` and ``exact_age`` columns."""
    return comparisons.select(
        "timestamp", dimension_name(F.col("_dim")).alias("dimension"),
        F.col("_age").alias("exact_age"), "criterion", "variable", "value")


def _compare_one(enriched: DataFrame, dimension: str, value_col: str,
                 bands=AGE_BANDS, above: str = AGE_BAND_ABOVE) -> DataFrame:
    key = "age" if dimension == "age" else dimension
    g = enriched.groupBy("timestamp", key).agg(F.avg(value_col).alias("value"))
    variable = age_band(F.col("age"), bands, above) if dimension == "age" else F.col(key)
    criterion = F.when(variable.isNotNull(), F.lit(dimension))
    return g.select("timestamp", criterion.alias("criterion"),
                    variable.alias("variable"), "value")


def compare_by_age(enriched: DataFrame, value_col: str = "mean_time_spent",
                   bands=AGE_BANDS, above: str = AGE_BAND_ABOVE) -> DataFrame:
    """Mean per day and exact age, labelled with the age band (banded after grouping)."""
    return _compare_one(enriched, "age", value_col, bands, above)


def compare_by_gender(enriched: DataFrame, value_col: str = "mean_time_spent") -> DataFrame:
    return _compare_one(enriched, "gender", value_col)


def compare_by_category(enriched: DataFrame, value_col: str = "mean_time_spent") -> DataFrame:
    return _compare_one(enriched, "category", value_col)


def combine_comparisons(*comparisons: DataFrame) -> DataFrame:
    """Stack comparison tables, keeping every row (a plain union)."""
    out = None
    for c in comparisons:
        part = c.select(*COMPARISON_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out
