"""Splitting age_gender, harmonising gender codes, age bands."""

from __future__ import annotations

import pytest

from usagelens.functions.demographics import age_band
from usagelens.operators.prepare import clean_activity, split_age_gender

# Made-up age_gender values with the age and raw gender the lenient parsing gives.
SPLIT_CASES = [
    ("25", 25, None),
    ("25-", 25, ""),
    ("25-M-x", 25, "M"),
    (" 25 -h", 25, "h"),
    ("25.7-F", 25, "F"),
    ("25.-F", 25, "F"),
    (".5-F", 0, "F"),
    ("+.-F", 0, "F"),
    ("+-F", None, "F"),
    ("2 5-F", None, "F"),
    ("1.2.3-F", None, "F"),
    ("Male 25-34", None, "34"),
    ("-5-M", None, "5"),
    ("99999999999-F", None, "F"),
    ("+7-f", 7, "f"),
    ("", None, None),
    (None, None, None),
    ("25‐F", None, None),
    ("unknown", None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_split_is_lenient_in_both_cast_modes(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(v, i) for i, (v, _, _) in enumerate(SPLIT_CASES)],
                                   "age_gender string, user_id bigint")
        got = {r.user_id: (r.age, r.gender) for r in split_age_gender(df).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for i, (_, age, gender) in enumerate(SPLIT_CASES):
        assert got[i] == (age, gender), SPLIT_CASES[i]


def test_cleaning_recodes_gender_and_keeps_columns(spark):
    # Made-up users and codes.
    rows = [("25-M", 1), ("34-F", 2), ("40-H", 3), ("29-m", 4), ("22-f", 5), ("30-h", 6),
            ("31-M ", 7)]
    df = spark.createDataFrame(rows, "age_gender string, user_id bigint")
    out = clean_activity(df)
    assert out.columns == ["user_id", "age", "gender"]
    got = {r.user_id: (r.age, r.gender) for r in out.collect()}
    assert got == {1: (25, "M"), 2: (34, "F"), 3: (40, "M"), 4: (29, "M"), 5: (22, "F"),
                   6: (30, "h"), 7: (31, "M ")}


def test_age_band_boundaries(spark):
    ages = [-3, 14, 15, 25, 26, 35, 36, 45, 46, 90, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r.band for r in df.select(age_band("age").alias("band")).collect()]
    assert got == ["moins de 15 ans", "moins de 15 ans", "15-25 ans", "15-25 ans",
                   "26-35 ans", "26-35 ans", "35-45 ans", "35-45 ans",
                   "plus de 45 ans", "plus de 45 ans", None]
