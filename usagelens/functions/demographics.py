"""Column expressions for the demographic fields: age, gender code, age band.

All are plain Spark SQL expressions, so they stay inside whole-stage codegen
and give the same result whether ANSI mode is on or off.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading age part of ``age_gender``, blanks around it allowed: an optional '+',
# then digits, a fraction ('.' and any digits, even none) or both. The group holds
# the digits and the '.'; it is empty just where the value is no number.
AGE_PATTERN = r"^\s*\+?([0-9]*\.?)[0-9]*\s*$"

# Raw gender code -> harmonised code, as the cleaning step recodes them.
# Every other value (including 'h', NULL and blanks) is kept unchanged.
GENDER_RECODING = {"m": "M", "H": "M", "f": "F"}

# Age bands as (inclusive upper bound, label), youngest first; ages above the
# last bound get AGE_BAND_ABOVE. The 36-45 band keeps its historical label.
AGE_BANDS = (
    (14, "moins de 15 ans"),
    (25, "15-25 ans"),
    (35, "26-35 ans"),
    (45, "35-45 ans"),
)
AGE_BAND_ABOVE = "plus de 45 ans"

# A clean ``age_gender`` value: 1 to 3 digits, one hyphen, one known code letter.
WELL_FORMED_AGE_GENDER = r"^[0-9]{1,3}-[MFHmfh]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_gender_parts(age_gender: str | Column) -> Column:
    """Pieces of ``age_gender`` cut at every ASCII hyphen (no other dash)."""
    return F.split(_col(age_gender), "-", -1)


def parse_age(part: str | Column) -> Column:
    """Lenient integer age of one piece; NULL when it is not a plain number
    or does not fit an int. The fraction is dropped, so '.5' gives 0."""
    number = F.regexp_extract(_col(part), AGE_PATTERN, 1)
    return F.when(number != "", F.concat(F.lit("0"), F.replace(number, F.lit("."), F.lit(""))).try_cast("int"))


def age_of(age_gender: str | Column) -> Column:
    return parse_age(F.get(age_gender_parts(age_gender), 0))


def raw_gender_of(age_gender: str | Column) -> Column:
    """Second piece, unchanged; '' when the value ends right after the first
    hyphen, NULL when there is no hyphen."""
    return F.get(age_gender_parts(age_gender), 1)


def harmonise_gender(gender: str | Column, recoding: Mapping[str, str] | None = None) -> Column:
    recoding = GENDER_RECODING if recoding is None else recoding
    g = _col(gender)
    expr = None
    for raw, code in recoding.items():
        expr = (F.when(g == raw, F.lit(code)) if expr is None
                else expr.when(g == raw, F.lit(code)))
    return g if expr is None else expr.otherwise(g)


def age_band(age: str | Column,
             bands: Sequence[tuple[int, str]] = AGE_BANDS,
             above: str = AGE_BAND_ABOVE) -> Column:
    """Band label of an integer age; NULL stays NULL."""
    a = _col(age)
    expr = None
    for upper, label in bands:
        expr = (F.when(a <= upper, F.lit(label)) if expr is None
                else expr.when(a <= upper, F.lit(label)))
    return expr.when(a > bands[-1][0], F.lit(above))


def is_well_formed_age_gender(age_gender: str | Column) -> Column:
    """True for values like '34-F'; False otherwise, including NULL."""
    c = _col(age_gender)
    return F.coalesce(c.rlike(WELL_FORMED_AGE_GENDER), F.lit(False))
