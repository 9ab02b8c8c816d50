"""Column-level building blocks shared by the operators."""

from usagelens.functions.demographics import (
    age_band,
    age_of,
    harmonise_gender,
    is_well_formed_age_gender,
    raw_gender_of,
)
from usagelens.functions.timezones import (
    PARIS,
    day_column,
    local_date,
    local_hour,
    utc_hour_start,
    week_start,
)

__all__ = [
    "PARIS",
    "age_band",
    "age_of",
    "day_column",
    "harmonise_gender",
    "is_well_formed_age_gender",
    "local_date",
    "local_hour",
    "raw_gender_of",
    "utc_hour_start",
    "week_start",
]
