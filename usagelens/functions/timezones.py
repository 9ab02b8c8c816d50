"""Calendar fields of UTC instants in a named time zone.

Spark renders ``TimestampType`` values through the session time zone, so the
obvious ``to_date(from_utc_timestamp(ts, zone))`` changes with the session.
These helpers first rebuild the UTC wall clock as a zone-less
``timestamp_ntz`` from the instant's epoch microseconds, then convert that
wall clock to the target zone with its daylight-saving rules. The session
zone never enters the computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARIS = "Europe/Paris"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_clock(ts: Column, data_type: T.DataType | None = None) -> Column:
    """The UTC wall clock of ``ts`` as ``timestamp_ntz``.

    ``TimestampType`` is an instant; ``timestamp_ntz`` and strings are taken
    to already be UTC wall clocks.
    """
    if data_type is None or isinstance(data_type, T.TimestampType):
        return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())
    if isinstance(data_type, T.TimestampNTZType):
        return ts
    return ts.cast("timestamp_ntz")


def local_wall_clock(ts: Column, zone: str = PARIS, data_type: T.DataType | None = None) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts, data_type))


def local_date(ts: Column, zone: str = PARIS, data_type: T.DataType | None = None) -> Column:
    """Calendar date of ``ts`` in ``zone``; NULL gives NULL."""
    return F.to_date(local_wall_clock(ts, zone, data_type))


def local_hour(ts: Column, zone: str = PARIS, data_type: T.DataType | None = None) -> Column:
    return F.hour(local_wall_clock(ts, zone, data_type))


def week_start(day: Column) -> Column:
    """Monday on or before ``day`` (weeks run Monday to Sunday)."""
    # dayofweek: 1 = Sunday ... 7 = Saturday, so Monday maps to 0 days back.
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def utc_hour_start(ts: Column) -> Column:
    """``ts`` taken down to the start of its UTC hour, session-independent."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, session-independent."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def day_column(df: DataFrame, ts_col: str = "timestamp", zone: str = PARIS) -> Column:
    """Local date of ``df[ts_col]`` whatever its type."""
    return local_date(F.col(ts_col), zone, column_type(df, ts_col))
