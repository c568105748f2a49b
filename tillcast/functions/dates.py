"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    date_add,
    expr,
    hour,
    lit,
    minute,
    second,
    sequence,
    substring,
    timestamp_add,
    transform,
    unix_date,
    unix_micros,
    weekday,
    when,
)
from pyspark.sql.types import DataType, DateType

from tillcast.functions.numeric import as_column

# YYYY-MM-DD in ASCII digits, excluding the invalid year 0000.
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def leading_date(text: Column) -> Column:
    """Parse the first ten characters as a YYYY-MM-DD date, returning null if invalid."""
    prefix = substring(text, 1, 10)
    return when(prefix.rlike(ISO_DATE), prefix.try_cast("date"))


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def sequence_from_one(count: int) -> Column:
    """Return the array 1, 2, ... ``count``. Unlike ``sequence``, a count of 0 yields an empty array."""
    if count < 0:
        raise ValueError(f"A number of periods cannot be negative, got {count}.")
    return F.slice(sequence(lit(0), lit(count)), 2, count)


def future_dates(start: Column | str, periods: int, step: int = 1) -> Column:
    """Return an array of the next ``periods`` dates after ``start``, spaced ``step`` days apart."""
    return transform(sequence_from_one(periods), lambda i: date_add(start, i * step))


def hour_number(moment: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to whole hours since the Unix epoch."""
    return unix_date(as_column(moment).cast("date")).cast("long") * 24 + hour(moment)


def hour_start(epoch_hour: Column | str) -> Column:
    """Convert an epoch hour from :func:`hour_number` to the TIMESTAMP_NTZ at the start of that hour."""
    return timestamp_add("HOUR", epoch_hour, expr(_EPOCH))


def epoch_days(moment: Column | str, data_type: DataType) -> Column:
    """Convert a date or timestamp to days since the Unix epoch, with time of day as the fractional part."""
    days = unix_date(as_column(moment).cast("date")).cast("double")
    if isinstance(data_type, DateType):
        return days
    return days + (hour(moment) * 3600 + minute(moment) * 60 + second(moment)) / 86400


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))


def utc_now() -> Column:
    """Return the query start time as a TIMESTAMP_NTZ in UTC."""
    return to_utc_ntz(current_timestamp())
