"""Date parsing and formatting, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    date_format,
    date_from_unix_date,
    extract,
    lit,
    pmod,
    substring,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

_STARTS_WITH_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def parse_date(text: Column) -> Column:
    """Parse a leading yyyy-MM-dd date, returning null if it is missing or invalid."""
    return when(
        text.rlike(_STARTS_WITH_ISO_DATE), substring(text, 1, 10).try_cast("date")
    )


def is_bad_date(text: Column, parsed_date: Column) -> Column:
    """Return true if `parse_date` failed on text that is neither null nor empty."""
    return text.isNotNull() & (text != "") & parsed_date.isNull()


def _floor_micros(instant: Column, interval_micros: int) -> Column:
    micros = unix_micros(instant)
    return micros - pmod(micros, lit(interval_micros))


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        (_floor_micros(instant, _DAY_MICROS) / _DAY_MICROS).cast("int")
    )


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(instant, _HOUR_MICROS))


def iso_year(day: Column) -> Column:
    """Return the ISO 8601 week-numbering year, e.g. 2025 for 2024-12-30."""
    return extract(lit("YEAROFWEEK"), day)


def day_label(day: Column) -> Column:
    """Format a date like 'Apr 05'."""
    return date_format(day, "MMM dd")


def format_date_list(dates: Column) -> Column:
    """Format an array of dates like 'Jan 31, Feb 01', preserving order."""
    return array_join(transform(dates, day_label), ", ")


def epoch_millis(day: date) -> int:
    """Return epoch milliseconds at midnight UTC on the date, as used by chart axes."""
    return (day - date(1970, 1, 1)) // timedelta(milliseconds=1)
