"""Parse dates and times from meter sheets. All expressions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    rpad,
    timestamp_add,
    trim,
    unix_micros,
    when,
)

from meterlens.config import CLOSING_TIME

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"

# The 1900 date system counts days from this date. Serials are reliable from 1900-03-01 to 9999-12-31.
_SERIAL_EPOCH = "1899-12-30"
_FIRST_SERIAL = 61
_LAST_SERIAL = 2958465
SECONDS_PER_DAY = 86400


def leading_date(text: Column) -> Column:
    """Parse a yyyy-mm-dd prefix as a date, returning null if it is missing or invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.substr(1, 10).try_cast("date"))


def exact_date(text: Column) -> Column:
    """Parse the entire text as a yyyy-mm-dd date, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN + r"\z"), text.try_cast("date"))


def serial_date(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date, ignoring the time of day. Return null if out of range."""
    in_range = (serial >= _FIRST_SERIAL) & (serial < _LAST_SERIAL + 1)
    return when(in_range, date_add(lit(_SERIAL_EPOCH), serial.try_cast("int")))


def serial_clock(serial: Column) -> Column:
    """Format the time part of a spreadsheet serial number as HH:MM:SS, rounded to the nearest second."""
    seconds = floor(pmod(serial, lit(1.0)) * SECONDS_PER_DAY + 0.5) % SECONDS_PER_DAY
    midnight = expr("TIMESTAMP_NTZ '2000-01-01 00:00:00'")
    return date_format(timestamp_add("SECOND", seconds, midnight), "HH:mm:ss")


def clock_time(text: Column) -> Column:
    """Normalise HH:MM or HH:MM:SS to HH:MM:SS, which sorts chronologically. Return null for other input."""
    trimmed = trim(text)
    return when(trimmed.rlike(_TIME_PATTERN), rpad(trimmed, 8, ":00"))


def is_closing_time(text: Column, exact: bool = False) -> Column:
    """Return whether a time marks the day's last reading.

    The default is a substring match on the closing time, which also accepts '10:23:59'.
    With `exact`, the closing time must match the hour and minute.
    """
    if exact:
        return text.rlike(rf"(?:\A| ){CLOSING_TIME}(?::[0-9][0-9])? *\z")
    return text.contains(CLOSING_TIME)


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    micros = unix_micros(instant)
    micros_per_day = lit(SECONDS_PER_DAY * 1_000_000)
    epoch_days = call_function(
        "div", micros - pmod(micros, micros_per_day), micros_per_day
    )
    return date_from_unix_date(epoch_days.cast("int"))
