"""Time-zone-naive timestamp arithmetic and strict date and time parsing.

All timestamps in the tables are `timestamp_ntz`. These functions never convert to a time-zone-aware timestamp, so
results are unaffected by the session time zone and daylight saving time.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_replace,
    substring,
    trunc,
    when,
)

from wardflow.functions import ColumnOrName, as_column

_DATE_PATTERN = (
    "(?:[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}|(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})"
)
_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND_PATTERN = ":[0-5][0-9]"


def instant(moment: datetime) -> Column:
    """Convert a Python datetime to a `timestamp_ntz` literal."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def add_minutes(timestamp: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Add the given number of minutes to a timestamp."""
    return as_column(timestamp) + as_column(minutes) * expr("interval 1 minute")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from `start` to `end`, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def whole_minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole minutes elapsed from `start` to a later `end`."""
    return (as_column(end) - as_column(start)).cast("interval minute").cast("bigint")


def format_hour_minute(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as HH:mm (24-hour clock)."""
    return substring(as_column(timestamp).cast("string"), 12, 5)


def parse_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Parse a string of 1 to 10 digits as Unix epoch seconds. Return null for invalid input."""
    elapsed = _null_unless_matches(seconds, "[0-9]{1,10}").cast("bigint") * expr(
        "interval 1 second"
    )
    return expr("timestamp_ntz '1970-01-01 00:00:00'") + elapsed


def parse_date(text: ColumnOrName) -> Column:
    """Strictly parse a dd/MM/yyyy or yyyy-MM-dd date. Return null for other formats and invalid dates."""
    return _to_iso_date_order(_null_unless_matches(text, _DATE_PATTERN)).try_cast(
        "date"
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a date in a `parse_date` format followed by one space and HH:mm:ss. Return null for invalid input."""
    return _to_iso_date_order(
        _null_unless_matches(
            text, f"{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}"
        )
    ).try_cast("timestamp_ntz")


def combine_date_and_time(date: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Combine a date and a strict HH:mm or HH:mm:ss time (before 24:00) into a timestamp. Return null if invalid."""
    valid_time = _null_unless_matches(
        time_text, f"{_HOUR_MINUTE_PATTERN}(?:{_SECOND_PATTERN})?"
    )
    return concat(as_column(date).cast("string"), lit(" "), valid_time).try_cast(
        "timestamp_ntz"
    )


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    # Anchor with `\z` because `$` also matches before a trailing newline.
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text)


def _to_iso_date_order(text: Column) -> Column:
    return regexp_replace(text, "^(..)/(..)/(....)", "$3-$2-$1")
