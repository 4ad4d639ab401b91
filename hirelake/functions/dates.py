"""Column expressions for listing dates and durations. Timestamps are NTZ and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.text import as_column

# Spark's casts also accept values such as 2024-1-5, so validate the format first.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERN = (
    _DATE_PATTERN + r"(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)


def parse_listing_date(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD``, optionally with ``T`` or a space and ``HH:MM:SS``, as a timestamp; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_listing_date(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``."""
    return F.substring(as_column(timestamp).cast("string"), 1, 19)


def listing_day(text: Column | str) -> Column:
    """Parse a leading ``YYYY-MM-DD`` as a date, ignoring any suffix; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def week_start(date: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(date), "week")


def month_start(date: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(date), "month")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
