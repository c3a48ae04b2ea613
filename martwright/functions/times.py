"""Timestamp and calendar expressions. Timestamps are timezone-naive, so every day has 24 hours."""

from martwright.functions.text import nth_name

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_TIMESTAMP_PATTERN = r"r'\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z'"


def parse_timestamp(text: str) -> str:
    """Parse a strict yyyy-MM-dd HH:mm:ss timestamp; null for other formats or invalid values."""
    return f"if({text} RLIKE {_TIMESTAMP_PATTERN}, try_cast({text} AS timestamp_ntz), NULL)"


def seconds_between(start: str, end: str) -> str:
    """Return elapsed seconds. Unlike ``timestampdiff``, subtraction ignores DST transitions."""
    return f"CAST(({end}) - ({start}) AS bigint)"


def whole_days_between(start: str, end: str) -> str:
    """Return elapsed days, rounded down: -6 hours gives -1 and 23 hours gives 0."""
    return f"CAST(floor({seconds_between(start, end)} / 86400) AS int)"


def date_key(date: str) -> str:
    """Convert a date to a yyyyMMdd integer key."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def month_index(date: str) -> str:
    """Return a month index that is continuous across years, for month arithmetic."""
    return f"(year({date}) * 12 + month({date}))"


def day_of_week(date: str) -> str:
    """Return the ISO day of the week, where Monday is 1 and Sunday is 7."""
    return f"(weekday({date}) + 1)"


def week_of_year(date: str) -> str:
    """Return the Monday-based week number. Unlike ISO, days before the first Monday are week 0."""
    return f"CAST((dayofyear({date}) + 6 - weekday({date})) DIV 7 AS int)"


def weekday_name(date: str) -> str:
    """Return the full English name of a date's weekday."""
    return nth_name(WEEKDAY_NAMES, day_of_week(date))


def month_name(month: str) -> str:
    """Return the full English name of a month from 1 to 12."""
    return nth_name(MONTH_NAMES, month)
