"""Column expressions for dates and timestamps. All timestamps are wall-clock ``timestamp_ntz`` values.

``date_format``, ``unix_timestamp`` and ``timestamp_diff`` convert such values using the session
time zone, which shifts them around daylight-saving transitions. The expressions here avoid those
functions, so their results do not depend on the session time zone.
"""

import re
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numbers import from_hundredths
from tillhouse.functions.text import extract_full_match

SECONDS_PER_DAY = 86_400
ALL_TIME = "ALL"
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Captures a date with an optional time of day. Fractional seconds are matched but not captured.
_TIMESTAMP_PATTERN = (
    r"(?!0000)(\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})?+)(?:(?<=:\d{2})\.\d++)?+"
)
_TIME_FIELD_PATTERN = re.compile("(yyyy|MM|dd|HH|mm|ss)")


def to_time(text: Column) -> Column:
    """Parse an ISO date or datetime to a timestamp with second precision. Other formats return null."""
    return extract_full_match(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def make_timestamp_parser(time_format: str) -> Callable[[Column], Column]:
    """Like :func:`to_time`, for text of exactly one other form, such as ``dd/MM/yyyy HH:mm``.

    The fields are ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss``, all padded with zeros. Other
    letters go in single quotes.

    Raises:
        ValueError: If the format has no whole date, repeats a field or has an unknown one.
    """
    parts = _TIME_FIELD_PATTERN.split(time_format)
    fields = parts[1::2]
    has_unknown_field = any(
        re.search("[A-Za-z]", re.sub("'[^']*'", "", separator))
        for separator in parts[::2]
    )
    if (
        has_unknown_field
        or len(set(fields)) < len(fields)
        or not {"yyyy", "MM", "dd"} <= set(fields)
    ):
        raise ValueError(
            f"{time_format!r} must have yyyy, MM and dd, and may have HH, mm and ss, once each"
        )
    pattern = "".join(
        rf"(\d{{{len(part)}}})" if part in fields else re.escape(part.replace("'", ""))
        for part in parts
    )
    group_refs = {field: f"${index}" for index, field in enumerate(fields, start=1)}
    iso_template = _TIME_FIELD_PATTERN.sub(
        lambda match: group_refs.get(match[0], "00"), "yyyy-MM-dd HH:mm:ss"
    )
    return lambda text: to_time(
        F.regexp_replace(
            extract_full_match(text, f"({pattern})"), pattern, iso_template
        )
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, dropping fractional seconds."""
    return F.substring(timestamp.cast("string"), 1, len("YYYY-MM-DD HH:MM:SS"))


def timestamp_ntz_literal(value: date | None) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal. Plain ``lit`` would apply a time zone."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the days from ``start`` to ``end``, rounded exactly to two decimals, half away from zero."""
    hundredths = seconds_between(start, end) / (SECONDS_PER_DAY // 100)
    return from_hundredths((hundredths + F.signum(hundredths) / 2).cast("bigint"))


def is_later_day(timestamp: Column, other: Column) -> Column:
    """Check whether ``timestamp`` is on a later calendar date than ``other``, ignoring the time of day."""
    return timestamp.cast("date") > other.cast("date")


def date_key(timestamp: Column, default: int | None = None) -> Column:
    """Return the integer ``YYYYMMDD`` key for a timestamp or date, or ``default`` if it is null."""
    key = (
        F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )
    return key if default is None else F.coalesce(key, F.lit(default))


def month_key(timestamp: Column) -> Column:
    """Return the integer ``YYYYMM`` key for a timestamp or date, or 0 if it is null."""
    return F.coalesce(F.year(timestamp) * 100 + F.month(timestamp), F.lit(0))


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the calendar dimension columns for a date. Weeks start on Monday (day 1)."""
    day_of_week = F.weekday(date_col) + 1
    return {
        "date_key": date_key(date_col),
        "date": date_col,
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "quarter": F.quarter(date_col),
        "day_of_week": day_of_week,
        "day_name": F.get(F.lit(list(DAY_NAMES)), F.weekday(date_col)),
        "is_weekend": (day_of_week >= 6).cast("int"),
    }


def rollup_period_labels(date_col: Column) -> Column:
    """Return the rollup period labels for a date, such as ``2024-03``, ``2024-Q1``, ``2024`` and ``ALL``."""
    date_str = date_col.cast("string")
    year = F.substring(date_str, 1, 4)
    quarter = F.concat(year, F.lit("-Q"), F.quarter(date_col).cast("string"))
    return F.array(F.substring(date_str, 1, 7), quarter, year, F.lit(ALL_TIME))
