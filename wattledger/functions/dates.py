"""Parse and format dates, timestamps and billing periods, independently of the session time zone."""

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, as_column
from wattledger.functions.text import WHITESPACE_PATTERN, collapse_whitespace

# Supported date and period formats. The first match takes precedence, so ambiguous dates are parsed day-first.
DATE_FORMATS = (
    "yyyy-M-d",
    "d/M/yyyy",
    "M/d/yyyy",
    "d-M-yyyy",
    "d.M.yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
    "MMM d, yyyy",
    "d MMM yyyy",
    "yyyy/M/d",
    "d/M/yy",
    "M/d/yy",
)
PERIOD_FORMATS = ("yyyy-M", "MMMM yyyy", "MMM yyyy", "M/yyyy", "M-yyyy")

# Two-digit years at or above the pivot map to 19xx, and those below it to 20xx.
TWO_DIGIT_YEAR_PIVOT = "69"

_MICROSECOND = datetime.timedelta(microseconds=1)
_MONTHS = "January February March April May June July August September October November December".split()
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "yy": r"\d{2}",
    "MMMM": f"(?i:{'|'.join(_MONTHS)})",
    "MMM": f"(?i:{'|'.join(month[:3] for month in _MONTHS)})",
    "M": "(?:0?[1-9]|1[0-2])",
    "d": r"\d{1,2}",
    " ": f"{WHITESPACE_PATTERN}+",
    ".": r"\.",
}


def _build_format_regex(formats: Sequence[str]) -> str:
    """Build an anchored regex that matches any of the given date formats."""
    pattern = re.sub(
        "y+|M+|.",
        lambda token: _FIELD_PATTERNS.get(token[0], token[0]),
        "|".join(formats),
    )
    return rf"\A(?:{pattern})\z"


def _parse_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse ``text`` into a yyyy-MM-dd string using the given formats, which must be mutually exclusive.

    The formats share one parser. It runs only on text that passes a regex check, because failed parses are slow.
    """
    parsed_date = F.try_to_date(
        collapse_whitespace(text), "".join(f"[{fmt}]" for fmt in formats)
    )
    return F.when(text.rlike(_build_format_regex(formats)), parsed_date.cast("string"))


def _expand_two_digit_year(text: Column) -> Column:
    short_year_regex = _build_format_regex(
        [fmt for fmt in DATE_FORMATS if "yyyy" not in fmt]
    )
    replacement = F.when(
        F.substring(text, -2, 2) >= TWO_DIGIT_YEAR_PIVOT, "${start}19"
    ).otherwise("${start}20")
    return F.regexp_replace(text, f"(?={short_year_regex})(?<start>.*/)", replacement)


def read_date(text: ColumnOrName) -> Column:
    """Normalize trimmed text to yyyy-MM-dd, or null if no format matches.

    Text that already matches yyyy-MM-dd is returned without validation.
    """
    text = as_column(text)
    formats = [fmt for fmt in DATE_FORMATS if "yyyy" in fmt]
    month_first_formats = [fmt for fmt in formats if fmt.startswith("M/")]
    other_formats = [fmt for fmt in formats if fmt not in month_first_formats]
    iso = F.when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), text)
    expanded = _expand_two_digit_year(text)
    return F.coalesce(
        iso,
        _parse_formats(expanded, other_formats),
        _parse_formats(expanded, month_first_formats),
    )


def read_period(text: ColumnOrName) -> Column:
    """Normalize trimmed text to yyyy-MM, or null if no format matches.

    Text that already matches yyyy-MM or yyyy-MM-dd is truncated to the month without validation.
    """
    text = as_column(text)
    iso = F.when(text.rlike(r"\A\d{4}-\d{2}(-\d{2})?\z"), text).otherwise(
        _parse_formats(text, PERIOD_FORMATS)
    )
    return F.substring(iso, 1, 7)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse yyyy-MM-dd text as a DATE, returning null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def month_number(period: ColumnOrName) -> Column:
    """Convert a yyyy-MM period to a month index, or null if invalid. Consecutive months differ by one."""
    period = as_column(period)
    month_index = (
        F.substring(period, 1, 4).try_cast("int") * 12
        + F.substring(period, 6, 2).try_cast("int")
        - 1
    )
    return F.when(period.rlike(r"\A\d{4}-(?:0[1-9]|1[0-2])\z"), month_index)


def month_number_to_year(month_index: ColumnOrName) -> Column:
    """Extract the year from a :func:`month_number` index."""
    return F.floor(as_column(month_index) / 12).cast("int")


def month_number_to_period(month_index: ColumnOrName) -> Column:
    """Convert a :func:`month_number` index to a yyyy-MM period."""
    month_of_year = as_column(month_index) % 12 + 1
    year = F.lpad(month_number_to_year(month_index).cast("string"), 4, "0")
    return F.concat(year, F.lit("-"), F.lpad(month_of_year.cast("string"), 2, "0"))


def format_year_month(moment: ColumnOrName) -> Column:
    """Format a DATE or TIMESTAMP_NTZ as yyyy-MM."""
    return F.substring(as_column(moment).cast("date").cast("string"), 1, 7)


def iso_time(moment: ColumnOrName) -> Column:
    """A UTC timestamp without zone, written like 2025-03-01T08:00:00.000000+00:00, which sorts as time does.

    ``date_format`` would pass through the session's zone and move times that its daylight-saving change skips.
    """
    text = F.replace(as_column(moment).cast("string"), F.lit(" "), F.lit("T"))
    return F.overlay(F.lit("0000-00-00T00:00:00.000000+00:00"), text, 1)


def compact_time(moment: ColumnOrName) -> Column:
    """Format a UTC TIMESTAMP_NTZ in ISO 8601 basic format, such as 20250301T080000Z."""
    return F.concat(
        F.translate(F.substring(iso_time(moment), 1, 19), "-:", ""), F.lit("Z")
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.unix_micros(timestamp) * F.lit(
        _MICROSECOND
    )


def microseconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds between two TIMESTAMP_NTZ values.

    ``timestamp_diff`` would include daylight-saving shifts in the session time zone.
    """
    return (
        (as_column(end) - as_column(start)).cast("decimal(18, 6)") * 1_000_000
    ).cast("bigint")


def milliseconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return :func:`microseconds_between` floored to whole milliseconds."""
    return F.floor(microseconds_between(start, end) / 1000)
