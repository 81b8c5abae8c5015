"""Date arithmetic and strict date parsing, independent of the session time zone.

Timestamps are `timestamp_ntz` values interpreted as UTC.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, as_column, case_when
from flintmill.functions.numbers import floor_divide

MICROS_PER_SECOND = 1_000_000

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# These patterns only check the date and 24-hour time format. A cast must verify the date exists.
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
CLOCK_TIME = HOUR_MINUTE + r":[0-5][0-9]"

_FORMAT_FIELDS = {
    "yyyy": r"(?<year>(?!0000)[0-9]{4})",
    "yy": r"(?<year>[0-9]{2})",
    "MMMM": f"(?<month>{'|'.join(MONTH_NAMES)})",
    "MMM": f"(?<month>{'|'.join(name[:3] for name in MONTH_NAMES)})",
    "MM": r"(?<month>[0-9]{2})",
    "M": r"(?<month>[0-9]{1,2})",
    "dd": r"(?<day>[0-9]{2})",
    "d": r"(?<day>[0-9]{1,2})",
}


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (as_column(timestamp).cast("timestamp_ntz") - _epoch()).cast(
        "decimal(18,6)"
    )
    return (seconds * MICROS_PER_SECOND).cast("long")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounded down."""
    return floor_divide(epoch_micros(timestamp), MICROS_PER_SECOND)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.timestamp_add("MICROSECOND", as_column(micros), _epoch())


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert whole seconds since the Unix epoch to a timestamp, or null on overflow."""
    micros = F.try_multiply(as_column(seconds).cast("long"), F.lit(MICROS_PER_SECOND))
    return from_epoch_micros(micros)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a zoned `timestamp`, the only type watermarks accept, to a UTC `timestamp_ntz`."""
    return from_epoch_micros(F.unix_micros(timestamp))


def within_years(timestamp: ColumnOrName, start_year: int, end_year: int) -> Column:
    """Check that a timestamp is in the inclusive year range. Supports predicate pushdown."""
    start, end = (
        F.lit(f"{year:04}-01-01").cast("timestamp_ntz")
        for year in (start_year, end_year + 1)
    )
    return (as_column(timestamp) >= start) & (as_column(timestamp) < end)


def date_key(date: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return month_key(date) * 100 + F.dayofmonth(date)


def month_key(date: ColumnOrName) -> Column:
    """Convert a date to a yyyyMM integer key."""
    return F.year(date) * 100 + F.month(date)


def month_label(date: ColumnOrName) -> Column:
    """Format a date as a yyyyMM string."""
    return F.lpad(month_key(date).cast("string"), 6, "0")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(as_column(timestamp).cast("date"), "week")


def assemble_date(
    day: ColumnOrName, month: ColumnOrName, year: ColumnOrName, pivot: int = 20
) -> Column:
    """Build a date from three strings, or null if any is non-numeric or the date is invalid.

    Years below `pivot` map to the 2000s, and other years below 100 map to the 1900s.
    """

    def parse_int(text: ColumnOrName) -> Column:
        return F.regexp_extract(text, r"\A *([0-9]{1,4}) *\z", 1).try_cast("int")

    parsed_year = parse_int(year)
    full_year = parsed_year + case_when(
        [(parsed_year < pivot, 2000), (parsed_year < 100, 1900)], 0
    )
    midnight = [F.lit(0)] * 3
    return F.try_make_timestamp_ntz(
        full_year, parse_int(month), parse_int(day), *midnight
    ).cast("date")


def parse_mixed_dates(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse text that fully matches one of `formats`, optionally followed by HH:mm or HH:mm:ss.

    Formats consist of yyyy, yy (2000 to 2099), MMMM, MMM, MM, M, dd, d and punctuation. Unlike
    Spark's built-in parser, this enforces digit counts. Returns null for unparseable text.
    """
    text = F.trim(text)
    return case_when(_date_parsing_rule(text, date_format) for date_format in formats)


def _date_parsing_rule(text: Column, date_format: str) -> tuple[Column, Column]:
    """Return the match condition and parsed timestamp for one date format."""
    tokens = re.findall(r"y+|M+|d+|.", date_format)
    if unknown := [
        token for token in tokens if token.isalpha() and token not in _FORMAT_FIELDS
    ]:
        raise ValueError(f"unsupported fields {unknown} in date format {date_format!r}")
    date_pattern = "".join(
        _FORMAT_FIELDS.get(token, re.escape(token)) for token in tokens
    )
    pattern = rf"(?i)\A{date_pattern}(?<time>(?: {HOUR_MINUTE}(?::[0-5][0-9])?)?)\z"

    month = F.regexp_replace(text, pattern, "${month}")
    if "MMM" in date_format:
        abbreviations = F.lit([name[:3] for name in MONTH_NAMES])
        month = F.array_position(abbreviations, F.lower(month.substr(1, 3))).cast(
            "string"
        )
    year = F.regexp_replace(
        text, pattern, "${year}-" if "yyyy" in tokens else "20${year}-"
    )
    iso_text = F.concat(year, month, F.regexp_replace(text, pattern, "-${day}${time}"))
    return text.rlike(pattern), iso_text.try_cast("timestamp_ntz")
