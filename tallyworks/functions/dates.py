"""Mixed-format date parsing and UTC timestamp arithmetic."""

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    floor,
    isnotnull,
    lit,
    lpad,
    nullif,
    pmod,
    regexp_replace,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

# Export date formats in order of precedence: ambiguous dates are parsed month first.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM-dd-yyyy", "dd-MM-yyyy", "MM/dd/yyyy")

# Regex for each date field, in ISO order. Year 0 is excluded because the calendar has none.
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": "0[1-9]|1[0-2]",
    "dd": r"(?!00)[0-3]\d",
}
_FIELD_REGEX = re.compile("|".join(_FIELD_PATTERNS))

_SECONDS_PER_DAY = 86_400


def parse_date(cell: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first format that fully matches; return null if invalid.

    Each format has the fields `yyyy`, `MM` and `dd`. Spark's parser throws an exception for
    every format that doesn't match, which is slow. Instead, a single regex with one
    alternative per format rewrites the fields in ISO order for a plain cast.
    """
    combined_pattern = "|".join(map(_format_to_regex, formats))
    iso_replacement = "-".join(
        _build_group_references(field, formats) for field in _FIELD_PATTERNS
    )
    # Groups in unmatched alternatives are empty, so a value matching no format becomes "--".
    iso_string = regexp_replace(
        cell, rf"(?s)\A(?:{combined_pattern}|.*)\z", iso_replacement
    )
    return nullif(iso_string, lit("--")).try_cast("date")


def _format_to_regex(layout: str) -> str:
    """Convert a date format to a regex with one capture group per field."""
    return _FIELD_REGEX.sub(
        lambda match: f"({_FIELD_PATTERNS[match[0]]})", re.escape(layout)
    )


def _build_group_references(field: str, formats: Sequence[str]) -> str:
    """Build references to the field's capture group in every format, such as `$1$4$9`."""
    groups = enumerate(_FIELD_REGEX.findall("".join(formats)), start=1)
    return "".join(f"${index}" for index, group_field in groups if group_field == field)


def detect_date_format(cell: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the first format in which `parse_date` can parse the value, or null if none."""
    return coalesce(
        *[when(parse_date(cell, [fmt]).isNotNull(), fmt) for fmt in formats]
    )


def truncate_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(
    timestamp: Column | str, interval: timedelta, times: Column | int = 1
) -> Column:
    """Add `times` intervals of elapsed time to a timestamp, regardless of daylight saving."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(to_microseconds(interval)).cast("bigint") * times
    )


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval` since the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(interval)))
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_utc_time(timestamp: Column | str) -> Column:
    """Format the UTC time of day as `HH:MM:SS`, truncating fractional seconds."""
    seconds = pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY))
    fields = (floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60)
    time_string = concat_ws(
        ":", *[lpad(field.cast("string"), 2, "0") for field in fields]
    )
    return when(isnotnull(timestamp), time_string)
