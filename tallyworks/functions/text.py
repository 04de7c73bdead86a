"""String cleaning for null placeholders, flags, emails, phone numbers and synonyms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    find_in_set,
    initcap,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    trim,
    upper,
    when,
)

# Strings that represent missing values in exports. Case-sensitive: "NA" is a valid value.
NULL_PLACEHOLDERS = (
    "NULL",
    "null",
    "N/A",
    "n/a",
    "None",
    "none",
    "NaN",
    "nan",
    "na",
    "",
)

# Accepted boolean strings, in uppercase.
TRUE_VALUES = ("TRUE", "YES", "Y", "1")
FALSE_VALUES = ("FALSE", "NO", "N", "0")

# Pattern for a valid email address, and the minimum and maximum digits in a phone number.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_DIGIT_RANGE = (10, 15)


def is_full_match(cell: Column, pattern: str) -> Column:
    """Check whether the entire value matches. Unlike `$`, this rejects a trailing newline."""
    return cell.rlike(rf"\A(?:{pattern})\z")


def null_if_no_match(cell: Column, pattern: str) -> Column:
    """Replace values that do not fully match `pattern` with null."""
    return when(is_full_match(cell, pattern), cell)


def null_if_not_in(cell: Column, allowed_values: Sequence[str]) -> Column:
    """Replace values not in `allowed_values` with null."""
    return when(cell.isin(*allowed_values), cell)


def blank_to_null(
    cell: Column, placeholders: Sequence[str] = NULL_PLACEHOLDERS
) -> Column:
    """Trim surrounding spaces (but not tabs) and replace placeholders with null.

    This runs on every value, so it searches one comma-separated list: `isin` would generate
    a comparison per placeholder and column, making the generated code slow to compile.
    """
    if any("," in placeholder for placeholder in placeholders):
        raise ValueError("a placeholder cannot hold a comma")
    trimmed = trim(cell)
    return when(find_in_set(trimmed, lit(",".join(placeholders))) == 0, trimmed)


def map_synonyms(cell: Column, synonyms: Mapping[str, Sequence[str]]) -> Column:
    """Map each synonym to its canonical value, leaving other values unchanged."""
    result = cell
    for canonical, variants in synonyms.items():
        result = when(cell.isin(*variants), canonical).otherwise(result)
    return result


def parse_flag(cell: Column) -> Column:
    """Parse a case-insensitive boolean string; return null if unrecognized."""
    normalized = upper(cell)
    return when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def clean_email(cell: Column) -> Column:
    """Lowercase an email address; return null if it is malformed."""
    return lower(null_if_no_match(cell, EMAIL_PATTERN))


def clean_phone(cell: Column) -> Column:
    """Extract the digits of a phone number; return null if there are too few or too many."""
    digits = regexp_replace(cell, "[^0-9]+", "")
    return when(length(digits).between(*PHONE_DIGIT_RANGE), digits)


def clean_title(cell: Column) -> Column:
    """Remove double quotes and convert to title case."""
    return initcap(replace(cell, lit('"')))


def pieces(line: Column) -> Column:
    """Split a line on single spaces. Consecutive and trailing spaces produce empty tokens."""
    return split(line, " ")
