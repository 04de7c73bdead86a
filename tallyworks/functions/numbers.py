"""Numeric parsing and range checks. Unparseable strings become null.

The range checks reference their argument twice, so pass a column parsed in an earlier
projection rather than the parsing expression itself.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nanvl,
    regexp_replace,
    regexp_substr,
    replace,
    substring_index,
    when,
)

from tallyworks.functions.text import is_full_match

# Stricter than a cast, which also accepts "NaN", "inf", "5d" and hexadecimal.
# Possessive quantifiers keep matching linear on very long strings.
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_WITH_INTEGER_PART_PATTERN = r"\s*+[+-]?\d++(?:\.\d*+)?\s*+"
_FRACTION_ONLY_PATTERN = r"\s*+[+-]?\.\d++\s*+"


def parse_number(cell: Column) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    value = regexp_substr(cell, lit(_NUMBER_PATTERN)).try_cast("double")
    # Modulo infinity preserves finite values and turns infinite ones into NaN. Unlike a
    # comparison, it references the value once, so the string is parsed only once.
    return nanvl(value % math.inf, lit(None))


def parse_integer(cell: Column) -> Column:
    """Parse a number with no exponent, truncating toward zero; return null on 32-bit overflow."""
    integer_part = substring_index(cell, ".", 1).try_cast("int")
    return when(is_full_match(cell, _WITH_INTEGER_PART_PATTERN), integer_part).when(
        is_full_match(cell, _FRACTION_ONLY_PATTERN), 0
    )


def strip_currency(cell: Column) -> Column:
    """Remove dollar signs and thousands separators: `$1,234.50` becomes `1234.50`."""
    return regexp_replace(replace(cell, lit("$")), r",(?=\d{3})", "")


def fix_decimal_comma(cell: Column) -> Column:
    """Replace the comma in an unsigned two-decimal number: `399,99` becomes `399.99`."""
    return regexp_replace(cell, r"\A(\d++),(?=\d{2}\z)", "$1.")


def parse_money(cell: Column) -> Column:
    """Parse an amount that may contain dollar signs and thousands separators."""
    return parse_number(strip_currency(cell))


def parse_price(cell: Column) -> Column:
    """Parse an amount like `parse_money`, also accepting a decimal comma."""
    return parse_number(fix_decimal_comma(strip_currency(cell)))


def parse_measure(cell: Column) -> Column:
    """Parse a number after stripping all but digits and dots: `-1.5 kg` becomes 1.5."""
    return parse_number(regexp_replace(cell, "[^0-9.]+", ""))


def null_if_below(value: Column, min_value: float) -> Column:
    """Replace values below `min_value` with null."""
    return when(value >= min_value, value)


def null_if_out_of_range(value: Column, min_value: float, max_value: float) -> Column:
    """Replace values outside the inclusive range with null."""
    return when(value.between(min_value, max_value), value)


def floor_at_zero(value: Column) -> Column:
    """Clamp negative values to zero. Unlike `greatest`, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)
