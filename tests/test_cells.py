"""Test the column functions on fixed and random inputs. All malformed values are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyworks.functions import dates, numbers, text
from tests.support import timestamp_at, make_df, settings, to_tuples

JULY_1 = date(2023, 7, 1)

PARSER_CASES = {
    text.blank_to_null: {
        **dict.fromkeys(text.NULL_PLACEHOLDERS),
        "  x ": "x",
        " N/A ": None,
        "   ": None,
        "NA": "NA",
        "Null": "Null",
        "\tna": "\tna",
        "null,N/A": "null,N/A",
        ",": ",",
    },
    text.parse_flag: {
        "TRUE": True,
        "yes": True,
        "1": True,
        "n": False,
        "0": False,
        "maybe": None,
    },
    text.clean_email: {
        "A.B@X.example": "a.b@x.example",
        "a@@x.example": None,
        "a@x": None,
        "a@x.example\n": None,
    },
    text.clean_phone: {"(555) 010-0000": "5550100000", "5" * 9: None, "5" * 16: None},
    text.clean_title: {
        '"BLUE" shirt': "Blue Shirt",
        "éCLAIR  two-pack": "Éclair  Two-pack",
        "VISA credit_card": "Visa Credit_card",
        '""': "",
    },
    numbers.parse_integer: {
        "12.7": 12,
        "-3.9": -3,
        ".5": 0,
        "5.": 5,
        "\t8 ": 8,
        "-2147483648.9": -(2**31),
        "2147483648": None,
        "1e3": None,
        ".": None,
        "١٢": None,
    },
    numbers.parse_number: {
        "1e3": 1000.0,
        "-.5": -0.5,
        "NAN": None,
        "1e999": None,
        "5d": None,
    },
    numbers.parse_money: {"$1,234.99": 1234.99, "-$5": -5.0, "399,99": None, "$": None},
    numbers.parse_price: {"399,99": 399.99, "$1,234,50": 1234.5, "1.234,56": None},
    numbers.parse_measure: {"-1.5 kg": 1.5, "?": None, "1.2.3": None},
    dates.parse_date: {
        **dict.fromkeys(
            ["2023-07-01", "2023/07/01", "07-01-2023", "07/01/2023"], JULY_1
        ),
        **dict.fromkeys(
            ["13/07/2023", "2023-02-30", "2023-7-1", "2023-07-01 10:00", "2023"]
        ),
        "13-07-2023": date(2023, 7, 13),
        "01-07-2023": date(2023, 1, 7),
        "2023-07-01\n": None,
    },
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def read(request, spark):
    """Yield a helper that applies a column function to strings, with ANSI mode on or off."""

    def apply(function, values):
        df = make_df(spark, "cell string", [(value,) for value in values])
        return dict(to_tuples(df.select("cell", function(col("cell")))))

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply


@pytest.mark.parametrize(
    "function", PARSER_CASES, ids=lambda function: function.__name__
)
def test_parsers_return_expected_values(read, function):
    expected = {**PARSER_CASES[function], None: None}
    assert read(function, expected) == expected


def test_number_parsing_matches_python_on_random_inputs(read):
    rng = random.Random(1)
    values = {
        "".join(rng.choices("0019.-+e \t", k=rng.randint(1, 12))) for _ in range(5000)
    }

    def as_number(value):
        try:
            return float(value) if math.isfinite(float(value)) else None
        except ValueError:
            return None

    def as_integer(value):
        if as_number(value) is None or "e" in value:
            return None
        truncated = int(Decimal(value.strip()))
        return truncated if -(2**31) <= truncated < 2**31 else None

    assert read(numbers.parse_number, values) == {
        value: as_number(value) for value in values
    }
    assert read(numbers.parse_integer, values) == {
        value: as_integer(value) for value in values
    }


def test_date_parsing_matches_python_for_every_day_and_month(read):
    values = {
        separator.join(parts)
        for year in ("1900", "2024")
        for x in map("{:02}".format, range(33))
        for y in map("{:02}".format, range(33))
        for parts in ((year, x, y), (x, y, year))
        for separator in "-/"
    }

    def as_date(value):
        for date_format in ("%Y-%m-%d", "%Y/%m/%d", "%m-%d-%Y", "%d-%m-%Y", "%m/%d/%Y"):
            try:
                return datetime.strptime(value, date_format).date()
            except ValueError:
                continue
        return None

    assert read(dates.parse_date, values) == {value: as_date(value) for value in values}


def test_day_first_formats_can_take_precedence(read):
    def parse_day_first(column):
        return dates.parse_date(column, ["dd-MM-yyyy", "MM-dd-yyyy", "dd.MM.yyyy"])

    values = ["01-07-2023", "01.07.2023"]
    assert read(parse_day_first, values) == dict.fromkeys(values, JULY_1)


def test_long_values_are_parsed_without_truncation(read):
    digits = "0" * 100_000
    expected = {f"{digits}7": 7, f"{digits}x": None}
    assert read(numbers.parse_integer, expected) == expected
    assert read(numbers.parse_price, expected) == expected


def test_rejects_null_placeholder_containing_comma(spark):
    with pytest.raises(ValueError, match="comma"):
        text.blank_to_null(col("cell"), ["a,b"])


def test_timestamp_functions_use_utc(spark):
    timestamps_df = make_df(spark, "t timestamp", [(timestamp_at(-1, 999_999),)])
    hour = timedelta(hours=1)
    result = timestamps_df.select(
        dates.format_utc_time("t"),
        dates.to_utc_date("t"),
        dates.floor_timestamp("t", hour),
        dates.shift_timestamp("t", hour, times=-2),
    )
    assert to_tuples(result) == [
        ("23:59:00", date(2024, 12, 1), timestamp_at(-60), timestamp_at(-121, 999_999))
    ]
