"""Strict parsing of the message in a JSON request body.

Spark's JSON parser is too permissive for request validation: it accepts single quotes and
NaN, continues after errors, ignores content after the first value, and coerces numbers and
objects to strings. This module enforces strict parsing without leaving the JVM.

The parser's safety limits still apply: a body with a number longer than 1,000 digits, or
nested nearly 1,000 levels deep, is treated as malformed and goes to the dead-letter output.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    from_json,
    get,
    isnull,
    lit,
    nullif,
    regexp_extract,
    schema_of_variant,
    when,
    xxhash64,
)

_FRAME_SCHEMA = "items array<struct<message:string>>, unreadable string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Fast path: a typical body contains only a message with no escapes and needs no JSON parsing.
_PLAIN_BODY_PATTERN = r'\A\{"message" ?: ?"([^"\\\x00-\x1f]++)"\}\z'

# Matches the possible prefixes of a non-string value that the parser coerced to a string.
_NON_STRING_START_PATTERN = r'\A(?:[-0-9{\["]|true\z|false\z)'


def parse_request_bodies(requests_df: DataFrame) -> DataFrame:
    """Add `is_object` (whether `body` is exactly one JSON object) and the parsed `message`.

    The message is null unless it is a JSON string. For duplicate keys, the last value is used.

    Each body is parsed as an array element between two sentinels. Trailing content either
    invalidates the array or displaces a sentinel. A body cannot forge the sentinels because
    they contain its hash.
    """
    body = col("body")
    plain_message = col("_plain")
    body_hash = xxhash64(body).cast("string")
    framed_body = format_string(
        '{"items":[{"message":"%1$s"},%2$s,{"message":"%1$s"}]}', body_hash, body
    )
    start_sentinel, payload, end_sentinel = (
        get("_frame.items", index) for index in range(3)
    )
    is_single_object = (
        isnull("_frame.unreadable")
        & payload.isNotNull()
        & start_sentinel["message"].eqNullSafe(body_hash)
        & end_sentinel["message"].eqNullSafe(body_hash)
    )
    # Reparse to check the type only if the value could be a coerced number, boolean or container.
    json_type = schema_of_variant(
        from_json(body, "message variant", _STRICT_JSON_OPTIONS)["message"]
    )
    is_string = ~payload["message"].rlike(_NON_STRING_START_PATTERN) | (
        json_type == "STRING"
    )
    return (
        requests_df.withColumn(
            "_plain", nullif(regexp_extract(body, _PLAIN_BODY_PATTERN, 1), lit(""))
        )
        .withColumn(
            "_frame",
            when(
                plain_message.isNull(),
                from_json(framed_body, _FRAME_SCHEMA, _STRICT_JSON_OPTIONS),
            ),
        )
        .withColumns(
            {
                "is_object": plain_message.isNotNull() | is_single_object,
                "message": coalesce(
                    plain_message,
                    when(is_single_object & is_string, payload["message"]),
                ),
            }
        )
        .drop("_plain", "_frame")
    )
