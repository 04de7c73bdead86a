"""Tests for request validation, sessionization and attribution. Malformed bodies are synthetic."""

import json
import random

from tallyworks.plans.events import sessions, validation
from tallyworks.plans.events.attribution import attribute_orders
from tests.support import timestamp_at, to_multiset, make_df, to_tuples

BODIES = [
    '{"message":"plain"}',
    '{"message" : "17"}',
    '{"message":""}',
    ' {"a":{"message":1},"message":"caf\\u00e9 \\"x\\"\\n \\ud83d\\ude00"}\n',
    '{"mess\\u0061ge":"escaped name"}',
    '{"message":1,"message":"last"}',
    '{"message":"first","message":null}',
    '{"message":"first","message":2}',
    '{"message":"true","x":1}',
    '{"message":"{\\"a\\":1}"}',
    '{"message":"null","a":1,"a":2}',
    '{"message":true}',
    '{"message":1e999}',
    '{"message":["a"]}',
    '{"message":{"a":1,"a":2}}',
    '{"Message":"case"}',
    '{"message":"a","n":NaN}',
    '{"message":"a",}',
    '{"message":"raw\ttab"}',
    '{"message":"a"} trailing',
    '{"message":"a"}{"message":"b"}',
    '{"message":"a"},{"message":"b"}]',
    '{}],"items":[{},{"message":"a"}',
    '{"message":"cut off',
    '[{"message":"a"}]',
    "{'message':'a'}",
    '"text"',
    "null",
    "{}",
    "",
    None,
]


def reference_parse_body(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return None, "bad_body"
    if not isinstance(value, dict):
        return None, "bad_body"
    message = value.get("message")
    return (message, None) if isinstance(message, str) else (None, "bad_message")


def generate_mutated_bodies(count):
    rng = random.Random(1)
    seeds = [body for body in BODIES if body and "\\ud" not in body]
    for _ in range(count):
        chars = list(rng.choice(seeds))
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", *'{}[]",:\\ 0-e.\n\0é'])
        yield "".join(chars)


def test_body_parsing_matches_strict_python_json(spark):
    bodies = {*BODIES, *generate_mutated_bodies(6000)}
    rows = [(validation.ORDER_PATH, body) for body in bodies]
    validated_df = validation.validate_requests(
        make_df(spark, "path string, body string", rows)
    )
    result = {row.body: (row.message, row.reason) for row in validated_df.collect()}
    assert result == {body: reference_parse_body(body) for body in bodies}


def test_each_request_is_either_logged_or_rejected(spark):
    body = '{"message":"paid"}'
    requests = make_df(
        spark,
        "event_requests",
        [
            (1, timestamp_at(13 * 60 + 5, 999_999), None, None, "/event/order", body),
            (2, timestamp_at(0), None, None, "/event/Order", None),
            (3, timestamp_at(0), None, None, "/event/navigation", "{}"),
        ],
    )
    assert to_tuples(validation.build_log_entries(requests).drop("received_at")) == [
        (1, "order", "paid", "logged", "[13:05:00] ORDER EVENT: paid")
    ]
    reasons = validation.get_rejected_requests(requests).select("request_id", "reason")
    assert to_multiset(reasons) == to_multiset(
        [(2, "unknown_path"), (3, "bad_message")]
    )


def test_session_ends_when_gap_exceeds_30_minutes(spark):
    times = [
        None,
        timestamp_at(0),
        timestamp_at(30),
        timestamp_at(60, 1),
        timestamp_at(60, 1),
    ]
    rows = [
        (n, timestamp_at(0), time, 7, "/event/order", None)
        for n, time in enumerate(times)
    ]
    requests = make_df(spark, "event_requests", [*rows, rows[1]])
    session_starts = sessions.flag_session_starts(requests).filter("new_session = 1")
    assert to_tuples(session_starts) == [
        (3, 7, timestamp_at(60, 1), timestamp_at(30), 1)
    ]
    assert to_multiset(sessions.summarize_sessions(requests)) == to_multiset(
        [
            (7, 1, timestamp_at(0), timestamp_at(30), 2, 2),
            (7, 2, timestamp_at(60, 1), timestamp_at(60, 1), 2, 2),
        ]
    )


def test_attribution_window_bounds_are_inclusive(spark):
    events = [
        (1, 7, timestamp_at(0, -1), "navigation", "too early"),
        (2, 7, timestamp_at(0), "navigation", "first"),
        (3, 7, timestamp_at(30), "order", "paid"),
        (4, 7, timestamp_at(30), "navigation", "tied"),
        (5, 7, timestamp_at(30), "navigation", "last"),
        (6, 7, timestamp_at(30, 1), "navigation", "too late"),
        (7, 7, timestamp_at(90), "order", "paid"),
        (8, 9, timestamp_at(30), "order", "paid"),
    ]
    schema = "request_id int, user_id int, event_time timestamp, event_type string, message string"
    result = attribute_orders(make_df(spark, schema, events)).drop(
        "user_id", "event_time"
    )
    assert to_multiset(result) == to_multiset(
        [(3, 3, 5, "last"), (7, 0, None, None), (8, 0, None, None)]
    )


def test_rejects_bodies_exceeding_parser_limits(spark):
    extras = ["9" * 1000, "[" * 900 + "]" * 900, "9" * 1200, "[" * 999 + "]" * 999]
    rows = [
        (
            request_id,
            timestamp_at(0),
            timestamp_at(0),
            1,
            "/event/order",
            f'{{"message":"a","extra":{extra}}}',
        )
        for request_id, extra in enumerate(extras)
    ]
    rejected_df = validation.get_rejected_requests(
        make_df(spark, "event_requests", rows)
    )
    assert to_multiset(rejected_df.select("request_id", "reason")) == to_multiset(
        [(2, "bad_body"), (3, "bad_body")]
    )
