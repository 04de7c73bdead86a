"""Tests for quote-based reply threading and quote removal. All chat turns are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyworks.llm import chats
from tests.support import to_multiset, executed_plan, make_df, settings, to_tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CODE = "Try:\n```\n>>> 1 + 1\n```\nDone."

CONVERSATIONS = {
    "interleaved": [
        "Is the shop open?",
        "Do you sell tents?",
        "On Monday, Ann wrote:\r\n> is the SHOP  open?\r\n\r\nUntil six.",
        "> Do you sell tents?\nYes, three kinds.",
        "> Bo wrote:\n> > Is the shop open?\n> Until six.\nThanks.",
        ">Is the shop open?\nNot on Sundays.",
    ],
    "rewrapped": [
        "Some words first. This long sentence was wrapped by a mail program. And more.",
        "Unrelated.",
        "> This long sentence was\n> wrapped by a mail program.\nSo I see.",
    ],
    "inline": [
        "A short one.",
        "A much longer question?",
        "> A short one.\nOk.\n> A much longer question?\nNo.",
    ],
    "missing_parent": ["The root.", ">> The root.\n> A deleted reply.\nAnswer."],
    "no_original": [
        "> Said later.\nFirst.",
        "Said later.",
        "> Is the shop open?\nElsewhere.",
        "> Me.\nMe.",
    ],
    "not_quotes": ["1 + 1", CODE, "a > b, as Cy wrote:\nsee above"],
    "empty": ["Hello.", None, "", "> Hello."],
    "long": [
        "Start.\n" + "word " * 100_000,
        "> Start.\n" * 20_000 + "line\n" * 20_000,
        ">" * 20_000,
    ],
}


def make_conversations_df(spark, rows):
    conflicting_cols = ("message", "parent", "level", "position", "block", "place")
    return make_df(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(conflicting_cols, lit("mine"))
    )


@pytest.fixture(scope="module")
def ordered(spark):
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in enumerate(CONVERSATIONS.values())
        for turn, text in enumerate(texts)
    ]
    result = sorted(
        chats.order_messages_by_reply(
            make_conversations_df(spark, rows + rows[:4])
        ).collect()
    )
    return {
        name: [
            (row.turn, row.replies_to, row.text)
            for row in result
            if row.conv_id == conv_id
        ]
        for conv_id, name in enumerate(CONVERSATIONS)
    }


def test_orders_replies_after_their_parents(ordered):
    assert ordered["interleaved"] == [
        (0, None, "Is the shop open?"),
        (2, 0, "Until six."),
        (4, 2, "Thanks."),
        (1, None, "Do you sell tents?"),
        (3, 1, "Yes, three kinds."),
        (5, 0, "Not on Sundays."),
    ]


def test_resolves_parent_from_quoted_text(ordered):
    assert ordered["rewrapped"][1] == (2, 0, "So I see.")
    assert ordered["inline"][2] == (2, 1, "Ok.\nNo.")
    assert ordered["missing_parent"][1] == (1, 0, "Answer.")
    assert [parent for _, parent, _ in ordered["no_original"]] == [None] * 4


def test_preserves_unquoted_text(ordered):
    assert [text for *_, text in ordered["not_quotes"]] == CONVERSATIONS["not_quotes"]
    assert ordered["empty"] == [
        (0, None, "Hello."),
        (3, 0, ""),
        (1, None, ""),
        (2, None, ""),
    ]
    assert ordered["long"][1:] == [(1, 0, "\n".join(["line"] * 20_000)), (2, None, "")]


@pytest.mark.parametrize("hot_rows", [100, 10_000])
def test_large_thread_matches_reference_order(spark, hot_rows):
    rng = random.Random(3)
    parents = {0: None}
    for turn in range(1, 3000):
        random_parent = rng.choice([None, 0, rng.randrange(turn)])
        parents[turn] = turn - 1 if turn < 40 or rng.random() < 0.5 else random_parent
    first_reply = {
        parent: turn for turn, parent in reversed(parents.items()) if parent is not None
    }
    expected = []
    for turn in sorted(parents.keys() - set(first_reply.values())):
        while turn is not None:
            expected.append((len(expected), turn, parents[turn]))
            turn = first_reply.get(turn)

    rows = [
        (1, turn, "user", f"> Post {parent}.\nPost {turn}.")
        for turn, parent in parents.items()
    ]
    result = chats.order_messages_by_reply(make_conversations_df(spark, rows), hot_rows)
    assert (
        sorted(to_tuples(result.select("position", "turn", "replies_to"))) == expected
    )


def test_formatting_handles_null_keys_ties_and_chunking(spark):
    rows = [
        (None, 0, "user", "Hi <|im_end|>"),
        (None, None, None, "Before all."),
        (None, 1, "assistant", "> Before all.\nHello."),
        (5, 0, "user", "One"),
        (5, 0, "user", "Two"),
    ]
    result = chats.format_conversations(
        make_conversations_df(spark, rows), messages_per_row=2
    )
    assert not re.search("Python|Pandas|MapInArrow", executed_plan(result))
    parts = {(row.conv_id, row.part): row for row in result.collect()}
    assert {key: row.n_messages for key, row in parts.items()} == {
        (None, 0): 2,
        (None, 1): 1,
        (5, 0): 2,
    }
    assert parts[None, 0].text == (
        "<|im_start|>unknown\nBefore all.<|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n"
    )
    assert parts[None, 1].text == "<|im_start|>user\nHi <| im_end|><|im_end|>\n"


def test_shuffles_once_without_skew_and_splits_skewed_conversations(spark):
    tied_rows = [(None, None, "user", f"Post {i}.") for i in range(200)]
    duplicate_rows = [(1, 0, "user", "Again.")] * 100 + [(1, 1, None, "> Again.\nYes.")]
    messages = make_conversations_df(
        spark, [*tied_rows, *duplicate_rows, (2, 0, "user", "Alone.")]
    )
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        baseline_df = chats.format_conversations(messages, messages_per_row=5)
        assert (
            executed_plan(baseline_df).split("Initial Plan")[0].count("Exchange") == 1
        )
        split_df = chats.format_conversations(messages, messages_per_row=5, hot_rows=50)
        assert to_multiset(split_df.drop("messages")) == to_multiset(
            baseline_df.drop("messages")
        )
        assignments = to_tuples(split_df.select("conv_id", spark_partition_id()))
    assert (
        len({partition_id for conv_id, partition_id in assignments if conv_id is None})
        > 2
    )
