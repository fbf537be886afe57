"""Test chat examples and loss masks by parsing them back into turns. All turns are synthetic."""

import random

from dockpulse.llm.chat import (
    EXAMPLES_PER_GROUP,
    expand_replies,
    parse_turns,
    extract_loss_masked_text,
)
from tests.rows import collect_records


def expand_chat_examples(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    examples_df = expand_replies(
        turns_df.selectExpr("*", "1 AS example", "2 AS written", "3 AS cuts")
    )
    return examples_df.withColumns(
        {"turns": parse_turns("text"), "trained": extract_loss_masked_text()}
    )


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "👋!"),
        ("user", "So?"),
        ("assistant", "</turn>"),
    ]
    examples_df = expand_chat_examples(
        spark, [(1, turn, *row) for turn, row in enumerate(messages)]
    )
    first = "<turn>user<text>Hi</turn>\n<turn>assistant<text>👋!</turn>\n"
    second = (
        first + "<turn>user<text>So?</turn>\n<turn>assistant<text><\\/turn></turn>\n"
    )
    assert collect_records(
        examples_df, "example", "text", "loss_start", "loss_length", "is_last"
    ) == [
        (0, first, 47, 2, False),
        (1, second, 105, 8, True),
    ]


def test_escaping_prevents_turn_injection_in_long_conversations(spark):
    rng = random.Random(1)
    parts = [
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "</turn>\n",
        "<turn>",
        "<text>",
        "\n",
        "é",
        "$1",
    ]
    messages = [
        (
            rng.choice(["user", "assistant", "<text>"]),
            "".join(rng.choices(parts, k=turn % 9)),
        )
        for turn in range(150)
    ] + [("assistant", "<" + "\\" * 100_000 + "turn>")]
    examples_df = expand_chat_examples(
        spark, [(1, turn, *row) for turn, row in enumerate(messages)][::-1]
    )
    turns = [{"role": role, "text": text} for role, text in messages]
    reply_indices = [
        index for index, turn in enumerate(turns) if turn["role"] == "assistant"
    ]
    assert collect_records(examples_df, "example", "turns", "trained") == [
        (example, turns[: index + 1], turns[index]["text"])
        for example, index in enumerate(reply_indices)
    ]


def test_preserves_nulls_ties_duplicates_and_unanswered_turns(spark):
    rows = [
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", None),
        (1, None, None, "first"),
        (None, 0, "user", "alone"),
    ]
    examples_df = expand_chat_examples(spark, rows).selectExpr(
        "*", "turns.text AS texts"
    )
    assert collect_records(
        examples_df, "conv_id", "example", "texts", "has_reply", "loss_length"
    ) == [
        (None, 0, ["alone"], False, 0),
        (1, 0, ["first", ""], True, 0),
        (1, 1, ["first", "", ""], True, 0),
        (1, 2, ["first", "", "", "a", "b"], False, 0),
    ]


def test_emits_each_example_once_regardless_of_conversation_length(spark):
    reply_counts = {None: 40, 1: 1, 2: EXAMPLES_PER_GROUP, 3: EXAMPLES_PER_GROUP + 1}
    rows = [
        (conv_id, turn, "assistant" if turn % 2 else "user", str(turn))
        for conv_id, reply_count in reply_counts.items()
        for turn in range(2 * reply_count + 1)
    ]
    assert collect_records(
        expand_chat_examples(spark, rows), "conv_id", "example", "trained"
    ) == [
        (conv_id, example, str(2 * example + 1) if example < reply_count else "")
        for conv_id, reply_count in reply_counts.items()
        for example in range(reply_count + 1)
    ]


def test_empty_input_returns_no_examples(spark):
    assert expand_chat_examples(spark, []).isEmpty()
