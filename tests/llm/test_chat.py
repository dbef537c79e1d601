"""Tests for prefix-target training examples. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from ledgerlift.llm import chat
from ledgerlift.storage import stage
from tests.compare import to_multiset

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<",
    "|",
    ">",
    "\\",
    "[",
    "s>",
    "</s>",
    "[INST]",
    "/INST]",
    "$1",
    "\n",
    "😀",
    chat.END,
]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_adversarial_text(rng):
    return "".join(
        rng.choices([*FRAGMENTS, chat.START, chat.MESSAGE], k=rng.randrange(8))
    )


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = zip(["user", "assistant"] * 3, ["Hi", "a </s>", "😀", "b", "?"])
    turns = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(messages)][::-1], SCHEMA
    )
    first, second = chat.build_prefix_examples(turns).orderBy("n_turns").collect()
    assert first.text == (
        "<|start|>user<|message|>Hi<|end|><|start|>assistant<|message|>a <\\/s><|end|>"
    )
    assert second.text.startswith(first.text) and (first.n_turns, second.n_turns) == (
        2,
        4,
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "a <\\/s>",
        "b",
    ]


def test_escaping_removes_control_tokens_and_is_reversible(spark):
    rng = random.Random(1)
    texts = spark.createDataFrame(
        [(make_adversarial_text(rng),) for _ in range(3000)], "text string"
    )
    escaped_col = chat.escape(col("text"))
    for text, escaped, restored in texts.select(
        "text", escaped_col, chat.unescape(escaped_col)
    ).collect():
        assert restored == text
        assert not any(
            token in escaped for token in ("<|", "<s>", "</s>", "[INST]", "[/INST]")
        )


@pytest.mark.parametrize("turns_per_task", [3, 64])
def test_edge_case_conversations_round_trip(spark, turns_per_task):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([1, 1, None, rng.randrange(60)]),
            rng.choice([None, *range(9)]),
            rng.choice(
                ["user", "assistant", "assistant", None, make_adversarial_text(rng)]
            ),
            rng.choice([None, make_adversarial_text(rng), make_adversarial_text(rng)]),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long " * 100_000)]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    del conversations[None]
    expected = Counter()
    for conv_id, turns in conversations.items():
        messages = [turn[2:] for turn in sorted(turns)]
        target_text = "".join(text for role, text in messages if role == "assistant")
        digest = sha256_hex("".join(f"{role}\n{text}\n" for role, text in messages))
        expected[
            conv_id, len(messages), digest, len(target_text), sha256_hex(target_text)
        ] += 1

    turns = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS turns", "2 AS first"
    )
    examples = chat.build_prefix_examples(
        turns, keep_unanswered=True, turns_per_task=turns_per_task
    )
    result = chat.compute_round_trip_digests(examples)
    assert to_multiset(result.drop("formatted_chars", "n_examples")) == expected
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_round_trip_of_staged_examples_is_independent_of_partitioning(spark):
    turn_counts = {1: 2, 2: 3, 3: 4, 4: 11}
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], f"line {turn}")
        for conv_id, n_turns in turn_counts.items()
        for turn in range(n_turns)
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    examples = chat.build_prefix_examples(turns, keep_unanswered=True, turns_per_task=3)
    assert {row.conv_id for row in examples.filter("dealt").collect()} == {3, 4}
    assert to_multiset(
        chat.compute_round_trip_digests(stage(examples.repartition(5)))
    ) == to_multiset(chat.compute_round_trip_digests(examples))


def test_empty_input_returns_no_rows(spark):
    assert chat.compute_round_trip_digests(
        chat.build_prefix_examples(spark.createDataFrame([], SCHEMA))
    ).isEmpty()
