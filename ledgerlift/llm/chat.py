"""Expand conversations into one training example per assistant turn, using only Spark built-ins.

Each example contains all preceding turns as context, followed by the reply. The loss span covers
only the reply text. A turn is formatted as ``<|start|>role<|message|>text<|end|>``.

Control tokens in a role or text are escaped by inserting a backslash after their first character,
even if backslashes are already there. Removing one backslash restores the original text exactly,
and text without control tokens is unchanged.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    length,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>"

# Matches the first character of this template's markers, <s>, </s>, [INST] and [/INST].
_CONTROL_TOKEN_PATTERN = r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST\]))"


def escape(text: Column) -> Column:
    """Escape the control tokens in ``text``."""
    return regexp_replace(text, _CONTROL_TOKEN_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Restore the control tokens escaped by ``escape``."""
    return regexp_replace(text, _CONTROL_TOKEN_PATTERN + r"\\", "$1")


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of unescaped (``role``, ``text``) structs."""

    def parse_turn(formatted: Column) -> Column:
        role = substring_index(substring_index(formatted, MESSAGE, 1), START, -1)
        content = substring_index(formatted, MESSAGE, -1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(array_remove(split(text, re.escape(END)), ""), parse_turn)


def loss_text() -> Column:
    """Return the unescaped text in the loss span of a ``build_prefix_examples`` row."""
    start = col("loss_start")
    end = col("loss_end")
    return unescape(substring("text", start + 1, end - start))


def build_prefix_examples(
    turns: DataFrame,
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_task: int = 64,
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of conv_id, turn, role and text.

    The output columns are ``conv_id``, ``n_turns`` (in the example), ``text``, ``loss_start`` and
    ``loss_end`` (character offsets, end exclusive), ``trainable``, ``complete`` (whether the
    example contains the whole conversation) and ``dealt`` (whether the conversation was
    repartitioned because it exceeds ``turns_per_task``).

    Args:
        turns: one row per conversation turn; extra columns are ignored.
        target_role: the role whose turns are training targets.
        keep_unanswered: also emit each conversation that does not end with a reply, in full and
            with an empty loss span, so that every turn appears in at least one example.
        turns_per_task: longer conversations are repartitioned in blocks of this many turns,
            because output size grows quadratically with conversation length.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped,
    and empty input produces no examples. The last example of a conversation is a single string,
    so one copy of the whole conversation must fit in a task's memory.
    """
    turn_number = col("turn")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turn_struct = struct(
        turn_number.isNull().alias("last"),
        turn_number,
        role.alias("role"),
        text.alias("text"),
    )

    def format_turn(turn: Column) -> Column:
        content = escape(turn["text"])
        formatted = concat(
            lit(START), escape(turn["role"]), lit(MESSAGE), content, lit(END)
        )
        return struct(
            formatted.alias("text"),
            when(turn["role"] == target_role, length(content)).alias("loss"),
        )

    conversations = (
        turns.filter(col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(
            transform(sort_array(collect_list(turn_struct)), format_turn).alias("turns")
        )
    )
    blocks = conversations.selectExpr(
        "conv_id",
        "turns",
        f"explode(sequence(1, size(turns), {turns_per_task})) AS first",
    ).selectExpr(
        "conv_id",
        "first",
        "size(turns) AS all_turns",
        f"slice(turns, 1, first + {turns_per_task - 1}) AS turns",
    )
    is_long = col("all_turns") > turns_per_task
    short_df = blocks.filter(~is_long).withColumn("dealt", lit(False))
    long_df = blocks.filter(is_long).withColumn("dealt", lit(True))
    balanced_df = short_df.union(long_df.repartition("conv_id", "first"))
    prefixes = balanced_df.selectExpr(
        "*", "explode(sequence(first, size(turns))) AS n_turns"
    ).selectExpr(
        "*", "turns[n_turns - 1].loss AS loss", "n_turns = all_turns AS complete"
    )
    should_emit = col("loss").isNotNull() | (col("complete") & lit(keep_unanswered))
    examples = prefixes.filter(should_emit).selectExpr(
        "*", "array_join(slice(turns.text, 1, n_turns), '') AS text"
    )
    return examples.selectExpr(
        "conv_id",
        "n_turns",
        "text",
        f"length(text) - {len(END)} - coalesce(loss, 0) AS loss_start",
        f"length(text) - {len(END)} AS loss_end",
        "loss IS NOT NULL AS trainable",
        "complete",
        "dealt",
    )


def compute_round_trip_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation digests of the turns and loss text in ``examples``.

    All values are parsed from the formatted text. Comparing them with the source verifies that
    examples built with ``keep_unanswered`` are lossless and train on each reply exactly once.
    """
    turns = when(col("complete"), parse_turns(col("text")))
    parsed_df = examples.select(
        "conv_id",
        "dealt",
        turns.alias("turns"),
        struct("n_turns", loss_text().alias("text")).alias("loss"),
        length("text").alias("chars"),
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    aggregations = (
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        array_join(sort_array(collect_list("loss"))["text"], "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    # Short conversations are still partitioned by conv_id; aggregated alone, they need no shuffle.
    short_df, long_df = (
        parsed_df.filter(predicate).groupBy("conv_id").agg(*aggregations)
        for predicate in ("NOT dealt", "dealt")
    )
    return short_df.union(long_df).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
