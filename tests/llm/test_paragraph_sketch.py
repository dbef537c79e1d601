"""Test that sketch peeling recovers exactly the paragraphs that differ between two versions."""

import random

import pytest

from ledgerlift.llm import paragraph_sketch as sketches
from tests.llm.corpus import EDGE_CASE_ROWS


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def extract_paragraphs(text):
    return {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}


def compared(spark, pairs, width=sketches.DEFAULT_WIDTH):
    # These column names deliberately collide with variable names in the sketch expressions.
    df = spark.createDataFrame(pairs, "line string, digests string").selectExpr(
        "*", "1 AS width"
    )
    df = df.withColumns(
        {
            "pair": sketches.build_sketch("line", width),
            "c": sketches.build_sketch("digests", width),
        }
    ).withColumns(
        {
            "found": sketches.difference("pair", "c"),
            "old": sketches.fingerprint("pair"),
            "stored": sketches.fingerprint("c"),
        }
    )
    return df.withColumns(
        {
            "from_stored": sketches.fingerprint_difference("old", "stored"),
            "removed": sketches.find_paragraphs_by_digest("line", "found.removed"),
            "added": sketches.find_paragraphs_by_digest("digests", "found.added"),
        }
    ).drop("pair", "c")


@pytest.mark.parametrize("width", [1, sketches.DEFAULT_WIDTH])
def test_sketch_difference_matches_paragraph_set_difference(spark, width):
    rng = random.Random(width)
    texts = [text for _, text in EDGE_CASE_ROWS]
    texts += [
        make_paragraphs(rng.choices(range(150), k=rng.randrange(200)))
        for _ in range(60)
    ]
    result = compared(spark, list(zip(texts, texts[1:])), width)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    for row in result.collect():
        old = extract_paragraphs(row.line)
        new = extract_paragraphs(row.digests)
        assert (set(row.removed), set(row.added)) == (old - new, new - old)
        assert row.found.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old == row.stored) == (old == new)
        if row.found.width == width:
            assert tuple(map(sorted, row.from_stored)) == row.found[:2]
        else:
            assert row.from_stored is None


def test_sketch_width_scales_with_diff_size_not_text_length(spark):
    long_text = make_paragraphs(range(5000))
    pairs = [
        (long_text, make_paragraphs(range(3, 5002))),
        (long_text, make_paragraphs(range(4500))),
    ]
    small_diff, large_diff = compared(spark, pairs).collect()
    assert (len(small_diff.removed), len(small_diff.added), small_diff.found.width) == (
        3,
        2,
        sketches.DEFAULT_WIDTH,
    )
    assert (
        len(large_diff.removed) == 500
        and large_diff.found.width > sketches.DEFAULT_WIDTH
    )
    assert len(small_diff.old) < 40 * 3 * sketches.DEFAULT_WIDTH


def test_empty_input_returns_no_rows(spark):
    assert compared(spark, []).isEmpty()
