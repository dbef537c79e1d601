"""Tests for PII detection and masking. Every address, number and token here is synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from ledgerlift.llm import pii, queries
from ledgerlift.llm.pii_rules import STRICT_KINDS, find_strict_matches
from ledgerlift.llm.tagger import STRIDE, Tagger, decode_tags
from tests.compare import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    read_table_rows,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        luhn_sum = sum(
            sum(map(int, str(digit * (1 + n % 2)))) for n, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def make_text_with_span(seed, prefix=None):
    """Return a text and the label of its single PII span, in a format that no regex matches."""
    rng = random.Random(seed)
    kind, value = rng.choice(
        [
            ("member", f"MB-{rng.randrange(10**7):07d}"),
            ("phone", f"(0{rng.randrange(10, 99)}) 555-01{rng.randrange(10, 99)}"),
        ]
    )
    prefix = (
        prefix
        or f"{generate_text(seed, 12)} {rng.randrange(2000)} {generate_text(seed + 0.5, 3)} "
    )
    text = f"{prefix}{value} {generate_text(seed + 0.25, 12)}"
    return text, [(kind, len(prefix), len(prefix) + len(value))]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [make_text_with_span(seed) for seed in range(300)]
    rows += [(None, None), ("short", [("member", 2, 99), None, (None, 0, 1)])]
    labelled_df = spark.createDataFrame(
        rows, f"text string, marked {pii.LABELS_SCHEMA}"
    )
    return pii.train_tagger(labelled_df, labels="marked")


def test_strict_rules_match_reference_patterns():
    rng, seen_kinds = random.Random(1), set()
    fragments = [
        *"@.-_+ (a1",
        "a.b",
        "0.",
        "255.",
        "256",
        "4111 1111 1111 1111",
        "+1 555",
        "٣",
        "é",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert find_strict_matches(text) == find_reference_spans(text), text
        seen_kinds |= {kind for kind, *_ in find_strict_matches(text)}
    assert seen_kinds == set(STRICT_KINDS)
    assert find_strict_matches("a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = Tagger.untrained(["a", "b"], hidden=3)
    model.weights = {
        name: rng.normal(size=w.shape) for name, w in model.weights.items()
    }
    symbols = rng.integers(130, size=(7, 4))
    tags = rng.integers(5, size=(7, 4))
    for name in model.weights:
        initial_loss, gradients = model.gradients(symbols, tags)
        step = 1e-7 * rng.normal(size=gradients[name].shape)
        model.weights[name] += step
        loss_delta = model.gradients(symbols, tags)[0] - initial_loss
        assert loss_delta == pytest.approx((gradients[name] * step).sum(), rel=1e-3)


def test_decoding_finds_highest_scoring_path():
    rng = np.random.default_rng(2)
    paths = np.array(list(product(range(3), repeat=8)))
    padded = np.pad(paths, ((0, 0), (1, 1)))
    for _ in range(200):
        emissions = rng.normal([3, 0, 0], 3, (8, 3))
        transitions = rng.normal(size=(3, 3))
        transition_scores = transitions[padded[:, :-1], padded[:, 1:]]
        path_scores = emissions[np.arange(8), paths].sum(
            axis=1
        ) + transition_scores.sum(axis=1)
        positions, tags = decode_tags(
            emissions[:, :, None], np.ones(8, bool), transitions
        )
        assert (
            np.bincount(positions, tags, 8).tolist()
            == paths[path_scores.argmax()].tolist()
        )


def test_detects_exact_held_out_spans_including_across_windows(tagger):
    held_out = [make_text_with_span(seed) for seed in range(1000, 1200)]
    held_out += [
        make_text_with_span(n, generate_text(n, 200)[: STRIDE - n] + " ")
        for n in range(2, 14)
    ]
    predictions = list(tagger.find([text for text, _ in held_out]))
    is_correct = [
        spans == expected for spans, (_, expected) in zip(predictions, held_out)
    ]
    assert sum(is_correct) >= 0.97 * len(held_out) and all(is_correct[-12:])
    assert not any(
        tagger.find([generate_text(seed, 300) + " in 1999." for seed in range(50)])
    )


def test_masking_changes_only_pii_spans(spark, tagger):
    pii_text = "Tasvel ann@example.test lomi 192.0.2.7, 😀 kalo MB-0012345 renor."
    masked_text = "Tasvel [EMAIL] lomi [IP], 😀 kalo [MEMBER] renor."
    long_text = generate_text(5, 40_000)
    docs = make_docs_df(
        spark, [*EDGE_CASE_ROWS, (9, pii_text), (10, f"{long_text} {pii_text}")], True
    )
    expected = make_docs_df(
        spark,
        [*EDGE_CASE_ROWS, (9, masked_text), (10, f"{long_text} {masked_text}")],
        True,
    )
    assert to_multiset(pii.mask_pii(docs, tagger)) == to_multiset(expected)
    span_counts = pii.detect_pii(docs, tagger).selectExpr("size(spans)")
    assert to_multiset(span_counts) == {(0,): len(EDGE_CASE_ROWS), (3,): 2}


def test_strict_rules_apply_without_training_data(spark):
    untrained_tagger = pii.train_tagger(make_docs_df(spark, []))
    assert pii.detect_pii(make_docs_df(spark, []), untrained_tagger).isEmpty()
    result = pii.detect_pii(
        make_docs_df(spark, [(1, "at 192.0.2.7")]), untrained_tagger
    )
    assert result.head().spans == [("ip", 3, 12, True)]


def test_sample_corpus_matches_reference_and_tagger_adds_spans(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    rows = queries.personal_data(spark, sample_dir).collect()
    tagger_matches = []
    for row in rows:
        reference_spans = find_reference_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in reference_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in reference_spans) for kind in STRICT_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
        for span in set(row.spans.split(",")) - {"", *span_strings}:
            tagger_matches.append(
                texts[row.doc_id][slice(*map(int, span.split(":")[1:]))]
            )
    assert (
        len(rows) == len(texts)
        and tagger_matches
        and all(re.search("[0-9]", value) for value in tagger_matches)
    )
