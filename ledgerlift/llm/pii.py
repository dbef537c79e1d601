"""Detect and mask PII with strict regex rules and a character-level BiLSTM-CRF.

Strict matches are always reported. The model adds cases those rules cannot express, such as
mistyped card numbers, national phone numbers and access tokens. It is trained on labelled spans;
if no manual labels are provided, loose rules generate weak labels from the corpus.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh32_intdigest

from ledgerlift.llm.batches import (
    as_list,
    map_text_column,
    map_slices,
    select_text,
    sanitized_text,
)
from ledgerlift.llm.pii_rules import STRICT_KINDS, loose_findings, find_strict_matches
from ledgerlift.llm.spans import merge_spans, replace_spans
from ledgerlift.llm.tagger import Finding, Tagger
from ledgerlift.operators.frames import count_by
from ledgerlift.storage import stage

LABELS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
MIN_SPAN_LENGTH = 7

_CONTEXT_CHARS = 40
_MAX_EXCERPT_LENGTH = 512
_NON_PROSE_PATTERN = re.compile(r"[0-9@=#|*/]")


def _extract_excerpts(
    text: str, labels: Iterable[tuple]
) -> Iterator[tuple[str, str, list[Finding]]]:
    """Yield short training excerpts as (group, text, spans) tuples.

    One excerpt is taken around each span, one at a pseudo-random offset, and one around the next
    digit or symbol from that offset, as a hard negative that only resembles PII. The last two are
    skipped if they overlap a span.
    """
    valid_spans = {
        span
        for span in labels
        if None not in span and 0 <= span[1] < span[2] <= len(text)
    }
    spans = sorted(valid_spans, key=lambda span: (span[1:], span[0]))
    starts = [start for _, start, _ in spans]
    sample_offset = xxh32_intdigest(text[:256].encode()) % max(len(text), 1)
    anchors = [(f"span {kind}", start, end) for kind, start, end in spans]
    anchors.append(("plain", sample_offset, sample_offset))
    if non_prose_match := _NON_PROSE_PATTERN.search(text, sample_offset):
        anchors.append(("odd", *non_prose_match.span()))
    for group, start, end in anchors:
        low = max(start - _CONTEXT_CHARS, 0)
        high = min(end + _CONTEXT_CHARS, low + _MAX_EXCERPT_LENGTH, len(text))
        candidates = spans[
            max(bisect_left(starts, low) - 1, 0) : bisect_left(starts, high)
        ]
        excerpt_spans = [
            (k, max(s, low) - low, min(e, high) - low)
            for k, s, e in candidates
            if e > low
        ]
        if group.startswith("span") or not excerpt_spans:
            yield group, text[low:high], excerpt_spans


def _sample_excerpts(excerpts: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` excerpts with the lowest hashes from each group.

    A hash threshold derived from each group's count pre-filters the rows, so only about twice the
    sample size is shuffled for ranking.
    """
    normalized_hash = (xxhash64("text", "spans") / 2.0**64) + 0.5
    fraction = lit(1)
    for group, count in count_by(excerpts, "group").items():
        fraction = when(col("group") == group, (2 * size + 50) / count).otherwise(
            fraction
        )
    rank = row_number().over(Window.partitionBy("group").orderBy(normalized_hash))
    return (
        excerpts.filter(normalized_hash <= fraction)
        .withColumn("rank", rank)
        .filter(col("rank") <= size)
    )


def train_tagger(
    docs: DataFrame,
    labels: str | None = None,
    excerpts_per_kind: int = 500,
    hidden_size: int = 12,
    steps: int = 300,
) -> Tagger:
    """Train a tagger on the (kind, start, end) spans in the column named by ``labels``.

    If ``labels`` is None, the loose rules in ``pii_rules`` generate weak labels.

    The training set is bounded: up to ``excerpts_per_kind`` distinct excerpts of at most 512
    characters are hash-sampled from all rows for each span kind and each of the two negative
    groups. Null and invalid spans are ignored. With no valid spans, the tagger detects nothing.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts = as_list(batch["text"])
        if labels is None:
            spans = map(loose_findings, texts)
        else:
            spans = (
                [tuple(s.values()) for s in row or ()]
                for row in batch["spans"].to_pylist()
            )
        records = list(chain.from_iterable(map(_extract_excerpts, texts, spans)))
        return dict(
            zip(("group", "text", "spans"), zip(*records) if records else ([], [], []))
        )

    label_spans = lit(None)
    if labels is not None:
        label_spans = transform(
            labels, lambda span: struct(span.kind, span.start, span.end)
        )
    inputs = docs.select(
        sanitized_text().alias("text"), label_spans.cast(LABELS_SCHEMA).alias("spans")
    )
    excerpts = map_slices(
        inputs, extract_batch, f"group string, text string, spans {LABELS_SCHEMA}"
    ).distinct()
    examples = sorted(
        _sample_excerpts(stage(excerpts), excerpts_per_kind)
        .select("text", "spans")
        .collect()
    )

    tagger = Tagger.untrained(
        sorted({span.kind for row in examples for span in row.spans}), hidden_size
    )
    if tagger.kinds:
        tagger.fit(examples, steps)
    return tagger


def _detect_spans(
    texts: list[str], tagger: Tagger
) -> Iterator[list[tuple[str, int, int, bool]]]:
    """Yield each text's strict matches, plus the predicted spans they do not fully cover."""
    kind_order = {
        kind: i for i, kind in enumerate(dict.fromkeys(STRICT_KINDS + tagger.kinds))
    }
    for text, predictions in zip(texts, tagger.find(texts)):
        findings = [(*finding, True) for finding in find_strict_matches(text)]
        covered = [(0, 0), *merge_spans(finding[1:3] for finding in findings)]
        for kind, start, end in predictions:
            covered_until = covered[bisect_right(covered, (start, len(text))) - 1][1]
            if end - start >= MIN_SPAN_LENGTH and end > covered_until:
                findings.append((kind, start, end, False))
        yield sorted(
            findings, key=lambda finding: (kind_order[finding[0]], *finding[1:])
        )


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``strict``).

    Spans use character offsets and are ordered by kind, then start. Predicted spans are dropped if
    shorter than ``MIN_SPAN_LENGTH`` or covered by strict matches. Null or empty text has no spans,
    long text is not truncated, and null IDs and duplicate rows are processed like any other row.
    """
    return map_slices(
        select_text(docs),
        lambda batch: {"spans": list(_detect_spans(as_list(batch["text"]), tagger))},
        "doc_id long, spans array<struct<kind: string, start: int, end: int, strict: boolean>>",
    )


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans share one placeholder. Null text stays null, and other columns are unchanged.
    """

    def mask_batch(texts: pa.Array) -> list[str]:
        originals = as_list(texts)
        return [
            replace_spans(
                text, ((*span, f"[{kind.upper()}]") for kind, *span, _ in spans)
            )
            for text, spans in zip(originals, _detect_spans(originals, tagger))
        ]

    masked = map_text_column(docs.sparkSession, mask_batch, "string")
    return docs.withColumn("text", when(col("text").isNotNull(), masked))
