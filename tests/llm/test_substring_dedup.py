"""Tests for content-defined chunking and substring deduplication."""

import random

import numpy as np

from ledgerlift.llm import queries
from ledgerlift.llm.substring_dedup import Chunker, gear_hashes, deduplicate_passages
from tests.compare import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    read_table_rows,
)

CHUNKER = Chunker()


def test_hashes_and_boundaries_match_naive_implementation():
    text = generate_text(1, 300) + " 😀 माल"
    rolling_hash, expected = 0, []
    for character in text:
        rolling_hash = (2 * rolling_hash + int(gear_hashes(character)[0])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(text).tolist() == expected

    boundaries = {0, len(text)}
    for start in range(len(text) - 63):
        min_hash = min(expected[start : start + 64])
        boundaries |= {
            pos + 1 for pos in range(start, start + 64) if expected[pos] == min_hash
        }
    assert CHUNKER.cuts(text).tolist() == sorted(boundaries)
    assert np.diff(sorted(boundaries)).max() <= CHUNKER.max_chunk


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2, 2000)
    before = set(CHUNKER.chunks(text)[0])
    after = set(CHUNKER.chunks(text[:500] + "inserted" + text[500:])[0])
    assert len(before) > 300 and len(before - after) <= 10


def test_detects_all_duplicates_at_guaranteed_match_length():
    rng = random.Random(3)
    for seed in range(300):
        passage = generate_text(seed, 80)[: CHUNKER.certain_length]
        text_a, text_b = (
            generate_text(rng.random(), rng.randrange(30)) + passage + pad * 18
            for pad in "ab"
        )
        assert CHUNKER.repeats(text_b, CHUNKER.chunks(text_a)[0])


def test_keeps_first_occurrence_and_unique_text(spark):
    passage = generate_text(1, 55)
    rows = [
        (n, f"{generate_text(n, 50)} {n} {passage} {n} {generate_text(n + 0.5, 50)}")
        for n in range(10, 400)
    ]
    rows += [
        (500, generate_text(500, 500)),
        (501, generate_text(501, 90)),
        (502, generate_text(501, 90)),
    ]
    rows += [(503, f"{generate_text(503, 100)}\n" * 3), (504, "a" * 5000)]
    result = {
        row.doc_id: row
        for row in deduplicate_passages(make_docs_df(spark, rows)).collect()
    }
    texts = dict(rows)
    assert [n for n in sorted(result) if result[n].text == texts[n]] == [10, 500, 501]
    assert result[502].text == "" and len(result[504].text) < 200
    assert result[503].text.startswith(generate_text(503, 100))
    assert result[503].removed_chars > 0.55 * len(texts[503])
    for n in range(11, 400):
        assert (
            generate_text(n, 50) in result[n].text
            and generate_text(n + 0.5, 50) in result[n].text
        )
        assert result[n].removed_chars > len(passage) / 2
        assert set(result[n].text.split()) <= set(texts[n].split())


def test_removed_spans_occur_earlier_in_corpus(spark, sample_dir):
    result = {
        row.doc_id: row
        for row in queries.repeated_passages(spark, sample_dir).collect()
    }
    seen_text = ""
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        spans = result[doc_id].removed_spans
        assert sum(end - start for start, end in spans) == len(text) - len(
            result[doc_id].text
        )
        assert all(
            text[start : start + 30] in seen_text + text[:start] for start, _ in spans
        )
        seen_text += text
    assert any(row.removed_chars for row in result.values())


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = deduplicate_passages(make_docs_df(spark, EDGE_CASE_ROWS, True))
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        make_docs_df(spark, EDGE_CASE_ROWS)
    )
    assert deduplicate_passages(make_docs_df(spark, [])).isEmpty()
