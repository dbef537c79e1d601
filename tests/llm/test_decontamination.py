"""Test benchmark overlap detection against a brute-force n-gram scan."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerlift.llm import queries
from ledgerlift.llm.decontamination import (
    BenchmarkScanner,
    drop_contaminated,
    find_contamination,
)
from tests.compare import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    read_table_rows,
)

BENCHMARK_ITEMS = [
    (10, generate_text(2, 40)),
    (9, generate_text(3, 20)),
    (9, "ONE!"),
    (None, "माल"),
    (4, None),
    (5, "?!"),
]


def words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def make_brute_force_scanner(items, window=13):
    ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        tokens = words(item_text)
        for start in range(max(len(tokens) - window, 0) + 1) if tokens else ():
            ids_by_ngram[tokens[start : start + window]].add(item_id)

    def scan(text):
        tokens = words(text)
        positions = set()
        item_ids = set()
        for size in set(map(len, ids_by_ngram)):
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in ids_by_ngram:
                    positions |= set(range(start, start + size))
                    item_ids |= ids_by_ngram[tokens[start : start + size]]
        return len(tokens), positions, item_ids

    return scan


def compute_expected_rows(rows, items):
    scan = make_brute_force_scanner(items)
    for doc_id, text in rows:
        n_words, positions, item_ids = scan(text)
        sorted_ids = tuple(sorted(map(str, item_ids - {None})))
        yield doc_id, n_words, len(positions), sorted_ids, bool(positions) and 20 * len(
            positions
        ) >= n_words


@pytest.mark.parametrize("window", [1, 2, 4, 5, 13])
def test_anchor_scan_matches_brute_force(window):
    rng = random.Random(window)

    def random_text(word_limit):
        return " ".join(
            rng.choices(["a", "ab", "B"], [8, 1, 1], k=rng.randrange(word_limit))
        )

    for _ in range(150):
        items = [(str(n), random_text(30)) for n in range(3)]
        document = random_text(60)
        n_words, spans, item_ids = BenchmarkScanner(items, window).scan(document)
        positions = {position for span in spans for position in range(*span)}
        assert (n_words, positions, item_ids) == make_brute_force_scanner(
            items, window
        )(document)


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 200])
def test_edge_case_rows_with_single_or_multiple_automata(spark, automaton_bytes):
    rows = EDGE_CASE_ROWS + [
        (20, "😀 «x» -- One; " + "y " * 17),
        (21, "one " + "y " * 20),
    ]
    rows.append((22, f"{generate_text(3, 20)} {generate_text(2, 40).upper()}"))
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    docs = make_docs_df(spark, rows, True)
    overlap_df = find_contamination(docs, benchmark, automaton_bytes=automaton_bytes)
    assert to_multiset(overlap_df.drop("spans")) == Counter(
        compute_expected_rows(rows, BENCHMARK_ITEMS)
    )
    assert overlap_df.filter("doc_id = 20").head()[-2:] == ([(9, 12)], True)

    clean_df = drop_contaminated(docs, benchmark, automaton_bytes=automaton_bytes)
    expected_rows = [
        row
        for row, overlap in zip(rows, compute_expected_rows(rows, BENCHMARK_ITEMS))
        if not overlap[-1]
    ]
    assert clean_df.columns == docs.columns and to_multiset(clean_df) == to_multiset(
        make_docs_df(spark, expected_rows, True)
    )


def test_empty_corpus_or_benchmark(spark):
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    assert find_contamination(make_docs_df(spark, []), benchmark).isEmpty()
    assert drop_contaminated(
        make_docs_df(spark, EDGE_CASE_ROWS), benchmark.limit(0)
    ).count() == len(EDGE_CASE_ROWS)


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected_rows = list(
        compute_expected_rows(
            rows, read_table_rows(sample_dir, "benchmark", "item_id", "text")
        )
    )
    assert any(row[-1] for row in expected_rows)
    assert to_multiset(
        queries.benchmark_overlap(spark, sample_dir).drop("spans")
    ) == Counter(
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in expected_rows
    )
