"""Tests for tokenization, sequence packing and the Parquet token store."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlift.llm import packing, queries, tokens
from ledgerlift.llm.bin_plan import best_fit_decreasing, fix_dominant_sets, plan_bins
from ledgerlift.llm.token_store import StorageLayout, TokenStore
from ledgerlift.llm.tokens import Vocabulary
from ledgerlift.session import settings as spark_settings
from tests.compare import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    read_table_rows,
)

load_tokenizer = cache(Tokenizer.from_file)


@cache
def ids_of(text, vocabulary=None):
    vocabulary = vocabulary or queries.load_vocabulary()
    encoding = load_tokenizer(vocabulary.path).encode(
        text or "", add_special_tokens=False
    )
    return [*encoding.ids, vocabulary.end_id]


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def get_bin_contents(plan):
    return sorted(
        sorted(Counter(dict(bins.content)).elements())
        for bins in plan
        for _ in range(bins.count)
    )


def optimal_bin_count(items, capacity):
    states = {()}
    for item in items:
        states = {
            tuple(sorted((*loads[:i], sum(loads[i : i + 1]) + item, *loads[i + 1 :])))
            for loads in states
            for i in range(len(loads) + 1)
            if sum(loads[i : i + 1]) + item <= capacity
        }
    return min(map(len, states))


TEXT_FRAGMENTS = st.sampled_from(
    [*" \t\n\x0b\x1c\x85\xa0'.aAsé7Σ́̌😀", "'ll", "<|endoftext|>"]
)
TEXT_FRAGMENTS |= st.sampled_from(["J", "Word", "!,", "'S", "<|ENDOFTEXT|>"])


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS).map("".join) | st.text(), min_size=1, max_size=4)
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert queries.load_vocabulary().encode(pa.array(texts)).to_pylist() == list(
        map(ids_of, texts)
    )


def test_latin_character_pairs_match_reference_tokenizer():
    characters = list(map(chr, range(0x40, 0x100)))
    texts = [" ".join(first + second for second in characters) for first in characters]
    assert queries.load_vocabulary().encode(pa.array(texts)).to_pylist() == list(
        map(ids_of, texts)
    )


def test_encoding_handles_full_word_cache_and_whitespace_sensitive_tokenizer(
    monkeypatch,
):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    texts = [generate_text(1, 400), "two  spaces\n\n", ""]
    for vocabulary in (
        queries.load_vocabulary(),
        Vocabulary.named("byte_bpe_50k.json", 50256),
    ):
        for _ in range(2):
            encoded = vocabulary.encode(pa.array(texts)).to_pylist()
            assert encoded == [ids_of(text, vocabulary) for text in texts]


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, set_sizes = random.Random(1), set()
    for _ in range(400):
        items = [rng.randint(3, 22) for _ in range(rng.randint(1, 8))]
        histogram = np.bincount(items, minlength=31)
        fixed_bins = get_bin_contents(fix_dominant_sets(histogram))
        remaining = np.repeat(np.arange(31), histogram).tolist()
        assert sorted(chain(*fixed_bins, remaining)) == sorted(items) and all(
            sum(b) <= 30 for b in fixed_bins
        )
        assert len(fixed_bins) + optimal_bin_count(remaining, 30) == optimal_bin_count(
            items, 30
        )
        set_sizes |= set(map(len, fixed_bins))
    assert set_sizes == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(100):
        items = rng.choices([rng.randint(1, 40) for _ in range(6)], k=60)
        loads = []
        for item in sorted(items, reverse=True):
            best_load = max((load for load in loads if load + item <= 40), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + item)
        packed = get_bin_contents(best_fit_decreasing(np.bincount(items, minlength=41)))
        assert sorted(map(sum, packed)) == sorted(loads)
        assert sorted(chain(*packed)) == sorted(items)


def test_bin_plan_is_compact_and_near_optimal_for_billions_of_pieces():
    histogram = {size: 10**11 // (size + 300) for size in range(1, 4097)}
    plan = plan_bins(histogram, 4096)
    total = sum(size * count for size, count in histogram.items())
    assert (
        sum(b.count * size * per_bin for b in plan for size, per_bin in b.content)
        == total
    )
    assert (
        len(plan) < 4 * 4096 and sum(bins.count for bins in plan) < 1.001 * total / 4096
    )


def assert_packed(pieces, rows, capacity):
    expected = Counter(
        (doc_id, start // capacity, start, len(token_ids), crc(token_ids))
        for doc_id, text in rows
        for start in range(0, len(ids_of(text)), capacity)
        for token_ids in [ids_of(text)[start : start + capacity]]
    )
    assert Counter(piece[:5] for piece in pieces) == expected
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def test_packs_and_assembles_edge_case_rows_without_token_loss(spark):
    pieces_df = packing.pack_documents(
        make_docs_df(spark, EDGE_CASE_ROWS, True), queries.load_vocabulary(), 100
    )
    rows = pieces_df.collect()
    assert_packed(rows, EDGE_CASE_ROWS, 100)
    ids = dict(
        packing.assemble_sequences(pieces_df)
        .select("sequence_id", "token_ids")
        .collect()
    )
    assert all(
        ids[r.sequence_id][r.offset : r.offset + r.length] == r.token_ids for r in rows
    )


def test_corpus_sequence_count_is_near_lower_bound(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    num_sequences = assert_packed(
        pieces, read_table_rows(sample_dir, "documents", "doc_id", "text"), 4096
    )
    assert num_sequences <= sum(piece.length for piece in pieces) // 4096 + 2


def test_empty_input_produces_no_pieces_and_empty_store(spark, tmp_path):
    docs_df = make_docs_df(spark, [])
    assert packing.pack_documents(docs_df, queries.load_vocabulary()).isEmpty()
    assert (
        TokenStore.write(docs_df, str(tmp_path), queries.load_vocabulary())
        .verify()
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_store_round_trips_with_configured_layout(
    spark, tmp_path, encoding, stored_as
):
    rows = EDGE_CASE_ROWS + [
        (100 + seed, generate_text(seed, 300)) for seed in range(90)
    ]
    layout = StorageLayout(encoding, row_group_bytes=20_000)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        docs_df = make_docs_df(spark, rows, True)
        store = TokenStore.write(
            docs_df, str(tmp_path), queries.load_vocabulary(), layout
        )

    files = [
        pq.ParquetFile(path) for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    stored_rows = [row for file in files for row in file.read().to_pylist()]
    doc_ids = [row["doc_id"] for row in stored_rows]
    assert len(files) > 1 and doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert Counter(
        (row["doc_id"], *row["token_ids"]) for row in stored_rows
    ) == Counter((doc_id, *ids_of(text)) for doc_id, text in rows)
    chunks = [
        f.metadata.row_group(n).column(4)
        for f in files
        for n in range(f.num_row_groups)
    ]
    assert len(chunks) > len(files) and any(
        stored_as in chunk.encodings for chunk in chunks
    )
    assert all(chunk.has_column_index and chunk.has_offset_index for chunk in chunks)

    token_lists = [row["token_ids"] for row in stored_rows]
    offsets = accumulate(map(len, token_lists), initial=0)
    assert to_multiset(store.verify()) == Counter(
        zip(doc_ids, offsets, map(len, token_lists), map(crc, token_lists))
    )
    range_rows = store.token_range(20_000, 45_000).orderBy("start").collect()
    assert (
        list(chain(*(row.token_ids for row in range_rows)))
        == list(chain(*token_lists))[20_000:45_000]
    )


def test_stored_tokens_reports_offsets_lengths_and_checksums(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    )
    token_lists = list(map(ids_of, texts))
    expected = zip(
        doc_ids,
        accumulate(map(len, token_lists), initial=0),
        map(len, token_lists),
        map(crc, token_lists),
    )
    assert to_multiset(queries.stored_tokens(spark, sample_dir)) == Counter(expected)
