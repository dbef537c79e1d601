"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from ledgerlift.llm import queries, simhash
from tests.compare import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    read_table_rows,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = (2 * column.count("1") > len(hashes) for column in zip(*hashes))
    return sum(bit << (63 - position) for position, bit in enumerate(majority_bits))


def find_connected_components(values, max_distance=3):
    groups = []
    for value in set(values):
        adjacent = [
            g
            for g in groups
            if any(((value ^ v) % 2**64).bit_count() <= max_distance for v in g)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return {value: group for group in groups for value in group}


def compute_expected_rows(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = find_connected_components(bits for _, bits in fingerprints)

    def get_group_id(bits):
        member_ids = {
            doc_id for doc_id, other in fingerprints if other in components[bits]
        }
        return min(member_ids - {None}, default=None)

    return Counter(
        (doc_id, f"{bits:016x}", get_group_id(bits)) for doc_id, bits in fingerprints
    )


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(
        queries.simhash_groups(spark, sample_dir)
    ) == compute_expected_rows(rows)


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 24), (1, 1024)])
def test_components_match_reference_with_skewed_buckets_and_long_chains(
    spark, distance, bucket_size
):
    rng = random.Random(1)
    centre, chain_tip, values = (
        rng.getrandbits(64),
        rng.getrandbits(64),
        {0, 2**63, 2**64 - 1},
    )
    for _ in range(150):
        values.add(
            centre
            ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(6)))
        )
        chain_tip ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 3, 4]))
        )
        values |= {chain_tip, rng.getrandbits(64) & 0xEEEEEEEEEEEEEEEE}
    signed_rows = [(value - (value >> 63 << 64),) for value in values]
    roots = simhash.with_component_roots(
        spark.createDataFrame(signed_rows, "bits long"), distance, bucket_size
    )
    groups = find_connected_components((value for (value,) in signed_rows), distance)
    assert to_multiset(roots.select("bits", "root")) == {
        (v, min(group)): 1 for v, group in groups.items()
    }


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(9, 3000)
    rows = (
        EDGE_CASE_ROWS
        + [(n, f"{long_text} {n}") for n in range(50, 60)]
        + [(70, generate_text(1, 30))]
    )
    docs = make_docs_df(spark, rows, True)
    assert to_multiset(
        simhash.find_near_duplicate_groups(docs)
    ) == compute_expected_rows(rows)

    deduplicated_df = simhash.drop_near_duplicates(docs)
    expected_rows = {row for row in rows if row[0] in (1, -5, 6, 7, 8, 2**40, 50, 70)}
    assert deduplicated_df.columns == docs.columns and to_multiset(
        deduplicated_df
    ) == to_multiset(make_docs_df(spark, list(expected_rows), True))


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(make_docs_df(spark, [])).isEmpty()
