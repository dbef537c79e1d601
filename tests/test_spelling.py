"""Test that fuzzy name matching returns the same pairs as a brute-force comparison."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from ledgerlift.operators import spelling
from ledgerlift.queries.suggestions import suggest_ledger_names
from tests.by_hand import edit_distance
from tests.compare import to_multiset


def misspell(rng, name):
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(name) + 1)
        name = (
            name[:index]
            + rng.choice(["", "a", "1", "😀"])
            + name[index + rng.randrange(2) :]
        )
    return name


@pytest.mark.parametrize("small_side", [0, spelling.SMALL_SIDE])
def test_fuzzy_match_equals_brute_force_at_any_bucket_split_depth(
    spark, monkeypatch, small_side
):
    monkeypatch.setattr(spelling, "SMALL_SIDE", small_side)
    rng = random.Random(3)
    masters = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("ab", repeat=length)
    ]
    masters += [f"customer {number} pvt ltd" for number in rng.sample(range(2000), 100)]
    query_names = {misspell(rng, name) for name in masters}
    names = [(1, name, True) for name in masters] + [
        (1, name, False) for name in query_names
    ]
    names.append((2, masters[0], False))

    matches_df = spelling.fuzzy_match_names(
        spark.createDataFrame(names, "company_id long, name string, is_master boolean")
    )
    all_pairs = (
        (1, *pair, edit_distance(*pair)) for pair in product(query_names, masters)
    )
    assert to_multiset(matches_df) == Counter(
        pair for pair in all_pairs if pair[-1] <= 2
    )
