"""Tests for the compact representation an import uses to store postings."""

from ledgerlift.operators import voucher_parts
from ledgerlift.sources.tables import read_clean
from ledgerlift.storage import stage
from tests.compare import to_multiset, count_shuffles, stated


def test_unnumbered_postings_use_single_join_of_flat_lines(spark, unruly_dir):
    clean = read_clean(spark, unruly_dir)
    headers_df = stage(voucher_parts.heads(clean))
    lines_df = stage(voucher_parts.build_lines(clean))
    assert not any("struct" in dtype for _, dtype in lines_df.dtypes)
    expected = stated("postings_all", unruly_dir).drop_columns("leg_no")
    postings_df = voucher_parts.build_unnumbered_postings(headers_df, lines_df)
    assert to_multiset(postings_df.select(expected.column_names)) == to_multiset(
        expected
    )
    assert count_shuffles(spark, postings_df.collect) == 2
