"""Tests that commits to the books are atomic and imports are idempotent."""

from collections import Counter

import pytest

from ledgerlift.entities import INVOICES, RECEIPTS
from ledgerlift.operators import imports, masters, skew, voucher_parts
from ledgerlift.operators.masters import MasterMode
from ledgerlift.plans import book_imports
from ledgerlift.sinks.books import (
    DESTINATION_COLUMN,
    LEDGERS,
    LEGS,
    VOUCHERS,
    Books,
    BookTable,
    Change,
)
from ledgerlift.sources.tables import read_clean, read_feed
from ledgerlift.storage import stage
from tests.compare import to_multiset, count_shuffles, snapshot_mtimes, stated
from tests.exports import write_export

COLUMNS = {"company_id": "bigint", "name": "string", "value": "int"}
LEFT = BookTable("left", COLUMNS, key=("company_id", "name"))
RIGHT = BookTable("right", COLUMNS, key=("company_id", "name"))


@pytest.fixture
def books(spark, tmp_path):
    return Books(spark, str(tmp_path / "books"))


@pytest.fixture
def rows(spark):
    schema = LEFT.schema(COLUMNS)
    return lambda *pairs: spark.createDataFrame([(1, *pair) for pair in pairs], schema)


def content(books, table):
    return to_multiset(Books(books.spark, books.folder).read(table).drop("company_id"))


def test_replacing_key_deletes_all_its_existing_rows(books, rows):
    books.commit(
        [Change(LEFT, rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))]
    )
    snapshot_df = books.read(LEFT)
    replaced_keys_df = rows(("a", 0), ("b", 0), (None, 0))
    books.commit([Change(LEFT, rows(("a", 6), (None, 7)), replaced_keys_df)])
    books.commit([Change(LEFT, rows(("b", 8)))])
    assert content(books, LEFT) == Counter([("a", 6), ("b", 8), ("c", 4), (None, 7)])
    assert to_multiset(books.read(LEFT, keys=rows((None, 0)))) == {(1, None, 7): 1}
    assert snapshot_df.count() == 5


def test_failed_commit_is_atomic_and_retryable(books, rows):
    books.commit([Change(LEFT, rows(("a", 1)))])
    updates_df = rows(("a", 2))
    failing_df = updates_df.selectExpr(
        "company_id", "name", "raise_error('made-up failure') AS value"
    )
    with pytest.raises(Exception, match="made-up failure"):
        books.commit(
            [Change(LEFT, updates_df, updates_df), Change(RIGHT, failing_df)], "second"
        )
    assert (content(books, LEFT), content(books, RIGHT)) == ({("a", 1): 1}, {})
    for _ in range(2):
        books.commit(
            [Change(LEFT, updates_df, updates_df), Change(RIGHT, updates_df)], "second"
        )
    assert content(books, LEFT) == content(books, RIGHT) == {("a", 2): 1}


def test_restore_rolls_back_tables_and_commit_labels(spark, books, rows, tmp_path):
    backup = Books(spark, str(tmp_path / "backup"))
    books.commit([Change(LEFT, rows(("a", 1)))], "first")
    with pytest.raises(FileNotFoundError):
        books.copy_from(backup)
    backup.copy_from(books)
    assert all(backup.folder in file for file in backup.read(LEFT).inputFiles())

    updates_df = rows(("a", 2))
    books.commit(
        [Change(LEFT, updates_df, updates_df), Change(RIGHT, updates_df)], "second"
    )
    books.copy_from(backup)
    assert (content(books, LEFT), content(books, RIGHT)) == ({("a", 1): 1}, {})
    assert books.has("first") and not books.has("second")


@pytest.mark.parametrize(
    ("mode", "outcome", "master"),
    [
        (MasterMode.COMBINE, "modified", ("account", 7)),
        (MasterMode.MODIFY, "modified", ("vendor", -3)),
        (MasterMode.IGNORE, "kept", ("account", 10)),
    ],
)
def test_master_imports_report_counts_and_are_idempotent(
    spark, books, tmp_path, mode, outcome, master
):
    export_dir = write_export(
        tmp_path / "export",
        account_chart=[{"account_name": "Ash", "opening_balance": "10"}],
        vendor_contacts=[
            {"display_name": "Ash", "opening_balance": "3"},
            {"display_name": "Elm"},
        ],
    )
    clean_reader = read_clean(spark, export_dir)
    accounts_df = masters.build_account_candidates(clean_reader)
    parties_df = masters.build_party_candidates(clean_reader)
    assert book_imports.import_masters(books, accounts_df, mode, "accounts") == {
        "created": 1
    }
    counts = book_imports.import_masters(books, parties_df, mode, "parties")
    assert counts == {"created": 1, outcome: 1}
    assert book_imports.import_masters(books, parties_df, mode, "parties") == {}
    ledger_df = (
        books.read(LEDGERS)
        .filter("ledger = 'Ash'")
        .select("source_kind", "opening_balance")
    )
    assert to_multiset(ledger_df) == {master: 1}


@pytest.mark.parametrize("mode", book_imports.VOUCHER_MODES)
def test_feed_import_is_idempotent(spark, books, unruly_dir, tmp_path, mode):
    def run_import():
        book_imports.initialize_sales_books(
            books, read_clean(spark, unruly_dir)(INVOICES)
        )
        lines_df = imports.clean_feed_lines(read_feed(spark, unruly_dir))
        book_imports.import_versions(books, lines_df, book_imports.VOUCHER_MODES[mode])
        return snapshot_mtimes(tmp_path)

    assert run_import() == run_import()
    expected_counts_df = books.read(VOUCHERS).select(*imports.VERSION_KEY, "legs")
    assert to_multiset(
        books.read(LEGS).groupBy(*imports.VERSION_KEY).count()
    ) == to_multiset(expected_counts_df)


def test_late_arriving_export_does_not_overwrite_newer_versions(
    spark, books, unruly_dir
):
    book_imports.initialize_sales_books(books, read_clean(spark, unruly_dir)(INVOICES))
    lines_df = imports.clean_feed_lines(read_feed(spark, unruly_dir))
    for predicate in ("exported_at >= '2025-04-08'", "exported_at < '2025-04-08'"):
        book_imports.import_versions(
            books, lines_df.filter(predicate), imports.replace_existing
        )
    expected = stated("merge_replace", unruly_dir)
    assert to_multiset(books.read(LEGS).select(expected.column_names)) == to_multiset(
        expected
    )


def test_commit_routes_rows_to_destination_tables_without_shuffle(spark, books):
    unmatched_table = BookTable("unnamed", COLUMNS)
    shared_df = spark.range(3).selectExpr(
        "id AS company_id",
        "'a' AS name",
        "7 AS value",
        f"IF(id = 0, 'left', 'right') AS {DESTINATION_COLUMN}",
    )
    changes = [
        Change(table, shared_df, in_place=True)
        for table in (LEFT, RIGHT, unmatched_table)
    ]
    assert count_shuffles(spark, lambda: books.commit(changes)) == 0
    assert to_multiset(books.read(LEFT)) == {(0, "a", 7): 1}
    assert to_multiset(books.read(RIGHT)) == {(1, "a", 7): 1, (2, "a", 7): 1}
    assert books.read(unmatched_table).isEmpty()


def test_staged_voucher_headers_and_lines_produce_all_postings(
    spark, unruly_dir, monkeypatch
):
    monkeypatch.setattr("ledgerlift.operators.skew.BLOCK_SPAN", 16)
    clean_reader = read_clean(spark, unruly_dir)
    headers_df = stage(voucher_parts.heads(clean_reader))
    lines_df = stage(voucher_parts.build_lines(clean_reader))
    expected = stated("postings_all", unruly_dir)
    assert to_multiset(
        voucher_parts.postings(headers_df, lines_df).select(expected.column_names)
    ) == to_multiset(expected)


def test_only_flagged_vouchers_are_joined_to_validation_results(
    spark, books, tmp_path, monkeypatch
):
    receipt = {
        "payment_date": "2024-01-05",
        "customer_name": "Ash",
        "deposit_to": "Till",
    }
    receipts = [
        {**receipt, RECEIPTS.identity: n, "payment_number": str(n)} for n in range(40)
    ]
    receipts[1]["payment_number"], receipts[2]["customer_name"] = "0", "Elm"
    accounts = [{"account_name": "Ash"}, {"account_name": "Till"}]
    export_dir = write_export(
        tmp_path / "export", account_chart=accounts, customer_payments=receipts
    )
    joined_rows, original_lookup = set(), skew.lookup

    def lookup_spy(facts_df, *args, **kwargs):
        if "header_row" in facts_df.columns:
            joined_rows.update(to_multiset(facts_df.select("header_row")))
        return original_lookup(facts_df, *args, **kwargs)

    for module in (skew, imports):
        monkeypatch.setattr(module, "lookup", lookup_spy)
    result = book_imports.validate_and_import(
        books, read_clean(spark, export_dir), test_run=True
    )
    outcomes = to_multiset(result.outcomes.select("outcome"))
    assert outcomes == {("imported",): 38, ("duplicate",): 1, ("ledger_not_found",): 1}
    assert joined_rows == {(1,), (2,), (3,)}
