"""Test that streaming results match batch results despite out-of-order data and commit failures."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerlift.entities import INVOICES, RECEIPTS
from ledgerlift.sinks.books import LEGS, VOUCHERS, Books
from ledgerlift.sinks.buckets import BUCKET_COLUMN, DEFAULT_BUCKETS, bucket_expr
from ledgerlift.sources.tables import BACKUP_LISTING_SCHEMA, FEED_SCHEMA, read_feed
from ledgerlift.streaming import backups, invoices, receipts, runner
from tests.compare import to_multiset, count_shuffles, stated
from tests.exports import write_export, write_rows

SCHEMAS = {
    "invoice_feed": FEED_SCHEMA,
    "export_files": BACKUP_LISTING_SCHEMA,
    INVOICES.name: INVOICES.landed_schema,
    RECEIPTS.name: RECEIPTS.landed_schema,
}

# Reference query name -> (streaming job, target table, source tables).
JOBS = {
    "stream_import_new": (invoices.import_new_invoices, VOUCHERS, ["invoice_feed"]),
    "stream_ledger_balances": (
        invoices.keep_ledger_balances,
        invoices.BALANCES,
        ["invoice_feed"],
    ),
    "stream_receipt_day_book": (
        receipts.keep_day_book,
        receipts.DAY_BOOK,
        [RECEIPTS.name],
    ),
    "stream_backup_arrivals": (
        backups.keep_backup_status,
        backups.BACKUP_STATUS,
        ["export_files"],
    ),
    "stream_bill_settlement": (
        receipts.keep_settlement,
        receipts.SETTLEMENT,
        [INVOICES.name, RECEIPTS.name],
    ),
}


class FailBeforeCommit(Books):
    def commit(self, *args):
        raise OSError("made-up stop")


class FailAfterCommit(Books):
    def commit(self, *args):
        super().commit(*args)
        raise OSError("made-up stop")


@pytest.mark.parametrize("name", JOBS)
def test_handles_reversed_input_and_commit_failures(
    spark, unruly_dir, tmp_path, monkeypatch, name
):
    start_job, target, sources = JOBS[name]
    monkeypatch.setattr(runner, "COMPACT_AT", 3)

    def write_batch(index):
        for source in sources:
            table = pq.read_table(f"{unruly_dir}/{source}.parquet")
            table = table.sort_by([(table.column_names[0], "descending")])
            size = table.num_rows // 3 + 1
            (tmp_path / source).mkdir(exist_ok=True)
            pq.write_table(
                table.slice(index * size, size), tmp_path / source / f"{index}.parquet"
            )
            pq.write_table(
                table.slice(0, (index + 1) * size), tmp_path / f"{source}.parquet"
            )

    def run_job(books_cls):
        books = books_cls(spark, str(tmp_path / "books"))
        streams = [
            runner.read_file_stream(spark, str(tmp_path / s), SCHEMAS[s])
            for s in sources
        ]
        start_job(*streams, books).awaitTermination()
        return books

    def assert_matches_batch_result(books):
        expected = stated(name, str(tmp_path))
        assert to_multiset(
            books.read(target).select(expected.column_names)
        ) == to_multiset(expected)

    write_export(tmp_path)
    write_batch(0)
    assert_matches_batch_result(run_job(Books))
    write_batch(1)
    for failing_cls in (FailBeforeCommit, FailAfterCommit):
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            run_job(failing_cls)
    write_batch(2)
    books = run_job(Books)
    assert_matches_batch_result(books)

    if target is VOUCHERS:
        missing_id_df = (
            read_feed(spark, unruly_dir).filter("invoice_id IS NULL").distinct()
        )
        assert to_multiset(books.read(invoices.LINES_WITHOUT_ID)) == to_multiset(
            missing_id_df
        )
        leg_counts_df = books.read(VOUCHERS).select("company_id", "guid", "legs")
        assert to_multiset(
            books.read(LEGS).groupBy("company_id", "guid").count()
        ) == to_multiset(leg_counts_df)


def test_stream_fails_when_books_are_restored_without_checkpoint(spark, tmp_path):
    books, backup = (Books(spark, str(tmp_path / name)) for name in ("books", "backup"))

    def ingest_file(file_id):
        row = {"file_id": file_id, "member_path": "Item.csv"}
        write_rows(tmp_path / "inbox" / f"{file_id}.parquet", "export_files", [row])
        stream = runner.read_file_stream(
            spark, str(tmp_path / "inbox"), BACKUP_LISTING_SCHEMA
        )
        backups.keep_backup_status(stream, books).awaitTermination()

    ingest_file(1)
    backup.copy_from(books)
    ingest_file(2)
    books.copy_from(backup)
    with pytest.raises(
        StreamingQueryException, match="restored without the stream's progress"
    ):
        ingest_file(3)


def test_stream_processes_file_with_old_modification_time(spark, tmp_path):
    books = Books(spark, str(tmp_path / "books"))
    for file_id, days_old in enumerate([0, 90]):
        path = tmp_path / "inbox" / f"{file_id}.parquet"
        write_rows(
            path, "export_files", [{"file_id": file_id, "member_path": "Item.csv"}]
        )
        modified_at = time.time() - days_old * 86_400
        os.utime(path, (modified_at, modified_at))
        stream = runner.read_file_stream(spark, str(path.parent), BACKUP_LISTING_SCHEMA)
        backups.keep_backup_status(stream, books).awaitTermination()
    assert books.read(backups.BACKUP_STATUS).first().files_seen == 2


@pytest.mark.parametrize("files", [1, 6])
def test_replay_produces_requested_number_of_batches(spark, tmp_path, files):
    rows = [
        {"file_id": n, "company_id": n % 2, "member_path": "Item.csv"}
        for n in range(60)
    ]
    for index in range(files):
        write_rows(
            tmp_path / "table" / f"{index}.parquet", "export_files", rows[index::files]
        )
    books = Books(spark, str(tmp_path / "books"))
    stream = runner.replay(
        spark, str(tmp_path / "table"), BACKUP_LISTING_SCHEMA, batches=3
    )
    backups.keep_backup_status(stream, books).awaitTermination()
    assert books.steps("backups") == 3
    assert to_multiset(books.read(backups.BACKUP_STATUS).select("files_seen")) == {
        (30,): 2
    }


def test_replay_does_not_shuffle(spark, tmp_path):
    path = tmp_path / "table.parquet"
    write_rows(
        path,
        "export_files",
        [{"file_id": n, "member_path": "Item.csv"} for n in range(9)],
    )
    assert (
        count_shuffles(
            spark, lambda: runner.replay(spark, str(path), "file_id bigint", 3)
        )
        == 0
    )


def test_micro_batch_does_not_read_or_rewrite_unaffected_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_AT", 2)
    books = Books(spark, str(tmp_path / "books"))

    def ingest_batch(name, company_ids):
        rows = [
            {"company_id": n, "customer_payment_id": 1, "amount": "1"}
            for n in company_ids
        ]
        write_rows(tmp_path / "inbox" / f"{name}.parquet", RECEIPTS.name, rows)
        stream = runner.read_file_stream(
            spark, str(tmp_path / "inbox"), RECEIPTS.landed_schema
        )
        query = receipts.keep_day_book(stream, books)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators

    def read_unaffected_files():
        paths = tmp_path.glob(f"books/**/{BUCKET_COLUMN}=[!0]/*.parquet")
        return {path: path.read_bytes() for path in paths}

    ingest_batch("all", range(3000))
    affected_rows = (
        spark.range(3000).filter(f"{bucket_expr('id', DEFAULT_BUCKETS)} = 0").collect()
    )
    original_files = read_unaffected_files()
    # Corrupt the unaffected buckets during the second batch so that any read of them fails.
    for path in original_files:
        path.write_bytes(b"not to be read")
    ingest_batch("some", [row.id for row in affected_rows])
    for path, content in original_files.items():
        path.write_bytes(content)

    assert len(affected_rows) > 500 and read_unaffected_files() == original_files != {}
    totals = to_multiset(books.read(receipts.DAY_BOOK).select("received"))
    assert totals == {(2,): len(affected_rows), (1,): 3000 - len(affected_rows)}
    assert len(books.read(receipts.DAY_BOOK, buckets={0}).inputFiles()) == 1
