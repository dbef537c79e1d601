"""Queries that replay landed tables through a streaming job and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlift.entities import INVOICES, RECEIPTS
from ledgerlift.queries.book_imports import SALES_VOUCHER_COLUMNS
from ledgerlift.sinks.books import VOUCHERS, Books
from ledgerlift.sources.tables import (
    BACKUP_LISTING_SCHEMA,
    BACKUPS,
    FEED,
    FEED_SCHEMA,
    table_path,
)
from ledgerlift.storage import create_working_folder
from ledgerlift.streaming import backups, invoices, receipts
from ledgerlift.streaming.runner import replay

NUM_BATCHES = 3


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    schemas: dict[str, str],
) -> Books:
    """Stream the tables in ``schemas`` through ``job`` into new books and return the books."""
    streams = [
        replay(spark, table_path(data_dir, table), schema, NUM_BATCHES)
        for table, schema in schemas.items()
    ]
    books = Books(spark, create_working_folder(spark, "books"))
    job(*streams, books).awaitTermination()
    return books


def stream_import_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a stream of invoice exports as sales vouchers, skipping duplicates."""
    books = _run_streaming_job(
        spark, data_dir, invoices.import_new_invoices, {FEED: FEED_SCHEMA}
    )
    return books.read(VOUCHERS).selectExpr(*SALES_VOUCHER_COLUMNS)


def stream_ledger_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update ledger balances from a stream of invoice edits."""
    books = _run_streaming_job(
        spark, data_dir, invoices.keep_ledger_balances, {FEED: FEED_SCHEMA}
    )
    return books.read(invoices.BALANCES)


def stream_receipt_day_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a day book per bank and cash ledger from a stream of receipts."""
    schemas = {RECEIPTS.name: RECEIPTS.landed_schema}
    return _run_streaming_job(spark, data_dir, receipts.keep_day_book, schemas).read(
        receipts.DAY_BOOK
    )


def stream_bill_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the receipt stream to the invoice stream, regardless of arrival order."""
    schemas = {entity.name: entity.landed_schema for entity in (INVOICES, RECEIPTS)}
    return _run_streaming_job(spark, data_dir, receipts.keep_settlement, schemas).read(
        receipts.SETTLEMENT
    )


def stream_backup_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track incoming backup files and report when each company's backup is complete."""
    schemas = {BACKUPS: BACKUP_LISTING_SCHEMA}
    books = _run_streaming_job(spark, data_dir, backups.keep_backup_status, schemas)
    return books.read(backups.BACKUP_STATUS)
