"""Queries that clean the export tables and report data lost during cleaning."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.entities import (
    ACCOUNTS,
    BILLS,
    CREDIT_NOTES,
    CUSTOMERS,
    INVOICES,
    JOURNALS,
    PAYMENTS,
    RECEIPTS,
    VENDORS,
    ColumnType,
)
from ledgerlift.operators import quality
from ledgerlift.plans import clean_layer
from ledgerlift.plans.landed_tables import read_validated_tables, check_tables
from ledgerlift.sources.tables import read_clean, read_raw
from ledgerlift.storage import create_working_folder


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed chart of accounts, with each account's ledger name and parent group."""
    return read_clean(spark, data_dir)(ACCOUNTS)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in the party schema, with credit limit and place of supply."""
    return read_clean(spark, data_dir)(CUSTOMERS)


def clean_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendors in the party schema, with bank details."""
    return read_clean(spark, data_dir)(VENDORS)


def clean_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed invoice lines with their sales, output tax and round-off ledgers."""
    return read_clean(spark, data_dir)(INVOICES)


def clean_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed bill lines with their purchase, input tax and round-off ledgers."""
    return read_clean(spark, data_dir)(BILLS)


def clean_credit_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed credit note lines with their sales return and output tax ledgers."""
    return read_clean(spark, data_dir)(CREDIT_NOTES)


def clean_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed customer payments with the receiving bank or cash ledger."""
    return read_clean(spark, data_dir)(RECEIPTS)


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed vendor payments with the paying bank or cash ledger."""
    return read_clean(spark, data_dir)(PAYMENTS)


def clean_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed manual journal lines with debits and credits as exported."""
    return read_clean(spark, data_dir)(JOURNALS)


def check_landed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the tables have their required columns, and report completeness per company."""
    return check_tables(spark, data_dir)


def build_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean layer, and return control totals per table and company."""
    output = create_working_folder(spark, "clean")
    clean_layer.build_clean_layer(
        spark, read_validated_tables(spark, data_dir, output), output
    )
    return quality.compute_control_totals(clean_layer.read_clean_layer(spark, output))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that the itemized migration skips or cannot post in full."""
    output = create_working_folder(spark, "quarantine")
    return clean_layer.write_quarantine(spark, read_raw(spark, data_dir), output).drop(
        "cells"
    )


def invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-empty date cells that cannot be parsed."""
    return quality.unreadable_cells(read_raw(spark, data_dir), [ColumnType.DATE])


def unreadable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable amounts, rates and quantities, which cleaning defaults to zero."""
    return quality.unreadable_cells(
        read_raw(spark, data_dir), [ColumnType.NUMBER, ColumnType.QUANTITY]
    )


def load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each company's data to import, its load order, and whether its masters are present."""
    return quality.load_manifest(read_raw(spark, data_dir))
