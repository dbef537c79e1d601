"""Queries that transform documents and payments into vouchers and legs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.entities import PAYMENTS, RECEIPTS
from ledgerlift.operators import summary, vouchers
from ledgerlift.plans.posting_tables import read_posting_table, write_posting_tables
from ledgerlift.sources.tables import read_clean, read_typed
from ledgerlift.storage import create_working_folder
from ledgerlift.voucher_types import (
    CREDIT_NOTE,
    JOURNAL,
    PAYMENT,
    PURCHASE,
    RECEIPT,
    SALES,
    SUMMARY_SETTLEMENT_TYPES,
    SUMMARY_TRADE_TYPES,
    VoucherType,
)


def _legs(voucher_type: VoucherType, spark: SparkSession, data_dir: str) -> DataFrame:
    legs_df = vouchers.post(
        voucher_type, read_clean(spark, data_dir)(voucher_type.entity)
    )
    return legs_df.select(*vouchers.LEG_COLUMNS)


def voucher_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one header per itemized voucher: key, number, date, party, narration and amount."""
    return vouchers.build_all_headers(read_clean(spark, data_dir))


def voucher_party_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer or seller details for each trade voucher."""
    return vouchers.build_party_details(read_clean(spark, data_dir))


def tax_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each line item's tax legs: IGST if inter-state, otherwise CGST and SGST."""
    return vouchers.build_tax_legs(read_clean(spark, data_dir))


def post_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each invoice as customer, line, tax and round-off legs."""
    return _legs(SALES, spark, data_dir)


def post_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each bill as vendor, line, input tax and adjustment legs."""
    return _legs(PURCHASE, spark, data_dir)


def post_credit_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each credit note as sales return, tax reversal and customer legs."""
    return _legs(CREDIT_NOTE, spark, data_dir)


def post_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each manual journal as debit and credit legs."""
    return _legs(JOURNAL, spark, data_dir)


def post_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each customer payment row as two legs: a bank or cash debit and a customer credit."""
    return vouchers.post_settlements(RECEIPT, read_clean(spark, data_dir)(RECEIPTS))


def post_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each vendor payment row as two legs: a vendor debit and a bank or cash credit."""
    return vouchers.post_settlements(PAYMENT, read_clean(spark, data_dir)(PAYMENTS))


def postings_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the voucher, posting and bill allocation tables, and return all itemized legs."""
    output_dir = create_working_folder(spark, "postings")
    write_posting_tables(spark, read_clean(spark, data_dir), output_dir)
    return read_posting_table(spark, output_dir, "postings")


def bill_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills raised and settled by itemized vouchers."""
    return vouchers.bill_allocations(read_clean(spark, data_dir))


def resolve_party_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each summary voucher's customer ledger by ID, falling back to the source name."""
    return summary.resolve_parties(read_typed(spark, data_dir))


def post_documents_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each invoice, bill and credit note as two legs against a single contra ledger."""
    return summary.post_vouchers(read_typed(spark, data_dir), SUMMARY_TRADE_TYPES)


def post_payments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each customer and vendor payment as two legs against a single bank ledger."""
    return summary.post_vouchers(read_typed(spark, data_dir), SUMMARY_SETTLEMENT_TYPES)
