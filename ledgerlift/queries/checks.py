"""Queries that find data quality issues that would cause a failed or misleading import."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.entities import JOURNALS
from ledgerlift.operators import checks, masters, tax, vouchers
from ledgerlift.sources.tables import read_clean, read_typed
from ledgerlift.voucher_types import JOURNAL, TRADE_TYPES, TYPES_WITH_PARTY


def journal_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manual journals whose debits and credits differ by more than 0.01."""
    return checks.find_unbalanced_journals(read_clean(spark, data_dir)(JOURNALS))


def voucher_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vouchers whose legs do not sum to zero; receipts and payments always balance."""
    documents = vouchers.all_vouchers(
        read_clean(spark, data_dir), (*TRADE_TYPES, JOURNAL)
    )
    return checks.voucher_imbalance(documents)


def imbalance_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each unbalanced trade voucher's difference into its unposted amounts."""
    return checks.imbalance_causes(read_clean(spark, data_dir))


def missing_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledgers that are referenced by vouchers but have no master record."""
    load_clean = read_clean(spark, data_dir)
    return checks.missing_ledgers(
        vouchers.build_all_movements(load_clean),
        masters.build_ledger_masters(load_clean),
    )


def tax_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade documents whose tax id, place of supply and tax type are inconsistent."""
    return tax.find_document_issues(read_clean(spark, data_dir))


def tax_ledger_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each company's six tax ledgers exist with the correct group and type."""
    return tax.check_tax_ledgers(read_clean(spark, data_dir))


def party_tax_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and vendors whose tax id or registration type would import incorrectly."""
    return tax.find_party_issues(read_typed(spark, data_dir))


def payment_allocation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that would be posted more than once or are over-allocated to bills."""
    return checks.find_misallocated_payments(read_clean(spark, data_dir))


def credit_note_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each credit note references one existing invoice with matching customer and date."""
    return checks.credit_note_links(read_clean(spark, data_dir))


def duplicate_voucher_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct vouchers sharing a type and number, which the target treats as duplicates."""
    return checks.find_duplicate_numbers(
        vouchers.build_all_headers(read_clean(spark, data_dir), TYPES_WITH_PARTY)
    )


def header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose later lines conflict with the header taken from the first line."""
    return checks.header_conflicts(read_clean(spark, data_dir))
