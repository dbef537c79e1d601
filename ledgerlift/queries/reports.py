"""Accounting report queries over the expected post-migration books."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.entities import ACCOUNTS
from ledgerlift.operators import (
    bills,
    estimates,
    hierarchy,
    masters,
    reports,
    tax,
    vouchers,
)
from ledgerlift.sources.tables import read_clean

CUTOFF = dt.date(2024, 12, 31)
REPORT_DATE = dt.date(2025, 3, 31)


def day_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate voucher counts and amounts by company, day and voucher type."""
    return reports.day_book(vouchers.all_vouchers(read_clean(spark, data_dir)))


def account_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger's entries by date, with a running balance from its opening balance."""
    clean = read_clean(spark, data_dir)
    return reports.account_book(
        vouchers.all_postings(clean), masters.build_ledger_masters(clean)
    )


def trial_balance(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Compute each ledger's opening balance, debits, credits and closing balance at the cutoff."""
    clean = read_clean(spark, data_dir)
    movements_df = vouchers.build_all_movements(clean)
    return reports.trial_balance(
        movements_df, masters.build_ledger_masters(clean), cutoff
    )


def financial_statements(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Build each company's balance sheet and profit and loss statement, with subtotals."""
    return reports.financial_statements(trial_balance(spark, data_dir, cutoff))


def opening_journal(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Build one balanced opening journal per company from its balances at the cutoff."""
    return reports.opening_journal(trial_balance(spark, data_dir, cutoff), cutoff)


def account_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's path to its root, flagging missing parents and cycles."""
    return hierarchy.resolve_account_paths(read_clean(spark, data_dir)(ACCOUNTS))


def account_tree_balances(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Roll up closing balances through the source account hierarchy."""
    accounts_df = read_clean(spark, data_dir)(ACCOUNTS)
    return hierarchy.roll_up_balances(
        accounts_df, trial_balance(spark, data_dir, cutoff)
    )


def outstanding_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outstanding receivables and payables per bill, flagging orphans and overpayments."""
    return bills.outstanding(vouchers.bill_allocations(read_clean(spark, data_dir)))


def party_ageing(
    spark: SparkSession, data_dir: str, report_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Group each party's open bills by age and rank debtors and creditors within each company."""
    return bills.build_ageing_report(outstanding_bills(spark, data_dir), report_date)


def allocate_advances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose FIFO allocations of unreferenced receipts and payments to open bills."""
    clean = read_clean(spark, data_dir)
    outstanding_df = bills.outstanding(vouchers.bill_allocations(clean))
    return bills.allocate_advances(bills.find_advances(clean), outstanding_df)


def tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posted tax by company, ledger, month and place of supply, with all subtotals."""
    return tax.summarize_tax(read_clean(spark, data_dir))


def tax_return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly outward and inward tax return figures per counterparty tax ID and rate."""
    return tax.build_return_lines(read_clean(spark, data_dir))


def voucher_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of vouchers per company and type for manual review."""
    return reports.voucher_sample(
        vouchers.build_all_headers(read_clean(spark, data_dir)), size, seed
    )


def voucher_sample_details(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 42
) -> DataFrame:
    """Return sampled vouchers with narration, legs, bill references and each leg's source row."""
    return reports.sample_details(read_clean(spark, data_dir), size, seed)


def approx_migration_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legs and estimate distinct companies and ledgers per voucher type and month."""
    return estimates.estimate_migration_volume(
        vouchers.all_postings(read_clean(spark, data_dir))
    )


def approx_voucher_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate voucher amount quantiles per company and type for use as review thresholds."""
    return estimates.estimate_voucher_quantiles(
        vouchers.build_all_headers(read_clean(spark, data_dir))
    )
