"""The reporting job: write a migration's checks and reports from materialized posting tables."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.concurrency import run_concurrently
from ledgerlift.entities import ACCOUNTS
from ledgerlift.operators import (
    bills,
    checks,
    hierarchy,
    masters,
    reconciliation,
    reports,
    tax,
)
from ledgerlift.operators.vouchers import to_movements
from ledgerlift.plans.clean_layer import read_clean_layer
from ledgerlift.plans.posting_tables import read_posting_table
from ledgerlift.sinks.tables import read_table, write_table

log = logging.getLogger(__name__)


def read_report(
    spark: SparkSession, output: str, name: str, company_id: int | None = None
) -> DataFrame:
    """Read a report written by ``write_reports``, optionally filtered by company."""
    return read_table(spark, f"{output}/reports/{name}", company_id)


def write_reports(
    spark: SparkSession, output: str, cutoff: dt.date, report_date: dt.date
) -> dict[str, int]:
    """Write the reports to ``<output>/reports`` and return their row counts.

    Reports are derived from the clean layer and the posting tables under ``output``, so they
    follow the rules those were built with. Balances are computed as of ``cutoff`` and bills are
    aged as of ``report_date``.
    """
    load_clean = read_clean_layer(spark, output)
    vouchers = read_posting_table(spark, output, "vouchers")
    postings = read_posting_table(spark, output, "postings")
    allocations = read_posting_table(spark, output, "bill_allocations")
    ledgers = masters.build_ledger_masters(load_clean)

    def read_balances() -> DataFrame:
        return read_report(spark, output, "trial_balance")

    def read_outstanding() -> DataFrame:
        return read_report(spark, output, "outstanding_bills")

    base_reports = {
        "trial_balance": lambda: reports.trial_balance(
            to_movements(postings), ledgers, cutoff
        ),
        "outstanding_bills": lambda: bills.outstanding(allocations),
        "day_book": lambda: reports.day_book(vouchers),
        "account_book": lambda: reports.account_book(postings, ledgers),
        "voucher_sample": lambda: reports.voucher_sample(vouchers),
        "voucher_imbalance": lambda: checks.voucher_imbalance(vouchers),
        "imbalance_causes": lambda: checks.imbalance_causes(load_clean),
        "missing_ledgers": lambda: checks.missing_ledgers(
            to_movements(postings), ledgers
        ),
        "duplicate_voucher_numbers": lambda: checks.find_duplicate_numbers(vouchers),
        "payment_allocation_check": lambda: checks.find_misallocated_payments(
            load_clean
        ),
        "credit_note_links": lambda: checks.credit_note_links(load_clean),
        "header_conflicts": lambda: checks.header_conflicts(load_clean),
        "tax_consistency": lambda: tax.find_document_issues(load_clean),
        "tax_summary": lambda: tax.summarize_tax(load_clean),
        "tax_return_lines": lambda: tax.build_return_lines(load_clean),
        "reconcile_tax": lambda: tax.reconcile(load_clean),
        "reconcile_customer_balances": lambda: reconciliation.reconcile_customer_movements(
            load_clean
        ),
    }
    derived_reports = {
        "financial_statements": lambda: reports.financial_statements(read_balances()),
        "opening_journal": lambda: reports.opening_journal(read_balances(), cutoff),
        "account_tree_balances": lambda: hierarchy.roll_up_balances(
            load_clean(ACCOUNTS), read_balances()
        ),
        "party_ageing": lambda: bills.build_ageing_report(
            read_outstanding(), report_date
        ),
        "allocate_advances": lambda: bills.allocate_advances(
            bills.find_advances(load_clean), read_outstanding()
        ),
        "reconcile_outstanding": lambda: reconciliation.outstanding(
            load_clean, read_outstanding()
        ),
    }
    builders = base_reports | derived_reports

    def write_report(name: str) -> tuple[str, int]:
        row_count = write_table(builders[name](), f"{output}/reports/{name}")
        log.info("%s: %d rows", name, row_count)
        return name, row_count

    return dict(
        run_concurrently(spark, write_report, base_reports)
        + run_concurrently(spark, write_report, derived_reports)
    )
