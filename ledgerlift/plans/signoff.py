"""The acceptance job: test-import every company, and reconcile its books with the source."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.concurrency import run_concurrently
from ledgerlift.entities import TableLoader
from ledgerlift.functions import money
from ledgerlift.functions.sql import literals
from ledgerlift.operators import bills, reconciliation, tax
from ledgerlift.operators.frames import aggregate, with_columns, union_all
from ledgerlift.operators.quality import get_company_ids
from ledgerlift.plans.book_imports import (
    REJECTED_VOUCHERS,
    compare_balances,
    validate_and_import,
)
from ledgerlift.sinks.books import ALLOCATIONS, LEGS, Books
from ledgerlift.sinks.tables import read_table, write_table

CHECKS = ("vouchers", "trial_balance", "receivable", "payable", "tax")


def read_signoff(
    spark: SparkSession,
    output: str,
    name: str = "verdict",
    company_id: int | None = None,
) -> DataFrame:
    """Read the ``verdict`` or the failing ``vouchers``, ``ledgers``, ``bills`` or ``tax_months``."""
    return read_table(spark, f"{output}/signoff/{name}", company_id)


def _find_failures(
    load_clean: TableLoader, books: Books, offered: DataFrame, cutoff: dt.date
) -> dict:
    """Return failing rows by table name, with ``check_name`` and ``difference`` columns."""
    exceeds_tolerance = money.beyond_tolerance("difference")
    ledgers = compare_balances(books, load_clean, offered, cutoff)
    booked_bills = bills.outstanding(
        with_columns(books.read(ALLOCATIONS), amount="bill_amount")
    )
    open_bills = reconciliation.outstanding(load_clean, booked_bills)
    tax_months = tax.reconcile_with_books(load_clean, books.read(LEGS))
    return {
        "vouchers": with_columns(
            books.read(REJECTED_VOUCHERS), check_name="'vouchers'", difference="amount"
        ),
        "ledgers": with_columns(
            ledgers.filter(exceeds_tolerance), check_name="'trial_balance'"
        ),
        "bills": with_columns(open_bills.filter(exceeds_tolerance), check_name="side"),
        "tax_months": with_columns(
            tax_months.filter(exceeds_tolerance), check_name="'tax'"
        ),
    }


def sign_off(
    spark: SparkSession, load_clean: TableLoader, output: str, cutoff: dt.date
) -> DataFrame:
    """Import into new test books under ``<output>/signoff``, and reconcile them with the source.

    Returns the failure count and the total and maximum absolute difference per company and check
    in ``CHECKS``. A company is ``approved`` if it has no failures. Live books are not modified.
    """
    books = Books(spark, f"{output}/signoff/test_books/{uuid.uuid4().hex}")
    failures = _find_failures(
        load_clean, books, validate_and_import(books, load_clean).offered_legs, cutoff
    )

    def materialize_failures(name: str) -> DataFrame:
        write_table(failures[name], f"{output}/signoff/{name}", in_place=True)
        written = read_signoff(spark, output, name)
        return written.selectExpr("company_id", "check_name", "abs(difference) AS gap")

    company_checks = get_company_ids(load_clean).selectExpr(
        "*", f"explode(array({literals(CHECKS)})) AS check_name"
    )
    check_results = aggregate(
        union_all(
            [company_checks, *run_concurrently(spark, materialize_failures, failures)]
        ),
        company_checks.columns,
        failures="count(gap)",
        total_gap=money.total("gap"),
        largest_gap=money.as_total("max(gap)"),
    )
    verdict = with_columns(
        check_results, approved="sum(failures) OVER (PARTITION BY company_id) = 0"
    )
    write_table(verdict, f"{output}/signoff/verdict")
    return read_signoff(spark, output)
