"""Import masters and vouchers into the target books using the supported import modes."""

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerlift.concurrency import run_concurrently
from ledgerlift.entities import TableLoader
from ledgerlift.operators import (
    imports,
    masters,
    reconciliation,
    reports,
    voucher_parts,
)
from ledgerlift.operators.frames import aggregate, count_by, with_columns, union_all
from ledgerlift.operators.imports import VERSION_KEY
from ledgerlift.operators.masters import MasterMode
from ledgerlift.operators.vouchers import VOUCHER_KEY, to_movements
from ledgerlift.sinks.books import (
    ALLOCATIONS,
    BILL_COLUMNS,
    DESTINATION_COLUMN,
    LEDGERS,
    LEGS,
    VOUCHERS,
    Books,
    BookTable,
    Change,
)
from ledgerlift.storage import stage, stage_compressed

log = logging.getLogger(__name__)

_DEBIT_CREDIT_COLUMNS = {"debit": "decimal(28,2)", "credit": "decimal(28,2)"}

# The quarantine tables hold everything needed to retry a rejected voucher.
REJECTED_VOUCHERS = BookTable(
    "refused_vouchers",
    {**VOUCHERS.columns, **BILL_COLUMNS, **_DEBIT_CREDIT_COLUMNS, "outcome": "string"},
    key=VOUCHER_KEY,
)
REJECTED_LEGS = BookTable("refused_legs", LEGS.columns, key=VOUCHER_KEY)
IMPORT_COUNTS = BookTable(
    "import_counts",
    {
        "company_id": "bigint",
        "voucher_type": "string",
        "imported": "bigint",
        "refused": "bigint",
    },
)

VoucherMode = Callable[[DataFrame, DataFrame], DataFrame]
"""Assigns an ``outcome`` to each incoming version, given the vouchers already in the books."""

VOUCHER_MODES: dict[str, VoucherMode] = {
    "add-new": imports.add_new,
    "ignore-duplicates": imports.ignore_duplicates,
    "replace": imports.replace_existing,
}


def import_masters(
    books: Books, candidates: DataFrame, mode: MasterMode, label: str
) -> dict[str, int]:
    """Merge ``candidates`` into the ledger masters by name; return master counts by outcome.

    ``label`` is the idempotency key: a retry is a no-op, so no balance is combined twice.
    """
    if books.has(label):
        log.info("%s: imported before, nothing to do", label)
        return {}
    existing = with_columns(books.read(LEDGERS, keys=candidates), load_order="0")
    merged = masters.merge_masters(union_all([existing, candidates]), mode)
    matched_outcome = "'kept'" if mode is MasterMode.IGNORE else "'modified'"
    merged = stage(
        with_columns(
            merged, outcome=f"IF(load_order = 0, {matched_outcome}, 'created')"
        )
    )
    books.commit(
        [Change(LEDGERS, merged, replacing=merged.filter("load_order = 0"))], label
    )
    counts = count_by(merged, "outcome")
    log.info("%s: %s", label, counts)
    return counts


def import_all_masters(
    books: Books, clean: TableLoader, mode: MasterMode, export_id: str = "original"
) -> None:
    """Import an export's accounts, then its customers and vendors."""
    import_masters(
        books, masters.build_account_candidates(clean), mode, f"{export_id}: accounts"
    )
    import_masters(
        books, masters.build_party_candidates(clean), mode, f"{export_id}: parties"
    )


def initialize_sales_books(books: Books, invoices: DataFrame) -> None:
    """Initialize the books with one sales voucher per invoice, unless already initialized."""
    lines = imports.mark_as_original(invoices)
    sales = imports.versions(lines)
    legs = imports.version_legs(lines)
    changes = [Change(VOUCHERS, sales), Change(LEGS, legs), Change(ALLOCATIONS, sales)]
    books.commit(changes, label="original: sales")


def import_versions(books: Books, lines: DataFrame, mode: VoucherMode) -> DataFrame:
    """Import invoices from later exports into the books; return each version's ``outcome``.

    Vouchers, legs and bills are updated in a single commit. The import is idempotent because every
    mode compares against the current contents of the books.
    """
    incoming_table = BookTable("offers", {**VOUCHERS.columns, **BILL_COLUMNS})
    incoming = stage(incoming_table.conform(imports.versions(lines)))
    outcomes = stage(mode(incoming, books.read(VOUCHERS)))
    accepted = outcomes.filter("outcome IN ('added', 'replaced')")
    legs = imports.select_voucher_legs(
        accepted, imports.version_legs(lines), VERSION_KEY
    )
    counts = count_by(outcomes, "outcome")
    replaced = outcomes.filter("outcome = 'replaced'") if "replaced" in counts else None
    if counts.keys() & {"added", "replaced"}:
        updates = ((VOUCHERS, accepted), (LEGS, legs), (ALLOCATIONS, accepted))
        books.commit([Change(table, rows, replaced) for table, rows in updates])
    log.info("versions by outcome: %s", counts)
    return outcomes


@dataclass(frozen=True)
class ImportResult:
    """Result of a validated import.

    Attributes:
        outcomes: each incoming voucher with its ``outcome``.
        counts: imported and rejected voucher counts per company and type.
        offered_legs: unnumbered legs of all incoming vouchers, used to reconcile the books.
    """

    outcomes: DataFrame
    counts: DataFrame
    offered_legs: DataFrame


def build_insert_changes(new_vouchers: DataFrame, legs: DataFrame) -> list[Change]:
    """Return the changes that insert ``new_vouchers`` with their bill allocations and ``legs``."""
    return [
        Change(VOUCHERS, new_vouchers, in_place=True),
        Change(LEGS, legs, in_place=True),
        Change(
            ALLOCATIONS, new_vouchers.filter("bill_type IS NOT NULL"), in_place=True
        ),
    ]


def validate_and_import(
    books: Books,
    clean: TableLoader,
    export_id: str = "original",
    test_run: bool = False,
) -> ImportResult:
    """Import an export's masters, then the vouchers that pass validation.

    The latest import's rejected vouchers and counts are stored with the books. Reruns are
    idempotent. ``test_run`` is a dry run: it gives the same outcomes without writing to the books.
    """

    def prepare_ledgers() -> DataFrame:
        if test_run:
            return union_all([books.read(LEDGERS), masters.build_ledger_masters(clean)])
        import_all_masters(books, clean, MasterMode.COMBINE, export_id)
        return books.read(LEDGERS)

    steps = (
        lambda: stage_compressed(imports.mark_as_original(voucher_parts.heads(clean))),
        lambda: stage_compressed(voucher_parts.build_lines(clean)),
        prepare_ledgers,
    )
    incoming, lines, ledgers = run_concurrently(books.spark, lambda step: step(), steps)
    validated = imports.validate_vouchers(
        incoming, imports.select_legs_to_validate(incoming, lines, ledgers), ledgers
    )
    outcomes = stage_compressed(
        imports.assign_import_outcomes(validated, books.read(VOUCHERS))
    )
    counts = aggregate(
        outcomes,
        ["company_id", "voucher_type"],
        imported="count_if(outcome = 'imported')",
        refused="count_if(outcome <> 'imported')",
    )
    if not test_run:
        rejected = outcomes.filter("outcome <> 'imported'")
        destination = f"IF(outcome = 'imported', '{LEGS.name}', '{REJECTED_LEGS.name}')"
        routed = with_columns(
            outcomes.filter("is_new"), **{DESTINATION_COLUMN: destination}
        )
        legs = imports.mark_as_original(
            voucher_parts.postings(routed, lines, keep=[DESTINATION_COLUMN])
        )
        books.commit(
            [
                *build_insert_changes(
                    outcomes.filter("outcome = 'imported' AND is_new"), legs
                ),
                Change(REJECTED_VOUCHERS, rejected, rewrite=True, in_place=True),
                Change(REJECTED_LEGS, legs, rewrite=True, in_place=True),
                Change(IMPORT_COUNTS, counts, rewrite=True),
            ]
        )
    incoming_legs = imports.mark_as_original(
        voucher_parts.build_unnumbered_postings(incoming, lines)
    )
    return ImportResult(outcomes, counts, incoming_legs)


def compare_balances(
    books: Books, clean: TableLoader, incoming_legs: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Reconcile the trial balance of all incoming legs against that of the target books."""
    ledgers = masters.build_ledger_masters(clean)
    source = reports.trial_balance(to_movements(incoming_legs), ledgers, cutoff)
    target = reports.trial_balance(
        to_movements(books.read(LEGS)), books.read(LEDGERS), cutoff
    )
    return reconciliation.reconcile_trial_balances(source, target)
