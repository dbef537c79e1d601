"""The repair job: map or create a master for each missing ledger, and reimport its vouchers."""

import logging

from pyspark.sql import DataFrame

from ledgerlift.operators import imports, vouchers
from ledgerlift.operators.frames import aggregate, count_by, with_columns, union_all
from ledgerlift.operators.masters import LEDGER_KEY
from ledgerlift.operators.repairs import CREATE, MAP, ledger_repairs
from ledgerlift.operators.skew import lookup
from ledgerlift.operators.vouchers import VOUCHER_KEY
from ledgerlift.plans.book_imports import (
    IMPORT_COUNTS,
    REJECTED_VOUCHERS,
    REJECTED_LEGS,
    build_insert_changes,
)
from ledgerlift.rules import DEFAULT_RULES, Rules
from ledgerlift.sinks.books import LEDGERS, VOUCHERS, Books, BookTable, Change
from ledgerlift.storage import stage_compressed

log = logging.getLogger(__name__)

REPAIRS = BookTable(
    "ledger_repairs",
    {
        "company_id": "bigint",
        "ledger": "string",
        "action": "string",
        "master": "string",
        "parent_group": "string",
    },
    key=LEDGER_KEY,
)


def _record_ledger_repairs(books: Books, legs: DataFrame, rules: Rules) -> None:
    """Record a repair for each ledger name in ``legs`` with no existing master or repair."""
    repaired_keys = books.read(REPAIRS).select(*LEDGER_KEY)
    unrepaired_legs = lookup(
        vouchers.to_movements(legs), repaired_keys, LEDGER_KEY, how="left_anti"
    )
    repairs = stage_compressed(
        ledger_repairs(unrepaired_legs, books.read(LEDGERS), rules)
    )
    new_ledgers = with_columns(
        repairs.filter(f"action = {CREATE}"),
        source_kind="'repair'",
        opening_balance="0",
        merged_rows="0",
        **dict.fromkeys(("row_id", "gstin", "email"), "NULL"),
    )
    if counts := count_by(repairs, "action"):
        books.commit([Change(LEDGERS, new_ledgers), Change(REPAIRS, repairs)])
    log.info("names by action: %s", counts)


def repair_and_reimport(books: Books, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Repair and reimport vouchers rejected as ``ledger_not_found``; return their outcomes.

    Masters and ``REPAIRS`` are committed first, and the vouchers in a second commit, so a run
    interrupted in between can simply be rerun. Amounts and the vouchers that are already in the
    books never change. Vouchers rejected again stay in quarantine with their new reason.
    """
    not_found = books.read(REJECTED_VOUCHERS).filter("outcome = 'ledger_not_found'")
    pending = stage_compressed(not_found.drop("outcome"))
    original_legs = stage_compressed(
        imports.select_voucher_legs(pending, books.read(REJECTED_LEGS), VOUCHER_KEY)
    )
    _record_ledger_repairs(books, original_legs, rules)

    legs_with_repairs = lookup(original_legs, books.read(REPAIRS), LEDGER_KEY)
    legs = stage_compressed(
        legs_with_repairs.selectExpr(
            "* EXCEPT (ledger)", "coalesce(master, ledger) AS ledger"
        )
    )
    repair_summary = aggregate(
        legs,
        VOUCHER_KEY,
        mapped_legs=f"count_if(action = {MAP})",
        created_legs=f"count_if(action = {CREATE})",
        party_name="min(IF(role = 'party', ledger, NULL))",
    )
    repaired_vouchers = pending.drop("party_name").join(
        repair_summary, list(VOUCHER_KEY)
    )
    validated = stage_compressed(
        imports.validate_vouchers(repaired_vouchers, legs, books.read(LEDGERS))
    )
    outcomes = stage_compressed(
        imports.assign_import_outcomes(validated, books.read(VOUCHERS))
    )

    counts = count_by(outcomes, "outcome")
    if counts.keys() - {"ledger_not_found"}:
        accepted = outcomes.filter("outcome = 'imported'")
        inserts = accepted.filter("is_new")
        count_deltas = with_columns(accepted, imported="1L", refused="-1L")
        totals = aggregate(
            union_all([books.read(IMPORT_COUNTS), count_deltas]),
            ["company_id", "voucher_type"],
            imported="sum(imported)",
            refused="sum(refused)",
        )
        books.commit(
            [
                *build_insert_changes(
                    inserts, imports.select_voucher_legs(inserts, legs, VOUCHER_KEY)
                ),
                Change(
                    REJECTED_VOUCHERS,
                    outcomes.filter("outcome <> 'imported'"),
                    replacing=outcomes,
                ),
                Change(REJECTED_LEGS, legs.limit(0), replacing=accepted),
                Change(IMPORT_COUNTS, totals, rewrite=True),
            ]
        )
    log.info("vouchers offered again: %s", counts)
    return outcomes.select(
        *VOUCHER_KEY, "guid", "mapped_legs", "created_legs", "outcome"
    )
