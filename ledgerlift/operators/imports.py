"""Determine the import outcome of each incoming voucher against the vouchers already booked.

A *version* is a snapshot of an invoice from one incremental export. Booked vouchers from the
original export have a null ``exported_at``, which is treated as older than any version.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerlift.entities import INVOICES
from ledgerlift.functions import money
from ledgerlift.operators import voucher_parts, vouchers
from ledgerlift.operators.checks import VOUCHER_NUMBER_KEY
from ledgerlift.operators.cleaning import build_clean_table
from ledgerlift.operators.frames import aggregate, with_columns, union_all
from ledgerlift.operators.masters import LEDGER_KEY
from ledgerlift.operators.skew import (
    BLOCK_COLUMN,
    lookup,
    position_block,
    running_totals,
    sparse_lookup,
)
from ledgerlift.operators.vouchers import VOUCHER_KEY
from ledgerlift.rules import DEFAULT_RULES, Rules
from ledgerlift.storage import stage
from ledgerlift.voucher_types import SALES

VERSION_COLUMNS = ("exported_at",)
GUID_KEY = ("company_id", "guid")
VERSION_KEY = (*GUID_KEY, *VERSION_COLUMNS)
INVOICE_KEY = ("company_id", "invoice_id")


def clean_feed_lines(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate redelivered rows in the incremental feed and clean its invoice lines."""
    return build_clean_table(
        feed.dropDuplicates(["company_id", "row_id"]), INVOICES, rules
    )


def mark_as_original(df: DataFrame) -> DataFrame:
    """Mark rows as coming from the original export."""
    return with_columns(df, exported_at="CAST(NULL AS timestamp_ntz)")


def versions(lines: DataFrame) -> DataFrame:
    """Build one sales voucher, with totals, per invoice and export."""
    return vouchers.build_headers_with_totals(SALES, lines, version=VERSION_COLUMNS)


def version_legs(lines: DataFrame) -> DataFrame:
    """Build the legs of the vouchers returned by ``versions``."""
    return vouchers.post(SALES, lines, version=VERSION_COLUMNS)


def select_voucher_legs(
    chosen: DataFrame, legs: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi-join ``legs`` to the ``chosen`` vouchers, splitting large ones into blocks to limit skew."""
    blocks = chosen.selectExpr(
        *key, f"explode(sequence(0, {position_block('legs')})) AS {BLOCK_COLUMN}"
    )
    legs_with_block = with_columns(legs, **{BLOCK_COLUMN: position_block("leg_no")})
    return lookup(legs_with_block, blocks, [*key, BLOCK_COLUMN], how="left_semi").drop(
        BLOCK_COLUMN
    )


def add_new(offered: DataFrame, booked: DataFrame) -> DataFrame:
    """Mark the earliest version of each unbooked invoice as ``added`` and all others as ``skipped``."""
    earliest = aggregate(offered, GUID_KEY, winner="min(exported_at)")
    new_invoices = earliest.join(booked, list(GUID_KEY), "left_anti")
    return with_columns(
        lookup(offered, new_invoices, GUID_KEY),
        outcome="IF(exported_at = winner, 'added', 'skipped')",
    ).drop("winner")


def replace_existing(offered: DataFrame, booked: DataFrame) -> DataFrame:
    """Assign upsert outcomes: the latest version of each invoice is ``added`` or ``replaced``.

    Older versions are ``skipped``. The latest is also skipped if the same or a newer version is
    already booked, so exports can safely arrive out of order or more than once.
    """
    latest = aggregate(offered, GUID_KEY, winner="max(exported_at)")
    existing = aggregate(
        booked, GUID_KEY, held_since="max(exported_at)", is_held="true"
    )
    invoice_states = latest.join(existing, list(GUID_KEY), "left")
    return with_columns(
        lookup(offered, invoice_states, GUID_KEY),
        outcome="""CASE WHEN exported_at < winner OR exported_at <= held_since THEN 'skipped'
                        WHEN is_held THEN 'replaced' ELSE 'added' END""",
    ).drop("winner", "held_since", "is_held")


def _first_voucher_per_number(offered: DataFrame, booked: DataFrame) -> DataFrame:
    """Return the first voucher for each incoming type and number, ranking booked vouchers first."""
    sort_key = "struct(is_offer, exported_at, header_row, guid, document_id)"
    offered = offered.filter("voucher_number IS NOT NULL")
    existing = lookup(
        booked,
        offered.select(*VOUCHER_NUMBER_KEY).distinct(),
        VOUCHER_NUMBER_KEY,
        how="left_semi",
    )
    candidates = union_all(
        [
            with_columns(existing, is_offer="false"),
            with_columns(offered, is_offer="true"),
        ]
    )
    return aggregate(candidates, VOUCHER_NUMBER_KEY, holder=f"min({sort_key})")


def ignore_duplicates(offered: DataFrame, booked: DataFrame) -> DataFrame:
    """Mark the first version with each unbooked voucher number as ``added``.

    Others are marked ``no_number``, or as a ``duplicate`` of the invoice in ``kept_invoice_id``.
    """
    is_first = (
        "holder.is_offer AND holder.guid = guid AND holder.exported_at = exported_at"
    )
    return with_columns(
        lookup(offered, _first_voucher_per_number(offered, booked), VOUCHER_NUMBER_KEY),
        outcome=f"""CASE WHEN voucher_number IS NULL THEN 'no_number'
                         WHEN {is_first} THEN 'added' ELSE 'duplicate' END""",
        kept_invoice_id=f"IF({is_first}, NULL, holder.document_id)",
    ).drop("holder")


def _find_legs_without_master(legs: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Return the ``legs`` whose ledger is not in ``ledgers``, looking up each name only once."""
    ledger_names = legs.select(*LEDGER_KEY).distinct()
    missing_ledgers = lookup(
        ledger_names, ledgers.select(*LEDGER_KEY), LEDGER_KEY, how="left_anti"
    )
    return sparse_lookup(legs, missing_ledgers, LEDGER_KEY, how="left_semi")


def select_legs_to_validate(
    headers: DataFrame, lines: DataFrame, ledgers: DataFrame
) -> DataFrame:
    """Select the legs from ``voucher_parts`` that ``validate_vouchers`` needs.

    Lines are checked against ``ledgers`` first, and only one failing line is kept per document.
    """
    unmatched_legs = _find_legs_without_master(
        voucher_parts.legs_of_lines(lines), ledgers
    )
    failed_documents = aggregate(
        unmatched_legs, voucher_parts.LINE_JOIN_KEY, ledger="min(ledger)"
    )
    failed_legs = sparse_lookup(
        voucher_parts.documents(headers),
        failed_documents,
        voucher_parts.LINE_JOIN_KEY,
        "inner",
    )
    return union_all([failed_legs, voucher_parts.build_header_legs(headers)]).select(
        *VOUCHER_KEY, "ledger"
    )


def validate_vouchers(
    offered: DataFrame, legs: DataFrame, ledgers: DataFrame
) -> DataFrame:
    """Add a ``fault`` column with each voucher's first validation error, or null if it is valid."""
    missing_ledger_flags = aggregate(
        _find_legs_without_master(legs, ledgers), VOUCHER_KEY, lacks_ledger="true"
    )
    return with_columns(
        sparse_lookup(offered, missing_ledger_flags.dropna(), VOUCHER_KEY),
        fault=f"""CASE WHEN voucher_date IS NULL THEN 'invalid_date'
                       WHEN legs = 0 THEN 'no_legs'
                       WHEN lacks_ledger THEN 'ledger_not_found'
                       WHEN {money.beyond_tolerance("debit - credit")} THEN 'unbalanced' END""",
    ).drop("lacks_ledger")


def _find_duplicates(valid_vouchers: DataFrame, booked: DataFrame) -> DataFrame:
    """Return the ``valid_vouchers`` whose type and number are already used by another voucher.

    Keys are hashed and counted first, so only vouchers that share a hash are compared.
    """
    candidates = union_all(
        [
            with_columns(valid_vouchers, offered="true"),
            with_columns(booked, offered="false"),
        ]
    )
    candidates = candidates.filter("voucher_number IS NOT NULL").selectExpr(
        *VOUCHER_NUMBER_KEY,
        *("offered", "exported_at", "header_row", "guid", "document_id"),
        f"xxhash64({', '.join(VOUCHER_NUMBER_KEY)}) AS digest",
    )
    duplicate_hashes = aggregate(candidates, ["digest"], claims="count(*)").filter(
        "claims > 1"
    )
    hash_matches = stage(
        sparse_lookup(candidates, duplicate_hashes, ["digest"], how="left_semi").drop(
            "digest"
        )
    )
    incoming = hash_matches.filter("offered")
    joined = lookup(
        incoming,
        _first_voucher_per_number(incoming, hash_matches.filter("NOT offered")),
        VOUCHER_NUMBER_KEY,
    )
    return joined.filter("NOT holder.header_row <=> header_row OR holder.guid <> guid")


def assign_import_outcomes(validated: DataFrame, booked: DataFrame) -> DataFrame:
    """Set each validated voucher's ``outcome`` to its ``fault``, ``duplicate`` or ``imported``.

    ``is_new`` is false for vouchers already booked by an earlier run or a repair.
    """
    duplicate_key = [*VOUCHER_KEY, "guid", "voucher_number"]
    duplicates = _find_duplicates(validated.filter("fault IS NULL"), booked)
    flagged = sparse_lookup(
        validated,
        aggregate(duplicates, duplicate_key, is_duplicate="true"),
        duplicate_key,
    )
    booked_key = [*VOUCHER_KEY, "guid"]
    existing = aggregate(booked, booked_key, is_booked="true")
    return with_columns(
        flagged.join(existing, booked_key, "left"),
        outcome="""CASE WHEN is_booked THEN 'imported'
                        WHEN fault IS NOT NULL THEN fault
                        WHEN is_duplicate THEN 'duplicate'
                        ELSE 'imported' END""",
        is_new="is_booked IS NULL",
    ).drop("fault", "is_duplicate", "is_booked")


def export_changes(originals: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare the header and legs of each version in ``feed`` with the invoice's previous state."""
    affected_originals = lookup(
        originals, feed.select(*INVOICE_KEY).distinct(), INVOICE_KEY, "left_semi"
    )
    lines = union_all([mark_as_original(affected_originals), feed])
    legs = stage(
        vouchers.post(SALES, lines, {"invoice_id": "invoice_id"}, VERSION_COLUMNS)
    )

    # A sales voucher has exactly one party leg, which contains all the header fields to compare.
    header_expr = (
        "struct(voucher_number, voucher_date, ledger, -amount AS amount) AS header"
    )
    headers = legs.filter("role = 'party'").selectExpr(
        *VERSION_KEY, "invoice_id", header_expr
    )
    states = stage(
        running_totals(headers, GUID_KEY, order=VERSION_COLUMNS, state_no="1L")
    )

    # Emit each leg for its own state and the next, so an unchanged leg appears twice in a state.
    state_key = [*GUID_KEY, "state_no"]
    legs = lookup(legs, states.select(*VERSION_KEY, "state_no"), VERSION_KEY)
    leg_columns = ("leg_no", "ledger", "amount")
    exploded_legs = legs.selectExpr(
        *GUID_KEY, *leg_columns, "explode(array(state_no, state_no + 1)) AS compared"
    ).withColumnRenamed("compared", "state_no")
    leg_counts = aggregate(exploded_legs, [*state_key, *leg_columns], states="count(*)")
    leg_changes = aggregate(leg_counts, state_key, legs_differ="min(states) < 2")

    previous_states = states.selectExpr(
        *GUID_KEY, "state_no + 1 AS state_no", "header AS earlier"
    )
    compared = (
        states.filter("exported_at IS NOT NULL")
        .join(previous_states, state_key, "left")
        .join(leg_changes, state_key)
    )
    return compared.selectExpr(
        "company_id",
        "invoice_id",
        "exported_at",
        """CASE WHEN earlier IS NULL THEN 'new'
                WHEN header <> earlier OR legs_differ THEN 'changed'
                ELSE 'unchanged' END AS change_kind""",
        "header <> earlier AS header_changed",
        "IF(earlier IS NULL, NULL, legs_differ) AS legs_changed",
        f"{money.as_total('header.amount - coalesce(earlier.amount, 0)')} AS total_change",
    )
