"""Data quality checks for vouchers and documents that would cause a failed or incorrect import."""

from pyspark.sql import DataFrame

from ledgerlift.entities import CREDIT_NOTES, INVOICES, TableLoader
from ledgerlift.functions import money
from ledgerlift.functions.sql import named
from ledgerlift.operators import vouchers
from ledgerlift.operators.frames import (
    aggregate,
    with_columns,
    findings,
    aggregate_grouping_sets,
    union_all,
    build_and_union,
)
from ledgerlift.operators.masters import LEDGER_KEY
from ledgerlift.operators.skew import lookup
from ledgerlift.operators.vouchers import VOUCHER_KEY
from ledgerlift.voucher_types import (
    CREDIT_NOTE,
    JOURNAL,
    POSTED_TAX,
    SALES,
    SETTLEMENT_TYPES,
    TRADE_TYPES,
    VoucherType,
)

VOUCHER_NUMBER_KEY = ("company_id", "voucher_type", "voucher_number")


def find_unbalanced_journals(journals: DataFrame) -> DataFrame:
    """Return journals whose exported debits and credits differ by more than the tolerance."""
    totals = aggregate(
        journals.filter("journal_number IS NOT NULL"),
        ["company_id", "journal_number"],
        line_count="count(*)",
        total_debit=money.total("debit"),
        total_credit=money.total("credit"),
    )
    compared = with_columns(
        totals, difference=money.as_total("total_debit - total_credit")
    )
    return compared.filter(money.beyond_tolerance("difference"))


def voucher_imbalance(voucher_totals: DataFrame) -> DataFrame:
    """Return vouchers whose legs do not sum to zero under the file or book sign convention."""
    differences = voucher_totals.selectExpr(
        *VOUCHER_KEY,
        "guid",
        "legs",
        f"{money.as_total('file_debit + file_credit')} AS file_difference",
        f"{money.as_total('debit - credit')} AS book_difference",
    )
    return differences.filter(
        " OR ".join(map(money.beyond_tolerance, ("file_difference", "book_difference")))
    )


def imbalance_causes(load_clean: TableLoader) -> DataFrame:
    """Break down each unbalanced trade voucher's ``shortfall`` (total minus other legs) by cause.

    The causes sum to the shortfall: unposted charges (``shipping``, ``cess``, a credit note's
    ``round_off``), ``unnamed_lines`` without an item, ``unposted_tax`` excluded by the tax rates,
    and an ``unexplained`` residual where the document is internally inconsistent.
    """
    posted_tax = " + ".join(f"coalesce({tax}, 0)" for tax in POSTED_TAX.values())
    causes = ("shipping", "cess", "round_off", "unnamed_lines", "unposted_tax")

    def compute_shortfalls(voucher_type: VoucherType) -> DataFrame:
        charges = {
            "shipping": "shipping_charge" if voucher_type is SALES else "0",
            "round_off": "round_off" if voucher_type is CREDIT_NOTE else "0",
            "posted_round_off": voucher_type.header.get("round_off", "0"),
        }
        headers = vouchers.headers(
            voucher_type,
            load_clean(voucher_type.entity),
            charges,
            posted=money.total(f"coalesce(item_leg, 0) + {posted_tax}"),
            cess=money.total("cess"),
            unnamed_lines=money.total("item_total", where="item_leg IS NULL"),
            unposted_tax=money.total(f"igst + cgst + sgst - ({posted_tax})"),
        )
        return headers.selectExpr(
            *VOUCHER_KEY,
            "guid",
            f"{money.as_total('amount - posted - posted_round_off')} AS shortfall",
            *named({cause: money.as_total(cause) for cause in causes}),
        )

    unbalanced = build_and_union(compute_shortfalls, TRADE_TYPES).filter(
        money.beyond_tolerance("shortfall")
    )
    return with_columns(
        unbalanced, unexplained=money.as_total(" - ".join(["shortfall", *causes]))
    )


def missing_ledgers(movements: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Return ledgers with postings but no master record. Legs with a null ledger are grouped."""
    referenced_ledgers = aggregate(
        movements,
        LEDGER_KEY,
        legs="sum(legs)",
        vouchers="count(DISTINCT voucher_type, header_row)",
        net_amount=money.total("debit - credit"),
        first_date="min(voucher_date)",
    )
    return referenced_ledgers.join(ledgers, list(LEDGER_KEY), "left_anti")


def find_misallocated_payments(load_clean: TableLoader) -> DataFrame:
    """Return payments that are booked more than once or allocate more to bills than was paid."""
    settlements = union_all(
        vouchers.headers(voucher_type, load_clean(voucher_type.entity)).selectExpr(
            *VOUCHER_KEY,
            "document_id AS payment_id",
            "amount",
            "IF(voucher_type = 'Receipt', -bill_amount, bill_amount) AS applied",
        )
        for voucher_type in SETTLEMENT_TYPES
    )
    payments = aggregate(
        settlements,
        ["voucher_type", "company_id", "payment_id"],
        row_count="count(*)",
        paid="min_by(amount, header_row)",
        booked=money.total("amount"),
        allocated=money.total("applied"),
    )
    compared = with_columns(
        payments, over_allocated=f"allocated - paid > {money.TOLERANCE}"
    )
    return compared.filter("row_count > 1 OR over_allocated")


def credit_note_links(load_clean: TableLoader) -> DataFrame:
    """Check that each credit note references exactly one invoice, matching on customer and date."""
    join_key = ("company_id", "original_number")
    invoices = vouchers.headers(
        SALES, load_clean(INVOICES), {"customer_id": "customer_id"}
    )
    # Invoice fields are only used when the number is unique, so an arbitrary value (min) is safe.
    invoices_by_number = aggregate(
        with_columns(invoices, original_number="voucher_number").filter(
            "original_number IS NOT NULL"
        ),
        join_key,
        matches="count(*)",
        original_id="min(document_id)",
        original_customer="min(customer_id)",
        original_date="min(voucher_date)",
    )
    reference_columns = {
        "customer_id": "customer_id",
        "original_number": "associated_invoice_number",
        "stated_date": "associated_invoice_date",
    }
    credit_notes = vouchers.headers(
        CREDIT_NOTE, load_clean(CREDIT_NOTES), reference_columns
    )
    return lookup(credit_notes, invoices_by_number, join_key).selectExpr(
        "company_id",
        "document_id AS credit_notes_id",
        "original_number",
        "coalesce(matches, 0) AS match_count",
        "IF(matches = 1, original_id, NULL) AS invoice_id",
        """CASE WHEN original_number IS NULL THEN 'unlinked'
                WHEN matches IS NULL THEN 'not_found'
                WHEN matches > 1 THEN 'ambiguous'
                WHEN customer_id <> original_customer THEN 'other_customer'
                WHEN stated_date <> original_date THEN 'date_differs'
                ELSE 'ok' END AS status""",
    )


def find_duplicate_numbers(headers: DataFrame) -> DataFrame:
    """Return duplicate voucher numbers per type and the amount lost by keeping only the first."""
    guids_and_parties = aggregate_grouping_sets(
        headers.filter("voucher_number IS NOT NULL"),
        [[*VOUCHER_NUMBER_KEY, "guid"], [*VOUCHER_NUMBER_KEY, "party_name"]],
        first_row="min(header_row)",
        amount="sum(amount)",
    )
    guid_order = "IF(guid IS NULL, NULL, first_row)"
    total_amount = money.total("amount", where="guid IS NOT NULL")
    return aggregate(
        guids_and_parties,
        VOUCHER_NUMBER_KEY,
        guid_count="count(guid)",
        party_count="count(party_name)",
        first_guid=f"min_by(guid, {guid_order})",
        lost_amount=money.as_total(f"{total_amount} - min_by(amount, {guid_order})"),
    ).filter("guid_count > 1")


def header_conflicts(load_clean: TableLoader) -> DataFrame:
    """Return the header columns whose values differ between a document's first and later lines."""

    def find_conflicts(voucher_type: VoucherType) -> DataFrame:
        fields = ["voucher_date"]
        if voucher_type in TRADE_TYPES:
            fields += ["voucher_number", "party_name", "amount"]
        conditions = {
            voucher_type.header[field]: f"NOT {voucher_type.header[field]} <=> {field}"
            for field in fields
        }
        lines = vouchers.lines_with_header(
            voucher_type, load_clean(voucher_type.entity)
        )
        return findings(lines, "column_name", conditions).selectExpr(
            *VOUCHER_KEY, "column_name", "row_id"
        )

    return aggregate(
        build_and_union(find_conflicts, (*TRADE_TYPES, JOURNAL)),
        ["voucher_type", "header_row", "column_name", "company_id"],
        differing_lines="count(*)",
        first_differing_row="min(row_id)",
    )
