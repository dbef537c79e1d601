"""Declarative posting rules that map each type of export record to voucher legs.

All expressions are Spark SQL. Line legs and header fields read the entity's clean table; opening
and closing legs read the header fields.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from ledgerlift.entities import (
    BILLS,
    CREDIT_NOTES,
    INVOICES,
    JOURNALS,
    PAYMENTS,
    RECEIPTS,
    Entity,
)
from ledgerlift.functions.money import NULL_AMOUNT
from ledgerlift.functions.sql import literal

_NULL_STRING = "CAST(NULL AS string)"

IS_ITEM_LINE = "item_name IS NOT NULL"
_HAS_LOCAL_TAX = (
    f"{IS_ITEM_LINE} AND igst_rate <= 0 AND (cgst_rate > 0 OR sgst_rate > 0)"
)

# The tax that a line posts for each role, or null if none. Inter-state tax excludes local taxes.
POSTED_TAX = {
    "igst": f"IF({IS_ITEM_LINE} AND igst_rate > 0 AND igst <> 0, igst, NULL)",
    "cgst": f"IF({_HAS_LOCAL_TAX} AND cgst > 0, cgst, NULL)",
    "sgst": f"IF({_HAS_LOCAL_TAX} AND sgst > 0, sgst, NULL)",
}


@dataclass(frozen=True)
class Leg:
    """A debit or credit generated from a header or a line; omitted if its ``amount`` is null.

    Attributes:
        role: the purpose of the leg; unique within a voucher type.
        ledger: the ledger that it posts to.
        amount: the amount as written in the import file.
        is_debit: whether the import file marks it as a debit.
        inverted: whether the file's sign is opposite to the bookkeeping sign (debit positive).
    """

    role: str
    ledger: str
    amount: str
    is_debit: str
    inverted: bool = False

    @property
    def book_amount(self) -> str:
        """The amount in the bookkeeping sign convention (debit positive)."""
        return f"-({self.amount})" if self.inverted else self.amount


@dataclass(frozen=True, eq=False)
class VoucherType:
    """Rules for transforming an entity's rows into vouchers.

    Attributes:
        name: the type's name in the target books.
        entity: the source table.
        prefix: the prefix added to the document id in a voucher's guid.
        header: the voucher's fields, taken from its first row.
        opening_legs: the legs that precede the line legs; every voucher has all of them.
        line_legs: the legs that each line may generate.
        closing_leg: an optional leg that follows the line legs.
        line_value: each line's contribution to the voucher amount, if the header has no amount.
        per_row: whether to build one voucher per row, rather than one per document id.
        needs_id: whether rows without a document id are skipped.
    """

    name: str
    entity: Entity
    prefix: str
    header: Mapping[str, str]
    opening_legs: tuple[Leg, ...] = ()
    line_legs: tuple[Leg, ...] = ()
    closing_leg: Leg | None = None
    line_value: str | None = None
    per_row: bool = False
    needs_id: bool = True

    def __repr__(self) -> str:
        return self.name

    @property
    def header_legs(self) -> tuple[Leg, ...]:
        """The legs that occur at most once per voucher."""
        return (
            (*self.opening_legs, self.closing_leg)
            if self.closing_leg
            else self.opening_legs
        )


def _build_bill_reference(
    bill_type: str, name: str, amount: str, given: str = "true"
) -> dict[str, str]:
    """Build the fields of the bill that the party leg raises or settles; null unless ``given``."""
    fields = {"bill_type": literal(bill_type), "bill_name": name, "bill_amount": amount}
    return {field: f"IF({given}, {value}, NULL)" for field, value in fields.items()}


def _build_item_leg(ledger: str) -> Leg:
    return Leg("item", ledger, f"IF({IS_ITEM_LINE}, item_total, NULL)", "true")


def _invert_legs(*legs: Leg) -> tuple[Leg, ...]:
    return tuple(replace(leg, inverted=True) for leg in legs)


_PARTY_CREDIT_LEG = Leg("party", "party_name", "-amount", "false")
_ROUND_OFF_LEG = Leg(
    "round_off", "round_off_ledger", "nullif(round_off, 0)", "round_off > 0"
)
_TAX_CHARGE_LEGS = tuple(
    Leg(role, f"{role}_ledger", tax, "true") for role, tax in POSTED_TAX.items()
)
_TAX_REVERSAL_LEGS = tuple(
    Leg(role, f"{role}_ledger", f"-{tax}", "false", inverted=True)
    for role, tax in POSTED_TAX.items()
)

# The import file credits the customer on a sale, so all sales legs are inverted.
SALES = VoucherType(
    name="Sales",
    entity=INVOICES,
    prefix="SAL-",
    header={
        "voucher_number": "invoice_number",
        "voucher_date": "invoice_date",
        "party_name": "customer_name",
        "narration": "notes",
        "amount": "total",
        "round_off": "round_off",
        "round_off_ledger": "round_off_ledger",
        **_build_bill_reference("New Ref", "invoice_number", "-total"),
    },
    opening_legs=_invert_legs(_PARTY_CREDIT_LEG),
    line_legs=_invert_legs(_build_item_leg("sales_ledger"), *_TAX_CHARGE_LEGS),
    closing_leg=replace(_ROUND_OFF_LEG, inverted=True),
)

PURCHASE = VoucherType(
    name="Purchase",
    entity=BILLS,
    prefix="PUR-",
    header={
        "voucher_number": "bill_number",
        "voucher_date": "bill_date",
        "party_name": "vendor_name",
        "narration": "vendor_notes",
        "amount": "total",
        "round_off": "adjustment",
        "round_off_ledger": "round_off_ledger",
        **_build_bill_reference("New Ref", "bill_number", "-total"),
    },
    opening_legs=(_PARTY_CREDIT_LEG,),
    line_legs=(_build_item_leg("purchase_ledger"), *_TAX_CHARGE_LEGS),
    closing_leg=_ROUND_OFF_LEG,
)

CREDIT_NOTE = VoucherType(
    name="Credit Note",
    entity=CREDIT_NOTES,
    prefix="CRN-",
    header={
        "voucher_number": "credit_note_number",
        "voucher_date": "credit_note_date",
        "party_name": "customer_name",
        "narration": "reason",
        "amount": "total",
        **_build_bill_reference(
            "Agst Ref",
            "associated_invoice_number",
            "-total",
            given="associated_invoice_number IS NOT NULL",
        ),
    },
    line_legs=(_build_item_leg("return_ledger"), *_TAX_REVERSAL_LEGS),
    closing_leg=_PARTY_CREDIT_LEG,
)

RECEIPT = VoucherType(
    name="Receipt",
    entity=RECEIPTS,
    prefix="RCP-",
    header={
        "voucher_number": "payment_number",
        "voucher_date": "payment_date",
        "party_name": "customer_name",
        "narration": "description",
        "amount": "amount",
        "bank_ledger": "deposit_ledger",
        **_build_bill_reference(
            "Agst Ref",
            "invoice_number",
            "-amount_applied_to_invoice",
            given="invoice_number IS NOT NULL AND amount_applied_to_invoice <> 0",
        ),
    },
    opening_legs=(Leg("bank", "bank_ledger", "amount", "true"), _PARTY_CREDIT_LEG),
    per_row=True,
)

PAYMENT = VoucherType(
    name="Payment",
    entity=PAYMENTS,
    prefix="PAY-",
    header={
        "voucher_number": "payment_number",
        "voucher_date": "payment_date",
        "party_name": "vendor_name",
        "narration": "description",
        "amount": "amount",
        "bank_ledger": "paid_through_ledger",
        **_build_bill_reference(
            "Agst Ref",
            "bill_number",
            "bill_amount",
            given="bill_number IS NOT NULL AND bill_amount <> 0",
        ),
    },
    opening_legs=(
        Leg("party", "party_name", "amount", "true"),
        Leg("bank", "bank_ledger", "-amount", "false"),
    ),
    per_row=True,
)

JOURNAL = VoucherType(
    name="Journal",
    entity=JOURNALS,
    prefix="JRN-",
    header={
        "voucher_number": "journal_number",
        "voucher_date": "journal_date",
        "party_name": _NULL_STRING,
        "narration": "notes",
        "bill_type": _NULL_STRING,
        "bill_name": _NULL_STRING,
        "bill_amount": NULL_AMOUNT,
    },
    line_legs=(
        Leg("debit", "account", "IF(debit > 0, debit, NULL)", "true"),
        Leg("credit", "account", "IF(credit > 0, -credit, NULL)", "false"),
    ),
    line_value="greatest(debit, 0)",
)

TRADE_TYPES = (SALES, PURCHASE, CREDIT_NOTE)
SETTLEMENT_TYPES = (RECEIPT, PAYMENT)
TYPES_WITH_PARTY = (*TRADE_TYPES, *SETTLEMENT_TYPES)
ITEMIZED_TYPES = (SALES, PURCHASE, RECEIPT, PAYMENT, CREDIT_NOTE, JOURNAL)


def _build_summary_leg(role: str, ledger: str, is_debit: bool) -> Leg:
    if is_debit:
        return Leg(role, ledger, "-amount", "true", inverted=True)
    return Leg(role, ledger, "amount", "false", inverted=True)


def _build_summary_type(
    itemized: VoucherType,
    contra_ledger: str,
    *,
    party_debited: bool,
    party_first: bool,
    bill: str | None,
) -> VoucherType:
    """Build a type's two-leg form: the party against ``contra_ledger``, with debits negative.

    The party leg settles the bill named in column ``bill``, or raises a new bill if that is None.
    """
    shared_fields = ("voucher_number", "voucher_date", "party_name", "amount")
    header = {field: itemized.header[field] for field in shared_fields}
    bill_type, bill_name = (
        ("Agst Ref", bill) if bill else ("New Ref", header["voucher_number"])
    )
    bill_amount = f"-{header['amount']}" if party_debited else header["amount"]
    party_leg = _build_summary_leg("party", "party_name", party_debited)
    contra_leg = _build_summary_leg("contra", literal(contra_ledger), not party_debited)
    return replace(
        itemized,
        header={**header, **_build_bill_reference(bill_type, bill_name, bill_amount)},
        opening_legs=(
            (party_leg, contra_leg) if party_first else (contra_leg, party_leg)
        ),
        line_legs=(),
        closing_leg=None,
        needs_id=not itemized.per_row,
    )


SUMMARY_SALES = _build_summary_type(
    SALES, "Sales", party_debited=True, party_first=True, bill=None
)
SUMMARY_PURCHASE = _build_summary_type(
    PURCHASE, "Purchase", party_debited=False, party_first=True, bill=None
)
SUMMARY_CREDIT_NOTE = _build_summary_type(
    CREDIT_NOTE,
    "Sales",
    party_debited=False,
    party_first=False,
    bill="credit_note_number",
)
SUMMARY_RECEIPT = _build_summary_type(
    RECEIPT, "Bank", party_debited=False, party_first=False, bill="invoice_number"
)
SUMMARY_PAYMENT = _build_summary_type(
    PAYMENT, "Bank", party_debited=True, party_first=True, bill="bill_number"
)
SUMMARY_JOURNAL = replace(
    JOURNAL,
    line_legs=_invert_legs(
        *(replace(leg, amount=f"-{leg.amount}") for leg in JOURNAL.line_legs)
    ),
)

SUMMARY_TRADE_TYPES = (SUMMARY_SALES, SUMMARY_PURCHASE, SUMMARY_CREDIT_NOTE)
SUMMARY_SETTLEMENT_TYPES = (SUMMARY_RECEIPT, SUMMARY_PAYMENT)
SUMMARY_TYPES = (*SUMMARY_TRADE_TYPES, *SUMMARY_SETTLEMENT_TYPES, SUMMARY_JOURNAL)
