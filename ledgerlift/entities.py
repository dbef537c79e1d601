"""The tables of a bookkeeping export: their files, columns and kinds of cell."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame


class ColumnType(Enum):
    """How the cells of a column are read."""

    ID = auto()
    TEXT = auto()
    CODE = auto()
    NUMBER = auto()
    QUANTITY = auto()
    DATE = auto()


ID, TEXT, CODE, NUMBER, QUANTITY, DATE = ColumnType


@dataclass(frozen=True, eq=False)
class Entity:
    """One export table. Every row also has a ``company_id`` and a rising ``row_id``.

    Attributes:
        name: the table's name.
        file_name: the file that holds it in a backup.
        columns: its columns in export order, with their kinds.
        required: the columns without which a backup file is of no use.
        identity: the clean table's name or id, without which a row yields no ledger or voucher.
        control_column: the amount whose sum proves that nothing was lost on the way.
        date_column: the row's own date; masters have none.
    """

    name: str
    file_name: str
    columns: Mapping[str, ColumnType]
    required: tuple[str, ...]
    identity: str
    control_column: str
    date_column: str | None = None

    def __repr__(self) -> str:
        return self.name

    def columns_of(self, *kinds: ColumnType) -> list[str]:
        """The columns of the given kinds."""
        return [name for name, kind in self.columns.items() if kind in kinds]

    @property
    def landed_columns(self) -> dict[str, str]:
        """The types of the landed table: numeric ids, and every other cell as exported."""
        cells = {
            name: "bigint" if kind is ID else "string"
            for name, kind in self.columns.items()
        }
        return {"row_id": "bigint", "company_id": "bigint", **cells}

    @property
    def landed_schema(self) -> str:
        """``landed_columns`` as a schema."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.landed_columns.items()
        )


TableLoader = Callable[[Entity], DataFrame]
"""Gives the table of each entity at one stage: raw, typed or clean."""


def _required_columns(
    columns: Mapping[str, ColumnType], *optional: str
) -> tuple[str, ...]:
    return tuple(name for name in columns if name not in optional)


_ACCOUNT_COLUMNS = {
    "account_id": ID,
    "account_name": TEXT,
    "account_code": CODE,
    "description": TEXT,
    "account_type": TEXT,
    "account_status": TEXT,
    "currency": TEXT,
    "parent_account": TEXT,
    "opening_balance": NUMBER,
}
_CONTACT_COLUMNS = {
    "contact_id": ID,
    "created_time": DATE,
    "last_modified_time": DATE,
    "display_name": TEXT,
    "company_name": TEXT,
    "first_name": TEXT,
    "last_name": TEXT,
    "email_id": TEXT,
    "phone": TEXT,
    "mobile_phone": TEXT,
    "status": TEXT,
    "gst_treatment": TEXT,
    "gstin": TEXT,
    "billing_address": TEXT,
    "billing_street2": TEXT,
    "billing_city": TEXT,
    "billing_state": TEXT,
    "billing_country": TEXT,
    "billing_code": CODE,
    "shipping_address": TEXT,
    "shipping_street2": TEXT,
    "shipping_city": TEXT,
    "shipping_state": TEXT,
    "shipping_country": TEXT,
    "shipping_code": CODE,
    "opening_balance": NUMBER,
    "notes": TEXT,
}
_OPTIONAL_CONTACT_COLUMNS = (
    "created_time",
    "last_modified_time",
    "first_name",
    "last_name",
    "notes",
)
_CUSTOMER_COLUMNS = {
    **_CONTACT_COLUMNS,
    "place_of_contact": TEXT,
    "credit_limit": NUMBER,
}
_VENDOR_COLUMNS = {
    **_CONTACT_COLUMNS,
    "vendor_bank_account_number": CODE,
    "vendor_bank_name": TEXT,
    "vendor_bank_code": TEXT,
}
_BUYER_COLUMNS = {
    "customer_id": ID,
    "customer_name": TEXT,
    "gst_treatment": TEXT,
    "gstin": TEXT,
    "place_of_supply": TEXT,
    "supplier_gst_registration_number": TEXT,
    "billing_address": TEXT,
    "billing_street2": TEXT,
    "billing_state": TEXT,
    "billing_country": TEXT,
    "shipping_address": TEXT,
    "shipping_street2": TEXT,
    "shipping_state": TEXT,
    "shipping_country": TEXT,
}
_TAX_COLUMNS = dict.fromkeys(
    ("cgst_rate", "sgst_rate", "igst_rate", "cgst", "sgst", "igst", "cess"), NUMBER
)
_SALES_LINE_COLUMNS = {
    "item_name": TEXT,
    "item_desc": TEXT,
    "hsn_sac": CODE,
    "account": TEXT,
    "quantity": QUANTITY,
    "usage_unit": TEXT,
    "item_price": NUMBER,
    "item_total": NUMBER,
    **_TAX_COLUMNS,
}
_REQUIRED_TRADE_COLUMNS = ("total", "account", "item_total")
_REQUIRED_SALES_COLUMNS = ("customer_id", "customer_name", *_REQUIRED_TRADE_COLUMNS)
_REQUIRED_PAYMENT_COLUMNS = ("payment_number", "payment_date", "amount")

ACCOUNTS = Entity(
    name="account_chart",
    file_name="Chart_of_Accounts.csv",
    columns=_ACCOUNT_COLUMNS,
    required=_required_columns(_ACCOUNT_COLUMNS, "opening_balance"),
    identity="ledger_name",
    control_column="opening_balance",
)

CUSTOMERS = Entity(
    name="customer_contacts",
    file_name="Contacts.csv",
    columns=_CUSTOMER_COLUMNS,
    required=_required_columns(_CUSTOMER_COLUMNS, *_OPTIONAL_CONTACT_COLUMNS),
    identity="party_name",
    control_column="opening_balance",
)

VENDORS = Entity(
    name="vendor_contacts",
    file_name="Vendors.csv",
    columns=_VENDOR_COLUMNS,
    required=_required_columns(_VENDOR_COLUMNS, *_OPTIONAL_CONTACT_COLUMNS),
    identity="party_name",
    control_column="opening_balance",
)

ITEMS = Entity(
    name="stock_items",
    file_name="Item.csv",
    columns={
        "item_name": TEXT,
        "item_type": TEXT,
        "sku": TEXT,
        "hsn_sac": CODE,
        "usage_unit": TEXT,
        "rate": NUMBER,
    },
    required=("item_name",),
    identity="item_name",
    control_column="rate",
)

INVOICES = Entity(
    name="invoice_lines",
    file_name="Invoice.csv",
    columns={
        "invoice_id": ID,
        "invoice_number": TEXT,
        "invoice_date": DATE,
        "due_date": DATE,
        "invoice_status": TEXT,
        **_BUYER_COLUMNS,
        "notes": TEXT,
        "shipping_charge": NUMBER,
        "round_off": NUMBER,
        "total": NUMBER,
        "balance": NUMBER,
        **_SALES_LINE_COLUMNS,
    },
    required=("invoice_id", "invoice_number", "invoice_date", *_REQUIRED_SALES_COLUMNS),
    identity="invoice_id",
    control_column="item_total",
    date_column="invoice_date",
)

BILLS = Entity(
    name="bill_lines",
    file_name="Bill.csv",
    columns={
        "bill_id": ID,
        "bill_number": TEXT,
        "bill_date": DATE,
        "due_date": DATE,
        "bill_status": TEXT,
        "vendor_name": TEXT,
        "gst_treatment": TEXT,
        "gstin": TEXT,
        "source_of_supply": TEXT,
        "destination_of_supply": TEXT,
        "vendor_notes": TEXT,
        "adjustment": NUMBER,
        "total": NUMBER,
        "balance": NUMBER,
        "item_name": TEXT,
        "description": TEXT,
        "hsn_sac": CODE,
        "account": TEXT,
        "quantity": QUANTITY,
        "usage_unit": TEXT,
        "rate": NUMBER,
        "item_total": NUMBER,
        **_TAX_COLUMNS,
    },
    required=(
        "bill_id",
        "bill_number",
        "bill_date",
        "vendor_name",
        *_REQUIRED_TRADE_COLUMNS,
    ),
    identity="bill_id",
    control_column="item_total",
    date_column="bill_date",
)

CREDIT_NOTES = Entity(
    name="credit_note_lines",
    file_name="Credit_Note.csv",
    columns={
        "credit_notes_id": ID,
        "credit_note_number": TEXT,
        "credit_note_date": DATE,
        "credit_note_status": TEXT,
        **_BUYER_COLUMNS,
        "associated_invoice_number": TEXT,
        "associated_invoice_date": DATE,
        "reason": TEXT,
        "round_off": NUMBER,
        "total": NUMBER,
        **_SALES_LINE_COLUMNS,
    },
    required=(
        "credit_notes_id",
        "credit_note_number",
        "credit_note_date",
        *_REQUIRED_SALES_COLUMNS,
    ),
    identity="credit_notes_id",
    control_column="item_total",
    date_column="credit_note_date",
)

RECEIPTS = Entity(
    name="customer_payments",
    file_name="Customer_Payment.csv",
    columns={
        "customer_payment_id": ID,
        "payment_number": TEXT,
        "payment_date": DATE,
        "customer_id": ID,
        "customer_name": TEXT,
        "payment_mode": TEXT,
        "description": TEXT,
        "deposit_to": TEXT,
        "amount": NUMBER,
        "unused_amount": NUMBER,
        "invoice_number": TEXT,
        "invoice_date": DATE,
        "amount_applied_to_invoice": NUMBER,
        "withholding_tax_amount": NUMBER,
    },
    required=(
        "customer_payment_id",
        "customer_id",
        "customer_name",
        "deposit_to",
        *_REQUIRED_PAYMENT_COLUMNS,
    ),
    identity="customer_payment_id",
    control_column="amount",
    date_column="payment_date",
)

PAYMENTS = Entity(
    name="vendor_payments",
    file_name="Vendor_Payment.csv",
    columns={
        "vendor_payment_id": ID,
        "payment_number": TEXT,
        "payment_date": DATE,
        "vendor_name": TEXT,
        "payment_mode": TEXT,
        "description": TEXT,
        "paid_through": TEXT,
        "amount": NUMBER,
        "unused_amount": NUMBER,
        "bill_number": TEXT,
        "bill_date": DATE,
        "bill_amount": NUMBER,
        "withholding_tax_amount": NUMBER,
    },
    required=(
        "vendor_payment_id",
        "vendor_name",
        "paid_through",
        *_REQUIRED_PAYMENT_COLUMNS,
    ),
    identity="vendor_payment_id",
    control_column="amount",
    date_column="payment_date",
)

JOURNALS = Entity(
    name="journal_lines",
    file_name="Journal.csv",
    columns={
        "journal_number": TEXT,
        "journal_date": DATE,
        "status": TEXT,
        "notes": TEXT,
        "item_order": TEXT,
        "account": TEXT,
        "description": TEXT,
        "debit": NUMBER,
        "credit": NUMBER,
    },
    required=("journal_number", "journal_date", "account", "debit", "credit"),
    identity="journal_number",
    control_column="debit",
    date_column="journal_date",
)

# In load order: masters first, and each kind of document before its payments.
MASTERS = (ACCOUNTS, ITEMS, CUSTOMERS, VENDORS)
TRANSACTIONS = (INVOICES, RECEIPTS, BILLS, PAYMENTS, CREDIT_NOTES, JOURNALS)
ENTITIES = (*MASTERS, *TRANSACTIONS)

# Stock items play no part in the itemized migration, so the clean layer leaves them out.
CLEAN_LAYER_ENTITIES = (ACCOUNTS, CUSTOMERS, VENDORS, *TRANSACTIONS)

# The files of a complete backup, in the order in which they are tried to find its root folder.
BACKUP_FILES = (
    "Chart_of_Accounts.csv",
    "Invoice.csv",
    "Contacts.csv",
    "Vendors.csv",
    "Customer_Payment.csv",
    "Vendor_Payment.csv",
    "Credit_Note.csv",
    "Journal.csv",
    "Bill.csv",
    "Sales_Order.csv",
    "Purchase_Order.csv",
    "Item.csv",
)

# The CSV headers of the columns that a backup does not call by their own name.
CSV_HEADERS = {
    "payment_date": "Date",
    "payment_mode": "Mode",
    "gstin": "GST Identification Number (GSTIN)",
    "place_of_supply": "Place of Supply(With State Code)",
    "place_of_contact": "Place of Contact(With State Code)",
}
