"""The summary profile: basic masters, stock items and two-leg vouchers.

This module reads typed tables, since the profile uses a party's person name rather than the
display name that the clean layer keeps.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ledgerlift.entities import ACCOUNTS, CUSTOMERS, TableLoader
from ledgerlift.functions import money
from ledgerlift.functions.sql import literal, literals, map_lookup
from ledgerlift.groups import CREDITORS, DEBTORS, PARTY_GROUPS, PRIMARY, SUSPENSE
from ledgerlift.operators import vouchers
from ledgerlift.operators.cleaning import parent_group
from ledgerlift.operators.frames import (
    aggregate,
    with_columns,
    union_all,
    build_and_union,
)
from ledgerlift.operators.masters import (
    LEDGER_KEY,
    PARTY_GROUP,
    PARTY_OPENING_BALANCE,
    union_contacts,
)
from ledgerlift.operators.skew import lookup
from ledgerlift.rules import DEFAULT_RULES, Rules
from ledgerlift.voucher_types import SUMMARY_TYPES, VoucherType

# Accounts with these names are not migrated as ledgers.
RESERVED_NAMES = ("TDS Payable", "TDS Receivable", "Sales", "Purchase")

# Parent group of each contra ledger.
CONTRA_GROUPS = {
    "Sales": "Sales Accounts",
    "Purchase": "Purchase Accounts",
    "Bank": "Bank Accounts",
}

# Unit of measure for all stock items.
STOCK_UNIT = "Nos"

PERSON_NAME = (
    "coalesce(nullif(concat_ws(' ', first_name, last_name), ''), company_name)"
)
CUSTOMER_KEY = ("company_id", "customer_id")


def exclude_reserved_accounts(accounts: DataFrame) -> DataFrame:
    """Filter out accounts with reserved names, which are not migrated as ledgers."""
    return accounts.filter(
        f"(account_name IN ({literals(RESERVED_NAMES)})) IS NOT TRUE"
    )


def account_ledgers(accounts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one ledger per non-reserved account, with its opening balance formatted as text."""
    return exclude_reserved_accounts(accounts).selectExpr(
        "row_id",
        "company_id",
        "account_name AS ledger_name",
        f"{parent_group(rules.summary_groups)} AS parent_group",
        "false AS bill_wise",
        f"{money.format_balance('opening_balance')} AS opening_text",
    )


def party_ledgers(load_typed: TableLoader) -> DataFrame:
    """Build one ledger per customer and vendor, using the person name or else the company name."""
    ledgers = union_contacts(load_typed).selectExpr(
        "party_type",
        "row_id",
        "company_id",
        "contact_id",
        f"{PERSON_NAME} AS ledger_name",
        f"{PARTY_GROUP} AS parent_group",
        "true AS bill_wise",
        "billing_address AS address",
        "IF(party_type = 'customer', billing_state, NULL) AS state",
        f"{money.format_balance(PARTY_OPENING_BALANCE)} AS opening_text",
    )
    return ledgers.filter("ledger_name IS NOT NULL")


def build_stock_masters(items: DataFrame) -> DataFrame:
    """Build the unit, stock group and stock item masters for each company.

    ``first_row`` is the first item row that references the master.
    """
    items_with_group = with_columns(
        items, stock_group=f"coalesce(item_type, {literal(PRIMARY)})"
    )
    groups = aggregate(
        items_with_group, ["company_id", "stock_group"], first_row="min(row_id)"
    )
    units = aggregate(groups, ["company_id"], first_row="min(first_row)")
    return union_all(
        [
            units.selectExpr(
                "company_id",
                "'UNIT' AS kind",
                f"{literal(STOCK_UNIT)} AS master_name",
                "first_row",
            ),
            groups.selectExpr(
                "company_id",
                "'STOCKGROUP' AS kind",
                "stock_group AS master_name",
                "first_row",
            ),
            items_with_group.selectExpr(
                "company_id",
                "'STOCKITEM' AS kind",
                "item_name AS master_name",
                "row_id AS first_row",
                "row_id",
                "stock_group AS parent",
                f"{literal(STOCK_UNIT)} AS base_unit",
            ),
        ]
    )


def get_canonical_names(customers: DataFrame, name_expr: str) -> DataFrame:
    """Return the last non-null ``name_expr``, by ``row_id``, for each company and customer id."""
    customer_names = customers.selectExpr(
        "company_id", "contact_id AS customer_id", "row_id", f"{name_expr} AS name"
    ).filter("customer_id IS NOT NULL AND name IS NOT NULL")
    return aggregate(
        customer_names, CUSTOMER_KEY, canonical_name="max_by(name, row_id)"
    )


def has_customer(kind: VoucherType) -> bool:
    """Return whether the party of this voucher type is a customer that can be looked up by id."""
    return "customer_id" in kind.entity.columns


def build_named_vouchers(kind: VoucherType, load_typed: TableLoader) -> DataFrame:
    """Build the vouchers of one type with totals, resolving customers to their ledger names.

    ``resolved`` flags whether the id was found; if not, the document's ``own_name`` is used.
    """
    if not has_customer(kind):
        return vouchers.build_headers_with_totals(kind, load_typed(kind.entity))
    headers = vouchers.build_headers_with_totals(
        kind, load_typed(kind.entity), {"customer_id": "customer_id"}
    )
    canonical_names = get_canonical_names(load_typed(CUSTOMERS), PERSON_NAME)
    return with_columns(
        lookup(
            headers.withColumnRenamed("party_name", "own_name"),
            canonical_names,
            CUSTOMER_KEY,
        ),
        party_name="coalesce(canonical_name, own_name)",
        resolved="canonical_name IS NOT NULL",
    )


def resolve_parties(load_typed: TableLoader) -> DataFrame:
    """Return the customer name resolution for each sale, credit note and receipt."""
    columns = (
        *vouchers.VOUCHER_KEY,
        "customer_id",
        "own_name",
        "party_name",
        "resolved",
    )
    return build_and_union(
        lambda kind: build_named_vouchers(kind, load_typed).selectExpr(*columns),
        filter(has_customer, SUMMARY_TYPES),
    )


def post_vouchers(load_typed: TableLoader, kinds: Iterable[VoucherType]) -> DataFrame:
    """Build both legs of each voucher of the given types, with bill details on the party leg."""
    bill_columns = ("bill_type", "bill_name")
    legs = build_and_union(
        lambda kind: vouchers.expand_legs(
            kind, build_named_vouchers(kind, load_typed), keep=bill_columns
        ),
        kinds,
    )
    return legs.selectExpr(
        "voucher_type",
        "header_row",
        "leg_no",
        "company_id",
        "voucher_date",
        "ledger",
        "is_debit",
        "amount",
        "IF(role = 'party', bill_type, NULL) AS bill_type",
        "IF(role = 'party', bill_name, NULL) AS bill_name",
    )


def derive_voucher_ledgers(
    kind: VoucherType, headers: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Derive the ledgers created by the files of one voucher type.

    ``headers`` is the ``build_named_vouchers`` output for ``source_df``. ``first_row`` is the first
    row that references a ledger.
    """
    if kind.line_legs:
        lines = vouchers.get_voucher_lines(kind, source_df)
        ledger_refs = lines.selectExpr(
            "company_id", "account AS ledger", "row_id AS used_at"
        )
        group_expr = literal(SUSPENSE)
    else:
        ledger_refs = with_columns(
            vouchers.expand_legs(kind, headers), used_at="header_row"
        )
        contra_group = map_lookup("ledger", CONTRA_GROUPS, SUSPENSE)
        party_group = literal(DEBTORS if has_customer(kind) else CREDITORS)
        group_expr = f"IF(bool_or(role = 'contra'), {contra_group}, {party_group})"
    ledgers = aggregate(
        ledger_refs.filter("ledger IS NOT NULL"),
        LEDGER_KEY,
        parent_group=group_expr,
        first_row="min(used_at)",
    )
    return with_columns(
        ledgers,
        voucher_type=literal(kind.name),
        bill_wise=f"parent_group IN ({literals(PARTY_GROUPS)})",
    )


def ledger_registry(load_typed: TableLoader) -> DataFrame:
    """Union ``derive_voucher_ledgers`` for all types; ``is_new`` flags ledgers with no master."""
    masters = union_all(
        ledgers.selectExpr("company_id", "ledger_name AS ledger", "true AS provided")
        for ledgers in (
            account_ledgers(load_typed(ACCOUNTS)),
            party_ledgers(load_typed),
        )
    ).distinct()
    voucher_ledgers = build_and_union(
        lambda kind: derive_voucher_ledgers(
            kind, build_named_vouchers(kind, load_typed), load_typed(kind.entity)
        ),
        SUMMARY_TYPES,
    )
    return voucher_ledgers.join(masters, list(LEDGER_KEY), "left").selectExpr(
        "company_id",
        "voucher_type",
        "ledger",
        "parent_group",
        "bill_wise",
        "provided IS NULL AS is_new",
    )
