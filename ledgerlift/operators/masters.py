"""Build master data for the itemized profile: ledger groups, account ledgers and party ledgers."""

from enum import Enum

from pyspark.sql import DataFrame

from ledgerlift.entities import ACCOUNTS, CUSTOMERS, VENDORS, TableLoader
from ledgerlift.functions import cells, money
from ledgerlift.functions.sql import literal, literals
from ledgerlift.groups import (
    CREDITORS,
    DEBTORS,
    PARTY_GROUPS,
    PREDEFINED_GROUPS,
    PRIMARY,
    SUSPENSE,
)
from ledgerlift.operators.frames import aggregate, with_columns, union_all
from ledgerlift.rules import DEFAULT_RULES, Rules

# Tax registration types supported by the target system. Unknown types default to the first.
REGISTRATION_TYPES = ("Regular", "Consumer", "Unregistered", "Composition", "SEZ")

LEDGER_KEY = ("company_id", "ledger")
PARTY_GROUP = f"IF(party_type = 'customer', {literal(DEBTORS)}, {literal(CREDITORS)})"

# Exports record vendor payables as positive, whereas the target system treats debits as positive.
PARTY_OPENING_BALANCE = "IF(party_type = 'vendor', -opening_balance, opening_balance)"


class MasterMode(Enum):
    """How an import handles a master whose name already exists in the company."""

    COMBINE = "combine"
    MODIFY = "modify"
    IGNORE = "ignore"


def union_contacts(load_table: TableLoader) -> DataFrame:
    """Union customers and vendors, tagging each row with its ``party_type``."""
    return union_all(
        [
            with_columns(load_table(CUSTOMERS), party_type="'customer'"),
            with_columns(load_table(VENDORS), party_type="'vendor'"),
        ]
    )


def build_ledger_groups(accounts: DataFrame) -> DataFrame:
    """Build the ledger groups used by each company's accounts, numbered in name order.

    Window partition size is bounded by the number of groups in the mapping.
    """
    mapped_accounts = accounts.filter(f"parent_group <> {literal(SUSPENSE)}")
    groups = mapped_accounts.selectExpr(
        "company_id", "parent_group AS group_name"
    ).distinct()
    return with_columns(
        groups,
        parent=f"IF(group_name IN ({literals(PREDEFINED_GROUPS)}), NULL, {literal(PRIMARY)})",
        sort_no="row_number() OVER (PARTITION BY company_id ORDER BY group_name)",
    )


def account_ledgers(accounts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one ledger per named account. Flags that do not apply to the account type are null."""
    is_bank_or_cash = "account_type IN ('Bank', 'Cash')"
    is_party = f"parent_group IN ({literals(PARTY_GROUPS)})"
    return accounts.filter("ledger_name IS NOT NULL").selectExpr(
        "row_id",
        "company_id",
        "ledger_name",
        "parent_group",
        "opening_balance",
        f"{literal(rules.currency)} AS currency",
        f"CASE WHEN {is_bank_or_cash} THEN false WHEN {is_party} THEN true END AS bill_wise",
        f"IF({is_bank_or_cash}, account_type = 'Cash', NULL) AS is_cash",
        f"IF({is_bank_or_cash}, account_type = 'Bank', NULL) AS is_bank",
        f"CASE WHEN {is_bank_or_cash} THEN NULL WHEN {is_party} THEN false END AS cost_centres",
        "description",
    )


def build_party_ledgers(
    load_clean: TableLoader, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one ledger per named customer and vendor, with address, contact, tax and bank details."""
    is_known_type = f"gst_treatment IN ({literals(REGISTRATION_TYPES)})"
    registration_type = (
        f"IF({is_known_type}, gst_treatment, {literal(REGISTRATION_TYPES[0])})"
    )
    has_bank = "bank_account IS NOT NULL AND bank_name IS NOT NULL"
    named_contacts = union_contacts(load_clean).filter("party_name IS NOT NULL")
    return named_contacts.selectExpr(
        "party_type",
        "row_id",
        "company_id",
        "party_name AS ledger_name",
        f"{PARTY_GROUP} AS parent_group",
        "true AS bill_wise",
        "opening_balance",
        "array_compact(array(billing_address, billing_street2)) AS address_lines",
        "billing_city AS city",
        "billing_state AS state",
        f"coalesce(billing_country, {literal(rules.default_country)}) AS country",
        "billing_code AS pincode",
        "phone",
        "mobile",
        "email",
        "gstin",
        f"IF(gstin IS NULL, NULL, {registration_type}) AS registration_type",
        f"IF(gstin IS NULL, NULL, {cells.extract_state_code('place_of_supply')}) AS place_code",
        f"IF({has_bank}, bank_account, NULL) AS bank_account",
        f"IF({has_bank}, bank_name, NULL) AS bank_name",
        f"IF({has_bank}, bank_code, NULL) AS bank_code",
    )


def build_account_candidates(load_clean: TableLoader) -> DataFrame:
    """Project account ledgers to the master import schema."""
    return account_ledgers(load_clean(ACCOUNTS)).selectExpr(
        "company_id",
        "ledger_name AS ledger",
        "'account' AS source_kind",
        "row_id",
        "parent_group",
        "CAST(NULL AS string) AS gstin",
        "CAST(NULL AS string) AS email",
        "opening_balance",
        "1L AS merged_rows",
        "1 AS load_order",
    )


def build_party_candidates(load_clean: TableLoader) -> DataFrame:
    """Project party ledgers to the ``build_account_candidates`` schema. Customers load before vendors."""
    return build_party_ledgers(load_clean).selectExpr(
        "company_id",
        "ledger_name AS ledger",
        "party_type AS source_kind",
        "row_id",
        "parent_group",
        "gstin",
        "email",
        f"{PARTY_OPENING_BALANCE} AS opening_balance",
        "1L AS merged_rows",
        "IF(party_type = 'customer', 2, 3) AS load_order",
    )


def merge_masters(candidates: DataFrame, mode: MasterMode) -> DataFrame:
    """Deduplicate ``candidates`` by company and name, ranking them by load order and row ID.

    ``COMBINE`` keeps the first record and sums the opening balances, ``MODIFY`` keeps the last, and
    ``IGNORE`` keeps the first unchanged. ``load_order`` always comes from the first record.
    """
    agg_func = "max_by" if mode is MasterMode.MODIFY else "min_by"
    agg_exprs = {
        name: f"{agg_func}({name}, struct(load_order, row_id))"
        for name in (
            "source_kind",
            "row_id",
            "parent_group",
            "gstin",
            "email",
            "opening_balance",
        )
    }
    if mode is MasterMode.COMBINE:
        agg_exprs["opening_balance"] = money.total("opening_balance")
    return aggregate(
        candidates,
        LEDGER_KEY,
        **agg_exprs,
        merged_rows="sum(merged_rows)",
        load_order="min(load_order)",
    )


def build_ledger_masters(load_clean: TableLoader) -> DataFrame:
    """Merge each company's account and party ledgers, summing the opening balances of duplicates."""
    candidates = union_all(
        [build_account_candidates(load_clean), build_party_candidates(load_clean)]
    )
    return merge_masters(candidates, MasterMode.COMBINE).drop("load_order")
