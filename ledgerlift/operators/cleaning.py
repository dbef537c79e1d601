"""Cast and project raw export tables into the clean layer. No rows are dropped or merged."""

from functools import cache

from pyspark.sql import DataFrame

from ledgerlift.entities import (
    ACCOUNTS,
    BILLS,
    CREDIT_NOTES,
    CUSTOMERS,
    INVOICES,
    PAYMENTS,
    RECEIPTS,
    VENDORS,
    Entity,
    ColumnType,
    TableLoader,
)
from ledgerlift.functions import cells
from ledgerlift.functions.cells import CellFormat
from ledgerlift.functions.sql import literal, map_lookup, named
from ledgerlift.groups import SUSPENSE
from ledgerlift.rules import DEFAULT_RULES, GroupMapping, LedgerNames, Rules

_PARTY_PROJECTION = (
    "row_id",
    "company_id",
    "contact_id",
    "display_name AS party_name",
    "company_name",
    "email_id AS email",
    "phone",
    "mobile_phone AS mobile",
    "gstin",
    *(
        f"{address_type}_{field}"
        for address_type in ("billing", "shipping")
        for field in ("address", "street2", "city", "state", "country", "code")
    ),
)


def parse_cell(cell: str, column_type: ColumnType, cell_format: CellFormat) -> str:
    """Return a SQL expression that parses a raw cell, yielding null if it is blank or invalid."""
    cell = cells.nullify_tokens(cell, cell_format.null_tokens)
    match column_type:
        case ColumnType.NUMBER:
            return cells.number(cell, 2, cell_format.strip_thousands)
        case ColumnType.QUANTITY:
            return cells.number(cell, 4, cell_format.strip_thousands)
        case ColumnType.DATE:
            return cells.date(cell, cell_format.day_first, cell_format.date_formats)
        case ColumnType.CODE:
            return cells.code(cell)
        case _:
            return cells.text(cell)


def cast_columns(
    raw_df: DataFrame, entity: Entity, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cast each of the entity's columns to its declared type.

    Blank and invalid numbers default to 0, and columns missing from ``raw_df`` are treated as
    blank. IDs keep their input type. Columns outside the entity schema pass through and come first.
    """
    dtypes = dict(raw_df.dtypes)
    columns = {name: name for name in dtypes if name not in entity.columns}
    for name, column_type in entity.columns.items():
        value = parse_cell(
            name if name in dtypes else "CAST(NULL AS string)", column_type, rules.cells
        )
        if column_type is ColumnType.ID and dtypes.get(name, "string") != "string":
            value = name
        elif column_type in (ColumnType.NUMBER, ColumnType.QUANTITY):
            value = f"coalesce({value}, 0)"
        columns[name] = value
    return raw_df.selectExpr(*named(columns))


def parent_group(mapping: GroupMapping) -> str:
    """Return SQL that maps ``account_type`` to a ledger group, defaulting to suspense."""
    group_by_type = {
        account_type: group
        for group, types in mapping.items()
        for account_type in types
    }
    return map_lookup("account_type", group_by_type, SUSPENSE)


def _master_projections(rules: Rules) -> dict[Entity, tuple[str, ...]]:
    return {
        ACCOUNTS: (
            "row_id",
            "company_id",
            "account_id",
            "account_name AS ledger_name",
            "account_code",
            "description",
            "account_type",
            f"{parent_group(rules.account_groups)} AS parent_group",
            "account_status",
            "currency",
            "parent_account",
            "opening_balance",
        ),
        CUSTOMERS: (
            *_PARTY_PROJECTION,
            "credit_limit",
            "opening_balance",
            "status",
            "place_of_contact AS place_of_supply",
            "gst_treatment",
        ),
        VENDORS: (
            *_PARTY_PROJECTION,
            "opening_balance",
            "status",
            "gst_treatment",
            "vendor_bank_account_number AS bank_account",
            "vendor_bank_name AS bank_name",
            "vendor_bank_code AS bank_code",
        ),
    }


def _ledger_columns(names: LedgerNames) -> dict[Entity, dict[str, str]]:
    def with_default(column: str, default: str) -> str:
        return f"coalesce({column}, {literal(default)})"

    def build_tax_columns(*ledgers: str) -> dict[str, str]:
        return dict(
            zip(("cgst_ledger", "sgst_ledger", "igst_ledger"), map(literal, ledgers))
        )

    output_tax = build_tax_columns(
        names.output_cgst, names.output_sgst, names.output_igst
    )
    input_tax = build_tax_columns(names.input_cgst, names.input_sgst, names.input_igst)
    round_off = {"round_off_ledger": literal(names.round_off)}
    return {
        INVOICES: {
            "sales_ledger": with_default("account", names.sales),
            **output_tax,
            **round_off,
        },
        BILLS: {
            "purchase_ledger": with_default("account", names.purchases),
            **input_tax,
            **round_off,
        },
        CREDIT_NOTES: {
            "return_ledger": with_default("account", names.sales_returns),
            **output_tax,
        },
        RECEIPTS: {"deposit_ledger": with_default("deposit_to", names.cash)},
        PAYMENTS: {"paid_through_ledger": with_default("paid_through", names.cash)},
    }


def build_clean_table(
    raw_df: DataFrame, entity: Entity, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cast columns, then project masters to a fixed schema or add ledgers to transactions."""
    typed_df = cast_columns(raw_df, entity, rules)
    if projection := _master_projections(rules).get(entity):
        extra_columns = [
            name for name in raw_df.columns if name not in entity.landed_columns
        ]
        return typed_df.selectExpr(*projection, *extra_columns)
    return typed_df.selectExpr(
        "*", *named(_ledger_columns(rules.ledgers).get(entity, {}))
    )


def typed_tables(load_raw: TableLoader, rules: Rules = DEFAULT_RULES) -> TableLoader:
    """Return a memoized loader for an export's typed tables."""
    return cache(lambda entity: cast_columns(load_raw(entity), entity, rules))


def clean_tables(load_raw: TableLoader, rules: Rules = DEFAULT_RULES) -> TableLoader:
    """Return a memoized loader for an export's clean tables."""
    return cache(lambda entity: build_clean_table(load_raw(entity), entity, rules))
