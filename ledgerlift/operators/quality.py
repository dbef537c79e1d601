"""Data quality reports: rejected rows, unparseable cells, control totals and load manifests."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from ledgerlift.entities import (
    ACCOUNTS,
    BILLS,
    CLEAN_LAYER_ENTITIES,
    CREDIT_NOTES,
    CUSTOMERS,
    ENTITIES,
    INVOICES,
    JOURNALS,
    MASTERS,
    PAYMENTS,
    RECEIPTS,
    VENDORS,
    Entity,
    ColumnType,
    TableLoader,
)
from ledgerlift.functions import cells, money
from ledgerlift.functions.sql import literal, stack_rows
from ledgerlift.operators import vouchers
from ledgerlift.operators.cleaning import parse_cell
from ledgerlift.operators.frames import (
    aggregate,
    with_columns,
    findings,
    union_all,
    build_and_union,
)
from ledgerlift.rules import DEFAULT_RULES, Rules
from ledgerlift.voucher_types import ITEMIZED_TYPES, VoucherType

# The master tables referenced by each voucher table.
PREREQUISITES = {
    INVOICES: (ACCOUNTS, CUSTOMERS),
    RECEIPTS: (ACCOUNTS, CUSTOMERS),
    BILLS: (ACCOUNTS, VENDORS),
    PAYMENTS: (ACCOUNTS, VENDORS),
    CREDIT_NOTES: (ACCOUNTS, CUSTOMERS),
    JOURNALS: (ACCOUNTS,),
}

_VOUCHER_TYPES = {voucher_type.entity: voucher_type for voucher_type in ITEMIZED_TYPES}


def with_cell_map(df: DataFrame) -> DataFrame:
    """Add a ``cells`` map of column name to string value, excluding ``company_id`` and ``row_id``."""
    value_columns = [
        name for name in df.columns if name not in ("company_id", "row_id")
    ]
    map_entries = ", ".join(
        f"'{name}', CAST({name} AS string)" for name in value_columns
    )
    return with_columns(df, cells=f"map({map_entries})")


def _undated_headers(voucher_type: VoucherType, df: DataFrame) -> DataFrame:
    undated_lines = vouchers.get_voucher_lines(voucher_type, df).filter(
        f"{voucher_type.entity.date_column} IS NULL"
    )
    if voucher_type.per_row:
        return undated_lines
    header_rows = vouchers.headers(voucher_type, df).selectExpr(
        "company_id", "header_row AS row_id"
    )
    return undated_lines.join(header_rows, ["company_id", "row_id"], "left_semi")


def rejected_rows(load_clean: TableLoader) -> DataFrame:
    """Return the rows that the itemized migration skips or cannot fully post, with the reason.

    Input tables must have the ``cells`` column from ``with_cell_map``. It is only shuffled for rows
    that may be rejected.
    """

    def find_table_rejects(entity: Entity) -> DataFrame:
        df = load_clean(entity)
        reject_conditions = {
            (
                "blank_name" if entity in MASTERS else "blank_key"
            ): f"{entity.identity} IS NULL"
        }
        if entity is JOURNALS:
            reject_conditions["negative_side"] = "debit < 0 OR credit < 0"
        rejected_dfs = [
            findings(
                df.filter(" OR ".join(reject_conditions.values())),
                "fault",
                reject_conditions,
            )
        ]
        if entity in _VOUCHER_TYPES:
            rejected_dfs.append(
                with_columns(
                    _undated_headers(_VOUCHER_TYPES[entity], df), fault="'no_date'"
                )
            )
        return union_all(
            rejected_df.selectExpr(
                f"{literal(entity.name)} AS source_table",
                "row_id",
                "fault AS reason",
                "company_id",
                "fault IN ('blank_name', 'blank_key') AS skipped",
                "cells",
            )
            for rejected_df in rejected_dfs
        )

    return build_and_union(find_table_rejects, CLEAN_LAYER_ENTITIES)


def unreadable_cells(
    load_raw: TableLoader,
    column_types: Iterable[ColumnType],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the non-blank cells of the given column types that fail to parse."""
    column_types = tuple(column_types)

    def keep_if_unparseable(name: str, column_type: ColumnType) -> str:
        return f"IF({parse_cell(name, column_type, rules.cells)} IS NULL, {name}, NULL)"

    def unpivot_table(entity: Entity) -> DataFrame:
        stack_entries = [
            (literal(name), "company_id", keep_if_unparseable(name, column_type))
            for name, column_type in entity.columns.items()
            if column_type in column_types
        ]
        return load_raw(entity).selectExpr(
            f"{literal(entity.name)} AS source_table",
            "row_id",
            stack_rows("column_name, company_id, cell", stack_entries),
        )

    unpivoted = build_and_union(
        unpivot_table,
        (entity for entity in CLEAN_LAYER_ENTITIES if entity.columns_of(*column_types)),
    )
    text_expr = cells.text(cells.nullify_tokens("cell", rules.cells.null_tokens))
    return (
        with_columns(unpivoted, cell_text=text_expr)
        .filter("cell_text IS NOT NULL")
        .drop("cell")
    )


def check_required_columns(
    load_raw: TableLoader,
    missing_columns: Mapping[Entity, Collection[str]],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report blank and unparseable cell counts and a status per company, table and required column.

    ``missing_columns`` maps each table to check to the required columns its stored schema lacks.
    """

    def profile_table(entity: Entity) -> DataFrame:
        count_exprs, stack_entries = {}, []
        for name in entity.required:
            column_type = entity.columns[name]
            text_expr = cells.text(cells.nullify_tokens(name, rules.cells.null_tokens))
            input_expr = name if column_type is ColumnType.ID else text_expr
            needs_parsing = column_type in (
                ColumnType.NUMBER,
                ColumnType.QUANTITY,
                ColumnType.DATE,
            )
            parsed_expr = (
                parse_cell(name, column_type, rules.cells)
                if needs_parsing
                else input_expr
            )
            count_exprs |= {
                f"{name}_given": f"count({input_expr})",
                f"{name}_read": f"count({parsed_expr})",
            }
            is_missing = str(name in missing_columns[entity])
            stack_entries.append(
                (literal(name), f"{name}_given", f"{name}_read", is_missing)
            )
        company_counts = aggregate(
            load_raw(entity), ["company_id"], row_count="count(*)", **count_exprs
        )
        return company_counts.selectExpr(
            "company_id",
            f"{literal(entity.name)} AS source_table",
            "row_count",
            stack_rows("column_name, given, usable, absent", stack_entries),
        )

    return build_and_union(profile_table, missing_columns).selectExpr(
        "company_id",
        "source_table",
        "column_name",
        "row_count",
        "row_count - given AS blank_cells",
        "given - usable AS unreadable_cells",
        """CASE WHEN absent THEN 'absent' WHEN usable = 0 THEN 'unusable'
                WHEN usable < row_count THEN 'gaps' ELSE 'ok' END AS status""",
    )


def get_company_ids(load_clean: TableLoader) -> DataFrame:
    """Return the distinct ``company_id`` values across all clean layer tables."""
    return union_all(
        load_clean(entity).select("company_id") for entity in CLEAN_LAYER_ENTITIES
    ).distinct()


def compute_control_totals(load_clean: TableLoader) -> DataFrame:
    """Compute the row count, undated row count and control total per company and clean table."""

    def build_undated_condition(entity: Entity) -> str:
        return f"{entity.date_column} IS NULL" if entity.date_column else "false"

    all_rows = union_all(
        load_clean(entity).selectExpr(
            "company_id",
            f"{literal(entity.name)} AS source_table",
            f"{build_undated_condition(entity)} AS undated",
            f"{entity.control_column} AS amount",
        )
        for entity in CLEAN_LAYER_ENTITIES
    )
    return aggregate(
        all_rows,
        ["company_id", "source_table"],
        row_count="count(*)",
        undated_rows="count_if(undated)",
        control_total=money.total("amount"),
    )


def load_manifest(load_raw: TableLoader) -> DataFrame:
    """Report the load order, row count and readiness of each table per company.

    A table is ready when it and all its prerequisite master tables have rows.
    """
    all_rows = union_all(
        load_raw(entity).selectExpr("company_id", f"{load_order} AS load_order")
        for load_order, entity in enumerate(ENTITIES, start=1)
    )
    count_exprs = {
        entity.name: f"count_if(load_order = {load_order})"
        for load_order, entity in enumerate(ENTITIES, start=1)
    }
    stack_entries = [
        (
            literal(entity.name),
            str(load_order),
            "'master'" if entity in MASTERS else "'voucher'",
            entity.name,
            " AND ".join(
                f"{required.name} > 0"
                for required in (entity, *PREREQUISITES.get(entity, ()))
            ),
        )
        for load_order, entity in enumerate(ENTITIES, start=1)
    ]
    return aggregate(all_rows, ["company_id"], **count_exprs).selectExpr(
        "company_id",
        stack_rows("source_table, load_order, kind, row_count, ready", stack_entries),
    )
