"""Tax validation, tax reports and reconciliation of source tax against posted tax."""

from pyspark.sql import DataFrame

from ledgerlift.entities import ACCOUNTS, TableLoader
from ledgerlift.functions import cells, money
from ledgerlift.functions.sql import literal, literals, named, stack_rows
from ledgerlift.groups import DUTIES
from ledgerlift.operators import vouchers
from ledgerlift.operators.frames import (
    aggregate,
    with_columns,
    findings,
    aggregate_grouping_sets,
    union_all,
    build_and_union,
)
from ledgerlift.operators.masters import (
    LEDGER_KEY,
    REGISTRATION_TYPES,
    union_contacts,
    build_ledger_masters,
)
from ledgerlift.operators.quality import get_company_ids
from ledgerlift.rules import DEFAULT_RULES, Rules
from ledgerlift.voucher_types import (
    CREDIT_NOTE,
    IS_ITEM_LINE,
    POSTED_TAX,
    PURCHASE,
    TRADE_TYPES,
    VoucherType,
)

# GSTIN format: state code, ten-character account number (PAN), entity code, Z, check character.
TAX_ID_PATTERN = r"\A[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][A-Z0-9]Z[A-Z0-9]\z"

# Registration types that require a tax id.
REGISTERED_TYPES = ("Regular", "Composition", "SEZ")

TAX_KINDS = (*POSTED_TAX, "cess")


def _extract_two_digit_code(code: str) -> str:
    return rf"nullif(regexp_extract({code}, r'\A[0-9]{{2}}\z', 0), '')"


def _state_from_place(place: str) -> str:
    return _extract_two_digit_code(cells.extract_state_code(place))


def _state_from_tax_id(tax_id: str) -> str:
    return _extract_two_digit_code(f"left({tax_id}, 2)")


def _get_destination_column(kind: VoucherType) -> str:
    return "destination_of_supply" if kind is PURCHASE else "place_of_supply"


def find_document_issues(load_clean: TableLoader) -> DataFrame:
    """Find trade documents whose tax id, place of supply and tax type are inconsistent."""

    def find_issues_for_type(kind: VoucherType) -> DataFrame:
        state_codes = {
            "origin_code": (
                _state_from_place("source_of_supply")
                if kind is PURCHASE
                else _state_from_tax_id("supplier_gst_registration_number")
            ),
            "destination_code": _state_from_place(_get_destination_column(kind)),
            "party_code": _state_from_tax_id("gstin"),
        }
        headers = vouchers.headers(
            kind,
            load_clean(kind.entity),
            state_codes,
            has_igst="count(igst_leg) > 0",
            has_local_tax="count(coalesce(cgst_leg, sgst_leg)) > 0",
        )
        party_state = "origin_code" if kind is PURCHASE else "destination_code"
        issue_conditions = {
            "no_state": "origin_code IS NULL OR destination_code IS NULL",
            "tax_id_state": f"party_code <> {party_state}",
            "igst_within_state": "origin_code = destination_code AND has_igst",
            "local_tax_across_states": "origin_code <> destination_code AND has_local_tax",
        }
        return findings(headers, "issue", issue_conditions).selectExpr(
            "voucher_type", "header_row", "issue", "company_id", *state_codes
        )

    return build_and_union(find_issues_for_type, TRADE_TYPES)


def find_party_issues(load_typed: TableLoader) -> DataFrame:
    """Find customers and vendors whose tax id or registration type would be imported incorrectly."""
    is_well_formed = f"gstin RLIKE {literal(TAX_ID_PATTERN)}"
    is_known_type = f"(gst_treatment IN ({literals(REGISTRATION_TYPES)})) IS TRUE"
    issue_conditions = {
        "malformed_tax_id": f"NOT {is_well_formed}",
        "state_mismatch": (
            f"{is_well_formed} AND left(gstin, 2) <> {_state_from_place('place_of_contact')}"
        ),
        "type_defaulted": f"gstin IS NOT NULL AND NOT ({is_known_type})",
        "missing_tax_id": f"gstin IS NULL AND gst_treatment IN ({literals(REGISTERED_TYPES)})",
    }
    return findings(union_contacts(load_typed), "issue", issue_conditions).selectExpr(
        "party_type", "row_id", "issue", "company_id", "gstin"
    )


def summarize_tax(load_clean: TableLoader) -> DataFrame:
    """Aggregate each company's posted tax by ledger, month and place. Nulls mark subtotal rows."""

    def build_movements_for_type(kind: VoucherType) -> DataFrame:
        place_code = f"coalesce({cells.extract_state_code(_get_destination_column(kind))}, 'unknown')"
        return vouchers.build_movements(
            kind, load_clean(kind.entity), {"place_code": place_code}
        )

    tax_legs = build_and_union(build_movements_for_type, TRADE_TYPES).filter(
        f"role IN ({literals(POSTED_TAX)})"
    )
    base_totals = aggregate(
        with_columns(tax_legs, tax_month=cells.format_month("voucher_date")),
        ["company_id", "ledger", "tax_month", "place_code"],
        legs="sum(legs)",
        tax_due="sum(credit - debit)",
    )
    grouping_sets = [
        ["company_id", *ledger, *month, *place]
        for ledger in (["ledger"], [])
        for month in (["tax_month"], [])
        for place in (["place_code"], [])
    ]
    return aggregate_grouping_sets(
        base_totals, grouping_sets, legs="sum(legs)", tax_due=money.total("tax_due")
    )


def build_return_lines(load_clean: TableLoader) -> DataFrame:
    """Build monthly outward and inward tax return totals per counterparty tax id and tax rate."""

    def build_lines_for_type(kind: VoucherType) -> DataFrame:
        lines = vouchers.lines_with_header(
            kind, load_clean(kind.entity), {"gstin": "gstin"}
        )
        column_exprs = {
            "direction": "'inward'" if kind is PURCHASE else "'outward'",
            "tax_month": cells.format_month("voucher_date"),
            "tax_rate": money.as_total(
                "IF(igst_rate > 0, igst_rate, cgst_rate + sgst_rate)"
            ),
            "taxable_value": "-item_total" if kind is CREDIT_NOTE else "item_total",
            **{role: f"{role}_leg" for role in POSTED_TAX},
        }
        return lines.filter(IS_ITEM_LINE).selectExpr(
            *vouchers.VOUCHER_KEY, "gstin", *named(column_exprs)
        )

    return aggregate(
        build_and_union(build_lines_for_type, TRADE_TYPES),
        ["company_id", "direction", "tax_month", "gstin", "tax_rate"],
        document_count="count(DISTINCT voucher_type, header_row)",
        **{name: money.total(name) for name in ("taxable_value", *POSTED_TAX)},
    )


def reconcile(load_clean: TableLoader) -> DataFrame:
    """Reconcile the tax on source documents against posted tax, per month and tax type."""
    sum_exprs = {
        **{f"stated_{tax}": f"sum({tax})" for tax in TAX_KINDS},
        **{
            f"posted_{tax}": f"sum({posted_expr})"
            for tax, posted_expr in POSTED_TAX.items()
        },
    }
    keys = ("company_id", "voucher_type", "tax_month")
    documents = union_all(
        vouchers.headers(kind, load_clean(kind.entity), **sum_exprs).selectExpr(
            "company_id",
            "voucher_type",
            f"{cells.format_month('voucher_date')} AS tax_month",
            *sum_exprs,
        )
        for kind in TRADE_TYPES
    )
    monthly_totals = aggregate(
        documents, keys, **{name: money.total(name) for name in sum_exprs}
    )
    tax_rows = [
        (
            literal(tax),
            f"stated_{tax}",
            f"posted_{tax}" if tax in POSTED_TAX else money.ZERO_TOTAL,
        )
        for tax in TAX_KINDS
    ]
    unpivot_expr = stack_rows("tax_kind, source_tax, posted_tax", tax_rows)
    return _compare_tax_totals(monthly_totals.selectExpr(*keys, unpivot_expr))


def _compare_tax_totals(tax_totals: DataFrame) -> DataFrame:
    return with_columns(
        tax_totals.filter("source_tax <> 0 OR posted_tax <> 0"),
        difference=money.as_total("source_tax - posted_tax"),
        agrees=f"NOT {money.beyond_tolerance('source_tax - posted_tax')}",
    )


def reconcile_with_books(load_clean: TableLoader, booked_legs: DataFrame) -> DataFrame:
    """Run ``reconcile``, counting only the tax in ``booked_legs`` as posted."""
    posted_tax = booked_legs.filter(f"role IN ({literals(POSTED_TAX)})").selectExpr(
        "company_id",
        "voucher_type",
        f"{cells.format_month('voucher_date')} AS tax_month",
        "role AS tax_kind",
        f"IF(voucher_type = {literal(CREDIT_NOTE.name)}, -amount, amount) AS posted_tax",
    )
    combined = union_all([reconcile(load_clean).drop("posted_tax"), posted_tax])
    sum_exprs = {name: money.total(name) for name in ("source_tax", "posted_tax")}
    return _compare_tax_totals(
        aggregate(combined, posted_tax.columns[:-1], **sum_exprs)
    )


def check_tax_ledgers(
    load_clean: TableLoader, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate each company's tax ledger masters and report the totals posted to each ledger."""
    tax_types = rules.ledgers.tax_types()
    is_tax_ledger = f"ledger IN ({literals(tax_types)})"
    accounts = load_clean(ACCOUNTS).selectExpr(
        "company_id",
        "ledger_name AS ledger",
        "row_id",
        "'account' AS source_kind",
        "account_type",
    )
    tax_masters = build_ledger_masters(load_clean).filter(is_tax_ledger)
    tax_masters = tax_masters.join(
        accounts, [*LEDGER_KEY, "row_id", "source_kind"], "left"
    )
    posted_totals = aggregate(
        vouchers.build_all_movements(load_clean).filter(is_tax_ledger),
        LEDGER_KEY,
        legs="sum(legs)",
        net_amount="sum(debit - credit)",
    )
    expected_ledgers_expr = stack_rows(
        "ledger, tax_type", [map(literal, entry) for entry in tax_types.items()]
    )
    expected = get_company_ids(load_clean).selectExpr("*", expected_ledgers_expr)
    joined = expected.join(tax_masters, list(LEDGER_KEY), "left").join(
        posted_totals, list(LEDGER_KEY), "left"
    )
    return joined.selectExpr(
        *LEDGER_KEY,
        "parent_group",
        "account_type",
        f"""CASE WHEN parent_group IS NULL THEN 'missing'
                 WHEN parent_group <> {literal(DUTIES)} THEN 'wrong_group'
                 WHEN account_type = tax_type THEN 'ok' ELSE 'wrong_tax_type' END AS status""",
        "coalesce(legs, 0) AS legs",
        f"{money.as_total('net_amount')} AS net_amount",
    )
