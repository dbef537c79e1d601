"""Turn clean export rows into vouchers and their debit and credit legs.

Two arguments recur. ``carry`` names further header fields and their expressions. ``version`` names
further columns that tell documents apart, such as the time of a later export.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerlift.entities import TableLoader
from ledgerlift.functions import cells, money
from ledgerlift.functions.sql import literal, named, stack_rows
from ledgerlift.operators.frames import aggregate, with_columns, build_and_union
from ledgerlift.operators.skew import BLOCK_COLUMN, lookup, over, position_block
from ledgerlift.rules import DEFAULT_RULES, Rules
from ledgerlift.voucher_types import (
    CREDIT_NOTE,
    ITEMIZED_TYPES,
    POSTED_TAX,
    PURCHASE,
    SALES,
    TRADE_TYPES,
    TYPES_WITH_PARTY,
    Leg,
    VoucherType,
)

Fields = Mapping[str, str]

# The id comes first because sorts are fastest when their first column tells most rows apart.
DOCUMENT_KEY = ("document_id", "company_id")
VOUCHER_KEY = ("voucher_type", "header_row", "company_id")
HEADER_FIELDS = ("guid", "voucher_number", "voucher_date", "party_name", "narration")
LEG_FIELDS = ("role", "ledger", "is_debit", "amount")
BILL_FIELDS = ("bill_type", "bill_name", "bill_amount")
LEG_COLUMNS = ("header_row", "leg_no", "company_id", "guid", *LEG_FIELDS)
POSTING_COLUMNS = (
    "voucher_type",
    *LEG_COLUMNS,
    "voucher_number",
    "voucher_date",
    "book_amount",
)
_HEADER_COLUMNS = (
    *VOUCHER_KEY,
    *HEADER_FIELDS,
    f"{money.as_total('amount')} AS amount",
)

# What one leg adds to each money total of its voucher.
_LEG_MEASURES: dict[str, Callable[[Leg], str]] = {
    "debit": lambda leg: money.debit_amount(leg.book_amount),
    "credit": lambda leg: money.credit_amount(leg.book_amount),
    "file_debit": lambda leg: f"coalesce(IF({leg.is_debit}, {leg.amount}, NULL), 0)",
    "file_credit": lambda leg: f"coalesce(IF({leg.is_debit}, NULL, {leg.amount}), 0)",
}
TOTAL_FIELDS = ("legs", *_LEG_MEASURES)


def get_voucher_lines(kind: VoucherType, rows: DataFrame) -> DataFrame:
    """The rows that belong to a voucher, with ``document_id`` and a ``<role>_leg`` amount each."""
    amounts = {f"{leg.role}_leg": leg.amount for leg in kind.line_legs}
    lines = with_columns(rows, document_id=kind.entity.identity, **amounts)
    return lines.filter("document_id IS NOT NULL") if kind.needs_id else lines


def line_legs(kind: VoucherType) -> list[Leg]:
    """The type's line legs as they read on the result of ``lines_of``."""
    return [replace(leg, amount=f"{leg.role}_leg") for leg in kind.line_legs]


def count_legs(legs: Iterable[Leg]) -> str:
    """How many of ``legs`` a row gives."""
    return " + ".join(f"IF({leg.amount} IS NULL, 0L, 1L)" for leg in legs) or "0L"


def _first_row_aggregates(fields: Fields) -> dict[str, str]:
    # One aggregate per field rather than one struct, so that unused fields are never even read.
    firsts = {name: f"min_by({value}, row_id)" for name, value in fields.items()}
    return {"header_row": "min(row_id)", **firsts}


def guid_of(kind: VoucherType) -> str:
    """The guid of the type's voucher with a row's ``document_id``."""
    return f"concat({literal(kind.prefix)}, CAST(document_id AS string))"


def _build_identity_fields(kind: VoucherType) -> dict[str, str]:
    return {"voucher_type": literal(kind.name), "guid": guid_of(kind)}


def headers(
    kind: VoucherType,
    rows: DataFrame,
    carry: Fields | None = None,
    version: Sequence[str] = (),
    **over_lines: str,
) -> DataFrame:
    """One row per voucher with the fields of its first row and any aggregates ``over_lines``.

    A document is reduced by partial aggregation, so its length does not matter.
    """
    keys = [*DOCUMENT_KEY, *version]
    fields = {**kind.header, **(carry or {})}
    lines = get_voucher_lines(kind, rows)
    if kind.line_value:
        over_lines = {"amount": money.total(kind.line_value), **over_lines}
    if kind.per_row:
        heads = lines.selectExpr(*keys, "row_id AS header_row", *named(fields))
    else:
        heads = aggregate(lines, keys, **_first_row_aggregates(fields), **over_lines)
    return with_columns(heads, **_build_identity_fields(kind))


def build_headers_with_totals(
    kind: VoucherType,
    rows: DataFrame,
    carry: Fields | None = None,
    version: Sequence[str] = (),
) -> DataFrame:
    """``headers`` with the totals of each voucher's legs, computed in the same aggregation.

    ``legs`` counts them. ``debit`` and ``credit`` are in bookkeeping direction; ``file_debit`` and
    ``file_credit`` sum the legs that the import file marks so, with the file's signs.
    """
    per_line = line_legs(kind)
    sums = {}
    if per_line:
        sums["_legs"] = f"sum({count_legs(per_line)})"
        for name, measure in _LEG_MEASURES.items():
            sums[f"_{name}"] = f"sum({' + '.join(map(measure, per_line))})"

    def plus_lines(name: str, *terms: str) -> str:
        return " + ".join([*terms, f"_{name}" if per_line else "0"])

    totals = {
        name: money.as_total(plus_lines(name, *map(measure, kind.header_legs)))
        for name, measure in _LEG_MEASURES.items()
    }
    heads = headers(kind, rows, carry, version, **sums)
    legs = plus_lines("legs", count_legs(kind.header_legs))
    return with_columns(heads, legs=legs, **totals).drop(*sums)


def lines_with_header(
    kind: VoucherType,
    rows: DataFrame,
    carry: Fields | None = None,
    version: Sequence[str] = (),
) -> DataFrame:
    """Each line of a document with the fields of its header and its place among the legs.

    ``legs_before`` counts the legs of the document's earlier lines and ``legs_of_lines`` those of
    all its lines. Lines meet their header block by block, so that even a document with a large
    share of all rows is spread over many tasks.
    """
    keys = list(DOCUMENT_KEY)
    if version:
        # Inside a struct, a null version matches itself in the join.
        rows = with_columns(rows, _version=f"struct({', '.join(version)})")
        keys.append("_version")
    firsts = _first_row_aggregates({**kind.header, **(carry or {})})
    lines = with_columns(
        get_voucher_lines(kind, rows),
        _legs=count_legs(line_legs(kind)),
        **{BLOCK_COLUMN: position_block("row_id")},
    )
    blocks = aggregate(lines, [*keys, BLOCK_COLUMN], _legs="sum(_legs)", **firsts)
    so_far = over(keys, [BLOCK_COLUMN])
    documents = blocks.selectExpr(
        *keys,
        BLOCK_COLUMN,
        *(f"first({name}) {so_far} AS {name}" for name in firsts),
        f"sum(_legs) {so_far} - _legs AS _legs_before_block",
        f"sum(_legs) {over(keys, [BLOCK_COLUMN], until='UNBOUNDED FOLLOWING')} AS legs_of_lines",
    )
    # Both sides grow with the export, however small their compressed files make them look.
    joined = lines.drop(*firsts).join(documents.hint("merge"), [*keys, BLOCK_COLUMN])
    within_block = f"sum(_legs) {over([*keys, BLOCK_COLUMN], ['row_id'])} - _legs"
    return with_columns(
        joined,
        legs_before=f"_legs_before_block + {within_block}",
        **_build_identity_fields(kind),
    )


def expand_legs(
    kind: VoucherType, source: DataFrame, keep: Iterable[str] = ()
) -> DataFrame:
    """One row per leg, in ``POSTING_COLUMNS`` and ``keep``.

    ``source`` is the result of ``lines_with_header`` for a type with line legs, where the header's
    own line gives the opening and closing legs, and the result of ``headers`` for any other.
    """
    opening = len(kind.opening_legs)
    per_line = line_legs(kind)
    numbers = {
        leg.role: str(place) for place, leg in enumerate(kind.opening_legs, start=1)
    }
    for place, leg in enumerate(per_line, start=1):
        numbers[leg.role] = f"{opening} + legs_before + {count_legs(per_line[:place])}"
    if kind.closing_leg:
        numbers[kind.closing_leg.role] = f"{opening} + legs_of_lines + 1"

    once = "row_id = header_row" if per_line else "true"
    legs = [
        replace(leg, amount=f"IF({once}, {leg.amount}, NULL)")
        for leg in kind.header_legs
    ]
    candidates = stack_rows(
        "role, ledger, is_debit, _amount, _inverted",
        [
            (literal(leg.role), leg.ledger, leg.is_debit, leg.amount, str(leg.inverted))
            for leg in legs + per_line
        ],
    )
    # Numbered outside the generator, so that a report which ignores leg_no skips its window.
    cases = " ".join(
        f"WHEN {literal(role)} THEN {number}" for role, number in numbers.items()
    )
    derived = {
        "leg_no": f"CAST(CASE role {cases} END AS int)",
        "amount": "_amount",
        "book_amount": "IF(_inverted, -_amount, _amount)",
    }
    columns = {name: derived.get(name, name) for name in (*POSTING_COLUMNS, *keep)}
    return (
        source.selectExpr("*", candidates)
        .filter("_amount IS NOT NULL")
        .selectExpr(*named(columns))
    )


def post(
    kind: VoucherType,
    rows: DataFrame,
    carry: Fields | None = None,
    version: Sequence[str] = (),
) -> DataFrame:
    """The legs of all vouchers of one type, numbered within each voucher."""
    gather = lines_with_header if kind.line_legs else headers
    return expand_legs(
        kind, gather(kind, rows, carry, version), [*(carry or ()), *version]
    )


def build_all_headers(
    clean: TableLoader, kinds: Iterable[VoucherType] = ITEMIZED_TYPES
) -> DataFrame:
    """One row per voucher of the given types: identity, number, date, party and value."""
    return build_and_union(
        lambda kind: headers(kind, clean(kind.entity)).selectExpr(*_HEADER_COLUMNS),
        kinds,
    )


def all_vouchers(
    clean: TableLoader,
    kinds: Iterable[VoucherType] = ITEMIZED_TYPES,
    more: Sequence[str] = (),
) -> DataFrame:
    """``all_headers`` with the document id, the totals of ``with_totals`` and ``more`` fields.

    Such a field is null for a type that does not have it.
    """
    columns = (
        *_HEADER_COLUMNS,
        "CAST(document_id AS string) AS document_id",
        *TOTAL_FIELDS,
    )

    def of_type(kind: VoucherType) -> DataFrame:
        own = (name for name in more if name in kind.header)
        return build_headers_with_totals(kind, clean(kind.entity)).selectExpr(
            *columns, *own
        )

    return build_and_union(of_type, kinds)


def all_postings(clean: TableLoader) -> DataFrame:
    """The long table of all itemized legs, on which the checks and reports run."""
    return build_and_union(lambda kind: post(kind, clean(kind.entity)), ITEMIZED_TYPES)


def to_movements(postings: DataFrame) -> DataFrame:
    """Single legs in the layout of ``movements``."""
    return with_columns(
        postings,
        legs="1L",
        debit=money.debit_amount("book_amount"),
        credit=money.credit_amount("book_amount"),
    )


def build_movements(
    kind: VoucherType, rows: DataFrame, carry: Fields | None = None
) -> DataFrame:
    """The ``legs``, ``debit`` and ``credit`` that vouchers post, by role and ledger.

    This is all that a report on balances needs. Without leg numbers, their window is skipped.
    """
    columns = (*VOUCHER_KEY, "voucher_date", *(carry or ()), "role", "ledger")
    return to_movements(post(kind, rows, carry)).selectExpr(
        *columns, "legs", "debit", "credit"
    )


def build_all_movements(clean: TableLoader) -> DataFrame:
    """The ``movements`` of all itemized vouchers."""
    return build_and_union(
        lambda kind: build_movements(kind, clean(kind.entity)), ITEMIZED_TYPES
    )


def bill_allocations(clean: TableLoader) -> DataFrame:
    """The bill that each voucher raises (``New Ref``) or settles (``Agst Ref``), if any."""
    bill = ("bill_type", "bill_name", "bill_amount AS amount")
    columns = (*VOUCHER_KEY, "voucher_date", "party_name", *bill)
    return build_and_union(
        lambda kind: headers(kind, clean(kind.entity)).selectExpr(*columns),
        TYPES_WITH_PARTY,
    ).filter("bill_type IS NOT NULL")


def build_tax_legs(clean: TableLoader) -> DataFrame:
    """The tax legs of every item line. They need no header, and so no shuffle."""

    def of_type(kind: VoucherType) -> DataFrame:
        taxes = [
            (literal(leg.role), "company_id", leg.ledger, leg.is_debit, leg.amount)
            for leg in line_legs(kind)
            if leg.role in POSTED_TAX
        ]
        return get_voucher_lines(kind, clean(kind.entity)).selectExpr(
            f"{literal(kind.name)} AS voucher_type",
            "row_id",
            stack_rows("role, company_id, ledger, is_debit, amount", taxes),
        )

    return build_and_union(of_type, TRADE_TYPES).filter("amount IS NOT NULL")


def post_settlements(kind: VoucherType, rows: DataFrame) -> DataFrame:
    """The legs of receipts or payments; ``repeated_id`` marks a payment that has several rows."""
    keys = ("company_id", "guid")
    repeated = aggregate(headers(kind, rows), keys, _rows="count(*)").filter(
        "_rows > 1"
    )
    legs = lookup(post(kind, rows), repeated, keys)
    return legs.selectExpr(*LEG_COLUMNS, "_rows IS NOT NULL AS repeated_id")


def get_party_fields(kind: VoucherType, rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """The header fields that make up the buyer or seller block of a trade voucher."""
    fields = {
        "address_lines": "CAST(NULL AS array<string>)",
        "state": "CAST(NULL AS string)",
        "country": "CAST(NULL AS string)",
        "gstin": "gstin",
        "registration_type": "IF(gstin IS NULL, NULL, gst_treatment)",
        "place_code": "CAST(NULL AS string)",
        "original_number": "CAST(NULL AS string)",
        "original_date": "CAST(NULL AS date)",
    }
    if kind is not PURCHASE:
        fields["address_lines"] = """array_compact(CASE
            WHEN shipping_address IS NOT NULL THEN array(shipping_address, shipping_street2)
            WHEN billing_address IS NOT NULL THEN array(billing_address, billing_street2)
            ELSE array() END)"""
        fields["state"] = "coalesce(shipping_state, billing_state)"
        fields["country"] = (
            f"coalesce(shipping_country, billing_country, {literal(rules.default_country)})"
        )
    if kind is SALES:
        fields["place_code"] = cells.extract_state_code("place_of_supply")
    if kind is CREDIT_NOTE:
        fields["original_number"] = "associated_invoice_number"
        fields["original_date"] = (
            "IF(associated_invoice_number IS NULL, NULL, associated_invoice_date)"
        )
    return fields


def build_party_details(clean: TableLoader, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per trade voucher: delivery address, tax registration, place and original invoice."""

    def of_type(kind: VoucherType) -> DataFrame:
        fields = get_party_fields(kind, rules)
        heads = headers(kind, clean(kind.entity), fields)
        return heads.selectExpr(*VOUCHER_KEY, "party_name", *fields)

    return build_and_union(of_type, TRADE_TYPES)
