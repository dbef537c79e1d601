"""Itemized postings as two compact tables: one row per voucher header, and one row per line.

Jobs that need the legs more than once materialize these tables. Individual legs each repeat their
voucher's identifiers and are several times larger, so they are exploded only after the last shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgerlift.entities import TableLoader
from ledgerlift.functions.sql import literal, literals, named, stack_rows
from ledgerlift.operators import vouchers
from ledgerlift.operators.frames import (
    aggregate,
    with_columns,
    union_all,
    build_and_union,
)
from ledgerlift.operators.skew import BLOCK_COLUMN, over, position_block
from ledgerlift.operators.vouchers import (
    BILL_FIELDS,
    POSTING_COLUMNS,
    VOUCHER_KEY,
    count_legs,
)
from ledgerlift.voucher_types import ITEMIZED_TYPES, Leg, VoucherType

# Join key between a line and its voucher header.
LINE_JOIN_KEY = ("document_id", "company_id", "voucher_type")

_HEADER_COLUMNS = ("header_row", "voucher_number", "voucher_date")
_HEADER_LEG_COLUMNS = ("round_off", "round_off_ledger", "bank_ledger")

_TYPES_WITH_LINE_LEGS = tuple(kind for kind in ITEMIZED_TYPES if kind.line_legs)
_SLOTS = range(max(len(kind.line_legs) for kind in _TYPES_WITH_LINE_LEGS))


def _case_by_voucher_type(build_expr: Callable[[VoucherType], str]) -> str:
    when_clauses = (
        f"WHEN {literal(kind.name)} THEN {build_expr(kind)}"
        for kind in _TYPES_WITH_LINE_LEGS
    )
    return f"CASE voucher_type {' '.join(when_clauses)} END"


def _build_leg_struct(leg: Leg, position: str) -> str:
    fields = {
        "place": f"CAST({position} AS int)",
        "role": literal(leg.role),
        "ledger": leg.ledger,
        "is_debit": leg.is_debit,
        "amount": f"CAST({leg.amount} AS decimal(18, 2))",
        "inverted": str(leg.inverted),
    }
    return f"IF({leg.amount} IS NULL, NULL, struct({', '.join(named(fields))}))"


def heads(load_clean: TableLoader) -> DataFrame:
    """Return ``all_vouchers`` with the bill fields and the columns needed to build header legs."""
    headers = vouchers.all_vouchers(
        load_clean, more=(*BILL_FIELDS, *_HEADER_LEG_COLUMNS)
    )
    return headers.drop("file_debit", "file_credit")


def build_lines(load_clean: TableLoader) -> DataFrame:
    """Build one row per document line, with its leg count in ``legs``.

    Each possible line leg of the voucher type has a slot: ``ledger_<slot>`` and ``amount_<slot>``.
    Role and debit/credit side can be derived from the type and slot, so they are not stored.
    """

    def build_lines_for_type(kind: VoucherType) -> DataFrame:
        legs, slot_exprs = vouchers.line_legs(kind), {}
        for slot, leg in enumerate(legs):
            slot_exprs[f"ledger_{slot}"] = (
                f"IF({leg.amount} IS NULL, NULL, {leg.ledger})"
            )
            slot_exprs[f"amount_{slot}"] = f"CAST({leg.amount} AS decimal(18, 2))"
        return vouchers.get_voucher_lines(kind, load_clean(kind.entity)).selectExpr(
            "CAST(document_id AS string) AS document_id",
            "company_id",
            f"{literal(kind.name)} AS voucher_type",
            "row_id",
            f"{count_legs(legs)} AS legs",
            *named(slot_exprs),
        )

    return build_and_union(build_lines_for_type, _TYPES_WITH_LINE_LEGS)


def documents(headers: DataFrame) -> DataFrame:
    """Filter ``headers`` to the voucher types that have lines."""
    return headers.filter(
        f"voucher_type IN ({literals(kind.name for kind in _TYPES_WITH_LINE_LEGS)})"
    )


def legs_of_lines(
    lines: DataFrame, columns: Sequence[str] = LINE_JOIN_KEY
) -> DataFrame:
    """Unpivot ``lines`` to one row per leg; ``place`` is the leg's position within its line."""

    def build_slot_lookup(build_expr: Callable[[Leg], str]) -> str:
        return _case_by_voucher_type(
            lambda kind: f"get(array({', '.join(map(build_expr, kind.line_legs))}), slot)"
        )

    non_null_flags = [f"int(amount_{slot} IS NOT NULL)" for slot in _SLOTS]
    slot_rows = [
        (str(n), " + ".join(non_null_flags[: n + 1]), f"ledger_{n}", f"amount_{n}")
        for n in _SLOTS
    ]
    legs = lines.selectExpr(
        *columns, stack_rows("slot, place, ledger, amount", slot_rows)
    )
    return with_columns(
        legs.filter("amount IS NOT NULL"),
        role=build_slot_lookup(lambda leg: literal(leg.role)),
        is_debit=build_slot_lookup(lambda leg: leg.is_debit),
        inverted=build_slot_lookup(lambda leg: str(leg.inverted)),
    ).drop("slot")


def build_header_legs(
    headers: DataFrame, columns: Sequence[str] = VOUCHER_KEY
) -> DataFrame:
    """Build one row per opening and closing leg; ``place`` is its position within the voucher."""

    def build_when_clause(kind: VoucherType) -> str:
        legs = [
            _build_leg_struct(leg, str(position))
            for position, leg in enumerate(kind.opening_legs, start=1)
        ]
        if kind.closing_leg:
            legs.append(_build_leg_struct(kind.closing_leg, "legs"))
        # A document with a null company_id never joins to its lines; skip it to avoid a partial posting.
        is_postable = "company_id IS NOT NULL" if kind.line_legs else "true"
        return f"WHEN voucher_type = {literal(kind.name)} AND {is_postable} THEN array({', '.join(legs)})"

    when_clauses = " ".join(
        build_when_clause(kind) for kind in ITEMIZED_TYPES if kind.header_legs
    )
    return headers.selectExpr(*columns, f"inline(CASE {when_clauses} END)").filter(
        "amount IS NOT NULL"
    )


def _build_all_legs(
    headers: DataFrame, lines_with_header: DataFrame, *keep: str
) -> DataFrame:
    columns = ("voucher_type", "company_id", "guid", *_HEADER_COLUMNS, *keep)
    line_legs = legs_of_lines(
        with_columns(lines_with_header, guid=_case_by_voucher_type(vouchers.guid_of)),
        columns,
    )
    legs = union_all([line_legs, build_header_legs(headers, columns)])
    return with_columns(legs, book_amount="IF(inverted, -amount, amount)")


def build_unnumbered_postings(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Build ``postings`` without ``leg_no``, which needs only one join of lines to headers."""
    document_headers = (
        documents(headers).select(*LINE_JOIN_KEY, *_HEADER_COLUMNS).hint("merge")
    )
    legs = _build_all_legs(
        headers, lines.filter("legs > 0").join(document_headers, list(LINE_JOIN_KEY))
    )
    return legs.select(*(name for name in POSTING_COLUMNS if name != "leg_no"))


def postings(
    headers: DataFrame, lines: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the ``all_postings`` rows for ``headers``, retaining the header columns in ``keep``.

    Lines are joined to their header per block, so a large document is spread over many tasks.
    """
    lines_with_block = with_columns(
        lines.filter("legs > 0"), **{BLOCK_COLUMN: position_block("row_id")}
    )
    block_offsets = aggregate(
        lines_with_block, [*LINE_JOIN_KEY, BLOCK_COLUMN], legs="sum(legs)"
    ).selectExpr(
        *LINE_JOIN_KEY,
        BLOCK_COLUMN,
        f"sum(legs) {over(LINE_JOIN_KEY, [BLOCK_COLUMN])} - legs AS before_block",
    )
    document_headers = (
        documents(headers).select(*LINE_JOIN_KEY, *_HEADER_COLUMNS, *keep).hint("merge")
    )
    blocks_with_header = block_offsets.join(document_headers, list(LINE_JOIN_KEY))
    opening_leg_count = _case_by_voucher_type(lambda kind: str(len(kind.opening_legs)))
    offset_in_block = (
        f"sum(legs) {over([*LINE_JOIN_KEY, BLOCK_COLUMN], ['row_id'])} - legs"
    )
    lines_with_offset = with_columns(
        lines_with_block.join(
            blocks_with_header.hint("merge"), [*LINE_JOIN_KEY, BLOCK_COLUMN]
        ),
        legs_before=f"{opening_leg_count} + before_block + {offset_in_block}",
    )
    legs = _build_all_legs(
        with_columns(headers, legs_before="0L"), lines_with_offset, *keep, "legs_before"
    )
    return with_columns(legs, leg_no="CAST(legs_before + place AS int)").select(
        *POSTING_COLUMNS, *keep
    )
