"""Process a streaming feed of re-exported invoices.

The lines of one invoice version may span many batches, be duplicated, or arrive after those of a
later version. The books therefore store the lines of the currently selected version, and each batch
reposts only the invoices that it affects.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlift.entities import INVOICES
from ledgerlift.functions import money
from ledgerlift.operators import imports, vouchers
from ledgerlift.operators.cleaning import build_clean_table
from ledgerlift.operators.frames import aggregate, with_columns, union_all
from ledgerlift.operators.imports import INVOICE_KEY
from ledgerlift.operators.skew import lookup
from ledgerlift.rules import DEFAULT_RULES, Rules
from ledgerlift.sinks.books import LEGS, VOUCHERS, Books, BookTable, Change
from ledgerlift.streaming.runner import Batch, merge_totals, start_books_stream
from ledgerlift.voucher_types import SALES

_FEED_COLUMNS = {**INVOICES.landed_columns, "exported_at": "timestamp_ntz"}

# The columns needed to build a sales voucher and its legs. Only these are stored.
_POSTING_INPUT_COLUMNS = """row_id company_id invoice_id exported_at invoice_number invoice_date customer_name
    notes round_off total item_name account item_total cgst_rate sgst_rate igst_rate
    cgst sgst igst""".split()
_LINE_COLUMNS = {name: _FEED_COLUMNS[name] for name in _POSTING_INPUT_COLUMNS}

EARLIEST_LINES = BookTable("earliest_invoice_lines", _LINE_COLUMNS, INVOICE_KEY)
LATEST_LINES = BookTable("latest_invoice_lines", _LINE_COLUMNS, INVOICE_KEY)
LINES_WITHOUT_ID = BookTable(
    "invoice_lines_without_id", _FEED_COLUMNS, ("company_id", "row_id")
)
BALANCES = BookTable(
    "ledger_balances",
    {
        "company_id": "bigint",
        "ledger": "string",
        "legs": "bigint",
        "debit": "decimal(28,2)",
        "credit": "decimal(28,2)",
        "balance": "decimal(28,2)",
    },
    key=("company_id", "ledger"),
)


def _select_version_lines(
    existing: DataFrame, incoming: DataFrame, agg_func: str
) -> DataFrame:
    """Return the distinct lines of each invoice's earliest (``min``) or latest (``max``) export."""
    lines = union_all([existing, incoming.selectExpr(*_POSTING_INPUT_COLUMNS)])
    versions = aggregate(lines, INVOICE_KEY, exported_at=f"{agg_func}(exported_at)")
    version_lines = lookup(
        lines, versions, [*INVOICE_KEY, "exported_at"], how="left_semi"
    )
    return version_lines.distinct()


def _process_new_invoices_batch(batch: Batch, rules: Rules) -> list[Change]:
    incoming = batch.rows.filter("invoice_id IS NOT NULL")
    existing = batch.known(EARLIEST_LINES, incoming)
    earliest_lines = batch.stage(_select_version_lines(existing, incoming, "min"))
    clean_lines = build_clean_table(earliest_lines, INVOICES, rules)
    affected_vouchers = vouchers.headers(SALES, clean_lines)
    lines_without_id = batch.rows.filter("invoice_id IS NULL").distinct()
    return [
        Change(EARLIEST_LINES, earliest_lines, replacing=earliest_lines),
        Change(VOUCHERS, imports.versions(clean_lines), replacing=affected_vouchers),
        Change(LEGS, imports.version_legs(clean_lines), replacing=affected_vouchers),
        Change(LINES_WITHOUT_ID, lines_without_id, replacing=lines_without_id),
    ]


def import_new_invoices(
    feed: DataFrame,
    books: Books,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts one sales voucher per invoice, from its earliest export.

    Lines without an invoice id are quarantined in ``LINES_WITHOUT_ID``.
    """
    return start_books_stream(
        feed,
        books,
        "new_invoices",
        partial(_process_new_invoices_batch, rules=rules),
        interval,
    )


def _process_edits_batch(batch: Batch, rules: Rules) -> list[Change]:
    incoming = batch.rows.filter("invoice_id IS NOT NULL")
    existing = batch.known(LATEST_LINES, incoming)
    changelog = batch.stage(
        union_all(
            [
                with_columns(existing, sign="-1"),
                with_columns(
                    _select_version_lines(existing, incoming, "max"), sign="1"
                ),
            ]
        )
    )
    deltas = vouchers.post(
        SALES, build_clean_table(changelog, INVOICES, rules), version=["sign"]
    ).selectExpr(
        *BALANCES.key,
        "sign AS legs",
        f"sign * {money.debit_amount('book_amount')} AS debit",
        f"sign * {money.credit_amount('book_amount')} AS credit",
        "sign * book_amount AS balance",
    )
    totals = {name: money.total(name) for name in ("debit", "credit", "balance")}
    return [
        Change(
            LATEST_LINES,
            changelog.filter("sign > 0"),
            replacing=changelog.filter("sign < 0"),
        ),
        merge_totals(
            batch, BALANCES, deltas, keep="legs > 0", legs="sum(legs)", **totals
        ),
    ]


def keep_ledger_balances(
    feed: DataFrame,
    books: Books,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``BALANCES`` from the latest export of each invoice.

    Each batch retracts the previous postings of its invoices and adds their current postings.
    """
    return start_books_stream(
        feed, books, "balances", partial(_process_edits_batch, rules=rules), interval
    )
