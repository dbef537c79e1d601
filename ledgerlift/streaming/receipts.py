"""Process streaming customer payments to maintain the receipt day book and invoice settlement."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlift.entities import INVOICES, RECEIPTS
from ledgerlift.functions import money
from ledgerlift.operators import vouchers
from ledgerlift.operators.cleaning import build_clean_table
from ledgerlift.operators.frames import aggregate, with_columns, union_all
from ledgerlift.operators.imports import INVOICE_KEY
from ledgerlift.rules import DEFAULT_RULES, Rules
from ledgerlift.sinks.books import Books, BookTable, Change
from ledgerlift.streaming.runner import Batch, merge_totals, start_books_stream
from ledgerlift.voucher_types import RECEIPT

DAY_BOOK = BookTable(
    "receipt_day_book",
    {
        "company_id": "bigint",
        "voucher_date": "date",
        "ledger": "string",
        "vouchers": "bigint",
        "received": "decimal(28,2)",
        "largest": "decimal(18,2)",
    },
    key=("company_id", "voucher_date", "ledger"),
)
INVOICE_HEADERS = BookTable(
    "invoice_headers",
    {
        "company_id": "bigint",
        "invoice_id": "bigint",
        "row_id": "bigint",
        "party_name": "string",
        "bill_name": "string",
        "billed": "decimal(18,2)",
    },
    key=INVOICE_KEY,
)
SETTLEMENT = BookTable(
    "bill_settlement",
    {
        "company_id": "bigint",
        "party_name": "string",
        "bill_name": "string",
        "invoices": "bigint",
        "receipts": "bigint",
        "billed": "decimal(28,2)",
        "received": "decimal(28,2)",
        "last_receipt_date": "date",
        "status": "string",
    },
    key=("company_id", "party_name", "bill_name"),
)


def keep_day_book(
    payments: DataFrame,
    books: Books,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``DAY_BOOK``. The table itself is the only state."""
    receipts = vouchers.headers(
        RECEIPT, build_clean_table(payments, RECEIPTS, rules)
    ).selectExpr(
        "company_id",
        "voucher_date",
        "bank_ledger AS ledger",
        "1L AS vouchers",
        "amount AS received",
        "amount AS largest",
    )
    agg_exprs = {
        "vouchers": "sum(vouchers)",
        "received": money.total("received"),
        "largest": "max(largest)",
    }

    def process_batch(batch: Batch) -> list[Change]:
        return [merge_totals(batch, DAY_BOOK, batch.rows, keep="true", **agg_exprs)]

    return start_books_stream(receipts, books, "day_book", process_batch, interval)


def _process_settlements_batch(batch: Batch) -> list[Change]:
    """Update invoice headers and settlement totals from a batch of invoice lines and receipts.

    A late-arriving line with a lower ``row_id`` changes an invoice's header, so the invoice's
    previous bill is retracted first.
    """
    lines = batch.rows.filter("invoice_id IS NOT NULL")
    existing = batch.known(INVOICE_HEADERS, lines)
    fields = ("row_id", "party_name", "bill_name", "billed")
    updated = aggregate(
        union_all([existing, lines]),
        INVOICE_KEY,
        **{name: f"min_by({name}, row_id)" for name in fields},
    )
    changelog = batch.stage(
        union_all(
            [with_columns(existing, invoices="-1"), with_columns(updated, invoices="1")]
        )
    )
    deltas = union_all(
        [
            changelog.selectExpr(
                *SETTLEMENT.key, "invoices", "invoices * billed AS billed"
            ),
            batch.rows.filter("receipts IS NOT NULL"),
        ]
    )
    billed = money.total("billed")
    received = money.total("received")
    settlement_change = merge_totals(
        batch,
        SETTLEMENT,
        deltas.filter("party_name IS NOT NULL AND bill_name IS NOT NULL"),
        keep="invoices > 0 OR receipts > 0",
        invoices="coalesce(sum(invoices), 0)",
        receipts="coalesce(sum(receipts), 0)",
        billed=billed,
        received=received,
        last_receipt_date="max(last_receipt_date)",
        status=f"""CASE WHEN coalesce(sum(invoices), 0) = 0 THEN 'orphan'
                        WHEN {received} < {billed} THEN 'open'
                        WHEN {received} = {billed} THEN 'settled' ELSE 'overpaid' END""",
    )
    return [
        Change(
            INVOICE_HEADERS,
            changelog.filter("invoices > 0"),
            changelog.filter("invoices < 0"),
        ),
        settlement_change,
    ]


def keep_settlement(
    invoices: DataFrame,
    payments: DataFrame,
    books: Books,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``SETTLEMENT``. Invoices and payments may come in any order."""
    lines = build_clean_table(invoices, INVOICES, rules).selectExpr(
        *INVOICE_KEY,
        "row_id",
        "customer_name AS party_name",
        "invoice_number AS bill_name",
        "total AS billed",
    )
    receipts = vouchers.headers(
        RECEIPT, build_clean_table(payments, RECEIPTS, rules)
    ).selectExpr(
        *SETTLEMENT.key,
        "1L AS receipts",
        "-bill_amount AS received",
        "voucher_date AS last_receipt_date",
    )
    combined = union_all([lines, receipts])
    return start_books_stream(
        combined, books, "settlement", _process_settlements_batch, interval
    )
