"""Accounts receivable and payable: outstanding bills, ageing and advance allocation."""

import datetime as dt

from pyspark.sql import DataFrame

from ledgerlift.entities import TableLoader
from ledgerlift.functions import money
from ledgerlift.operators import vouchers
from ledgerlift.operators.frames import aggregate, with_columns, union_all
from ledgerlift.operators.skew import lookup, position_block, running_totals
from ledgerlift.storage import stage
from ledgerlift.voucher_types import SETTLEMENT_TYPES

SIDE = "IF(voucher_type IN ('Purchase', 'Payment'), 'payable', 'receivable')"
PARTY_KEY = ("company_id", "side", "party_name")
BILL_KEY = (*PARTY_KEY, "bill_name")

AGEING_BUCKETS = {
    "up_to_30": "age <= 30",
    "days_31_60": "age BETWEEN 31 AND 60",
    "days_61_90": "age BETWEEN 61 AND 90",
    "over_90": "age > 90",
    "undated": "age IS NULL",
}


def outstanding(allocations: DataFrame) -> DataFrame:
    """Return bills with a nonzero balance. An ``orphan`` bill was settled but never raised."""
    is_new_ref = "bill_type = 'New Ref'"
    bills = aggregate(
        with_columns(allocations, side=SIDE),
        BILL_KEY,
        raised=f"bool_or({is_new_ref})",
        bill_date=f"min(IF({is_new_ref}, voucher_date, NULL))",
        billed=money.total("-amount", where=is_new_ref),
        settled=money.total(
            "IF(side = 'receivable', -amount, amount)", where=f"NOT {is_new_ref}"
        ),
    )
    return bills.filter("billed <> settled").selectExpr(
        *BILL_KEY,
        "bill_date",
        "billed",
        "settled",
        f"{money.as_total('billed - settled')} AS outstanding",
        """CASE WHEN NOT raised THEN 'orphan' WHEN settled > billed THEN 'overpaid' ELSE 'open' END
           AS status""",
    )


def build_ageing_report(
    outstanding_bills: DataFrame, report_date: dt.date
) -> DataFrame:
    """Sum each party's open bills by ageing bucket and rank parties per company and side.

    The rank comes from a running count over the distinct outstanding totals. These differ by whole
    cents, which bounds the block size regardless of the number of parties or ties in a company.
    """
    open_bills = outstanding_bills.filter("status = 'open'")
    parties = stage(
        aggregate(
            with_columns(open_bills, age=f"datediff(DATE '{report_date}', bill_date)"),
            PARTY_KEY,
            open_bills="count(*)",
            outstanding=money.total("outstanding"),
            **{
                bucket: money.total("outstanding", where=cond)
                for bucket, cond in AGEING_BUCKETS.items()
            },
        )
    )
    rank_key = ("company_id", "side", "outstanding")
    cumulative_counts = running_totals(
        aggregate(parties, rank_key, tied="count(*)"),
        ["company_id", "side"],
        order=["-outstanding"],
        block=position_block("-outstanding * 100"),
        at_or_above="tied",
    )
    ranks = cumulative_counts.selectExpr(
        *rank_key, "at_or_above - tied + 1 AS party_rank"
    )
    return lookup(parties, ranks, rank_key)


def find_advances(load_clean: TableLoader) -> DataFrame:
    """Return receipts and payments with a party name, a positive amount and no bill reference."""
    return union_all(
        vouchers.headers(voucher_type, load_clean(voucher_type.entity))
        .filter("party_name IS NOT NULL AND amount > 0 AND bill_type IS NULL")
        .selectExpr(
            "company_id",
            f"{SIDE} AS side",
            "party_name",
            "voucher_date",
            "header_row",
            "amount",
        )
        for voucher_type in SETTLEMENT_TYPES
    )


def allocate_advances(
    open_advances: DataFrame, outstanding_bills: DataFrame
) -> DataFrame:
    """Allocate each party's advances to its open bills in FIFO order.

    Running totals map each advance and bill to an interval, and each overlap between an advance
    and a bill is an allocation. Every overlap ends at an interval endpoint, so it is enough to sort
    the endpoints and count, at each one, the completed entries in the opposite queue: the next
    entry is the match. The cost scales with the number of advances plus bills.
    """
    open_bills = outstanding_bills.filter(
        "status = 'open' AND party_name IS NOT NULL AND bill_name IS NOT NULL"
    ).selectExpr(
        *BILL_KEY,
        "bill_date AS voucher_date",
        "outstanding AS amount",
        "true AS is_bill",
    )
    queues = stage(
        running_totals(
            union_all([with_columns(open_advances, is_bill="false"), open_bills]),
            [*PARTY_KEY, "is_bill"],
            order=["voucher_date IS NULL", "voucher_date", "header_row", "bill_name"],
            place="1L",
            ends_at="amount",
        )
    )
    endpoints = running_totals(
        queues, PARTY_KEY, order=["ends_at", "is_bill"], ended="1L"
    )
    counterparts = queues.selectExpr(
        *PARTY_KEY,
        "NOT is_bill AS is_bill",
        "place AS partner_place",
        "struct(header_row, bill_name, amount, ends_at) AS partner",
    )
    pairs = lookup(
        with_columns(endpoints, partner_place="ended - place + 1"),
        counterparts,
        [*PARTY_KEY, "is_bill", "partner_place"],
        how="inner",
    )
    counterpart_balance = money.as_total("partner.ends_at - ends_at")
    return pairs.selectExpr(
        "side",
        "coalesce(header_row, partner.header_row) AS header_row",
        "coalesce(bill_name, partner.bill_name) AS bill_name",
        "company_id",
        "party_name",
        f"{money.as_total(f'least(amount, partner.amount - {counterpart_balance})')} AS allocated",
        f"IF(is_bill, {counterpart_balance}, 0) AS advance_left",
        f"IF(is_bill, 0, {counterpart_balance}) AS bill_left",
    ).filter("allocated > 0")
