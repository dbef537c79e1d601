"""Accounting reports: day book, account book, trial balance and reports derived from it."""

import datetime as dt

from pyspark.sql import DataFrame

from ledgerlift.entities import TableLoader
from ledgerlift.functions import money
from ledgerlift.functions.sql import literal, map_lookup, stack_rows
from ledgerlift.groups import GROUP_NATURES, SUSPENSE
from ledgerlift.operators import vouchers
from ledgerlift.operators.frames import (
    aggregate,
    with_columns,
    aggregate_grouping_sets,
    union_all,
    build_and_union,
)
from ledgerlift.operators.masters import LEDGER_KEY
from ledgerlift.operators.skew import lookup, running_totals_of_many_keys
from ledgerlift.operators.vouchers import (
    BILL_FIELDS,
    HEADER_FIELDS,
    LEG_FIELDS,
    VOUCHER_KEY,
)
from ledgerlift.storage import stage
from ledgerlift.voucher_types import ITEMIZED_TYPES, VoucherType

_NATURE = map_lookup("parent_group", GROUP_NATURES, "liability")
_IS_PROFIT_AND_LOSS = f"{_NATURE} IN ('income', 'expense')"


def day_book(voucher_totals: DataFrame) -> DataFrame:
    """Aggregate voucher count, value, debits and credits by company, date and voucher type."""
    return aggregate(
        voucher_totals,
        ["company_id", "voucher_date", "voucher_type"],
        vouchers="count(*)",
        voucher_value=money.total("amount"),
        debit=money.total("debit"),
        credit=money.total("credit"),
    )


def account_book(postings: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Number each ledger's entries in date order, nulls last, and compute the running balance.

    The opening balance is unioned in as the first entry, which avoids a join on the ledger.
    """
    entry_key = ("voucher_type", "header_row", "leg_no")
    entries = postings.filter("ledger IS NOT NULL").selectExpr(
        *entry_key, *LEDGER_KEY, "voucher_date", "book_amount", "1L AS entries"
    )
    opening_balances = ledgers.filter("opening_balance <> 0").selectExpr(
        *LEDGER_KEY, "opening_balance", "0L AS entries"
    )
    running_balances = running_totals_of_many_keys(
        union_all([entries, opening_balances]),
        LEDGER_KEY,
        order=["entries", "voucher_date IS NULL", "voucher_date", *entry_key],
        entry_no="entries",
        balance="coalesce(book_amount, opening_balance)",
    )
    return running_balances.filter("entries > 0").selectExpr(
        *entry_key,
        *LEDGER_KEY,
        "voucher_date",
        "entry_no",
        "book_amount",
        f"{money.as_total('balance')} AS running_balance",
    )


def trial_balance(
    movements: DataFrame, ledgers: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Compute each ledger's opening balance, debits, credits and closing balance through ``cutoff``.

    Undated legs are excluded. A ledger without a master defaults to the suspense group and an
    opening balance of 0.
    """
    period_movements = movements.filter(f"voucher_date <= DATE '{cutoff}'")
    ledger_totals = aggregate(
        period_movements, LEDGER_KEY, debit="sum(debit)", credit="sum(credit)"
    )
    balances = ledgers.join(ledger_totals, list(LEDGER_KEY), "full").selectExpr(
        *LEDGER_KEY,
        f"coalesce(parent_group, {literal(SUSPENSE)}) AS parent_group",
        "parent_group IS NOT NULL AS has_master",
        *(
            f"{money.as_total(name)} AS {name}"
            for name in ("opening_balance", "debit", "credit")
        ),
    )
    return with_columns(
        balances, closing_balance=money.as_total("opening_balance + debit - credit")
    )


def financial_statements(balances: DataFrame) -> DataFrame:
    """Roll up a trial balance to the group, nature, report and company levels."""
    classified = with_columns(
        balances,
        report_name=f"IF({_IS_PROFIT_AND_LOSS}, 'profit_and_loss', 'balance_sheet')",
        nature=_NATURE,
    )
    hierarchy = ["company_id", "report_name", "nature", "parent_group"]
    group_totals = aggregate(
        classified, hierarchy, ledgers="count(*)", balance="sum(closing_balance)"
    )
    grouping_sets = [hierarchy[:depth] for depth in range(len(hierarchy), 0, -1)]
    totals = aggregate_grouping_sets(
        group_totals,
        grouping_sets,
        ledgers="sum(ledgers)",
        balance=money.total("balance"),
    )
    return totals.selectExpr(
        "company_id",
        """CASE WHEN report_name IS NULL THEN 'company'
                WHEN nature IS NULL THEN 'report'
                WHEN parent_group IS NULL THEN 'nature'
                ELSE 'group' END AS total_level""",
        *hierarchy[1:],
        "ledgers",
        "balance",
    )


def opening_journal(balances: DataFrame, cutoff: dt.date) -> DataFrame:
    """Convert a trial balance into one balanced journal per company, dated the day after ``cutoff``.

    Balance sheet ledgers are ``carried`` forward. Income and expense are netted into one ``result``
    leg, and a ``difference`` leg brings the sum to zero; the user assigns ledgers to those two legs.
    """
    eligible = with_columns(balances, is_result=_IS_PROFIT_AND_LOSS).filter(
        "is_result OR ledger IS NOT NULL"
    )
    carried_forward = eligible.filter("NOT is_result").selectExpr(
        "company_id", "'carried' AS role", "ledger", "closing_balance AS amount"
    )
    company_totals = aggregate(
        eligible,
        ["company_id"],
        result=money.total("closing_balance", where="is_result"),
        difference=money.total("-closing_balance"),
    )
    closing_legs = company_totals.selectExpr(
        "company_id",
        stack_rows(
            "role, amount", [("'result'", "result"), ("'difference'", "difference")]
        ),
    )
    next_day = f"date_add(DATE '{cutoff}', 1) AS voucher_date"
    legs = union_all([carried_forward, closing_legs]).filter("amount <> 0")
    return legs.selectExpr("company_id", "role", "ledger", next_day, "amount")


def _sample_headers(headers: DataFrame, size: int, seed: int) -> DataFrame:
    hashed_headers = with_columns(
        headers, ticket=f"sha2(concat_ws(':', '{seed}', company_id, guid), 256)"
    )
    rank_expr = "row_number() OVER (PARTITION BY company_id, voucher_type ORDER BY ticket, header_row)"
    return (
        with_columns(hashed_headers, sample_no=rank_expr)
        .filter(f"sample_no <= {size}")
        .drop("ticket")
    )


def voucher_sample(headers: DataFrame, size: int = 10, seed: int = 42) -> DataFrame:
    """Sample ``size`` vouchers per company and type, using a seeded hash for reproducibility.

    The rank limit is applied within each task before the shuffle, so a large company shuffles
    only ``size`` rows per task.
    """
    return _sample_headers(headers, size, seed).select(
        "company_id",
        "voucher_type",
        "sample_no",
        "header_row",
        "guid",
        "voucher_number",
        "voucher_date",
        "party_name",
        "amount",
    )


def sample_details(
    load_clean: TableLoader, size: int = 10, seed: int = 42
) -> DataFrame:
    """Return every leg of the vouchers in ``voucher_sample``, with its bill and source row.

    Only the lines of sampled vouchers are posted. A voucher without legs gets one row with
    ``leg_no`` 0.
    """
    sampled_headers = stage(
        _sample_headers(vouchers.all_vouchers(load_clean), size, seed)
    )

    def build_legs(voucher_type: VoucherType) -> DataFrame:
        type_headers = sampled_headers.filter(
            f"voucher_type = {literal(voucher_type.name)}"
        )
        line_key = (
            "row_id"
            if voucher_type.per_row
            else f"CAST({voucher_type.entity.identity} AS string)"
        )
        header_key = "header_row" if voucher_type.per_row else "document_id"
        sample_keys = type_headers.selectExpr(
            "company_id", f"{header_key} AS drawn", "sample_no"
        )
        lines = with_columns(load_clean(voucher_type.entity), drawn=line_key)
        sampled_lines = lookup(lines, sample_keys, ["company_id", "drawn"], how="inner")
        extra_columns = {"sample_no": "sample_no"}
        if voucher_type.line_legs:
            source = with_columns(
                vouchers.lines_with_header(voucher_type, sampled_lines, extra_columns),
                source_row="row_id",
            )
        else:
            source = with_columns(
                vouchers.headers(voucher_type, sampled_lines, extra_columns),
                source_row="header_row",
            )
        passthrough_columns = (
            "sample_no",
            "source_row",
            "party_name",
            "narration",
            *BILL_FIELDS,
        )
        return vouchers.expand_legs(voucher_type, source, passthrough_columns)

    without_legs = sampled_headers.filter("legs = 0").selectExpr(
        *VOUCHER_KEY,
        *HEADER_FIELDS,
        "sample_no",
        "0 AS leg_no",
        "header_row AS source_row",
    )
    return union_all(
        [build_and_union(build_legs, ITEMIZED_TYPES), without_legs]
    ).selectExpr(
        "company_id",
        "voucher_type",
        "sample_no",
        "leg_no",
        *HEADER_FIELDS,
        *LEG_FIELDS,
        "source_row",
        *(f"IF(role = 'party', {name}, NULL) AS {name}" for name in BILL_FIELDS),
    )
