"""Reconcile the source data with the migrated books."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerlift.entities import ACCOUNTS, CUSTOMERS, TableLoader
from ledgerlift.functions import money
from ledgerlift.operators import summary, vouchers
from ledgerlift.operators.bills import BILL_KEY, SIDE
from ledgerlift.operators.frames import (
    aggregate,
    with_columns,
    union_all,
    build_and_union,
)
from ledgerlift.operators.masters import (
    LEDGER_KEY,
    PARTY_OPENING_BALANCE,
    union_contacts,
)
from ledgerlift.operators.skew import lookup
from ledgerlift.operators.summary import CUSTOMER_KEY, PERSON_NAME, get_canonical_names
from ledgerlift.storage import stage
from ledgerlift.voucher_types import (
    CREDIT_NOTE,
    JOURNAL,
    PURCHASE,
    RECEIPT,
    SALES,
    SUMMARY_SETTLEMENT_TYPES,
    SUMMARY_TRADE_TYPES,
    TYPES_WITH_PARTY,
    VoucherType,
)

_EXCEEDS_TOLERANCE = money.beyond_tolerance("difference")


def reconcile_trial_balances(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare the source and target closing balances of each ledger."""
    combined = union_all(
        [
            source.selectExpr(*LEDGER_KEY, "closing_balance AS source_balance"),
            target.selectExpr(*LEDGER_KEY, "closing_balance AS target_balance"),
        ]
    )
    ledger_balances = aggregate(
        combined,
        LEDGER_KEY,
        source_balance="max(source_balance)",
        target_balance="max(target_balance)",
        difference=money.total("coalesce(source_balance, -target_balance)"),
    )
    return with_columns(
        ledger_balances,
        status=f"""CASE WHEN target_balance IS NULL THEN 'only_source'
                        WHEN source_balance IS NULL THEN 'only_target'
                        WHEN {_EXCEEDS_TOLERANCE} THEN 'differs' ELSE 'match' END""",
    )


def outstanding(load_clean: TableLoader, outstanding_bills: DataFrame) -> DataFrame:
    """Compare the unpaid source balance of each invoice and bill with its bill-wise outstanding."""
    source_balances = [
        vouchers.headers(
            voucher_type, load_clean(voucher_type.entity), {"stated": "balance"}
        ).selectExpr(
            "company_id", f"{SIDE} AS side", "party_name", "bill_name", "stated"
        )
        for voucher_type in (SALES, PURCHASE)
    ]
    bill_balances = aggregate(
        union_all(
            [*source_balances, outstanding_bills.selectExpr(*BILL_KEY, "outstanding")]
        ),
        BILL_KEY,
        source_balance=money.total("stated"),
        book_balance=money.total("outstanding"),
        difference=money.total("coalesce(stated, -outstanding)"),
    )
    return with_columns(
        bill_balances.filter("source_balance <> 0 OR book_balance <> 0"),
        status=f"""CASE WHEN NOT {_EXCEEDS_TOLERANCE} THEN 'match'
                        WHEN book_balance = 0 THEN 'only_source'
                        WHEN source_balance = 0 THEN 'only_books' ELSE 'differs' END""",
    )


def reconcile_customer_movements(load_clean: TableLoader) -> DataFrame:
    """Return the customer ledgers whose net movement differs between the books and the source.

    The books post by name and once per payment row; the source keys customers by ID and counts
    each payment once.
    """

    def get_movements(voucher_type: VoucherType) -> DataFrame:
        headers = vouchers.headers(
            voucher_type,
            load_clean(voucher_type.entity),
            {"customer_id": "customer_id"},
        )
        signed_amount = "amount" if voucher_type is SALES else "-amount"
        return headers.selectExpr(
            *CUSTOMER_KEY,
            "guid",
            "header_row",
            "party_name",
            f"{signed_amount} AS movement",
        )

    documents = union_all([get_movements(SALES), get_movements(CREDIT_NOTE)])
    receipts = get_movements(RECEIPT)
    first_row_exprs = {
        name: f"min_by({name}, header_row)"
        for name in ("customer_id", "party_name", "movement")
    }
    movements = union_all(
        [
            with_columns(documents, in_books="movement", in_source="movement"),
            with_columns(receipts, in_books="movement"),
            with_columns(
                aggregate(receipts, ["company_id", "guid"], **first_row_exprs),
                in_source="movement",
            ),
        ]
    )
    customer_totals = aggregate(
        movements,
        [*CUSTOMER_KEY, "party_name"],
        in_books="sum(in_books)",
        in_source="sum(in_source)",
    )
    canonical_names = get_canonical_names(load_clean(CUSTOMERS), "party_name")
    ledger_movements = lookup(
        customer_totals, canonical_names, CUSTOMER_KEY
    ).selectExpr(
        "company_id",
        """stack(2, coalesce(canonical_name, party_name), in_source, NULL,
                    party_name, NULL, in_books) AS (ledger, source_part, book_part)""",
    )
    return aggregate(
        ledger_movements,
        LEDGER_KEY,
        source_movement=money.total("source_part"),
        book_movement=money.total("book_part"),
        difference=money.total("coalesce(source_part, -book_part)"),
    ).filter(_EXCEEDS_TOLERANCE)


def _summary_balances(load_typed: TableLoader, cutoff: dt.date) -> DataFrame:
    """Compute each summary ledger's balance, its subtotal of payments with no ID, and a party flag."""

    def build_legs(voucher_type: VoucherType) -> DataFrame:
        return vouchers.expand_legs(
            voucher_type, summary.build_named_vouchers(voucher_type, load_typed)
        )

    def apply_cutoff(amount_expr: str) -> str:
        return f"IF(voucher_date <= DATE '{cutoff}', {amount_expr}, NULL) AS part"

    summary_legs = build_and_union(
        build_legs, (*SUMMARY_TRADE_TYPES, *SUMMARY_SETTLEMENT_TYPES)
    )
    journals = vouchers.build_movements(JOURNAL, load_typed(JOURNAL.entity))
    accounts = summary.exclude_reserved_accounts(load_typed(ACCOUNTS))
    balance_components = [
        summary_legs.selectExpr(
            *LEDGER_KEY, apply_cutoff("book_amount"), "role", "guid IS NULL AS no_id"
        ),
        journals.selectExpr(*LEDGER_KEY, apply_cutoff("debit - credit")),
        accounts.selectExpr(
            "company_id", "account_name AS ledger", "opening_balance AS part"
        ),
        with_columns(
            union_contacts(load_typed), ledger=PERSON_NAME, part=PARTY_OPENING_BALANCE
        ).select(*LEDGER_KEY, "part"),
    ]
    return aggregate(
        union_all(balance_components).filter("ledger IS NOT NULL"),
        LEDGER_KEY,
        summary_balance="sum(part)",
        without_id="sum(IF(no_id, part, NULL))",
        is_party="bool_or(role = 'party')",
    )


def profiles(
    load_typed: TableLoader, itemized: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Compare party closing balances between the ``itemized`` trial balance and the summary profile.

    Contact records map itemized ledger names to summary ledger names. A name that appears only in
    vouchers is paired with null.
    """
    name_columns = ("itemized_ledger", "summary_ledger")
    summary_balances = stage(_summary_balances(load_typed, cutoff)).withColumnRenamed(
        "ledger", name_columns[1]
    )
    itemized_balances = itemized.withColumnRenamed("ledger", name_columns[0])
    contacts = with_columns(
        union_contacts(load_typed),
        itemized_ledger="display_name",
        summary_ledger=PERSON_NAME,
    )
    name_mapping = stage(
        contacts.select("company_id", *name_columns)
        .dropna("all", subset=name_columns)
        .distinct()
    )

    def get_party_names(voucher_type: VoucherType) -> DataFrame:
        party_only_type = replace(
            voucher_type, header={name_columns[0]: voucher_type.header["party_name"]}
        )
        return vouchers.headers(
            party_only_type, load_typed(voucher_type.entity)
        ).select("company_id", name_columns[0])

    def find_unmatched_names(df: DataFrame, name_column: str) -> DataFrame:
        distinct_names = df.select("company_id", name_column).dropna().distinct()
        return distinct_names.join(name_mapping, distinct_names.columns, "left_anti")

    unmatched_dfs = map(
        find_unmatched_names,
        (
            build_and_union(get_party_names, TYPES_WITH_PARTY),
            summary_balances.filter("is_party"),
        ),
        name_columns,
    )
    with_itemized = union_all([name_mapping, *unmatched_dfs]).join(
        itemized_balances, ["company_id", name_columns[0]], "left"
    )
    balances = with_itemized.join(
        summary_balances, ["company_id", name_columns[1]], "left"
    ).selectExpr(
        "company_id",
        *name_columns,
        f"{money.as_total('closing_balance')} AS itemized_balance",
        *(
            f"{money.as_total(name)} AS {name}"
            for name in ("summary_balance", "without_id")
        ),
    )
    is_unexplained = money.beyond_tolerance("difference - without_id")
    return with_columns(
        balances,
        difference=money.as_total("summary_balance - itemized_balance"),
        status=f"""CASE WHEN itemized_ledger IS NULL OR summary_ledger IS NULL THEN 'one_sided'
                        WHEN NOT {_EXCEEDS_TOLERANCE} THEN 'match'
                        WHEN NOT {is_unexplained} THEN 'payments_without_id' ELSE 'differs' END""",
    )
