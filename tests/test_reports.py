"""Test reports, checks and reconciliations on synthetic data against hand-calculated results."""

import datetime as dt
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerlift.queries import get_catalog
from tests.compare import parse_table, to_text_multiset
from tests.exports import parse_rows, write_export

LEDGER_INPUTS = {
    "account_chart": parse_rows("""
        account_name | account_type | parent_account | opening_balance
        Till         | Cash         | Funds          | 100
        Funds        | Bank         |                | 5
        Sales        | Income       |                |
        Rent         | Expense      | Rent           |
        Output IGST  | IGST         |                |
        Input IGST   | Expense      |                |
        Output CGST  | SGST         |                |"""),
    "customer_contacts": parse_rows("""
        contact_id | display_name | first_name | opening_balance
        1          | Ash          | Al         | 10
        2          | Elm          |            |"""),
    "invoice_lines": parse_rows(
        """
        invoice_id| invoice_number| invoice_date| customer_name| total| item_total| igst| balance
        1         | A             | 2024-12-31  | Ash          | 33   | 10        | 1   | 13.01
        1         | A             | 2025-02-02  | ash          | 33.0 | 20        | 2   | 99
        2         | B             | 2025-01-01  | Ash          | 7    | 7         | 0   | 7.02
        3         | A             |             | Oak          | 4    | 4         | 0   | 0""",
        customer_id=1,
        item_name="Lamp",
        account="Sales",
        igst_rate="10",
        place_of_supply="44-North",
    ),
    "customer_payments": parse_rows(
        """
        customer_payment_id | payment_number | amount | invoice_number | amount_applied_to_invoice
        1                   | P              | 20     | A              | 20
                            | Q              | 3      |                |""",
        payment_date="2024-12-31",
        customer_id=1,
        customer_name="Ash",
        deposit_to="Till",
    ),
    "journal_lines": parse_rows(
        """
        journal_number | account | debit | credit
        J              | Rent    | 6     |
        J              | Till    |       | 5.98
        K              | Funds   | 0.01  |
        K              |         |       | 0.01
        L              | Rent    |       |""",
        journal_date="2024-06-01",
    ),
}

BILLING_INPUTS = {
    "invoice_lines": parse_rows("""
        invoice_id | invoice_number | invoice_date | customer_name | total
        1          | 30             | 2025-03-01   | Ash           | 1
        2          | 31             | 2025-02-28   | Ash           | 2
        3          | 60             | 2025-01-30   | Ash           | 4
        4          | 61             | 2025-01-29   | Ash           | 8
        5          | 90             | 2024-12-31   | Ash           | 16
        6          | 91             | 2024-12-30   | Ash           | 32
        7          | none           |              | Elm           | 63
        8          | soon           | 2025-04-09   | Oak           | 5
        9          | over           | 2025-01-01   | Oak           | 5"""),
    "customer_payments": parse_rows(
        """
        customer_payment_id | payment_date | customer_name | amount | invoice_number
        1                   | 2025-02-01   | Ash           | 10     |
        2                   | 2025-01-01   | Ash           | 40     |
        3                   | 2025-01-01   | Oak           | 5.99   | over
        4                   | 2025-01-01   | Oak           | 5.98   | lost
        5                   | 2025-01-01   | Yew           | 2      |
        5                   | 2025-01-01   | Yew           | 2      |""",
        amount_applied_to_invoice="6",
    ),
}

TAX_INPUTS = {
    "customer_contacts": parse_rows("""
        gstin           | gst_treatment | place_of_contact
        44ABCDE1234F1Z5 | Regular       | 44-North
        44ABCDE1234F1Z5 | regular       | 45-South
        44abcde1234f1z5 | SEZ           | 45-South
                        | Composition   |"""),
    "invoice_lines": parse_rows(
        """
        invoice_id | invoice_number | place_of_supply | gstin | igst_rate | igst | cgst | cess
        1          | A              | 44-North        | 45x   | 5         | 5    | 0.01 | 0.02
        2          | B              | 45-South        | 45x   | 0         | 0    | 3    |
        3          | B              | North           |       | 0         | 0    | 0    |""",
        invoice_date="2024-01-05",
        customer_id=1,
        item_name="Lamp",
        item_total="100",
        cgst_rate="3",
        supplier_gst_registration_number="44y",
    ),
    "credit_note_lines": parse_rows("""
        credit_notes_id | associated_invoice_number | associated_invoice_date | customer_id
        1               |                           |                         | 1
        2               | a                         |                         | 1
        3               | B                         |                         | 1
        4               | A                         | 2024-01-06              | 2
        5               | A                         | 2024-01-06              |
        6               | A                         | 05/01/2024              | 1"""),
}

_INVOICE_LINE = {
    "item_name": "Lamp",
    "customer_name": "Ash",
    "total": "5",
    "item_total": "5",
}
_EDITS = [(1, 1, {}), (2, 8, {})]
_EDITS += [(1, 8, {"total": "6"}), (1, 15, {"total": "6", "account": "Fees"})]
FEED_INPUTS = {
    "invoice_lines": [{**_INVOICE_LINE, "invoice_id": 1}],
    "invoice_feed": [
        {
            **_INVOICE_LINE,
            "invoice_id": invoice_id,
            "exported_at": dt.datetime(2025, 4, day),
            **edit,
        }
        for invoice_id, day, edit in _EDITS
    ],
}

# Query name -> (input tables, expected output). Each output lists all rows for a subset of columns.
CASES = {
    "day_book": (
        LEDGER_INPUTS,
        """
        voucher_date | voucher_type | vouchers | voucher_value | debit | credit
        2024-12-31   | Sales        | 1        | 33.00         | 33.00 | 33.00
        2025-01-01   | Sales        | 1        | 7.00          | 7.00  | 7.00
                     | Sales        | 1        | 4.00          | 4.00  | 4.00
        2024-12-31   | Receipt      | 1        | 20.00         | 20.00 | 20.00
        2024-06-01   | Journal      | 3        | 6.01          | 6.01  | 5.99""",
    ),
    "account_book": (
        LEDGER_INPUTS,
        """
        ledger      | entry_no | voucher_type | book_amount | running_balance
        Ash         | 1        | Receipt      | -20.00      | -10.00
        Ash         | 2        | Sales        | 33.00       | 23.00
        Ash         | 3        | Sales        | 7.00        | 30.00
        Oak         | 1        | Sales        | 4.00        | 4.00
        Sales       | 1        | Sales        | -10.00      | -10.00
        Sales       | 2        | Sales        | -20.00      | -30.00
        Sales       | 3        | Sales        | -7.00       | -37.00
        Sales       | 4        | Sales        | -4.00       | -41.00
        Output IGST | 1        | Sales        | -1.00       | -1.00
        Output IGST | 2        | Sales        | -2.00       | -3.00
        Till        | 1        | Journal      | -5.98       | 94.02
        Till        | 2        | Receipt      | 20.00       | 114.02
        Rent        | 1        | Journal      | 6.00        | 6.00
        Funds       | 1        | Journal      | 0.01        | 5.01""",
    ),
    "trial_balance": (
        LEDGER_INPUTS,
        """
        ledger      | has_master | opening_balance | debit | credit | closing_balance
        Till        | True       | 100.00          | 20.00 | 5.98   | 114.02
        Funds       | True       | 5.00            | 0.01  | 0.00   | 5.01
        Sales       | True       | 0.00            | 0.00  | 30.00  | -30.00
        Rent        | True       | 0.00            | 6.00  | 0.00   | 6.00
        Output IGST | True       | 0.00            | 0.00  | 3.00   | -3.00
        Input IGST  | True       | 0.00            | 0.00  | 0.00   | 0.00
        Output CGST | True       | 0.00            | 0.00  | 0.00   | 0.00
        Ash         | True       | 10.00           | 33.00 | 20.00  | 23.00
        Elm         | True       | 0.00            | 0.00  | 0.00   | 0.00
                    | False      | 0.00            | 0.00  | 0.01   | -0.01""",
    ),
    "financial_statements": (
        LEDGER_INPUTS,
        """
        total_level | report_name     | nature    | parent_group      | ledgers | balance
        group       | balance_sheet   | asset     | Cash-in-Hand      | 1       | 114.02
        group       | balance_sheet   | asset     | Bank Accounts     | 1       | 5.01
        group       | balance_sheet   | asset     | Sundry Debtors    | 2       | 23.00
        group       | balance_sheet   | liability | Duties & Taxes    | 2       | -3.00
        group       | balance_sheet   | liability | Suspense A/c      | 1       | -0.01
        group       | profit_and_loss | income    | Indirect Incomes  | 1       | -30.00
        group       | profit_and_loss | expense   | Indirect Expenses | 2       | 6.00
        nature      | balance_sheet   | asset     |                   | 4       | 142.03
        nature      | balance_sheet   | liability |                   | 3       | -3.01
        nature      | profit_and_loss | income    |                   | 1       | -30.00
        nature      | profit_and_loss | expense   |                   | 2       | 6.00
        report      | balance_sheet   |           |                   | 7       | 139.02
        report      | profit_and_loss |           |                   | 3       | -24.00
        company     |                 |           |                   | 10      | 115.02""",
    ),
    "opening_journal": (
        LEDGER_INPUTS,
        """
        role       | ledger      | voucher_date | amount
        carried    | Till        | 2025-01-01   | 114.02
        carried    | Funds       | 2025-01-01   | 5.01
        carried    | Ash         | 2025-01-01   | 23.00
        carried    | Output IGST | 2025-01-01   | -3.00
        result     |             | 2025-01-01   | -24.00
        difference |             | 2025-01-01   | -115.03""",
    ),
    "account_tree_balances": (
        LEDGER_INPUTS,
        """
        account_name | own_balance | subtree_accounts | subtree_balance
        Till         | 114.02      | 1                | 114.02
        Funds        | 5.01        | 2                | 119.03
        Sales        | -30.00      | 1                | -30.00
        Rent         | 6.00        | 1                | 6.00
        Output IGST  | -3.00       | 1                | -3.00
        Input IGST   | 0.00        | 1                | 0.00
        Output CGST  | 0.00        | 1                | 0.00""",
    ),
    "missing_ledgers": (
        LEDGER_INPUTS,
        """
        ledger | legs | vouchers | net_amount | first_date
        Oak    | 1    | 1        | 4.00       |
               | 1    | 1        | -0.01      | 2024-06-01""",
    ),
    "duplicate_voucher_numbers": (
        LEDGER_INPUTS,
        """
        voucher_type | voucher_number | guid_count | party_count | first_guid | lost_amount
        Sales        | A              | 2          | 2           | SAL-1      | 4.00""",
    ),
    "header_conflicts": (
        LEDGER_INPUTS,
        """
        header_row | column_name   | differing_lines | first_differing_row
        1          | invoice_date  | 1               | 2
        1          | customer_name | 1               | 2""",
    ),
    "load_manifest": (
        BILLING_INPUTS | {"account_chart": [{}], "journal_lines": [{}, {}]},
        """
        load_order | source_table      | row_count | ready
        1          | account_chart     | 1         | True
        2          | stock_items       | 0         | False
        3          | customer_contacts | 0         | False
        4          | vendor_contacts   | 0         | False
        5          | invoice_lines     | 9         | False
        6          | customer_payments | 6         | False
        7          | bill_lines        | 0         | False
        8          | vendor_payments   | 0         | False
        9          | credit_note_lines | 0         | False
        10         | journal_lines     | 2         | True""",
    ),
    "outstanding_bills": (
        BILLING_INPUTS | {"invoice_lines": BILLING_INPUTS["invoice_lines"][-2:]},
        """
        side       | bill_name | bill_date  | billed | settled | outstanding | status
        receivable | soon      | 2025-04-09 | 5.00   | 0.00    | 5.00        | open
        receivable | over      | 2025-01-01 | 5.00   | 6.00    | -1.00       | overpaid
        receivable | lost      |            | 0.00   | 6.00    | -6.00       | orphan""",
    ),
    "party_ageing": (
        BILLING_INPUTS,
        """
        party_name| outstanding| up_to_30| days_31_60| days_61_90| over_90| undated| party_rank
        Ash       | 63.00      | 1.00    | 6.00      | 24.00     | 32.00  | 0.00   | 1
        Elm       | 63.00      | 0.00    | 0.00      | 0.00      | 0.00   | 63.00  | 1
        Oak       | 5.00       | 5.00    | 0.00      | 0.00      | 0.00   | 0.00   | 3""",
    ),
    "allocate_advances": (
        BILLING_INPUTS,
        """
        header_row | bill_name | allocated | advance_left | bill_left
        2          | 91        | 32.00     | 8.00         | 0.00
        2          | 90        | 8.00      | 0.00         | 8.00
        1          | 90        | 8.00      | 2.00         | 0.00
        1          | 61        | 2.00      | 0.00         | 6.00""",
    ),
    "payment_allocation_check": (
        BILLING_INPUTS,
        """
        payment_id | row_count | paid | booked | allocated | over_allocated
        4          | 1         | 5.98 | 5.98   | 6.00      | True
        5          | 2         | 2.00 | 4.00   | 0.00      | False""",
    ),
    "tax_summary": (
        {"invoice_lines": LEDGER_INPUTS["invoice_lines"]},
        """
        ledger      | tax_month | place_code | legs | tax_due
        Output IGST | 2024-12   | 44         | 2    | 3.00
        Output IGST | 2024-12   |            | 2    | 3.00
        Output IGST |           | 44         | 2    | 3.00
        Output IGST |           |            | 2    | 3.00
                    | 2024-12   | 44         | 2    | 3.00
                    | 2024-12   |            | 2    | 3.00
                    |           | 44         | 2    | 3.00
                    |           |            | 2    | 3.00""",
    ),
    "tax_return_lines": (
        TAX_INPUTS,
        """
        direction | tax_month | gstin | tax_rate | document_count | taxable_value | igst | cgst
        outward   | 2024-01   | 45x   | 5.00     | 1              | 100.00        | 5.00 | 0.00
        outward   | 2024-01   | 45x   | 3.00     | 1              | 100.00        | 0.00 | 3.00
        outward   | 2024-01   |       | 3.00     | 1              | 100.00        | 0.00 | 0.00""",
    ),
    "tax_consistency": (
        {"invoice_lines": TAX_INPUTS["invoice_lines"]},
        """
        header_row | issue                   | origin_code | destination_code | party_code
        1          | tax_id_state            | 44          | 44               | 45
        1          | igst_within_state       | 44          | 44               | 45
        2          | local_tax_across_states | 44          | 45               | 45
        3          | no_state                | 44          |                  |""",
    ),
    "tax_ledger_check": (
        LEDGER_INPUTS,
        """
        ledger      | parent_group      | account_type | status         | legs | net_amount
        Output IGST | Duties & Taxes    | IGST         | ok             | 2    | -3.00
        Output CGST | Duties & Taxes    | SGST         | wrong_tax_type | 0    | 0.00
        Input IGST  | Indirect Expenses | Expense      | wrong_group    | 0    | 0.00
        Output SGST |                   |              | missing        | 0    | 0.00
        Input CGST  |                   |              | missing        | 0    | 0.00
        Input SGST  |                   |              | missing        | 0    | 0.00""",
    ),
    "party_tax_check": (
        TAX_INPUTS,
        """
        row_id | issue
        2      | state_mismatch
        2      | type_defaulted
        3      | malformed_tax_id
        4      | missing_tax_id""",
    ),
    "credit_note_links": (
        TAX_INPUTS,
        """
        credit_notes_id | match_count | invoice_id | status
        1               | 0           |            | unlinked
        2               | 0           |            | not_found
        3               | 2           |            | ambiguous
        4               | 1           | 1          | other_customer
        5               | 1           | 1          | date_differs
        6               | 1           | 1          | ok""",
    ),
    "reconcile_trial_balance": (
        LEDGER_INPUTS,
        """
        ledger      | source_balance | target_balance | difference | status
        Till        | 114.02         | 120.00         | -5.98      | differs
        Funds       | 5.01           | 5.00           | 0.01       | match
        Sales       | -30.00         | -30.00         | 0.00       | match
        Rent        | 6.00           | 0.00           | 6.00       | differs
        Output IGST | -3.00          | -3.00          | 0.00       | match
        Input IGST  | 0.00           | 0.00           | 0.00       | match
        Output CGST | 0.00           | 0.00           | 0.00       | match
        Ash         | 23.00          | 23.00          | 0.00       | match
        Elm         | 0.00           | 0.00           | 0.00       | match
                    | -0.01          |                | -0.01      | only_source""",
    ),
    "reconcile_outstanding": (
        LEDGER_INPUTS,
        """
        party_name | bill_name | source_balance | book_balance | difference | status
        Ash        | A         | 13.01          | 13.00        | 0.01       | match
        Ash        | B         | 7.02           | 7.00         | 0.02       | differs
        Oak        | A         | 0.00           | 4.00         | -4.00      | only_books""",
    ),
    "reconcile_customer_balances": (
        LEDGER_INPUTS,
        """
        ledger | source_movement | book_movement | difference
        Ash    | 24.00           | 20.00         | 4.00
        Oak    | 0.00            | 4.00          | -4.00""",
    ),
    "reconcile_tax": (
        TAX_INPUTS,
        """
        tax_month | tax_kind | source_tax | posted_tax | difference | agrees
        2024-01   | igst     | 5.00       | 5.00       | 0.00       | True
        2024-01   | cgst     | 3.01       | 3.00       | 0.01       | True
        2024-01   | cess     | 0.02       | 0.00       | 0.02       | False""",
    ),
    "reconcile_profiles": (
        LEDGER_INPUTS,
        """
        itemized_ledger| summary_ledger| summary_balance| without_id| difference| status
        Ash            | Al            | 20.00          | -3.00     | -3.00 | payments_without_id
        Elm            |               | 0.00           | 0.00      | 0.00  | one_sided
        Oak            |               | 0.00           | 0.00      | 0.00  | one_sided""",
    ),
    "migration_signoff": (
        LEDGER_INPUTS | {"vendor_contacts": [{"company_id": 2}]},
        """
        company_id | check_name    | failures | total_gap | largest_gap | approved
        1          | vouchers      | 4        | 10.01     | 6.00        | False
        1          | trial_balance | 2        | 11.98     | 6.00        | False
        1          | receivable    | 1        | 0.02      | 0.02        | False
        1          | payable       | 0        | 0.00      | 0.00        | False
        1          | tax           | 0        | 0.00      | 0.00        | False
        2          | vouchers      | 0        | 0.00      | 0.00        | True
        2          | trial_balance | 0        | 0.00      | 0.00        | True
        2          | receivable    | 0        | 0.00      | 0.00        | True
        2          | payable       | 0        | 0.00      | 0.00        | True
        2          | tax           | 0        | 0.00      | 0.00        | True""",
    ),
    "voucher_sample": (
        {"invoice_lines": [{"invoice_id": invoice_id} for invoice_id in range(1, 13)]},
        """
        sample_no | guid
        1         | SAL-11
        2         | SAL-5
        3         | SAL-4
        4         | SAL-10
        5         | SAL-12
        6         | SAL-9
        7         | SAL-8
        8         | SAL-3
        9         | SAL-6
        10        | SAL-7""",
    ),
    "voucher_sample_details": (
        {
            "invoice_lines": LEDGER_INPUTS["invoice_lines"][:2],
            "journal_lines": LEDGER_INPUTS["journal_lines"][-1:],
        },
        """
        guid  | leg_no | role  | ledger      | amount | source_row | bill_name | bill_amount
        SAL-1 | 1      | party | Ash         | -33.00 | 1          | A         | -33.00
        SAL-1 | 2      | item  | Sales       | 10.00  | 1          |           |
        SAL-1 | 3      | igst  | Output IGST | 1.00   | 1          |           |
        SAL-1 | 4      | item  | Sales       | 20.00  | 2          |           |
        SAL-1 | 5      | igst  | Output IGST | 2.00   | 2          |           |
        JRN-L | 0      |       |             |        | 1          |           |""",
    ),
    "export_changes": (
        FEED_INPUTS,
        """
        invoice_id| exported_at        | change_kind| header_changed| legs_changed| total_change
        1         | 2025-04-01 00:00:00| unchanged  | False         | False       | 0.00
        1         | 2025-04-08 00:00:00| changed    | True          | True        | 1.00
        1         | 2025-04-15 00:00:00| changed    | False         | True        | 0.00
        2         | 2025-04-08 00:00:00| new        |               |             | 5.00""",
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a result future for each case. The queries are small, so they run concurrently."""

    def run_query(name, data_dir):
        return get_catalog()[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(
            run_query, name, write_export(tmp_path_factory.mktemp(name), **inputs)
        )
        for name, (inputs, _) in CASES.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    columns, *expected = parse_table(CASES[name][1])
    assert to_text_multiset(results[name].result().select(columns)) == Counter(expected)


def sum_by_key(rows, keys, value_col):
    totals = Counter()
    for row in rows:
        totals[tuple(row[key] for key in keys)] += row[value_col]
    return {key: total for key, total in totals.items() if total}


def test_opening_journals_balance_and_rollups_match_child_totals(spark, unruly_dir):
    def collect_rows(name):
        return get_catalog()[name](spark, unruly_dir).collect()

    names = "opening_journal financial_statements account_hierarchy account_tree_balances".split()
    with ThreadPoolExecutor() as pool:
        journal, statements, hierarchy, balances = pool.map(collect_rows, names)
    assert journal and sum_by_key(journal, ["company_id"], "amount") == {}

    keys = ("company_id", "report_name", "nature")
    levels = ("company", "report", "nature", "group")
    for depth in (1, 2, 3):
        parents = [row for row in statements if row.total_level == levels[depth - 1]]
        children = [row for row in statements if row.total_level == levels[depth]]
        assert sum_by_key(parents, keys[:depth], "balance") == sum_by_key(
            children, keys[:depth], "balance"
        )

    roots = {node[:2] for node in hierarchy if not node.depth}
    rolled_up = sum_by_key(
        [row for row in balances if row[:2] in roots], ["company_id"], "subtree_balance"
    )
    assert rolled_up == sum_by_key(balances, ["company_id"], "own_balance")
