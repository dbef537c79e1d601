"""Test the posting rules against hand-calculated voucher legs."""

import pytest

from ledgerlift.queries import checks, vouchers
from tests.exports import write_export

LOCAL_TAX = {"cgst_rate": "9", "sgst_rate": "9", "cgst": "9", "sgst": "9"}
LAMP_ITEM = {"item_name": "Lamp", "item_total": "100"}
ASH = {"customer_id": 7, "customer_name": "Ash"}


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    receipt = {
        **ASH,
        "customer_payment_id": 1,
        "amount": "50",
        "amount_applied_to_invoice": "25",
    }
    return write_export(
        tmp_path_factory.mktemp("by_hand"),
        customer_contacts=[
            {"contact_id": 7, "company_name": "Old name"},
            {"contact_id": 7, "first_name": "Ash", "last_name": "Elm"},
            {"contact_id": 7},
        ],
        invoice_lines=[
            {
                "invoice_id": 1,
                **ASH,
                "total": "322.6",
                "round_off": "-0.4",
                "shipping_charge": "5",
            },
            {
                "invoice_id": 1,
                **LAMP_ITEM,
                **LOCAL_TAX,
                "account": "Retail",
                "total": "999",
            },
            {**LAMP_ITEM, **ASH, "total": "100"},
            {"invoice_id": 1, **LAMP_ITEM, **LOCAL_TAX, "igst_rate": "18", "igst": "0"},
        ],
        bill_lines=[
            {
                "bill_id": 1,
                **LAMP_ITEM,
                "igst_rate": "5",
                "igst": "5",
                "total": "106",
                "adjustment": "1",
            }
        ],
        credit_note_lines=[
            {"credit_notes_id": 1, **ASH, **LAMP_ITEM, **LOCAL_TAX, "total": "118"}
        ],
        customer_payments=[{**receipt, "invoice_number": "A"}, receipt],
        vendor_payments=[
            {"vendor_payment_id": 1, "vendor_name": "Oak", "amount": "-3"},
            {},
        ],
        journal_lines=[
            {"journal_number": "1", "account": "Rent", "debit": "-1"},
            {"journal_number": " 1", "account": "Till", "debit": "4", "credit": "3"},
        ],
    )


def legs(df):
    rows = df.orderBy("header_row", "leg_no").collect()
    return [(row.leg_no, row.ledger, row.is_debit, str(row.amount)) for row in rows]


EXPECTED_LEGS = {
    vouchers.post_sales: [
        (1, "Ash", False, "-322.60"),
        (2, "Retail", True, "100.00"),
        (3, "Output CGST", True, "9.00"),
        (4, "Output SGST", True, "9.00"),
        (5, "Sales Account", True, "100.00"),
        (6, "Round Off", False, "-0.40"),
    ],
    vouchers.post_purchases: [
        (1, None, False, "-106.00"),
        (2, "Purchase Account", True, "100.00"),
        (3, "Input IGST", True, "5.00"),
        (4, "Round Off", True, "1.00"),
    ],
    vouchers.post_credit_notes: [
        (1, "Sales Returns", True, "100.00"),
        (2, "Output CGST", False, "-9.00"),
        (3, "Output SGST", False, "-9.00"),
        (4, "Ash", False, "-118.00"),
    ],
    vouchers.post_receipts: [
        (1, "Cash-in-Hand", True, "50.00"),
        (2, "Ash", False, "-50.00"),
    ]
    * 2,
    vouchers.post_payments: [
        (1, "Oak", True, "-3.00"),
        (2, "Cash-in-Hand", False, "3.00"),
    ],
    vouchers.post_journals: [(1, "Till", True, "4.00"), (2, "Till", False, "-3.00")],
}


@pytest.mark.parametrize("query", EXPECTED_LEGS)
def test_itemized_legs(spark, export, query):
    assert legs(query(spark, export)) == EXPECTED_LEGS[query]


def test_summary_sale_is_posted_once_with_last_listed_customer_name(spark, export):
    sales_df = vouchers.post_documents_summary(spark, export).filter(
        "voucher_type = 'Sales'"
    )
    assert legs(sales_df) == [
        (1, "Ash Elm", True, "-322.60"),
        (2, "Sales", False, "322.60"),
    ]


def test_taxed_credit_note_balances_in_books_but_not_in_file(spark, export):
    imbalances = checks.voucher_imbalance(spark, export).collect()
    differences = {
        row.guid: (row.file_difference, row.book_difference) for row in imbalances
    }
    assert differences == {"CRN-1": (-36, 0), "SAL-1": (-105, 105), "JRN-1": (1, 1)}


def test_imbalance_is_attributed_to_unposted_amounts(spark, export):
    (sale,) = checks.imbalance_causes(spark, export).collect()
    assert (sale.shortfall, sale.shipping, sale.unposted_tax, sale.unexplained) == (
        105,
        5,
        18,
        82,
    )
