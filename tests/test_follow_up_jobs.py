"""Tests for jobs that follow the initial import: repair, sign-off, delta files and XML import."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from ledgerlift.plans import book_imports, file_imports, repair, signoff
from ledgerlift.plans.file_imports import FileMode
from ledgerlift.queries.book_imports import merge_all_voucher_types
from ledgerlift.queries.suggestions import suggest_missing_masters
from ledgerlift.sinks.books import ALLOCATIONS, LEDGERS, LEGS, VOUCHERS, Books
from ledgerlift.sinks.tables import read_table
from ledgerlift.sources.tables import read_clean
from tests import by_hand
from tests.compare import assert_rows, to_multiset, count_shuffles, snapshot_mtimes
from tests.exports import parse_rows, write_export

MISSPELLED_INPUTS = {
    "account_chart": parse_rows("""
        company_id | account_name | account_type
        1          | Sales        | Income
        1          | Output CGST  | Expense
        2          | Till Float   | Cash"""),
    "customer_contacts": [
        {"display_name": name} for name in ("Ash Ltd", "Elm A", "Elm B")
    ],
    "invoice_lines": parse_rows(
        """
        invoice_id | invoice_number | customer_name | total | igst
        1          | A              | ASH  LTD      | 10    |
        2          | A              | Ash Ltd       | 10    |
        3          | B              | Ash Lt        | 11    | 1
        4          | C              | Elm C         | 12    |
        5          | D              |               | 10    |""",
        invoice_date="2024-01-05",
        item_name="Lamp",
        item_total="10",
        account="Sales",
        igst_rate="10",
    ),
    "customer_payments": parse_rows("""
        customer_payment_id | payment_date | customer_name | deposit_to  | amount
        1                   | 2024-01-06   | Yew & Sons    | Till Float. | 5"""),
}


def test_does_not_suggest_creating_near_duplicate_masters(spark, tmp_path):
    assert_rows(
        suggest_missing_masters(spark, write_export(tmp_path, **MISSPELLED_INPUTS)),
        """
        ledger      | action          | master      | parent_group   | group_from
        ASH  LTD    | map_to_existing | Ash Ltd     | Sundry Debtors | master
        Ash Lt      | map_to_existing | Ash Ltd     | Sundry Debtors | master
        Elm C       | create          | Elm C       | Sundry Debtors | master
        Output IGST | create          | Output IGST | Duties & Taxes | tax_ledger
        Till Float. | create          | Till Float. | Cash-in-Hand   | other_companies
        Yew & Sons  | create          | Yew & Sons  | Sundry Debtors | role""",
    )


def test_repair_imports_fixable_vouchers_and_is_idempotent(spark, tmp_path):
    books = Books(spark, str(tmp_path / "books"))
    book_imports.validate_and_import(
        books, read_clean(spark, write_export(tmp_path, **MISSPELLED_INPUTS))
    )
    legs_before_repair = to_multiset(books.read(LEGS))
    assert_rows(
        repair.repair_and_reimport(books),
        """
        guid  | mapped_legs | created_legs | outcome
        SAL-1 | 1           | 0            | duplicate
        SAL-3 | 1           | 1            | imported
        SAL-4 | 0           | 1            | unbalanced
        SAL-5 | 0           | 0            | ledger_not_found
        RCP-1 | 0           | 2            | imported""",
    )
    legs_df = books.read(LEGS)
    assert (
        to_multiset(legs_df.filter("guid = 'SAL-2'")) == legs_before_repair
        and legs_df.count() == 7
    )
    assert legs_df.join(
        books.read(LEDGERS), ["company_id", "ledger"], "left_anti"
    ).isEmpty()
    assert to_multiset(books.read(ALLOCATIONS).select("party_name")) == {
        ("Ash Ltd",): 2
    }
    rejected_rows = (
        books.read(book_imports.REJECTED_VOUCHERS).select("guid", "outcome").collect()
    )
    expected_reasons = {
        "SAL-1": "duplicate",
        "SAL-4": "unbalanced",
        "SAL-5": "ledger_not_found",
    }
    assert dict(rejected_rows) == expected_reasons
    counts_df = books.read(book_imports.IMPORT_COUNTS).drop("company_id")
    assert to_multiset(counts_df) == Counter([("Sales", 2, 3), ("Receipt", 1, 0)])

    mtimes_after_repair = snapshot_mtimes(tmp_path)
    assert [row.guid for row in repair.repair_and_reimport(books).collect()] == [
        "SAL-5"
    ]
    assert snapshot_mtimes(tmp_path) == mtimes_after_repair


def test_sign_off_persists_failures_by_company(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    clean_reader = read_clean(spark, write_export(tmp_path, **MISSPELLED_INPUTS))
    result_df = signoff.sign_off(spark, clean_reader, output_dir, dt.date(2024, 12, 31))
    assert to_multiset(result_df.select("company_id", "approved")) == {
        (1, False): 5,
        (2, True): 5,
    }
    for name, expected_count in {
        "vouchers": 5,
        "ledgers": 8,
        "bills": 1,
        "tax_months": 1,
    }.items():
        failure_counts = [
            signoff.read_signoff(spark, output_dir, name, company_id).count()
            for company_id in (1, 2)
        ]
        assert failure_counts == [expected_count, 0]


def build_journal_xml(guid, voucher_number, amount, num_legs=1):
    entry = f"""<ALLLEDGERENTRIES><LEDGERNAME>Rent</LEDGERNAME>
        <ISDEEMEDPOSITIVE>Yes</ISDEEMEDPOSITIVE><AMOUNT>{amount}</AMOUNT></ALLLEDGERENTRIES>"""
    return f"""<VOUCHER REMOTEID="1" VCHTYPE="Journal" ACTION="CREATE" xmlns="x" a:b="ignored">
        <GUID>{guid}</GUID><DATE>20240105</DATE><EFFECTIVEDATE>20240105</EFFECTIVEDATE>
        <VOUCHERTYPENAME>Journal</VOUCHERTYPENAME><VOUCHERNUMBER>{voucher_number}</VOUCHERNUMBER>
        <NARRATION/><ALLLEDGERENTRIES.LIST>{entry * num_legs}</ALLLEDGERENTRIES.LIST></VOUCHER>"""


def build_envelope_xml(*vouchers):
    return f"""<ENVELOPE><HEADER><APPREQUEST>Import</APPREQUEST><VERSION>1</VERSION></HEADER>
        <BODY><IMPORTDATA><REQUESTDESC><REPORTNAME>Vouchers</REPORTNAME>
        <STATICVARIABLES><SVEXPORTFORMAT/></STATICVARIABLES>
        </REQUESTDESC><REQUESTDATA><APPMESSAGE>{"".join(vouchers)}</APPMESSAGE></REQUESTDATA>
        </IMPORTDATA></BODY></ENVELOPE>"""


@pytest.fixture(scope="module")
def offers(spark):
    # Synthetic files. The last three, and one voucher in the first, are deliberately invalid.
    base_xml = build_envelope_xml(build_journal_xml("z", 9, "9.00"))
    texts = [
        build_envelope_xml(
            build_journal_xml("a", 1, "1.00", 4000),
            build_journal_xml("z", 9, "1,00"),
            build_journal_xml("b", "", "2.00"),
        ),
        '\N{BYTE ORDER MARK}<?xml version="1.0" encoding="UTF-16"?>'
        + build_envelope_xml(
            build_journal_xml(" <![CDATA[a]]> ", "01", "4<!-- x -->.00"),
            build_journal_xml("&#99;", 1, "8.00"),
        ),
        base_xml[:-3],
        "<!DOCTYPE ENVELOPE>" + base_xml,
        base_xml.replace("Vouchers", "All Masters"),
    ]
    rows = [
        (file_id, 1, "journals", text.encode())
        for file_id, text in enumerate(texts, start=1)
    ]
    schema = "file_id long, company_id long, file_set string, content binary"
    return file_imports.Offers(spark.createDataFrame(rows, schema), prefix="APP")


@pytest.mark.parametrize(
    ("mode", "figures"),
    [
        (FileMode.ADD_NEW, (3, 1, 0, 4002, 0, 4010)),
        (FileMode.IGNORE_DUPLICATES, (2, 2, 0, 4001, 0, 4004)),
        (FileMode.REPLACE, (3, 0, 1, 3, 0, 14)),
    ],
)
def test_file_import_respects_mode_and_is_idempotent(
    spark, offers, tmp_path, mode, figures
):
    books = Books(spark, str(tmp_path))
    outcomes_df = file_imports.import_candidates(books, offers, mode)
    assert file_imports.summarize_import(books, outcomes_df).head() == (
        1,
        "Journal",
        *figures,
    )
    assert_rows(
        books.read(file_imports.FINDINGS),
        """
        file_id | element_no | guid | issue           | tag
        1       | 2          | z    | bad_value       | AMOUNT
        3       | 0          |      | not_well_formed |
        4       | 0          |      | not_well_formed |
        5       | 0          |      | bad_value       | REPORTNAME""",
    )
    tables = (VOUCHERS, LEGS, file_imports.FINDINGS)
    snapshots = [to_multiset(books.read(table)) for table in tables]
    assert (
        file_imports.import_candidates(books, offers, mode)
        .filter("outcome = 'added'")
        .isEmpty()
    )
    assert [to_multiset(books.read(table)) for table in tables] == snapshots


def test_sign_off_writes_rejected_vouchers_without_shuffle(
    spark, tmp_path, monkeypatch
):
    shuffle_counts = {}
    original_write_table = signoff.write_table

    def write_table_spy(df, path, **kwargs):
        shuffle_counts[Path(path).name] = count_shuffles(
            spark, lambda: original_write_table(df, path, **kwargs)
        )

    monkeypatch.setattr(signoff, "write_table", write_table_spy)
    export_dir = write_export(
        tmp_path / "export", invoice_lines=[{"invoice_id": 1, "total": "5"}]
    )
    signoff.sign_off(
        spark, read_clean(spark, export_dir), str(tmp_path), dt.date(2024, 12, 31)
    )
    rejected_df = signoff.read_signoff(spark, str(tmp_path), "vouchers", company_id=1)
    assert to_multiset(rejected_df.select("guid", "outcome")) == {
        ("SAL-1", "invalid_date"): 1
    }
    assert shuffle_counts["vouchers"] == 0
