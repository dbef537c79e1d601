"""Tests for parsing individual cell values."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from ledgerlift.entities import ACCOUNTS, INVOICES, JOURNALS, ColumnType
from ledgerlift.functions import cells, money
from ledgerlift.functions.sql import literal
from ledgerlift.operators import quality
from ledgerlift.operators.cleaning import build_clean_table
from ledgerlift.rules import Rules
from ledgerlift.sources.tables import read_clean, read_raw
from tests.exports import write_export


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values):
        df = spark.createDataFrame([(value,) for value in values], "cell string")
        return dict(df.selectExpr("cell", expression).collect())

    return evaluate_expression


def test_text_trims_only_unicode_whitespace(evaluate):
    expected = {
        None: None,
        "": None,
        cells.WHITE_SPACE: None,
        f"{cells.WHITE_SPACE}a  b{cells.WHITE_SPACE}": "a  b",
        "NA": "NA",
        "a\nb\n": "a\nb",
        "voilà": "voilà",
        "~": "~",
        "\x1fa\N{ZERO WIDTH SPACE}": "\x1fa\N{ZERO WIDTH SPACE}",
        **{f"a{space}": "a" for space in cells.WHITE_SPACE},
        **{f"{space}a": "a" for space in cells.WHITE_SPACE},
    }
    assert evaluate(cells.text("cell"), expected) == expected


def test_code_strips_only_spreadsheet_float_suffix(evaluate):
    expected = {
        " 00120.0\n": "00120",
        "1.00": "1.00",
        "A1.0": "A1.0",
        ".0": ".0",
        " ": None,
    }
    assert evaluate(cells.code("cell"), expected) == expected


def test_number_parsing_matches_python_decimal_on_all_short_strings(evaluate):
    def parse_decimal(text):
        if not re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
        ):
            return None
        if abs(Decimal(text)) >= Decimal("9999999999999999.995"):
            return None
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)

    texts = [
        "".join(chars) for size in range(5) for chars in product("05.e-+ ", repeat=size)
    ]
    texts += [
        "1.005",
        "-1.005",
        "-0.001",
        "0.00499999999999999999999999999999999999999999",
        "1E3",
    ]
    texts += [
        "9999999999999999.994",
        "9999999999999999.995",
        "0" * 60 + "7",
        "\N{EM SPACE}12\n",
    ]
    texts += ["1,234.50", "nan", "Infinity", "1.0d", "1_000", "0x10", "1٢.00", "\x011"]
    assert evaluate(cells.number("cell"), texts) == {
        text: parse_decimal(text) for text in texts
    }


def test_extreme_exponents_are_invalid_only_on_overflow(spark, tmp_path):
    texts = ["0e99", "1e-999999999999", "0.0E999999999999", "1e99", "1e999999999999"]
    raw_reader = read_raw(
        spark, write_export(tmp_path, journal_lines=[{"debit": text} for text in texts])
    )
    invalid_df = quality.unreadable_cells(raw_reader, [ColumnType.NUMBER])
    assert sorted(row.cell_text for row in invalid_df.collect()) == texts[3:]
    assert {
        row.debit for row in build_clean_table(raw_reader(JOURNALS), JOURNALS).collect()
    } == {0}


def test_date_parsing_requires_exact_format_and_valid_date(evaluate):
    valid = [
        "2024-01-05",
        " 05/01/2024\n",
        "\t2024-01-05 23:59:59 ",
        "05/01/2024 00:00:00",
    ]
    invalid = [
        "2024-1-5",
        "2024-02-30",
        "29/02/1900",
        "06/19/2024",
        "1899-12-31",
        "2100-01-01",
    ]
    invalid += [
        "2024-01-05 24:00:00",
        "2024-01-05T10:00:00",
        "2024-01-05 10:00",
        "45381",
        "",
    ]
    expected = {**dict.fromkeys(valid, dt.date(2024, 1, 5)), **dict.fromkeys(invalid)}
    assert evaluate(cells.date("cell"), expected) == expected


def test_fallback_date_formats_are_tried_in_order(evaluate):
    expected = dict.fromkeys(
        ["2024-01-05", " 05 Jan 2024", "05.01.2024"], dt.date(2024, 1, 5)
    )
    expected |= {"01.13.2024": dt.date(2024, 1, 13), "30 Feb 2024": None}
    formats = ["dd MMM yyyy", "dd.MM.yyyy", "MM.dd.yyyy"]
    assert evaluate(cells.date("cell", formats=formats), expected) == expected


def test_extracts_state_code_before_first_hyphen(evaluate):
    expected = {
        "07-North-West": "07",
        "07 - North": "07",
        "07": "07",
        "-North": None,
        None: None,
    }
    assert evaluate(cells.extract_state_code("cell"), expected) == expected


def test_formats_balance_as_debit_or_credit(evaluate):
    expected = {"1200": "1200.00 Dr", "-5": "5.00 Cr", "0": None}
    assert evaluate(money.format_balance(cells.number("cell")), expected) == expected


def test_sql_literal_round_trips_special_characters(evaluate):
    text = 'it\'s \\ "${spark.master}" \\n\n% _'
    assert evaluate(literal(text), ["any"]) == {"any": text}


def test_missing_columns_are_treated_as_blank(spark):
    raw_df = spark.createDataFrame(
        [(1, 1, " 007 ")], ["row_id", "company_id", "invoice_id"]
    )
    row = build_clean_table(raw_df, INVOICES).first()
    assert (row.invoice_id, row.notes, row.due_date, row.total) == (
        "007",
        None,
        None,
        0,
    )
    assert row.sales_ledger == "Sales Account"


def test_rules_override_account_groups_ledgers_and_cell_formats(spark, tmp_path):
    rules = Rules.from_json(
        """{"account_groups": {"Owner's Funds": ["Equity"]}, "ledgers": {"sales": "Turnover"},
            "cells": {"day_first": false, "strip_thousands": true, "null_tokens": ["NA"]}}"""
    )
    export_dir = write_export(
        tmp_path,
        account_chart=[{"account_type": "Equity"}, {"account_type": "Bank"}],
        invoice_lines=[
            {"invoice_date": "06/19/2024", "total": "1,23,456.50", "account": " NA"}
        ],
    )
    clean_reader = read_clean(spark, export_dir, rules)
    groups = [
        row.parent_group for row in clean_reader(ACCOUNTS).orderBy("row_id").collect()
    ]
    line = (
        clean_reader(INVOICES).select("invoice_date", "total", "sales_ledger").first()
    )
    assert groups == ["Owner's Funds", "Suspense A/c"]
    assert line == (dt.date(2024, 6, 19), Decimal("123456.50"), "Turnover")
