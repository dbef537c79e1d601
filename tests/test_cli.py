"""Tests that the CLI runs pipeline stages in sequence, each on the previous stage's output."""

import datetime as dt
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from ledgerlift import cli
from ledgerlift.sinks.books import VOUCHERS, Books
from ledgerlift.streaming.invoices import BALANCES
from tests.compare import to_multiset
from tests.exports import write_export, write_rows

INVOICE = {
    "invoice_id": 1,
    "invoice_date": "2024-01-05",
    "customer_name": "Ash",
    "total": "10",
    "item_name": "Lamp",
    "item_total": "10",
}


def run_cli(*args):
    cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run_cli(command.__name__.replace("_", "-"), "--help")
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_end_to_end_from_landed_tables_to_xml_and_books(spark, tmp_path):
    output_dir, books_dir, backup_dir, rules_path = (
        tmp_path / name for name in ("out", "books", "backup", "rules")
    )
    export_dir = write_export(
        tmp_path / "export",
        account_chart=[{"account_name": "Turnover"}],
        customer_contacts=[{"display_name": "Ash"}],
        invoice_lines=[INVOICE],
    )
    feed_invoice = {**INVOICE, "invoice_id": 2, "exported_at": dt.datetime(2025, 4, 1)}
    write_rows(tmp_path / "feed" / "later.parquet", "invoice_feed", [feed_invoice])
    rules_path.write_text('{"ledgers": {"sales": "Turnover"}, "currency": "Crowns"}')

    def read_voucher_guids():
        return sorted(
            row.guid for row in Books(spark, str(books_dir)).read(VOUCHERS).collect()
        )

    run_cli("clean", output_dir, "--tables", export_dir, "--rules", rules_path)
    run_cli("generate", output_dir, "--through", 3, "--rules", rules_path)
    ledgers_xml, _, sales_xml = map(
        ElementTree.parse, sorted(output_dir.rglob("*.xml"))
    )
    assert ledgers_xml.findtext(".//CURRENCYID") == "Crowns"
    assert [name.text for name in sales_xml.iter("LEDGERNAME")] == ["Ash", "Turnover"]

    run_cli("import-export", output_dir, books_dir)
    run_cli("copy-books", books_dir, backup_dir)
    run_cli("import-feed", tmp_path / "feed", books_dir)
    assert read_voucher_guids() == ["SAL-1", "SAL-2"]
    run_cli("copy-books", backup_dir, books_dir)
    assert read_voucher_guids() == ["SAL-1"]

    run_cli(
        "stream", "ledger-balances", books_dir, tmp_path / "feed", "--rules", rules_path
    )
    balances_df = (
        Books(spark, str(books_dir)).read(BALANCES).select("ledger", "balance")
    )
    assert to_multiset(balances_df) == {("Ash", 10): 1, ("Turnover", -10): 1}


def test_query_saves_result_as_parquet(spark, tmp_path):
    export_dir = write_export(tmp_path / "export", invoice_lines=[INVOICE])
    run_cli("query", "post_sales", export_dir, "--save", tmp_path / "legs")
    assert pq.read_table(tmp_path / "legs").num_rows == 2
