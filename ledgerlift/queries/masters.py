"""Queries that build the masters for the itemized and summary profiles."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.entities import ACCOUNTS, ITEMS
from ledgerlift.operators import masters, summary
from ledgerlift.sources.tables import read_clean, read_typed


def map_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to its ledger group; unknown types default to suspense."""
    return read_clean(spark, data_dir)(ACCOUNTS).select(
        "row_id", "company_id", "parent_group"
    )


def ledger_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the groups that each company must create before its ledgers, ordered by name."""
    return masters.build_ledger_groups(read_clean(spark, data_dir)(ACCOUNTS))


def account_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build itemized account ledgers, with opening balance and bank, cash and bill-wise flags."""
    return masters.account_ledgers(read_clean(spark, data_dir)(ACCOUNTS))


def party_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build itemized customer and vendor ledgers, with address, contact, tax and bank details."""
    return masters.build_party_ledgers(read_clean(spark, data_dir))


def account_ledgers_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build summary account ledgers, with opening balances as Dr or Cr text."""
    return summary.account_ledgers(read_typed(spark, data_dir)(ACCOUNTS))


def party_ledgers_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build summary customer and vendor ledgers, named by person with company as the fallback."""
    return summary.party_ledgers(read_typed(spark, data_dir))


def stock_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each company's unit, stock groups and stock items."""
    return summary.build_stock_masters(read_typed(spark, data_dir)(ITEMS)).drop(
        "first_row"
    )


def ledger_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ledgers that each summary voucher file creates, flagging those with no master."""
    return summary.ledger_registry(read_typed(spark, data_dir))
