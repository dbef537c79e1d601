"""Queries that reconcile the source figures with the migrated books."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators import bills, reconciliation, tax, vouchers
from ledgerlift.operators.cleaning import clean_tables
from ledgerlift.plans.book_imports import compare_balances, validate_and_import
from ledgerlift.plans.landed_tables import read_validated_tables
from ledgerlift.plans.signoff import sign_off
from ledgerlift.queries.reports import CUTOFF, trial_balance
from ledgerlift.sinks.books import Books
from ledgerlift.sources.tables import read_clean, read_typed
from ledgerlift.storage import create_working_folder


def reconcile_trial_balance(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Compare the trial balances of all source vouchers and the books after a validated import."""
    load_clean = read_clean(spark, data_dir)
    books = Books(spark, create_working_folder(spark, "books"))
    return compare_balances(
        books, load_clean, validate_and_import(books, load_clean).offered_legs, cutoff
    )


def reconcile_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source and migrated outstanding balances of each invoice and bill."""
    load_clean = read_clean(spark, data_dir)
    return reconciliation.outstanding(
        load_clean, bills.outstanding(vouchers.bill_allocations(load_clean))
    )


def reconcile_customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ledgers whose movements by name and row differ from those by id and payment."""
    return reconciliation.reconcile_customer_movements(read_clean(spark, data_dir))


def reconcile_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tax on source documents with the posted tax, per month and tax type."""
    return tax.reconcile(read_clean(spark, data_dir))


def reconcile_profiles(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Compare each party's closing balance under the itemized and summary profiles."""
    itemized_balances = trial_balance(spark, data_dir, cutoff)
    return reconciliation.profiles(
        read_typed(spark, data_dir), itemized_balances, cutoff
    )


def migration_signoff(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Test-import every company, reconcile with the source, and report which may go live."""
    output = create_working_folder(spark, "signoff")
    return sign_off(
        spark,
        clean_tables(read_validated_tables(spark, data_dir, output)),
        output,
        cutoff,
    )
