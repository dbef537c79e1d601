"""Queries that import masters and vouchers into new books, under each import mode."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.concurrency import run_concurrently
from ledgerlift.entities import INVOICES
from ledgerlift.functions import money
from ledgerlift.functions.sql import literal
from ledgerlift.operators import imports
from ledgerlift.operators.frames import aggregate, with_columns, union_all
from ledgerlift.operators.masters import MasterMode
from ledgerlift.operators.vouchers import LEG_FIELDS, VOUCHER_KEY
from ledgerlift.plans import book_imports, file_imports, repair
from ledgerlift.plans.file_imports import FileMode
from ledgerlift.sinks.books import LEDGERS, LEGS, VOUCHERS, Books
from ledgerlift.sources.tables import (
    read_clean,
    read_companies,
    read_feed,
    read_import_files,
)
from ledgerlift.storage import create_working_folder

SALES_VOUCHER_COLUMNS = (
    *imports.VERSION_KEY,
    "voucher_number",
    "voucher_date",
    "party_name",
    "CAST(amount AS decimal(18, 2)) AS amount",
    "legs",
)


def _merge_masters(spark: SparkSession, data_dir: str, mode: MasterMode) -> DataFrame:
    books = Books(spark, create_working_folder(spark, "books"))
    book_imports.import_all_masters(books, read_clean(spark, data_dir), mode)
    return books.read(LEDGERS)


def _get_final_masters(
    spark: SparkSession, data_dir: str, mode: MasterMode
) -> DataFrame:
    ledgers = _merge_masters(spark, data_dir, mode).drop("merged_rows")
    return ledgers.withColumn(
        "opening_balance", ledgers.opening_balance.cast("decimal(18,2)")
    )


def _create_sales_books(spark: SparkSession, data_dir: str) -> Books:
    books = Books(spark, create_working_folder(spark, "books"))
    book_imports.initialize_sales_books(books, read_clean(spark, data_dir)(INVOICES))
    return books


def _read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return imports.clean_feed_lines(read_feed(spark, data_dir))


def guarded_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import masters, then vouchers, into empty books; return outcomes with rejection reasons."""
    books = Books(spark, create_working_folder(spark, "books"))
    result = book_imports.validate_and_import(books, read_clean(spark, data_dir))
    return result.outcomes.select(*VOUCHER_KEY, "guid", "outcome")


def repair_and_reimport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map or create the ledgers that import validation found missing; reimport their vouchers."""
    books = Books(spark, create_working_folder(spark, "books"))
    book_imports.validate_and_import(books, read_clean(spark, data_dir))
    return repair.repair_and_reimport(books)


def merge_all_voucher_types(
    spark: SparkSession, data_dir: str, prefix: str = "TARGET"
) -> DataFrame:
    """Validate XML voucher files of all six types, and load them into books under each mode."""
    files = read_import_files(spark, data_dir)
    companies = read_companies(spark, data_dir)
    candidates = file_imports.Offers(files, prefix, companies)

    def run_import(mode: FileMode) -> DataFrame:
        books = Books(spark, create_working_folder(spark, "books"))
        outcomes = file_imports.import_candidates(books, candidates, mode)
        return file_imports.summarize_import(books, outcomes).selectExpr(
            "company_id",
            f"{literal(mode.value)} AS import_mode",
            "* EXCEPT (company_id)",
        )

    return union_all(run_concurrently(spark, run_import, FileMode))


def merge_masters_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all ledgers by name, summing the opening balances of those that already exist."""
    return _merge_masters(spark, data_dir, MasterMode.COMBINE).drop("gstin", "email")


def merge_masters_modify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all ledgers by name, overwriting those that already exist."""
    return _get_final_masters(spark, data_dir, MasterMode.MODIFY)


def merge_masters_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all ledgers by name, skipping those that already exist."""
    return _get_final_masters(spark, data_dir, MasterMode.IGNORE)


def merge_add_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only new invoices from later exports, and return the resulting sales vouchers."""
    books = _create_sales_books(spark, data_dir)
    book_imports.import_versions(
        books, _read_feed_lines(spark, data_dir), imports.add_new
    )
    return books.read(VOUCHERS).selectExpr(*SALES_VOUCHER_COLUMNS)


def merge_ignore_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import later exports, skipping duplicate invoice numbers, and return each outcome."""
    books = _create_sales_books(spark, data_dir)
    outcomes = book_imports.import_versions(
        books, _read_feed_lines(spark, data_dir), imports.ignore_duplicates
    )
    return outcomes.selectExpr(
        "company_id",
        "CAST(document_id AS bigint) AS invoice_id",
        "exported_at",
        "voucher_number",
        "outcome",
        "CAST(kept_invoice_id AS bigint) AS kept_invoice_id",
    )


def merge_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later exports, fully replacing each matching voucher, and return the sales legs."""
    books = _create_sales_books(spark, data_dir)
    book_imports.import_versions(
        books, _read_feed_lines(spark, data_dir), imports.replace_existing
    )
    return books.read(LEGS).select(
        *imports.GUID_KEY, "leg_no", "exported_at", *LEG_FIELDS
    )


def import_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the books, import in replace mode and restore the backup; return totals per stage."""
    books = _create_sales_books(spark, data_dir)
    backup = Books(spark, create_working_folder(spark, "backup"))
    backup.copy_from(books)
    snapshots = {"before": books.read(LEGS)}
    book_imports.import_versions(
        books, _read_feed_lines(spark, data_dir), imports.replace_existing
    )
    snapshots["after"] = books.read(LEGS)
    books.copy_from(backup)
    snapshots["restored"] = books.read(LEGS)
    return aggregate(
        union_all(
            with_columns(legs, stage=literal(name)) for name, legs in snapshots.items()
        ),
        ["company_id", "stage"],
        vouchers="count(DISTINCT guid)",
        legs="count(*)",
        invoiced=money.total("-amount", where="role = 'party'"),
    )


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each re-exported invoice as new, changed or unchanged since its previous version."""
    return imports.export_changes(
        read_clean(spark, data_dir)(INVOICES), _read_feed_lines(spark, data_dir)
    )
