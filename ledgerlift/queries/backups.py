"""Queries on raw backups."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators import backup_files
from ledgerlift.plans import backup_intake, backup_migration
from ledgerlift.plans.import_folder import RunOptions
from ledgerlift.sources.backups import Backups, from_table
from ledgerlift.sources.tables import read_backup_files, read_companies
from ledgerlift.storage import create_working_folder


def _load_backups(spark: SparkSession, data_dir: str) -> Backups:
    return from_table(read_backup_files(spark, data_dir).drop("received_at"))


def identify_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each backup to a company by its folder names, or report why it cannot be matched."""
    backups = _load_backups(spark, data_dir)
    companies = read_companies(spark, data_dir)
    assignments = backup_intake.assign_backups(
        backups, create_working_folder(spark, "intake"), companies
    )
    return assignments.drop("backup_name")


def verify_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each backup's root folder and which of the twelve expected files it contains."""
    return backup_files.select_expected_files(_load_backups(spark, data_dir).listing)


def ingest_backup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the backups' CSV files into raw tables, and return every record with its cells."""
    return backup_migration.ingest_backups(
        _load_backups(spark, data_dir), create_working_folder(spark, "ingest")
    )


def check_backup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export file for readability and missing columns, and count its usable records."""
    backups = _load_backups(spark, data_dir)
    expected_files = backup_files.select_expected_files(backups.listing)
    fields = backup_files.read_fields(expected_files, backups.chunks)
    return backup_files.check_files(expected_files, fields).drop("layout")


def migrate_backups_itemized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the backups to itemized import files via the clean layer; report each file set."""
    output = create_working_folder(spark, "migration")
    return backup_migration.migrate_itemized(_load_backups(spark, data_dir), output)


def migrate_backups_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the backups directly to numbered summary import files; report each file set."""
    output = create_working_folder(spark, "migration")
    options = RunOptions(company_names=read_companies(spark, data_dir))
    return backup_migration.migrate_summary(
        _load_backups(spark, data_dir), output, options
    )
