"""Read export tables that were landed as Parquet, one ``<name>.parquet`` per table."""

import logging
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ledgerlift import storage
from ledgerlift.entities import INVOICES, Entity, TableLoader
from ledgerlift.functions import cells
from ledgerlift.operators.cleaning import clean_tables, typed_tables
from ledgerlift.operators.frames import empty
from ledgerlift.rules import DEFAULT_RULES, Rules

log = logging.getLogger(__name__)

FEED = "invoice_feed"
FEED_SCHEMA = f"{INVOICES.landed_schema}, exported_at timestamp_ntz"

BACKUPS = "export_files"
BACKUP_LISTING_SCHEMA = (
    "file_id bigint, company_id bigint, member_path string, received_at timestamp_ntz"
)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a landed table."""
    return f"{data_dir}/{table}.parquet"


def absent_columns(
    load_stored: TableLoader, data_dir: str, entity: Entity
) -> list[str]:
    """Return the required columns missing from all of a table's files, or [] if it has no files."""

    def find_missing(columns: list[str]) -> list[str]:
        return [name for name in entity.required if name not in map(str.lower, columns)]

    first_file_columns = storage.read_first_file_columns(load_stored(entity))
    if first_file_columns is None or not find_missing(first_file_columns):
        return []
    reader = load_stored(entity).sparkSession.read
    return find_missing(
        reader.parquet(table_path(data_dir, entity.name), mergeSchema=True).columns
    )


def read_stored(spark: SparkSession, data_dir: str) -> TableLoader:
    """Return a loader for the tables in ``data_dir``, without schema validation.

    A missing table is read as empty, and a missing column as null.
    """
    if not storage.exists(spark, data_dir):
        raise FileNotFoundError(data_dir)

    @cache
    def load_table(entity: Entity) -> DataFrame:
        path = table_path(data_dir, entity.name)
        if storage.exists(spark, path):
            return spark.read.schema(entity.landed_schema).parquet(path)
        log.warning("%s is missing and counts as empty", path)
        return empty(spark, entity.landed_schema)

    return load_table


def read_raw(spark: SparkSession, data_dir: str) -> TableLoader:
    """Return a loader for the raw tables in ``data_dir``.

    A table missing a required column would be posted as zeros, so it is rejected: an error is
    logged and the table is treated as empty. Other tables are unaffected.
    """
    load_stored = read_stored(spark, data_dir)

    @cache
    def load_table(entity: Entity) -> DataFrame:
        if missing := absent_columns(load_stored, data_dir, entity):
            log.error(
                "%s is refused, since it lacks %s", entity.name, ", ".join(missing)
            )
            return empty(spark, entity.landed_schema)
        return load_stored(entity)

    return load_table


def read_typed(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> TableLoader:
    """Return a loader for the tables in ``data_dir`` that parses values by column type."""
    return typed_tables(read_raw(spark, data_dir), rules)


def read_clean(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> TableLoader:
    """Return a loader for the tables in ``data_dir`` that cleans them on read."""
    return clean_tables(read_raw(spark, data_dir), rules)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines of subsequent exports, each with its export timestamp."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, FEED))


def read_backup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read extracted backup files, one row per file, with the full content in ``file_text``."""
    schema = f"{BACKUP_LISTING_SCHEMA}, file_text string"
    return spark.read.schema(schema).parquet(table_path(data_dir, BACKUPS))


def read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each company's name in the target application; empty if the table is missing."""
    schema = "company_id bigint, company_name string"
    path = table_path(data_dir, "companies")
    if not storage.exists(spark, path):
        return empty(spark, schema)
    companies = spark.read.schema(schema).parquet(path)
    return companies.selectExpr(
        "company_id", f"{cells.text('company_name')} AS company_name"
    )


def read_import_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read externally generated XML import files, one row per file, with binary ``content``."""
    schema = "file_id bigint, company_id bigint, file_set string, file_text string"
    files = spark.read.schema(schema).parquet(table_path(data_dir, "import_files"))
    return files.selectExpr(
        "* EXCEPT (file_text)", "binary(nvl(file_text, '')) AS content"
    )
