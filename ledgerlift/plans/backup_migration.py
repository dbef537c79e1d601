"""Migrate raw backups to import files.

Each stage reads only what the previous stage wrote under ``output``, so it can be rerun
independently: ``ingest_backups`` writes ``raw``, ``build_clean_layer`` writes ``clean``, and the
profiles write ``itemized`` or ``summary``.
"""

import logging
from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.concurrency import run_concurrently
from ledgerlift.entities import (
    CREDIT_NOTES,
    ENTITIES,
    JOURNALS,
    PAYMENTS,
    RECEIPTS,
    Entity,
    TableLoader,
)
from ledgerlift.functions import money
from ledgerlift.functions.sql import literal, map_lookup, named, stack_rows
from ledgerlift.operators import backup_files
from ledgerlift.operators.frames import count_by
from ledgerlift.plans.backup_intake import assigned, assign_backups
from ledgerlift.plans.clean_layer import clean_and_quarantine
from ledgerlift.plans.import_folder import (
    DEFAULT_OPTIONS,
    ImportFolder,
    Profile,
    RunOptions,
)
from ledgerlift.plans.itemized_import import (
    ITEMIZED_PROFILE,
    generate_itemized,
    itemized_figures,
)
from ledgerlift.plans.summary_import import (
    SUMMARY_PROFILE,
    SUMMARY_SETS,
    generate_summary,
    summary_figures,
)
from ledgerlift.sinks.tables import read_table, write_table
from ledgerlift.sources.backups import Backups
from ledgerlift.storage import stage

log = logging.getLogger(__name__)

ColumnFallbacks = Mapping[Entity, Mapping[str, str]]

# Per-profile fallback expressions for columns missing from a file. Blank cells are not filled.
ITEMIZED_FALLBACKS: ColumnFallbacks = {
    RECEIPTS: {"description": "'Customer Payment'"},
    PAYMENTS: {"description": "'Vendor Payment'"},
    CREDIT_NOTES: {"reason": "'Credit Note issued'"},
    JOURNALS: {"notes": "'Journal Entry'"},
}
SUMMARY_FALLBACKS: ColumnFallbacks = {
    RECEIPTS: {"invoice_number": "payment_number"},
    PAYMENTS: {"bill_number": "payment_number"},
}


def ingest_backups(
    backups: Backups,
    output: str,
    assignments: DataFrame | None = None,
    companies: DataFrame | None = None,
) -> DataFrame:
    """Ingest backups into one text table per entity in ``<output>/raw``; return all records.

    Records with too many fields go to ``quarantine/malformed_records``. ``reports/backup_files``
    lists each expected file's record count and whether it is missing, unreadable or lacks columns.
    A bad file does not block the others.

    Given ``assignments`` from ``assign_backups``, backups are ingested under their company ids.
    Otherwise, backups read from a folder are first matched to ``companies`` by name.
    """
    spark = backups.listing.sparkSession
    if assignments is None and backups.entries is not None:
        assignments = assign_backups(backups, output, companies)
    if assignments is not None:
        backups = assigned(backups, assignments)
    selected_files = stage(backup_files.select_expected_files(backups.listing))
    fields = backup_files.read_fields(selected_files, backups.chunks)
    checked_files = stage(backup_files.check_files(selected_files, fields))
    tables = {
        **{
            f"raw/{entity.name}": backup_files.build_raw_table(
                fields, checked_files, entity
            )
            for entity in ENTITIES
        },
        "reports/backup_contents": selected_files,
        "reports/backup_files": checked_files.drop("layout"),
        "quarantine/malformed_records": backup_files.malformed_records(fields).drop(
            "cells"
        ),
    }

    def write(name: str) -> None:
        log.info(
            "%s: %d rows",
            name,
            write_table(tables[name], f"{output}/{name}", in_place=True),
        )

    run_concurrently(spark, write, tables)
    log.info("files by status: %s", count_by(checked_files, "status"))
    return backup_files.align_records(fields).drop("fields")


def read_file_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the status of every expected file, as recorded by ``ingest_backups``."""
    return read_table(spark, f"{output}/reports/backup_files")


def _read_ingested(
    spark: SparkSession, output: str, fallbacks: ColumnFallbacks
) -> TableLoader:
    """Return a loader for the raw tables under ``output``, filtered to files with status ``ok``."""

    @cache
    def load_table(entity: Entity) -> DataFrame:
        columns = {name: name for name in ("row_id", "company_id", *entity.columns)}
        for name, fallback in fallbacks.get(entity, {}).items():
            columns[name] = (
                f"IF(array_contains(absent_columns, '{name}'), {fallback}, {name})"
            )
        raw_df = read_table(spark, f"{output}/raw/{entity.name}")
        return raw_df.filter("file_status = 'ok'").selectExpr(*named(columns))

    return load_table


def read_itemized_input(spark: SparkSession, output: str) -> TableLoader:
    """Return a loader for the ingested tables with the itemized profile's column fallbacks."""
    return _read_ingested(spark, output, ITEMIZED_FALLBACKS)


def read_summary_input(spark: SparkSession, output: str) -> TableLoader:
    """Return a loader for the ingested tables with the summary profile's column fallbacks."""
    return _read_ingested(spark, output, SUMMARY_FALLBACKS)


def _is_restart(
    spark: SparkSession, output: str, profile: Profile, options: RunOptions
) -> bool:
    """Return whether this run resumes a started write and must reuse the earlier stages' output."""
    return options.resume and ImportFolder(spark, output, profile).has_begun()


def migrate_itemized(
    backups: Backups,
    output: str,
    options: RunOptions = DEFAULT_OPTIONS,
    assignments: DataFrame | None = None,
) -> DataFrame:
    """Run all itemized migration stages; return each company's eight file sets with a status."""
    spark = backups.listing.sparkSession
    if not _is_restart(spark, output, ITEMIZED_PROFILE, options):
        ingest_backups(backups, output, assignments, options.company_names)
        clean_and_quarantine(
            spark, read_itemized_input(spark, output), output, options.rules
        )
    metrics = itemized_figures(generate_itemized(spark, output, options))

    file_sets = [
        (literal(file_set.name), str(load_order), literal(file_set.report_name))
        for load_order, file_set in enumerate(ITEMIZED_PROFILE.file_sets, start=1)
    ]
    companies = read_file_report(spark, output).select("company_id").distinct()
    expected = companies.selectExpr(
        "*", stack_rows("file_set, load_order, report_name", file_sets)
    )
    return expected.join(metrics, expected.columns, "left").selectExpr(
        *expected.columns,
        "coalesce(elements, 0) AS elements",
        "coalesce(legs, 0) AS legs",
        f"{money.as_total('debit_total')} AS debit_total",
        "IF(elements IS NULL, 'skipped', 'written') AS status",
    )


def migrate_summary(
    backups: Backups,
    output: str,
    options: RunOptions = DEFAULT_OPTIONS,
    assignments: DataFrame | None = None,
) -> DataFrame:
    """Run both summary migration stages; return each company's ten file sets with a status.

    A file set that is not ``written`` gets its source file's status, or ``empty`` if that is ``ok``.
    """
    spark = backups.listing.sparkSession
    if not _is_restart(spark, output, SUMMARY_PROFILE, options):
        ingest_backups(backups, output, assignments, options.company_names)
    folder = generate_summary(spark, read_summary_input(spark, output), output, options)

    sets_by_file = {
        entity.file_name: file_set for entity, file_set in SUMMARY_SETS.items()
    }
    set_names = {
        file_name: file_set.name for file_name, file_set in sets_by_file.items()
    }
    report_names = {
        file_name: file_set.report_name for file_name, file_set in sets_by_file.items()
    }
    expected = read_file_report(spark, output).selectExpr(
        "company_id",
        f"{map_lookup('file_name', set_names, '')} AS file_set",
        f"{map_lookup('file_name', report_names, '')} AS report_name",
        "IF(status = 'ok', 'empty', status) AS excuse",
    )
    join_keys = ["company_id", "file_set", "report_name"]
    return expected.join(summary_figures(folder), join_keys, "left").selectExpr(
        *join_keys,
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("masters", "vouchers", "legs")
        ),
        f"{money.as_total('credit_total')} AS credit_total",
        "IF(masters IS NULL, excuse, 'written') AS status",
    )
