"""Intake job: assign backups to companies and report every unassigned backup."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators.backup_names import match_backups_to_companies
from ledgerlift.operators.frames import count_by, empty
from ledgerlift.operators.skew import lookup
from ledgerlift.sinks.tables import read_table, write_table
from ledgerlift.sources.backups import Backups

log = logging.getLogger(__name__)


def assign_backups(
    backups: Backups,
    output: str,
    companies: DataFrame | None = None,
    manual_assignments: DataFrame | None = None,
) -> DataFrame:
    """Write and return the assignments from ``backup_names.match_backups_to_companies``.

    Unassigned backups are also written to ``<output>/reports/unassigned_backups``.
    """
    spark = backups.listing.sparkSession
    if companies is None:
        companies = empty(spark, "company_id bigint, company_name string")
    write_table(
        match_backups_to_companies(
            backups.listing, companies, backups.entries, manual_assignments
        ),
        _path(output),
    )
    assignments = read_assignments(spark, output)
    report_path = f"{output}/reports/unassigned_backups"
    if write_table(assignments.filter("status <> 'assigned'"), report_path):
        status_counts = count_by(assignments, "status")
        log.warning(
            "not all backups are assigned: %s; see %s", status_counts, report_path
        )
    return assignments


def _path(output: str) -> str:
    return f"{output}/assignments"


def read_assignments(spark: SparkSession, output: str) -> DataFrame:
    """Read the assignments that ``assign_backups`` last wrote under ``output``."""
    return read_table(spark, _path(output))


def assigned(backups: Backups, assignments: DataFrame) -> Backups:
    """Return only the assigned backups, re-keyed from backup id to company id."""
    id_mapping = assignments.filter("status = 'assigned'").select(
        "backup_id", "company_id"
    )

    def rekey_by_company(df: DataFrame) -> DataFrame:
        by_backup = df.withColumnRenamed("company_id", "backup_id")
        return lookup(by_backup, id_mapping, ["backup_id"], how="inner").select(
            df.columns
        )

    return Backups(rekey_by_company(backups.listing), rekey_by_company(backups.chunks))
