"""Cleaning job: cast and map the export tables and write them to the clean layer."""

import logging
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ledgerlift import storage
from ledgerlift.concurrency import run_concurrently
from ledgerlift.entities import CLEAN_LAYER_ENTITIES, Entity, TableLoader
from ledgerlift.operators import quality
from ledgerlift.operators.cleaning import clean_tables, build_clean_table
from ledgerlift.operators.frames import empty
from ledgerlift.rules import DEFAULT_RULES, Rules
from ledgerlift.session import CODEGEN_SETTINGS, settings
from ledgerlift.sinks.tables import read_table, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCounts:
    """Number of rows read and written for an entity."""

    read: int
    written: int


def build_clean_layer(
    spark: SparkSession,
    raw: TableLoader,
    output: str,
    rules: Rules = DEFAULT_RULES,
    file_format: str = "parquet",
) -> dict[str, RowCounts]:
    """Write the nine clean tables to ``<output>/clean``, overwriting existing ones.

    A missing or empty entity does not fail the job. It produces an empty table, so no stale rows
    remain from an earlier run.
    """

    def write_clean_table(entity: Entity) -> tuple[str, RowCounts]:
        clean_df = build_clean_table(raw(entity), entity, rules)
        path = f"{output}/clean/{entity.name}"
        rows_written = write_table(
            clean_df, path, order=["row_id"], file_format=file_format, in_place=True
        )
        counts = RowCounts(raw(entity).count(), rows_written)
        log.info(
            "%s: %d rows read, %d written", entity.name, counts.read, counts.written
        )
        return entity.name, counts

    with settings(spark, CODEGEN_SETTINGS):
        return dict(run_concurrently(spark, write_clean_table, CLEAN_LAYER_ENTITIES))


def read_clean_layer(
    spark: SparkSession, output: str, company_id: int | None = None
) -> TableLoader:
    """Return a loader for the clean tables under ``output``, optionally filtered to one company.

    A missing table is treated as empty.
    """
    if not storage.exists(spark, f"{output}/clean"):
        raise FileNotFoundError(f"no clean layer under {output}")

    @cache
    def load_table(entity: Entity) -> DataFrame:
        path = f"{output}/clean/{entity.name}"
        if storage.exists(spark, path):
            return read_table(spark, path, company_id)
        log.warning("%s is missing and counts as empty", path)
        return build_clean_table(empty(spark, entity.landed_schema), entity)

    return load_table


def quarantine_path(output: str) -> str:
    """Return the path of the rejected rows table."""
    return f"{output}/quarantine/rejected_rows"


def write_quarantine(
    spark: SparkSession, raw: TableLoader, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write and return the rows rejected by the itemized migration, with their raw cell values."""
    path = quarantine_path(output)
    clean = clean_tables(lambda entity: quality.with_cell_map(raw(entity)), rules)
    rejected = quality.rejected_rows(clean)
    log.info(
        "%d rejections", write_table(rejected, path, order=["source_table", "row_id"])
    )
    return read_table(spark, path)


def clean_and_quarantine(
    spark: SparkSession,
    raw: TableLoader,
    output: str,
    rules: Rules = DEFAULT_RULES,
    file_format: str = "parquet",
) -> None:
    """Write the clean layer and the rejected rows for an itemized migration concurrently."""
    steps = (
        lambda: build_clean_layer(spark, raw, output, rules, file_format),
        lambda: write_quarantine(spark, raw, output, rules),
    )
    run_concurrently(spark, lambda step: step(), steps)
