"""Pre-migration validation of landed tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.entities import ENTITIES, Entity, TableLoader
from ledgerlift.operators import quality
from ledgerlift.operators.frames import empty
from ledgerlift.rules import DEFAULT_RULES, Rules
from ledgerlift.sources.tables import absent_columns, read_stored
from ledgerlift.storage import VersionLog

log = logging.getLogger(__name__)


def _find_missing_columns(
    load_stored: TableLoader, data_dir: str
) -> dict[Entity, list[str]]:
    return {
        entity: absent_columns(load_stored, data_dir, entity) for entity in ENTITIES
    }


def _get_rejection_versions(spark: SparkSession, output: str) -> VersionLog:
    return VersionLog(spark, f"{output}/reports/refused_tables")


def check_tables(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check that each required column exists, and report its completeness per company."""
    load_stored = read_stored(spark, data_dir)
    return quality.check_required_columns(
        load_stored, _find_missing_columns(load_stored, data_dir), rules
    )


def read_validated_tables(
    spark: SparkSession, data_dir: str, output: str
) -> TableLoader:
    """Return a raw table loader for a migration into ``output``.

    A table missing a required column is loaded as empty, and the rejection is recorded under
    ``output`` for ``refused_tables`` to read.
    """
    load_stored = read_stored(spark, data_dir)
    rejected = {
        entity.name: columns
        for entity, columns in _find_missing_columns(load_stored, data_dir).items()
        if columns
    }
    rejection_log = _get_rejection_versions(spark, output)
    rejection_log.publish(rejection_log.latest()[0] + 1, rejected)
    if rejected:
        log.error("tables are refused, since they lack required columns: %s", rejected)
    return lambda entity: (
        empty(spark, entity.landed_schema)
        if entity.name in rejected
        else load_stored(entity)
    )


def refused_tables(spark: SparkSession, output: str) -> dict[str, list[str]]:
    """Map each table rejected by the latest migration into ``output`` to its missing columns."""
    return _get_rejection_versions(spark, output).latest()[1]
