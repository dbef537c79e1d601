"""Helpers to run the DuckDB queries and normalise Spark and DuckDB results for comparison."""

import uuid
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlift.queries import sql


def stated(name: str, data_dir: str) -> pa.Table:
    """Run the SQL statement ``name`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows of ``result`` as a multiset of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    )


def snapshot_mtimes(folder: Path) -> dict[Path, int]:
    """Map every file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def parse_table(table_text: str) -> list[tuple[str, ...]]:
    """Parse a pipe-delimited table into tuples of cells, starting with the header."""
    return [
        tuple(map(str.strip, line.split("|")))
        for line in table_text.splitlines()
        if line
    ]


def to_text_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return a multiset of rows in ``parse_table`` format: strings, with nulls as empty strings."""
    rows = to_multiset(result).elements()
    return Counter(
        tuple("" if value is None else str(value) for value in row) for row in rows
    )


def assert_rows(result: DataFrame, expected_table: str) -> None:
    """Assert that ``result`` matches ``expected_table`` on the columns it lists, in any row order."""
    columns, *expected_rows = parse_table(expected_table)
    actual = to_text_multiset(result.select(*columns))
    assert actual == Counter(expected_rows), actual


def count_shuffles(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle map stages in the Spark jobs that ``action`` triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_ids = tracker.getJobIdsForGroup(job_group)
    assert job_ids
    return sum(len(tracker.getJobInfo(job_id).stageIds) - 1 for job_id in job_ids)
