"""Bucketed tables that support per-company reads without a partition per company.

Companies are hashed into a fixed number of bucket partitions and sorted within each file. Reading
one company scans a single bucket and skips unrelated row groups, and millions of companies do not
cause a small files problem. A bucket with a very large company is split across tasks and files.

Each write creates a new version in its own directory and replaces the previous one once complete.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ledgerlift.operators.frames import with_columns
from ledgerlift.sinks.buckets import (
    BUCKET_COLUMN,
    SMALL_BUCKET_COUNT,
    bucket_expr,
    get_bucket_count,
)
from ledgerlift.storage import VersionLog

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def write_table(
    rows: DataFrame,
    path: str,
    *,
    order: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    buckets: int | None = None,
    file_format: str = "parquet",
    in_place: bool = False,
) -> int:
    """Write ``rows`` to ``path``, replacing any existing table, and return the row count.

    Args:
        rows: the DataFrame to write; must have a ``company_id`` column.
        path: the table's root directory.
        order: sort columns for each company's rows within a file.
        partition_by: low-cardinality partition columns, such as a month.
        buckets: the number of company buckets; defaults to the session setting.
        file_format: ``parquet``, or ``csv`` for tools that need text.
        in_place: skip the shuffle by bucket when the bucket count is small. Use this for rows
            that are already evenly distributed.
    """
    spark = rows.sparkSession
    buckets = buckets or get_bucket_count(spark)
    partition_cols = [*partition_by, BUCKET_COLUMN]
    bucketed_df = with_columns(
        rows, **{BUCKET_COLUMN: bucket_expr("company_id", buckets)}
    )
    version_log = VersionLog(spark, path)
    version = version_log.latest()[0] + 1
    metadata = {
        "folder": f"{version:08d}-{uuid.uuid4().hex}",
        "format": file_format,
        "buckets": buckets,
        "schema": bucketed_df.schema.jsonValue(),
    }
    if not in_place or buckets > SMALL_BUCKET_COUNT:
        bucketed_df = bucketed_df.hint("rebalance", *partition_cols)
    observation = Observation()
    (
        bucketed_df.sortWithinPartitions(*partition_cols, "company_id", *order)
        .observe(observation, expr("count(*) AS rows"))
        .write.options(**_FORMAT_OPTIONS[file_format])
        .save(f"{path}/{metadata['folder']}", file_format, partitionBy=partition_cols)
    )
    version_log.publish(version, metadata)
    return observation.get["rows"]


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``write_table`` has committed a table at ``path``."""
    return VersionLog(spark, path).latest()[0] > 0


def read_table(
    spark: SparkSession, path: str, company_id: int | None = None
) -> DataFrame:
    """Read the latest version written by ``write_table``, optionally filtered to one company."""
    _, metadata = VersionLog(spark, path).latest()
    if not metadata:
        raise FileNotFoundError(f"no finished table at {path}")
    schema = StructType.fromJson(metadata["schema"])
    reader = spark.read.options(**_FORMAT_OPTIONS[metadata["format"]])
    df = reader.load(f"{path}/{metadata['folder']}", metadata["format"], schema)
    if company_id is not None:
        bucket_sql = bucket_expr(f"{company_id:d}", metadata["buckets"])
        df = df.filter(
            f"{BUCKET_COLUMN} = {bucket_sql} AND company_id = {company_id:d}"
        )
    return df.selectExpr(*(name for name in schema.names if name != BUCKET_COLUMN))
