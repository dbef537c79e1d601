"""Hash bucketing by company, which enables partition pruning when reading tables and books."""

from pyspark.sql import SparkSession

BUCKET_COLUMN = "company_bucket"

# Bucket count for new tables and books. Use about one bucket per 10 GB of the largest table.
BUCKETS_SETTING = "spark.ledgerlift.companyBuckets"
DEFAULT_BUCKETS = 4

# Up to this count, each task can write one file per bucket without creating too many small files.
SMALL_BUCKET_COUNT = 16


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count configured for the session."""
    return int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))


def bucket_expr(company_id_expr: str, num_buckets: int) -> str:
    """Return a SQL expression that hashes a company ID to its bucket."""
    return (
        f"CAST(pmod(xxhash64(CAST({company_id_expr} AS bigint)), {num_buckets}) AS int)"
    )
