"""Recommended Spark session settings. None of them affect query results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over this size, which cleaning a wide table would generate.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Exports compress about 10x, so even a small partition justifies a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "512k",
    **CODEGEN_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(extra_settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, with ``extra_settings`` merged over the defaults."""
    builder = SparkSession.builder.appName("ledgerlift")
    return builder.config(map={**SETTINGS, **(extra_settings or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    changed_keys = [
        key for key, value in overrides.items() if value != original_values[key]
    ]
    try:
        for key in changed_keys:
            spark.conf.set(key, overrides[key])
        yield
    finally:
        for key in changed_keys:
            if original_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_values[key])
