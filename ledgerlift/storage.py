"""Shared storage: marker files and staging tables that survive the loss of an executor.

Output is never overwritten. Each job writes to its own folder and then publishes a marker that
points to it, so a failed rerun leaves the last successful output in place.
"""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Compression codec for the books and the largest staging tables.
COMPRESSION = "zstd"

MarkerContent = dict[str, Any]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists, on any file system that Spark can access."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children. Intended for small folders only."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def publish_folder(spark: SparkSession, temp_path: str, path: str) -> None:
    """Publish a completed folder with a single rename to ``path``, which must not exist yet."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system's scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file that must not exist yet."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_first_file_columns(df: DataFrame) -> list[str] | None:
    """Read the column names from the footer of the first Parquet input file of ``df``.

    This does not trigger a Spark job. Returns None if there are no input files.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return None
    apache = spark._jvm.org.apache
    hadoop_path = apache.hadoop.fs.Path(spark._jvm.java.net.URI(files[0]))
    reader = apache.parquet.hadoop.ParquetFileReader
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
    schema = footer.getFileMetaData().getSchema().toString()
    return re.findall(r"(?m)^  \w+ \S+ (\w+)(?:;| [(={])", schema)


def read_marker(spark: SparkSession, path: str) -> MarkerContent:
    """Read and parse a small JSON marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: MarkerContent) -> None:
    """Atomically create a small JSON marker file.

    Raises:
        FileExistsError: if the file already exists, for instance from a concurrent writer.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    write_bytes(spark, temp_path.toString(), json.dumps(content, indent=1).encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


class VersionLog:
    """A log of versioned markers, the latest of which describes a folder's current contents."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._latest: tuple[int, MarkerContent] = (0, {})

    def _path(self, version: int) -> str:
        return f"{self._folder}/_versions/{version:08d}.json"

    def latest(self) -> tuple[int, MarkerContent]:
        """Return the latest version number and its marker, or ``(0, {})`` if the log is empty."""
        version, marker = self._latest
        cached_version, step = version, 1
        while step:
            if exists(self._spark, self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > cached_version:
            marker = read_marker(self._spark, self._path(version))
            self._latest = version, marker
        return version, marker

    def publish(self, version: int, marker: MarkerContent) -> None:
        """Publish ``version`` as the latest; fails if another writer has published it first."""
        write_marker(self._spark, self._path(version), marker)


@contextmanager
def own_folder(spark: SparkSession, path: str, keep: bool) -> Iterator[str]:
    """Create a folder, which must not exist yet, for use in a ``with`` block.

    The folder is deleted if the block fails, and also on success unless ``keep`` is set.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    except Exception:
        keep = False
        raise
    finally:
        if not keep:
            fs.delete(hadoop_path, True)


def new_working_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which only a local session may leave unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"{checkpoint_dir or tempfile.gettempdir()}/ledgerlift-{purpose}-{uuid.uuid4().hex}"


def create_working_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder at a ``new_working_path``, deleted when the application exits."""
    path = new_working_path(spark, purpose)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def scratch_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder at a ``new_working_path``."""
    return own_folder(spark, new_working_path(spark, purpose), keep=False)


def stage(
    rows: DataFrame,
    folder: str | None = None,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This durably truncates the lineage, avoids recomputation on reuse, and gives the planner accurate
    size statistics. The table is written under ``folder``, or a new working folder by default.
    """
    spark = rows.sparkSession
    path = f"{folder or create_working_folder(spark, 'stage')}/{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def stage_compressed(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Stage ``rows`` with ``COMPRESSION``, for tables where size matters more than speed."""
    return stage(rows, folder, compression=COMPRESSION)


class IterationTables:
    """Staging tables for a loop in which each iteration reads only the previous one's output."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_working_folder(spark, "passes")
        self._count = 0

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage ``rows`` and delete the previous iteration's table."""
        staged = stage(rows, f"{self._folder}/{self._count + 1}")
        fs, previous_path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/{self._count}"
        )
        fs.delete(previous_path, True)
        self._count += 1
        return staged
