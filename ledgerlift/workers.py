"""Run this package's Python code on executors, regardless of where the application was launched."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, starmap
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlift import storage

_ROWS_PER_BATCH = 1024

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to the executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` has already shipped it.
    """
    package = Path(__file__).parent
    with _lock:
        if spark.sparkContext in _contexts_with_package or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{storage.create_working_folder(spark, 'modules')}/{package.name}-modules.zip"
        storage.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
        _contexts_with_package.add(spark.sparkContext)


def resolve_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder's Hadoop URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    scheme, _, host, path = uri.split("/", 3)
    file_system, root = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}//{host}/"
    )
    return file_system, f"{root.rstrip('/')}/{path}"


def expand_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each row's values, streaming rows of ``schema`` in Arrow batches."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [cell.as_py() for cell in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for output_rows in batched(
            chain.from_iterable(starmap(func, rows)), _ROWS_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)
