"""Utilities for processing size-bounded Arrow batches and for vectorized tokenization."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from ledgerlift.workers import ship_package

SLICE_SIZE = 4 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the sanitized non-null ``text`` and ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_cols
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between adjacent offsets. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _iter_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Yield row slices of at most ``size`` bytes or list items; an oversized row gets its own."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_fn(values).to_numpy() + 1)
    start = 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + size, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def _configure_session(spark: SparkSession) -> None:
    """Ship the package to workers and cap the Arrow batch size, unless a limit is already set.

    Each input and output batch has several off-heap copies, in both the JVM and the Python worker.
    """
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_SIZE * 15 // 16)


def _release_memory() -> None:
    """Release unused Arrow memory, which a reused worker would otherwise hold in later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    sized_by: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to row slices with about ``size`` bytes or list items in column ``sized_by``.

    ``func`` returns columns of ``schema`` by name; omitted columns pass through from the input.
    Worker memory therefore scales with ``size`` or the largest row, not Spark's batch length.
    """
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_slices(batch[sized_by], size):
                chunk = batch[row_slice]
                columns = dict(zip(chunk.schema.names, chunk.columns)) | dict(
                    func(chunk)
                )
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(map_batches, schema)


def map_text_column(
    spark: SparkSession, func: Callable[[pa.Array], Any], return_type: str
) -> Column:
    """Return a ``return_type`` column computed by applying ``func`` to slices of ``text``."""
    _configure_session(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _iter_slices(texts, SLICE_SIZE):
                yield pa.array(func(texts[row_slice]), arrow_type)
        _release_memory()

    return arrow_udf(map_batches, return_type)(sanitized_text())


def as_list(values: pa.Array) -> list:
    """Convert an Arrow string or binary array to a list, much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    offsets = token_lists.offsets.to_numpy()
    empty_idx = np.flatnonzero(~non_empty.to_numpy(zero_copy_only=False))
    encoded = tokens.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets - np.searchsorted(empty_idx, offsets),
    )
