"""Apply a file stream to the books in micro-batches, with exactly-once semantics.

These jobs use no watermark: the books accept back-dated entries at any time, so late data is never
dropped.
"""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlift import storage
from ledgerlift.operators.frames import aggregate, union_all
from ledgerlift.sinks.books import Books, BookTable, Change

# A table bucket is compacted once it spans this many folders.
COMPACT_AT = 100


class Batch:
    """One micro-batch, with its view of the books and a folder for its staging tables."""

    def __init__(self, rows: DataFrame, books: Books, folder: str) -> None:
        self.rows = rows
        self._books = books
        self._folder = folder
        self._buckets = books.buckets_of(rows)

    def known(self, table: BookTable, keys: DataFrame) -> DataFrame:
        """Return the rows that ``table`` held for ``keys`` before this batch.

        All ``keys`` must belong to companies in the batch.
        """
        return self._books.read(table, keys, self._buckets)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage ``rows`` with ``storage.stage_compressed`` for the lifetime of the batch."""
        return storage.stage_compressed(rows, self._folder)


def read_file_stream(
    spark: SparkSession, inbox: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that arrive in ``inbox`` as a stream."""
    # By default Spark ignores files that are more than a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)


def replay(spark: SparkSession, path: str, schema: str, batches: int) -> DataFrame:
    """Replay a landed Parquet table as ``batches`` micro-batches, in no particular order.

    This splits a copy of the table into separate files, for a test run of a job. To backfill from a
    table in place, pass its folder to ``read_file_stream`` instead.
    """
    table = spark.read.schema(schema).parquet(path)
    inbox = f"{storage.create_working_folder(spark, 'replay')}/inbox"
    # Assign rows round-robin by their index within their file, which is deterministic across scans.
    batch_id_expr = f"pmod(_metadata.row_index + hash(_metadata.file_name), {batches})"
    for batch_id in range(batches):
        batch_df = table.filter(f"{batch_id_expr} = {batch_id}")
        batch_df.write.parquet(inbox, mode="append", compression=storage.COMPRESSION)
    file_count = len(spark.read.schema(schema).parquet(inbox).inputFiles())
    return read_file_stream(spark, inbox, schema, math.ceil(file_count / batches))


def start_books_stream(
    stream: DataFrame,
    books: Books,
    name: str,
    process_batch: Callable[[Batch], Iterable[Change]],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each batch and commits its changes to the books.

    The checkpoint is stored with the books under ``name``, and each commit records its batch id, so
    a batch that is redelivered after a restart is detected and skipped.

    Without a trigger ``interval``, such as ``"5 minutes"``, the query stops once it has processed
    all available data.
    """
    spark = books.spark

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_count = books.steps(name)
        if committed_count not in (batch_id, batch_id + 1):
            raise RuntimeError(
                f"{name} is at batch {batch_id}, but the books hold {committed_count} of its batches; "
                "they were copied or restored without the stream's progress"
            )
        if committed_count > batch_id:
            return
        with storage.scratch_folder(spark, "batch") as folder:
            batch_df.write.parquet(f"{folder}/arrived", compression=storage.COMPRESSION)
            staged = spark.read.schema(batch_df.schema).parquet(f"{folder}/arrived")
            books.commit(process_batch(Batch(staged, books, folder)), name, batch_id)
        books.compact(COMPACT_AT)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{books.folder}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def merge_totals(
    batch: Batch, table: BookTable, deltas: DataFrame, keep: str, **agg_exprs: str
) -> Change:
    """Merge ``deltas`` into an aggregate table, deleting rows that no longer satisfy ``keep``."""
    deltas = batch.stage(aggregate(deltas, table.key, **agg_exprs))
    existing = batch.known(table, deltas)
    merged = aggregate(union_all([existing, deltas]), table.key, **agg_exprs)
    return Change(table, merged.filter(keep), replacing=deltas)
