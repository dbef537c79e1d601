"""Track incoming backup files and report when a company's backup is ready to migrate."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlift.operators.backup_files import arrival_status
from ledgerlift.operators.frames import union_all
from ledgerlift.sinks.books import Books, BookTable, Change
from ledgerlift.streaming.runner import Batch, start_books_stream

FILES_SEEN = BookTable(
    "backup_files_seen",
    {
        "file_id": "bigint",
        "company_id": "bigint",
        "member_path": "string",
        "received_at": "timestamp_ntz",
    },
    key=("company_id",),
)
BACKUP_STATUS = BookTable(
    "backup_status",
    {
        "company_id": "bigint",
        "files_seen": "bigint",
        "root": "string",
        "complete": "boolean",
        "missing_files": "array<string>",
        "completed_at": "timestamp_ntz",
    },
    key=("company_id",),
)


def _process_files_batch(batch: Batch) -> list[Change]:
    """Record the batch's files and update the backup status of the affected companies.

    A new file can change a backup's root, so the status is recomputed from all the company's files.
    """
    all_files = union_all([batch.known(FILES_SEEN, batch.rows), batch.rows])
    return [
        Change(FILES_SEEN, batch.rows),
        Change(BACKUP_STATUS, arrival_status(all_files), replacing=batch.rows),
    ]


def keep_backup_status(
    files: DataFrame, books: Books, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``BACKUP_STATUS``. Reads only file metadata, never content."""
    return start_books_stream(
        FILES_SEEN.conform(files), books, "backups", _process_files_batch, interval
    )
