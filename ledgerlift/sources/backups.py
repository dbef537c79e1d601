"""Read raw backups from a table of files or a directory of ZIP archives and extracted backups.

Spark's file index ignores names starting with ``_`` or ``.`` and holds all paths on the driver.
Directories are therefore listed and read on the executors, using PyArrow filesystems.
"""

import codecs
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from io import BufferedReader
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ledgerlift import storage
from ledgerlift.functions.sql import literal
from ledgerlift.operators.frames import aggregate, with_columns
from ledgerlift.operators.skew import lookup
from ledgerlift.workers import expand_rows, resolve_folder

# Small enough that a reader batch of a few thousand chunks fits in memory.
CHUNK_CHARACTERS = 1 << 16
SPLIT_BYTES = 32 << 20

_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class Backups:
    """Backup file listings and contents for multiple companies.

    Attributes:
        listing: one row per file, with ``company_id``, its ``member_path`` within the backup and a
            ``file_id`` that increases with its position in the backup.
        chunks: file ``text`` without the byte order mark, split at line boundaries. Keyed by
            ``company_id`` and ``file_id``, with ``chunk`` as the sort key within a file.
        entries: for backups read from a directory, each one's ``backup_name`` and ``fault``, if
            any. Their ``company_id`` is a surrogate key until they are assigned to a company.
    """

    listing: DataFrame
    chunks: DataFrame
    entries: DataFrame | None = None


def from_table(
    files_df: DataFrame, chunk_characters: int = CHUNK_CHARACTERS
) -> Backups:
    """Read backups from a table with one row per file and the content in ``file_text``."""
    text_sql = r"regexp_replace(file_text, r'\A\x{FEFF}', '')"
    chunk_pattern = literal(rf"(?s).{{1,{chunk_characters}}}+[^\n]*+\n?")
    chunks_df = files_df.selectExpr(
        "company_id",
        "file_id",
        f"posexplode(regexp_extract_all({text_sql}, {chunk_pattern}, 0)) AS (chunk, text)",
    )
    return Backups(files_df.drop("file_text"), chunks_df)


def _list_entries(folder: str, _row_id: int) -> Iterator[tuple[str, bool]]:
    filesystem, path = resolve_folder(folder)
    for entry in filesystem.get_file_info(fs.FileSelector(path)):
        yield entry.base_name, entry.type != fs.FileType.Directory


def _list_members(folder: str, name: str, packed: bool) -> Iterator[tuple]:
    """Yield a row with ``file_id`` 0 for the backup itself, then one row per file."""
    filesystem, path = resolve_folder(folder)
    members, error_code = [], None
    if not packed:
        file_infos = filesystem.get_file_info(
            fs.FileSelector(f"{path}/{name}", recursive=True)
        )
        prefix_len = len(f"{path}/{name}/")
        members = sorted(
            (info.path[prefix_len:], info.size) for info in file_infos if info.is_file
        )
    elif not name.lower().endswith(".zip"):
        error_code = "not_a_backup"
    else:
        with filesystem.open_input_file(f"{path}/{name}") as stream:
            try:
                zip_infos = zipfile.ZipFile(stream).infolist()
                members = [
                    (info.filename, 0) for info in zip_infos if not info.is_dir()
                ]
            except _READ_ERRORS:
                error_code = "damaged"
    yield name, packed, error_code, 0, None, None
    for file_id, member in enumerate(members, start=1):
        yield name, packed, None, file_id, *member


def _read_chunks(
    stream: BinaryIO, start: int, end: float, size: int
) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, text)`` chunks of the lines that begin in byte range ``[start, end)``."""
    if start:
        stream.seek(start - 1)
        start += len(stream.readline()) - 1
    while start < end and (chunk := stream.read(min(size, end - start))):
        chunk += b"" if chunk.endswith(b"\n") else stream.readline()
        text_bytes = chunk if start else chunk.removeprefix(codecs.BOM_UTF8)
        yield start, text_bytes.decode(errors="replace")
        start += len(chunk)


def _read_split(folder: str, size: int, split_bytes: int, *split) -> Iterator[tuple]:
    """Yield the chunks of a file split or whole ZIP member; null text marks a corrupt member."""
    backup_id, file_id, name, packed, member_path, start = split
    filesystem, path = resolve_folder(folder)
    if not packed:
        with BufferedReader(
            filesystem.open_input_file(f"{path}/{name}/{member_path}")
        ) as stream:
            for chunk in _read_chunks(stream, start, start + split_bytes, size):
                yield backup_id, file_id, *chunk
        return
    with filesystem.open_input_file(f"{path}/{name}") as stream, zipfile.ZipFile(
        stream
    ) as archive:
        member = [info for info in archive.infolist() if not info.is_dir()][file_id - 1]
        # Only bzip2 raises OSError for corrupt data. Other OSErrors are retryable storage failures.
        corruption_errors = _READ_ERRORS + (OSError,) * (
            member.compress_type == zipfile.ZIP_BZIP2
        )
        try:
            for chunk in _read_chunks(archive.open(member), 0, float("inf"), size):
                yield backup_id, file_id, *chunk
        except corruption_errors:
            yield backup_id, file_id, 0, None


def from_folder(
    spark: SparkSession,
    folder: str,
    chunk_characters: int = CHUNK_CHARACTERS,
    split_bytes: int = SPLIT_BYTES,
) -> Backups:
    """Read every top-level entry in ``folder``, regardless of name, as an unassigned backup.

    Files in an extracted backup are ordered by path, and large ones are split across tasks.
    A corrupt archive member is listed but has no text. Corrupt archives and non-archive files are
    recorded as entries with a ``fault`` and do not prevent other backups from being read.
    """
    if not storage.exists(spark, folder):
        raise FileNotFoundError(folder)
    folder = storage.qualify_path(spark, folder)
    entry_schema = "backup_name string, packed boolean"
    entries_df = expand_rows(
        spark.range(1, numPartitions=1), partial(_list_entries, folder), entry_schema
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    listing_df = expand_rows(
        entries_df.repartition(num_partitions),
        partial(_list_members, folder),
        f"{entry_schema}, fault string, file_id bigint, member_path string, bytes bigint",
    )
    members_df = storage.stage(
        with_columns(listing_df, company_id="xxhash64(backup_name)")
    )

    file_key = ["company_id", "file_id"]
    splits_df = members_df.filter("endswith(member_path, '.csv')").selectExpr(
        *file_key,
        "backup_name",
        "packed",
        "member_path",
        f"explode(sequence(0L, bytes, {split_bytes}L)) AS start",
    )
    chunks_df = storage.stage(
        expand_rows(
            splits_df.repartition(num_partitions),
            partial(_read_split, folder, chunk_characters, split_bytes),
            "company_id bigint, file_id bigint, chunk bigint, text string",
        )
    )
    corrupt_files_df = chunks_df.filter("text IS NULL").select(*file_key)
    return Backups(
        members_df.filter("file_id > 0").select(*file_key, "member_path"),
        lookup(chunks_df.filter("text <> ''"), corrupt_files_df, file_key, "left_anti"),
        aggregate(members_df, ["company_id", "backup_name"], fault="max(fault)"),
    )
