"""Naive pure-Python reference implementations of logic that cannot be expressed in SQL."""

import datetime as dt
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlift.entities import CSV_HEADERS, ENTITIES, Entity, ColumnType
from ledgerlift.functions.cells import WHITE_SPACE
from tests.compare import stated

Records = list[list[str]]


def csv_records(text: str | None) -> Records:
    """Parse CSV text character by character; return no records if a quote is unterminated."""
    text = text or ""
    records = []
    fields = []
    field = ""
    state = "record start"
    for index, character in enumerate(text):
        if state == "quoted":
            state = "after quote" if character == '"' else state
            field += "" if character == '"' else character
        elif character == '"' and state != "plain":
            field += '"' if state == "after quote" else ""
            state = "quoted"
        elif character == ",":
            fields = [*fields, field]
            field = ""
            state = "field start"
        elif character == "\n":
            records += [] if state == "record start" else [[*fields, field]]
            fields, field, state = [], "", "record start"
        elif text[index : index + 2] != "\r\n":
            field, state = field + character, "plain"
    if state == "quoted":
        return []
    return records if state == "record start" else [*records, [*fields, field]]


def read_expected_files(data_dir: str) -> dict[tuple[int, str], Records | None]:
    """Return the records of each company's expected files, with None for a missing file."""
    files = pq.read_table(f"{data_dir}/export_files.parquet").to_pylist()
    text_by_file_id = {file["file_id"]: file["file_text"] or "" for file in files}
    return {
        (row["company_id"], row["file_name"]): (
            csv_records(
                text_by_file_id[row["file_id"]].removeprefix("\N{BYTE ORDER MARK}")
            )
            if row["present"]
            else None
        )
        for row in stated("verify_backups", data_dir).to_pylist()
    }


def expected_ingested_records(data_dir: str) -> Counter:
    """Return a multiset of all non-header records, each with its status and cells."""
    rows = Counter()
    for file_key, records in read_expected_files(data_dir).items():
        for record_number, fields in enumerate((records or [])[1:], start=1):
            padding = len(records[0]) - len(fields)
            status = "too_long" if padding < 0 else "padded" if padding else "ok"
            cells = (
                None
                if padding < 0
                else tuple(cell or None for cell in fields + [""] * padding)
            )
            rows[(*file_key, record_number, status, tuple(records[0]), cells)] += 1
    return rows


def _match_header_to_column(header: str, entity: Entity) -> str | None:
    def normalize(text: str) -> str:
        return "".join(re.findall("[A-Za-z0-9]", text)).lower()

    return {
        normalize(CSV_HEADERS.get(name, name)): name for name in entity.columns
    }.get(normalize(header))


def expected_file_check(records: Records | None, entity: Entity) -> tuple:
    """Return the expected validation result for a file.

    The tuple holds its status, missing required columns, missing optional columns, unknown headers,
    and counts of valid and rejected records.
    """
    if not records:
        return ("missing" if records is None else "unreadable", *[None] * 5)
    headers, *rows = records
    missing = set(entity.columns) - {
        _match_header_to_column(header, entity) for header in headers
    }
    missing_required = tuple(sorted(missing & set(entity.required)))
    valid_count = sum(len(row) <= len(headers) for row in rows)
    return (
        "missing_columns" if missing_required else "ok" if valid_count else "empty",
        missing_required,
        tuple(sorted(missing - set(entity.required))),
        tuple(
            header for header in headers if not _match_header_to_column(header, entity)
        ),
        valid_count,
        len(rows) - valid_count,
    )


def land_backups(data_dir: str, folder: Path) -> str:
    """Write the valid records of files that pass validation as landed tables, with string ids."""
    files = read_expected_files(data_dir)
    for entity in ENTITIES:
        rows = []
        for (company_id, file_name), records in files.items():
            if (
                file_name != entity.file_name
                or expected_file_check(records, entity)[0] != "ok"
            ):
                continue
            columns = [_match_header_to_column(header, entity) for header in records[0]]
            for fields in (
                fields for fields in records[1:] if len(fields) <= len(columns)
            ):
                row = dict(reversed(list(zip(columns, fields))))
                row |= {
                    key: row.get(key, "").strip() or None
                    for key in entity.columns_of(ColumnType.ID)
                }
                rows.append({**row, "row_id": len(rows), "company_id": company_id})
        types = {"row_id": pa.int64(), "company_id": pa.int64()}
        schema = pa.schema(types | dict.fromkeys(entity.columns, pa.string()))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), folder / f"{entity.name}.parquet"
        )
    return str(folder)


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings, in code points."""
    prev_row = list(range(len(target) + 1))
    for i, left in enumerate(source, start=1):
        row = [i]
        for j, right in enumerate(target):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (left != right))
            )
        prev_row = row
    return prev_row[-1]
