"""Locate export files in raw backups, parse them using their headers and validate their schemas."""

import json
import re

from pyspark.sql import DataFrame

from ledgerlift.entities import BACKUP_FILES, CSV_HEADERS, ENTITIES, Entity
from ledgerlift.functions.cells import ascii_lower
from ledgerlift.functions.sql import literal, literals
from ledgerlift.operators.csv_records import split_records
from ledgerlift.operators.frames import aggregate, with_columns, union_all
from ledgerlift.operators.skew import lookup, sparse_lookup
from ledgerlift.storage import stage

FILE_KEY = ("company_id", "file_name")

_EXPECTED_FILES = f"array({literals(BACKUP_FILES)})"
_HEADER_STRIP_PATTERN = "[^A-Za-z0-9]"


def _with_path_parts(listing: DataFrame) -> DataFrame:
    path = r"replace(member_path, '\\', '/')"
    return with_columns(
        listing,
        root=rf"regexp_extract({path}, r'(?s)\A.*/', 0)",
        file_name=f"substring_index({path}, '/', -1)",
    )


def find_backup_roots(listing: DataFrame) -> DataFrame:
    """Return each backup's ``root`` folder and file count (``files``).

    The root is the folder of the first file, in ``BACKUP_FILES`` order, found inside any folder.
    """
    rank = f"nullif(array_position({_EXPECTED_FILES}, file_name), 0)"
    candidate = (
        f"IF(root <> '' AND {rank} IS NOT NULL, struct({rank}, file_id, root), NULL)"
    )
    first_root = f"coalesce(min({candidate}).root, '')"
    return aggregate(
        _with_path_parts(listing), ["company_id"], root=first_root, files="count(*)"
    )


def select_expected_files(listing: DataFrame) -> DataFrame:
    """Return one row per company and expected file, with the backup root and any match in it.

    Files with the same path are deduplicated by keeping the highest ``file_id``. Additional
    ``listing`` columns come from that file.
    """
    files = _with_path_parts(listing)
    metadata_cols = [
        name for name in listing.columns if name not in ("company_id", "member_path")
    ]
    latest_files = aggregate(
        files.filter(f"array_contains({_EXPECTED_FILES}, file_name)"),
        [*FILE_KEY, "root"],
        **{name: f"max_by({name}, file_id)" for name in metadata_cols},
    )
    expected_files = find_backup_roots(listing).selectExpr(
        "company_id", "root", f"explode({_EXPECTED_FILES}) AS file_name"
    )
    return with_columns(
        expected_files.join(latest_files, [*FILE_KEY, "root"], "left"),
        present="file_id IS NOT NULL",
        complete=f"count(file_id) OVER (PARTITION BY company_id) = {len(BACKUP_FILES)}",
    )


def arrival_status(listing: DataFrame) -> DataFrame:
    """Return one row per company with its backup's missing files or completion time."""
    backups = aggregate(
        select_expected_files(listing),
        ["company_id", "root", "complete"],
        missing_files="sort_array(collect_list(IF(present, NULL, file_name)))",
        completed_at="IF(complete, max(received_at), NULL)",
    )
    return aggregate(listing, ["company_id"], files_seen="count(*)").join(
        backups, "company_id"
    )


def read_fields(selected_files: DataFrame, chunks: DataFrame) -> DataFrame:
    """Parse the selected files and stage them, partitioned by file name. Record 0 is the header."""
    present_files = selected_files.filter("present").select(*FILE_KEY, "file_id")
    selected_chunks = lookup(
        chunks, present_files, ["company_id", "file_id"], how="inner"
    )
    return stage(split_records(selected_chunks, FILE_KEY), partition_by="file_name")


def _extract_headers(records: DataFrame) -> DataFrame:
    return records.filter("record_no = 0").selectExpr(*FILE_KEY, "fields AS headers")


def align_records(records: DataFrame) -> DataFrame:
    """Align each record to its file's ``headers``: one cell per header, null if empty or missing.

    For ``too_long`` records, ``cells`` is null; ``fields`` retains the original values.
    """
    width_diff = "size(fields) - size(headers)"
    cells = "transform(headers, (header, place) -> nullif(get(fields, place), ''))"
    return lookup(
        records.filter("record_no > 0"), _extract_headers(records), FILE_KEY
    ).selectExpr(
        *FILE_KEY,
        "record_no",
        f"""CASE WHEN {width_diff} > 0 THEN 'too_long' WHEN {width_diff} < 0 THEN 'padded' ELSE 'ok' END
            AS status""",
        "headers",
        f"IF({width_diff} > 0, NULL, {cells}) AS cells",
        "fields",
    )


def _with_width(records: DataFrame) -> DataFrame:
    return with_columns(records.filter("record_no > 0"), width="size(fields)")


def _count_by_width(records: DataFrame) -> DataFrame:
    """Count records per file and ``width``; ``is_too_long`` flags those wider than the header."""
    counts = aggregate(_with_width(records), [*FILE_KEY, "width"], records="count(*)")
    header_widths = _extract_headers(records).selectExpr(
        *FILE_KEY, "size(headers) AS allowed"
    )
    return with_columns(
        lookup(counts, header_widths, FILE_KEY), is_too_long="(width > allowed) IS TRUE"
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the ``too_long`` rows of ``align_records`` without joining every record to headers."""
    join_keys = [*FILE_KEY, "width"]
    invalid_widths = _count_by_width(records).filter("is_too_long").select(*join_keys)
    malformed = sparse_lookup(
        _with_width(records), invalid_widths, join_keys, how="left_semi"
    )
    return align_records(
        union_all([malformed, records.filter("record_no = 0")])
    ).filter("status = 'too_long'")


def _expected_columns() -> str:
    """Build a constant SQL map from each entity's file name to its columns and their headers."""
    layouts = {
        entity.file_name: [
            {
                "name": name,
                "header": re.sub(
                    _HEADER_STRIP_PATTERN, "", CSV_HEADERS.get(name, name)
                ).lower(),
                "required": name in entity.required,
            }
            for name in entity.columns
        ]
        for entity in ENTITIES
    }
    schema = (
        "map<string, array<struct<name: string, header: string, required: boolean>>>"
    )
    return f"from_json({literal(json.dumps(layouts))}, '{schema}')"


def check_files(selected_files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the status, schema mismatches and record counts for each company and entity file.

    ``layout`` is used by ``build_raw_table``. It holds the file's column count (``width``), the
    index of each entity column (``places``, -1 if missing), and the unmapped headers with their
    indices (``unbound``).
    """
    counts = aggregate(
        _count_by_width(records),
        FILE_KEY,
        usable="sum(IF(is_too_long, 0, records))",
        too_long="sum(IF(is_too_long, records, 0))",
    )
    normalized_header = ascii_lower(
        f"regexp_replace(header, '{_HEADER_STRIP_PATTERN}', '')"
    )
    files = with_columns(
        selected_files.join(_extract_headers(records), list(FILE_KEY), "left").join(
            counts, list(FILE_KEY), "left"
        ),
        expected=f"try_element_at({_expected_columns()}, file_name)",
        given=f"transform(headers, header -> {normalized_header})",
        places="transform(expected, c -> int(array_position(given, c.header)) - 1)",
    ).filter(f"file_name IN ({literals(entity.file_name for entity in ENTITIES)})")

    def null_if_unreadable(expr: str) -> str:
        return f"IF(headers IS NULL, NULL, {expr})"

    def find_missing_columns(required: str) -> str:
        is_missing = (
            f"c -> c.required = {required} AND NOT array_contains(given, c.header)"
        )
        return null_if_unreadable(f"sort_array(filter(expected, {is_missing}).name)")

    indexed_headers = "transform(headers, (header, place) -> struct(header, place))"
    unmapped_headers = (
        f"filter({indexed_headers}, other -> NOT array_contains(places, other.place))"
    )
    return files.selectExpr(
        *FILE_KEY,
        f"""CASE WHEN NOT present THEN 'missing'
                 WHEN headers IS NULL THEN 'unreadable'
                 WHEN size({find_missing_columns("true")}) > 0 THEN 'missing_columns'
                 WHEN usable > 0 THEN 'ok' ELSE 'empty' END AS status""",
        f"{find_missing_columns('true')} AS missing_required",
        f"{find_missing_columns('false')} AS missing_optional",
        """filter(headers, (header, place) -> NOT array_contains(expected.header, given[place]))
           AS unknown_headers""",
        f"{null_if_unreadable('coalesce(usable, 0)')} AS usable_records",
        f"{null_if_unreadable('coalesce(too_long, 0)')} AS too_long_records",
        f"struct(size(headers) AS width, places, {unmapped_headers} AS unbound) AS layout",
    )


def build_raw_table(
    records: DataFrame, file_checks: DataFrame, entity: Entity
) -> DataFrame:
    """Build a table of strings from an entity's usable records, mapping columns by header.

    ``row_id`` is the record number within the file, and ``other_cells`` holds the values of
    unmapped columns. Each row also includes its file's ``file_status`` and missing optional
    columns.
    """
    entity_filter = f"file_name = {literal(entity.file_name)}"
    layouts = file_checks.filter(entity_filter).selectExpr(
        "company_id",
        "layout.*",
        "status AS file_status",
        "missing_optional AS absent_columns",
    )
    entity_records = lookup(
        records.filter(f"{entity_filter} AND record_no > 0"), layouts, ["company_id"]
    )
    non_empty_unmapped = "filter(unbound, other -> get(fields, other.place) <> '')"
    return entity_records.filter("size(fields) <= width").selectExpr(
        "record_no AS row_id",
        "company_id",
        *(
            f"nullif(get(fields, places[{index}]), '') AS {name}"
            for index, name in enumerate(entity.columns)
        ),
        f"""transform({non_empty_unmapped}, other -> struct(other.header, fields[other.place] AS value))
            AS other_cells""",
        "file_status",
        "absent_columns",
    )
