"""Parse CSV text into numbered records, even when a file is split across tasks.

Spark's CSV reader applies one schema to all files by position, cannot distinguish records with too
many fields from those with too few, and reads a file with quoted line breaks in a single task. All
three limitations affect backups, so they are parsed here with Spark's native regex functions.

Dialect: comma delimiter; double quotes, escaped by doubling inside a quoted field and literal
elsewhere; LF or CRLF record separators; no backslash escapes. Empty lines between records are
ignored.

Files are read as *chunks* of whole lines. Whether a chunk starts inside quotes is not known up
front, so its statistics are computed for both cases. One small summary row per chunk is then used
to resolve each chunk's initial quote state and record offset within its file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerlift.functions.sql import literal
from ledgerlift.operators.frames import aggregate, with_columns, union_all
from ledgerlift.operators.skew import over
from ledgerlift.storage import stage

# All quantifiers are possessive, so matching takes linear time and long input cannot overflow the
# stack.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_CONTENT_PATTERN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}(?:"|\z))?+{_UNQUOTED_CONTENT_PATTERN}'
_CLOSED_FIELD_PATTERN = (
    rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){_UNQUOTED_CONTENT_PATTERN}'
)

_RECORD_PATTERN = literal(
    rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_CLOSED_TEXT_PATTERN = literal(
    rf"\A{_CLOSED_FIELD_PATTERN}(?:(?:,|\r?\n){_CLOSED_FIELD_PATTERN})*+\z"
)
_DELIMITED_FIELD_PATTERN = literal(rf',((?:"{_QUOTED_CONTENT_PATTERN}")?+[^,]*+)')
_QUOTED_FIELD_PATTERN = literal(rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)')


def _extract_records(text: str) -> str:
    return f"regexp_extract_all({text}, {_RECORD_PATTERN}, 1)"


def _split_fields(record: str) -> str:
    content, suffix = (
        f"regexp_extract(field, {_QUOTED_FIELD_PATTERN}, {group})" for group in (1, 2)
    )
    unquoted = f"""concat(replace({content}, '""', '"'), {suffix})"""
    raw_fields = (
        f"regexp_extract_all(concat(',', {record}), {_DELIMITED_FIELD_PATTERN}, 1)"
    )
    parsed_fields = f"""transform({raw_fields}, field -> IF(startswith(field, '"'), {unquoted}, field))"""
    return f"""IF(contains({record}, '"'), {parsed_fields}, split({record}, ','))"""


def _compute_chunk_stats(chunks: DataFrame) -> DataFrame:
    quoted_text = """concat('"', text)"""
    # Most files are a single chunk that ends outside quotes, so the quoted case can be skipped.
    skip_quoted = "chunk = 0 AND NOT open_if_plain"
    unquoted_stats = with_columns(
        chunks,
        records_if_plain=f"size({_extract_records('text')})",
        open_if_plain=f"NOT text RLIKE {_CLOSED_TEXT_PATTERN}",
    )
    return with_columns(
        unquoted_stats,
        records_if_quoted=f"IF({skip_quoted}, NULL, size({_extract_records(quoted_text)}) - 1)",
        open_if_quoted=f"IF({skip_quoted}, false, NOT {quoted_text} RLIKE {_CLOSED_TEXT_PATTERN})",
    )


def _resolve_quote_states(chunk_stats: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return each chunk's start and end quote states and its first and last record numbers.

    A chunk either preserves its initial state, toggles it, or resets it to a fixed value. Its end
    state is therefore the state after the latest reset, with all subsequent toggles applied. Files
    that end inside quotes are dropped.
    """
    running_window = over(file_key, ["chunk"])
    toggle_counts = with_columns(
        chunk_stats,
        flips=f"count_if(open_if_plain AND NOT open_if_quoted) {running_window}",
    )
    reset_offset = (
        "IF(open_if_plain = open_if_quoted, flips + int(open_if_plain), NULL)"
    )
    last_reset_offset = f"coalesce(last({reset_offset}, true) {running_window}, 0)"
    end_states = with_columns(
        toggle_counts, ends_quoted=f"({last_reset_offset} + flips) % 2 = 1"
    )
    states = with_columns(
        end_states,
        starts_quoted=f"(last(ends_quoted) {over(file_key, ['chunk'], '1 PRECEDING')}) IS TRUE",
        cut_off=f"last(ends_quoted) {over(file_key, ['chunk'], 'UNBOUNDED FOLLOWING')}",
    )
    record_count = "IF(starts_quoted, records_if_quoted, records_if_plain)"
    return states.filter("NOT cut_off").selectExpr(
        *file_key,
        "chunk",
        "starts_quoted",
        "ends_quoted",
        f"sum({record_count}) {running_window} - {record_count} - int(starts_quoted) AS first_no",
        f"sum({record_count}) {running_window} - 1 AS last_no",
    )


def _extract_record_fragments(chunks: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Explode chunks into records; ``is_cut`` flags those that span a chunk boundary."""
    text = """IF(starts_quoted, concat('"', text), text)"""
    is_continuation = "starts_quoted AND place = 0"
    return chunks.selectExpr(
        "*", f"posexplode({_extract_records(text)}) AS (place, piece)"
    ).selectExpr(
        *file_key,
        "chunk",
        "first_no + place AS record_no",
        f"IF({is_continuation}, substr(piece, 2), piece) AS record",
        f"({is_continuation}) OR (ends_quoted AND first_no + place = last_no) AS is_cut",
    )


def split_records(chunks: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return each record's ``fields`` and its zero-based ``record_no`` within the file.

    Args:
        chunks: File ``text`` in chunks that end at a line feed or at the end of the file, ordered
            within each file by the non-negative ``chunk`` column.
        file_key: Columns that identify a file. A file that ends inside quotes produces no rows.
    """
    chunk_key = [*file_key, "chunk"]
    chunk_stats = stage(_compute_chunk_stats(chunks.repartition(*chunk_key)))
    resolved = chunk_stats.select(*chunk_key, "text").join(
        _resolve_quote_states(chunk_stats, file_key), chunk_key
    )
    complete_records = _extract_record_fragments(resolved, file_key).filter(
        "NOT is_cut"
    )
    reassembled_records = aggregate(
        _extract_record_fragments(
            resolved.filter("starts_quoted OR ends_quoted"), file_key
        ).filter("is_cut"),
        [*file_key, "record_no"],
        record="concat_ws('', sort_array(collect_list(struct(chunk, record))).record)",
    )
    return union_all([complete_records, reassembled_records]).selectExpr(
        *file_key, "record_no", f"{_split_fields('record')} AS fields"
    )
