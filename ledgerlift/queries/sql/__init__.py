"""What the queries compute, stated independently in DuckDB's SQL, to test them against.

Each ``<name>.sql`` is one plain statement with no regard for scale. It reads the landed tables as
views, may read any other file here as if it were a table, and may use cell readers such as
``as_text``, ``as_number`` and ``as_date``. ``statement`` expands all that.
"""

import re
from importlib import resources
from string import ascii_lowercase, ascii_uppercase

_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"
_TEXT_SQL = rf"nullif(regexp_replace({{cell}}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"
_NUMERAL_SQL = rf"nullif(regexp_extract({_TEXT_SQL}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '')"
_DATE_SQL = (
    rf"regexp_extract({_TEXT_SQL}, '^((19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(19|20)\d\d)"
    r"( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$', 1)"
)
_INVALID_XML_CHAR_PATTERN = r"[^\t\n\r -\x{FFFD}\x{10000}-\x{10FFFF}]"
_CELL_PARSERS = {
    "as_text": _TEXT_SQL,
    "as_code": rf"regexp_replace({_TEXT_SQL}, '^(\d+)\.0$', '\1')",
    "as_numeral": _NUMERAL_SQL,
    "as_number": f"coalesce(try_cast({_NUMERAL_SQL} AS DECIMAL(18, 2)), 0)",
    "as_quantity": f"coalesce(try_cast({_NUMERAL_SQL} AS DECIMAL(18, 4)), 0)",
    "as_state_code": _TEXT_SQL.replace("{cell}", "split_part({cell}, '-', 1)"),
    "as_month": "coalesce(strftime({cell}, '%Y-%m'), 'unknown')",
    "as_ascii_lower": f"translate({{cell}}, '{ascii_uppercase}', '{ascii_lowercase}')",
    "as_xml_text": f"nullif(regexp_replace({{cell}}, '{_INVALID_XML_CHAR_PATTERN}', '', 'g'), '')",
    "as_date": f"try_strptime({_DATE_SQL}, ['%Y-%m-%d', '%d/%m/%Y'])::DATE",
}


def has_statement(name: str) -> bool:
    """Whether there is SQL for ``name``."""
    return (resources.files(__name__) / f"{name}.sql").is_file()


def _read(name: str) -> str:
    text = (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        rf"\b({'|'.join(_CELL_PARSERS)})\(((?:[^()]|\((?:'[^']*'|[^()'])*\))+)\)",
        lambda call: _CELL_PARSERS[call[1]].replace("{cell}", call[2]),
        text,
    )


def build_statement(name: str) -> str:
    """The SQL for ``name`` as one self-contained statement."""
    parts: dict[str, str] = {}

    def include(part: str) -> None:
        if part not in parts and has_statement(part):
            text = _read(part)
            for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
                include(table)
            parts[part] = text

    include(name)
    definitions = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
