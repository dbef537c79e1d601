"""Parse raw string cells from an export into text, codes, decimals and dates."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from ledgerlift.functions.sql import literal, literals

# The code points with the Unicode White_Space property.
_ASCII_SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _ASCII_SPACES + _UNICODE_SPACES))

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
# The decimal cast expands exponents digit by digit and rejects zero with a large exponent, so long
# exponents are excluded before the cast and values that always round to zero are matched separately.
_NUMBER_PATTERN = rf"{_DECIMAL_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})?"
_ROUNDS_TO_ZERO_PATTERN = rf"[+-]?(?:0++\.?+0*+|\.0++)(?:[eE][+-]?[0-9]+)?|{_DECIMAL_PATTERN}[eE]-0*+[0-9]{{5,}}"
_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_TIME_PATTERN = "(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


@dataclass(frozen=True)
class CellFormat:
    """Parsing options for exported values.

    Attributes:
        day_first: parse ``05/01/2024`` as 5 January rather than 1 May.
        date_formats: fallback Spark date patterns, such as ``dd MMM yyyy``, tried in order.
        strip_thousands: parse ``1,234.50`` as a number instead of treating it as malformed.
        null_tokens: placeholder strings, such as ``NA``, to treat as null.
    """

    day_first: bool = True
    date_formats: Sequence[str] = ()
    strip_thousands: bool = False
    null_tokens: Sequence[str] = ()


def _full_match_pattern(pattern: str) -> str:
    return literal(rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z")


def nullify_tokens(cell: str, tokens: Sequence[str]) -> str:
    """Replace the cell with null if its trimmed value is one of ``tokens``."""
    return (
        f"IF({_trim_to_null(cell)} IN ({literals(tokens)}), NULL, {cell})"
        if tokens
        else cell
    )


def _trim_to_null(value: str) -> str:
    return f"nullif(btrim({value}, {literal(WHITE_SPACE)}), '')"


def text(cell: str) -> str:
    """Trim surrounding whitespace, returning null if the result is empty.

    Most cells start and end with visible ASCII, and checking for that is 10x cheaper than trimming.
    """
    last_byte = f"substr(binary({cell}), -1)"
    is_trimmed = f"{cell} >= '!' AND {cell} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"IF({is_trimmed}, {cell}, {_trim_to_null(cell)})"


def code(cell: str) -> str:
    """Trim the cell and strip the ``.0`` suffix that spreadsheets append to all-digit codes."""
    stripped = rf"regexp_replace({_trim_to_null(cell)}, r'\A([0-9]++)\.0\z', '$1')"
    return f"IF(contains({cell}, '.0'), {stripped}, {text(cell)})"


def number(cell: str, scale: int = 2, strip_thousands: bool = False) -> str:
    """Parse a decimal, rounding half away from zero; null if blank, malformed or out of range."""
    if strip_thousands:
        cell = f"regexp_replace({cell}, '(?<=[0-9]),(?=[0-9])', '')"
    # Failed casts are expensive, so only cast strings that look numeric.
    numeric_text = (
        rf"CASE WHEN {cell} RLIKE r'\A-?[0-9.]++\z' THEN {cell} "
        f"WHEN {cell} RLIKE {_full_match_pattern(_ROUNDS_TO_ZERO_PATTERN)} THEN '0' "
        f"WHEN {cell} RLIKE {_full_match_pattern(_NUMBER_PATTERN)} THEN btrim({cell}, {literal(WHITE_SPACE)}) END"
    )
    return f"IF({cell} = '0.00', 0, try_cast({numeric_text} AS decimal(18, {scale})))"


def date(cell: str, day_first: bool = True, formats: Sequence[str] = ()) -> str:
    """Parse the cell as a date, returning null on failure.

    Accepts dates from 1900 to 2099 in ``yyyy-MM-dd`` or slash-separated format, with an optional
    time. Other values fall back to ``formats``.
    """
    iso_pattern = _full_match_pattern(
        f"({_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}){_TIME_PATTERN}"
    )
    slash_pattern = _full_match_pattern(
        f"([0-9]{{2}})/([0-9]{{2}})/({_YEAR_PATTERN}){_TIME_PATTERN}"
    )
    replacement = "$3-$2-$1" if day_first else "$3-$1-$2"
    parsed_date = (
        f"try_cast(CASE WHEN {cell} RLIKE {iso_pattern} THEN substr({cell}, instr({cell}, '-') - 4, 10) "
        f"WHEN {cell} RLIKE {slash_pattern} THEN regexp_replace({cell}, {slash_pattern}, '{replacement}') "
        "END AS date)"
    )
    fallbacks = [
        f"try_to_date({_trim_to_null(cell)}, {literal(pattern)})" for pattern in formats
    ]
    return f"coalesce({', '.join([parsed_date, *fallbacks])})"


def format_month(date_expr: str) -> str:
    """Format a date as ``yyyy-MM``, or ``unknown`` if it is null."""
    return f"coalesce(left(CAST({date_expr} AS string), 7), 'unknown')"


def extract_state_code(place: str) -> str:
    """Extract the state code before the first hyphen in a value such as ``44-Name``."""
    return _trim_to_null(f"substring_index({place}, '-', 1)")


def ascii_lower(value: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({value}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def normalize_name(name: str) -> str:
    """Normalize a name for matching by lowercasing ASCII letters and collapsing repeated spaces."""
    return f"regexp_replace({ascii_lower(name)}, '  +', ' ')"
