"""PII regex rules: strict rules that are always applied, and loose rules for weak labelling."""

import re
from collections.abc import Callable, Iterator

from ledgerlift.llm.tagger import Finding

STRICT_KINDS = ("email", "ip", "card", "phone")


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


Rule = tuple[str, re.Pattern, Callable[[str], bool]]

# Group 1 captures the PII. A second alternative, where present, only skips a run of characters
# in which no match can start, which keeps the search linear in time.
_EMAIL_PATTERN = re.compile(
    r"([\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[\w.%+-]+", re.ASCII
)
_STRICT_RULES: tuple[Rule, ...] = (
    ("ip", re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"), _is_ipv4_address),
    ("card", re.compile(r"([0-9](?:[ -]?[0-9])++)"), _is_card),
    ("phone", re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), _is_phone),
)
_LOOSE_RULES: tuple[Rule, ...] = (
    ("card", re.compile(r"\b([0-9]{4}(?:[ -]?[0-9]{4}){3})\b"), bool),
    (
        "phone",
        re.compile(r"((?:\+[0-9] )?(?:\([0-9]{3}\) ?|\b[0-9]{3}-)[0-9]{3}-[0-9]{4})\b"),
        bool,
    ),
    (
        "secret",
        re.compile(
            r"""(?i)(?:token|secret|password|api_?key)["']? ?[=:] ?["']?([\w/+-]{16,})"""
        ),
        bool,
    ),
)


def _apply_rules(rules: tuple[Rule, ...], text: str) -> Iterator[Finding]:
    for kind, pattern, is_valid in rules:
        for match in pattern.finditer(text):
            if match[1] and is_valid(match[1]):
                yield kind, *match.span(1)


def _has_digit(text: str) -> bool:
    return any(map(text.__contains__, "0123456789"))


def find_strict_matches(text: str) -> list[Finding]:
    """Find email and IPv4 addresses, Luhn-valid card numbers and ``+``-prefixed phone numbers.

    Each kind is matched left to right without overlaps. Invalid matches are discarded entirely.
    """
    email_rules = (("email", _EMAIL_PATTERN, bool),) if "@" in text else ()
    return list(
        _apply_rules(email_rules + (_STRICT_RULES if _has_digit(text) else ()), text)
    )


def loose_findings(text: str) -> list[Finding]:
    """Return non-overlapping training labels from both the strict and the loose rules."""
    loose_matches = list(_apply_rules(_LOOSE_RULES, text)) if _has_digit(text) else []
    labels: list[Finding] = []
    for finding in sorted(
        loose_matches + find_strict_matches(text), key=lambda match: match[1]
    ):
        if not labels or finding[1] >= labels[-1][2]:
            labels.append(finding)
    return labels
