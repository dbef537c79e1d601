"""Load XML voucher files of all six itemized types into the books, under each import mode."""

import logging
from enum import Enum

from pyspark.sql import DataFrame

from ledgerlift.concurrency import run_concurrently
from ledgerlift.envelopes import TAG_PREFIX
from ledgerlift.functions import cells, money
from ledgerlift.functions.sql import literals
from ledgerlift.operators import imports
from ledgerlift.operators.checks import VOUCHER_NUMBER_KEY
from ledgerlift.operators.frames import aggregate, count_by, with_columns, union_all
from ledgerlift.operators.skew import lookup
from ledgerlift.operators.structure import REFUSES, structure_issues
from ledgerlift.plans.itemized_import import VOUCHER_SETS
from ledgerlift.sinks.books import (
    ALLOCATIONS,
    BOOKED_KEY,
    LEGS,
    VOUCHERS,
    Books,
    BookTable,
    Change,
)
from ledgerlift.sources import import_files
from ledgerlift.storage import stage

log = logging.getLogger(__name__)

_FILE_KEY = ("company_id", "file_id")
_CANDIDATE_KEY = ("file_id", "element_no")

FINDINGS = BookTable(
    "file_findings",
    {
        "company_id": "bigint",
        "file_id": "bigint",
        "file_set": "string",
        "element_no": "bigint",
        "guid": "string",
        "issue": "string",
        "within": "string",
        "tag": "string",
        "example": "string",
    },
    key=_FILE_KEY,
)


class FileMode(Enum):
    """How to handle a voucher that matches an existing one of the same company and type."""

    ADD_NEW = "add_new"
    IGNORE_DUPLICATES = "ignore_duplicates"
    REPLACE = "replace"


class Offers:
    """Candidate vouchers from a set of files, parsed and validated once for reuse across imports.

    Args:
        files: rows of ``file_id`` (the sort key), ``company_id``, ``file_set`` and ``content``.
        prefix: the prefix of the target application's own tags in these files.
        companies: one ``company_name`` per ``company_id``, to validate files that name a company.

    Attributes:
        findings: rejection reasons for whole files (``element_no`` 0) and individual elements.
        vouchers: the itemized vouchers with no element-level or file-level findings.
        legs: the legs of all vouchers, including rejected ones.
    """

    def __init__(
        self,
        files: DataFrame,
        prefix: str = TAG_PREFIX,
        companies: DataFrame | None = None,
    ) -> None:
        nodes = import_files.read_nodes(files.select(*_FILE_KEY, "file_set", "content"))
        issues = structure_issues(
            nodes, [*_FILE_KEY, "file_set"], prefix, companies
        ).filter(REFUSES)
        itemized = files.filter(
            f"file_set IN ({literals(file_set.name for file_set in VOUCHER_SETS)})"
        )
        parsed = import_files.read_vouchers(
            itemized.select(*_FILE_KEY, "content"), cells.text
        )
        issues, rows = run_concurrently(
            files.sparkSession, stage, [issues, _add_booking_columns(parsed)]
        )

        guids = rows.filter("leg_no = 0").select(*_CANDIDATE_KEY, "guid")
        self.findings = issues.join(guids, list(_CANDIDATE_KEY), "left")
        self.legs = rows.filter("leg_no > 0")
        valid_vouchers = _aggregate_vouchers(rows).join(
            issues, list(_CANDIDATE_KEY), "left_anti"
        )
        invalid_files = issues.filter("element_no = 0").select("file_id").distinct()
        self.vouchers = stage(
            lookup(valid_vouchers, invalid_files, ["file_id"], "left_anti")
        )


def _add_booking_columns(rows: DataFrame) -> DataFrame:
    """Derive columns the books need but the files lack, such as leg role and signed book amount."""
    is_settlement = "voucher_type IN ('Receipt', 'Payment') AND is_debit = (voucher_type = 'Payment')"
    is_reversal = "voucher_type = 'Credit Note' AND role IS NULL AND NOT is_debit"
    return with_columns(
        imports.mark_as_original(rows.filter("error IS NULL")),
        header_row="element_no",
        role=f"IF((ledger = party_name AND NOT is_debit) OR ({is_settlement}), 'party', NULL)",
        book_amount=f"IF(voucher_type = 'Sales' OR ({is_reversal}), -amount, amount)",
    )


def _aggregate_vouchers(rows: DataFrame) -> DataFrame:
    """Return one row per voucher, with its leg count and amount."""
    totals = aggregate(
        rows,
        _CANDIDATE_KEY,
        legs="count_if(leg_no > 0)",
        party="min(IF(role = 'party', ledger, NULL))",
        owed="-sum(IF(role = 'party' AND NOT is_debit, amount, NULL))",
        debited=money.total("amount", where="is_debit"),
    )
    headers = rows.filter("leg_no = 0").join(totals, list(_CANDIDATE_KEY))
    derived = {
        "party_name": "coalesce(party_name, party)",
        "amount": "coalesce(owed, debited)",
    }
    return headers.selectExpr(
        *_CANDIDATE_KEY, *(f"{derived.get(c, c)} AS {c}" for c in VOUCHERS.columns)
    )


def resolve_outcomes(
    candidates: DataFrame, existing: DataFrame, mode: FileMode
) -> DataFrame:
    """Assign each candidate the ``outcome`` it would have in a sequential import.

    ``stays`` flags the candidates that end up in the books. Only the first and last candidate
    per match key matter, so the others do not need to be sorted.
    """
    key = VOUCHER_NUMBER_KEY if mode is FileMode.IGNORE_DUPLICATES else BOOKED_KEY
    sort_key = f"struct({', '.join(_CANDIDATE_KEY)})"
    bounds = aggregate(
        candidates, key, earliest=f"min({sort_key})", latest=f"max({sort_key})"
    )
    key_states = bounds.join(
        aggregate(existing, key, is_held="true"), list(key), "left"
    )
    is_first = f"is_held IS NULL AND {sort_key} = earliest"
    if mode is FileMode.IGNORE_DUPLICATES:
        is_first += " AND voucher_number IS NOT NULL"
    is_replace = mode is FileMode.REPLACE
    return with_columns(
        lookup(candidates, key_states, key),
        outcome=f"IF({is_first}, 'added', '{'replaced' if is_replace else 'skipped'}')",
        stays=f"{sort_key} = latest" if is_replace else is_first,
    ).drop("earliest", "latest")


def import_candidates(books: Books, candidates: Offers, mode: FileMode) -> DataFrame:
    """Merge vouchers into books that may already contain some; return each one's ``outcome``.

    Vouchers, legs, bill allocations and the ``FINDINGS`` quarantine table are committed
    atomically, so an interrupted run never leaves a voucher partially replaced. Reimporting the
    same files is idempotent.
    """
    outcomes = stage(resolve_outcomes(candidates.vouchers, books.read(VOUCHERS), mode))
    upserts = outcomes.filter("stays")
    replaced = upserts.filter("is_held")
    legs = imports.select_voucher_legs(upserts, candidates.legs, _CANDIDATE_KEY)
    allocations = legs.filter("bill_type IS NOT NULL").withColumn(
        "party_name", legs.ledger
    )
    books.commit(
        [
            Change(VOUCHERS, upserts, replaced),
            Change(LEGS, legs, replaced),
            Change(ALLOCATIONS, allocations, replaced),
            Change(
                FINDINGS,
                candidates.findings,
                union_all([candidates.findings, outcomes]),
            ),
        ]
    )
    log.info("%s: %s", mode.value, count_by(outcomes, "outcome"))
    return outcomes


def summarize_import(books: Books, outcomes: DataFrame) -> DataFrame:
    """Return outcome counts and current book totals per company and type that had candidates."""
    key = ["company_id", "voucher_type"]
    rows = union_all(
        [
            outcomes.select(*key, "outcome"),
            books.read(LEGS).select(*key, "is_debit", "amount"),
            books.read(ALLOCATIONS).select(*key, "bill_type"),
        ]
    )
    return aggregate(
        rows,
        key,
        **{
            outcome: f"count_if(outcome = '{outcome}')"
            for outcome in ("added", "skipped", "replaced")
        },
        legs="count(is_debit)",
        allocations="count(bill_type)",
        debit_total=money.total("amount", where="is_debit"),
    ).filter("added + skipped + replaced > 0")
