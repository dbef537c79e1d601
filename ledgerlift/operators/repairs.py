"""Decide whether each ledger without a master is a misspelling or needs a new master."""

from pyspark.sql import DataFrame

from ledgerlift.functions import cells
from ledgerlift.functions.sql import literal, literals
from ledgerlift.groups import CREDITORS, DEBTORS, DUTIES, PARTY_GROUPS, SUSPENSE
from ledgerlift.operators.frames import aggregate, with_columns
from ledgerlift.operators.masters import LEDGER_KEY
from ledgerlift.operators.skew import lookup
from ledgerlift.operators.spelling import suggest_names
from ledgerlift.rules import DEFAULT_RULES, Rules
from ledgerlift.storage import stage

MAP, CREATE = "'map_to_existing'", "'create'"

_IS_PURCHASE_SIDE = "voucher_type IN ('Purchase', 'Payment')"

# The ledger group inferred from a leg's role. Null for journal legs.
_GROUP_BY_ROLE = f"""CASE
    WHEN role = 'party' THEN IF({_IS_PURCHASE_SIDE}, {literal(CREDITORS)}, {literal(DEBTORS)})
    WHEN role = 'item' THEN IF({_IS_PURCHASE_SIDE}, 'Purchase Accounts', 'Sales Accounts')
    WHEN role = 'bank' THEN IF(ledger ILIKE '%cash%', 'Cash-in-Hand', 'Bank Accounts')
    WHEN role IN ('igst', 'cgst', 'sgst') THEN {literal(DUTIES)}
    WHEN role = 'round_off' THEN 'Indirect Expenses' END"""

_NORMALIZED_LEDGER_NAME = f"btrim({cells.normalize_name('ledger')}, ' .,;')"


def _most_common_groups(ledgers: DataFrame) -> DataFrame:
    """Return the most common parent group across companies for each normalized account name."""
    mapped_accounts = ledgers.filter(
        f"source_kind = 'account' AND parent_group <> {literal(SUSPENSE)}"
    )
    group_counts = aggregate(
        with_columns(mapped_accounts, name=_NORMALIZED_LEDGER_NAME),
        ["name", "parent_group"],
        votes="count(*)",
    )
    return aggregate(
        group_counts,
        ["name"],
        usual_group="min(struct(-votes, parent_group)).parent_group",
    )


def ledger_repairs(
    movements: DataFrame, ledgers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Choose an ``action`` and ``master`` for each ledger in ``movements`` missing from ``ledgers``.

    A name is mapped to an existing master that differs only in case and whitespace, or that is the
    only match within an edit distance of two. Tax ledger names differ by a single letter, so they
    are excluded from the fuzzy match. Any other name gets a new master, and ``group_from`` records
    how its group was inferred: from being a ``tax_ledger``, the closest ``master``, accounts with
    the same name in ``other_companies``, or the most common ``role`` of its legs.
    """
    ledgers = stage(ledgers.select(*LEDGER_KEY, "source_kind", "parent_group"))
    leg_counts = aggregate(
        with_columns(movements.filter("ledger IS NOT NULL"), implied=_GROUP_BY_ROLE),
        [*LEDGER_KEY, "implied"],
        legs="sum(legs)",
    )
    top_group_expr = "min(struct(implied IS NULL, -legs, implied)).implied"
    referenced_ledgers = aggregate(
        leg_counts, LEDGER_KEY, role_group=top_group_expr, legs="sum(legs)"
    )
    missing_ledgers = stage(
        referenced_ledgers.join(ledgers, list(LEDGER_KEY), "left_anti")
    )

    master_groups = ledgers.selectExpr(
        "company_id", "ledger AS suggested_ledger", "parent_group AS near"
    )
    suggestions = missing_ledgers.join(
        suggest_names(missing_ledgers, ledgers), list(LEDGER_KEY)
    )
    with_master_group = lookup(
        suggestions, master_groups, ["company_id", "suggested_ledger"]
    )
    enriched = lookup(
        with_columns(with_master_group, name=_NORMALIZED_LEDGER_NAME),
        _most_common_groups(ledgers),
        ["name"],
    )
    resolved = with_columns(
        enriched,
        is_tax=f"ledger IN ({literals(rules.ledgers.tax_types())})",
        maps="(distance = 0 OR (close_candidates = 1 AND NOT is_tax)) IS TRUE",
        tax_group=f"IF(is_tax AND NOT maps, {literal(DUTIES)}, NULL)",
        parent_group=f"coalesce(tax_group, near, usual_group, role_group, {literal(SUSPENSE)})",
    )
    return resolved.selectExpr(
        *LEDGER_KEY,
        f"IF(maps, {MAP}, {CREATE}) AS action",
        "IF(maps, suggested_ledger, ledger) AS master",
        "parent_group",
        """CASE WHEN tax_group IS NOT NULL THEN 'tax_ledger' WHEN near IS NOT NULL THEN 'master'
                WHEN usual_group IS NOT NULL THEN 'other_companies'
                WHEN role_group IS NOT NULL THEN 'role' END AS group_from""",
        f"parent_group IN ({literals(PARTY_GROUPS)}) AS bill_wise",
        "legs",
    )
