"""Resolve root paths and roll up balances in the source account hierarchy.

Both operations use pointer jumping. Each account's ``above`` column points to its nearest unvisited
ancestor, and each iteration advances it to that ancestor's pointer, so the iteration count is
logarithmic in the depth. Depths are contiguous, so if an iteration completes no path, all remaining
paths lead into cycles.
"""

from pyspark.sql import DataFrame

from ledgerlift.functions import money
from ledgerlift.operators.frames import aggregate, with_columns, union_all
from ledgerlift.operators.skew import lookup
from ledgerlift.storage import IterationTables, stage

ACCOUNT_KEY = ("company_id", "account_name")


def _get_parents(accounts: DataFrame) -> DataFrame:
    """Return one row per account, with the parent from its first row as ``above``."""
    named_accounts = with_columns(accounts, account_name="ledger_name").filter(
        "account_name IS NOT NULL"
    )
    return aggregate(
        named_accounts, ACCOUNT_KEY, above="min_by(parent_account, row_id)"
    )


def _prepend_ancestor_paths(unresolved: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Prepend the path of the ``above`` ancestor to each unresolved path."""
    ancestors = all_paths.selectExpr(
        "company_id",
        "account_name AS above",
        "struct(name_path, above, status) AS upper",
    )
    return lookup(unresolved, ancestors, ["company_id", "above"]).selectExpr(
        *ACCOUNT_KEY,
        "IF(upper IS NULL, name_path, concat(upper.name_path, name_path)) AS name_path",
        "upper.above AS above",
        """CASE WHEN upper IS NULL THEN 'dangling'
                WHEN array_contains(name_path, above) THEN 'cycle'
                ELSE upper.status END AS status""",
    )


def resolve_account_paths(accounts: DataFrame) -> DataFrame:
    """Resolve each account's ancestor path, with no depth limit.

    ``status`` is ``rooted`` if the path reaches a root, ``dangling`` if it ends at a missing
    parent, or ``cycle`` if it never terminates.
    """
    paths = stage(
        _get_parents(accounts).selectExpr(
            *ACCOUNT_KEY,
            "array(account_name) AS name_path",
            "above",
            "IF(above IS NULL, 'rooted', NULL) AS status",
        )
    )
    resolved = []
    while True:
        resolved.append(paths.filter("status IS NOT NULL"))
        unresolved = paths.filter("status IS NULL")
        paths = stage(
            _prepend_ancestor_paths(unresolved, union_all([*resolved, unresolved]))
        )
        if paths.filter("status <> 'cycle'").isEmpty():
            break
    return union_all([*resolved, paths]).selectExpr(
        *ACCOUNT_KEY,
        "coalesce(status, 'cycle') AS status",
        "IF(status <> 'cycle', name_path[0], NULL) AS root_name",
        "IF(status <> 'cycle', size(name_path) - 1, NULL) AS depth",
        "IF(status <> 'cycle', name_path, NULL) AS name_path",
    )


def _propagate_to_ancestors(subtrees: DataFrame) -> DataFrame:
    """Add each account's subtotals to its ``above`` ancestor and double the pointer distance."""
    ancestors = subtrees.selectExpr(
        "company_id", "account_name AS above", "above AS beyond"
    )
    current_totals = lookup(subtrees, ancestors, ["company_id", "above"])
    contributions = subtrees.filter("above IS NOT NULL").selectExpr(
        "company_id", "above AS account_name", "accounts", "balance"
    )
    return aggregate(
        union_all([current_totals, contributions]),
        ACCOUNT_KEY,
        above="max(beyond)",
        own_balance="max(own_balance)",
        accounts="sum(accounts)",
        balance="sum(balance)",
    ).filter("own_balance IS NOT NULL")


def roll_up_balances(accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """Return each account's closing balance along with its subtree's size and total balance.

    An account in or below a cycle counts only itself. The full set of account-ancestor pairs is
    never materialized.
    """
    own_balances = balances.selectExpr(
        "company_id", "ledger AS account_name", "closing_balance"
    )
    closing_balance = money.as_total("closing_balance")
    iterations = IterationTables(accounts.sparkSession)
    subtrees = iterations.stage(
        with_columns(
            _get_parents(accounts).join(own_balances, list(ACCOUNT_KEY), "left"),
            own_balance=closing_balance,
            accounts="1L",
            balance=closing_balance,
        )
    )
    previous_count = None
    while (unresolved_count := subtrees.filter("above IS NOT NULL").count()) not in (
        0,
        previous_count,
    ):
        subtrees = iterations.stage(_propagate_to_ancestors(subtrees))
        previous_count = unresolved_count
    return subtrees.selectExpr(
        *ACCOUNT_KEY,
        "own_balance",
        "IF(above IS NULL, accounts, 1) AS subtree_accounts",
        f"{money.as_total('IF(above IS NULL, balance, own_balance)')} AS subtree_balance",
    )
