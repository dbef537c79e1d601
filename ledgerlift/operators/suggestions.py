"""Predict a group or ledger for unlabeled rows, using booked rows as training data.

The model is a decision list (Yarowsky, 1994). Each row has a set of features (the ``clues`` column),
such as the tokens of its name. Training finds each feature's most frequent label and its confidence,
and a row gets the label of its highest-confidence feature. The model is a table with one row per
feature, built by aggregation and applied by a join, so memory limits neither labels nor companies.
"""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerlift.functions.cells import ascii_lower
from ledgerlift.functions.sql import literal
from ledgerlift.groups import SUSPENSE
from ledgerlift.operators import vouchers
from ledgerlift.operators.frames import aggregate
from ledgerlift.operators.skew import lookup, position_block, running_totals
from ledgerlift.storage import stage
from ledgerlift.voucher_types import IS_ITEM_LINE, PURCHASE


def _distinct_tokens(value: str) -> str:
    tokens = (
        rf"regexp_extract_all({ascii_lower(value)}, r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)"
    )
    return f"coalesce(array_distinct({tokens}), array())"


def _composite_feature(*values: str) -> str:
    """Return SQL for an array of one feature combining ``values``, empty if any value is null."""
    concat_args = ", '|', ".join(f"CAST({value} AS string)" for value in values)
    return f"array_compact(array({ascii_lower(f'concat({concat_args})')}))"


def _hash_features(features: Mapping[str, str]) -> str:
    hash_exprs = (
        f"transform({array_expr}, clue -> xxhash64({literal(namespace)}, clue))"
        for namespace, array_expr in features.items()
    )
    return f"concat({', '.join(hash_exprs)})"


def _most_frequent_labels(train_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most frequent label per key, smoothing confidence by adding one to the total."""
    label_counts = aggregate(train_df, [*keys, "label"], seen="count(*)")
    return aggregate(
        label_counts,
        keys,
        suggestion="min(struct(-seen, label)).label",
        confidence="max(seen) / (sum(seen) + 1)",
    )


def suggest_labels(examples: DataFrame) -> DataFrame:
    """Train on the rows whose ``data_role`` is ``train`` and predict a ``suggestion`` for every row.

    ``examples`` has ``row_id``, ``company_id``, ``label``, ``data_role`` and the feature array
    ``clues``. Rows with no known feature fall back to the most frequent training label.
    """
    examples = stage(examples)
    example_columns = ["row_id", "company_id", "label", "data_role"]
    exploded = examples.selectExpr(*example_columns, "explode_outer(clues) AS clue")
    model = _most_frequent_labels(
        exploded.filter("data_role = 'train' AND clue IS NOT NULL"), ["clue"]
    )
    predictions = aggregate(
        lookup(exploded, model, ["clue"]),
        example_columns,
        suggestion="max(struct(confidence, suggestion)).suggestion",
        confidence="max(confidence)",
    )
    fallback = _most_frequent_labels(examples.filter("data_role = 'train'"), []).first()
    return (
        predictions
        if fallback.suggestion is None
        else predictions.fillna(fallback.asDict())
    )


def accuracy(suggestions: DataFrame) -> float | None:
    """Return the fraction of ``test`` rows predicted correctly, or None if there are no test rows."""
    test_df = suggestions.filter("data_role = 'test'")
    return test_df.selectExpr("avg(IF(suggestion = label, 1, 0))").first()[0]


def build_account_examples(accounts: DataFrame, test_every: int = 5) -> DataFrame:
    """Build examples from named accounts to predict the group of those in suspense.

    Of each company's other accounts, every ``test_every``-th is held out for testing.
    """
    is_mapped = f"parent_group <> {literal(SUSPENSE)}"
    numbered = running_totals(
        accounts.filter("ledger_name IS NOT NULL"),
        ["company_id"],
        order=["row_id"],
        block=position_block("row_id"),
        mapped_so_far=f"IF({is_mapped}, 1, 0)",
    )
    features = {
        "name": _composite_feature("ledger_name"),
        "name word": _distinct_tokens("ledger_name"),
        "parent": _composite_feature("parent_account"),
        "parent word": _distinct_tokens("parent_account"),
        "description word": _distinct_tokens("description"),
    }
    return numbered.selectExpr(
        "row_id",
        "company_id",
        "parent_group AS label",
        f"""CASE WHEN NOT {is_mapped} THEN 'predict'
                 WHEN mapped_so_far % {test_every} = 0 THEN 'test'
                 ELSE 'train' END AS data_role""",
        f"{_hash_features(features)} AS clues",
    )


def build_line_examples(bills: DataFrame, test_start_date: dt.date) -> DataFrame:
    """Build examples from the item lines of bills to predict missing accounts.

    Bills dated ``test_start_date`` or later, and undated ones, are held out for testing.
    """
    features = {
        "item": _composite_feature("item_name"),
        "item word": _distinct_tokens("item_name"),
        "tariff": _composite_feature("hsn_sac"),
        "own item": _composite_feature("company_id", "item_name"),
        "own tariff": _composite_feature("company_id", "hsn_sac"),
        "own vendor": _composite_feature("company_id", "vendor_name"),
    }
    lines = vouchers.lines_with_header(PURCHASE, bills).filter(IS_ITEM_LINE)
    return lines.selectExpr(
        "row_id",
        "company_id",
        "account AS label",
        f"""CASE WHEN account IS NULL THEN 'predict'
                 WHEN voucher_date < DATE '{test_start_date}' THEN 'train'
                 ELSE 'test' END AS data_role""",
        f"{_hash_features(features)} AS clues",
    )
