"""Queries that suggest corrections without applying them."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.entities import ACCOUNTS, BILLS
from ledgerlift.operators import (
    clusters,
    masters,
    repairs,
    spelling,
    suggestions,
    vouchers,
)
from ledgerlift.sources.tables import read_clean
from ledgerlift.storage import stage

log = logging.getLogger(__name__)

HOLDOUT_START_DATE = dt.date(2025, 1, 1)


def _train_and_predict(
    examples_df: DataFrame, label_col: str, suggestion_col: str
) -> DataFrame:
    predictions_df = stage(suggestions.suggest_labels(examples_df))
    log.info(
        "accuracy of %s on the test rows: %s",
        suggestion_col,
        suggestions.accuracy(predictions_df),
    )
    return predictions_df.withColumnsRenamed(
        {"label": label_col, "suggestion": suggestion_col}
    )


def duplicate_party_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate contacts that share an ID, tax ID, email address or mobile number."""
    return clusters.cluster_parties(read_clean(spark, data_dir))


def suggest_ledger_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unmatched ledger name to the most likely ledger master."""
    clean = read_clean(spark, data_dir)
    return spelling.suggest_names(
        vouchers.build_all_movements(clean), masters.build_ledger_masters(clean)
    )


def suggest_missing_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an existing or new master, with its group, for each unmatched ledger."""
    clean = read_clean(spark, data_dir)
    return repairs.ledger_repairs(
        vouchers.build_all_movements(clean), masters.build_ledger_masters(clean)
    )


def suggest_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on account names and suggest ledger groups for accounts in suspense."""
    examples_df = suggestions.build_account_examples(
        read_clean(spark, data_dir)(ACCOUNTS)
    )
    return _train_and_predict(examples_df, "parent_group", "suggested_group")


def suggest_line_accounts(
    spark: SparkSession, data_dir: str, test_from: dt.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train a classifier on purchases and suggest a ledger for bill lines that lack one."""
    examples_df = suggestions.build_line_examples(
        read_clean(spark, data_dir)(BILLS), test_from
    )
    return _train_and_predict(examples_df, "account", "suggested_account")
