"""Test label suggestions for held-out accuracy and for label leakage from the test split."""

from collections import Counter

import pytest

from ledgerlift.operators.suggestions import accuracy, suggest_labels
from ledgerlift.queries.suggestions import suggest_account_groups, suggest_line_accounts
from tests.compare import stated
from tests.exports import write_export

EXAMPLE_SCHEMA = (
    "row_id long, company_id long, label string, data_role string, clues array<long>"
)


@pytest.mark.parametrize(
    ("query", "least_accuracy"),
    [(suggest_account_groups, 0.8), (suggest_line_accounts, 0.7)],
)
def test_held_out_accuracy(spark, data_root, query, least_accuracy):
    rows = [row[2:] for row in query(spark, str(data_root / "sf0.01")).collect()]
    train_labels = {label for label, split, _, _ in rows if split == "train"}
    is_correct = [label == pred for label, split, pred, _ in rows if split == "test"]
    assert sum(is_correct) / len(is_correct) >= least_accuracy
    assert all(
        pred in train_labels and 0 <= confidence <= 1 for _, _, pred, confidence in rows
    )


def test_every_fifth_mapped_account_per_company_is_held_out(spark, unruly_dir):
    mapped_counts, expected = Counter(), {}
    for row in stated("account_ledgers", unruly_dir).sort_by("row_id").to_pylist():
        if row["parent_group"] == "Suspense A/c":
            expected[row["row_id"]] = "predict"
        else:
            mapped_counts[row["company_id"]] += 1
            expected[row["row_id"]] = (
                "train" if mapped_counts[row["company_id"]] % 5 else "test"
            )
    splits = (
        suggest_account_groups(spark, unruly_dir)
        .select("row_id", "data_role")
        .collect()
    )
    assert sorted(splits) == sorted(expected.items())


def test_bill_lines_are_split_by_header_date_without_label_leakage(spark, tmp_path):
    def get_predictions(test_account):
        lines = [
            {"bill_id": 1, "bill_date": "2024-12-31"},
            {
                "bill_id": 1,
                "bill_date": "2025-02-01",
                "item_name": "Red Box",
                "account": "Packing",
            },
            {"bill_id": 1, "item_name": "Bus Fare", "account": "Travel"},
            {"bill_id": 1, "item_name": "Taxi Fare", "account": " "},
            {
                "bill_id": 2,
                "bill_date": "2025-01-01",
                "item_name": "Box",
                "account": test_account,
            },
            {"bill_id": 3, "item_name": "Unheard of", "account": test_account},
            {"item_name": "Red Box", "account": "No bill"},
        ]
        result_df = suggest_line_accounts(
            spark, write_export(tmp_path, bill_lines=lines)
        )
        return [row[3:] for row in result_df.orderBy("row_id").collect()]

    baseline = get_predictions("Packing")
    assert [pred[:2] for pred in baseline] == [
        ("train", "Packing"),
        ("train", "Travel"),
        ("predict", "Travel"),
        ("test", "Packing"),
        ("test", "Packing"),
    ]
    assert get_predictions("Something else") == baseline


def test_suggestion_is_null_without_training_rows(spark):
    result_df = suggest_labels(
        spark.createDataFrame([(1, 1, None, "predict", [5])], EXAMPLE_SCHEMA)
    )
    assert result_df.select("suggestion", "confidence").collect() == [(None, None)]
    assert accuracy(result_df) is None
