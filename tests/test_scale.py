"""Test the query plan properties required to scale to large, skewed datasets."""

import random
import re
from collections import Counter
from functools import partial

import pytest

from ledgerlift.operators.frames import aggregate
from ledgerlift.operators.skew import (
    lookup,
    position_block,
    running_totals,
    running_totals_of_many_keys,
    sparse_lookup,
)
from ledgerlift.queries import get_catalog
from ledgerlift.session import settings
from tests.compare import to_multiset

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "summed",
    [
        running_totals,
        partial(running_totals, block=position_block("position")),
        partial(running_totals_of_many_keys, rows_per_key=100),
    ],
    ids=["range", "position", "by_size"],
)
def test_running_totals_accumulate_across_blocks(spark, summed):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"cold {position % 50}"]),
            position,
            rng.randrange(-9, 9),
        )
        for position in rng.sample(range(-500_000, 500_000), 3000)
    ]
    counts = Counter()
    sums = Counter()
    expected = Counter()
    for key, position, value in sorted(rows, key=lambda row: row[1]):
        counts[key] += 1
        sums[key] += value
        expected[key, position, value, counts[key], sums[key]] += 1

    df = spark.createDataFrame(rows, "key string, position long, value long")
    with settings(spark, SMALL_PARTITIONS_CONF):
        totals_df = summed(df, ["key"], ["position"], count="1", total="value")
        assert to_multiset(totals_df) == expected


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_with_aggregated_dimension(spark, how):
    fact_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "IF(id % 9 > 0, 0, id) AS key", "id"
    )
    dim_df = aggregate(fact_df, ["key"], first_id="min(id)")
    with settings(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        joined_df = lookup(fact_df, dim_df, ["key"], how)
        assert joined_df.toArrow().num_rows == (0 if how == "left_anti" else 100_000)
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("words", [1, 1024])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_matches_lookup_at_any_filter_saturation(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr("ledgerlift.operators.skew.FILTER_WORDS", words)
    fact_df = spark.range(2000).selectExpr("nullif(id % 900, 0) AS key", "id")
    dim_df = spark.range(200).selectExpr("int(nullif(id * 7, 0)) AS key", "id AS value")
    expected = to_multiset(lookup(fact_df, dim_df, ["key"], how))
    assert to_multiset(sparse_lookup(fact_df, dim_df, ["key"], how)) == expected


@pytest.mark.parametrize("name", ["trial_balance", "ledger_registry", "verify_backups"])
def test_plans_avoid_python_udfs_and_forced_broadcasts(spark, sample_dir, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(get_catalog()[name](spark, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|Broadcast|SinglePartition", plan)


def test_line_numbering_window_is_partitioned_by_block(spark, sample_dir):
    plan = get_executed_plan(get_catalog()["post_sales"](spark, sample_dir))
    (window_spec,) = re.findall(r"windowspecdefinition\(([^()]*row_id)", plan)
    assert "_block" in window_spec


def test_reports_prune_unused_columns(spark, sample_dir):
    plan = get_executed_plan(get_catalog()["outstanding_bills"](spark, sample_dir))
    (scan,) = re.findall(r"FileScan parquet \[([^\]]*invoice_id[^\]]*)\]", plan)
    assert re.sub(r"#\d+L?", "", scan) == (
        "row_id,company_id,invoice_id,invoice_number,invoice_date,customer_name,total"
    )


def test_voucher_sample_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(get_catalog()["voucher_sample"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
