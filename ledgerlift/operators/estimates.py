"""Sketch-based estimates for sizing a migration and setting review thresholds."""

from pyspark.sql import DataFrame

from ledgerlift.functions import cells
from ledgerlift.operators.frames import aggregate, with_columns, aggregate_grouping_sets
from ledgerlift.operators.skew import lookup
from ledgerlift.storage import stage

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# At or above this magnitude, a double may lose cent-level precision.
_DOUBLE_PRECISION_LIMIT = 10**13


def estimate_migration_volume(postings: DataFrame) -> DataFrame:
    """Count legs and estimate distinct companies and ledgers per voucher type and month.

    Rollup rows, labelled ``all``, merge the monthly sketches so the legs are scanned only once.
    """
    ledger_hash = "IF(ledger IS NULL, NULL, xxhash64(company_id, ledger))"
    keys = ["voucher_type", "voucher_month"]
    monthly_sketches = aggregate(
        with_columns(postings, voucher_month=cells.format_month("voucher_date")),
        keys,
        legs="count(*)",
        companies=f"hll_sketch_agg(company_id, {_SKETCH_BITS})",
        ledgers=f"hll_sketch_agg({ledger_hash}, {_SKETCH_BITS})",
    )
    return aggregate_grouping_sets(
        monthly_sketches,
        [keys, keys[:1], []],
        legs="sum(legs)",
        companies="hll_sketch_estimate(hll_union_agg(companies))",
        ledgers="hll_sketch_estimate(hll_union_agg(ledgers))",
    ).fillna("all", keys)


def estimate_voucher_quantiles(headers: DataFrame) -> DataFrame:
    """Return the count, maximum and approximate quantiles of voucher amounts per company and type.

    A null ``company_id`` marks the rollup across companies. Each estimate is an actual input
    amount: the sketch uses doubles, so very large amounts are joined back to their exact values.
    """
    keys = ["company_id", "voucher_type"]
    amounts = with_columns(
        stage(headers.select(*keys, "amount")), sketched="CAST(amount AS double)"
    )
    probabilities = ", ".join(map(str, QUANTILES.values()))
    group_stats = aggregate_grouping_sets(
        amounts,
        [keys, keys[1:]],
        vouchers="count(*)",
        largest="max(amount)",
        estimates=f"approx_percentile(sketched, array({probabilities}), {_PERCENTILE_ACCURACY})",
    )
    large_amounts = aggregate_grouping_sets(
        amounts.filter(
            f"amount >= {_DOUBLE_PRECISION_LIMIT} OR amount <= -{_DOUBLE_PRECISION_LIMIT}"
        ),
        [[*keys, "sketched"], [*keys[1:], "sketched"]],
        exact="min(amount)",
    )
    estimates = group_stats.selectExpr(
        "*", "posexplode(estimates) AS (place, sketched)"
    )
    amount = "coalesce(exact, try_cast(sketched AS decimal(28, 2)))"
    return aggregate(
        lookup(estimates, large_amounts, [*keys, "sketched"]),
        [*keys, "vouchers", "largest"],
        **{
            name: f"max(IF(place = {i}, {amount}, NULL))"
            for i, name in enumerate(QUANTILES)
        },
    )
